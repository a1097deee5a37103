"""Hashes of all words of an Arrow text column, computed for many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  A-Z count as a-z.  A word's hash is the sum of
byte values times powers of an odd number modulo 2**64, so one running sum
over the column's buffer gives every word without a loop over words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed in one go; a longer word is hashed whole all the same.
PIECE_BYTES = 1 << 18
_ODD = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_BYTES = _byte_values()


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _ODD, np.uint64)
    down = np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets of each text in them); a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def _piece_end(raw: np.ndarray, start: int) -> int:
    """End of the piece that begins at ``start``: after a space, or the end of the buffer."""
    step = PIECE_BYTES
    while start + step < len(raw):
        spaces = np.flatnonzero(_SPACE[raw[start : start + step]])
        if len(spaces):
            return start + int(spaces[-1]) + 1
        step *= 2
    return len(raw)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, bounds): text i has the words ``bounds[i]:bounds[i + 1]``."""
    raw, offsets = _buffers(texts)
    hashes, starts, at = [], [], 0
    while at < len(raw):
        end = _piece_end(raw, at)
        piece = raw[at:end]
        word = ~_SPACE[piece]
        goes_on = np.zeros(len(piece) + 1, bool)  # whether the byte continues the word of the byte before
        goes_on[1:-1] = word[1:] & word[:-1]
        first, last = np.searchsorted(offsets, (at, end))
        goes_on[offsets[first:last] - at] = False
        begin = np.flatnonzero(word & ~goes_on[:-1])
        stop = np.flatnonzero(word & ~goes_on[1:]) + 1
        up, down = _powers(1 << (len(piece) - 1).bit_length())
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTES[piece] * up[: len(piece)], out=sums[1:])
        hashes.append(mix((sums[stop] - sums[begin]) * down[begin]))
        starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def slices(n_rows: int, texts: pa.Array, most_bytes: int = 4 << 20):
    """(first, end) of runs of rows that hold about ``most_bytes`` of text, or one longer text."""
    _, offsets = _buffers(texts)
    first = 0
    while first < n_rows:
        end = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        end = min(max(end, first + 1), n_rows)
        yield first, end
        first = end
