"""Cuckoo filters: which of many hashes have been seen, with deletion, in four bytes each.

A filter is an array of buckets of four fingerprints; 0 marks a free place.
Both buckets of a hash follow from its fingerprint alone, so that a filter can
be enlarged without the hashes that went into it.  A hash that was added is
always found; another one is taken for it about once in 2**32 / size tries.
"""

from __future__ import annotations

import numpy as np

from levy.llm.words import mix

PLACES = 4
#: A filter is enlarged beyond this share of taken places.
FULLEST = 0.8
#: Rounds of moving fingerprints about before the filter is enlarged.
MOVES = 200


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """32-bit fingerprints of 64-bit hashes, never 0."""
    return np.maximum((hashes >> np.uint64(32)).astype(np.uint32), 1)


def empty(n: int = 0) -> np.ndarray:
    """A filter with places for ``n`` fingerprints."""
    buckets = 1 << max(int(np.ceil(n / PLACES / FULLEST)) - 1, 1).bit_length()
    return np.zeros((buckets, PLACES), np.uint32)


def _bucket(table: np.ndarray, prints: np.ndarray, which: int) -> np.ndarray:
    mixed = mix(prints.astype(np.uint64) + np.uint64(which << 40))
    return (mixed & np.uint64(len(table) - 1)).astype(np.int64)


def contains(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return np.any([(table[_bucket(table, prints, w)] == prints[:, None]).any(1) for w in (0, 1)], axis=0)


def _place_of(buckets: np.ndarray) -> np.ndarray:
    """How many earlier entries name the same bucket."""
    order = np.argsort(buckets, kind="stable")
    ordered = buckets[order]
    out = np.empty(len(buckets), np.int64)
    out[order] = np.arange(len(buckets)) - np.searchsorted(ordered, ordered)
    return out


def _settle(table: np.ndarray, prints: np.ndarray, which: int) -> np.ndarray:
    """Puts fingerprints into free places of one of their buckets; returns those left over."""
    at = _bucket(table, prints, which)
    free = table[at] == 0
    wanted = free & (free.cumsum(1) == _place_of(at)[:, None] + 1)
    fits = wanted.any(1)
    table[at[fits], wanted[fits].argmax(1)] = prints[fits]
    return prints[~fits]


def add(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """The filter with ``prints`` added, each as often as it is given."""
    if np.count_nonzero(table) + len(prints) > FULLEST * table.size:
        prints = np.concatenate([table[table > 0], prints])
        table = empty(max(len(prints), table.size))
    left = prints
    for move in range(MOVES):
        left = _settle(table, _settle(table, left, 0), 1)
        if not len(left):
            return table
        # One newcomer for each full bucket takes a place there; who had it looks for another.
        at = _bucket(table, left, move % 2)
        _, first = np.unique(at, return_index=True)
        place = move // 2 % PLACES
        moved = table[at[first], place]
        table[at[first], place] = left[first]
        left = np.concatenate([np.delete(left, first), moved])
    return add(empty(2 * table.size), np.concatenate([table[table > 0], left]))


def remove(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """The filter without ``prints``; of a fingerprint that was added several times as many go as are given."""
    table, left = table.copy(), prints
    while len(left):
        _, first = np.unique(left, return_index=True)
        once, left = left[first], np.delete(left, first)
        for which in (0, 1):
            at = _bucket(table, once, which)
            found = table[at] == once[:, None]
            here = found.any(1)
            table[at[here], found[here].argmax(1)] = 0
            once = once[~here]
    return table
