"""Byte-level BPE for texts of any length: a tree of encoded halves, joined at their boundaries.

A text is halved until its parts are short, and the parts are encoded.  Two
neighbours are joined by encoding a window around their boundary again.  The
window grows until both its ends lie where a single space follows a
character that isn't white space and precedes one that isn't either.  No
match of the split pattern crosses such a place, whatever stands further
away, so the tokens outside the window are final.  Decoding concatenates the
bytes of halves up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levy.llm.tables import read_table
from levy.llm.words import slices

#: How texts are split before merging; matches are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest part of a text that is encoded in one go, and most tokens decoded in one go.
PART = 8192
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]++")


class Codec:
    """Encoder and decoder for one file of merge ranks."""

    def __init__(self, rank_file: str, part: int = PART):
        pairs = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            self.lengths[rank] = len(token)
        self.part = part

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """Encodes a text as one match; only very long runs of white space need it."""
        return tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, begin: int, end: int) -> list[int]:
        if end - begin <= self.part:
            return self.plain.encode_ordinary(text[begin:end])
        middle = (begin + end) // 2
        left, right = self._encode(text, begin, middle), self._encode(text, middle, end)
        first, last = self._window(text, begin, middle, end)
        kept_left = len(left) - self._tokens_in(reversed(left), text[first:middle])
        kept_right = self._tokens_in(right, text[middle:last])
        return left[:kept_left] + self._encode_window(text[first:last]) + right[kept_right:]

    def _encode_window(self, text: str) -> list[int]:
        """Tokens of a window, which may be long.

        The split pattern looks ahead from every white space, and a run of a
        million exhausts the stack.  Such a run is one match, up to its last
        character if something follows, so it is cut out here.
        """
        out, at = [], 0
        for run in _WHITE_SPACE.finditer(text) if len(text) > self.part else ():
            if run.end() - run.start() > self.part:
                end = run.end() if run.end() == len(text) else run.end() - 1
                out += self.plain.encode_ordinary(text[at : run.start()]) + self.unsplit.encode_ordinary(text[run.start() : end])
                at = end
        return out + self.plain.encode_ordinary(text[at:])

    def _window(self, text: str, begin: int, middle: int, end: int) -> tuple[int, int]:
        first, last, reach = None, None, 32
        while first is None or last is None:
            low, high = max(begin, middle - reach), min(end, middle + reach)
            if first is None:
                inside = (p for p in range(middle - 2, low, -1) if _always_splits(text, p))
                first = next(inside, begin if low == begin else None)
            if last is None:
                inside = (p for p in range(middle + 1, high - 1) if _always_splits(text, p))
                last = next(inside, end if high == end else None)
            reach *= 2
        return first, last

    def _tokens_in(self, tokens, text: str) -> int:
        """How many of ``tokens`` make up the bytes of ``text``."""
        left, n = len(text.encode()), 0
        for token in tokens:
            if left <= 0:
                break
            left -= int(self.lengths[token])
            n += 1
        return n

    def decode(self, tokens: list[int]) -> bytes:
        if len(tokens) <= self.part:
            return self.plain.decode_bytes(tokens)
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


def _always_splits(text: str, at: int) -> bool:
    return text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


@lru_cache(maxsize=2)
def codec(rank_file: str) -> Codec:
    return Codec(rank_file)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _texts(column: pa.Array):
    for value in column:
        yield value.as_py() or ""


def encoded_columns(own: Codec, texts: pa.Array, decoded: bool) -> dict[str, pa.Array]:
    """n_tokens, token_ids and with ``decoded`` the decoded bytes of each text.

    Lists of tokens take ten times the space of the text, so one text's are
    held at a time.
    """
    counts, ids, plain = [], [], []
    for text in _texts(texts):
        tokens = own.encode(text)
        counts.append(len(tokens))
        ids.append(np.array(tokens, "<u4").tobytes())
        if decoded:
            plain.append(own.decode(tokens))
    columns = {"n_tokens": pa.array(counts, pa.int64()), "token_ids": pa.array(ids, pa.binary())}
    return columns | ({"decoded": pa.array(plain, pa.binary())} if decoded else {})


def encode_documents(docs: DataFrame, rank_file: str | None = None, decoded: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens, token_ids, and with ``decoded`` the bytes they stand for.

    ``token_ids`` holds little-endian unsigned 32-bit integers.  A null text
    counts as empty and has no tokens.  Nothing in a text is taken for a
    special token.  ``rank_file`` must exist on every machine; it defaults to
    the 50k byte-level vocabulary in the folder TOKENIZER_DIR.
    """
    path = rank_file or default_rank_file()

    def run(batches):
        own = codec(path)
        for batch in batches:
            for first, end in slices(batch.num_rows, batch.column("text")):
                part = batch.slice(first, end - first)
                columns = encoded_columns(own, part.column("text"), decoded)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns.values()], ["doc_id", *columns])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, token_ids binary" + ", decoded binary" * decoded
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def length_table(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """What a context limit does to the documents, for every length that occurs.

    One row per encoded length ``n_tokens``: documents of just that length,
    of at least it and of at most it (as a share: the length's quantile), the
    tokens of all documents, and those left when longer documents are cut to
    it.  For a limit between two lengths, take the row of the next smaller one
    and add the difference once for each longer document.  Null texts have
    length 0.  An empty table gives no rows.
    """
    path = rank_file or default_rank_file()

    def run(batches):
        own = codec(path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(own.encode(t)) for t in _texts(batch.column("text"))], pa.int64())], ["n_tokens"])

    counts = docs.select("text").mapInArrow(run, "n_tokens long").groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents"))
    # The table has as many rows as there are different lengths, so one task can hold it.
    onwards = Window.orderBy(F.desc("n_tokens"))
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_documents")
    summed = counts.select(
        "n_tokens", "n_documents", F.sum("n_documents").over(onwards).alias("n_reaching"),
        F.sum(tokens).over(onwards).alias("_reaching"), F.sum(tokens).over(everything).alias("total_tokens"),
        F.sum("n_documents").over(everything).alias("_all"),
    )
    return summed.select(
        "n_tokens", "n_documents", "n_reaching",
        ((F.col("_all") - F.col("n_reaching") + F.col("n_documents")) / F.col("_all")).alias("quantile"), "total_tokens",
        (F.col("total_tokens") - F.col("_reaching") + F.col("n_tokens") * F.col("n_reaching")).alias("tokens_within"),
    )


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded lengths of all documents, with totals for every context limit."""
    return length_table(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    return encode_documents(read_table(spark, tables_dir, "documents"), decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
