"""Toxic texts, learned from confirmed examples and unlabelled text.

Only toxic examples are taken as certain.  All other text is a mixture in
which a known share is toxic as well.  The risk of a classifier on non-toxic
text is therefore its risk on the mixture less the toxic share's part, held
at zero or more, since a negative estimate means overfitting.  The model is
linear in the words that a text contains, with most weights zero.

Training takes a bounded sample of labelled rows (``SAMPLE``); scoring reads
every whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.llm.tables import broadcast_if_small, read_table
from levy.llm.words import slices, word_hashes

#: Labelled rows, toxic ones and unlabelled ones each, that training takes at most (in expectation).
SAMPLE = 6000
STEPS, RATE, SPARSITY = 400, 0.05, 2e-4
#: Score from which a text is called toxic.
THRESHOLD = 0.3


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(toxic: list[np.ndarray], mixed: list[np.ndarray], prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """(word hashes, their weights, offset) from the word sets of toxic and of unlabelled texts."""
    sets = [*toxic, *mixed]
    words, counts = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_counts=True)
    words = words[counts >= 3]
    offset = float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    if not len(words) or not toxic or not mixed:
        return np.zeros(0, np.uint64), np.zeros(0), offset
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = np.concatenate(sets)
    at = np.minimum(np.searchsorted(words, flat), len(words) - 1)
    known = words[at] == flat
    rows, at = rows[known], at[known]
    n_toxic, n_mixed = len(toxic), len(mixed)
    w, mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    w[-1] = offset
    for step in range(1, STEPS + 1):
        z = w[-1] + np.bincount(rows, w[at], len(sets))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        not_toxic = np.log1p(np.exp(np.clip(z, -30, 30)))  # loss of calling a text not toxic wrong
        rest = not_toxic[n_toxic:].mean() - prior * not_toxic[:n_toxic].mean()
        slope = np.zeros(len(sets))
        if rest >= 0:
            slope[:n_toxic] = prior * (p[:n_toxic] - 1) / n_toxic - prior * p[:n_toxic] / n_toxic
            slope[n_toxic:] = p[n_toxic:] / n_mixed
        else:
            slope[:n_toxic] = prior * p[:n_toxic] / n_toxic
            slope[n_toxic:] = -p[n_toxic:] / n_mixed
        g = np.append(np.bincount(at, slope[rows], len(words)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        pace = RATE / (np.sqrt(square / (1 - 0.999**step)) + 1e-4)
        w = w - pace * mean / (1 - 0.9**step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - pace[:-1] * SPARSITY, 0)
    used = np.flatnonzero(w[:-1])
    return words[used], w[used], float(w[-1])


def scores(texts: pa.Array, words: np.ndarray, weights: np.ndarray, offset: float) -> np.ndarray:
    """The score, 0 to 1, of each text."""
    hashes, bounds = word_hashes(texts)
    z = np.full(len(texts), offset)
    if len(words):
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        hit = np.flatnonzero(words[at] == hashes)
        rows = np.searchsorted(bounds, hit, "right") - 1
        once = np.unique(rows * len(words) + at[hit])
        z = z + np.bincount(once // len(words), weights[once % len(words)], len(texts))
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _word_sets(batches):
    for batch in batches:
        for first, end in slices(batch.num_rows, batch.column("text")):
            part = batch.slice(first, end - first)
            hashes, bounds = word_hashes(part.column("text"))
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), pa.array(sets, pa.binary())], ["doc_id", "toxic", "words"])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray, float]:
    """A model from the labelled documents that aren't held out; see :func:`train`."""
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n, n_toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return np.zeros(0, np.uint64), np.zeros(0), -30.0
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    # Each row serves as unlabelled text, toxic ones as examples besides.
    taken = known.withColumn("_mixed", draw < sample / n).withColumn("_toxic", (F.col("toxic") == 1) & (draw < sample / n_toxic))
    taken = taken.select("doc_id", (F.col("_mixed").cast("int") + 2 * F.col("_toxic").cast("int")).alias("toxic")).filter("toxic > 0")
    rows = docs.select("doc_id", "text").join(broadcast_if_small(taken), "doc_id").mapInArrow(_word_sets, "doc_id long, toxic int, words binary")
    found = sorted((r["doc_id"], r["toxic"], bytes(r["words"])) for r in rows.collect())
    sets = [(kind, np.frombuffer(words, np.uint64)) for _, kind, words in found]
    return train([s for k, s in sets if k & 2], [s for k, s in sets if k & 1], n_toxic / n)


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    Null texts count as empty and get the score of a text without telling
    words.  Without any toxic example all scores are 0 or close to it.  Of a
    document's repeated labels the highest counts; null labels don't.
    """
    words, weights, offset = learn(docs, labels, sample)

    def run(batches):
        for batch in batches:
            for first, end in slices(batch.num_rows, batch.column("text")):
                part = batch.slice(first, end - first)
                found = scores(part.column("text"), words, weights, offset)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
