"""Near copies against comparing every pair."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from levy.llm import near_duplicates
from levy.llm.near_duplicates import keep_one_of_each_class, near_duplicate_classes, set_hash, shingle_sets
from levy.llm.words import word_hashes

SPACES = " \t\n\x0b\x0c\r"


def _lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _words(text: str | None) -> list[str]:
    for c in SPACES:
        text = (text or "").replace(c, " ")
    return [w for w in _lower(text).split(" ") if w]


def _shingles(text: str | None, n: int) -> set:
    w = _words(text)
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def _classes(rows, n, percent):
    sets = [_shingles(t, n) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = label[i], label[j]
                label = [a if x == b else x for x in label]
    lowest = {}
    for (doc_id, _), x in zip(rows, label):
        if doc_id is not None:
            lowest[x] = min(lowest.get(x, doc_id), doc_id)
    return sorted(((d, len(s), lowest.get(x)) for (d, _), s, x in zip(rows, sets, label)), key=str)


def _made_up_rows(seed: int):
    """Invented word salad: families of edited copies of all lengths, a shared passage, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "Tea", "tea", "a b"]
    passage = [rng.choice(vocabulary) for _ in range(25)]
    rows = []
    for family in range(30):
        size = rng.choice([1, 2, 3, 4, 6, 9, 12, 20, 40, 60, 90, 200, 700])
        base = [rng.choice(vocabulary) for _ in range(size)]
        if family % 3 == 0:
            base += passage
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, len(copy) // 40])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy = copy[: max(1, len(copy) - rng.randrange(1 + len(copy) // 8))]
            rows.append(rng.choice(SPACES).join(w.upper() if rng.random() < 0.02 and w.isascii() else w for w in copy))
    rows += [None, "", " \t ", "one", "ONE", "x" * 50_000, rows[3], rows[3]]
    rng.shuffle(rows)
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)] + [(None, "one"), (None, None), (5, "five"), (5, "six")]


def test_words_are_told_apart_like_splitting_does():
    texts = ["a  b", None, "", "b\x1ca", "A\n\x0bB", "ab", "a", "é É", "z" * 3_000_000 + " a", "a"]
    hashes, bounds = word_hashes(pa.array(texts))
    names = {}
    for i, text in enumerate(texts):
        got = hashes[bounds[i] : bounds[i + 1]].tolist()
        assert len(got) == len(_words(text))
        for word, h in zip(_words(text), got):
            assert names.setdefault(word, h) == h
    assert len(set(names.values())) == len(names)


def test_sets_of_short_texts():
    sizes = [len(s) for s in shingle_sets(pa.array(["a b c d", "a b", "", None, "a a a a a"]), 3)]
    assert sizes == [2, 1, 0, 0, 1]


@pytest.mark.parametrize(("seed", "n", "percent", "block"), [(1, 3, 90, 4096), (2, 5, 80, 4096), (3, 3, 80, 12)])
def test_classes_equal_those_of_all_pairs(spark, seed, n, percent, block):
    rows = _made_up_rows(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_id", F.lit("clash")).repartition(3)
    got = near_duplicate_classes(docs, n, percent, block_sets=block).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=str) == _classes(rows, n, percent)


def test_each_text_is_fetched_once_where_numbers_repeat(spark, monkeypatch):
    common = " ".join(f"w{i}" for i in range(100))
    rows = [(i % 3 or None, f"{common} number{i}") for i in range(90)]
    compared = []
    verify = near_duplicates._verified_links
    monkeypatch.setattr(near_duplicates, "_verified_links", lambda rows, *a: compared.append(rows.count()) or verify(rows, *a))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in got.collect()} == {1}
    assert compared == [90]


def test_a_split_group_of_unlike_texts_takes_few_rounds(spark, monkeypatch):
    texts = [" ".join(f"t{i // 2}w{j}" for j in range(50)) + f" end{i % 2}" for i in range(40)]  # 20 pairs of near copies
    names = [set_hash(s) for s in shingle_sets(pa.array(texts), 5)]
    rows = [(name, 1, 20, i % 20, text) for i, (name, text) in enumerate(zip(names, texts))]
    members = spark.createDataFrame(rows, "set_id long, cluster long, n_blocks long, block long, text string")
    stored, store = [], near_duplicates.store
    monkeypatch.setattr(near_duplicates, "store", lambda df, label: stored.append(label) or store(df, label))
    no_links = spark.createDataFrame([], "a long, b long")
    links = near_duplicates._links_across_blocks(members, no_links, 5, 80, block_sets=2).collect()
    assert {frozenset((r["a"], r["b"])) for r in links} == {frozenset(names[i : i + 2]) for i in range(0, 40, 2)}
    assert stored.count("queries") <= 4


def test_one_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, "x"), (1, text + " more", "y"), (2, "else", None), (4, None, "z"), (None, text, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 4, None}
    assert keep_one_of_each_class(docs.limit(0)).count() == 0


def test_counting_common_shingles_takes_little_more_than_the_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 50_000, 2000, np.uint64)) for _ in range(500)]
    names, counts = np.unique(np.concatenate(sets), return_counts=True)
    size = sum(s.nbytes for s in sets)
    tracemalloc.start()
    try:
        found = near_duplicates.held_by_many(sets, 30)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found[0].tolist() == names[counts >= 30].tolist()
    assert found[1].tolist() == counts[counts >= 30].tolist()
    assert peak < 2 * size
