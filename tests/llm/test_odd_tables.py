"""Every text operator on empty tables, on nulls, repeated rows and long texts, and beside columns that use its own names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from levy.llm import chat, exact_duplicates, mixing, near_duplicates, personal_data, quality, shards, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string"
PROSE = "the harbour office opens at nine and closes when the last boat of the evening has left its berth"
#: Invented rows: nulls in every column, repeated rows and numbers, ties, white space only, a text without any space.
ROWS = [
    (1, PROSE, "en", "a"), (1, PROSE, "en", "a"), (2, PROSE.upper(), "en", None), (3, None, None, None), (None, "", "en", "a"),
    (None, PROSE + " again", None, "b"), (4, " \n\t ", "en", "b"), (5, "x" * 300_000, "en", "b"), (5, "two words", "de", "b"),
    (6, "long text of many words " * 20_000, "en", "a"), (None, None, None, None),
]
#: Names that the operators use for columns of their own.
CLASHES = (
    "size", "n", "n_words", "kept", "keep_id", "digest", "shard", "target", "copies", "set_id", "component_id", "score",
    "_row", "_words", "_m", "_q", "_sha", "_kept", "_copy", "_rank", "_limits", "_doc", "_part", "_drop",
)


def _labels(spark):
    return spark.createDataFrame([(1, 1), (1, None), (2, 0), (None, 1), (5, 0)], "doc_id long, toxic int")


OPERATORS = {
    "exact duplicates": lambda docs, folder: exact_duplicates.deduplicate(docs, folder, 2),
    "personal data": lambda docs, folder: personal_data.find_personal_data(docs),
    "shards": lambda docs, folder: shards.shard_documents(docs, 4),
    "near duplicates": lambda docs, folder: near_duplicates.near_duplicate_classes(docs),
    "encoding": lambda docs, folder: tokens.encode_documents(docs, decoded=True),
    "quality": lambda docs, folder: quality.judge(docs),
    "toxicity": lambda docs, folder: toxicity.score_documents(docs, _labels(docs.sparkSession)),
}
FILTERS = {
    "quality": lambda docs, folder: quality.keep_good(docs),
    "exact duplicates": lambda docs, folder: exact_duplicates.drop_duplicates(docs, folder, 2),
    "near duplicates": lambda docs, folder: near_duplicates.keep_one_of_each_class(docs),
    "mixture": lambda docs, folder: mixing.mix_documents(docs),
}


def _with_clashes(docs):
    return docs.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHES])


def _sorted(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_each_document_gets_its_row(spark, tmp_path, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = _sorted(OPERATORS[name](docs, str(tmp_path / "a")))
    assert len(found) == len(ROWS)
    assert _sorted(OPERATORS[name](_with_clashes(docs), str(tmp_path / "b"))) == found
    assert OPERATORS[name](docs.limit(0), str(tmp_path / "c")).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_whole_rows(spark, tmp_path, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = FILTERS[name](docs, str(tmp_path / "a"))
    assert kept.columns == docs.columns
    beside = FILTERS[name](_with_clashes(docs), str(tmp_path / "b"))
    assert beside.columns == [*docs.columns, *CLASHES]
    assert {tuple(row) for row in beside.select(*CLASHES).distinct().collect()} == {tuple(f"own {c}" for c in CLASHES)}
    assert _sorted(beside.select(*docs.columns)) == _sorted(kept)
    assert FILTERS[name](docs.limit(0), str(tmp_path / "c")).count() == 0


def test_token_lengths_and_conversations_of_empty_and_odd_tables(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert sum(r["n_documents"] for r in tokens.length_table(_with_clashes(docs)).collect()) == len(ROWS)
    assert tokens.length_table(docs.limit(0)).count() == 0
    # Invented turns.
    turns = spark.createDataFrame(
        [(None, None, None, None), (1, 2, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, 0, "nobody", None)],
        "conv_id long, turn int, role string, text string",
    )
    clashing = turns.select("*", *[F.lit(0).alias(c) for c in ("at", "block", "turns", "cost", "begin", "end", "last", "run")])
    found = _sorted(chat.format_conversations(clashing))
    assert len(found) == 3 and found == _sorted(chat.format_conversations(turns))
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_a_million_spaces_encode():
    codec = tokens.codec(tokens.default_rank_file())
    for text in (" " * 1_000_000, "a" + " " * 700_000 + "b", "\n" * 20_000 + " x"):
        assert codec.decode(codec.encode(text)) == text.encode()
    for text in ("a" + " " * 20_000 + "b c", "\n" * 20_000 + " x", " " * 20_000, "ab" * 9000 + " " * 9000 + "\n"):
        assert codec.encode(text) == codec.plain.encode_ordinary(text)
