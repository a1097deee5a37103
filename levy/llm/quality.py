"""Quality rules: a few fixed ones, and limits that each language and source sets for itself.

A document is compared with others of its language and source.  For each
measure a mergeable quantile sketch per group gives the median and the lower
quartile, and the limit lies several times their distance above the median.
The measures are ones in which ordinary texts differ a little among
themselves, so the spread of a group says what is ordinary there.  Junk has
high shares, so it moves neither quantile far until it makes up half of a
group.  The fewer documents a group has, the more the limit of its language
counts, and for small languages that of the whole table; these come from the
merged sketches.  Texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.llm.tables import broadcast_if_small, read_table, store
from levy.operators.ordering import join_null_safe

_SPACE = r"[ \t\n\x0B\f\r]+"
_SYMBOLS = "[#*$%&|<>]"
_MARKS = r"[^\p{L}\p{M}\p{N}\s]"

#: Measure -> least distance of its limit from the group's median, for groups whose texts are all alike.
#: Shares of a document's characters that are neither letters nor digits, and that are capitals; how few
#: different words it has for its length (0: all different, 1: all the same).
MEASURES = {"mark_share": 0.02, "capital_share": 0.02, "sameness": 0.05}
#: The limit lies this many times the distance from lower quartile to median above the median.
WIDTHS = 16.0
#: The limit of the wider group counts as much as this many documents of the group itself.
WIDER_WEIGHT = 20


def split_words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0)).cast("double")


def _with_measures(docs: DataFrame) -> DataFrame:
    """Adds ``_words``, counts ``_m`` and shares ``_shares``, which cost one reading of the text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    counted = docs.withColumn("_words", split_words(F.col("text"))).withColumn("_lines", lines).withColumn(
        "_m",
        F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.size(F.array_distinct("_words")).cast("long").alias("n_different"),
            F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(_MARKS)).cast("long").alias("n_marks"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        ),
    ).drop("_lines")
    # With a single word both logarithms are 0 and the share is 0.
    variety = _share(F.log(F.greatest(F.col("_m.n_different"), F.lit(1))), F.log(F.greatest(F.col("_m.n_words"), F.lit(1))))
    return counted.withColumn(
        "_shares",
        F.struct(
            _share(F.col("_m.n_marks"), F.col("_m.word_chars")).alias("mark_share"),
            _share(F.col("_m.n_capitals"), F.col("_m.word_chars")).alias("capital_share"),
            F.when(F.col("_m.n_words") > 1, 1 - variety).otherwise(F.lit(0.0)).alias("sameness"),
        ),
    )


def repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that occur at least twice in the text.

    Windows are told apart by a 64-bit hash of their words' hashes.  Sorting
    them with their positions puts equal ones side by side, so long texts
    cost n log n.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        later = [F.slice(h, i, F.greatest(F.size(h) - 4, F.lit(0))) for i in range(1, 6)]
        both = F.arrays_zip(*[x.alias(f"w{i}") for i, x in enumerate(later)])
        return F.transform(both, lambda w: F.xxhash64(w))

    def covered(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        n = F.size(ranked)
        beside = F.arrays_zip(
            ranked.alias("own"),
            F.concat(F.array(F.lit(None).cast("long")), F.slice(ranked["h"], 1, n - 1)).alias("left"),
            F.concat(F.slice(ranked["h"], 2, n - 1), F.array(F.lit(None).cast("long"))).alias("right"),
        )
        same = F.filter(beside, lambda x: (x["own"]["h"] == x["left"]) | (x["own"]["h"] == x["right"]))
        at = F.array_sort(F.transform(same, lambda x: x["own"]["i"]))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        # Windows come in order; each adds the words beyond the end of those before.
        return F.aggregate(
            at, start,
            lambda s, i: F.struct((s["n"] + i + 5 - F.greatest(s["end"], i)).alias("n"), (i + 5).alias("end")),
            lambda s: s["n"],
        )

    found = _let(_let(hashes, windows), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))
    return F.when(F.size(words) < 6, F.lit(0).cast("long")).otherwise(found)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def learn_limits(measured: DataFrame) -> DataFrame:
    """(lang, source, one limit per measure) for every language and source in ``measured``."""
    groups = store(
        measured.filter("_m.n_words > 0").groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.col(f"_shares.{m}")).alias(m) for m in MEASURES]
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    languages, overall = groups.groupBy("lang").agg(*merged), groups.agg(*merged)

    def limits(table: DataFrame, keys: list[str], name: str) -> DataFrame:
        def limit(measure: str, least: float) -> Column:
            low, median = (F.kll_sketch_get_quantile_double(F.col(measure), F.lit(q)) for q in (0.25, 0.5))
            return (median + F.greatest((median - low) * WIDTHS, F.lit(least))).alias(measure)

        return table.filter(F.col("n").isNotNull()).select(
            *keys, F.struct(F.col("n"), *[limit(m, least) for m, least in MEASURES.items()]).alias(name)
        )

    def blended(measure: str, narrow: Column, wide: Column) -> Column:
        return (narrow["n"] * narrow[measure] + WIDER_WEIGHT * wide) / (narrow["n"] + WIDER_WEIGHT)

    own = join_null_safe(limits(groups, ["lang", "source"], "_own"), limits(languages, ["lang"], "_lang"), ["lang"])
    every = own.crossJoin(F.broadcast(limits(overall, [], "_all")))  # one row
    chosen = [blended(m, F.col("_own"), blended(m, F.col("_lang"), F.col(f"_all.{m}"))).alias(m) for m in MEASURES]
    return store(every.select("lang", "source", F.struct(*chosen).alias("_limits")), "quality-limits")


def _with_repeats(measured: DataFrame) -> DataFrame:
    return measured.withColumn("_repeats", repeated_words(F.col("_words"))).drop("_words")


def _with_verdict(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Measured documents with the counts and verdicts in one column ``_q``."""
    judged = join_null_safe(measured, broadcast_if_small(limits), ["lang", "source"], "left")
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.coalesce(F.col(f"_shares.{m}") <= F.col(f"_limits.{m}"), F.lit(True))
    n_words, repeats = F.col("_m.n_words"), F.col("_repeats")
    decided = judged.withColumn("_failed", (n_words < 10) | (100 * repeats > 20 * n_words))
    counts = [F.col(f"_m.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")]
    verdict = [F.col("_failed").alias("base_failed"), (~F.col("_failed") & within).alias("kept")]
    return decided.withColumn("_q", F.struct(*counts, repeats.alias("n_repeat_words"), *verdict))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.

    ``base_failed``: fewer than 10 words, or more than 20 % of them in
    repeated five-word windows.  ``kept``: not failed, and no measure above
    the limit of the document's language and source.  Null and empty texts
    fail.  Null languages and sources form groups of their own.

    Texts are read once; limits and verdicts come from the stored counts.
    """
    counted = store(_with_repeats(_with_measures(docs.select("doc_id", "lang", "source", "text"))).drop("text"), "quality-counts")
    return _with_verdict(counted, learn_limits(counted)).select("doc_id", "_q.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`judge` rejects.

    Texts are read twice, for the limits and for the verdicts, so that they
    needn't be stored in between.
    """
    limits = learn_limits(_with_measures(docs.select("lang", "source", "text")))
    rows = docs.select("lang", "source", "text", F.struct("*").alias("_row"))
    return _with_verdict(_with_repeats(_with_measures(rows)), limits).filter("_q.kept").select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read_table(spark, tables_dir, "documents"))


#: The counts and the fixed rules; the limits learned from sketches have no SQL here.
QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS r, doc_id, coalesce(text, '') AS t, regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+') AS w
    FROM documents
), words AS (
    SELECT r, generate_subscripts(w, 1) AS i, unnest(w) AS x FROM texts
), windows AS (
    SELECT r, i, lead(x, 4) OVER after AS fifth,
           concat_ws(' ', x, lead(x, 1) OVER after, lead(x, 2) OVER after, lead(x, 3) OVER after, lead(x, 4) OVER after) AS g
    FROM words WINDOW after AS (PARTITION BY r ORDER BY i)
), repeated AS (
    SELECT r, i FROM windows WHERE fifth IS NOT NULL QUALIFY count(*) OVER (PARTITION BY r, g) > 1
), covered AS (
    SELECT r, count(DISTINCT i + k) AS n FROM repeated, range(5) o(k) GROUP BY r
), counts AS (
    SELECT doc_id, len(w) AS n_words, length(array_to_string(w, '')) AS word_chars,
           len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
           len(list_filter(string_split(t, chr(10)), lambda l: regexp_matches(l, '[^ \t\n\x0B\f\r]')))
           - len(list_distinct(list_filter(string_split(t, chr(10)), lambda l: regexp_matches(l, '[^ \t\n\x0B\f\r]')))) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (r)
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM counts
"""
