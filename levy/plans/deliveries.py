"""Runs over deliveries, where a file that is sent again replaces what it brought before.

A delivery is one arrival of a file.  Deliveries count in order of arrival; of
equal times the first one of a file comes before re-sent ones, and those go by
their number.  Each run stores what the last delivery of each of its files
holds, together with a note of the files it took.  Readers take a file's rows
from the newest run that has it, so everything from its earlier deliveries is
taken back at once, even by an empty or rejected file, and without rewriting.
Running totals are carried from run to run; a replaced file's share, stored
with it, is subtracted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.operators.assess import assess
from levy.operators.conform import READING_COLUMNS
from levy.operators.ordering import join_null_safe, materialize
from levy.operators.sinks import CommittedTables, fit_to_ledger
from levy.plans.context import lookups_for, readings_of, trimmed_category
from levy.plans.feed_sql import FEED_CTES
from levy.plans.runs import TAXES_COLUMNS, assessment_tables
from levy.session import fresh_dir
from levy.sources.feed import Feed, data_lines, input_files
from levy.sources.lookups import Lookups, broadcast_if_small
from levy.sources.tables import FEED_FILES, FEED_LINES, RESENT_FILES, RESENT_LINES, read_table

TOTALS_SCHEMA = "tax_year int, category string, n_rows bigint, total_tax decimal(28,2)"


@dataclass(frozen=True)
class Deliveries:
    """``files``: file_name, folder, landed_at, delivery_id (null for a file's first one).  ``lines``: file_name, delivery_id, line_no, line."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def first(cls, spark: SparkSession, tables_dir: str) -> "Deliveries":
        number = F.lit(None).cast("long").alias("delivery_id")
        files, lines = read_table(spark, tables_dir, FEED_FILES), read_table(spark, tables_dir, FEED_LINES)
        return cls(
            files.select("file_name", "folder", "landed_at", number), lines.select("file_name", number, "line_no", "line")
        )

    @classmethod
    def resent(cls, spark: SparkSession, tables_dir: str) -> "Deliveries":
        """Files sent again under their own name; names that never came before are ignored."""
        known = read_table(spark, tables_dir, FEED_FILES).select("file_name", "folder")
        files = read_table(spark, tables_dir, RESENT_FILES).join(broadcast_if_small(known), "file_name")
        files = files.select("file_name", "folder", "landed_at", "delivery_id")
        lines = read_table(spark, tables_dir, RESENT_LINES).join(broadcast_if_small(files.select("delivery_id", "file_name")), "delivery_id")
        return cls(files, lines.select("file_name", "delivery_id", "line_no", "line"))

    def union(self, other: "Deliveries") -> "Deliveries":
        return Deliveries(self.files.unionByName(other.files), self.lines.unionByName(other.lines))

    def last(self) -> "Deliveries":
        """The last delivery of each file only."""
        newest = self.files.groupBy("file_name").agg(F.max(F.struct(*_ORDER, "folder")).alias("d")).select("file_name", "d.*")
        newest = materialize(newest)
        kept = broadcast_if_small(newest.select("file_name", "delivery_id"))
        return Deliveries(newest, join_null_safe(self.lines, kept, ["file_name", "delivery_id"], "left_semi"))

    def feed(self) -> Feed:
        """As the feed of one run; each file must have one delivery."""
        return Feed(self.files.select("file_name", "folder", "landed_at"), self.lines.select("file_name", "line_no", "line"))


#: A missing number is smaller than any other.
_ORDER = ("landed_at", "delivery_id")


class ReplacingLedger:
    """What runs over deliveries have stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.store = CommittedTables(spark, f"{self.path}/committed")

    def run(self, number: int, deliveries: Deliveries, lookups: Lookups) -> None:
        """Store run ``number``, which took ``deliveries``; a run that is stored already changes nothing.

        Runs are numbered in the order in which their deliveries arrived.
        """
        batch = f"r{number:09d}"
        if self.store.is_committed(batch):
            return
        last = deliveries.last()
        taken = input_files(last.files).join(last.files.select("file_name", "delivery_id"), "file_name")
        tables = assessment_tables(last.feed(), lookups, f"{self.path}/scratch-{uuid.uuid4().hex[:12]}")
        replaced = None
        if number and not self.store.committed().isEmpty():
            replaced = self.current("file_totals").join(taken.select("file_name"), "file_name", "left_semi")
        before = self.store.read_newest("totals", TOTALS_SCHEMA)

        def totals(written: dict) -> DataFrame:
            changes = before.unionByName(written["file_totals"].drop("file_name"))
            if replaced is not None:
                back = [(-F.col(c)).alias(c) for c in ("n_rows", "total_tax")]
                changes = changes.unionByName(replaced.select("tax_year", "category", *back))
            return _total(changes, ["tax_year", "category"]).filter("n_rows > 0")

        share = ["file_name", "tax_year", "category"]
        self.store.write(batch, tables | {
            "deliveries": taken,
            "file_totals": lambda written: _total(
                written["taxes"].select(
                    "file_name", "tax_year", trimmed_category().alias("category"), F.lit(1).alias("n_rows"), F.col("tax").alias("total_tax")
                ),
                share,
            ),
            "totals": totals,
        })

    def _newest(self) -> DataFrame:
        return self.store.read_with_batch("deliveries").groupBy("file_name").agg(F.max(F.struct("batch", "delivery_id")).alias("d")).select(
            "file_name", "d.*"
        )

    def current(self, table: str) -> DataFrame:
        """Rows of ``table`` from each file's last delivery, with its ``delivery_id``."""
        return self.store.read_with_batch(table).join(broadcast_if_small(self._newest()), ["file_name", "batch"]).drop("batch")

    def totals(self) -> DataFrame:
        """Rows and tax per year and trimmed category after the newest run."""
        return self.store.read_newest("totals", TOTALS_SCHEMA)


def _total(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.coalesce(F.sum("total_tax"), F.lit(0)).cast("decimal(28,2)").alias("total_tax"),
    )


def ingest_resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored taxes after a run over all first deliveries and one over the re-sent files."""
    ledger, lookups = ReplacingLedger(spark, fresh_dir(spark, "deliveries")), lookups_for(spark, tables_dir)
    ledger.run(0, Deliveries.first(spark, tables_dir), lookups)
    ledger.run(1, Deliveries.resent(spark, tables_dir), lookups)
    columns = [c for c in TAXES_COLUMNS if c not in ("row_id", "file_name", "line_no")]
    return ledger.current("taxes").select("file_name", "line_no", "delivery_id", *columns)


def refresh_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored table of readings after two refreshes; the second one parses only files whose content changed."""
    path = fresh_dir(spark, "readings")
    first = Deliveries.first(spark, tables_dir)
    refresh(spark, path, first, 1)
    refresh(spark, path, first.union(Deliveries.resent(spark, tables_dir)), 2)
    return stored_readings(spark, path).select(*READING_COLUMNS, "refresh_no")


def stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings of every file from the refresh that parsed it last."""
    store = CommittedTables(spark, path)
    newest = store.read("parsed").groupBy("file_name").agg(F.max("refresh_no").alias("refresh_no"))
    return store.read("readings").join(broadcast_if_small(newest), ["file_name", "refresh_no"])


def refresh(spark: SparkSession, path: str, deliveries: Deliveries, number: int) -> None:
    """Bring the stored readings at ``path`` up to date with the last delivery of each file.

    A file is parsed again only if its (line_no, line) pairs differ from those
    it was parsed from.  Only deliveries that came since are compared.
    """
    store, batch = CommittedTables(spark, path), f"r{number:09d}"
    if store.is_committed(batch):
        return
    last = deliveries.last()
    files = last.files
    if not store.committed().isEmpty():
        parsed = store.read("parsed").groupBy("file_name").agg(F.max(F.struct("refresh_no", "delivery_id")).alias("p"))
        parsed = parsed.select("file_name", F.col("p.delivery_id").alias("old_id"), F.lit(True).alias("_known"))
        compared = materialize(files.join(parsed, "file_name", "left").filter("_known is null or not (delivery_id <=> old_id)"))
        changed = compared.filter("_known is null").select("file_name").union(_different(deliveries, compared.filter("_known")))
        files = files.join(broadcast_if_small(materialize(changed.distinct())), "file_name", "left_semi")
    lines = last.lines.join(broadcast_if_small(files.select("file_name")), "file_name", "left_semi")
    readings = readings_of(data_lines(files.select("file_name", "folder", "landed_at"), lines))
    store.write(batch, {
        "readings": readings.select(*READING_COLUMNS, F.lit(number).alias("refresh_no")),
        "parsed": files.select("file_name", "delivery_id", F.lit(number).alias("refresh_no")),
    })


def _different(deliveries: Deliveries, compared: DataFrame) -> DataFrame:
    """Names whose lines differ between deliveries ``old_id`` and ``delivery_id``."""
    def lines(number: str, side: int) -> DataFrame:
        wanted = broadcast_if_small(compared.select("file_name", F.col(number).alias("delivery_id")))
        found = join_null_safe(deliveries.lines, wanted, ["file_name", "delivery_id"], "left_semi")
        return found.select("file_name", "line_no", "line").distinct().withColumn("_side", F.lit(side))

    both = lines("old_id", 1).unionByName(lines("delivery_id", -1))
    return both.groupBy("file_name", "line_no", "line").agg(F.sum("_side").alias("_n")).filter("_n <> 0").select("file_name").distinct()


RUN_MINUTES = 10


def statistics_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, average, sum, minimum and maximum of all stored taxes at the end of each ten-minute run.

    A delivery counts from its run until the run that replaces it.  That span
    is cut into blocks of 1, 2, 4, ... runs, at most two of each size, and a
    run adds up the blocks it lies in.  So each delivery is summed up once,
    whatever the number of runs, and even minima and maxima can go down again.
    """
    deliveries = Deliveries.first(spark, tables_dir).union(Deliveries.resent(spark, tables_dir))
    runs_at = F.timestamp_seconds(F.ceil(F.unix_micros("landed_at") / F.lit(RUN_MINUTES * 60_000_000)) * (RUN_MINUTES * 60))
    named = F.concat_ws("/", F.coalesce(F.col("delivery_id").cast("string"), F.lit("")), "file_name")
    files = materialize(
        input_files(deliveries.files.withColumn("file_name", named)).join(
            deliveries.files.select(named.alias("file_name"), F.col("file_name").alias("name"), "delivery_id"), "file_name"
        ).withColumn("run_at", runs_at)
    )
    runs = materialize(_numbered(files.select("run_at").distinct()))
    of_delivery = _taxes_per_delivery(deliveries, named, files, lookups_for(spark, tables_dir))
    return _over_runs(files, runs, of_delivery)


def _numbered(runs: DataFrame) -> DataFrame:
    from levy.operators.ordering import rank_within

    return rank_within(runs, [], ["run_at"], "run")


def _taxes_per_delivery(deliveries: Deliveries, named: Column, files: DataFrame, lookups: Lookups) -> DataFrame:
    """Mergeable summary of each delivery's storable taxes, under its own name."""
    listed = files.select("file_name", F.lit("incoming").alias("folder"), "landed_at")
    lines = deliveries.lines.select(named.alias("file_name"), "line_no", "line")
    rows = fit_to_ledger(assess(readings_of(data_lines(listed, lines)), lookups)).filter("storable")
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count("tax_calculada").alias("n_taxes"), F.sum("tax_calculada").alias("sum_tax"),
        F.min("tax_calculada").alias("min_tax"), F.max("tax_calculada").alias("max_tax"),
    )


def _over_runs(files: DataFrame, runs: DataFrame, summaries: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    n_runs = runs.count()
    order = Window.partitionBy("name").orderBy(*_ORDER)  # the deliveries of one file
    spans = files.join(runs, "run_at").withColumn("until", F.coalesce(F.lead("run").over(order), F.lit(n_runs))).filter("run < until")
    blocks = []
    for size in range(max(n_runs, 1).bit_length()):
        first, end = F.ceil(F.col("run") / (1 << size)), F.floor(F.col("until") / (1 << size))
        blocks += [
            F.when((first < end) & (first % 2 == 1), F.struct(F.lit(size).alias("size"), first.alias("block"))),
            F.when((first < end) & (end % 2 == 1), F.struct(F.lit(size).alias("size"), (end - 1).alias("block"))),
        ]
    merged = [F.sum("total_rows").alias("total_rows"), F.sum("n_taxes").alias("n_taxes"), F.sum("sum_tax").alias("sum_tax"),
              F.min("min_tax").alias("min_tax"), F.max("max_tax").alias("max_tax")]
    of_block = spans.join(summaries, "file_name").withColumn("b", F.explode(F.array_compact(F.array(*blocks)))).groupBy("b").agg(*merged)
    sizes = F.array(*[F.struct(F.lit(s).alias("size"), F.floor(F.col("run") / (1 << s)).alias("block")) for s in range(max(n_runs, 1).bit_length())])
    found = runs.withColumn("b", F.explode(sizes)).join(of_block, "b", "left").groupBy("run_at").agg(*merged)
    return found.select(
        "run_at", F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        (F.col("sum_tax").cast("double") / F.nullif("n_taxes", F.lit(0))).alias("avg_tax"),
        F.col("sum_tax").cast("decimal(20,2)").alias("sum_tax"), "min_tax", "max_tax",
    )


# Reference SQL (DuckDB): the feed's tables are replaced by what the last deliveries hold; see levy.plans.feed_sql.
_DELIVERIES = """
WITH deliveries AS (
  SELECT file_name, folder, landed_at, CAST(NULL AS BIGINT) AS delivery_id FROM main.feed_files
  UNION ALL
  SELECT r.file_name, f.folder, r.landed_at, r.delivery_id FROM resent_files r JOIN main.feed_files f USING (file_name)
),
delivered_lines AS (
  SELECT file_name, CAST(NULL AS BIGINT) AS delivery_id, line_no, line FROM main.feed_lines
  UNION ALL SELECT r.file_name, r.delivery_id, l.line_no, l.line FROM resent_lines l JOIN resent_files r USING (delivery_id)
),
newest AS (
  SELECT * FROM deliveries
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC NULLS LAST) = 1
),
"""
_LAST = _DELIVERIES + """
feed_files AS (SELECT file_name, folder, landed_at FROM newest),
feed_lines AS (
  SELECT l.file_name, l.line_no, l.line FROM delivered_lines l
  JOIN newest n ON l.file_name = n.file_name AND l.delivery_id IS NOT DISTINCT FROM n.delivery_id
),
""" + FEED_CTES.strip().removeprefix("WITH ")
_FITS = "(abs(quantity) < 100000000 OR quantity IS NULL) AND (abs(tax) < 100000000 OR tax IS NULL)"
INGEST_RESENT_FILES_SQL = _LAST + f"""
SELECT file_name, line_no, n.delivery_id, batch_no, record_id, tax_year, category, tier, quantity, rate, floor_amount, cap_amount, tax
FROM assessed_corrected JOIN newest n USING (file_name) WHERE {_FITS}
"""
REFRESH_READINGS_SQL = _LAST + """
, parsed_from AS (
  SELECT file_name, line_no, line FROM main.feed_lines
), changed AS (
  SELECT DISTINCT file_name FROM (
    (SELECT * FROM feed_lines EXCEPT SELECT * FROM parsed_from) UNION ALL (SELECT * FROM parsed_from EXCEPT SELECT * FROM feed_lines))
)
SELECT file_name, line_no, record_id, tax_year, category, tier, quantity, CASE WHEN c.file_name IS NULL THEN 1 ELSE 2 END AS refresh_no
FROM readings LEFT JOIN changed c USING (file_name)
"""
STATISTICS_PER_RUN_SQL = _DELIVERIES + """
spans AS (
  SELECT *, concat(delivery_id, '/', file_name) AS named,
         to_timestamp(ceil(epoch_us(landed_at) / 600000000) * 600) AS run_at
  FROM deliveries WHERE folder = 'incoming' AND suffix(file_name, '.txt')
),
followed AS (SELECT *, lead(run_at) OVER (PARTITION BY file_name ORDER BY landed_at, delivery_id NULLS FIRST) AS until FROM spans),
feed_files AS (SELECT named AS file_name, folder, landed_at FROM spans),
feed_lines AS (SELECT concat(delivery_id, '/', file_name) AS file_name, line_no, line FROM delivered_lines),
""" + FEED_CTES.strip().removeprefix("WITH ") + f"""
, stored AS (
  SELECT f.run_at, f.until, a.tax FROM assessed_corrected a JOIN followed f ON a.file_name = f.named WHERE {_FITS}
)
SELECT CAST(r.run_at AS TIMESTAMP) AS run_at, count(s.run_at) AS total_rows, CAST(sum(s.tax) AS DOUBLE) / nullif(count(s.tax), 0) AS avg_tax,
       sum(s.tax) AS sum_tax, min(s.tax) AS min_tax, max(s.tax) AS max_tax
FROM (SELECT DISTINCT run_at FROM spans) r
LEFT JOIN stored s ON s.run_at <= r.run_at AND (s.until IS NULL OR s.until > r.run_at)
GROUP BY r.run_at
"""
