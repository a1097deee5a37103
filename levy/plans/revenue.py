"""What is owed per record, and what the revenue looked like at any month's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levy.functions.keys import is_mergeable_key, record_key, utc_date
from levy.operators.assess import assess
from levy.operators.ordering import materialize
from levy.plans.context import assessed, feed_readings, lookups_for
from levy.plans.feed_sql import FEED_CTES
from levy.plans.ledger import RESTATEMENT_REPORT_SQL, read_ledger
from levy.plans.reports import DEDUPE_READINGS_SQL, dedupe_readings, record_group
from levy.policy import CORRECTED
from levy.sources.feed import Feed, input_files
from levy.sources.lookups import broadcast_if_small


def record_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: the tax stored by all earlier runs, the tax due, and the balance to charge or refund.

    The tax due is that of the latest delivered reading or, for a record no
    longer delivered, of its first ledger row.  Both sides shrink to one row
    per record before they meet, and each record is assessed once.
    """
    lookups = lookups_for(spark, tables_dir, CORRECTED)
    delivered = (
        feed_readings(spark, tables_dir)
        .withColumn("record_key", record_key(F.col("record_id")))
        .filter(is_mergeable_key(F.col("record_key")))
        .groupBy("record_key")
        .agg(F.max(F.struct("landed_at", "file_name", "line_no", "tax_year", "category", "tier", "quantity")).alias("_new"))
    )
    stored = (
        read_ledger(spark, tables_dir)
        .withColumn("record_key", record_key(F.col("registro_id")))
        .filter(is_mergeable_key(F.col("record_key")))
        .groupBy("record_key")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("tax_calculada").alias("_tax"),
            F.min(F.struct("id", "anio", "destino", "estrato", "consumo")).alias("_old"),
        )
    )
    in_feed = F.col("_new").isNotNull()

    def either(new: str, old: str):
        return F.when(in_feed, F.col(f"_new.{new}")).otherwise(F.col(f"_old.{old}")).alias(new)

    records = delivered.join(stored, "record_key", "full_outer").select(
        "record_key",
        F.when(in_feed, "feed").otherwise("ledger").alias("source"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_stored"),
        F.coalesce("_tax", F.lit(0)).cast("decimal(20,2)").alias("stored_tax"),
        either("tax_year", "anio"), either("category", "destino"), either("tier", "estrato"),
        either("quantity", "consumo").cast("decimal(18,2)").alias("quantity"),
    )
    return assess(records, lookups).select(
        "record_key", "source", "n_stored", "stored_tax", F.col("tax").alias("due_tax"),
        (F.col("tax") - F.col("stored_tax")).cast("decimal(21,2)").alias("balance"),
    )


def revenue_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and tax per tax year as known at the end of each month with a delivery.

    A record counts with its latest reading delivered by then.  Each record is
    reduced to its last reading per month; where that replaces an earlier one,
    the old tax year loses what the new one gains.  Only these changes, summed
    by month and year, are carried forward to later months.
    """
    month = F.trunc(utc_date(F.col("landed_at")), "month")
    months = input_files(Feed.read(spark, tables_dir).feed_files).select(month.alias("month")).distinct()
    last = F.lit(months.agg(F.max("month")).first()[0]).cast("date")
    latest = (
        assessed(spark, tables_dir, CORRECTED)
        .groupBy(record_group(record_key(F.col("record_id"))).alias("record"), month.alias("since"))
        .agg(F.max(F.struct("landed_at", "file_name", "line_no", "tax_year", "tax")).alias("new"))
        .withColumn("old", F.lag("new").over(Window.partitionBy("record").orderBy("since")))
    )

    def change(reading: str, sign: int):
        tax = F.coalesce(F.col(f"{reading}.tax"), F.lit(0)).cast("decimal(18,2)") * F.lit(sign)
        return F.when(F.col(reading).isNotNull(), F.struct(
            F.col(f"{reading}.tax_year").alias("tax_year"), F.lit(sign).alias("n"), tax.cast("decimal(18,2)").alias("tax"),
        ))

    changes = (
        latest.select("since", F.explode(F.array_compact(F.array(change("new", 1), change("old", -1)))).alias("c"))
        .groupBy("since", "c.tax_year")
        .agg(F.sum("c.n").alias("n"), F.sum("c.tax").alias("tax"))
    )
    return (
        changes.select(
            F.explode(F.sequence("since", last, F.expr("interval 1 month"))).alias("month"), "tax_year", "n", "tax"
        )
        .join(months, "month", "left_semi")
        .groupBy("month", "tax_year")
        .agg(F.sum("n").alias("n_readings"), F.sum("tax").cast("decimal(28,2)").alias("total_tax"))
        .filter(F.col("n_readings") > 0)
    )


#: Factors on all rates, in thousandths.
LEAST_FACTOR, MOST_FACTOR = 1000, 2000


def revenue_target(spark: SparkSession, tables_dir: str, percent: int = 5) -> DataFrame:
    """Per tax year the smallest factor on all rates, in steps of 0.001 up to 2, that brings ``percent`` more revenue.

    Floors and caps stay, so revenue grows unevenly and may even fall.  Each
    reading is at its floor up to some factor and at its cap from another one
    on.  Sums of such turning points give every factor's revenue, but for the
    rounding of single taxes.  Only the few factors that rounding leaves in
    doubt are then computed reading by reading.
    """
    kept = materialize(
        assess(dedupe_readings(spark, tables_dir), lookups_for(spark, tables_dir, CORRECTED))
        .filter("tax_year is not null and tax is not null").select("tax_year", "base", "floor_amount", "cap_amount", "tax")
    )
    known = materialize(kept.groupBy("tax_year").agg(F.count(F.lit(1)).alias("n_readings"), F.sum("tax").alias("revenue")))
    target = F.col("revenue") * F.lit(100 + percent)
    unsure = F.col("n_rounded") / 2  # hundredths of 0.01: half a cent for each rounded tax, times 100
    judged = _revenue_by_factor(kept).join(broadcast_if_small(known), "tax_year").select(
        "tax_year", "factor", "revenue",
        (F.col("about") * 100 + unsure >= target).alias("maybe"), (F.col("about") * 100 - unsure >= target).alias("surely"),
    )
    sure = judged.groupBy("tax_year").agg(F.min(F.when(F.col("surely"), F.col("factor"))).alias("first"))
    doubtful = materialize(
        judged.join(sure, "tax_year").filter("maybe and (first is null or factor <= first)").select("tax_year", "factor")
    )
    base = F.col("base") * F.col("factor").cast("decimal(4,0)") * F.lit("0.001").cast("decimal(3,3)")
    tax = F.when(base < F.col("floor_amount"), F.col("floor_amount")).when(base > F.col("cap_amount"), F.col("cap_amount")).otherwise(F.round(base, 2))
    exact = kept.join(broadcast_if_small(doubtful), "tax_year").groupBy("tax_year", "factor").agg(F.sum(tax).alias("new_revenue"))
    reached = exact.join(broadcast_if_small(known), "tax_year").filter(F.col("new_revenue") * 100 >= target)
    found = reached.groupBy("tax_year").agg(F.min(F.struct("factor", "new_revenue")).alias("f"))
    return known.join(found, "tax_year", "left").select(
        "tax_year", "n_readings", F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        (F.col("f.factor") / 1000).cast("decimal(4,3)").alias("factor"), F.col("f.new_revenue").cast("decimal(28,2)").alias("new_revenue"),
    )


def _revenue_by_factor(taxed: DataFrame) -> DataFrame:
    """(tax_year, factor, about, n_rounded): revenue before rounding, and how many taxes are rounded."""
    base, floor, cap = F.col("base"), F.col("floor_amount"), F.col("cap_amount")
    end = F.lit(MOST_FACTOR + 1)

    def first(amount: Column, beyond: bool) -> Column:
        """The first factor that takes a positive base to the amount, or beyond it."""
        about = F.least(F.floor(amount * 1000 / F.nullif(base, F.lit(0))), end).cast("long")
        options = [about + i for i in (-1, 0, 1)]
        there = [(base * k > amount * 1000) if beyond else (base * k >= amount * 1000) for k in options]
        found = F.when(there[0], options[0]).when(there[1], options[1]).when(there[2], options[2]).otherwise(about + 2)
        return F.least(F.greatest(found, F.lit(LEAST_FACTOR)), end)

    start = F.lit(LEAST_FACTOR).cast("long")
    # A base that isn't positive stays below any floor, and no cap is below it.
    leaves_floor = F.when(floor.isNull(), start).when(base > 0, first(floor, False)).when(base < floor, end).otherwise(start)
    meets_cap = F.when(cap.isNotNull() & (base > 0), F.greatest(first(cap, True), leaves_floor)).otherwise(end)
    nothing = F.lit(0).cast("decimal(18,2)")

    def turn(factor: Column, fixed: Column, grows: int) -> Column:
        return F.struct(
            factor.cast("long").alias("factor"), F.coalesce(fixed, nothing).cast("decimal(18,2)").alias("fixed"),
            (base * grows).cast("decimal(28,8)").alias("growing"), F.lit(grows).alias("n"),
        )

    turns = F.array(
        turn(start, F.when(leaves_floor > start, floor), 0), turn(leaves_floor, F.when(leaves_floor > start, -floor), 1),
        turn(meets_cap, F.when(meets_cap < end, cap), -1),
    )
    steps = taxed.select("tax_year", F.explode(turns).alias("t")).groupBy("tax_year", "t.factor").agg(
        *[F.sum(f"t.{c}").alias(c) for c in ("fixed", "growing", "n")]
    )
    factors = taxed.select("tax_year").distinct().withColumn("factor", F.explode(F.sequence(start, F.lit(MOST_FACTOR).cast("long"))))
    so_far = Window.partitionBy("tax_year").orderBy("factor")  # one row per factor
    summed = factors.join(steps, ["tax_year", "factor"], "left").select(
        "tax_year", "factor", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("fixed", "growing", "n")]
    )
    about = F.col("fixed").cast("double") + F.col("growing").cast("double") * F.col("factor") / 1000
    # Doubles carry 15 digits; what they may be off by is added to the taxes in doubt.
    return summed.select("tax_year", "factor", about.alias("about"), (F.col("n") + 1 + F.abs(about) / 1e9).alias("n_rounded"))


# Reference SQL (DuckDB) for the jobs above.
_KEY = "lower(trim({}, ' '))"
_USABLE = "coalesce({0} <> '' AND {0} <> '00000000-0000-0000-0000-000000000000', false)"
_FEED_KEY, _LEDGER_KEY = _KEY.format("record_id"), _KEY.format("registro_id")
RECORD_SETTLEMENT_SQL = FEED_CTES + f"""
, delivered AS (
  SELECT k, tax FROM (
    SELECT {_FEED_KEY} AS k, tax,
           row_number() OVER (PARTITION BY {_FEED_KEY} ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
    FROM assessed_corrected WHERE {_USABLE.format(_FEED_KEY)}) WHERE rn = 1),
stored AS (
  SELECT {_LEDGER_KEY} AS k, count(*) AS n, coalesce(sum(tax_calculada), 0) AS tax, arg_min(row(corrected_tax), id) AS first_due
  FROM ({RESTATEMENT_REPORT_SQL}) WHERE {_USABLE.format(_LEDGER_KEY)} GROUP BY 1),
settled AS (
  SELECT coalesce(d.k, s.k) AS record_key, CASE WHEN d.k IS NULL THEN 'ledger' ELSE 'feed' END AS source,
         CAST(coalesce(s.n, 0) AS BIGINT) AS n_stored, CAST(coalesce(s.tax, 0) AS DECIMAL(20,2)) AS stored_tax,
         CASE WHEN d.k IS NULL THEN s.first_due[1] ELSE d.tax END AS due_tax
  FROM delivered d FULL JOIN stored s ON d.k = s.k)
SELECT *, CAST(due_tax - stored_tax AS DECIMAL(21,2)) AS balance FROM settled
"""
REVENUE_AS_KNOWN_SQL = FEED_CTES + f"""
, months AS (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS month FROM input_files),
known AS (
  SELECT m.month, a.tax_year, a.tax, {_USABLE.format(_FEED_KEY)} AS usable,
         row_number() OVER (PARTITION BY m.month, {_FEED_KEY} ORDER BY a.landed_at DESC, a.file_name DESC, a.line_no DESC) AS rn
  FROM months m JOIN assessed_corrected a ON CAST(date_trunc('month', a.landed_at) AS DATE) <= m.month)
SELECT month, tax_year, CAST(count(*) AS BIGINT) AS n_readings, CAST(coalesce(sum(tax), 0) AS DECIMAL(28,2)) AS total_tax
FROM known WHERE rn = 1 OR NOT usable GROUP BY month, tax_year
"""
REVENUE_TARGET_SQL = DEDUPE_READINGS_SQL.replace(FEED_CTES, FEED_CTES + ", kept AS (") + """)
, taxed AS (
  SELECT a.tax_year, a.base, a.floor_amount, a.cap_amount FROM assessed_corrected a JOIN kept USING (file_name, line_no)
  WHERE a.tax_year IS NOT NULL AND a.tax IS NOT NULL
), by_factor AS (
  SELECT tax_year, f AS factor, count(*) AS n, sum(CASE WHEN b < floor_amount THEN floor_amount WHEN b > cap_amount THEN cap_amount
         ELSE CAST(round(b, 2) AS DECIMAL(18,2)) END) AS revenue
  FROM (SELECT t.*, f, CAST(base * CAST(f AS DECIMAL(4,0)) AS DECIMAL(34,8)) * 0.001 AS b FROM taxed t, range(1000, 2001) r(f))
  GROUP BY 1, 2
), reached AS (
  SELECT x.tax_year, min(x.factor) AS factor FROM by_factor x JOIN by_factor o ON o.tax_year = x.tax_year AND o.factor = 1000
  WHERE x.revenue * 100 >= o.revenue * 105 GROUP BY 1
)
SELECT o.tax_year, o.n, o.revenue, CAST(r.factor / 1000 AS DECIMAL(4,3)) AS factor, n.revenue AS new_revenue
FROM by_factor o LEFT JOIN reached r USING (tax_year) LEFT JOIN by_factor n ON n.tax_year = r.tax_year AND n.factor = r.factor
WHERE o.factor = 1000
"""
