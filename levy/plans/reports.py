"""Revenue, control and data-quality reports over assessed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levy.functions.keys import UUID_PATTERN, hours_between, is_mergeable_key, period_from_name, record_key, utc_date
from levy.functions.numbers import exact_quantity, integer_part
from levy.functions.text import ascii_trim, strip_leading_bom, strip_trailing_cr
from levy.operators.assess import assess_both, with_bounds
from levy.operators.conform import READING_COLUMNS
from levy.operators.ordering import exact_quantiles, join_null_safe, materialize, running_max, running_totals, with_previous
from levy.plans.context import assessed, feed_data_lines, feed_readings, lookups_for, trimmed_category
from levy.plans.feed_sql import FEED_CTES, READING_COLS
from levy.policy import AS_WRITTEN, CORRECTED
from levy.sources.feed import Feed, data_lines, input_files, parsed_fields, tasks_for_lines
from levy.sources.lookups import RawLookups, broadcast_if_small, clean_caps, clean_floors, clean_rates
from levy.sources.tables import FEED_LINES, TAX_LEDGER, read_table

SUM2 = "decimal(20,2)"
SUM28 = "decimal(28,2)"


def _zero(t: str):
    return F.lit(0).cast(t)


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and rounded tax total per (file, batch): the figures each load is checked against."""
    rows = assessed(spark, tables_dir, CORRECTED)
    return rows.groupBy("file_name", "batch_no").agg(
        F.count(F.lit(1)).alias("count_records"),
        F.coalesce(F.sum("tax"), _zero(SUM2)).cast(SUM2).alias("sum_tax"),
    )


def per_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted file: readings, null taxes, and sum/min/max of the taxes."""
    rows = assessed(spark, tables_dir, CORRECTED)
    return rows.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("tax").isNull(), 1)).alias("n_null_tax"),
        F.sum("tax").cast(SUM2).alias("sum_tax"),
        F.min("tax").alias("min_tax"),
        F.max("tax").alias("max_tax"),
    )


def cumulative_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running readings and tax as files arrive (landed_at, then file_name)."""
    rows = assessed(spark, tables_dir, CORRECTED)
    per_file = rows.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("file_rows"),
        F.coalesce(F.sum("tax"), _zero(SUM2)).cast("decimal(22,2)").alias("file_tax"),
    )
    out = running_totals(per_file, ["landed_at", "file_name"], ["file_rows", "file_tax"])
    return out.select(
        "file_name", "landed_at", "file_rows", F.col("file_tax").cast(SUM2).alias("file_tax"),
        F.col("cum_file_rows").alias("cum_rows"), F.col("cum_file_tax").cast("decimal(22,2)").alias("cum_tax"),
    )


def _category_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn("category", trimmed_category())


def tax_by_category_year_of(rows: DataFrame) -> DataFrame:
    return _category_year(rows).groupBy("tax_year", "category").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.coalesce(F.sum("quantity"), _zero(SUM28)).cast(SUM28).alias("total_quantity"),
        F.coalesce(F.sum("tax"), _zero(SUM28)).cast(SUM28).alias("total_tax"),
        F.count(F.when(F.col("tax").isNull(), 1)).alias("n_null_tax"),
    )


def tax_by_category_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, quantity and tax per year and trimmed category."""
    return tax_by_category_year_of(assessed(spark, tables_dir, CORRECTED))


def _both(spark: SparkSession, tables_dir: str) -> DataFrame:
    corrected = lookups_for(spark, tables_dir, CORRECTED)
    original = lookups_for(spark, tables_dir, AS_WRITTEN)
    return assess_both(feed_readings(spark, tables_dir), corrected, original)


def bound_branch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each bound decided the tax, per year and category, under both rule sets.

    One aggregation computes the counts of both rule sets; ``stack`` then
    turns each group into one row per rule set.
    """
    both = _category_year(_both(spark, tables_dir))

    def n(cond):
        return F.count(F.when(cond, 1))

    c, w = F.col("branch_corrected"), F.col("branch_as_written")
    zeroed = (w == "cap") & ~F.col("cap_found_as_written")
    counts = both.groupBy("tax_year", "category").agg(
        n(c == "within").alias("c_within"), n(c == "floor").alias("c_floored"), n(c == "cap").alias("c_capped"),
        F.lit(0).cast("long").alias("c_zeroed"), n(c == "null").alias("c_null"),
        n(w == "within").alias("w_within"), n(w == "floor").alias("w_floored"),
        n((w == "cap") & ~zeroed).alias("w_capped"), n(zeroed).alias("w_zeroed"), n(w == "null").alias("w_null"),
    )
    stacked = counts.selectExpr(
        "tax_year", "category",
        "stack(2, 'corrected', c_within, c_floored, c_capped, c_zeroed, c_null, "
        "'as_written', w_within, w_floored, w_capped, w_zeroed, w_null) "
        "AS (preset, n_within, n_floored, n_capped, n_zeroed, n_null)",
    )
    return stacked.select("preset", "tax_year", "category", "n_within", "n_floored", "n_capped", "n_zeroed", "n_null")


def preset_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax under both rule sets per year and category, and how many readings differ."""
    both = _category_year(_both(spark, tables_dir))
    differ = ~F.col("tax_corrected").eqNullSafe(F.col("tax_as_written"))
    return (
        both.groupBy("tax_year", "category")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.coalesce(F.sum("tax_corrected"), _zero(SUM28)).cast(SUM28).alias("tax_corrected"),
            F.coalesce(F.sum("tax_as_written"), _zero(SUM28)).cast(SUM28).alias("tax_as_written"),
            F.count(F.when(differ, 1)).alias("n_differ"),
        )
        .withColumn("difference", (F.col("tax_as_written") - F.col("tax_corrected")).cast("decimal(29,2)"))
    )


def residential_tier_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residential revenue by year and tier, with how many readings found a non-zero rate."""
    rows = assessed(spark, tables_dir, CORRECTED).filter(trimmed_category() == "Residencial")
    return rows.groupBy("tax_year", "tier").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("rate_found") & (F.col("rate") != 0), 1)).alias("n_rated"),
        F.coalesce(F.sum("tax"), _zero(SUM28)).cast(SUM28).alias("total_tax"),
        F.avg(F.col("rate").cast("double")).alias("avg_rate"),
    )


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax per category and year against the same category the year before."""
    totals = (
        tax_by_category_year(spark, tables_dir)
        .filter(F.col("tax_year").isNotNull() & F.col("category").isNotNull())
        .select("category", "tax_year", "total_tax")
    )
    prev = totals.select(
        "category", (F.col("tax_year") + 1).alias("tax_year"), F.col("total_tax").alias("prev_tax")
    )
    change = (F.col("total_tax") - F.col("prev_tax")).cast("decimal(29,2)")
    return (
        totals.join(prev, ["category", "tax_year"], "left")
        .withColumn("change", change)
        .withColumn(
            "pct_change",
            F.when(F.col("prev_tax") != 0, F.col("change").cast("double") / F.col("prev_tax").cast("double")),
        )
        .select("category", "tax_year", "total_tax", "prev_tax", "change", "pct_change")
    )


def top_assessments(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k largest taxes of each year (ties broken by file and line).

    ``row_number() <= k`` lets Spark cut each partition to its own top k per
    year before the shuffle, so a year holding most rows moves only k rows
    per task.
    """
    rows = assessed(spark, tables_dir, CORRECTED).filter(F.col("tax").isNotNull() & F.col("tax_year").isNotNull())
    w = Window.partitionBy("tax_year").orderBy(F.col("tax").desc(), "file_name", "line_no")
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("tax_year", "rank", "file_name", "line_no", "record_id", "category", "tax")
    )


def quantity_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of quantity per year and trimmed category."""
    rows = _category_year(feed_readings(spark, tables_dir))
    return exact_quantiles(
        rows, ["tax_year", "category"], "quantity", {"q1": 0.25, "median": 0.5, "q3": 0.75},
        tie_break=["file_name", "line_no"],
    )


def quantity_outliers(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Readings whose quantity lies more than ``threshold`` MADs from its group median."""
    group = ["tax_year", "_group_category"]
    rows = materialize(
        feed_readings(spark, tables_dir)
        .filter(F.col("quantity").isNotNull())
        .withColumn("_group_category", trimmed_category())
        .select("file_name", "line_no", "tax_year", "_group_category", "quantity")
    )
    medians = exact_quantiles(rows, group, "quantity", {"median": 0.5}, ["file_name", "line_no"]).drop("n")
    dev = join_null_safe(rows, medians, group).withColumn(
        "_dev", F.abs(F.col("quantity").cast("double") - F.col("median"))
    )
    mads = exact_quantiles(dev, group, "_dev", {"mad": 0.5}, ["file_name", "line_no"]).drop("n")
    scored = join_null_safe(dev, mads, group).withColumn("score", F.col("_dev") / F.col("mad"))
    return scored.filter((F.col("mad") > 0) & (F.col("score") > threshold)).select(
        "file_name", "line_no", "quantity", "median", "mad", "score"
    )


def lookup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that readings sought in the corrected lookups and did not find.

    Each reading yields up to three missing keys (rate, floor, cap), exploded
    and counted in one aggregation, so the readings are produced once.
    """
    lookups = lookups_for(spark, tables_dir, CORRECTED)
    capped = lookups.caps.select(F.col("category").alias("_cat")).distinct().withColumn("_has_cap", F.lit(True))
    rows = (
        with_bounds(feed_readings(spark, tables_dir), lookups)
        .withColumn("_cat", trimmed_category())
        .join(broadcast_if_small(capped), "_cat", "left")
    )
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")

    def key(lookup, year, category, tier):
        return F.struct(F.lit(lookup).alias("lookup"), year.alias("tax_year"), category.alias("category"), tier.alias("tier"))

    missing = F.array(
        F.when(~F.col("rate_found"), key("rates", null_int, F.col("_cat"), F.col("tier"))),
        F.when(~F.col("floor_found"), key("floors", F.col("tax_year"), null_str, null_int)),
        F.when(~F.col("cap_found") & F.col("_has_cap").isNotNull(), key("caps", F.col("tax_year"), F.col("_cat"), null_int)),
    )
    sought = rows.select(F.explode(F.filter(missing, lambda k: k.isNotNull())).alias("k")).select("k.*")
    return sought.groupBy("lookup", "tax_year", "category", "tier").agg(F.count(F.lit(1)).alias("n"))


def lookup_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corrected lookup entry with the number of readings it served.

    Each reading is counted under the three keys it looks up, in one
    aggregation; entries then take their count by a join (none: 0).
    """
    lookups = lookups_for(spark, tables_dir, CORRECTED)
    rows = feed_readings(spark, tables_dir).withColumn("_cat", trimmed_category())
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")
    def key(lookup, year, category, tier):
        return F.struct(F.lit(lookup).alias("lookup"), year.alias("tax_year"), category.alias("category"), tier.alias("tier"))

    keys = F.array(
        key("rates", null_int, F.col("_cat"), F.col("tier")),
        key("floors", F.col("tax_year"), null_str, null_int),
        key("caps", F.col("tax_year"), F.col("_cat"), null_int),
    )
    counted = rows.select(F.explode(keys).alias("k")).select("k.*").groupBy("lookup", "tax_year", "category", "tier").agg(
        F.count(F.lit(1)).alias("n_matched")
    )
    entries = lookups.as_rows()
    out = join_null_safe(entries, counted, ["lookup", "tax_year", "category", "tier"], "left")
    return out.select(
        "lookup", "tax_year", "category", "tier", "value", F.coalesce("n_matched", F.lit(0).cast("long")).alias("n_matched")
    )


def lookup_sanity(spark: SparkSession, tables_dir: str, max_rate: float = 0.5) -> DataFrame:
    """Contradictory or suspicious lookup entries: caps under floors, caps without a
    floor, padded keys, and rates outside [0, max_rate]."""
    raw = RawLookups.read(spark, tables_dir)
    rates = clean_rates(raw.rates, CORRECTED)
    floors = clean_floors(raw.floors, CORRECTED).select("tax_year", "floor_amount")
    caps = clean_caps(raw.caps, CORRECTED).select("tax_year", "category", "cap_amount")
    v = "decimal(18,6)"
    null_int = F.lit(None).cast("int")
    below = caps.join(floors, "tax_year").filter(F.col("cap_amount") < F.col("floor_amount")).select(
        F.lit("cap_below_floor").alias("kind"), "tax_year", "category", null_int.alias("tier"),
        F.col("cap_amount").cast(v).alias("value"),
    )
    no_floor = caps.join(floors, "tax_year", "left_anti").select(
        F.lit("cap_without_floor").alias("kind"), "tax_year", "category", null_int.alias("tier"),
        F.col("cap_amount").cast(v).alias("value"),
    )
    padded_rates = raw.rates.filter(F.col("destino") != ascii_trim(F.col("destino"))).select(
        F.lit("key_padded").alias("kind"), null_int.alias("tax_year"), ascii_trim(F.col("destino")).alias("category"),
        F.when(F.col("estrato").isNull(), F.lit(0)).otherwise(integer_part(F.col("estrato"))).alias("tier"),
        F.lit(None).cast(v).alias("value"),
    )
    padded_caps = raw.caps.filter(F.col("destino") != ascii_trim(F.col("destino"))).select(
        F.lit("key_padded").alias("kind"), integer_part(F.col("anio")).alias("tax_year"),
        ascii_trim(F.col("destino")).alias("category"), null_int.alias("tier"), F.lit(None).cast(v).alias("value"),
    )
    out_of_range = rates.filter((F.col("rate") < 0) | (F.col("rate") > max_rate)).select(
        F.lit("rate_out_of_range").alias("kind"), null_int.alias("tax_year"), "category", "tier",
        F.col("rate").cast(v).alias("value"),
    )
    return below.unionByName(no_floor).unionByName(padded_rates).unionByName(padded_caps).unionByName(out_of_range)


def category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of the category and whether it finds a rate under each rule set."""
    rates = RawLookups.read(spark, tables_dir).rates
    trimmed_keys = rates.select(ascii_trim(F.col("destino")).alias("_t")).distinct().withColumn("_mc", F.lit(True))
    exact_keys = rates.select(F.col("destino").alias("_e")).distinct().withColumn("_mw", F.lit(True))
    groups = feed_readings(spark, tables_dir).groupBy("category").agg(F.count(F.lit(1)).alias("n_readings"))
    out = groups.join(broadcast_if_small(trimmed_keys), ascii_trim(F.col("category")) == F.col("_t"), "left").join(
        broadcast_if_small(exact_keys), F.col("category") == F.col("_e"), "left"
    )
    return out.select(
        "category", "n_readings",
        F.coalesce("_mc", F.lit(False)).alias("matches_corrected"),
        F.coalesce("_mw", F.lit(False)).alias("matches_as_written"),
    )


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed field: rows, nulls, distinct texts and texts the typing rejects."""
    rows = parsed_fields(feed_data_lines(spark, tables_dir))
    rate_keys = (
        RawLookups.read(spark, tables_dir).rates.select(ascii_trim(F.col("destino")).alias("_k")).distinct()
        .withColumn("_known", F.lit(True))
    )
    rows = rows.join(broadcast_if_small(rate_keys), ascii_trim(F.col("destino")) == F.col("_k"), "left")
    invalid = {
        "id": ~F.col("id").rlike(UUID_PATTERN),
        "año": integer_part(F.col("anio")).isNull(),
        "destino": F.col("_known").isNull(),
        "estrato": integer_part(F.col("estrato")).isNull(),
        "consumo": exact_quantity(F.col("consumo")).isNull(),
    }
    source = {"id": "id", "año": "anio", "destino": "destino", "estrato": "estrato", "consumo": "consumo"}
    stacked = rows.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("field"),
                        F.col(source[name]).alias("value"),
                        (F.col(source[name]).isNotNull() & invalid[name]).alias("invalid"),
                    )
                    for name in source
                ]
            )
        ).alias("f")
    ).select("f.*")
    return stacked.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.countDistinct("value").alias("n_distinct"),
        F.count(F.when(F.col("invalid"), 1)).alias("n_invalid"),
    )


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_readings(spark, tables_dir).withColumn("record_key", record_key(F.col("record_id")))


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys held by two or more readings, with how their copies differ."""
    rows = _keyed(spark, tables_dir).filter(F.col("record_key").isNotNull() & (F.col("record_key") != ""))
    return (
        rows.groupBy("record_key")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.countDistinct("file_name").alias("n_files"),
            F.countDistinct("quantity").alias("n_quantities"),
        )
        .filter(F.col("n_readings") >= 2)
    )


def record_group(key: Column) -> Column:
    """Grouping text of a reading: its record key, or its own file and line where the key identifies no record."""
    return F.when(F.coalesce(is_mergeable_key(key), F.lit(False)), F.concat(F.lit("k:"), key)).otherwise(
        F.concat(F.lit("l:"), F.col("file_name"), F.lit("\u0000"), F.col("line_no").cast("string"))
    )


def dedupe_readings_of(keyed: DataFrame) -> DataFrame:
    """Latest delivered reading per key (landed_at, then file_name, then line_no).

    One max over a struct per group: a partial aggregate, so a key held by a
    third of all readings costs one row per task in the shuffle.  Readings
    without a usable key get a group of their own (their file and line), so
    they all pass through the same single aggregation unchanged.
    """
    cols = list(READING_COLUMNS)
    others = [c for c in cols if c not in ("file_name", "line_no")]
    kept = keyed.groupBy(record_group(F.col("record_key")).alias("_group")).agg(
        F.max(F.struct("landed_at", "file_name", "line_no", *others)).alias("r")
    )
    return kept.select("r.*").select(*cols)


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per record id, the most recently delivered one."""
    return dedupe_readings_of(_keyed(spark, tables_dir))


def correction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent readings whose quantity differs from the previous reading of the record."""
    rows = _keyed(spark, tables_dir).filter(is_mergeable_key(F.col("record_key")))
    columns = ["file_name", "line_no", "quantity"]
    followed = with_previous(
        rows.select("record_key", "landed_at", *columns), ["record_key"], ["landed_at", "file_name", "line_no"], columns,
        tasks=tasks_for_lines(read_table(spark, tables_dir, FEED_LINES)),
    )
    return followed.filter(
        F.col("previous").isNotNull() & ~F.col("quantity").eqNullSafe(F.col("previous.quantity"))
    ).select(
        "file_name", "line_no", "record_key", F.col("previous.file_name").alias("previous_file"),
        F.col("previous.line_no").alias("previous_line_no"), F.col("previous.quantity").alias("previous_quantity"), "quantity",
    )


def _ledger_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_table(spark, tables_dir, TAX_LEDGER)
    return ledger.select(record_key(F.col("registro_id")).alias("record_key")).filter(F.col("record_key").isNotNull()).distinct()


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys that are missing, repeated in the feed, or already stored.

    One count per key over all readings; null and empty ids share one group.
    """
    per_key = (
        _keyed(spark, tables_dir)
        .groupBy(F.nullif(F.col("record_key"), F.lit("")).alias("record_key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    nulls = per_key.filter(F.col("record_key").isNull()).select("record_key", F.lit("null").alias("kind"), "n")
    present = per_key.filter(F.col("record_key").isNotNull())
    repeated = present.filter(F.col("n") > 1).select("record_key", F.lit("repeated").alias("kind"), "n")
    stored = present.join(_ledger_keys(spark, tables_dir), "record_key", "left_semi").select(
        "record_key", F.lit("stored").alias("kind"), "n"
    )
    return nulls.unionByName(repeated).unionByName(stored)


def unstored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose record is not in the ledger yet (placeholders and missing ids included)."""
    return _unstored(_keyed(spark, tables_dir), _ledger_keys(spark, tables_dir))


def _unstored(rows: DataFrame, ledger_keys: DataFrame) -> DataFrame:
    unmergeable = rows.filter(~F.coalesce(is_mergeable_key(F.col("record_key")), F.lit(False)))
    mergeable = rows.filter(F.coalesce(is_mergeable_key(F.col("record_key")), F.lit(False))).join(
        ledger_keys, "record_key", "left_anti"
    )
    return unmergeable.select(*READING_COLUMNS).unionByName(mergeable.select(*READING_COLUMNS))


def stored_not_in_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose record appears in no delivered file any more."""
    ledger = read_table(spark, tables_dir, TAX_LEDGER).filter(F.col("registro_id").isNotNull())
    feed_keys = _keyed(spark, tables_dir).select("record_key").filter(F.col("record_key").isNotNull()).distinct()
    return (
        ledger.withColumn("record_key", record_key(F.col("registro_id")))
        .join(feed_keys, "record_key", "left_anti")
        .select("id", "registro_id", "anio", "tax_calculada")
    )


def file_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading period from the file name, arrival lag in hours, and out-of-order arrivals."""
    files = input_files(Feed.read(spark, tables_dir).feed_files).withColumn("period", period_from_name(F.col("file_name")))
    per_instant = files.groupBy("landed_at").agg(F.max("period").alias("_period_max"))
    seen = running_max(per_instant, ["landed_at"], "_period_max", "_max_before", inclusive=False)
    return files.join(seen.select("landed_at", "_max_before"), "landed_at", "left").select(
        "file_name", "period", "landed_at",
        hours_between(F.col("period"), F.col("landed_at")).alias("lag_hours"),
        F.coalesce(F.col("period").isNotNull() & (F.col("_max_before") > F.col("period")), F.lit(False)).alias("late"),
    )


def landing_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input files and data lines landed per UTC day."""
    feed = Feed.read(spark, tables_dir)
    lines = data_lines(feed.feed_files, feed.feed_lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    files = input_files(feed.feed_files).join(lines, "file_name", "left")
    return files.groupBy(utc_date(F.col("landed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_data_lines")
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input files whose content repeats an earlier file under a new name.

    Content is compared by a fingerprint of the non-empty lines in order:
    their count and two independent position-aware hash sums, built with one
    aggregation per file (no file is ever gathered in one place).
    """
    feed = Feed.read(spark, tables_dir)
    body = data_lines(feed.feed_files, feed.feed_lines).select(
        "file_name", (F.col("row_index") + 1).alias("pos"), "text"
    )
    header = (
        feed.feed_lines.filter(F.col("line_no") == 0)
        .join(input_files(feed.feed_files).select("file_name"), "file_name", "left_semi")
        .select("file_name", strip_leading_bom(strip_trailing_cr(F.col("line"))).alias("text"))
        .dropDuplicates(["file_name"])
        .filter(F.col("text") != "")
        .withColumn("pos", F.lit(0).cast("long"))
    )
    has_header = header.select("file_name", F.lit(1).alias("_h"))
    body = body.join(has_header, "file_name", "left").withColumn(
        "pos", F.col("pos") - F.when(F.col("_h").isNull(), 1).otherwise(0)
    ).drop("_h")
    lines = header.select("file_name", "pos", "text").unionByName(body.select("file_name", "pos", "text"))
    wide = "decimal(38,0)"
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.xxhash64("pos", "text").cast(wide)).alias("_h1"),
        F.sum(F.hash(F.col("text"), F.col("pos") * 7919).cast(wide)).alias("_h2"),
        F.count(F.when(F.col("pos") > 0, 1)).alias("_n_data"),
    ).filter(F.col("_n_data") > 0)
    prints = prints.join(input_files(feed.feed_files), "file_name")
    content = ["n_lines", "_h1", "_h2"]
    first = prints.groupBy(*content).agg(F.min(F.struct("landed_at", "file_name")).alias("_o"))
    return (
        prints.join(first, content)
        .filter(F.col("file_name") != F.col("_o.file_name"))
        .select(
            "file_name", F.col("_o.file_name").alias("original_file"), "n_lines",
            ((F.unix_micros("landed_at") - F.unix_micros(F.col("_o.landed_at"))).cast("double") / 86_400_000_000.0).alias(
                "days_after"
            ),
        )
    )


def file_overlap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files linked, directly or through other files, by sharing record keys."""
    from levy.operators.graph import component_labels

    key = F.when(is_mergeable_key(F.col("record_key")), F.col("record_key"))
    # Files without usable keys keep a row with a null key.
    pairs = materialize(_keyed(spark, tables_dir).select("file_name", key.alias("record_key")).distinct())
    files = pairs.select("file_name").distinct()
    labels = component_labels(pairs.filter("record_key IS NOT NULL"), "file_name", "record_key")
    grouped = files.join(labels, "file_name", "left").withColumn(
        "group_file", F.coalesce(F.col("label"), F.col("file_name"))
    )
    sizes = grouped.groupBy("group_file").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_file").select("file_name", "group_file", "group_size")


# Reference SQL (DuckDB) for the jobs above; see levy.plans.feed_sql.
_KEYED = "lower(trim(record_id, ' '))"
_MERGEABLE = f"({_KEYED} IS NOT NULL AND {_KEYED} <> '' AND {_KEYED} <> '00000000-0000-0000-0000-000000000000')"

CONTROL_TOTALS_SQL = FEED_CTES + """
SELECT file_name, batch_no, CAST(count(*) AS BIGINT) AS count_records, CAST(coalesce(sum(tax), 0) AS DECIMAL(20,2)) AS sum_tax
FROM assessed_corrected GROUP BY 1, 2
"""
PER_FILE_TOTALS_SQL = FEED_CTES + """
SELECT file_name, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS n_readings,
       CAST(count(*) FILTER (WHERE tax IS NULL) AS BIGINT) AS n_null_tax,
       CAST(sum(tax) AS DECIMAL(20,2)) AS sum_tax, min(tax) AS min_tax, max(tax) AS max_tax
FROM assessed_corrected GROUP BY file_name
"""
CUMULATIVE_STATISTICS_SQL = FEED_CTES + """
, per_file AS (
  SELECT file_name, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS file_rows,
         CAST(coalesce(sum(tax), 0) AS DECIMAL(20,2)) AS file_tax
  FROM assessed_corrected GROUP BY file_name)
SELECT file_name, landed_at, file_rows, file_tax,
       CAST(sum(file_rows) OVER w AS BIGINT) AS cum_rows, CAST(sum(file_tax) OVER w AS DECIMAL(22,2)) AS cum_tax
FROM per_file WINDOW w AS (ORDER BY landed_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
_BY_CATEGORY_YEAR = """
SELECT tax_year, trim(category, ' ') AS category, CAST(count(*) AS BIGINT) AS n_readings,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,2)) AS total_quantity,
       CAST(coalesce(sum(tax), 0) AS DECIMAL(28,2)) AS total_tax,
       CAST(count(*) FILTER (WHERE tax IS NULL) AS BIGINT) AS n_null_tax
FROM assessed_corrected GROUP BY 1, 2
"""
TAX_BY_CATEGORY_YEAR_SQL = FEED_CTES + _BY_CATEGORY_YEAR
YEAR_OVER_YEAR_SQL = FEED_CTES + f"""
, totals AS (SELECT category, tax_year, total_tax FROM ({_BY_CATEGORY_YEAR}) t
             WHERE tax_year IS NOT NULL AND category IS NOT NULL)
SELECT a.category, a.tax_year, a.total_tax, b.total_tax AS prev_tax,
       CAST(a.total_tax - b.total_tax AS DECIMAL(29,2)) AS change,
       CASE WHEN b.total_tax <> 0 THEN CAST(a.total_tax - b.total_tax AS DOUBLE) / CAST(b.total_tax AS DOUBLE) END AS pct_change
FROM totals a LEFT JOIN totals b ON a.category = b.category AND b.tax_year = a.tax_year - 1
"""
RESIDENTIAL_TIER_REVENUE_SQL = FEED_CTES + """
SELECT tax_year, tier, CAST(count(*) AS BIGINT) AS n_readings,
       CAST(count(*) FILTER (WHERE rate_found AND rate <> 0) AS BIGINT) AS n_rated,
       CAST(coalesce(sum(tax), 0) AS DECIMAL(28,2)) AS total_tax, avg(CAST(rate AS DOUBLE)) AS avg_rate
FROM assessed_corrected WHERE trim(category, ' ') = 'Residencial' GROUP BY 1, 2
"""
TOP_ASSESSMENTS_SQL = FEED_CTES + """
SELECT tax_year, CAST(rank AS INTEGER) AS rank, file_name, line_no, record_id, category, tax FROM (
  SELECT *, row_number() OVER (PARTITION BY tax_year ORDER BY tax DESC, file_name, line_no) AS rank
  FROM assessed_corrected WHERE tax IS NOT NULL AND tax_year IS NOT NULL) WHERE rank <= 10
"""
QUANTITY_MEDIANS_SQL = FEED_CTES + """
SELECT tax_year, trim(category, ' ') AS category, CAST(count(*) AS BIGINT) AS n,
       quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q3
FROM readings WHERE quantity IS NOT NULL GROUP BY 1, 2
"""
QUANTITY_OUTLIERS_SQL = FEED_CTES + """
, q AS (SELECT *, trim(category, ' ') AS g FROM readings WHERE quantity IS NOT NULL),
med AS (SELECT tax_year, g, quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS median FROM q GROUP BY 1, 2),
dev AS (SELECT q.*, m.median, abs(CAST(q.quantity AS DOUBLE) - m.median) AS d
        FROM q JOIN med m ON q.tax_year IS NOT DISTINCT FROM m.tax_year AND q.g IS NOT DISTINCT FROM m.g),
mad AS (SELECT tax_year, g, quantile_cont(d, 0.5) AS mad FROM dev GROUP BY 1, 2)
SELECT dev.file_name, dev.line_no, dev.quantity, dev.median, mad.mad, dev.d / mad.mad AS score
FROM dev JOIN mad ON dev.tax_year IS NOT DISTINCT FROM mad.tax_year AND dev.g IS NOT DISTINCT FROM mad.g
WHERE mad.mad > 0 AND dev.d / mad.mad > 5
"""
_BOTH = """
, both_sets AS (
  SELECT c.tax_year, trim(c.category, ' ') AS category, c.tax AS tax_c, c.branch AS branch_c,
         w.tax AS tax_w, w.branch AS branch_w, w.cap_found
  FROM assessed_corrected c JOIN assessed_as_written w USING (file_name, line_no))
"""
BOUND_BRANCH_COUNTS_SQL = FEED_CTES + _BOTH + """
SELECT 'corrected' AS preset, tax_year, category,
       CAST(count(*) FILTER (WHERE branch_c = 'within') AS BIGINT) AS n_within,
       CAST(count(*) FILTER (WHERE branch_c = 'floor') AS BIGINT) AS n_floored,
       CAST(count(*) FILTER (WHERE branch_c = 'cap') AS BIGINT) AS n_capped,
       CAST(0 AS BIGINT) AS n_zeroed,
       CAST(count(*) FILTER (WHERE branch_c = 'null') AS BIGINT) AS n_null
FROM both_sets GROUP BY 2, 3
UNION ALL
SELECT 'as_written', tax_year, category,
       CAST(count(*) FILTER (WHERE branch_w = 'within') AS BIGINT),
       CAST(count(*) FILTER (WHERE branch_w = 'floor') AS BIGINT),
       CAST(count(*) FILTER (WHERE branch_w = 'cap' AND cap_found) AS BIGINT),
       CAST(count(*) FILTER (WHERE branch_w = 'cap' AND NOT cap_found) AS BIGINT),
       CAST(count(*) FILTER (WHERE branch_w = 'null') AS BIGINT)
FROM both_sets GROUP BY 2, 3
"""
PRESET_IMPACT_SQL = FEED_CTES + _BOTH + """
SELECT tax_year, category, CAST(count(*) AS BIGINT) AS n_readings,
       CAST(coalesce(sum(tax_c), 0) AS DECIMAL(28,2)) AS tax_corrected,
       CAST(coalesce(sum(tax_w), 0) AS DECIMAL(28,2)) AS tax_as_written,
       CAST(count(*) FILTER (WHERE tax_c IS DISTINCT FROM tax_w) AS BIGINT) AS n_differ,
       CAST(coalesce(sum(tax_w), 0) - coalesce(sum(tax_c), 0) AS DECIMAL(29,2)) AS difference
FROM both_sets GROUP BY 1, 2
"""
LOOKUP_GAPS_SQL = FEED_CTES + """
, caps_cats AS (SELECT DISTINCT category FROM caps_c)
SELECT 'rates' AS lookup, CAST(NULL AS INTEGER) AS tax_year, trim(category, ' ') AS category, tier, CAST(count(*) AS BIGINT) AS n
FROM assessed_corrected WHERE NOT rate_found GROUP BY 3, 4
UNION ALL
SELECT 'floors', tax_year, NULL, NULL, CAST(count(*) AS BIGINT) FROM assessed_corrected WHERE floor_amount IS NULL GROUP BY 2
UNION ALL
SELECT 'caps', tax_year, trim(category, ' '), NULL, CAST(count(*) AS BIGINT) FROM assessed_corrected
WHERE cap_amount IS NULL AND trim(category, ' ') IN (SELECT category FROM caps_cats) GROUP BY 2, 3
"""
LOOKUP_USAGE_SQL = FEED_CTES + """
SELECT 'rates' AS lookup, CAST(NULL AS INTEGER) AS tax_year, r.category, r.tier, CAST(r.rate AS DECIMAL(18,6)) AS value,
       CAST((SELECT count(*) FROM readings x WHERE trim(x.category, ' ') = r.category AND x.tier = r.tier) AS BIGINT) AS n_matched
FROM rates_c r
UNION ALL
SELECT 'floors', f.tax_year, NULL, NULL, CAST(f.floor_amount AS DECIMAL(18,6)),
       CAST((SELECT count(*) FROM readings x WHERE x.tax_year = f.tax_year) AS BIGINT)
FROM floors_c f
UNION ALL
SELECT 'caps', c.tax_year, c.category, NULL, CAST(c.cap_amount AS DECIMAL(18,6)),
       CAST((SELECT count(*) FROM readings x WHERE x.tax_year = c.tax_year AND trim(x.category, ' ') = c.category) AS BIGINT)
FROM caps_c c
"""
CATEGORY_SPELLINGS_SQL = FEED_CTES + """
SELECT category, CAST(count(*) AS BIGINT) AS n_readings,
       coalesce(bool_or(trim(category, ' ') IN (SELECT trim(destino, ' ') FROM rates WHERE destino IS NOT NULL)), false) AS matches_corrected,
       coalesce(bool_or(category IN (SELECT destino FROM rates WHERE destino IS NOT NULL)), false) AS matches_as_written
FROM readings GROUP BY category
"""
DUPLICATE_RECORDS_SQL = FEED_CTES + f"""
SELECT {_KEYED} AS record_key, CAST(count(*) AS BIGINT) AS n_readings, CAST(count(DISTINCT file_name) AS BIGINT) AS n_files,
       CAST(count(DISTINCT quantity) AS BIGINT) AS n_quantities
FROM readings WHERE {_KEYED} IS NOT NULL AND {_KEYED} <> '' GROUP BY 1 HAVING count(*) >= 2
"""
DEDUPE_READINGS_SQL = FEED_CTES + f"""
SELECT {READING_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEYED} ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
  FROM readings WHERE {_MERGEABLE}) WHERE rn = 1
UNION ALL SELECT {READING_COLS} FROM readings WHERE NOT coalesce({_MERGEABLE}, false)
"""
CORRECTION_LOG_SQL = FEED_CTES + f"""
SELECT file_name, line_no, record_key, previous_file, previous_line_no, previous_quantity, quantity FROM (
  SELECT file_name, line_no, {_KEYED} AS record_key, quantity,
         lag(file_name) OVER w AS previous_file, lag(line_no) OVER w AS previous_line_no,
         lag(quantity) OVER w AS previous_quantity, row_number() OVER w AS rn
  FROM readings WHERE {_MERGEABLE}
  WINDOW w AS (PARTITION BY {_KEYED} ORDER BY landed_at, file_name, line_no))
WHERE rn > 1 AND quantity IS DISTINCT FROM previous_quantity
"""
_LEDGER_KEYS = "(SELECT DISTINCT lower(trim(registro_id, ' ')) AS k FROM tax_ledger WHERE registro_id IS NOT NULL)"
KEY_VIOLATIONS_SQL = FEED_CTES + f"""
, keyed AS (SELECT {_KEYED} AS k FROM readings)
SELECT CAST(NULL AS VARCHAR) AS record_key, 'null' AS kind, CAST(count(*) AS BIGINT) AS n
FROM keyed WHERE k IS NULL OR k = '' HAVING count(*) > 0
UNION ALL
SELECT k, 'repeated', CAST(count(*) AS BIGINT) FROM keyed WHERE k IS NOT NULL AND k <> '' GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT k, 'stored', CAST(count(*) AS BIGINT) FROM keyed WHERE k IN {_LEDGER_KEYS} AND k <> '' GROUP BY k
"""
UNSTORED_READINGS_SQL = FEED_CTES + f"""
SELECT {READING_COLS} FROM readings
WHERE NOT coalesce({_MERGEABLE}, false) OR {_KEYED} NOT IN {_LEDGER_KEYS}
"""
STORED_NOT_IN_FEED_SQL = FEED_CTES + f"""
SELECT id, registro_id, anio, tax_calculada FROM tax_ledger
WHERE registro_id IS NOT NULL
  AND lower(trim(registro_id, ' ')) NOT IN (SELECT {_KEYED} FROM readings WHERE record_id IS NOT NULL)
"""
FILE_LATENESS_SQL = """
WITH f AS (
  SELECT file_name, landed_at,
         CAST(try_strptime(nullif(regexp_extract(file_name, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''), '%Y%m%d') AS DATE) AS period
  FROM feed_files WHERE folder = 'incoming' AND suffix(file_name, '.txt'))
SELECT a.file_name, a.period, a.landed_at,
       CASE WHEN a.period IS NOT NULL THEN (epoch_us(a.landed_at) - epoch_us(CAST(a.period AS TIMESTAMP))) / 3600000000.0 END AS lag_hours,
       coalesce(a.period IS NOT NULL AND EXISTS (SELECT 1 FROM f b WHERE b.period > a.period AND b.landed_at < a.landed_at), false) AS late
FROM f a
"""
LANDING_VOLUME_DAILY_SQL = FEED_CTES + """
SELECT CAST(f.landed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_files, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_data_lines
FROM input_files f LEFT JOIN (SELECT file_name, count(*) AS n FROM data_lines GROUP BY file_name) c USING (file_name)
GROUP BY 1
"""
REDELIVERED_FILES_SQL = FEED_CTES + """
, content_lines AS (
  SELECT file_name, 0 AS pos, htext AS text FROM header_text WHERE htext IS NOT NULL AND htext <> ''
  UNION ALL SELECT file_name, row_index + 1, text FROM data_lines),
contents AS (
  SELECT c.file_name, string_agg(c.text, chr(10) ORDER BY c.pos) AS body, count(*) AS n_lines,
         count(*) FILTER (WHERE c.pos > 0) AS n_data
  FROM content_lines c GROUP BY c.file_name),
ranked AS (
  SELECT c.*, f.landed_at, row_number() OVER (PARTITION BY body ORDER BY f.landed_at, c.file_name) AS rn,
         first_value(c.file_name) OVER (PARTITION BY body ORDER BY f.landed_at, c.file_name) AS original_file,
         first_value(f.landed_at) OVER (PARTITION BY body ORDER BY f.landed_at, c.file_name) AS original_at
  FROM contents c JOIN input_files f USING (file_name) WHERE c.n_data > 0)
SELECT file_name, original_file, CAST(n_lines AS BIGINT) AS n_lines,
       (epoch_us(landed_at) - epoch_us(original_at)) / 86400000000.0 AS days_after
FROM ranked WHERE rn > 1
"""
FILE_OVERLAP_GROUPS_SQL = FEED_CTES.replace("WITH input_files", "WITH RECURSIVE input_files", 1) + f"""
, pairs AS (SELECT DISTINCT file_name, {_KEYED} AS k FROM readings WHERE {_MERGEABLE}),
links AS (SELECT DISTINCT a.file_name AS src, b.file_name AS dst FROM pairs a JOIN pairs b USING (k)),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
files AS (SELECT DISTINCT file_name FROM readings),
groups AS (
  SELECT f.file_name, least(f.file_name, coalesce(min(r.dst), f.file_name)) AS group_file
  FROM files f LEFT JOIN reach r ON r.src = f.file_name GROUP BY f.file_name)
SELECT file_name, group_file, CAST(count(*) OVER (PARTITION BY group_file) AS BIGINT) AS group_size FROM groups
"""
