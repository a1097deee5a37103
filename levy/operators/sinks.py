"""Writing results: schema fitting, appends, versioned rewrites, committed batches.

No function here deletes anything.  A rewrite writes a new version folder
and then records it; readers take the newest recorded one.  A replayed batch writes a new attempt folder
and readers take only attempts that have a commit record, so a write cut off
half-way is invisible instead of being cleaned up.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.functions.money import fits_decimal
from levy.sources.lookups import broadcast_if_small

# Stored types of the taxes ledger.
STORED_TYPES = {
    "consumo": "decimal(10,2)",
    "tax_calculada": "decimal(10,2)",
    "tarifa_sobre_consumo": "decimal(4,3)",
    "minimo": "decimal(12,1)",
}
LEDGER_COLUMNS = (
    "id", "registro_id", "anio", "destino", "estrato", "consumo", "tax_calculada",
    "tarifa_sobre_consumo", "minimo", "maximo",
)
VERSION_COLUMN = "version"
_VERSIONS = "_versions"
#: Tables of a batch that are written at a time.
WRITERS = 8
COMMIT_SCHEMA = "batch string, attempt string"


def fit_to_ledger(assessed: DataFrame) -> DataFrame:
    """Assessed readings in the ledger's names and stored types.

    Rates are rounded half-up to three decimals and floors to one; a value
    that overflows its stored type becomes null and sets ``fits`` to false.
    ``storable`` is true when quantity and tax fit decimal(10,2), the
    condition for writing a row at all.
    """
    consumo = F.col("quantity").try_cast(STORED_TYPES["consumo"])
    tax = F.col("tax").try_cast(STORED_TYPES["tax_calculada"])
    rate = F.round(F.col("rate"), 3).try_cast(STORED_TYPES["tarifa_sobre_consumo"])
    floor = F.round(F.col("floor_amount"), 1).try_cast(STORED_TYPES["minimo"])
    cap = F.col("cap_amount").cast("double")
    storable = fits_decimal(F.col("quantity"), 10, 2) & fits_decimal(F.col("tax"), 10, 2)
    fits = storable & (F.col("rate").isNull() | rate.isNotNull()) & (F.col("floor_amount").isNull() | floor.isNotNull())
    return assessed.select(
        "*",
        consumo.alias("consumo"), tax.alias("tax_calculada"), rate.alias("tarifa_sobre_consumo"),
        floor.alias("minimo"), cap.alias("maximo"), fits.alias("fits"), storable.alias("storable"),
    )


def overflowing(assessed: DataFrame, columns: Sequence[str] = ("quantity", "tax"), limit: str = "100000000") -> DataFrame:
    """One row per (reading, column) whose value is too large for decimal(10,2)."""
    too_large = [
        F.when(
            F.abs(F.col(c)) >= F.lit(limit).cast("decimal(18,0)"),
            F.struct(F.lit(c).alias("column"), F.col(c).cast("decimal(18,2)").alias("value")),
        )
        for c in columns
    ]
    return assessed.select("file_name", "line_no", F.explode(F.array_compact(F.array(*too_large))).alias("v")).select(
        "file_name", "line_no", "v.*"
    )


def stable_row_id(file_name: Column, row_index: Column) -> Column:
    """Same id for the same (file, position) in every run and on every cluster."""
    return F.sha2(F.concat_ws("\u0000", file_name, row_index.cast("string")), 256)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet; any other failure must stop the job."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def append(df: DataFrame, path: str) -> None:
    """Append new files to a Parquet table; existing files are never touched."""
    df.write.mode("append").parquet(path)


def _version_stamp() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = (), rows_per_file: int = 0) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns the version.

    No file gets more than ``rows_per_file`` rows (0: no limit).

    The version is recorded once all its files are there, so one that was cut
    off half-way is never read.
    """
    version, root = _version_stamp(), root.rstrip("/")
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{VERSION_COLUMN}={version}")
    record = df.sparkSession.createDataFrame([(version,)], f"{VERSION_COLUMN} string")
    append(record.coalesce(1), f"{root}/{_VERSIONS}")
    return version


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest recorded version of a versioned table; reads the records only."""
    records = spark.read.parquet(f"{root.rstrip('/')}/{_VERSIONS}")
    return records.agg(F.max(VERSION_COLUMN)).first()[0]


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of a versioned table."""
    version = latest_version(spark, root)
    return spark.read.parquet(f"{root.rstrip('/')}/{VERSION_COLUMN}={version}")


def append_to_latest(df: DataFrame, spark: SparkSession, root: str) -> None:
    """Append rows to the newest version of a versioned table."""
    append(df, f"{root.rstrip('/')}/{VERSION_COLUMN}={latest_version(spark, root)}")


class CommittedTables:
    """Tables written per batch, made visible all at once by a commit record.

    ``write(batch, {"taxes": df, "audit": df2})`` writes the tables
    (``batch`` must not look like a number) into ``<root>/<name>/batch=<batch>/attempt=<id>`` and then
    records the commit.  They are written at the same time, because most are
    small and take longer to plan than to write.  A table may be given as a
    function of those before it (by name): it is written after them and finds
    them as they are stored.
    A batch already committed is skipped, so replaying
    it after a failure adds nothing; an attempt cut off before its commit is
    never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def committed(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def is_committed(self, batch: str) -> bool:
        return not self.committed().filter(F.col("batch") == batch).isEmpty()

    def write(
        self, batch: str, tables: Mapping[str, DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]],
        on_written: Callable[[str, str], None] | None = None, meanwhile: Callable[[], None] | None = None,
    ) -> bool:
        """Write and commit ``tables``; false if ``batch`` was committed before.

        ``on_written`` is told each table (name, batch) in the given order.
        ``meanwhile`` runs while tables are written; nothing is committed
        before it has ended, or if it fails.
        """
        if self.is_committed(batch):
            return False
        # Letters keep partition discovery from reading the folder values as numbers.
        attempt = f"a{uuid.uuid4().hex}"
        written: dict[str, DataFrame] = {}
        begun: dict[str, Future] = {}

        def store(name: str, df: DataFrame) -> DataFrame:
            path = f"{self.root}/{name}/batch={batch}/attempt={attempt}"
            df.write.mode("errorifexists").parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        def finish() -> None:
            for name in [n for n in begun if n not in written]:
                written[name] = begun[name].result()
                if on_written is not None:
                    on_written(name, batch)

        inheriting = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(WRITERS) as pool:
            other = pool.submit(inheriting(meanwhile)) if meanwhile else None
            for name, table in tables.items():
                if not isinstance(table, DataFrame):
                    finish()
                    table = table(written)
                begun[name] = pool.submit(inheriting(store), name, table)
            finish()
            if other is not None:
                other.result()
        record = self.spark.createDataFrame([(batch, attempt)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self._commits)
        return True

    def read_with_batch(self, name: str, schema: str | None = None) -> DataFrame:
        """Rows of committed attempts only, with their ``batch``."""
        path = f"{self.root}/{name}"
        try:
            data = self.spark.read.option("basePath", path).parquet(path)
        except AnalysisException as error:
            if schema is None or not is_missing(error):
                raise
            return self.spark.createDataFrame([], f"{schema}, batch string")
        data = data.withColumn("batch", F.col("batch").cast("string")).withColumn("attempt", F.col("attempt").cast("string"))
        return data.join(broadcast_if_small(self.committed()), ["batch", "attempt"], "left_semi").drop("attempt")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Rows of committed attempts only."""
        return self.read_with_batch(name, schema).drop("batch")

    def read_newest(self, name: str, schema: str) -> DataFrame:
        """Only the newest committed batch's rows of ``name`` (empty when none).

        Used for state tables that each batch rewrites whole, so readers never
        scan older versions.
        """
        newest = self.committed().agg(F.max(F.struct("batch", "attempt")).alias("c")).collect()[0]["c"]
        if newest is None:
            return self.spark.createDataFrame([], schema)
        path = f"{self.root}/{name}/batch={newest['batch']}/attempt={newest['attempt']}"
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 10_000,
                max_connections: int | None = None) -> None:
    """Append rows to a relational table over JDBC.

    Rows go in inserts of ``batch_size``; ``max_connections`` caps the number
    of concurrent writers (one per partition) so a large cluster does not
    open thousands of connections to one database.
    """
    writer = df.write.option("batchsize", batch_size)
    if max_connections is not None:
        writer = writer.option("numPartitions", max_connections)
    writer.jdbc(url, table, mode="append", properties=dict(properties))


def statistics_in_database(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                           tax: str = "tax_calculada") -> DataFrame:
    """Count, average, sum, minimum and maximum computed by the database itself.

    The aggregate is sent as a query, so only one row crosses the connection.
    """
    query = (
        f"SELECT COUNT(*) AS total_rows, AVG({tax}) AS avg_tax, SUM({tax}) AS sum_tax, "
        f"MIN({tax}) AS min_tax, MAX({tax}) AS max_tax FROM {table}"
    )
    return spark.read.jdbc(url, f"({query}) AS stats", properties=dict(properties))


def append_with_audit_jdbc(taxes: DataFrame, audit: DataFrame, url: str, properties: Mapping[str, str],
                           taxes_table: str = "taxes", audit_table: str = "tracking_table") -> None:
    """Rows first, then their per-batch audit rows, as the original loader did."""
    append_jdbc(taxes, url, taxes_table, properties)
    append_jdbc(audit, url, audit_table, properties)
