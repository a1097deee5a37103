"""Reading the text tables, writing intermediate ones, and joins whose small side is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.session import fresh_dir

#: Rows up to which one side of a join is sent to every task; above it Spark joins by shuffle.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def store(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder, and read back.

    Later steps start from the stored rows, so a lost executor costs no more
    than its own tasks.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``BROADCAST_ROWS`` rows (of a few numbers each)."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
