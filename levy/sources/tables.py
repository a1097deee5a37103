"""Named Parquet tables of a feed folder.

A feed folder holds one Parquet dataset per table: the delivered lines
(``feed_lines``), the file listing (``feed_files``), the three lookup sheets
(``rates``, ``floors``, ``caps``) and what earlier runs stored
(``tax_ledger``, ``load_audit``), with the batch each stored row belongs to
(``ledger_batches``, ``audit_batches``).  Files that were sent again under their
own name are in ``resent_files`` and ``resent_lines``; ``ledger_backup`` is an
older copy of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_FILES = "feed_files"
FEED_LINES = "feed_lines"
RATES = "rates"
FLOORS = "floors"
CAPS = "caps"
TAX_LEDGER = "tax_ledger"
LOAD_AUDIT = "load_audit"
LEDGER_BATCHES = "ledger_batches"
AUDIT_BATCHES = "audit_batches"
RESENT_FILES = "resent_files"
RESENT_LINES = "resent_lines"
LEDGER_BACKUP = "ledger_backup"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
