"""Record keys and time helpers shared by dedupe, linkage and lateness jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The all-zero UUID that upstream systems send when a record has no id.
PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def record_key(record_id: Column) -> Column:
    """Record id trimmed and lower-cased, so spellings of one id compare equal."""
    return F.lower(F.trim(record_id))


def is_mergeable_key(key: Column) -> Column:
    """False for null, empty and placeholder keys, which identify no record."""
    return key.isNotNull() & (key != "") & (key != PLACEHOLDER_ID)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def period_from_name(file_name: Column) -> Column:
    """Date in the first run of exactly eight digits of a file name (yyyymmdd)."""
    digits = F.regexp_extract(file_name, r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def hours_between(start_date: Column, ts: Column) -> Column:
    """Hours from 00:00 UTC of a date to a timestamp, as a double."""
    start_micros = F.unix_date(start_date).cast("long") * F.lit(MICROS_PER_DAY)
    return (F.unix_micros(ts) - start_micros).cast("double") / F.lit(float(MICROS_PER_HOUR))
