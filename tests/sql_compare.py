"""Run reference SQL in DuckDB and a Spark job over the same folder; compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("feed_files", "feed_lines", "rates", "floors", "caps", "tax_ledger", "load_audit",
          "ledger_batches", "audit_batches", "resent_files", "resent_lines", "ledger_backup")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _key(row):
    return tuple((x is None, x if x is not None else ("", 0)) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) if v is not None else None for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_rows, duck_rows) -> list[str]:
    """Empty when both sides hold the same multiset of rows (numbers compared closely)."""
    left = normalized(spark_rows)
    right = normalized(duck_rows)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} vs sql {b}")
            if len(problems) > 5:
                break
    return problems
