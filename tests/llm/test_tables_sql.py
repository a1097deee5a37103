"""Text jobs against their reference SQL, on ordinary rows and on rows with nulls and repeats."""

from __future__ import annotations

import duckdb
import pytest

from levy.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates
from levy.llm.quality import QUALITY_COUNTS_SQL, document_quality

#: Invented texts: equal but for capitals, repeated windows and lines, odd white space, none at all.
ROWS = [
    (1, "One two three four five six seven eight nine ten", "en", "a", 1), (2, "one TWO three four five six seven eight nine ten", "en", None, 1),
    (2, "one TWO three four five six seven eight nine ten", "en", None, 1), (3, "É é", None, "a", 1), (4, "é é", None, "a", None),
    (5, None, "en", "a", 0), (6, "", "en", "b", 0), (None, "a b c d e f " * 40, "de", "b", 1),
    (8, "x y z\nx y z\n\n \nx y z\t# $|<", "de", "b", 1), (9, "w " * 70_000 + "\x0b\x0cend", "de", "b", 1),
]


@pytest.fixture(scope="module")
def folders(spark, sf_small, tmp_path_factory):
    odd = str(tmp_path_factory.mktemp("odd-texts"))
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    rows.write.parquet(f"{odd}/documents.parquet")
    rows.limit(0).write.parquet(f"{odd}/none/documents.parquet")
    return {"odd": (odd, "/*.parquet"), "none": (f"{odd}/none", "/*.parquet"), "small": (sf_small, "")}


@pytest.mark.parametrize("name", ["odd", "none", "small"])
@pytest.mark.parametrize(("job", "sql", "columns"), [(exact_duplicates, EXACT_DUPLICATES_SQL, 5), (document_quality, QUALITY_COUNTS_SQL, 7)])
def test_job_equals_its_sql(spark, folders, name, job, sql, columns):
    folder, files = folders[name]
    got = sorted((tuple(r)[:columns] for r in job(spark, folder).collect()), key=str)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet{files}'")
        assert got == sorted(db.sql(sql).fetchall(), key=str)
