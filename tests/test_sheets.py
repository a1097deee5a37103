"""Lookup sheets read from CSV files, and a whole run over delivered files."""

from __future__ import annotations

import pytest

from levy.plans.runs import run_delivery
from levy.sources.lookups import LookupValidationError, read_sheet

# All sheets and readings below are made up for the tests.
HEADER = "id,año,destino,estrato,consumo\n"


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_columns_are_found_by_name(spark, tmp_path):
    text = '\ufeffNota,MÁXIMO,"Destino",Año\r\nx,"1.234,5","Taller ""A"", norte ",2031\r\n,,Otros,2032\r\n'
    rows = [tuple(r) for r in read_sheet(spark, "caps", write(tmp_path / "caps.csv", text)).collect()]
    assert rows == [("2031", 'Taller "A", norte ', "1.234,5"), ("2032", "Otros", None)]


@pytest.mark.parametrize("text", ["Año,Importe\n2031,5\n", "Año,Mínimo\n"])
def test_missing_column_or_rows_name_the_sheet(spark, tmp_path, text):
    with pytest.raises(LookupValidationError, match="floors"):
        read_sheet(spark, "floors", write(tmp_path / "floors.csv", text))


def test_run_over_delivered_files_ignores_archived_namesakes(spark, tmp_path):
    root = tmp_path / "delivery"
    write(root / "rates.csv", 'Destino,Estrato,Tarifa_sobre_consumo\nOficial,,"10,0%"\n')
    write(root / "floors.csv", 'Año,Mínimo\n2031,"2,0"\n')
    write(root / "caps.csv", 'Año,Destino,Máximo\n2031,Oficial,"9,0"\n')
    write(root / "incoming" / "a.txt", HEADER + "k1,2031,Oficial,,50\n\nk2,2031,Oficial,,1\nk3,2031,Oficial,,500\n")
    write(root / "incoming" / "archive" / "a.txt", HEADER + "old,2031,Oficial,,70\n")
    result = run_delivery(spark, str(root), str(tmp_path / "out"))
    taxes = sorted((r["line_no"], r["record_id"], float(r["tax"])) for r in result.taxes.collect())
    assert taxes == [(1, "k1", 5.0), (3, "k2", 2.0), (4, "k3", 9.0)]
    assert [r["count_records"] for r in result.audit.collect()] == [3]
