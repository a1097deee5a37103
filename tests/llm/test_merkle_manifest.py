"""Hash trees against one that is built by plain recursion."""

from __future__ import annotations

import hashlib
import zlib

from levy.llm.merkle_manifest import document_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars) -> str:
    fields = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))
    return _hash(*fields)


def _grow(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """(root, the siblings before and after each leaf's ancestors)."""
    paths, under = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = range(0, len(hashes), 3)
        for first in runs:
            run = hashes[first : first + 3]
            for k in range(len(run)):
                for leaf in under[first + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
        hashes, under = [_hash(*hashes[i : i + 3]) for i in runs], [sum(under[i : i + 3], []) for i in runs]
    return hashes[0], paths


def _proofs(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r))) for s in sources]
    trees = [_grow([_leaf(*r) for r in group]) for group in groups]
    root, upper = _grow([t[0] for t in trees])
    out = []
    for group, (subroot, paths), above in zip(groups, trees, upper):
        for row, path in zip(group, paths):
            path, text = path + above, row[1]
            if row[0] is not None and text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = _leaf(row[0], text, *row[2:])
            for before, after in path:
                folded = _hash(before, folded, after)
            proof = _hash(*[before + after for before, after in path])
            out.append((row[0], _leaf(*row), subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


def _check(spark, rows, folder, columns=()):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.selectExpr("*", *columns).write.parquet(f"{folder}/documents.parquet")
    assert sorted((tuple(r) for r in document_proofs(spark, str(folder)).collect()), key=repr) == (_proofs(rows) if rows else [])


def test_proofs_equal_plain_recursion(spark, tmp_path):
    # Invented rows: sources with 1 to 100 documents, one without name, nulls, repeated numbers and rows.
    rows = [(i, f"line {i}\nend", "en", "a", i) for i in range(100)] + [(i, "é\n\n", None, "é", None) for i in range(200, 209)]
    rows += [(300, None, "en", "Z", 0), (301, "", "en", None, 0), (None, "x\ny", "en", None, 0), (301, "", "en", None, 0), (5, "again", "de", "a", 1)]
    _check(spark, rows, tmp_path / "many", ["1 AS at", "'x' AS hash", "2 AS n", "'y' AS node"])
    _check(spark, rows[:1], tmp_path / "one")
    _check(spark, [], tmp_path / "none")


def test_proofs_of_a_table(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    found = sorted((tuple(r) for r in document_proofs(spark, sf_small).collect()), key=repr)
    assert found == _proofs([tuple(r) for r in table.collect()])
