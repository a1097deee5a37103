"""The columns that jobs over documents return, against plain versions on made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from levy.llm import mixing, personal_data, shards, tokens
from test_text_operators import PATTERNS, _valid

KINDS = ("email", "ip", "card", "phone")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    pieces = ["ann@example.org", "10.0.0.7", "999.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-7788", "one", "two\n", "é😀", " ", "3.50"]
    texts = [" ".join(rng.choices(pieces, k=rng.choice((1, 5, 40)))) for _ in range(400)] + [None, "", " \n", "word " * 30_000]
    sources = ["web", "books", None, "forum", "Ünion"]
    return [(i, t, rng.choice(["en", "de", None]), "web" if i % 3 else rng.choice(sources)) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("returned")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_digests_of_pattern_matches(spark, rows, folder):
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark, folder).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        spans = [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if _valid(k, m[0])]
        named = [f"{KINDS[k]}:{start}:{end}" for start, k, end in sorted(spans)]
        got, counts = found[doc_id], Counter(k for _, k, _ in spans)
        assert [got[f"n_{kind}"] for kind in KINDS] == [counts[k] for k in range(4)]
        assert got["base_sha256"] == sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(got["spans"].split(","))


def test_digests_of_token_ids(spark, rows, folder):
    plain = tokens.codec(tokens.default_rank_file()).plain
    found = {r["doc_id"]: tuple(r)[1:4] for r in tokens.encoded_documents(spark, folder).collect()}
    for doc_id, text, *_ in rows:
        ids = plain.encode_ordinary(text or "")
        digests = [sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), (text or "").encode())]
        assert found.pop(doc_id) == (len(ids), *digests)
    assert not found


def _halved(points: list[dict], leaves: int, shard: int, extents: dict) -> dict[int, int]:
    """doc_id to shard: cut along the widest dimension next to the median of bytes, then each side again."""
    if leaves == 1:
        return {p["doc_id"]: shard for p in points}
    widths = {d: (max(p[d] for p in points) - min(p[d] for p in points)) / extents[d] for d in shards.DIMENSIONS}
    along, few = max(shards.DIMENSIONS, key=widths.get), leaves // 2
    wanted, at = sum(p["size"] for p in points) * few / leaves, defaultdict(int)
    for p in points:
        at[p[along]] += p["size"]
    below, values = 0, sorted(at)
    for value in values:
        if below + at[value] >= wanted:
            break
        below += at[value]
    cut = value + (below + at[value] - wanted < wanted - below)
    left, right = ([p for p in points if (p[along] >= cut) == side] for side in (False, True))
    return _halved(left, few, shard, extents) | _halved(right, leaves - few, shard + few, extents)


def test_shards_equal_plain_recursive_halving(spark, rows, folder):
    points = [r.asDict() for r in shards._points(spark.read.parquet(f"{folder}/documents.parquet")).collect()]
    extents = {d: max(p[d] for p in points) - min(p[d] for p in points) + 1 for d in shards.DIMENSIONS}
    found = shards.eight_shards(spark, folder).collect()
    assert {r["doc_id"]: r["shard"] for r in found} == _halved(points, 8, 0, extents)
    texts, slots = {i: (t or "").encode() for i, t, *_ in rows}, defaultdict(list)
    for r in found:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]]))
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def _shares(sizes: dict) -> dict:
    """Targets by pouring again and again what full sources can't take."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    targets, left = {}, 1.5 * sum(sizes.values())
    while len(targets) < len(sizes):
        open_ = [s for s in order if s not in targets]
        share = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if share * weights[s] > 2 * sizes[s]]
        for s in full or open_:
            targets[s] = 2 * sizes[s] if full else share * weights[s]
        left -= sum(2 * sizes[s] for s in full)
    return targets


def test_targets_and_words_taken(spark, rows, folder):
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    sizes, taken = Counter(), Counter()
    for i, _, _, source in rows:
        sizes[source] += words[i]
    targets = _shares(sizes)
    for r in mixing.source_mixture(spark, folder).collect():
        assert (r["size"], r["source_size"]) == (words[r["doc_id"]], sizes[r["source"]])
        assert math.isclose(r["target"], targets[r["source"]], rel_tol=1e-9)
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
    # The longest text of a source is as near as copies can come.
    longest = {s: max(words[i] for i, _, _, source in rows if source == s) for s in sizes}
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)
