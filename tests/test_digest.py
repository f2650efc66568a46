"""The chunked ordered concatenation against a brute-force join of the same rows."""

from __future__ import annotations

import random

import pytest

from adpulse.operators.digest import ordered_concat


def _brute(rows, limit=None):
    groups = {}
    for g, item in rows:
        groups.setdefault(g, []).append(item)
    out = {}
    for g, items in groups.items():
        items = sorted(items, key=lambda s: [ord(ch) for ch in s])
        out[g] = ", ".join(items[:limit] if limit else items)
    return out


def _rows():
    rnd = random.Random(7)
    rows = [("hot", f"item{rnd.randint(0, 300):03d}") for _ in range(3000)]  # one group holds most rows
    rows += [(f"g{i % 5}", rnd.choice(["b", "a", "é", "Z", "[x]", "a b", "中", "", "a"])) for i in range(200)]
    rows += [("one", "only")]
    return rows


@pytest.mark.parametrize("limit", [None, 1, 7, 1000, 5000])
@pytest.mark.parametrize("chunks", [1, 3, 16])
def test_ordered_concat_matches_brute_force(spark, limit, chunks):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, item string")
    got = {r["g"]: r["text"] for r in ordered_concat(df, ["g"], limit=limit, chunks=chunks).collect()}
    assert got == _brute(rows, limit)
