"""Bucketed ordered scans against plain Python, with buckets small enough to cross many boundaries."""

from __future__ import annotations

import random

from tickgate.functions.sequence import dense_index, max_before, next_in_order


def test_dense_index_and_next(spark):
    rng = random.Random(7)
    keys = sorted(rng.sample(range(0, 5000), 300))
    parts = {k: rng.choice("ab") for k in keys}
    df = spark.createDataFrame([(k, parts[k]) for k in keys], "k long, p string")
    got = {(r["p"], r["k"]): r["idx"] for r in dense_index(df, "k", ["p"], bucket_width=64).collect()}
    for p in "ab":
        mine = [k for k in keys if parts[k] == p]
        assert [got[(p, k)] for k in mine] == list(range(1, len(mine) + 1))
    nxt = {r["k"]: r["nxt"] for r in next_in_order(df.select("k"), "k", "nxt", bucket_width=64).collect()}
    assert nxt == dict(zip(keys, keys[1:] + [None]))


def test_max_before(spark):
    rng = random.Random(3)
    keys = sorted(rng.sample(range(0, 10000), 400))
    values = {k: rng.choice([None, rng.randint(0, 1000)]) for k in keys}
    df = spark.createDataFrame([(k, values[k]) for k in keys], "k long, v long")
    got = {r["k"]: r["m"] for r in max_before(df, "k", "v", "m", bucket_width=50).collect()}
    best = None
    for k in keys:
        assert got[k] == best, k
        if values[k] is not None:
            best = values[k] if best is None else max(best, values[k])
