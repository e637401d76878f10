"""Largest inner products against scoring every pair."""

import math

import numpy as np

from cardwatch.llm import nearest as N


def test_equals_scoring_all_pairs(spark):
    rng = np.random.default_rng(6)
    data = rng.normal(size=(700, 8)).round(1)
    data[100:300] = data[7]  # many equal vectors, so many ties
    rows = [(i, [float(x) for x in v], i) for i, v in enumerate(data)]
    rows += [(700, None, 0), (750, [1.0, None] * 4, 0), (800, [math.nan] * 8, 0), (850, [], 0), (900, [1.0, 2.0], 0), (901, [3.0, -2.0], 0),
             (None, [1.0] * 8, 0), (50, [float(x) for x in data[50]], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = set()
    for q, v in usable:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q and len(w) == len(v))[:5]
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    for shard, block in ((16_384, 4_096), (100, 5)):
        got = N.top_products(table, table.filter("vec_id % 50 = 0"), shard=shard, block=block).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == want


def test_one_very_large_component_costs_no_results(spark):
    rows = [(i, [float(i % 7), float(-i % 5)]) for i in range(60)]
    rows[50] = (50, [1e10, 1.0])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = set()
    for q in (0, 10, 50):
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(rows[q][1], v)), i) for i, v in rows if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    for shard in (16_384, 20):
        assert {tuple(r) for r in N.top_products(table, table.filter("vec_id in (0, 10, 50)"), shard=shard).collect()} == want


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert N.top_products(table, table).count() == 0
