"""Calibrated scores against pooling one list, and the properties that name the only right answer."""

import random
from collections import defaultdict

import pytest

from cardwatch.operators.calibration import calibrate


def pooled_list(points):
    """Rates of one group's (score, label) points: repeat until no rate falls."""
    scores = defaultdict(list)
    for score, label in points:
        scores[score].append(label)
    pools = [[[s], scores[s]] for s in sorted(scores)]
    mean = lambda x: sum(x) / len(x)
    while falls := [i for i in range(len(pools) - 1) if mean(pools[i][1]) > mean(pools[i + 1][1])]:
        right = pools.pop(falls[0] + 1)
        pools[falls[0]] = [pools[falls[0]][0] + right[0], pools[falls[0]][1] + right[1]]
    return {s: (len(scores[s]), sum(scores[s]), mean(labels)) for members, labels in pools for s in members}


@pytest.mark.parametrize("range_scores", [40, 200_000])
def test_equals_pooling_one_list(spark, range_scores):
    rng = random.Random(4)
    rows = []
    for version in ("a", "b", None):
        for _ in range(600):
            score = rng.choice([round(rng.random(), 2), rng.random(), 0.0, 1.0])
            rows.append((version, score, int(rng.random() < score ** 2)))
    odd = [("a", None, 1), ("a", float("nan"), 1), ("a", 0.5, None), ("only unlabelled", 0.5, None)]
    df = spark.createDataFrame(rows + odd, "v string, p double, y int")
    got = {(r.v, r.p): (r.rows, r.frauds, r.calibrated) for r in calibrate(df, "p", "y", "v", range_scores).collect()}
    want = {(v, p): x for v in ("a", "b", None) for p, x in pooled_list([r[1:] for r in rows if r[0] == v]).items()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and got[k][2] == pytest.approx(want[k][2]) for k in want)


def test_one_fall_is_pooled(spark):
    df = spark.createDataFrame([("m", 0.1 * i, y) for i, y in enumerate([0, 1, 0, 1], 1)], "v string, p double, y int")
    assert [r.calibrated for r in calibrate(df, "p", "y", "v").orderBy("p").collect()] == [0, 0.5, 0.5, 1]


def test_empty_table(spark):
    assert calibrate(spark.createDataFrame([], "v string, p double, y int"), "p", "y", "v").count() == 0
