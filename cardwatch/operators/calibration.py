"""Calibrate scores: the non-decreasing curve that fits observed labels best.

Wherever a higher score has a lower rate of fraud than the one before, both get
their common rate, and so on until no rate falls (pool adjacent violators). The
order of pooling does not matter, so scores are pooled within ranges first, and
then the pools of all ranges with each other. Neighbouring pools have different
rates, which are fractions of whole numbers. So n rows leave at most about
n^(2/3) pools in a range, however many different scores there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Different scores that one task pools.
RANGE_SCORES = 200_000


def pool(rows: np.ndarray, frauds: np.ndarray) -> np.ndarray:
    """The pool of each entry, numbered in order, so that rates rise from pool to pool."""
    pools: list[tuple[int, int, int]] = []  # rows, frauds, entries
    for n, hits in zip(rows.tolist(), frauds.tolist()):
        size = 1
        while pools and pools[-1][1] * n >= hits * pools[-1][0]:
            last = pools.pop()
            n, hits, size = n + last[0], hits + last[1], size + last[2]
        pools.append((n, hits, size))
    return np.repeat(np.arange(len(pools)), [p[2] for p in pools])


def calibrate(scored: DataFrame, score: str, label: str, group: str, range_scores: int = RANGE_SCORES) -> DataFrame:
    """Observed rate of label 1 for each score of each group, made to never fall as the score rises.

    Returns ``group``, ``score``, ``rows`` and ``frauds`` with that score, and
    ``calibrated``. Rows without a label or with a null or NaN score take no part.
    """
    known = scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))
    scores = known.groupBy(F.col(group).alias("grp"), F.col(score).cast("double").alias("score")) \
        .agg(F.count("*").alias("n"), F.count(F.when(F.col(label) == 1, 1)).alias("hits"))
    ranges = scores.count() // range_scores + 1
    cuts = scores.approxQuantile("score", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    borders = [-float("inf"), *sorted({c for c in cuts if abs(c) != float("inf")}), float("inf")]
    parts = Bucketizer(splits=borders, inputCol="score", outputCol="part").transform(scores) if len(borders) > 2 else scores.withColumn("part", F.lit(0.0))

    def within(table: pa.Table) -> pa.Table:
        table = table.sort_by("score")
        return table.append_column("pool", pa.array(pool(table["n"].to_numpy(), table["hits"].to_numpy())))

    def across(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("pool", "ascending")])
        n, hits = table["n"].to_numpy(), table["hits"].to_numpy()
        joined = pool(n, hits)
        rate = np.bincount(joined, hits) / np.bincount(joined, n)
        return table.select(["grp", "part", "pool"]).append_column("calibrated", pa.array(rate[joined]))

    kind = scores.schema["grp"].dataType.simpleString()
    pooled = parts.groupBy("grp", "part").applyInArrow(within, f"grp {kind}, score double, n long, hits long, part double, pool long")
    rates = pooled.groupBy("grp", "part", "pool").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")) \
        .groupBy("grp").applyInArrow(across, f"grp {kind}, part double, pool long, calibrated double")
    same = pooled["grp"].eqNullSafe(rates["grp"]) & (pooled["part"] == rates["part"]) & (pooled["pool"] == rates["pool"])
    return pooled.join(rates, same).select(pooled["grp"].alias(group), pooled["score"].alias(score), pooled["n"].alias("rows"),
                                           pooled["hits"].alias("frauds"), "calibrated")
