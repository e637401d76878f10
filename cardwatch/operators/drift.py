"""Population stability (PSI) of actual values against training-time values.

Bins are ten equal-width bins on the expected range with open outer edges;
a value's bin is the number of the nine inner edges at or below it. Empty
shares become 1e-6 without renormalising. The bin edges are one row per
feature, broadcast to the counting step; everything else is a partial
aggregate by (group, feature, bin).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BINS = 10
EMPTY_SHARE = 1e-6


def _clean(df: DataFrame, value: str) -> DataFrame:
    v = F.col(value).cast("double")
    return df.withColumn(value, v).filter(v.isNotNull() & ~F.isnan(v))


def severity(psi: Column) -> Column:
    """STABLE below 0.1, MODERATE DRIFT below 0.2, otherwise MAJOR DRIFT."""
    return (F.when(psi.isNull(), F.lit(None).cast("string")).when(psi < 0.1, "STABLE")
            .when(psi < 0.2, "MODERATE DRIFT").otherwise("MAJOR DRIFT"))


def bin_edges(expected: DataFrame, feature: str = "feature", value: str = "value") -> DataFrame:
    """Per feature: expected count and the nine inner edges min + i (max - min) / 10."""
    e = _clean(expected, value)
    stats = e.groupBy(feature).agg(F.count(F.lit(1)).alias("expected_rows"), F.min(value).alias("_lo"),
                                   F.max(value).alias("_hi"))
    edges = F.transform(F.sequence(F.lit(1), F.lit(N_BINS - 1)),
                        lambda i: F.col("_lo") + (i.cast("double") * (F.col("_hi") - F.col("_lo"))) / F.lit(float(N_BINS)))
    return stats.select(feature, "expected_rows", edges.alias("_edges"))


def _binned(df: DataFrame, edges: DataFrame, feature: str, value: str) -> DataFrame:
    out = df.join(F.broadcast(edges.select(feature, "_edges")), feature)
    return out.withColumn("_bin", F.size(F.filter("_edges", lambda e: e <= F.col(value))))


def psi(actual: DataFrame, expected: DataFrame, groups: Sequence[str] = (), feature: str = "feature",
        value: str = "value") -> DataFrame:
    """PSI per group and feature having both expected and actual values.

    Returns groups, feature, expected_rows, actual_rows and psi.
    """
    groups = list(groups)
    edges = bin_edges(expected, feature, value)
    e_counts = (_binned(_clean(expected, value), edges, feature, value)
                .groupBy(feature, "_bin").agg(F.count(F.lit(1)).alias("_ce")))
    a_counts = (_binned(_clean(actual, value), edges, feature, value)
                .groupBy(*groups, feature, "_bin").agg(F.count(F.lit(1)).alias("_ca")))
    a_tot = a_counts.groupBy(*groups, feature).agg(F.sum("_ca").alias("actual_rows"))
    grid = a_tot.select("*", F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))).alias("_bin"))
    grid = grid.join(a_counts, [*groups, feature, "_bin"], "left").join(
        F.broadcast(e_counts), [feature, "_bin"], "left").join(F.broadcast(edges.select(feature, "expected_rows")), feature)
    sa = F.coalesce(F.col("_ca"), F.lit(0)) / F.col("actual_rows")
    se = F.coalesce(F.col("_ce"), F.lit(0)) / F.col("expected_rows")
    sa = F.when(sa == 0, F.lit(EMPTY_SHARE)).otherwise(sa)
    se = F.when(se == 0, F.lit(EMPTY_SHARE)).otherwise(se)
    grid = grid.withColumn("_term", (sa - se) * F.log(sa / se))
    return grid.groupBy(*groups, feature).agg(F.first("expected_rows").alias("expected_rows"),
                                               F.first("actual_rows").alias("actual_rows"),
                                               F.sum("_term").alias("psi"))


def psi_single(actual: DataFrame, expected: DataFrame, value: str = "value") -> DataFrame:
    """One row: expected_rows, actual_rows (values kept) and psi; psi is null when a side is empty."""
    a = actual.select(F.lit("x").alias("feature"), F.col(value).alias("value"))
    e = expected.select(F.lit("x").alias("feature"), F.col(value).alias("value"))
    p = psi(a, e)
    counts = (_clean(e, "value").agg(F.count(F.lit(1)).alias("expected_rows"))
              .join(_clean(a, "value").agg(F.count(F.lit(1)).alias("actual_rows")), how="left"))
    return counts.join(p.select("psi"), how="left").select("expected_rows", "actual_rows", "psi")


def with_alerts(report: DataFrame, threshold: float = 0.2) -> DataFrame:
    return report.withColumn("severity", severity(F.col("psi"))).withColumn("alert", F.col("psi") > threshold)
