"""Drift queries: stored amounts and model inputs against the training baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.timecols import HOUR, default_as_of, floor_to, micros
from cardwatch.operators import drift as D
from cardwatch.operators.velocity import transaction_velocity
from cardwatch.plans.ledger import TRANSACTION_VELOCITY_SQL
from cardwatch.sources.tables import read_table

DRIFT_FEATURES = ["amount", "txn_count_10m", "velocity_ratio"]


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drift_baseline")


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of all stored amounts against the training amounts."""
    led = read_table(spark, data_dir, "txn_ledger")
    exp = baseline(spark, data_dir).filter(F.col("feature") == "amount")
    return D.psi_single(led.select(F.col("amount").cast("double").alias("value")), exp)


def _inputs_long(v: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{f}', CAST({f} AS DOUBLE)" for f in DRIFT_FEATURES)
    return v.selectExpr("event_ts", f"stack({len(DRIFT_FEATURES)}, {stack}) AS (feature, value)")


def drift_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """PSI of the last hour's model inputs per feature, with severity, alert and the worst PSI."""
    led = read_table(spark, data_dir, "txn_ledger")
    t = default_as_of(led, "event_ts", as_of)
    lo = F.timestamp_micros(micros(t) - F.lit(HOUR))
    v = transaction_velocity(led, since=lo).filter(F.col("event_ts") <= t)
    rep = D.with_alerts(D.psi(_inputs_long(v), baseline(spark, data_dir)))
    rep = rep.withColumn("worst_psi", F.max("psi").over(Window.partitionBy(F.lit(0))))
    return rep.select("feature", "actual_rows", "psi", "severity", "alert", "worst_psi")


def hourly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each model input per UTC hour over the whole history."""
    v = transaction_velocity(read_table(spark, data_dir, "txn_ledger"))
    long = _inputs_long(v).withColumn("hour", floor_to("event_ts", HOUR))
    rep = D.with_alerts(D.psi(long, baseline(spark, data_dir), groups=["hour"]))
    return rep.select("hour", "feature", "actual_rows", "psi", "severity", "alert")


_PSI = """
e AS (SELECT feature, "value" FROM drift_baseline WHERE "value" IS NOT NULL AND lower(CAST("value" AS VARCHAR)) NOT IN ('nan', '-nan')),
st AS (SELECT feature, count(*) AS ne, min("value") AS lo, max("value") AS hi FROM e GROUP BY feature),
eb AS (SELECT e.feature, (SELECT count(*) FROM range(1, 10) r(i) WHERE st.lo + (i * (st.hi - st.lo)) / 10.0 <= e.value) AS b
       FROM e JOIN st USING (feature)),
ec AS (SELECT feature, b, count(*) AS ce FROM eb GROUP BY ALL),
ab AS (SELECT a.g, a.feature, (SELECT count(*) FROM range(1, 10) r(i) WHERE st.lo + (i * (st.hi - st.lo)) / 10.0 <= a.value) AS b
       FROM a JOIN st USING (feature)),
ac AS (SELECT g, feature, b, count(*) AS ca FROM ab GROUP BY ALL),
tot AS (SELECT g, feature, sum(ca) AS na FROM ac GROUP BY ALL),
grid AS (SELECT tot.g, tot.feature, bins.b, tot.na, st.ne FROM tot JOIN st USING (feature), range(0, 10) bins(b)),
sh AS (SELECT grid.g, grid.feature, na, ne,
              CASE WHEN coalesce(ca, 0) = 0 THEN 1e-6 ELSE ca / na END AS sa,
              CASE WHEN coalesce(ce, 0) = 0 THEN 1e-6 ELSE ce / ne END AS se
       FROM grid LEFT JOIN ac ON ac.g = grid.g AND ac.feature = grid.feature AND ac.b = grid.b
                 LEFT JOIN ec ON ec.feature = grid.feature AND ec.b = grid.b),
p AS (SELECT g, feature, any_value(na) AS actual_rows, sum((sa - se) * ln(sa / se)) AS psi FROM sh GROUP BY ALL)
"""

PSI_SQL = f"""
WITH a AS (SELECT 0 AS g, 'amount' AS feature, CAST(amount AS DOUBLE) AS "value" FROM txn_ledger
           WHERE amount IS NOT NULL),
{_PSI}
SELECT (SELECT ne FROM st WHERE feature = 'amount') AS expected_rows,
       (SELECT count(*) FROM a) AS actual_rows,
       (SELECT psi FROM p) AS psi
"""

_V = f"v AS ({TRANSACTION_VELOCITY_SQL})"

DRIFT_REPORT_SQL = f"""
WITH {_V},
lim AS (SELECT max(event_ts) AS t FROM v),
w AS (SELECT v.* FROM v, lim WHERE event_ts BETWEEN t - INTERVAL 1 HOUR AND t),
a AS (SELECT * FROM (
        SELECT 0 AS g, 'amount' AS feature, CAST(amount AS DOUBLE) AS "value" FROM w
        UNION ALL SELECT 0, 'txn_count_10m', CAST(txn_count_10m AS DOUBLE) FROM w
        UNION ALL SELECT 0, 'velocity_ratio', velocity_ratio FROM w) x
      WHERE "value" IS NOT NULL AND lower(CAST("value" AS VARCHAR)) NOT IN ('nan', '-nan')),
{_PSI}
SELECT feature, actual_rows, psi,
       CASE WHEN psi < 0.1 THEN 'STABLE' WHEN psi < 0.2 THEN 'MODERATE DRIFT' ELSE 'MAJOR DRIFT' END AS severity,
       psi > 0.2 AS alert, max(psi) OVER () AS worst_psi
FROM p
"""

HOURLY_DRIFT_SQL = f"""
WITH {_V},
a AS (SELECT * FROM (
        SELECT date_trunc('hour', event_ts) AS g, 'amount' AS feature, CAST(amount AS DOUBLE) AS "value" FROM v
        UNION ALL SELECT date_trunc('hour', event_ts), 'txn_count_10m', CAST(txn_count_10m AS DOUBLE) FROM v
        UNION ALL SELECT date_trunc('hour', event_ts), 'velocity_ratio', velocity_ratio FROM v) x
      WHERE "value" IS NOT NULL AND lower(CAST("value" AS VARCHAR)) NOT IN ('nan', '-nan')),
{_PSI}
SELECT g AS hour, feature, actual_rows, psi,
       CASE WHEN psi < 0.1 THEN 'STABLE' WHEN psi < 0.2 THEN 'MODERATE DRIFT' ELSE 'MAJOR DRIFT' END AS severity,
       psi > 0.2 AS alert
FROM p
"""
