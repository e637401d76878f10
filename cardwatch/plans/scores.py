"""Queries over the scoring log (``score_log``): tiers, quality, impact and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import metrics as Q
from cardwatch.operators.calibration import calibrate
from cardwatch.operators import monitor as M
from cardwatch.sources.tables import read_table, write_report


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk tier and alert flag of every logged score."""
    return M.risk_tiers(score_log(spark, data_dir)).select(
        "transaction_id", "scored_at", "model_arm", "fraud_probability", "risk_level", "is_alert")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of logged scores against known labels, per model arm."""
    return Q.average_precision(score_log(spark, data_dir), "fraud_probability", "is_fraud", groups=["model_arm"])


def canary_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    ap = Q.average_precision(score_log(spark, data_dir), "fraud_probability", "is_fraud", groups=["model_arm"])
    return Q.promotion_verdict(ap)


def canary_promotion(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Whether the canary may replace the stable model; optionally written as a JSON report."""
    verdict = canary_verdict(spark, data_dir)
    if report_path:
        write_report(verdict, report_path)
    return verdict


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed fraud rate for each score of each model version, never falling as the score rises."""
    return calibrate(score_log(spark, data_dir), "fraud_probability", "is_fraud", "model_version")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and net benefit per alert threshold, and the best threshold."""
    return Q.threshold_sweep(score_log(spark, data_dir), "fraud_probability", "is_fraud", "amount")


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model arm, fraud caught, money saved and customers blocked, against a legacy rule system."""
    return Q.business_impact(score_log(spark, data_dir), "fraud_probability", "is_fraud", "amount", "model_arm")


def alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring traffic and alerts per minute, with the five-minute alert share."""
    return M.alert_rates(score_log(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative score distribution per five-minute window."""
    return M.score_histogram(score_log(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p95 and p99 latency per five-minute window, from the latency histogram."""
    return M.latency_quantiles(score_log(spark, data_dir))


def rolling_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of labelled alerts over the trailing hour, per minute."""
    return M.rolling_precision(score_log(spark, data_dir))


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes when the latency or fraud-rate rule held long enough to fire."""
    return M.sustained_alerts(score_log(spark, data_dir))


_S = "s AS (SELECT *, scored_at AT TIME ZONE 'UTC' AS ts FROM score_log)"

RISK_TIERS_SQL = f"""
WITH {_S}
SELECT transaction_id, ts AS scored_at, model_arm, fraud_probability,
       CASE WHEN fraud_probability IS NULL THEN NULL WHEN fraud_probability > 0.7 THEN 'HIGH'
            WHEN fraud_probability > 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       fraud_probability > 0.7 AS is_alert
FROM s
"""

# Average precision by its definition: for each distinct score, the rows
# flagged at that score are all rows scoring at least as high.
_AP = """
l AS (SELECT model_arm, fraud_probability AS p, is_fraud AS y FROM score_log
      WHERE fraud_probability IS NOT NULL AND is_fraud IS NOT NULL),
d AS (SELECT model_arm, p, count(*) FILTER (WHERE y = 1) AS pos FROM l GROUP BY ALL),
k AS (SELECT d.model_arm, d.p, d.pos,
             (SELECT count(*) FROM l WHERE l.model_arm = d.model_arm AND l.p >= d.p) AS flagged,
             (SELECT count(*) FILTER (WHERE y = 1) FROM l WHERE l.model_arm = d.model_arm AND l.p >= d.p) AS tp
      FROM d),
ap AS (SELECT model_arm, sum(pos * tp / flagged) AS s FROM k GROUP BY model_arm),
n AS (SELECT model_arm, count(*) AS rows, count(*) FILTER (WHERE y = 1) AS frauds FROM l GROUP BY model_arm)
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_AP}
SELECT n.model_arm, rows, frauds, CASE WHEN frauds > 0 THEN s / frauds END AS average_precision
FROM n JOIN ap USING (model_arm)
"""

CANARY_PROMOTION_SQL = f"""
WITH {_AP},
r AS (SELECT n.model_arm, CASE WHEN frauds > 0 THEN s / frauds END AS a FROM n JOIN ap USING (model_arm)),
v AS (SELECT (SELECT a FROM r WHERE model_arm = 'stable') AS stable_ap, (SELECT a FROM r WHERE model_arm = 'canary') AS canary_ap)
SELECT stable_ap, canary_ap, canary_ap - stable_ap AS delta, canary_ap >= stable_ap - 0.01 AS promote FROM v
"""

THRESHOLD_SWEEP_SQL = """
WITH l AS (SELECT fraud_probability AS p, is_fraud AS y, amount FROM score_log
           WHERE fraud_probability IS NOT NULL AND is_fraud IS NOT NULL),
t AS (SELECT k / 100.0 AS threshold FROM range(1, 100) r(k)),
c AS (SELECT threshold,
        count(*) FILTER (WHERE p > threshold AND y = 1) AS tp,
        count(*) FILTER (WHERE p > threshold AND y <> 1) AS fp,
        count(*) FILTER (WHERE p <= threshold AND y = 1) AS fn,
        coalesce(sum(amount) FILTER (WHERE p > threshold AND y = 1), 0) AS caught_amount
      FROM t, l GROUP BY threshold),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
             caught_amount - 24 * fp AS net_benefit FROM c)
SELECT threshold, tp, fp, fn, precision, recall, caught_amount, net_benefit,
       row_number() OVER (ORDER BY net_benefit DESC, threshold) = 1 AS is_best
FROM m
"""

BUSINESS_IMPACT_SQL = """
WITH l AS (SELECT * FROM score_log WHERE fraud_probability IS NOT NULL AND is_fraud IS NOT NULL),
a AS (SELECT model_arm,
        count(*) FILTER (WHERE is_fraud = 1) AS frauds,
        count(*) FILTER (WHERE is_fraud = 1 AND fraud_probability > 0.7) AS caught,
        coalesce(sum(amount) FILTER (WHERE is_fraud = 1 AND fraud_probability > 0.7), 0) AS value_saved,
        coalesce(sum(amount) FILTER (WHERE is_fraud = 1 AND fraud_probability <= 0.7), 0) AS value_lost,
        count(*) FILTER (WHERE is_fraud <> 1 AND fraud_probability > 0.7) AS false_positives,
        coalesce(sum(amount) FILTER (WHERE is_fraud = 1), 0) AS fraud_amount
      FROM l GROUP BY model_arm)
SELECT model_arm, frauds, caught, frauds - caught AS missed, value_saved, value_lost, false_positives,
       0.6 * frauds AS legacy_caught, 0.6 * frauds / 0.2 - 0.6 * frauds AS legacy_false_positives,
       0.6 * fraud_amount AS legacy_value_saved, value_saved - 0.6 * fraud_amount AS net_fraud_savings,
       (0.6 * frauds / 0.2 - 0.6 * frauds) - false_positives AS friction_reduction
FROM a
"""

ALERT_RATES_SQL = f"""
WITH {_S},
m AS (SELECT date_trunc('minute', ts) AS minute, count(*) AS requests,
             count(*) FILTER (WHERE fraud_probability > 0.7) AS alerts FROM s GROUP BY ALL)
SELECT minute, requests, alerts, requests / 60 AS request_rate, alerts / 60 AS alert_rate,
       (SELECT sum(alerts) FROM m b WHERE b.minute BETWEEN m.minute - INTERVAL 4 MINUTE AND m.minute) /
       (SELECT sum(requests) FROM m b WHERE b.minute BETWEEN m.minute - INTERVAL 4 MINUTE AND m.minute) AS alert_share_5m,
       (SELECT count(*) FROM s WHERE s.ts < m.minute + INTERVAL 1 MINUTE) AS total_requests,
       (SELECT count(*) FILTER (WHERE fraud_probability > 0.7) FROM s WHERE s.ts < m.minute + INTERVAL 1 MINUTE) AS total_alerts
FROM m
"""

SCORE_HISTOGRAM_SQL = f"""
WITH {_S},
w AS (SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start FROM s),
b(le, bound) AS (VALUES ('0.1', 0.1), ('0.2', 0.2), ('0.3', 0.3), ('0.4', 0.4), ('0.5', 0.5), ('0.6', 0.6),
                        ('0.7', 0.7), ('0.8', 0.8), ('0.9', 0.9), ('1.0', 1.0), ('+Inf', 'infinity'::DOUBLE))
SELECT w.window_start, b.le,
       (SELECT count(*) FROM s WHERE time_bucket(INTERVAL 5 MINUTE, s.ts) = w.window_start
          AND s.fraud_probability <= b.bound) AS count
FROM w, b
"""

_LAT_BUCKETS = "[5, 10, 15, 20, 25, 30, 50, 100]"

LATENCY_QUANTILES_SQL = f"""
WITH {_S},
x AS (SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, latency_ms FROM s WHERE latency_ms IS NOT NULL),
c AS (SELECT window_start, count(*) AS n, b.i, b.upper,
             count(*) FILTER (WHERE latency_ms <= b.upper) AS cum
      FROM x, (SELECT unnest(range(1, 9)) AS i, unnest({_LAT_BUCKETS}) AS upper) b GROUP BY window_start, b.i, b.upper),
cc AS (SELECT *, coalesce(lag(cum) OVER (PARTITION BY window_start ORDER BY i), 0) AS below,
              coalesce(lag(upper) OVER (PARTITION BY window_start ORDER BY i), 0) AS lower FROM c),
q AS (SELECT window_start, n, qq.q, qq.name,
             coalesce(min_by(lower + (upper - lower) * (qq.q * n - below) / (cum - below), i) FILTER (WHERE cum >= qq.q * n), 100) AS v
      FROM cc, (VALUES (0.5, 'p50'), (0.95, 'p95'), (0.99, 'p99')) qq(q, name) GROUP BY window_start, n, qq.q, qq.name)
SELECT window_start, any_value(n) AS observations,
       max(v) FILTER (WHERE name = 'p50') AS p50, max(v) FILTER (WHERE name = 'p95') AS p95,
       max(v) FILTER (WHERE name = 'p99') AS p99
FROM q GROUP BY window_start
"""

ROLLING_PRECISION_SQL = f"""
WITH {_S},
a AS (SELECT ts, is_fraud FROM s WHERE fraud_probability > 0.7 AND is_fraud IS NOT NULL),
m AS (SELECT DISTINCT date_trunc('minute', ts) + to_minutes(k) AS window_end FROM a, range(1, 61) r(k))
SELECT m.window_end, count(*) AS alerts, count(*) FILTER (WHERE a.is_fraud = 1) AS true_alerts,
       count(*) FILTER (WHERE a.is_fraud = 1) / count(*) AS precision
FROM m JOIN a ON a.ts >= m.window_end - INTERVAL 1 HOUR AND a.ts < m.window_end
GROUP BY m.window_end
"""

SUSTAINED_ALERTS_SQL = f"""
WITH {_S},
bounds AS (SELECT to_timestamp(floor(epoch(min(ts)) / 15) * 15) AS lo, max(ts) + INTERVAL 5 MINUTE AS hi FROM s),
e AS (SELECT unnest(generate_series(lo, hi, INTERVAL 15 SECOND)) AT TIME ZONE 'UTC' AS instant FROM bounds),
w AS (SELECT e.instant, count(s.ts) AS n, count(*) FILTER (WHERE s.fraud_probability > 0.7) AS alerts,
             count(s.latency_ms) AS ln, [count(*) FILTER (WHERE s.latency_ms <= 5), count(*) FILTER (WHERE s.latency_ms <= 10), count(*) FILTER (WHERE s.latency_ms <= 15), count(*) FILTER (WHERE s.latency_ms <= 20), count(*) FILTER (WHERE s.latency_ms <= 25), count(*) FILTER (WHERE s.latency_ms <= 30), count(*) FILTER (WHERE s.latency_ms <= 50), count(*) FILTER (WHERE s.latency_ms <= 100)] AS cum
      FROM e LEFT JOIN s ON s.ts > e.instant - INTERVAL 5 MINUTE AND s.ts <= e.instant GROUP BY e.instant),
w2 AS (SELECT * FROM w),
p AS (SELECT instant, n, alerts,
        CASE WHEN ln > 0 THEN coalesce(
          (SELECT min_by(CASE WHEN i = 1 THEN 0 ELSE [5, 10, 15, 20, 25, 30, 50, 100][i - 1] END
                         + ([5, 10, 15, 20, 25, 30, 50, 100][i] - CASE WHEN i = 1 THEN 0 ELSE [5, 10, 15, 20, 25, 30, 50, 100][i - 1] END)
                           * (0.99 * ln - CASE WHEN i = 1 THEN 0 ELSE cum[i - 1] END)
                           / (cum[i] - CASE WHEN i = 1 THEN 0 ELSE cum[i - 1] END), i)
           FROM range(1, 9) r(i) WHERE cum[i] >= 0.99 * ln), 100) END AS p99
      FROM w2),
c AS (SELECT instant, 'HighInferenceLatency' AS alert_name, 'warning' AS severity, 120 AS hold,
             n > 0 AND p99 > 20 AS ok FROM p
      UNION ALL
      SELECT instant, 'FraudRateSpike', 'critical', 180, n > 0 AND alerts / n > 0.05 FROM p),
r AS (SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY alert_name ORDER BY instant) AS grp FROM c),
runs AS (SELECT alert_name, severity, hold, grp, min(instant) AS s0, max(instant) AS s1 FROM r WHERE ok GROUP BY ALL)
SELECT alert_name, severity, s0 + to_seconds(hold) AS fired_at, s1 + INTERVAL 15 SECOND AS resolved_at
FROM runs WHERE epoch(s1) - epoch(s0) >= hold
"""

# The best non-decreasing curve is, at each score, the largest over all starts at or below it of the
# smallest mean from there to any end at or above it.
CALIBRATE_SCORES_SQL = """
WITH s AS (SELECT model_version, fraud_probability, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS frauds
           FROM score_log WHERE is_fraud IS NOT NULL AND NOT isnan(fraud_probability) GROUP BY ALL),
c AS (SELECT *, row_number() OVER w AS i, sum(rows) OVER w AS n, sum(frauds) OVER w AS k
      FROM s WINDOW w AS (PARTITION BY model_version ORDER BY fraud_probability)),
m AS (SELECT a.model_version, a.i AS first, b.i, min((b.k - a.k + a.frauds) / (b.n - a.n + a.rows))
             OVER (PARTITION BY a.model_version, a.i ORDER BY b.i DESC) AS least
      FROM c a JOIN c b ON a.model_version = b.model_version AND a.i <= b.i)
SELECT c.model_version, c.fraud_probability, c.rows, c.frauds, max(m.least) AS calibrated
FROM c JOIN m USING (model_version, i) GROUP BY ALL
"""
