"""Queries over the stored transactions (``txn_ledger``).

Each ``*_SQL`` constant states the same result in DuckDB SQL, written
another way (self-joins instead of window frames), over views named after
the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import velocity as V
from cardwatch.sources.tables import read_table
from cardwatch.sources.topic import encode_events as _encode_events


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_ledger")


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time velocity, baseline, ratios and flags for every stored transaction."""
    v = V.transaction_velocity(ledger(spark, data_dir))
    return v.select("transaction_id", "event_ts", "user_id", "amount", "txn_count_10m",
                    "total_amount_10m", "unique_merchants_10m", "unique_countries_10m",
                    "txn_count_1h", "avg_daily_txn_count", "avg_daily_amount", "velocity_ratio",
                    "amount_spike_ratio", "high_velocity_flag", "amount_spike_flag")


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions unusually fast or large for their user, given only what was known then."""
    v = V.unusual_transactions(V.transaction_velocity(ledger(spark, data_dir)))
    return v.select("transaction_id", "event_ts", "user_id", "amount", "txn_count_10m",
                    "velocity_ratio", "amount_spike_ratio",
                    F.coalesce("high_velocity_flag", F.lit(0)).alias("high_velocity_flag"),
                    F.coalesce("amount_spike_flag", F.lit(0)).alias("amount_spike_flag"))


def trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 1-hour and 24-hour transaction counts per transaction."""
    t = V.trailing_counts(ledger(spark, data_dir).select("transaction_id", "event_ts", "user_id"))
    return t.select("transaction_id", "event_ts", "user_id", "txn_count_1h", "txn_count_24h")


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each amount is against all of its user's amounts."""
    z = V.amount_zscore(ledger(spark, data_dir).select("transaction_id", "event_ts", "user_id", "amount"))
    return z.select("transaction_id", "event_ts", "user_id", "amount_zscore")


def time_since_last_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the same user's previous transaction."""
    t = V.time_since_last(ledger(spark, data_dir).select("transaction_id", "event_ts", "user_id"))
    return t.select("transaction_id", "event_ts", "user_id", "seconds_since_last")


def recent_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per user, activity in the ten minutes up to ``as_of`` (default: the newest row)."""
    return V.recent_activity(ledger(spark, data_dir), as_of)


def daily_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per user and day, count and amount over the 30 days before ``as_of``, less the last hour."""
    return V.daily_totals(ledger(spark, data_dir), as_of)


def historical_baseline(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per user, typical daily count and amount over active days."""
    return V.historical_baseline(V.daily_totals(ledger(spark, data_dir), as_of))


def velocity_flags(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recently active users against their daily baseline, with ratio flags."""
    led = ledger(spark, data_dir)
    return V.velocity_flags(V.recent_activity(led, as_of), V.historical_baseline(V.daily_totals(led, as_of)))


def user_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup per user."""
    return V.user_hourly_stats(ledger(spark, data_dir))


def sliding_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and sliding ten-minute window: count, amount and distinct categories and countries."""
    return V.sliding_windows(ledger(spark, data_dir))


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the newest sliding ten-minute window, as a feature lookup serves it."""
    return V.latest_features(ledger(spark, data_dir))


def device_sharing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: users sharing it and fraud-labelled user links."""
    return V.device_sharing(ledger(spark, data_dir))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions as keyed JSON messages for the topic."""
    return _encode_events(ledger(spark, data_dir))


_T = """t AS (SELECT transaction_id, user_id, event_ts AT TIME ZONE 'UTC' AS ts, amount,
               merchant_id, merchant_cat, country, device_id, is_fraud FROM txn_ledger)"""
_ASOF = "(SELECT max(event_ts AT TIME ZONE 'UTC') FROM txn_ledger)"

TRANSACTION_VELOCITY_SQL = f"""
WITH {_T},
r AS (
  SELECT a.transaction_id, a.ts AS event_ts, a.user_id, a.amount,
    count(*) FILTER (WHERE b.ts >= a.ts - INTERVAL 10 MINUTE) AS txn_count_10m,
    sum(b.amount) FILTER (WHERE b.ts >= a.ts - INTERVAL 10 MINUTE) AS total_amount_10m,
    count(DISTINCT b.merchant_id) FILTER (WHERE b.ts >= a.ts - INTERVAL 10 MINUTE) AS unique_merchants_10m,
    count(DISTINCT b.country) FILTER (WHERE b.ts >= a.ts - INTERVAL 10 MINUTE) AS unique_countries_10m,
    count(*) FILTER (WHERE b.ts >= a.ts - INTERVAL 1 HOUR) AS txn_count_1h,
    count(*) FILTER (WHERE b.ts <= a.ts - INTERVAL 1 HOUR) AS base_cnt,
    sum(b.amount) FILTER (WHERE b.ts <= a.ts - INTERVAL 1 HOUR) AS base_amt,
    count(DISTINCT CAST(b.ts AS DATE)) FILTER (WHERE b.ts <= a.ts - INTERVAL 1 HOUR) AS active_days
  FROM t a JOIN t b ON a.user_id = b.user_id AND b.ts <= a.ts AND b.ts >= a.ts - INTERVAL 30 DAY
  GROUP BY a.transaction_id, a.ts, a.user_id, a.amount),
s AS (
  SELECT *, CASE WHEN active_days > 0 THEN base_cnt / active_days END AS avg_daily_txn_count,
            CASE WHEN active_days > 0 THEN CAST(base_amt AS DOUBLE) / active_days END AS avg_daily_amount
  FROM r),
q AS (
  SELECT *, CASE WHEN avg_daily_txn_count <> 0 THEN txn_count_10m * 144.0 / avg_daily_txn_count END AS velocity_ratio,
            CASE WHEN avg_daily_amount <> 0 THEN CAST(total_amount_10m AS DOUBLE) / avg_daily_amount END AS amount_spike_ratio
  FROM s)
SELECT transaction_id, event_ts, user_id, amount, txn_count_10m, total_amount_10m, unique_merchants_10m,
       unique_countries_10m, txn_count_1h, avg_daily_txn_count, avg_daily_amount, velocity_ratio,
       amount_spike_ratio, CAST(velocity_ratio > 10 AS INT) AS high_velocity_flag,
       CAST(amount_spike_ratio > 5 AS INT) AS amount_spike_flag
FROM q
"""

UNUSUAL_TRANSACTIONS_SQL = f"""
SELECT transaction_id, event_ts, user_id, amount, txn_count_10m, velocity_ratio, amount_spike_ratio,
       coalesce(high_velocity_flag, 0) AS high_velocity_flag, coalesce(amount_spike_flag, 0) AS amount_spike_flag
FROM ({TRANSACTION_VELOCITY_SQL}) v
WHERE velocity_ratio > 10 OR amount_spike_ratio > 5
"""

TRAILING_COUNTS_SQL = f"""
WITH {_T}
SELECT a.transaction_id, a.ts AS event_ts, a.user_id,
  count(*) FILTER (WHERE b.ts >= a.ts - INTERVAL 1 HOUR) AS txn_count_1h,
  count(*) AS txn_count_24h
FROM t a JOIN t b ON a.user_id = b.user_id AND b.ts <= a.ts AND b.ts >= a.ts - INTERVAL 24 HOUR
GROUP BY a.transaction_id, a.ts, a.user_id
"""

AMOUNT_ZSCORE_SQL = f"""
WITH {_T},
s AS (SELECT user_id, avg(CAST(amount AS DOUBLE)) m, stddev_samp(CAST(amount AS DOUBLE)) sd FROM t GROUP BY user_id)
SELECT t.transaction_id, t.ts AS event_ts, t.user_id,
       CASE WHEN sd > 0 THEN (CAST(amount AS DOUBLE) - m) / sd END AS amount_zscore
FROM t JOIN s USING (user_id)
"""

TIME_SINCE_LAST_TXN_SQL = f"""
WITH {_T}
SELECT transaction_id, ts AS event_ts, user_id,
       (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, transaction_id))) / 1e6
         AS seconds_since_last
FROM t
"""

RECENT_ACTIVITY_SQL = f"""
WITH {_T}
SELECT user_id, count(*) AS txn_count_10m, sum(amount) AS total_amount_10m,
       avg(CAST(amount AS DOUBLE)) AS avg_amount_10m, max(amount) AS max_amount_10m,
       count(DISTINCT merchant_id) AS unique_merchants_10m, count(DISTINCT country) AS unique_countries_10m,
       count(DISTINCT device_id) AS unique_devices_10m
FROM t WHERE ts BETWEEN {_ASOF} - INTERVAL 10 MINUTE AND {_ASOF}
GROUP BY user_id
"""

DAILY_TOTALS_SQL = f"""
WITH {_T}
SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS daily_txn_count, sum(amount) AS daily_amount
FROM t WHERE ts BETWEEN {_ASOF} - INTERVAL 30 DAY AND {_ASOF} - INTERVAL 1 HOUR
GROUP BY ALL
"""

HISTORICAL_BASELINE_SQL = f"""
SELECT user_id, count(*) AS active_days, avg(daily_txn_count) AS avg_daily_txn_count,
       stddev_samp(daily_txn_count) AS stddev_daily_txn_count,
       avg(CAST(daily_amount AS DOUBLE)) AS avg_daily_amount,
       quantile_cont(CAST(daily_amount AS DOUBLE), 0.95) AS p95_daily_amount
FROM ({DAILY_TOTALS_SQL}) d GROUP BY user_id
"""

VELOCITY_FLAGS_SQL = f"""
WITH ra AS ({RECENT_ACTIVITY_SQL}), hb AS ({HISTORICAL_BASELINE_SQL}),
j AS (
  SELECT ra.user_id, txn_count_10m, total_amount_10m, avg_daily_txn_count, avg_daily_amount,
         CASE WHEN avg_daily_txn_count <> 0 THEN txn_count_10m * 144.0 / avg_daily_txn_count END AS velocity_ratio,
         CASE WHEN avg_daily_amount <> 0 THEN CAST(total_amount_10m AS DOUBLE) / avg_daily_amount END AS amount_spike_ratio
  FROM ra LEFT JOIN hb USING (user_id))
SELECT *, CAST(velocity_ratio > 10 AS INT) AS high_velocity_flag, CAST(amount_spike_ratio > 5 AS INT) AS amount_spike_flag
FROM j
"""

USER_HOURLY_STATS_SQL = f"""
WITH {_T}
SELECT user_id, date_trunc('hour', ts) AS bucket, count(*) AS txn_count, sum(amount) AS total_amount,
       avg(CAST(amount AS DOUBLE)) AS avg_amount, max(amount) AS max_amount,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
FROM t GROUP BY ALL
"""

SLIDING_VELOCITY_SQL = f"""
WITH {_T},
starts AS (SELECT DISTINCT user_id, date_trunc('minute', ts) - to_minutes(k) AS window_start
           FROM t, range(0, 10) r(k))
SELECT s.user_id, s.window_start, s.window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS txn_count_10m, sum(t.amount) AS total_amount_10m,
       count(DISTINCT t.merchant_cat) AS unique_merchants_10m, count(DISTINCT t.country) AS unique_countries_10m
FROM starts s JOIN t ON t.user_id = s.user_id AND t.ts >= s.window_start
                     AND t.ts < s.window_start + INTERVAL 10 MINUTE
GROUP BY ALL
"""

LATEST_FEATURES_SQL = f"""
WITH {_T},
l AS (SELECT user_id, date_trunc('minute', max(ts)) AS window_start FROM t GROUP BY user_id)
SELECT l.user_id, l.window_start, l.window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS txn_count_10m, sum(t.amount) AS total_amount_10m,
       count(DISTINCT t.merchant_cat) AS unique_merchants_10m, count(DISTINCT t.country) AS unique_countries_10m
FROM l JOIN t ON t.user_id = l.user_id AND t.ts >= l.window_start AND t.ts < l.window_start + INTERVAL 10 MINUTE
GROUP BY ALL
"""

DEVICE_SHARING_LEDGER_SQL = f"""
WITH {_T},
e AS (SELECT device_id, user_id, arg_max(coalesce(is_fraud, 0), (ts, transaction_id)) AS label, count(*) AS n
      FROM t WHERE device_id IS NOT NULL GROUP BY device_id, user_id)
SELECT device_id, count(*) AS user_degree, count(*) FILTER (WHERE label = 1) AS fraud_edges,
       count(*) FILTER (WHERE label = 1) / count(*) AS fraud_rate,
       CAST(count(*) > 3 AS INT) AS is_shared_device, sum(n) AS txn_count
FROM e GROUP BY device_id
"""


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of at least 20 payments under 50, at most 5 s apart, by one user on one device."""
    return V.payment_bursts(ledger(spark, data_dir)).select(
        "user_id", "device_id", "burst_start", "burst_end", "payments", "total_amount", "fraud_payments")


CARD_TESTING_BURSTS_SQL = f"""
WITH {_T},
s AS (SELECT *, lag(ts) OVER (PARTITION BY user_id, device_id ORDER BY ts, transaction_id) AS prev
      FROM t WHERE device_id IS NOT NULL AND amount < 50),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR (epoch_us(ts) - epoch_us(prev)) / 1e6 > 5 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id, device_id ORDER BY ts, transaction_id) AS run FROM s)
SELECT user_id, device_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS payments,
       sum(amount) AS total_amount, count(*) FILTER (WHERE is_fraud = 1) AS fraud_payments
FROM g GROUP BY user_id, device_id, run HAVING count(*) >= 20
"""


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose customers were hit by fraud unusually often after paying there."""
    return V.compromised_merchants(ledger(spark, data_dir))


COMPROMISED_MERCHANTS_SQL = f"""
WITH {_T},
u AS (SELECT user_id, min(ts) FILTER (WHERE is_fraud = 1) AS fraud FROM t GROUP BY user_id),
e AS (SELECT count(fraud) / count(*) AS expected_share FROM u),
v AS (SELECT merchant_id, user_id, min(ts) AS first FROM t WHERE merchant_id IS NOT NULL GROUP BY merchant_id, user_id),
m AS (SELECT merchant_id, count(*) AS customers, count(*) FILTER (WHERE first < fraud) AS victims
      FROM v JOIN u USING (user_id) GROUP BY merchant_id)
SELECT merchant_id, customers, victims, victims / customers AS victim_share, expected_share,
       victims / customers / nullif(expected_share, 0) AS lift
FROM m, e
"""
