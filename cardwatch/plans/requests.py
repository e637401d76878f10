"""Queries over scoring requests (``score_requests``) and the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timecols import MINUTE, shift
from cardwatch.operators import requests as R
from cardwatch.operators import velocity as V
from cardwatch.operators.asof import asof_join
from cardwatch.sources.tables import read_table


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.validate_requests(read_table(spark, data_dir, "score_requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request body checked against the six-field schema, fields typed."""
    return validated(spark, data_dir).select("request_id", "is_valid", "transaction_id", "user_id",
                                             "timestamp", "amount", "merchant_cat", "country")


def calendar_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-time amount, calendar and category-code features per valid request."""
    f = R.serving_features(validated(spark, data_dir).filter("is_valid"))
    return f.select("request_id", "event_ts", "log_amount", "amount_rounded", "is_micro_txn", "hour_of_day",
                    "day_of_week", "is_weekend", "is_night", "merchant_cat_enc", "country_enc")


def canary_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable or canary arm per request, by a hash of the client address."""
    return R.canary_split(read_table(spark, data_dir, "score_requests")).select("request_id", "client_addr", "arm")


def latest_windows(valid_requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each valid request with its user's newest sliding window starting at or before receipt.

    A window starts up to nine minutes before a row in it. So the newest minute
    with a row up to nine minutes after receipt names the window, and only
    windows named by a request are built.
    """
    minutes = ledger.select("user_id", F.date_trunc("minute", "event_ts").alias("_minute")).distinct()
    named = asof_join(valid_requests.withColumn("_reach", shift("received_at", 9 * MINUTE)), minutes, by=["user_id"],
                      left_ts="_reach", right_ts="_minute", right_cols=[])
    start = F.when(F.col("_minute").isNotNull(), F.least("_minute", F.date_trunc("minute", "received_at")))
    named = named.withColumn("window_start", start).drop("_reach", "_minute")
    wanted = named.filter("window_start is not null").select("user_id", "window_start").distinct()
    out = named.join(V.sliding_windows(ledger, wanted=wanted).drop("window_end"), ["user_id", "window_start"], "left")
    return (out.withColumn("found", F.col("window_start").isNotNull())
               .withColumn("txn_count_10m", F.coalesce("txn_count_10m", F.lit(0).cast("long")))
               .withColumn("total_amount_10m", F.coalesce("total_amount_10m", F.lit(0).cast("decimal(22,2)")))
               .withColumn("unique_merchants_10m", F.coalesce("unique_merchants_10m", F.lit(0).cast("long")))
               .withColumn("unique_countries_10m", F.coalesce("unique_countries_10m", F.lit(0).cast("long"))))


def enrich_with_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request with its user's newest velocity window known at receipt, or zeros."""
    valid = validated(spark, data_dir).filter("is_valid").select("request_id", "user_id", "received_at")
    out = latest_windows(valid, read_table(spark, data_dir, "txn_ledger"))
    return out.select("request_id", "user_id", "received_at", "found", "window_start", "txn_count_10m",
                      "total_amount_10m", "unique_merchants_10m", "unique_countries_10m")


def baseline_lookup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The daily baseline a feature lookup returns for every requesting user."""
    users = validated(spark, data_dir).filter("is_valid").select("user_id").distinct()
    base = V.historical_baseline(V.daily_totals(read_table(spark, data_dir, "txn_ledger"), as_of))
    out = users.join(base, "user_id", "left")
    return out.select("user_id", F.col("active_days").isNotNull().alias("found"), "avg_daily_txn_count",
                      "stddev_daily_txn_count", "avg_daily_amount", "p95_daily_amount")


_REQ = r"""
q AS (SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at, client_addr,
        CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj FROM score_requests),
t AS (SELECT *,
        CASE WHEN json_type(obj, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(obj, '$.transaction_id') END AS transaction_id,
        CASE WHEN json_type(obj, '$.user_id') = 'VARCHAR' THEN json_extract_string(obj, '$.user_id') END AS user_id,
        CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN json_extract_string(obj, '$.timestamp') END AS "timestamp",
        CASE WHEN json_type(obj, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.amount') AS DOUBLE)
             WHEN json_type(obj, '$.amount') = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$.amount'), '[+-]?(\d+(\.\d*)?|\.\d+)')
             THEN CAST(json_extract_string(obj, '$.amount') AS DOUBLE) END AS amount,
        CASE WHEN json_type(obj, '$.merchant_cat') = 'VARCHAR' THEN json_extract_string(obj, '$.merchant_cat') END AS merchant_cat,
        CASE WHEN json_type(obj, '$.country') = 'VARCHAR' THEN json_extract_string(obj, '$.country') END AS country
      FROM q),
v AS (SELECT *, coalesce(obj IS NOT NULL AND transaction_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
                 AND amount IS NOT NULL AND merchant_cat IS NOT NULL AND country IS NOT NULL, false) AS is_valid FROM t)
"""

VALIDATE_REQUESTS_SQL = f"""
WITH {_REQ}
SELECT request_id, is_valid,
       CASE WHEN is_valid THEN transaction_id END AS transaction_id, CASE WHEN is_valid THEN user_id END AS user_id,
       CASE WHEN is_valid THEN "timestamp" END AS "timestamp", CASE WHEN is_valid THEN amount END AS amount,
       CASE WHEN is_valid THEN merchant_cat END AS merchant_cat, CASE WHEN is_valid THEN country END AS country
FROM v
"""

CALENDAR_AMOUNT_FEATURES_SQL = rf"""
WITH {_REQ},
codes(code, word) AS (VALUES (0, 'AE'), (1, 'IN'), (2, 'SG'), (3, 'US'), (4, 'XX'), (5, 'crypto'), (6, 'electronics'),
                        (7, 'grocery'), (8, 'restaurant'), (9, 'travel'), (10, 'unknown'), (11, 'utility')),
e AS (SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]\d{{2}}:?\d{{2}})')
        THEN coalesce(try_strptime(regexp_replace(regexp_replace("timestamp", 'Z$', '+0000'), '([+-]\d\d):(\d\d)$', '\1\2'), '%Y-%m-%dT%H:%M:%S.%f%z'),
                      try_strptime(regexp_replace(regexp_replace("timestamp", 'Z$', '+0000'), '([+-]\d\d):(\d\d)$', '\1\2'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC'
        END AS event_ts FROM v WHERE is_valid)
SELECT request_id, event_ts,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
       CAST(amount = floor(amount) AS INT) AS amount_rounded, CAST(amount < 10 AS INT) AS is_micro_txn,
       hour(event_ts) AS hour_of_day, isodow(event_ts) - 1 AS day_of_week,
       CAST(isodow(event_ts) - 1 >= 5 AS INT) AS is_weekend,
       CAST(hour(event_ts) >= 22 OR hour(event_ts) <= 6 AS INT) AS is_night,
       coalesce((SELECT code FROM codes WHERE word = merchant_cat), 10) AS merchant_cat_enc,
       coalesce((SELECT code FROM codes WHERE word = country), 4) AS country_enc
FROM e
"""

ENRICH_WITH_LATEST_SQL = f"""
WITH {_REQ},
l AS (SELECT user_id, event_ts AT TIME ZONE 'UTC' AS ts, amount, merchant_cat, country FROM txn_ledger),
starts AS (SELECT DISTINCT user_id, date_trunc('minute', ts) - to_minutes(k) AS ws FROM l, range(0, 10) r(k)),
pick AS (SELECT v.request_id, v.user_id, v.received_at, max(s.ws) AS window_start
         FROM v LEFT JOIN starts s ON s.user_id = v.user_id AND s.ws <= v.received_at
         WHERE v.is_valid GROUP BY ALL),
agg AS (SELECT p.request_id, count(l.ts) AS n, sum(l.amount) AS amt, count(DISTINCT l.merchant_cat) AS um,
               count(DISTINCT l.country) AS uc
        FROM pick p LEFT JOIN l ON l.user_id = p.user_id AND l.ts >= p.window_start AND l.ts < p.window_start + INTERVAL 10 MINUTE
        GROUP BY p.request_id)
SELECT p.request_id, p.user_id, p.received_at, p.window_start IS NOT NULL AS found, p.window_start,
       n AS txn_count_10m, coalesce(amt, 0) AS total_amount_10m, um AS unique_merchants_10m, uc AS unique_countries_10m
FROM pick p JOIN agg USING (request_id)
"""

BASELINE_LOOKUP_SQL = f"""
WITH {_REQ},
l AS (SELECT user_id, event_ts AT TIME ZONE 'UTC' AS ts, amount FROM txn_ledger),
a AS (SELECT max(ts) AS as_of FROM l),
d AS (SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS n, sum(amount) AS amt FROM l, a
      WHERE ts BETWEEN as_of - INTERVAL 30 DAY AND as_of - INTERVAL 1 HOUR GROUP BY ALL),
b AS (SELECT user_id, avg(n) AS avg_daily_txn_count, stddev_samp(n) AS stddev_daily_txn_count,
             avg(CAST(amt AS DOUBLE)) AS avg_daily_amount, quantile_cont(CAST(amt AS DOUBLE), 0.95) AS p95_daily_amount
      FROM d GROUP BY user_id),
u AS (SELECT DISTINCT user_id FROM v WHERE is_valid)
SELECT u.user_id, b.user_id IS NOT NULL AS found, avg_daily_txn_count, stddev_daily_txn_count, avg_daily_amount, p95_daily_amount
FROM u LEFT JOIN b USING (user_id)
"""


def request_retry_collapse(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    """Scoring requests without their clients' retries, with the number of retries of each."""
    return R.collapse_retries(read_table(spark, data_dir, "score_requests"), gap_seconds)


REQUEST_RETRY_COLLAPSE_SQL = """
WITH s AS (SELECT *, lag(received_at) OVER (PARTITION BY body ORDER BY received_at, request_id) AS prev FROM score_requests),
g AS (SELECT *, sum(CASE WHEN epoch_us(received_at) - epoch_us(prev) <= 5000000 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY body ORDER BY received_at, request_id) AS run FROM s)
SELECT arg_min(request_id, row(received_at, request_id)) AS request_id, min(received_at) AS received_at,
       arg_min(client_addr, row(received_at, request_id)) AS client_addr, body,
       max(received_at) AS last_received_at, count(*) - 1 AS retry_count
FROM g GROUP BY body, run
"""
