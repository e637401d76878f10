"""Queries over the raw transaction topic (``payment_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import events as E
from cardwatch.sources.tables import read_table

KEEP = ("kafka_partition", "msg_offset", "ingest_ts")


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classify_events(read_table(spark, data_dir, "payment_events"), keep=KEEP)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into the ten typed wire fields, with raw text and event time."""
    p = E.parse_events(read_table(spark, data_dir, "payment_events"), keep=KEEP)
    return p.select("kafka_partition", "msg_offset", "raw_value", "transaction_id", "user_id", "timestamp",
                    "amount", "merchant_id", "merchant_cat", "country", "device_id", "ip_address",
                    "is_fraud", "event_ts")


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity flags of every message."""
    return classified(spark, data_dir).select(
        "kafka_partition", "msg_offset", "transaction_id", "user_id", "event_ts", "is_valid_json",
        "has_required_fields", "has_valid_event_ts")


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages passing all validity flags, as typed rows."""
    return E.valid_events(classified(spark, data_dir)).select(
        "kafka_partition", "msg_offset", "transaction_id", "user_id", "event_ts", "amount", "merchant_id",
        "merchant_cat", "country", "device_id", "ip_address", "is_fraud")


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected message with the first reason it fails."""
    return E.quarantine_events(classified(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per arrival day and reason."""
    return E.quarantine_summary(classified(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness of valid messages behind the event-time frontier, per arrival hour."""
    return E.late_event_audit(classified(spark, data_dir))


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid transactions, one per (transaction_id, event_ts), last arrival winning."""
    return E.stored_transactions(E.valid_events(classified(spark, data_dir)))


# DuckDB parses no single-quoted JSON, so the reference SQL swaps quotes on
# objects that open with one; the topic's pseudo-JSON holds no other quotes.
_MSG = r"""
m AS (SELECT kafka_partition, msg_offset, ingest_ts, msg_value, try(decode(msg_value)) AS txt FROM payment_events),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt
                     WHEN txt LIKE '{''%' AND json_valid(replace(txt, '''', '"')) THEN replace(txt, '''', '"') END AS js
      FROM m),
p AS (SELECT *,
        CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj
      FROM j),
f AS (SELECT *,
        CASE WHEN json_type(obj, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(obj, '$.transaction_id') END AS transaction_id,
        CASE WHEN json_type(obj, '$.user_id') = 'VARCHAR' THEN json_extract_string(obj, '$.user_id') END AS user_id,
        CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN json_extract_string(obj, '$.timestamp') END AS "timestamp",
        CASE WHEN json_type(obj, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.amount') AS DOUBLE) END AS amount,
        CASE WHEN json_type(obj, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN round(CAST(json_extract_string(obj, '$.amount') AS DECIMAL(38,10)), 2) END AS amount_cents,
        CASE WHEN json_type(obj, '$.merchant_id') = 'VARCHAR' THEN json_extract_string(obj, '$.merchant_id') END AS merchant_id,
        CASE WHEN json_type(obj, '$.merchant_cat') = 'VARCHAR' THEN json_extract_string(obj, '$.merchant_cat') END AS merchant_cat,
        CASE WHEN json_type(obj, '$.country') = 'VARCHAR' THEN json_extract_string(obj, '$.country') END AS country,
        CASE WHEN json_type(obj, '$.device_id') = 'VARCHAR' THEN json_extract_string(obj, '$.device_id') END AS device_id,
        CASE WHEN json_type(obj, '$.ip_address') = 'VARCHAR' THEN json_extract_string(obj, '$.ip_address') END AS ip_address,
        CASE WHEN json_type(obj, '$.is_fraud') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.is_fraud') AS INT) END AS is_fraud
      FROM p),
e AS (SELECT *,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?(Z|[+-]\d{4})')
             THEN coalesce(try_strptime(regexp_replace("timestamp", 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S.%f%z'),
                           try_strptime(regexp_replace("timestamp", 'Z$', '+0000'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC'
        END AS event_ts
      FROM f),
c AS (SELECT *,
        transaction_id IS NOT NULL AS is_valid_json,
        (transaction_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL AND amount IS NOT NULL
         AND merchant_id IS NOT NULL AND merchant_cat IS NOT NULL AND country IS NOT NULL
         AND device_id IS NOT NULL AND ip_address IS NOT NULL AND is_fraud IS NOT NULL) AS has_required_fields,
        event_ts IS NOT NULL AS has_valid_event_ts
      FROM e)
"""

CLASSIFY_EVENTS_SQL = f"""
WITH {_MSG}
SELECT kafka_partition, msg_offset, transaction_id, user_id, event_ts, is_valid_json, has_required_fields,
       has_valid_event_ts FROM c
"""

VALID_EVENTS_SQL = f"""
WITH {_MSG}
SELECT kafka_partition, msg_offset, transaction_id, user_id, event_ts, amount, merchant_id, merchant_cat,
       country, device_id, ip_address, is_fraud
FROM c WHERE is_valid_json AND has_required_fields AND has_valid_event_ts
"""

_REASON = f"""
WITH {_MSG},
r AS (SELECT *,
  CASE WHEN msg_value IS NULL THEN 'Kafka message value is empty'
       WHEN txt IS NULL THEN 'Kafka message is not valid UTF-8'
       WHEN obj IS NULL THEN 'Kafka message is not valid JSON'
       WHEN len(list_filter(['transaction_id', 'user_id', 'timestamp', 'amount', 'merchant_id', 'merchant_cat',
                             'country', 'device_id', 'ip_address', 'is_fraud'], lambda k: json_type(obj, '$.' || k) IS NULL)) > 0
         THEN 'Kafka transaction is missing required fields: ' ||
              array_to_string(list_sort(list_filter(['transaction_id', 'user_id', 'timestamp', 'amount', 'merchant_id',
                 'merchant_cat', 'country', 'device_id', 'ip_address', 'is_fraud'], lambda k: json_type(obj, '$.' || k) IS NULL)), ', ')
       WHEN NOT (is_valid_json AND has_required_fields AND has_valid_event_ts) THEN 'Kafka transaction has invalid field values'
  END AS reason
  FROM c)
"""

QUARANTINE_SUMMARY_SQL = f"""
{_REASON}
SELECT CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS ingest_date, reason, count(*) AS rejected,
       count(*) / any_value(n) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE)) AS n FROM r) x
WHERE reason IS NOT NULL
GROUP BY ALL
"""

LATE_EVENT_AUDIT_SQL = f"""
WITH {_MSG},
v AS (SELECT ingest_ts AT TIME ZONE 'UTC' AS its, kafka_partition, msg_offset, event_ts,
        max(event_ts) OVER (ORDER BY ingest_ts, kafka_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
      FROM c WHERE is_valid_json AND has_required_fields AND has_valid_event_ts),
l AS (SELECT *, (epoch_us(frontier) - epoch_us(event_ts)) / 1e6 AS lateness FROM v)
SELECT date_trunc('hour', its) AS ingest_hour, count(*) AS valid_rows,
       count(*) FILTER (WHERE lateness > 120) AS late_rows, max(lateness) AS max_lateness_s
FROM l GROUP BY ALL
"""

STORED_TRANSACTIONS_SQL = f"""
WITH {_MSG},
v AS (SELECT * FROM c WHERE is_valid_json AND has_required_fields AND has_valid_event_ts)
SELECT transaction_id, arg_max(user_id, (ingest_ts, kafka_partition, msg_offset)) AS user_id, event_ts,
       CAST(arg_max(amount_cents, (ingest_ts, kafka_partition, msg_offset)) AS DECIMAL(12,2)) AS amount,
       arg_max(merchant_id, (ingest_ts, kafka_partition, msg_offset)) AS merchant_id,
       arg_max(merchant_cat, (ingest_ts, kafka_partition, msg_offset)) AS merchant_cat,
       arg_max(country, (ingest_ts, kafka_partition, msg_offset)) AS country,
       arg_max(device_id, (ingest_ts, kafka_partition, msg_offset)) AS device_id,
       arg_max(ip_address, (ingest_ts, kafka_partition, msg_offset)) AS ip_address,
       arg_max(is_fraud, (ingest_ts, kafka_partition, msg_offset)) AS is_fraud,
       CAST(event_ts AS DATE) AS event_date
FROM v GROUP BY transaction_id, event_ts
"""
