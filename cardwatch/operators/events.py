"""Validation of raw topic messages.

Every message is parsed once. Validity needs all ten wire fields present,
non-null and of their JSON types, and an event time of the exact pattern.
Rejects get the first reason they fail, in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import wire
from cardwatch.functions.timecols import HOUR, floor_to, utc_date

REASON_EMPTY = "Kafka message value is empty"
REASON_UTF8 = "Kafka message is not valid UTF-8"
REASON_JSON = "Kafka message is not valid JSON"
REASON_MISSING = "Kafka transaction is missing required fields: "
REASON_INVALID = "Kafka transaction has invalid field values"


def computed_once(value: Column) -> Column:
    """Keep the optimizer from copying a costly expression into later filters and columns.

    It copies only deterministic expressions. A partition number is not one,
    and it is never negative, so the value stays the same.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def parse_events(messages: DataFrame, value: str = "msg_value", keep: tuple = ("kafka_partition", "msg_offset"),
                 pattern: str = wire.EVENT_TS_PATTERN) -> DataFrame:
    """Decode each message into the ten typed fields, the raw text and ``event_ts``.

    Extra columns in ``keep`` are carried through. A hidden ``_v`` column
    holds the parsed VARIANT for later checks. Filters on the result run after
    parsing, so filter ``messages`` itself by arrival time or partition.
    """
    text = wire.utf8_text(F.col(value))
    base = messages.select(*keep, F.col(value).alias("_bytes"), wire.lenient_text(F.col(value)).alias("raw_value"),
                           text.alias("_text"))
    base = base.withColumn("_v", computed_once(wire.parse_lenient(F.col("_text"))))
    v = F.col("_v")
    fields = [wire.typed(v, name, kind).alias(name) for name, kind in wire.EVENT_FIELDS]
    out = base.select("*", *fields)
    return out.withColumn("event_ts", wire.event_time(F.col("timestamp"), pattern))


def _flags(parsed: DataFrame) -> DataFrame:
    has_all = F.lit(True)
    for name in wire.EVENT_FIELD_NAMES:
        has_all = has_all & F.col(name).isNotNull()
    return parsed.select(
        "*",
        F.col("transaction_id").isNotNull().alias("is_valid_json"),
        F.coalesce(computed_once(has_all), F.lit(False)).alias("has_required_fields"),
        F.coalesce(F.col("event_ts").isNotNull(), F.lit(False)).alias("has_valid_event_ts"))


def classify_events(messages: DataFrame, **kw) -> DataFrame:
    """Add the three validity flags; flags are never null."""
    return _flags(parse_events(messages, **kw))


def is_valid(flags: DataFrame | None = None) -> Column:
    return F.col("is_valid_json") & F.col("has_required_fields") & F.col("has_valid_event_ts")


def valid_events(classified: DataFrame) -> DataFrame:
    """Messages passing all three flags, as typed rows; copies kept."""
    return classified.filter(is_valid())


def reject_reason(classified: DataFrame) -> Column:
    """The first failure of a message, or NULL for a valid one."""
    v = F.col("_v")
    missing = F.array_compact(F.array(*[F.when(~wire.has_key(v, n), F.lit(n)) for n in wire.EVENT_FIELD_NAMES]))
    missing_sorted = F.array_sort(missing)
    return (F.when(F.col("_bytes").isNull(), F.lit(REASON_EMPTY))
            .when(F.col("_text").isNull(), F.lit(REASON_UTF8))
            .when(~wire.is_object(v), F.lit(REASON_JSON))
            .when(F.size(missing_sorted) > 0, F.concat(F.lit(REASON_MISSING), F.array_join(missing_sorted, ", ")))
            .when(~is_valid(), F.lit(REASON_INVALID)))


def storable(classified: DataFrame) -> DataFrame:
    """Also take a message as invalid when its amount is too large for the store's DECIMAL(12,2).

    Adds ``amount_cents``, the amount as it is stored. The message is then
    quarantined for an invalid field value instead of being stored without its amount.
    """
    out = classified.withColumn("amount_cents", computed_once(wire.number_as_decimal(F.col("_v"), "amount")))
    return out.withColumn("has_required_fields", F.col("has_required_fields") & F.col("amount_cents").isNotNull())


def quarantine_events(classified: DataFrame, keep=("kafka_partition", "msg_offset", "ingest_ts")) -> DataFrame:
    """Every rejected message with its first reason."""
    out = classified.withColumn("reason", reject_reason(classified)).filter(F.col("reason").isNotNull())
    return out.select(*keep, "raw_value", "reason")


def quarantine_summary(classified: DataFrame) -> DataFrame:
    """Rejects per UTC arrival date and reason, with their share of that date's messages."""
    day = utc_date("ingest_ts")
    tagged = classified.select(day.alias("ingest_date"), reject_reason(classified).alias("reason"))
    per_day = tagged.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("_all"))
    rejects = tagged.filter(F.col("reason").isNotNull()).groupBy("ingest_date", "reason").agg(
        F.count(F.lit(1)).alias("rejected"))
    out = rejects.join(per_day, "ingest_date")
    return out.select("ingest_date", "reason", "rejected", (F.col("rejected") / F.col("_all")).alias("share"))


def stored_transactions(valid: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One row per (transaction_id, event_ts): the valid message arriving last wins.

    Arrival order is (ingest_ts, kafka_partition, msg_offset); copies of a
    message change nothing. Amount is the JSON number rounded to cents.
    """
    cents = F.col("amount_cents") if "amount_cents" in valid.columns else wire.number_as_decimal(F.col("_v"), "amount")
    rows = valid.select(
        "transaction_id", "user_id", "event_ts",
        cents.alias("amount"),
        "merchant_id", "merchant_cat", "country", "device_id", "ip_address", "is_fraud",
        F.struct("ingest_ts", "kafka_partition", "msg_offset").alias("_arrival"))
    latest = rows.groupBy("transaction_id", "event_ts").agg(
        F.max_by(F.struct("user_id", "amount", "merchant_id", "merchant_cat", "country", "device_id",
                          "ip_address", "is_fraud", "_arrival"), "_arrival").alias("_r"))
    out = latest.select("transaction_id", "_r.user_id", "event_ts", "_r.amount", "_r.merchant_id",
                        "_r.merchant_cat", "_r.country", "_r.device_id", "_r.ip_address",
                        F.col("_r.is_fraud").cast("int").alias("is_fraud"),
                        utc_date("event_ts").alias("event_date"), F.col("_r._arrival").alias("arrival"))
    return out if keep_arrival else out.drop("arrival")


def late_event_audit(classified: DataFrame, bucket: str = "minute") -> DataFrame:
    """Per UTC arrival hour: valid rows, rows over 120 s behind the event-time frontier, worst lateness.

    A row's lateness is the greatest event time among valid rows strictly
    before it in arrival order, minus its own event time. The running
    maximum is computed per arrival bucket and carried across buckets from a
    table with one row per bucket, never in a single task.
    """
    valid = valid_events(classified).select("ingest_ts", "kafka_partition", "msg_offset", "event_ts")
    valid = valid.withColumn("_b", F.date_trunc(bucket, "ingest_ts"))
    order = ["ingest_ts", "kafka_partition", "msg_offset"]
    before = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = valid.withColumn("_in", F.max("event_ts").over(before))
    per_b = valid.groupBy("_b").agg(F.max("event_ts").alias("_bmax"))
    carry = per_b.select("_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    out = within.join(carry, "_b", "left")
    frontier = F.greatest("_in", "_carry")
    out = out.withColumn("_late", (F.unix_micros(frontier) - F.unix_micros("event_ts")).cast("double") / 1e6)
    return out.groupBy(floor_to("ingest_ts", HOUR).alias("ingest_hour")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count(F.when(F.col("_late") > 120, 1)).alias("late_rows"),
        F.max("_late").alias("max_lateness_s"))
