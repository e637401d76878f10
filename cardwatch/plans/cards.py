"""Queries over the wide labelled card table (``card_payments`` and ``card_identity``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import graph as G
from cardwatch.operators import sampling as SMP
from cardwatch.operators import wide as W
from cardwatch.sources.tables import read_table

CARD_COLUMNS = ["card1", "card2", "card3", "card5"]
CATEGORY_COLUMNS = ["card4", "card6", "ProductCD", "P_emaildomain", "R_emaildomain"]
SMOTE_FEATURES = ["TransactionAmt", "C1", "C2", "C4", "C5", "C6", "C13", "C14", "D1"]


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_payments")


def joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card transactions left-joined to their identity rows."""
    return W.join_identity(payments(spark, data_dir), read_table(spark, data_dir, "card_identity"))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance and the training class weight."""
    return W.label_summary(payments(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: non-null count and share, mean, max, and amount quartiles."""
    return W.column_profile(payments(spark, data_dir))


def drop_high_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the joined table that are more than 90% missing."""
    return W.null_shares(joined(spark, data_dir), 0.9)


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns suspiciously correlated with the label."""
    return W.leakage_report(payments(spark, data_dir))


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most compact numeric type per column."""
    return W.narrow_types(payments(spark, data_dir))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card identifiers replaced by their frequencies."""
    out = W.frequency_encode(payments(spark, data_dir), CARD_COLUMNS)
    return out.select("TransactionID", *[c + "_freq" for c in CARD_COLUMNS])


def composite_key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card plus billing-address key and its frequency."""
    return W.composite_key_frequency(payments(spark, data_dir)).select("TransactionID", "uid", "uid_freq")


def device_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device brand from free-text device names, and its frequency."""
    return W.device_brand_features(joined(spark, data_dir)).select(
        "TransactionID", "DeviceInfo", "device_brand", "device_brand_freq")


def relative_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-like features from relative seconds."""
    return W.relative_time_features(payments(spark, data_dir)).select(
        "TransactionID", "hour", "day_of_week", "is_weekend", "is_night")


def label_encode(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Text categories coded by sorted distinct value; the vocabulary can be saved."""
    df = payments(spark, data_dir)
    vocab = W.fit_vocabulary(df, CATEGORY_COLUMNS)
    if vocabulary_path:
        vocab.write.mode("overwrite").parquet(vocabulary_path)
        vocab = spark.read.parquet(vocabulary_path)
    out = W.apply_vocabulary(df, vocab, CATEGORY_COLUMNS)
    return out.select("TransactionID", *[c + "_enc" for c in CATEGORY_COLUMNS])


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.graph_edges(joined(spark, data_dir))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-to-device edges with the last row's amount and label."""
    return edges(spark, data_dir)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and device nodes with types and degrees."""
    return G.graph_vertices(edges(spark, data_dir))


def device_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: cards sharing it and its share of fraud-labelled links."""
    return G.device_fraud_rate(edges(spark, data_dir)).select("DeviceInfo", "degree", "fraud_edges", "fraud_rate")


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph features for every card transaction, built on all rows."""
    rows = joined(spark, data_dir)
    out = G.graph_features(rows, G.graph_edges(rows))
    return out.select("TransactionID", "card1", "DeviceInfo", "card_degree", "device_degree", "device_fraud_rate",
                      "is_shared_device", "is_card_ring_member")


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of cards linked through shared devices, with each ring's size and share of fraud."""
    return G.card_rings(edges(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified cross-validation folds, seed 42."""
    return SMP.stratified_folds(payments(spark, data_dir), "isFraud", 5, 42).select("TransactionID", "isFraud", "fold")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows oversampled with synthetic neighbours to a tenth of the legitimate count."""
    return SMP.smote(payments(spark, data_dir), "isFraud", SMOTE_FEATURES, 0.1, 5, 42)


_J = "j AS (SELECT * FROM card_payments LEFT JOIN card_identity USING (TransactionID))"

LABEL_SUMMARY_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS fraud_rows,
       count(*) FILTER (WHERE isFraud = 0) AS legit_rows,
       count(*) FILTER (WHERE isFraud = 1) / count(*) AS fraud_rate,
       CASE WHEN count(*) FILTER (WHERE isFraud = 1) > 0
            THEN count(*) FILTER (WHERE isFraud = 0) / count(*) FILTER (WHERE isFraud = 1) ELSE 1 END AS class_weight
FROM card_payments
"""

FREQUENCY_ENCODE_SQL = """
SELECT TransactionID,
  CAST(CASE WHEN card1 IS NOT NULL THEN count(*) OVER (PARTITION BY card1) / count(card1) OVER () END AS FLOAT) AS card1_freq,
  CAST(CASE WHEN card2 IS NOT NULL THEN count(*) OVER (PARTITION BY card2) / count(card2) OVER () END AS FLOAT) AS card2_freq,
  CAST(CASE WHEN card3 IS NOT NULL THEN count(*) OVER (PARTITION BY card3) / count(card3) OVER () END AS FLOAT) AS card3_freq,
  CAST(CASE WHEN card5 IS NOT NULL THEN count(*) OVER (PARTITION BY card5) / count(card5) OVER () END AS FLOAT) AS card5_freq
FROM card_payments
"""

COMPOSITE_KEY_FREQUENCY_SQL = """
WITH u AS (SELECT TransactionID, CAST(card1 AS VARCHAR) || '_' || coalesce(CAST(addr1 AS VARCHAR), 'nan') AS uid FROM card_payments)
SELECT TransactionID, uid, CAST(count(*) OVER (PARTITION BY uid) / count(*) OVER () AS FLOAT) AS uid_freq FROM u
"""

DEVICE_BRAND_SQL = f"""
WITH {_J},
b AS (SELECT TransactionID, DeviceInfo, lower(coalesce(DeviceInfo, 'unknown')) AS d FROM j),
c AS (SELECT TransactionID, DeviceInfo,
        CASE WHEN contains(d, 'htc') THEN 'htc' WHEN contains(d, 'sony') THEN 'sony'
             WHEN contains(d, 'motorola') THEN 'motorola' WHEN contains(d, 'lg') THEN 'lg'
             WHEN contains(d, 'xiaomi') THEN 'xiaomi' WHEN contains(d, 'huawei') THEN 'huawei'
             WHEN contains(d, 'iphone') THEN 'iphone' WHEN contains(d, 'samsung') THEN 'samsung' ELSE 'other' END AS device_brand
      FROM b)
SELECT TransactionID, DeviceInfo, device_brand,
       CAST(count(*) OVER (PARTITION BY device_brand) / count(*) OVER () AS FLOAT) AS device_brand_freq FROM c
"""

RELATIVE_TIME_FEATURES_SQL = """
WITH h AS (SELECT TransactionID, ((floor(TransactionDT / 3600) % 24) + 24) % 24 AS hr,
                  ((floor(TransactionDT / 86400) % 7) + 7) % 7 AS dw FROM card_payments)
SELECT TransactionID, CAST(hr AS TINYINT) AS hour, CAST(dw AS TINYINT) AS day_of_week,
       CAST(dw >= 5 AS TINYINT) AS is_weekend, CAST(hr >= 22 OR hr <= 6 AS TINYINT) AS is_night FROM h
"""

LABEL_ENCODE_SQL = """
SELECT TransactionID,
  CAST(dense_rank() OVER (ORDER BY coalesce(card4, 'unknown') COLLATE "binary") - 1 AS INT) AS card4_enc,
  CAST(dense_rank() OVER (ORDER BY coalesce(card6, 'unknown') COLLATE "binary") - 1 AS INT) AS card6_enc,
  CAST(dense_rank() OVER (ORDER BY coalesce(ProductCD, 'unknown') COLLATE "binary") - 1 AS INT) AS ProductCD_enc,
  CAST(dense_rank() OVER (ORDER BY coalesce(P_emaildomain, 'unknown') COLLATE "binary") - 1 AS INT) AS P_emaildomain_enc,
  CAST(dense_rank() OVER (ORDER BY coalesce(R_emaildomain, 'unknown') COLLATE "binary") - 1 AS INT) AS R_emaildomain_enc
FROM card_payments
"""

_EDGES = f"""
{_J},
e AS (SELECT card1, DeviceInfo, arg_max(TransactionAmt, (TransactionDT, TransactionID)) AS amount,
             arg_max(isFraud, (TransactionDT, TransactionID)) AS is_fraud, count(*) AS txn_count
      FROM j WHERE card1 IS NOT NULL AND DeviceInfo IS NOT NULL GROUP BY card1, DeviceInfo)
"""

GRAPH_EDGES_SQL = f"WITH {_EDGES} SELECT card1, DeviceInfo, amount, is_fraud, txn_count FROM e"

GRAPH_VERTICES_SQL = f"""
WITH {_EDGES}
SELECT 'card_' || CAST(card1 AS VARCHAR) AS node_id, 'card' AS node_type, count(*) AS degree FROM e GROUP BY card1
UNION ALL
SELECT 'device_' || DeviceInfo, 'device', count(*) FROM e GROUP BY DeviceInfo
"""

DEVICE_FRAUD_RATE_SQL = f"""
WITH {_EDGES}
SELECT DeviceInfo, count(*) AS degree, count(*) FILTER (WHERE is_fraud = 1) AS fraud_edges,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate
FROM e GROUP BY DeviceInfo
"""

GRAPH_FEATURES_SQL = f"""
WITH {_EDGES},
cd AS (SELECT card1, count(*) AS n FROM e GROUP BY card1),
dd AS (SELECT DeviceInfo, count(*) AS n, avg(CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END) AS r FROM e GROUP BY DeviceInfo)
SELECT j.TransactionID, j.card1, j.DeviceInfo, coalesce(cd.n, 0) AS card_degree, coalesce(dd.n, 0) AS device_degree,
       coalesce(dd.r, 0) AS device_fraud_rate, CAST(coalesce(dd.n, 0) > 3 AS INT) AS is_shared_device,
       CAST(coalesce(cd.n, 0) > 10 AS INT) AS is_card_ring_member
FROM j LEFT JOIN cd ON cd.card1 = j.card1 LEFT JOIN dd ON dd.DeviceInfo = j.DeviceInfo
"""

FRAUD_RINGS_SQL = f"""
WITH RECURSIVE {_EDGES},
near AS (SELECT DISTINCT a.card1, b.card1 AS other FROM e a JOIN e b USING (DeviceInfo)),
reached(card1, other) AS (SELECT card1, card1 FROM e UNION SELECT r.card1, n.other FROM reached r JOIN near n ON n.card1 = r.other),
ring AS (SELECT card1, min(other) AS ring_id FROM reached GROUP BY card1),
size AS (SELECT ring_id, count(DISTINCT card1) AS cards, count(DISTINCT DeviceInfo) AS devices, count(*) AS links,
                count(*) FILTER (WHERE is_fraud = 1) AS fraud_links FROM e JOIN ring USING (card1) GROUP BY ring_id)
SELECT card1, ring_id, cards, devices, links, fraud_links, fraud_links / links AS fraud_share FROM ring JOIN size USING (ring_id)
"""


# Columns of the card tables as exported, with their types; the per-column
# reference SQL below is generated from these lists.
PAYMENT_COLUMNS = (
    [("TransactionID", "BIGINT"), ("isFraud", "BIGINT"), ("TransactionDT", "BIGINT"), ("TransactionAmt", "DOUBLE"),
     ("ProductCD", "STRING"), ("card1", "BIGINT"), ("card2", "DOUBLE"), ("card3", "DOUBLE"), ("card4", "STRING"),
     ("card5", "DOUBLE"), ("card6", "STRING"), ("addr1", "DOUBLE"), ("addr2", "DOUBLE"), ("dist1", "DOUBLE"),
     ("dist2", "DOUBLE"), ("P_emaildomain", "STRING"), ("R_emaildomain", "STRING")]
    + [(c, "DOUBLE") for c in ["C1", "C2", "C4", "C5", "C6", "C13", "C14", "D1", "D2", "D3", "D4", "D10", "D15"]]
    + [(f"V{i}", "DOUBLE") for i in [*range(12, 21), *range(29, 39), *range(53, 63), 107, 138, 258, 306, 307, 308]]
)
IDENTITY_COLUMNS = [("id_01", "DOUBLE"), ("id_02", "DOUBLE"), ("id_05", "DOUBLE"), ("id_06", "DOUBLE"),
                    ("id_12", "STRING"), ("id_15", "STRING"), ("id_30", "STRING"), ("id_31", "STRING"),
                    ("DeviceType", "STRING"), ("DeviceInfo", "STRING")]


def _ok(name: str, kind: str) -> str:
    return f'("{name}" IS NOT NULL AND NOT isnan("{name}"))' if kind == "DOUBLE" else f'("{name}" IS NOT NULL)'


def _num(name: str, kind: str) -> str:
    return f'CASE WHEN {_ok(name, kind)} THEN CAST("{name}" AS DOUBLE) END'


COLUMN_PROFILE_SQL = "WITH q AS (SELECT quantile_cont(TransactionAmt, [0.25, 0.5, 0.75]) AS qs FROM card_payments WHERE NOT isnan(TransactionAmt))\n" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, count(*) FILTER (WHERE {_ok(n, k)}) AS non_null,
       count(*) FILTER (WHERE {_ok(n, k)}) / count(*) AS non_null_share,
       {f'avg({_num(n, k)})' if k != 'STRING' else 'CAST(NULL AS DOUBLE)'} AS mean_value,
       {f'max({_num(n, k)})' if k != 'STRING' else 'CAST(NULL AS DOUBLE)'} AS max_value,
       {'any_value(q.qs[1])' if n == 'TransactionAmt' else 'CAST(NULL AS DOUBLE)'} AS p25,
       {'any_value(q.qs[2])' if n == 'TransactionAmt' else 'CAST(NULL AS DOUBLE)'} AS p50,
       {'any_value(q.qs[3])' if n == 'TransactionAmt' else 'CAST(NULL AS DOUBLE)'} AS p75
FROM card_payments, q""" for n, k in PAYMENT_COLUMNS)

DROP_HIGH_NULL_COLUMNS_SQL = f"WITH {_J}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, count(*) FILTER (WHERE NOT {_ok(n, k)}) / count(*) AS null_share,
       count(*) FILTER (WHERE NOT {_ok(n, k)}) / count(*) > 0.9 AS dropped FROM j"""
    for n, k in PAYMENT_COLUMNS + IDENTITY_COLUMNS)

LEAKAGE_REPORT_SQL = "WITH r AS (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_count(y, x) AS cnt
FROM (SELECT CAST(isFraud AS DOUBLE) AS y, {_num(n, k)} AS x FROM card_payments)"""
    for n, k in PAYMENT_COLUMNS if k != "STRING" and n != "isFraud") + """)
SELECT column_name, sxy / sqrt(sxx * syy) AS correlation FROM r
WHERE cnt >= 2 AND sxx > 0 AND syy > 0 AND abs(sxy / sqrt(sxx * syy)) > 0.95
"""

NARROW_TYPES_SQL = "WITH r AS (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, '{k}' AS source_type,
       {f'min({_num(n, k)})' if k != 'STRING' else 'min(CAST(NULL AS DOUBLE))'} AS min_value,
       {f'max({_num(n, k)})' if k != 'STRING' else 'max(CAST(NULL AS DOUBLE))'} AS max_value FROM card_payments"""
    for n, k in PAYMENT_COLUMNS) + """)
SELECT column_name, source_type,
  CASE WHEN source_type = 'DOUBLE' THEN 'FLOAT'
       WHEN source_type = 'BIGINT' THEN CASE WHEN min_value IS NULL THEN 'BIGINT'
            WHEN min_value >= -128 AND max_value <= 127 THEN 'TINYINT'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'SMALLINT'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'INT' ELSE 'BIGINT' END
       ELSE source_type END AS narrowed_type, min_value, max_value
FROM r
"""


def prepare_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table prepared for training: joined, narrowed, cleaned, engineered and encoded."""
    df, features, _ = W.prepare_wide_table(payments(spark, data_dir), read_table(spark, data_dir, "card_identity"))
    return df.select("TransactionID", "isFraud", *features)
