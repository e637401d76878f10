"""Laws of queries whose exact output is left open: round trips, shares, balance, neighbours."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cardwatch.operators import events as E
from cardwatch.plans import cards, ledger, requests
from cardwatch.sources.tables import read_table, write_csv


def test_encoded_messages_parse_back_unchanged(spark, sf001):
    led = read_table(spark, sf001, "txn_ledger")
    enc = ledger.encode_events(spark, sf001)
    msgs = enc.select(F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("msg_offset"),
                      F.col("value").cast("binary").alias("msg_value"), F.col("transaction_id").alias("tid"),
                      F.col("event_ts").alias("_orig_ts"))
    parsed = E.parse_events(msgs, keep=("tid", "_orig_ts"))
    back = parsed.select("tid", "_orig_ts", *[F.col(c).alias("p_" + c) for c in
                         ["transaction_id", "user_id", "event_ts", "amount", "merchant_id", "merchant_cat", "country",
                          "device_id", "ip_address", "is_fraud"]])
    j = back.join(led, (back.tid == led.transaction_id) & (back._orig_ts == led.event_ts))
    assert j.count() == led.count()
    bad = j.filter(~(F.col("p_transaction_id").eqNullSafe(F.col("transaction_id")) &
                     F.col("p_user_id").eqNullSafe(F.col("user_id")) &
                     F.col("p_event_ts").eqNullSafe(F.col("event_ts")) &
                     F.col("p_amount").eqNullSafe(F.col("amount").cast("double")) &
                     F.col("p_merchant_id").eqNullSafe(F.col("merchant_id")) &
                     F.col("p_merchant_cat").eqNullSafe(F.col("merchant_cat")) &
                     F.col("p_country").eqNullSafe(F.col("country")) &
                     F.col("p_device_id").eqNullSafe(F.col("device_id")) &
                     F.col("p_ip_address").eqNullSafe(F.col("ip_address")) &
                     F.col("p_is_fraud").eqNullSafe(F.col("is_fraud").cast("int"))))
    assert bad.count() == 0


def test_canary_share_and_stability(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    arms = requests.canary_split(spark, sf)
    per_addr = arms.groupBy("client_addr").agg(F.countDistinct("arm").alias("n"), F.max("arm").alias("arm"))
    assert per_addr.filter("n > 1").count() == 0
    stats = per_addr.agg(F.count(F.lit(1)).alias("addrs"), F.avg((F.col("arm") == "canary").cast("double")).alias("share")).first()
    assert stats["addrs"] >= 10_000 and 0.08 <= stats["share"] <= 0.12
    again = requests.canary_split(spark, sf).repartition(13)
    assert arms.exceptAll(again).count() == 0


def test_folds_are_balanced_and_repeatable(spark, sf001):
    f = cards.stratified_folds(spark, sf001).toPandas()
    sizes = f.groupby(["isFraud", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    g = cards.stratified_folds(spark, sf001).toPandas()
    key = ["TransactionID", "isFraud", "fold"]
    assert f.sort_values(key).reset_index(drop=True).equals(g.sort_values(key).reset_index(drop=True))


def test_smote_rows_lie_between_nearest_neighbours(spark, sf001):
    s = cards.smote(spark, sf001).toPandas()
    real, syn = s[~s.is_synthetic], s[s.is_synthetic]
    m, l = (real.isFraud == 1).sum(), (real.isFraud == 0).sum()
    assert len(syn) == max(0, int(0.1 * l) - m) and syn.TransactionID.isna().all() and (syn.isFraud == 1).all()
    x = real[real.isFraud == 1][cards.SMOTE_FEATURES].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    kth = np.sort(d, axis=1)[:, 4]
    for v in syn[cards.SMOTE_FEATURES].to_numpy():
        found = False
        for i in range(len(x)):
            for j in np.where(d[i] <= kth[i] + 1e-9)[0]:
                seg = x[j] - x[i]
                L = seg @ seg
                u = ((v - x[i]) @ seg) / L if L > 0 else 0.0
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(x[i] + u * seg, v, atol=1e-6):
                    found = True
                    break
            if found:
                break
        assert found


def test_export_writes_csv_only_with_rows(spark, sf001, tmp_path):
    from cardwatch.plans.models import training_export
    out = str(tmp_path / "export")
    df = training_export(spark, sf001, output_path=out)
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == df.count() and back.columns == df.columns
    empty = str(tmp_path / "empty")
    assert write_csv(df.limit(0), empty) is False and not os.path.exists(empty)
