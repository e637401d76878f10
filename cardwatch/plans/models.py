"""Model queries: features, training, gating, scoring, explanation and importance.

Trained models live under the session's shared work folder. Scoring and
explanation load the saved event model, training it first if none exists.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.features import MODEL_FEATURES, SERVING_VOCABULARY, VELOCITY_FEATURES
from cardwatch.ml import explain as X
from cardwatch.ml import training as T
from cardwatch.ml.scoring import score
from cardwatch.operators import graph as G
from cardwatch.operators import wide as W
from cardwatch.operators.features import model_features as _model_features, serving_skew as _serving_skew
from cardwatch.operators.metrics import average_precision, promotion_verdict
from cardwatch.operators.sampling import stratified_folds
from cardwatch.operators.velocity import sliding_windows
from cardwatch.functions.timecols import DAY, micros, default_as_of
from cardwatch.session import work_path, work_root
from cardwatch.sources.tables import read_table, write_csv, write_report

EVENT_IDS = ["transaction_id", "event_ts"]
MODEL_VERSION = "gbt-event-1"


def _digest(*parts) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:12]


def model_dir(spark: SparkSession, kind: str, data_dir: str) -> str:
    return work_path(spark, "models", f"{kind}-{_digest(os.path.abspath(data_dir))}")


def ledger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    led = read_table(spark, data_dir, "txn_ledger")
    return _model_features(led, keep=("transaction_id", "event_ts", "is_fraud"))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen ordered model inputs for every stored transaction."""
    return ledger_features(spark, data_dir).select(*EVENT_IDS, *MODEL_FEATURES)


def training_export(spark: SparkSession, data_dir: str, as_of=None, output_path: str | None = None) -> DataFrame:
    """The last 30 days of transactions with their point-in-time window features, newest first.

    With ``output_path`` the rows are also written as a header CSV (no file
    when there are no rows).
    """
    led = read_table(spark, data_dir, "txn_ledger")
    t = default_as_of(led, "event_ts", as_of)
    lo = F.timestamp_micros(micros(t) - F.lit(30 * DAY))
    rows = led.filter((F.col("event_ts") >= lo) & (F.col("event_ts") <= t))
    # Windows begin on whole minutes and include later rows: read up to ten minutes past as_of.
    hist = led.filter((F.col("event_ts") >= F.date_trunc("minute", lo)) & (F.col("event_ts") < F.timestamp_micros(micros(t) + F.lit(600_000_000))))
    windows = sliding_windows(hist)
    out = rows.withColumn("window_start", F.date_trunc("minute", "event_ts")).join(
        windows, ["user_id", "window_start"], "left")
    out = out.select("transaction_id", "user_id", "event_ts", "amount", "merchant_cat", "country",
                     F.coalesce(F.col("is_fraud").cast("int"), F.lit(0)).alias("is_fraud"),
                     F.coalesce("txn_count_10m", F.lit(0).cast("long")).alias("txn_count_10m"),
                     F.coalesce("total_amount_10m", F.lit(0).cast("decimal(22,2)")).alias("total_amount_10m"),
                     F.coalesce("unique_merchants_10m", F.lit(0).cast("long")).alias("unique_merchants_10m"),
                     F.coalesce("unique_countries_10m", F.lit(0).cast("long")).alias("unique_countries_10m"))
    out = out.orderBy(F.desc("event_ts"))
    if output_path:
        write_csv(out, output_path)
    return out


def serving_vocabulary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(w, i) for i, w in enumerate(SERVING_VOCABULARY)], "value string, code int")


_TRAINED: dict[tuple[str, str], T.CVResult] = {}


def train_event(spark: SparkSession, data_dir: str, preset: dict | None = None) -> T.CVResult:
    """Five-fold training of the event model; the last fold's model is saved with its codes."""
    rows = ledger_features(spark, data_dir).filter(F.col("is_fraud").isNotNull())
    res = T.cross_validate(rows, MODEL_FEATURES, "is_fraud", EVENT_IDS, preset or T.EVENT_PRESET,
                           smote_id="transaction_id")
    path = model_dir(spark, "event", data_dir)
    T.save_model(res.models[-1], path, MODEL_FEATURES, serving_vocabulary(spark), {"version": MODEL_VERSION}, res.oof)
    _TRAINED[(spark.sparkContext.applicationId, path)] = res
    return res


def trained_event(spark: SparkSession, data_dir: str) -> T.CVResult:
    """The event model trained in this application, training it if needed."""
    res = _TRAINED.get((spark.sparkContext.applicationId, model_dir(spark, "event", data_dir)))
    return res if res is not None else train_event(spark, data_dir)


def train_event_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and pooled average precision of the cross-validated event model."""
    return train_event(spark, data_dir).metrics


def event_model(spark: SparkSession, data_dir: str):
    path = model_dir(spark, "event", data_dir)
    if not T.is_saved(path):
        train_event(spark, data_dir)
    return path, T.load_model(spark, path)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored transaction scored by the event model, with its risk tier."""
    _, (pipe, features, _, _) = event_model(spark, data_dir)
    out = score(pipe, ledger_features(spark, data_dir), features, EVENT_IDS)
    return out.select(*EVENT_IDS, "fraud_probability", "risk_level", "features_used")


def _attributions(spark: SparkSession, data_dir: str):
    path, (pipe, features, _, meta) = event_model(spark, data_dir)
    rows = ledger_features(spark, data_dir)
    scored = score(pipe, rows, features, EVENT_IDS).select(*EVENT_IDS, "fraud_probability", "risk_level")
    attr = X.attributions(rows, X.forest_nodes(spark, path), features, EVENT_IDS)
    return attr, scored, features, meta


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's score explained by its three largest attributions."""
    attr, scored, features, meta = _attributions(spark, data_dir)
    out = scored.join(attr.select(*EVENT_IDS, X.explanation(features, meta.get("version", MODEL_VERSION)).alias("explanation")),
                      EVENT_IDS)
    return out.select(*EVENT_IDS, "fraud_probability", "risk_level", "explanation")


def global_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution over all stored transactions."""
    attr, _, features, _ = _attributions(spark, data_dir)
    return X.global_attribution(attr, features)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every stored transaction before and after saving and reloading the event model."""
    res = trained_event(spark, data_dir)
    path = model_dir(spark, "event", data_dir)
    rows = ledger_features(spark, data_dir)
    before = score(res.models[-1], rows, MODEL_FEATURES, EVENT_IDS).select(*EVENT_IDS, F.col("raw_probability").alias("score_before"))
    fresh = spark.newSession()
    pipe, features, _, _ = T.load_model(fresh, path)
    rows2 = ledger_features(fresh, data_dir)
    after = score(pipe, rows2, features, EVENT_IDS).select(*EVENT_IDS, F.col("raw_probability").alias("score_after"))
    out = before.join(after, EVENT_IDS)
    return out.withColumn("same", F.col("score_before") == F.col("score_after"))


def compare_models(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Promotion gate: candidate and baseline average precision on one holdout, and the verdict.

    The holdout is one stratified fifth of the labelled transactions. The
    candidate is the event preset; the baseline the same trees without
    oversampling or class weights. The verdict is written as JSON.
    """
    rows = ledger_features(spark, data_dir).filter(F.col("is_fraud").isNotNull())
    filled = rows.select(*EVENT_IDS, "is_fraud", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in MODEL_FEATURES])
    split = stratified_folds(filled, "is_fraud", 5, 42).checkpoint()
    train, hold = split.filter("fold != 0"), split.filter("fold = 0")
    scores = []
    for name, oversample, weighted in [("candidate", True, True), ("baseline", False, False)]:
        weight = T.class_weight(train, "is_fraud") if weighted else 1.0
        model = T.fit(train, hold, MODEL_FEATURES, "is_fraud", weight, T.EVENT_PRESET, oversample, 42, "transaction_id")
        s = score(model, hold, MODEL_FEATURES, EVENT_IDS + ["is_fraud"]).select("is_fraud", F.col("raw_probability").alias("p"))
        scores.append(s.withColumn("model_arm", F.lit(name)))
    ap = average_precision(scores[0].unionByName(scores[1]), "p", "is_fraud", groups=["model_arm"])
    verdict = promotion_verdict(ap, stable="baseline", canary="candidate").select(
        F.col("canary_ap").alias("candidate_ap"), F.col("stable_ap").alias("baseline_ap"), "delta", "promote")
    write_report(verdict, report_path or work_path(spark, "reports", f"compare-{_digest(data_dir)}"))
    return verdict


def wide_table(spark: SparkSession, data_dir: str):
    return W.prepare_wide_table(read_table(spark, data_dir, "card_payments"), read_table(spark, data_dir, "card_identity"))


def train_wide(spark: SparkSession, data_dir: str):
    df, features, vocab = wide_table(spark, data_dir)
    res = T.cross_validate(df, features, "isFraud", ["TransactionID"], T.WIDE_PRESET, smote_id="TransactionID")
    folds = res.metrics.filter(F.col("fold") != "pooled").toPandas()
    folds["fold"] = folds["fold"].astype(int)
    folds = folds.sort_values("fold").reset_index(drop=True)
    aps = folds["average_precision"].astype(float)
    best = int(folds.loc[aps.fillna(-1).idxmax(), "fold"])
    path = model_dir(spark, "wide", data_dir)
    T.save_model(res.models[best], path, features, vocab, {"best_fold": best}, res.oof)
    folds["mean_ap"] = aps.mean()
    folds["std_ap"] = aps.std(ddof=0)
    folds["is_best"] = folds["fold"] == best
    return folds, path, features


def train_wide_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold average precision of the wide model, their spread and the kept best fold."""
    folds, _, _ = train_wide(spark, data_dir)
    return spark.createDataFrame(folds[["fold", "rows", "frauds", "average_precision", "mean_ap", "std_ap", "is_best"]],
                                 "fold int, rows long, frauds long, average_precision double, mean_ap double, "
                                 "std_ap double, is_best boolean")


def graph_lift(spark: SparkSession, data_dir: str, preset: dict = T.WIDE_PRESET) -> DataFrame:
    """What card-device graph features add to the wide model: held-out average precision with and without them.

    Both models see the same folds. Each fold's graph is built from the other
    folds' rows. One row per fold and one for all held-out scores together.
    """
    df, features, _ = wide_table(spark, data_dir)
    device = F.col("DeviceInfo") if "DeviceInfo" in df.columns else F.lit(None).cast("string")
    links = [F.col("card1").alias("_card"), device.alias("_device"), F.col("TransactionAmt").alias("_amount"), F.col("TransactionDT").alias("_at")]

    def with_graph(rows, fold):
        return G.held_out_graph_features(rows, fold, card="_card", device="_device", amount="_amount",
                                         order=("_at", "TransactionID")), G.GRAPH_FEATURES

    def train(extra):
        return T.cross_validate(df, features, "isFraud", ["TransactionID"], preset, smote_id="TransactionID", carry=links, fold_features=extra).metrics

    # Side by side: the levels of a tree are short jobs, which leave most of a cluster idle.
    work_root(spark)
    with ThreadPoolExecutor(max_workers=2) as pool:
        tabular, graph = pool.map(train, (None, with_graph))
    out = tabular.withColumnRenamed("average_precision", "tabular_auprc").join(
        graph.select("fold", F.col("average_precision").alias("graph_auprc")), "fold")
    return out.select("fold", "rows", "frauds", "tabular_auprc", "graph_auprc",
                      (F.col("graph_auprc") - F.col("tabular_auprc")).alias("lift"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty features of the kept wide model by mean loss reduction per split."""
    path = model_dir(spark, "wide", data_dir)
    if not T.is_saved(path):
        train_wide(spark, data_dir)
    _, features, _, _ = T.load_model(spark, path)
    nodes, _ = X.forest_nodes(spark, path)
    imp = X.gain_importance(nodes, features)
    return spark.createDataFrame(imp, "feature string, mean_gain double, splits long, rank int")


_CODES = """codes(code, word) AS (VALUES (0, 'AE'), (1, 'IN'), (2, 'SG'), (3, 'US'), (4, 'XX'), (5, 'crypto'),
    (6, 'electronics'), (7, 'grocery'), (8, 'restaurant'), (9, 'travel'), (10, 'unknown'), (11, 'utility'))"""


def _model_features_sql() -> str:
    from cardwatch.plans.ledger import TRANSACTION_VELOCITY_SQL
    vel = ", ".join(f"CAST(coalesce(v.{c}, 0) AS DOUBLE) AS {c}" for c in
                    ["txn_count_10m", "total_amount_10m", "velocity_ratio", "amount_spike_ratio",
                     "unique_merchants_10m", "unique_countries_10m", "txn_count_1h"])
    return f"""
WITH v AS ({TRANSACTION_VELOCITY_SQL}),
l AS (SELECT transaction_id, event_ts AT TIME ZONE 'UTC' AS event_ts, merchant_cat, country FROM txn_ledger),
{_CODES}
SELECT v.transaction_id, v.event_ts,
       CASE WHEN v.amount > -1 THEN ln(1 + CAST(v.amount AS DOUBLE)) END AS log_amount,
       CAST(v.amount = floor(v.amount) AS INT) AS amount_rounded, CAST(v.amount < 10 AS INT) AS is_micro_txn,
       hour(v.event_ts) AS hour_of_day, isodow(v.event_ts) - 1 AS day_of_week,
       CAST(isodow(v.event_ts) - 1 >= 5 AS INT) AS is_weekend,
       CAST(hour(v.event_ts) >= 22 OR hour(v.event_ts) <= 6 AS INT) AS is_night,
       coalesce((SELECT code FROM codes WHERE word = l.merchant_cat), 10) AS merchant_cat_enc,
       coalesce((SELECT code FROM codes WHERE word = l.country), 4) AS country_enc,
       {vel}
FROM v JOIN l ON l.transaction_id = v.transaction_id AND l.event_ts = v.event_ts
"""


MODEL_FEATURES_SQL = _model_features_sql()

TRAINING_EXPORT_SQL = """
WITH t AS (SELECT transaction_id, user_id, event_ts AT TIME ZONE 'UTC' AS ts, amount, merchant_cat, country, is_fraud
           FROM txn_ledger),
a AS (SELECT max(ts) AS as_of FROM t),
r AS (SELECT t.* FROM t, a WHERE ts BETWEEN as_of - INTERVAL 30 DAY AND as_of)
SELECT r.transaction_id, r.user_id, r.ts AS event_ts, r.amount, r.merchant_cat, r.country,
       CAST(coalesce(r.is_fraud, 0) AS INT) AS is_fraud,
       (SELECT count(*) FROM t WHERE t.user_id = r.user_id AND t.ts >= date_trunc('minute', r.ts)
          AND t.ts < date_trunc('minute', r.ts) + INTERVAL 10 MINUTE) AS txn_count_10m,
       (SELECT coalesce(sum(amount), 0) FROM t WHERE t.user_id = r.user_id AND t.ts >= date_trunc('minute', r.ts)
          AND t.ts < date_trunc('minute', r.ts) + INTERVAL 10 MINUTE) AS total_amount_10m,
       (SELECT count(DISTINCT merchant_cat) FROM t WHERE t.user_id = r.user_id AND t.ts >= date_trunc('minute', r.ts)
          AND t.ts < date_trunc('minute', r.ts) + INTERVAL 10 MINUTE) AS unique_merchants_10m,
       (SELECT count(DISTINCT country) FROM t WHERE t.user_id = r.user_id AND t.ts >= date_trunc('minute', r.ts)
          AND t.ts < date_trunc('minute', r.ts) + INTERVAL 10 MINUTE) AS unique_countries_10m
FROM r
"""


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per velocity feature, how far served values depart from those the model is trained on."""
    return _serving_skew(read_table(spark, data_dir, "txn_ledger"))


SERVING_SKEW_SQL = f"""
WITH trained AS ({MODEL_FEATURES_SQL}),
l AS (SELECT *, event_ts AT TIME ZONE 'UTC' AS ts FROM txn_ledger),
newest AS (SELECT a.transaction_id, a.ts, a.user_id, max(b.ts) AS last
           FROM l a LEFT JOIN l b ON a.user_id = b.user_id AND b.ts < a.ts GROUP BY ALL),
served AS (SELECT n.transaction_id, n.ts, count(b.ts) AS txn_count_10m, coalesce(sum(b.amount), 0) AS total_amount_10m,
                  count(DISTINCT b.merchant_cat) AS unique_merchants_10m, count(DISTINCT b.country) AS unique_countries_10m,
                  1 AS velocity_ratio, 1 AS amount_spike_ratio, count(b.ts) AS txn_count_1h
           FROM newest n LEFT JOIN l b ON n.user_id = b.user_id AND b.ts < n.ts AND date_trunc('minute', b.ts) = date_trunc('minute', n.last)
           GROUP BY n.transaction_id, n.ts),
pairs AS ({" UNION ALL ".join(
    f"SELECT '{name}' AS feature, CAST(t.{name} AS DOUBLE) AS a, CAST(s.{name} AS DOUBLE) AS b "
    "FROM trained t JOIN served s ON t.transaction_id = s.transaction_id AND t.event_ts = s.ts" for name in VELOCITY_FEATURES)})
SELECT feature, count(*) AS rows, count(*) FILTER (WHERE abs(a - b) > 0.000001) AS differing,
       avg(a) AS mean_training, avg(b) AS mean_serving, avg(abs(a - b)) AS mean_abs_difference
FROM pairs GROUP BY feature
"""
