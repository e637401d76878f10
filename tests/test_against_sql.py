"""Each query against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from compare import assert_same, duck
from cardwatch.plans import cards, drift, ledger, models, requests, scores, topic

CASES = [
    (ledger, n) for n in ["transaction_velocity", "unusual_transactions", "trailing_counts", "amount_zscore",
                          "time_since_last_txn", "recent_activity", "daily_totals", "historical_baseline",
                          "velocity_flags", "user_hourly_stats", "sliding_velocity", "latest_features",
                          "device_sharing_ledger", "card_testing_bursts", "compromised_merchants"]
] + [
    (topic, n) for n in ["classify_events", "valid_events", "quarantine_summary", "late_event_audit",
                         "stored_transactions"]
] + [
    (requests, n) for n in ["validate_requests", "calendar_amount_features", "enrich_with_latest", "baseline_lookup", "request_retry_collapse"]
] + [
    (scores, n) for n in ["risk_tiers", "average_precision", "canary_promotion", "threshold_sweep", "business_impact",
                          "alert_rates", "score_histogram", "latency_quantiles", "rolling_precision", "sustained_alerts",
                          "calibrate_scores"]
] + [
    (cards, n) for n in ["label_summary", "column_profile", "drop_high_null_columns", "leakage_report", "narrow_types",
                         "frequency_encode", "composite_key_frequency", "device_brand", "relative_time_features",
                         "label_encode", "graph_edges", "graph_vertices", "device_fraud_rate", "graph_features", "fraud_rings"]
] + [
    (drift, n) for n in ["psi", "drift_report", "hourly_drift"]
] + [
    (models, n) for n in ["model_features", "training_export", "serving_skew"]
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, sf001, con, module, name):
    result = getattr(module, name)(spark, sf001)
    assert_same(result, con.execute(getattr(module, name.upper() + "_SQL")).df())


ODD = [(ledger, "transaction_velocity"), (ledger, "trailing_counts"), (ledger, "time_since_last_txn"), (ledger, "compromised_merchants"),
       (requests, "request_retry_collapse"), (models, "serving_skew"), (topic, "late_event_audit")]


@pytest.mark.parametrize("module,name", ODD, ids=[n for _, n in ODD])
def test_odd_tables(spark, data_root, module, name):
    """The small copy with nulls, repeated rows and repeated keys gives the same answers."""
    odd = os.path.join(data_root, "odd")
    assert_same(getattr(module, name)(spark, odd), duck(odd).execute(getattr(module, name.upper() + "_SQL")).df())
