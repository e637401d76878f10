"""A request gets its user's newest window, and no other windows are built."""

from datetime import datetime, timedelta

from cardwatch.operators import velocity as V
from cardwatch.plans.requests import latest_windows

NOON = datetime(2025, 6, 1, 12)


def test_request_gets_the_newest_window_with_a_row(spark):
    at = [NOON + timedelta(seconds=s) for s in (0, 30, 540, 3600)]
    ledger = spark.createDataFrame([("u", t, i + 1.0, f"m{i % 2}", "US") for i, t in enumerate(at)],
                                   "user_id string, event_ts timestamp, amount double, merchant_cat string, country string")
    ledger = ledger.withColumn("amount", ledger.amount.cast("decimal(12,2)"))
    asked = {1: -600, 2: -540, 3: 20, 4: 600, 5: 3061, 6: 9000}
    requests = spark.createDataFrame([(i, "u", NOON + timedelta(seconds=s)) for i, s in asked.items()] + [(7, "new", NOON), (8, None, NOON)],
                                     "request_id long, user_id string, received_at timestamp")
    found = {r.request_id: (r.window_start and (r.window_start - NOON).total_seconds(), r.txn_count_10m, r.unique_merchants_10m)
             for r in latest_windows(requests, ledger).collect()}
    assert found == {1: (None, 0, 0), 2: (-540, 2, 2), 3: (0, 3, 2), 4: (540, 1, 1), 5: (3060, 1, 1), 6: (3600, 1, 1), 7: (None, 0, 0), 8: (None, 0, 0)}


def test_only_wanted_windows_are_built(spark):
    ledger = spark.createDataFrame([(f"u{i % 3}", NOON + timedelta(seconds=97 * i), 1, "a", "US") for i in range(60)],
                                   "user_id string, event_ts timestamp, amount int, merchant_cat string, country string")
    every = V.sliding_windows(ledger)
    wanted = every.filter("minute(window_start) % 7 = 0").select("user_id", "window_start")
    built = V.sliding_windows(ledger, wanted=wanted)
    assert 0 < built.count() < every.count()
    assert sorted(built.collect()) == sorted(every.filter("minute(window_start) % 7 = 0").collect())
