"""Small hand-built inputs for thresholds, ties, nulls and edge cases."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from cardwatch.operators import drift as D
from cardwatch.operators import events as E
from cardwatch.operators import velocity as V
from cardwatch.plans import topic

T0 = dt.datetime(2025, 6, 10, 12, 0, 0)
LEDGER = ("transaction_id string, user_id string, event_ts timestamp, amount decimal(12,2), merchant_id string, "
          "merchant_cat string, country string, device_id string, ip_address string, is_fraud smallint")


def ledger_rows(spark, rows):
    full = [(r[0], r[1], r[2], Decimal(str(r[3])), *(list(r[4:]) + [None] * (10 - len(r)))) for r in rows]
    return spark.createDataFrame(full, LEDGER)


def test_baseline_two_days(spark):
    # Two active days: counts 2 and 4, amounts 100 and 200.
    d1, d2 = dt.datetime(2025, 6, 1, 10), dt.datetime(2025, 6, 2, 10)
    rows = [(f"a{i}", "u", d1 + dt.timedelta(minutes=i), 50) for i in range(2)]
    rows += [(f"b{i}", "u", d2 + dt.timedelta(minutes=i), 50) for i in range(4)]
    led = ledger_rows(spark, rows)
    base = V.historical_baseline(V.daily_totals(led, as_of=dt.datetime(2025, 6, 5))).first()
    assert base["avg_daily_txn_count"] == 3
    assert abs(base["stddev_daily_txn_count"] - 1.414214) < 1e-6
    assert base["avg_daily_amount"] == 150
    assert abs(base["p95_daily_amount"] - 195) < 1e-9


def test_no_history_gives_null_flags(spark):
    led = ledger_rows(spark, [("a", "u", T0, 10)])
    out = V.velocity_flags(V.recent_activity(led), V.historical_baseline(V.daily_totals(led))).first()
    assert out["velocity_ratio"] is None and out["high_velocity_flag"] is None
    assert out["amount_spike_ratio"] is None and out["amount_spike_flag"] is None


def test_trailing_hour_bounds_inclusive(spark):
    hour = dt.timedelta(hours=1)
    led = ledger_rows(spark, [("a", "u", T0, 1), ("b", "u", T0 + hour, 1),
                              ("c", "v", T0, 1), ("d", "v", T0 + hour + dt.timedelta(microseconds=1), 1)])
    got = {r["transaction_id"]: r["txn_count_1h"] for r in V.trailing_counts(led).collect()}
    assert got == {"a": 1, "b": 2, "c": 1, "d": 1}


def test_zscore_of_three_amounts(spark):
    led = ledger_rows(spark, [("a", "u", T0, 10), ("b", "u", T0, 20), ("c", "u", T0, 30), ("d", "w", T0, 5)])
    got = {r["transaction_id"]: r["amount_zscore"] for r in V.amount_zscore(led).collect()}
    assert got["a"] == pytest.approx(-1) and got["b"] == pytest.approx(0) and got["c"] == pytest.approx(1)
    assert got["d"] is None


def test_one_event_lies_in_ten_windows(spark):
    led = ledger_rows(spark, [("a", "u", dt.datetime(2025, 6, 10, 12, 0, 30), 5, None, "grocery", "IN")])
    starts = sorted(r["window_start"] for r in V.sliding_windows(led).collect())
    assert len(starts) == 10
    assert starts[0] == dt.datetime(2025, 6, 10, 11, 51) and starts[-1] == dt.datetime(2025, 6, 10, 12, 0)


def test_equal_times_count_each_other(spark):
    led = ledger_rows(spark, [("a", "u", T0, 1), ("b", "u", T0, 1)])
    out = V.time_since_last(led).orderBy("transaction_id").collect()
    assert out[0]["seconds_since_last"] is None and out[1]["seconds_since_last"] == 0.0
    counts = {r["transaction_id"]: r["txn_count_1h"] for r in V.trailing_counts(led).collect()}
    assert counts == {"a": 2, "b": 2}


def _brute_velocity(rows):
    out = {}
    for tid, u, t, amt, merchant, country in rows:
        mine = [r for r in rows if r[1] == u and r[2] <= t]
        w10 = [r for r in mine if r[2] >= t - dt.timedelta(minutes=10)]
        base = [r for r in mine if t - dt.timedelta(days=30) <= r[2] <= t - dt.timedelta(hours=1)]
        days = {r[2].date() for r in base}
        avg_cnt = len(base) / len(days) if days else None
        avg_amt = float(sum(r[3] for r in base)) / len(days) if days else None
        c10 = len(w10)
        out[tid] = dict(txn_count_10m=c10, total_amount_10m=float(sum(r[3] for r in w10)),
                        unique_merchants_10m=len({r[4] for r in w10 if r[4] is not None}),
                        unique_countries_10m=len({r[5] for r in w10 if r[5] is not None}),
                        txn_count_1h=len([r for r in mine if r[2] >= t - dt.timedelta(hours=1)]),
                        avg_daily_txn_count=avg_cnt, avg_daily_amount=avg_amt,
                        velocity_ratio=(c10 * 144 / avg_cnt) if avg_cnt else None)
    return out


def test_velocity_matches_brute_force_across_days(spark):
    """Random rows around midnight and the 30-day edge, with ties and a busy user."""
    rnd = random.Random(7)
    start = dt.datetime(2025, 5, 1, 23, 30)
    rows = []
    for i in range(400):
        u = "hot" if rnd.random() < 0.5 else f"u{rnd.randint(0, 3)}"
        t = start + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 45 * 86400), 30 * 86400, 86400, 86400 - 1]))
        t = t.replace(microsecond=rnd.choice([0, 0, 1, 999999]))
        rows.append((f"t{i}", u, t, round(rnd.uniform(-5, 500), 2), rnd.choice(["m1", "m2", None]),
                     rnd.choice(["IN", "US", None])))
    dec_rows = [(a, b, c, Decimal(str(d)), e, None, f) for a, b, c, d, e, f in rows]
    led = ledger_rows(spark, dec_rows)
    got = {r["transaction_id"]: r for r in V.transaction_velocity(led).collect()}
    want = _brute_velocity([(a, b, c, Decimal(str(d)), e, f) for a, b, c, d, e, f in rows])
    assert len(got) == len(want)
    for tid, w in want.items():
        g = got[tid]
        for k, v in w.items():
            if v is None:
                assert g[k] is None, (tid, k)
            else:
                assert float(g[k]) == pytest.approx(v, rel=1e-9, abs=1e-9), (tid, k, g[k], v)


def test_psi_fixture(spark):
    exp = spark.createDataFrame([float(i) for i in range(10)], "double").toDF("value")
    act = spark.createDataFrame([(100.0,)], "value double")
    row = D.psi_single(act, exp).first()
    assert row["psi"] == pytest.approx(12.433856, abs=1e-6) and row["expected_rows"] == 10 and row["actual_rows"] == 1


def test_psi_of_counts_worked_out_by_hand(spark):
    # Ten bins with ten expected values each; of 40 actual values, 22 lie in the first bin and 2 in each other one.
    exp = spark.range(100).selectExpr("cast(id as double) AS value")
    act = spark.createDataFrame([(5.0 if i < 22 else 10.0 * (i % 9) + 15.0,) for i in range(40)], "value double")
    want = (0.55 - 0.1) * math.log(0.55 / 0.1) + 9 * (0.05 - 0.1) * math.log(0.05 / 0.1)
    assert D.psi_single(act, exp).first()["psi"] == pytest.approx(want, abs=1e-3)


# Made-up messages for the test, including deliberately broken ones.
GOOD = ('{"is_fraud": 0, "ip_address": "198.51.100.77", "device_id": "0f3c", "country": "SG", "merchant_cat": "travel", '
        '"merchant_id": "MER-7731QX", "amount": 18.25, "timestamp": "2025-06-11T09:00:00Z", "user_id": "u-77", "transaction_id": "t-9"}')


@pytest.mark.parametrize("value,flags,reason", [
    (GOOD, (True, True, True), None),
    ("not-json", (False, False, False), E.REASON_JSON),
    (GOOD + " more", (False, False, False), E.REASON_JSON),
    (GOOD + GOOD, (False, False, False), E.REASON_JSON),
    (GOOD + "," + GOOD, (False, False, False), E.REASON_JSON),
    (GOOD.replace("18.25", "NaN"), (False, False, False), E.REASON_JSON),
    (GOOD.replace("18.25", "Infinity"), (False, False, False), E.REASON_JSON),
    (GOOD.replace('"merchant_id": "MER-7731QX", ', ""), (True, False, True), E.REASON_MISSING + "merchant_id"),
    (GOOD.replace(', "transaction_id": "t-9"', ""), (False, False, True), E.REASON_MISSING + "transaction_id"),
    (GOOD.replace('"SG"', "null"), (True, False, True), E.REASON_INVALID),
    (GOOD.replace("18.25", '"12.5"'), (True, False, True), E.REASON_INVALID),
    (GOOD.replace("09:00:00Z", "09:00:00+05:30"), (True, True, False), E.REASON_INVALID),
    (GOOD.replace("09:00:00Z", "09:00:00"), (True, True, False), E.REASON_INVALID),
    (GOOD.replace("2025-06-11T09:00:00Z", "junk"), (True, True, False), E.REASON_INVALID),
    (GOOD.replace("09:00:00Z", "09:00:00+0530"), (True, True, True), None),
    (GOOD.replace('"', "'"), (True, True, True), None),
    (None, (False, False, False), E.REASON_EMPTY),
    (b"\xff", (False, False, False), E.REASON_UTF8),
])
def test_message_flags_and_reasons(spark, value, flags, reason):
    raw = value if isinstance(value, bytes) or value is None else value.encode()
    msgs = spark.createDataFrame([(0, 1, bytearray(raw) if raw is not None else None, T0)],
                                 "kafka_partition int, msg_offset bigint, msg_value binary, ingest_ts timestamp")
    c = E.classify_events(msgs, keep=("kafka_partition", "msg_offset", "ingest_ts"))
    row = c.select("is_valid_json", "has_required_fields", "has_valid_event_ts", E.reject_reason(c).alias("r")).first()
    assert tuple(row[:3]) == flags
    assert row["r"] == reason


def test_rejects_and_valid_partition_the_input(spark, sf001):
    from cardwatch.sources.tables import read_table
    c = E.classify_events(read_table(spark, sf001, "payment_events"), keep=("kafka_partition", "msg_offset", "ingest_ts"))
    total = c.count()
    assert E.valid_events(c).count() + E.quarantine_events(c).count() == total


def test_time_slice_is_inclusive(spark):
    from cardwatch.functions.timecols import HOUR, time_slice
    led = ledger_rows(spark, [("a", "u", T0, 1), ("b", "u", T0 - dt.timedelta(hours=1), 1),
                              ("c", "v", T0 - dt.timedelta(hours=1, microseconds=1), 1)])
    got = sorted(r["transaction_id"] for r in time_slice(led, "event_ts", None, HOUR).collect())
    assert got == ["a", "b"]
    assert [r["transaction_id"] for r in time_slice(led, "event_ts", None, 2 * HOUR, key="user_id", keys=["v"]).collect()] == ["c"]


def test_burst_across_midnight_is_one_run(spark):
    start = dt.datetime(2025, 6, 10, 23, 59, 0)
    rows = [(f"b{i}", "u", start + dt.timedelta(seconds=3 * i), 5, None, None, None, "dev") for i in range(30)]
    rows += [("x", "u", start + dt.timedelta(seconds=3 * 30 + 60), 5, None, None, None, "dev")]
    rows += [("big", "u", start + dt.timedelta(seconds=1), 500, None, None, None, "dev")]
    out = V.payment_bursts(ledger_rows(spark, rows)).collect()
    assert len(out) == 1 and out[0]["payments"] == 30
    assert out[0]["burst_start"] == start and out[0]["burst_end"] == start + dt.timedelta(seconds=87)


def test_messages_are_parsed_once(spark, sf001):
    """Filters on parsed fields must not repeat the parser in the plan."""
    plan = topic.valid_events(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_distinct_counts_follow_runs_of_each_value(spark):
    """One busy user with equal times, returning values and nulls, against a plain count."""
    rng = random.Random(5)
    start = dt.datetime(2025, 6, 1, 23, 0)
    rows = [(f"t{i}", "u", start + dt.timedelta(minutes=rng.randrange(120)), Decimal(rng.randrange(100)),
             rng.choice(["a", "b", "c", "d", None]), rng.choice(["IN", "US", None])) for i in range(150)]
    frame = spark.createDataFrame(rows, "transaction_id string, user_id string, event_ts timestamp, amount decimal(12,2), "
                                        "merchant_id string, country string")
    got = {r.transaction_id: (r.txn_count_10m, r.total_amount_10m, r.unique_merchants_10m, r.unique_countries_10m, r.txn_count_1h)
           for r in V.transaction_velocity(frame).collect()}
    for key, _, t, *_ in rows:
        near = [r for r in rows if t - dt.timedelta(minutes=10) <= r[2] <= t]
        hour = [r for r in rows if t - dt.timedelta(hours=1) <= r[2] <= t]
        assert got[key] == (len(near), sum(r[3] for r in near), len({r[4] for r in near} - {None}),
                            len({r[5] for r in near} - {None}), len(hour))
