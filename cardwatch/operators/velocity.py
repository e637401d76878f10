"""Per-user velocity, history and baseline features over stored transactions.

Window frames over a user's rows are computed in partitions keyed by user
and UTC day, never by user alone: a user who holds a large share of all rows
is spread over one task per day. A partition for day D holds

* the rows of day D (``kind`` 0);
* a halo, the rows of the last hour of day D-1 (``kind`` 1), for frames of
  up to an hour;
* a copy of the rows of an earlier day shifted forward in time (``kind`` 2),
  so that the count of rows before ``t - span`` on that day is a growing
  frame at ``t``.

Every frame is the difference of two growing totals, which Spark updates row by
row, plus whole-day totals from a small table with one row per user and day.
Distinct counts work the same way (see ``_distinct_within``). So cost stays
linear in the rows, however many payments a short frame holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.timecols import DAY, HOUR, MINUTE, default_as_of, floor_to, micros, shift, utc_date

DAY_NUM = "_day_num"


def _day_num(ts: str) -> Column:
    return F.floor(micros(ts) / F.lit(DAY)).cast("long")


def _kind_rows(rows: DataFrame, ts: str, halo_micros: int | None, shifted_days: int | None,
               shifted_kind: int = 2) -> DataFrame:
    """Own rows, the next day's halo copy and a shifted copy, generated from one scan."""
    pos = micros(ts)
    part = F.floor(pos / F.lit(DAY)).cast("long")
    copies = [F.struct(F.lit(0).alias("_kind"), part.alias("_part"), pos.alias("_pos"))]
    if halo_micros:
        in_halo = pos >= (part + 1) * F.lit(DAY) - F.lit(halo_micros)
        copies.append(F.when(in_halo, F.struct(F.lit(1).alias("_kind"), (part + 1).alias("_part"), pos.alias("_pos"))))
    if shifted_days:
        copies.append(F.struct(F.lit(shifted_kind).alias("_kind"), (part + shifted_days).alias("_part"),
                               (pos + F.lit(shifted_days * DAY)).alias("_pos")))
    out = rows.select("*", F.explode(F.filter(F.array(*copies), lambda c: c.isNotNull())).alias("_copy"))
    return out.select(*rows.columns, "_copy._kind", "_copy._part", "_copy._pos")


def _when_kind(kinds, value) -> Column:
    cond = F.col("_kind").isin(*kinds) if len(kinds) > 1 else F.col("_kind") == kinds[0]
    return F.when(cond, value)


def _up_to(w, lag: int):
    """The growing frame of rows at least ``lag`` microseconds before the current one."""
    return w.rangeBetween(Window.unboundedPreceding, -lag)


def _count_within(flag: Column, w, span: int) -> Column:
    """How many flagged rows lie in [t - span, t]: those up to t, less those before t - span."""
    return F.count(flag).over(_up_to(w, 0)) - F.count(flag).over(_up_to(w, span + 1))


def _mark_runs(rows: DataFrame, user: str, value: Column, span: int, name: str) -> DataFrame:
    """Flag the first and last row of each run of one value whose gaps are at most ``span``.

    A value is present in [t - span, t] exactly from the start of a run until
    ``span`` after its end. The rows must already be partitioned by user and part.
    """
    rows = rows.withColumn(f"_{name}", value)
    w = Window.partitionBy(user, "_part", f"_{name}").orderBy("_pos")
    pos, present = F.col("_pos"), F.col(f"_{name}").isNotNull()
    gap_before, gap_after = pos - F.lag("_pos").over(w), F.lead("_pos").over(w) - pos
    starts = present & F.coalesce(gap_before > span, F.lit(True))
    ends = present & F.coalesce(gap_after > span, F.lit(True))
    return rows.select("*", F.when(starts, 1).alias(f"_{name}_starts"), F.when(ends, 1).alias(f"_{name}_ends"))


def _distinct_within(name: str, w, span: int) -> Column:
    """How many distinct values lie in [t - span, t]: runs begun up to t, less runs ended before t - span."""
    return F.count(f"_{name}_starts").over(_up_to(w, 0)) - F.count(f"_{name}_ends").over(_up_to(w, span + 1))


def daily_activity(rows: DataFrame, user: str, ts: str, amount: str) -> DataFrame:
    """One row per user and active UTC day: row count and amount sum."""
    return (rows.groupBy(user, _day_num(ts).alias(DAY_NUM))
            .agg(F.count(F.lit(1)).alias("_cnt"), F.sum(amount).alias("_amt"),
                 F.max(F.struct(ts, "transaction_id")).alias("_last")))


def transaction_velocity(ledger: DataFrame, user: str = "user_id", ts: str = "event_ts",
                         amount: str = "amount", merchant: str = "merchant_id",
                         country: str = "country", since=None,
                         key=("transaction_id",)) -> DataFrame:
    """Point-in-time velocity and baseline features for every row.

    For a row of user u at time t:

    * ``txn_count_10m``, ``total_amount_10m``, ``unique_merchants_10m`` and
      ``unique_countries_10m`` over u's rows in [t - 10 min, t];
    * ``txn_count_1h`` over [t - 1 h, t];
    * a baseline over [t - 30 days, t - 1 h]: its count and amount divided
      by its number of distinct UTC dates give ``avg_daily_txn_count`` and
      ``avg_daily_amount``;
    * ``velocity_ratio`` = count x 144 / daily count and
      ``amount_spike_ratio`` = amount / daily amount, null for a null or
      zero divisor, with flags above 10 and 5.

    ``since`` limits the output to rows at or after it while still reading
    the 30 days of history those rows need.
    """
    key = list(key)
    cols = list(dict.fromkeys([user, ts, *key, amount, merchant, country]))
    rows = ledger.select(*cols)
    if since is not None:
        since_col = since if isinstance(since, Column) else F.lit(since).cast("timestamp")
        rows = rows.filter(F.col(ts) >= F.timestamp_micros(micros(since_col) - F.lit(31 * DAY)))

    recent, short = (0, 1), 10 * MINUTE
    # One shuffle by user and part serves every window below.
    u = _kind_rows(rows, ts, halo_micros=HOUR, shifted_days=30).repartition(user, "_part")
    u = _mark_runs(u, user, _when_kind(recent, F.col(merchant)), short, "merchants")
    u = _mark_runs(u, user, _when_kind(recent, F.col(country)), short, "countries")
    w = Window.partitionBy(user, "_part").orderBy("_pos")
    f_hi, f_lt = _up_to(w, HOUR), _up_to(w, 1)
    f_all = w.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = F.lit(1)
    sum_type = rows.select(F.sum(amount)).schema[0].dataType
    paid = _when_kind(recent, F.col(amount))
    paid_before = F.coalesce(F.sum(paid).over(_up_to(w, short + 1)), F.lit(0).cast("decimal(12,2)"))
    feats = u.select(
        "*",
        _count_within(_when_kind(recent, one), w, short).alias("txn_count_10m"),
        F.when(_count_within(paid, w, short) > 0, F.sum(paid).over(_up_to(w, 0)) - paid_before)
        .cast(sum_type).alias("total_amount_10m"),
        _distinct_within("merchants", w, short).alias("unique_merchants_10m"),
        _distinct_within("countries", w, short).alias("unique_countries_10m"),
        _count_within(_when_kind(recent, one), w, HOUR).alias("txn_count_1h"),
        F.count(_when_kind((0,), one)).over(f_hi).alias("_a_hi"),
        F.count(_when_kind((1,), one)).over(f_hi).alias("_h_hi"),
        F.count(_when_kind((2,), one)).over(f_lt).alias("_s_lt"),
        F.count(_when_kind((1,), one)).over(f_all).alias("_h_tot"),
        F.sum(_when_kind((0,), F.col(amount))).over(f_hi).alias("_a_hi_amt"),
        F.sum(_when_kind((1,), F.col(amount))).over(f_hi).alias("_h_hi_amt"),
        F.sum(_when_kind((2,), F.col(amount))).over(f_lt).alias("_s_lt_amt"),
        F.sum(_when_kind((1,), F.col(amount))).over(f_all).alias("_h_tot_amt"),
    ).filter(F.col("_kind") == 0)
    if since is not None:
        feats = feats.filter(F.col(ts) >= since_col)

    # Whole-day totals for days D-30 .. D-1, one row per user and active day.
    daily = daily_activity(rows, user, ts, amount)
    dw = Window.partitionBy(user).orderBy(DAY_NUM)
    days = daily.select(
        user, F.col(DAY_NUM).alias("_part"),
        F.sum("_cnt").over(dw.rangeBetween(-30, -1)).alias("_w_cnt"),
        F.sum("_amt").over(dw.rangeBetween(-30, -1)).alias("_w_amt"),
        F.count(F.lit(1)).over(dw.rangeBetween(-29, -2)).alias("_act_mid"),
        F.sum("_cnt").over(dw.rangeBetween(-1, -1)).alias("_cnt_m1"),
        F.sum("_cnt").over(dw.rangeBetween(-30, -30)).alias("_cnt_m30"),
    )
    out = feats.join(days, [user, "_part"], "left")
    z = F.lit(0)
    zero_amt = F.lit(0).cast("decimal(12,2)")
    base_cnt = (F.coalesce("_w_cnt", z) - F.col("_h_tot") + F.col("_a_hi") + F.col("_h_hi") - F.col("_s_lt"))
    base_amt = (F.coalesce("_w_amt", zero_amt) - F.coalesce("_h_tot_amt", zero_amt)
                + F.coalesce("_a_hi_amt", zero_amt) + F.coalesce("_h_hi_amt", zero_amt)
                - F.coalesce("_s_lt_amt", zero_amt))
    active = ((F.coalesce("_cnt_m30", z) - F.col("_s_lt") > 0).cast("int")
              + F.coalesce("_act_mid", z)
              + (F.coalesce("_cnt_m1", z) - (F.col("_h_tot") - F.col("_h_hi")) > 0).cast("int")
              + (F.col("_a_hi") > 0).cast("int"))
    out = out.withColumn("_active", active).withColumn("_base_cnt", base_cnt).withColumn("_base_amt", base_amt)
    avg_cnt = F.try_divide(F.col("_base_cnt").cast("double"), F.col("_active").cast("double"))
    avg_amt = F.try_divide(F.col("_base_amt").cast("double"), F.col("_active").cast("double"))
    out = (out.withColumn("avg_daily_txn_count", F.when(F.col("_active") > 0, avg_cnt))
              .withColumn("avg_daily_amount", F.when(F.col("_active") > 0, avg_amt)))
    out = out.withColumn("velocity_ratio", F.try_divide(F.col("txn_count_10m").cast("double") * 144.0,
                                                        F.col("avg_daily_txn_count")))
    out = out.withColumn("amount_spike_ratio", F.try_divide(F.col("total_amount_10m").cast("double"),
                                                            F.col("avg_daily_amount")))
    out = out.withColumn("high_velocity_flag", (F.col("velocity_ratio") > 10).cast("int"))
    out = out.withColumn("amount_spike_flag", (F.col("amount_spike_ratio") > 5).cast("int"))
    return out.select(*cols, "txn_count_10m", "total_amount_10m", "unique_merchants_10m",
                      "unique_countries_10m", "txn_count_1h", "_active", "avg_daily_txn_count",
                      "avg_daily_amount", "velocity_ratio", "amount_spike_ratio",
                      "high_velocity_flag", "amount_spike_flag").withColumnRenamed("_active", "active_days")


def unusual_transactions(velocity: DataFrame) -> DataFrame:
    """Rows whose velocity ratio is above 10 or amount spike ratio above 5."""
    return velocity.filter((F.col("velocity_ratio") > 10) | (F.col("amount_spike_ratio") > 5))


def trailing_counts(ledger: DataFrame, user: str = "user_id", ts: str = "event_ts") -> DataFrame:
    """Counts of the user's rows in [t - 1 h, t] and [t - 24 h, t], ends inclusive."""
    rows = ledger
    u = _kind_rows(rows, ts, halo_micros=HOUR, shifted_days=1, shifted_kind=3)
    w = Window.partitionBy(user, "_part").orderBy("_pos")
    one = F.lit(1)
    out = u.select(
        "*",
        _count_within(_when_kind((0, 1), one), w, HOUR).alias("txn_count_1h"),
        F.count(_when_kind((0,), one)).over(w.rangeBetween(Window.unboundedPreceding, 0)).alias("_own_le"),
        F.count(_when_kind((3,), one)).over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("_prev_lt"),
        F.count(_when_kind((3,), one)).over(w.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_prev_all"),
    ).filter(F.col("_kind") == 0)
    out = out.withColumn("txn_count_24h", F.col("_own_le") + F.col("_prev_all") - F.col("_prev_lt"))
    return out.drop("_part", "_kind", "_pos", "_own_le", "_prev_lt", "_prev_all")


def time_since_last(ledger: DataFrame, user: str = "user_id", ts: str = "event_ts",
                    tiebreak: str = "transaction_id") -> DataFrame:
    """Seconds since the user's previous row, ordered by (ts, tiebreak).

    Each day's first row takes its predecessor from the last row of the
    user's previous active day.
    """
    rows = ledger.select("*", _day_num(ts).alias(DAY_NUM))
    w = Window.partitionBy(user, DAY_NUM).orderBy(ts, tiebreak)
    within = rows.withColumn("_prev", F.lag(ts).over(w))
    daily = rows.groupBy(user, DAY_NUM).agg(F.max(ts).alias("_day_last"))
    prev_day = daily.select(user, DAY_NUM, F.lag("_day_last").over(Window.partitionBy(user).orderBy(DAY_NUM)).alias("_carry"))
    out = within.join(prev_day, [user, DAY_NUM], "left")
    prev = F.coalesce("_prev", "_carry")
    out = out.withColumn("seconds_since_last", (micros(ts) - micros(prev)).cast("double") / 1e6)
    return out.drop(DAY_NUM, "_prev", "_carry")


def amount_zscore(ledger: DataFrame, user: str = "user_id", amount: str = "amount") -> DataFrame:
    """(amount - user mean) / user sample stddev over all of the user's rows.

    The per-user statistics are a partial aggregate joined back, not an
    unordered window, so a busy user is not one task.
    """
    stats = ledger.groupBy(user).agg(F.avg(F.col(amount).cast("double")).alias("_mean"),
                                     F.stddev_samp(F.col(amount).cast("double")).alias("_sd"))
    out = ledger.join(stats, user, "left")
    z = F.try_divide(F.col(amount).cast("double") - F.col("_mean"), F.col("_sd"))
    return out.withColumn("amount_zscore", F.when(F.col("_sd") > 0, z)).drop("_mean", "_sd")


# --- Activity as of one instant -------------------------------------------------

def recent_activity(ledger: DataFrame, as_of=None, span_micros: int = 10 * MINUTE,
                    user: str = "user_id", ts: str = "event_ts") -> DataFrame:
    """Per user with a row in [as_of - span, as_of]: counts, amounts and distincts."""
    t = default_as_of(ledger, ts, as_of)
    rows = ledger.filter((F.col(ts) >= F.timestamp_micros(micros(t) - F.lit(span_micros))) & (F.col(ts) <= t))
    return rows.groupBy(user).agg(
        F.count(F.lit(1)).alias("txn_count_10m"),
        F.sum("amount").alias("total_amount_10m"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount_10m"),
        F.max("amount").alias("max_amount_10m"),
        F.countDistinct("merchant_id").alias("unique_merchants_10m"),
        F.countDistinct("country").alias("unique_countries_10m"),
        F.countDistinct("device_id").alias("unique_devices_10m"),
    )


def daily_totals(ledger: DataFrame, as_of=None, user: str = "user_id", ts: str = "event_ts") -> DataFrame:
    """Per user and UTC day, count and amount of rows in [as_of - 30 d, as_of - 1 h]."""
    t = default_as_of(ledger, ts, as_of)
    lo = F.timestamp_micros(micros(t) - F.lit(30 * DAY))
    hi = F.timestamp_micros(micros(t) - F.lit(HOUR))
    rows = ledger.filter((F.col(ts) >= lo) & (F.col(ts) <= hi))
    return rows.groupBy(user, utc_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("daily_txn_count"), F.sum("amount").alias("daily_amount"))


def historical_baseline(daily: DataFrame, user: str = "user_id") -> DataFrame:
    """Mean, sample stddev and p95 of a user's active-day totals."""
    return daily.groupBy(user).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.avg(F.col("daily_txn_count").cast("double")).alias("avg_daily_txn_count"),
        F.stddev_samp(F.col("daily_txn_count").cast("double")).alias("stddev_daily_txn_count"),
        F.avg(F.col("daily_amount").cast("double")).alias("avg_daily_amount"),
        F.percentile(F.col("daily_amount").cast("double"), 0.95).alias("p95_daily_amount"),
    )


def velocity_flags(recent: DataFrame, baseline: DataFrame, user: str = "user_id") -> DataFrame:
    """Recent activity against the daily baseline, with ratios and flags."""
    out = recent.select(user, "txn_count_10m", "total_amount_10m").join(
        baseline.select(user, "avg_daily_txn_count", "avg_daily_amount"), user, "left")
    out = out.withColumn("velocity_ratio", F.try_divide(F.col("txn_count_10m").cast("double") * 144.0,
                                                        F.col("avg_daily_txn_count")))
    out = out.withColumn("amount_spike_ratio", F.try_divide(F.col("total_amount_10m").cast("double"),
                                                            F.col("avg_daily_amount")))
    return (out.withColumn("high_velocity_flag", (F.col("velocity_ratio") > 10).cast("int"))
               .withColumn("amount_spike_flag", (F.col("amount_spike_ratio") > 5).cast("int")))


def user_hourly_stats(ledger: DataFrame, user: str = "user_id", ts: str = "event_ts") -> DataFrame:
    """Per user and UTC hour: count, total, mean and largest amount, fraud count."""
    return ledger.groupBy(user, floor_to(ts, HOUR).alias("bucket")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("fraud_count"),
    )


# --- Sliding ten-minute windows on whole minutes --------------------------------

def minute_activity(ledger: DataFrame, user: str = "user_id", ts: str = "event_ts",
                    category: str = "merchant_cat", country: str = "country") -> DataFrame:
    """One row per user and minute: count, amount and the sets of categories and countries."""
    return ledger.groupBy(user, F.date_trunc("minute", ts).alias("_minute")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum("amount").alias("_amt"),
        F.collect_set(category).alias("_cats"), F.collect_set(country).alias("_ctys"))


def combine_minutes(spread: DataFrame, width_minutes: int = 10, user: str = "user_id", *more: Column) -> DataFrame:
    """Windows from the activity of their minutes, given once for each window; ``more`` aggregates are kept."""
    out = spread.groupBy(user, "window_start").agg(
        F.sum("_cnt").alias("txn_count_10m"), F.sum("_amt").cast("decimal(22,2)").alias("total_amount_10m"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_cats")))).cast("long").alias("unique_merchants_10m"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_ctys")))).cast("long").alias("unique_countries_10m"), *more)
    return out.withColumn("window_end", shift("window_start", width_minutes * MINUTE)).select(
        user, "window_start", "window_end", *out.columns[2:])


def sliding_windows(ledger: DataFrame, width_minutes: int = 10, user: str = "user_id",
                    ts: str = "event_ts", category: str = "merchant_cat",
                    country: str = "country", wanted: DataFrame | None = None) -> DataFrame:
    """Per user and window [s, s + width) starting on every whole minute that holds a row.

    Rows are first combined per user and minute; each minute then feeds the
    ``width`` windows that contain it. Distinct counts are exact. With
    ``wanted``, different pairs of user and ``window_start``, only these windows are built.
    """
    mins = minute_activity(ledger, user, ts, category, country)
    places = F.explode(F.sequence(F.lit(0), F.lit(width_minutes - 1))).alias("_k")
    apart = F.col("_k").cast("long") * F.lit(MINUTE)
    if wanted is None:
        spread = mins.select("*", places).withColumn("window_start", F.timestamp_micros(micros("_minute") - apart))
    else:
        spread = wanted.select(user, "window_start", places).withColumn("_minute", F.timestamp_micros(micros("window_start") + apart)).join(mins, [user, "_minute"])
    return combine_minutes(spread, width_minutes, user)


def latest_features(ledger: DataFrame, user: str = "user_id", ts: str = "event_ts") -> DataFrame:
    """Per user, the newest sliding window: the one starting at the last row's minute."""
    mins = minute_activity(ledger, user, ts)
    last = mins.groupBy(user).agg(F.max_by(F.struct("_minute", "_cnt", "_amt", "_cats", "_ctys"), "_minute").alias("_m"))
    return last.select(
        user, F.col("_m._minute").alias("window_start"), shift("_m._minute", 10 * MINUTE).alias("window_end"),
        F.col("_m._cnt").alias("txn_count_10m"), F.col("_m._amt").cast("decimal(22,2)").alias("total_amount_10m"),
        F.size("_m._cats").cast("long").alias("unique_merchants_10m"),
        F.size("_m._ctys").cast("long").alias("unique_countries_10m"))


def device_sharing(ledger: DataFrame, user: str = "user_id", device: str = "device_id",
                   ts: str = "event_ts", tiebreak: str = "transaction_id") -> DataFrame:
    """Per device: distinct users, fraud-labelled user links and row count.

    An edge's label is that of its last row by (ts, tiebreak); null is 0.
    """
    edges = (ledger.filter(F.col(device).isNotNull())
             .groupBy(device, user)
             .agg(F.max_by(F.coalesce(F.col("is_fraud").cast("int"), F.lit(0)), F.struct(ts, tiebreak)).alias("_label"),
                  F.count(F.lit(1)).alias("_n")))
    out = edges.groupBy(device).agg(F.count(F.lit(1)).alias("user_degree"),
                                    F.count(F.when(F.col("_label") == 1, 1)).alias("fraud_edges"),
                                    F.sum("_n").alias("txn_count"))
    return out.select(device, "user_degree", "fraud_edges",
                      (F.col("fraud_edges") / F.col("user_degree")).alias("fraud_rate"),
                      (F.col("user_degree") > 3).cast("int").alias("is_shared_device"), "txn_count")


def payment_bursts(ledger: DataFrame, small: float = 50.0, gap_seconds: float = 5.0, min_payments: int = 20,
                   user: str = "user_id", device: str = "device_id", ts: str = "event_ts",
                   tiebreak: str = "transaction_id") -> DataFrame:
    """Runs of small payments by one user on one device, each within ``gap_seconds`` of the last.

    A burst is a maximal run, in (ts, tiebreak) order, of a user's payments
    below ``small`` on one device whose consecutive gaps are at most
    ``gap_seconds``; bursts of at least ``min_payments`` are returned, the
    shape of card testing. Runs are found per user, device and UTC day (the
    previous active day's last payment is carried in), and segments that
    continue across midnight are joined from the much smaller segment table.
    """
    rows = ledger.filter(F.col(device).isNotNull() & (F.col("amount") < small)).select(
        user, device, ts, tiebreak, "amount", "is_fraud", _day_num(ts).alias(DAY_NUM))
    w = Window.partitionBy(user, device, DAY_NUM).orderBy(ts, tiebreak)
    daily = rows.groupBy(user, device, DAY_NUM).agg(F.max(ts).alias("_last"))
    carry = daily.select(user, device, DAY_NUM,
                         F.lag("_last").over(Window.partitionBy(user, device).orderBy(DAY_NUM)).alias("_carry"))
    out = rows.withColumn("_prev", F.lag(ts).over(w)).join(carry, [user, device, DAY_NUM], "left")
    prev = F.coalesce("_prev", "_carry")
    gap = (micros(ts) - micros(prev)).cast("double") / 1e6
    out = out.withColumn("_new", prev.isNull() | (gap > gap_seconds))
    out = out.withColumn("_seg", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    segs = out.groupBy(user, device, DAY_NUM, "_seg").agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_amt"), F.count(F.when(F.col("is_fraud") == 1, 1)).alias("_fraud"),
        F.min_by("_new", F.struct(ts, tiebreak)).alias("_opens"))
    sw = Window.partitionBy(user, device).orderBy("_start").rowsBetween(Window.unboundedPreceding, 0)
    segs = segs.withColumn("_run", F.sum(F.col("_opens").cast("int")).over(sw))
    runs = segs.groupBy(user, device, "_run").agg(
        F.min("_start").alias("burst_start"), F.max("_end").alias("burst_end"), F.sum("_n").alias("payments"),
        F.sum("_amt").alias("total_amount"), F.sum("_fraud").alias("fraud_payments"))
    return runs.filter(F.col("payments") >= min_payments).drop("_run")


def compromised_merchants(ledger: DataFrame, user: str = "user_id", ts: str = "event_ts", merchant: str = "merchant_id",
                          label: str = "is_fraud") -> DataFrame:
    """Per merchant, how many of its customers were hit by fraud after first paying there, against all users' share.

    Payments are combined per merchant and user before anything is joined, so
    neither a busy user nor a large merchant adds more than one row per pair.
    """
    users = ledger.groupBy(user).agg(F.min(F.when(F.col(label) == 1, F.col(ts))).alias("_fraud"))
    expected = users.select(F.count("_fraud") / F.count("*")).scalar()
    visits = ledger.filter(F.col(merchant).isNotNull()).groupBy(merchant, user).agg(F.min(ts).alias("_first"))
    out = visits.join(users, user).groupBy(merchant).agg(
        F.count("*").alias("customers"), F.count(F.when(F.col("_first") < F.col("_fraud"), 1)).alias("victims"))
    out = out.withColumn("victim_share", F.col("victims") / F.col("customers")).withColumn("expected_share", expected)
    return out.withColumn("lift", F.try_divide("victim_share", "expected_share"))
