"""Time helpers: microsecond arithmetic and default instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60 * MICROS_PER_SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros(col) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def shift(col, delta_micros: int) -> Column:
    """A TIMESTAMP shifted by a number of microseconds."""
    return F.timestamp_micros(micros(col) + F.lit(delta_micros))


def floor_to(col, unit_micros: int) -> Column:
    """Truncate a TIMESTAMP to a multiple of ``unit_micros`` since the epoch."""
    m = micros(col)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def utc_date(col) -> Column:
    """The UTC date of a TIMESTAMP, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(micros(col) / F.lit(DAY)).cast("int"))


def utc_hour(col) -> Column:
    """The UTC hour of day (0 to 23) of a TIMESTAMP."""
    return F.pmod(F.floor(micros(col) / F.lit(HOUR)), F.lit(24)).cast("int")


def utc_text(col) -> Column:
    """A TIMESTAMP as ISO-8601 text in UTC, with microseconds and a closing Z."""
    in_day = F.pmod(micros(col), F.lit(DAY))
    part = [F.floor(in_day / F.lit(unit)) % size for unit, size in
            [(HOUR, 24), (MINUTE, 60), (MICROS_PER_SECOND, 60), (1, MICROS_PER_SECOND)]]
    return F.when(micros(col).isNotNull(),
                  F.format_string("%sT%02d:%02d:%02d.%06dZ", utc_date(col).cast("string"), *part))


def default_as_of(df: DataFrame, ts: str, as_of=None) -> Column:
    """``as_of`` as a column; by default the table's greatest ``ts``.

    The default is a scalar subquery, so the plan stays lazy.
    """
    if as_of is None:
        return df.select(F.max(ts)).scalar()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def time_slice(df: DataFrame, ts: str, as_of, back_micros: int, until_micros: int = 0,
               key: str | None = None, keys=None) -> DataFrame:
    """Rows with as_of - back <= ts <= as_of - until, optionally for some keys only."""
    from pyspark.sql import functions as F

    t = default_as_of(df, ts, as_of)
    lo = F.timestamp_micros(micros(t) - F.lit(back_micros))
    hi = F.timestamp_micros(micros(t) - F.lit(until_micros))
    out = df.filter((F.col(ts) >= lo) & (F.col(ts) <= hi))
    if key is not None and keys is not None:
        out = out.filter(F.col(key).isin(list(keys)))
    return out
