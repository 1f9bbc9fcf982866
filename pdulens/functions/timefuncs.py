"""Time expressions: millisecond differences, buckets and epoch conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_between(later, earlier) -> Column:
    """(later - earlier) in milliseconds with fractions; NULL if either is NULL."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1000.0)


def micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def minute_of(ts) -> Column:
    """Start of the UTC minute holding `ts` (session time zone is UTC)."""
    return F.date_trunc("minute", _col(ts))


def hour_of(ts) -> Column:
    return F.date_trunc("hour", _col(ts))


def second_of(ts) -> Column:
    return F.date_trunc("second", _col(ts))


def utc_day(ts) -> Column:
    return F.to_date(_col(ts))


def epoch_ms_truncated(ts) -> Column:
    """Epoch milliseconds, truncated (not rounded) from microseconds."""
    return F.unix_millis(_col(ts))


# Epoch milliseconds Spark timestamps can hold (years 0001 to 9999), rounded inwards.
MAX_EPOCH_MS = 2.5e14


def from_epoch_ms(ms) -> Column:
    """A double or integer epoch-millisecond value as a timestamp (microsecond precision).

    Values outside the timestamp range, and NaN, give NULL instead of failing.
    """
    m = _col(ms).cast("double")
    return F.when(F.abs(m) < MAX_EPOCH_MS, F.timestamp_micros((m * 1000).cast("long")))


def as_of_column(as_of) -> Column:
    """The reference time of a report: a literal timestamp or the current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")
