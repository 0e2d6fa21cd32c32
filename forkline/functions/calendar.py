"""Calendar parts of a timestamp_ntz, as the time dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_of_day(ts: Column) -> Column:
    """'HH:mm:ss' with the fraction truncated, so 10:00:59.5 is 10:00:59."""
    return F.substring(ts.cast("string"), 12, 8)


def micros_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSSSSS' of a timestamp_ntz, whatever the session's time zone."""
    text = ts.cast("string")
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def round_to_second(ts: Column) -> Column:
    """Round to the nearest second, halves up, the way a timestamp(0) cast does."""
    return F.substring((ts + F.expr("INTERVAL 500 MILLISECONDS")).cast("string"), 1, 19).cast("timestamp_ntz")


def month_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def micros_between(later: Column, earlier: Column) -> Column:
    """later - earlier in microseconds, on wall-clock values (no session time zone involved)."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds of later - earlier, truncated toward zero."""
    return F.timestamp_diff("SECOND", earlier, later)


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a naive datetime, built from its text so no zone applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
