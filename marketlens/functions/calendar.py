"""Dense calendars of periods, so that gaps become explicit zero rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")
_STEP = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}


def period_start(c, grain: str) -> Column:
    """Start date of the ``grain`` period holding ``c``; weeks start on Monday.

    Pure date arithmetic on the calendar date, so the session time zone
    plays no part.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    col = F.col(c) if isinstance(c, str) else c
    day = F.to_date(col)
    return day if grain == "day" else F.trunc(day, grain)


def next_period(c, grain: str) -> Column:
    """Start of the period after the one that starts on date ``c``."""
    return ((F.col(c) if isinstance(c, str) else c) + F.expr(f"INTERVAL {_STEP[grain]}")).cast("date")


def hour_start(c) -> Column:
    """The hour holding ``c`` as a timestamp without zone, built from its wall-clock fields."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def period_sequence(lo: Column, hi: Column, grain: str) -> Column:
    """Array of period starts from ``lo`` to ``hi`` inclusive (both period starts)."""
    return F.sequence(lo, hi, F.expr(f"INTERVAL {_STEP[grain]}"))


def dense_periods(bounds: DataFrame, lo: str, hi: str, grain: str, name: str = "period") -> DataFrame:
    """Explode each row's ``[lo, hi]`` period range into one row per period.

    ``bounds`` holds aggregated ranges (one row per series), so the output
    size is the number of series times periods, independent of fact rows.
    """
    others = [c for c in bounds.columns if c not in (lo, hi)]
    return bounds.select(*others, F.explode(period_sequence(F.col(lo), F.col(hi), grain)).alias(name))


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c).cast("double")


def seconds_between(start, end) -> Column:
    """``end`` − ``start`` in (fractional) seconds, from wall-clock fields.

    Works on timestamps without time zone and never consults the session
    time zone, so a daylight-saving change cannot shift the result.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s)) * 86400.0 + _second_of_day(e) - _second_of_day(s)
