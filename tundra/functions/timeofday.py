"""Date and time-of-day arithmetic for readings, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
DAYS_PER_SEASON_YEAR = 365


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clock_seconds(h: Column, m: Column, s: Column) -> Column:
    """``h*3600 + m*60 + s`` when the parts form a time of day, else NULL (never overflows)."""
    valid = h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return F.when(valid, h * 3600 + m * 60 + s)


def second_of_day(time_text) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` string; NULL if a part is not a number
    or out of range (hours 0-23, minutes and seconds 0-59).

    The usual eight-character form is read by position, which allocates nothing; any
    other form (one-digit hours, surrounding spaces) falls back to splitting on ``:``.
    """
    t = _col(time_text)
    canonical = (F.length(t) == 8) & (F.substring(t, 3, 1) == ":") & (F.substring(t, 6, 1) == ":")
    fixed = [F.substring(t, start, 2).try_cast("int") for start in (1, 4, 7)]
    parts = [F.split_part(t, F.lit(":"), F.lit(i)).try_cast("int") for i in (1, 2, 3)]
    return F.when(canonical, _clock_seconds(*fixed)).otherwise(_clock_seconds(*parts))


def time_text(seconds: int) -> str:
    """``HH:MM:SS`` for a second of the day."""
    return f"{seconds // 3600:02d}:{seconds % 3600 // 60:02d}:{seconds % 60:02d}"


def observation_instant(date_col, second_col) -> Column:
    """Wall-clock instant (TIMESTAMP_NTZ) of a reading from its date and second of day."""
    return F.timestamp_add(
        "SECOND", _col(second_col), _col(date_col).cast("timestamp_ntz")
    )


def elapsed_days(target_date: str, date_col) -> Column:
    """Whole days from ``date_col`` up to ``target_date``."""
    return F.datediff(F.lit(target_date).cast("date"), _col(date_col))


def seasonal_days(days) -> Column:
    """Distance within the year: ``m = days mod 365``, then ``min(m, 365 - m)``.

    Leap days are ignored.
    """
    m = F.pmod(_col(days), F.lit(DAYS_PER_SEASON_YEAR))
    return F.least(m, F.lit(DAYS_PER_SEASON_YEAR) - m)


def forward_hours(target_second, obs_second) -> Column:
    """Hours from the reading forward to the target time of day, in [0, 24).

    ``pmod`` keeps the result non-negative, so a reading one hour after the target is
    23 hours away.
    """
    t = target_second if isinstance(target_second, Column) else F.lit(int(target_second))
    return F.pmod(t - _col(obs_second), F.lit(SECONDS_PER_DAY)) / F.lit(3600.0)


def circular_hours(forward) -> Column:
    """Shortest distance around the clock, ``min(h, 24 - h)``."""
    f = _col(forward)
    return F.least(f, F.lit(24.0) - f)


def folded_hours_legacy(forward) -> Column:
    """Folded hour distance as the seasonal forecast computed it.

    Above 12 hours the value is ``24 - h / 3600``, otherwise ``h / 3600``: the hours are
    divided by 3600 a second time.  Kept for the legacy seasonal preset, whose numbers
    depend on it; ``circular_hours`` is the plain folded distance.
    """
    f = _col(forward)
    return F.when(f > 12, F.lit(24.0) - f / 3600.0).otherwise(f / 3600.0)
