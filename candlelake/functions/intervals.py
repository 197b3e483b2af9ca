"""Compute period starts and row limits for bar intervals such as ``15m``, ``1H`` or ``1W``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    datediff,
    floor,
    greatest,
    hour,
    lit,
    minute,
    regexp_extract,
    right,
    timestamp_add,
    trunc,
    try_divide,
    upper,
    when,
)

from candlelake.errors import UsageError
from candlelake.functions.text import strip_space
from candlelake.functions.times import midnight

MINUTES_PER_DAY = 1440

# Request row limit: the minimum number of intraday bars assumed per day, and a safety margin added to the total.
INTRADAY_BARS_PER_DAY = 50
SPARE_BARS = 20

# Maps dashboard time grains to intervals.
GRAINS = {
    "minute": "1m",
    "hour": "1H",
    "day": "1D",
    "week": "1W",
    "month": "1M",
    "quarter": "3M",
    "year": "12M",
}

CALENDAR_UNITS = {"1W": "week", "1M": "month", "3M": "quarter", "12M": "year"}
_UNIT_MINUTES = {"m": 1, "H": 60, "D": MINUTES_PER_DAY}


def step_minutes(interval: str) -> int:
    """Return the interval length in minutes, capped at one day because longer intervals consist of whole days."""
    if interval in CALENDAR_UNITS:
        return MINUTES_PER_DAY
    match = re.fullmatch(r"([0-9]+)([mHD])", interval)
    minutes = int(match[1]) * _UNIT_MINUTES[match[2]] if match else 0
    if not 0 < minutes <= MINUTES_PER_DAY:
        raise UsageError(
            f"unknown interval {interval!r}: use minutes (15m), hours (1H), 1D, 1W, 1M, 3M or 12M"
        )
    return minutes


def period_start(timestamp: Column, interval: str) -> Column:
    """Truncate ``timestamp`` to the start of its period. Periods are aligned to midnight, and weeks start on Monday."""
    if interval in CALENDAR_UNITS:
        return midnight(trunc(timestamp.cast("date"), CALENDAR_UNITS[interval]))
    step = step_minutes(interval)
    if step == MINUTES_PER_DAY:
        return midnight(timestamp)
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return timestamp_add(
        "MINUTE", minute_of_day - minute_of_day % step, midnight(timestamp)
    )


def estimate_row_limit(start: Column, end: Column, interval: Column) -> Column:
    """Estimate how many bars to request so the provider does not truncate the range; null for a reversed range.

    A number followed by lowercase ``m`` means minutes. Otherwise the last letter gives the unit, case-insensitively.
    """
    days = datediff(end, start).cast("long") + 1
    interval_code = strip_space(interval)
    minutes = regexp_extract(interval_code, r"\A([0-9]+)m\z", 1).try_cast("double")
    unit = upper(right(interval_code, lit(1)))
    bars_per_day = ceil(try_divide(lit(MINUTES_PER_DAY), minutes))
    expected_bars = (
        when(minutes > 0, days * greatest(lit(INTRADAY_BARS_PER_DAY), bars_per_day))
        .when(unit.isin("D", ""), days)
        .when(unit == "W", floor(days / 7))
        .when(unit == "M", floor(days / 28))
        .otherwise(days * INTRADAY_BARS_PER_DAY)
    )
    return when(days >= 1, expected_bars + SPARE_BARS)
