"""Date and time arithmetic for timezone-naive (NTZ) timestamps.

``date_trunc`` and ``date_format`` convert NTZ timestamps through the session time zone, which shifts values in a
daylight saving gap by an hour. These functions operate on dates and time fields instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    lit,
    timestamp_add,
    unix_micros,
    when,
)


def as_date(value: Column | date) -> Column:
    """Cast a column or Python date to a date column. Literals use ISO strings, as ``lit`` fails before the year 1000."""
    return lit(value.isoformat() if isinstance(value, date) else value).cast("date")


def midnight(day: Column | date) -> Column:
    return as_date(day).cast("timestamp_ntz")


def format_date(timestamp: Column) -> Column:
    """Format an NTZ timestamp as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for any other string."""
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def within_dates(timestamp: Column, start: Column | date, end: Column | date) -> Column:
    """Check whether a timestamp is within an inclusive date range, in a form that allows Parquet predicate pushdown."""
    return (timestamp >= midnight(start)) & (
        timestamp < midnight(date_add(as_date(end), 1))
    )


def from_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, midnight(date(1970, 1, 1)))


def from_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to an NTZ timestamp, flooring to microseconds with exact integer arithmetic."""
    truncated_micros = call_function("div", nanos, lit(1000))
    return from_micros(truncated_micros - (nanos % 1000 < 0).cast("long"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to an NTZ timestamp in UTC."""
    return from_micros(unix_micros(timestamp))
