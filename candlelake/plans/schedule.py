"""Run times and load windows for the weekday schedule."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    make_timestamp_ltz,
    month,
    sequence,
    weekday,
    when,
    year,
)

from candlelake.functions.times import within_dates
from candlelake.plans.requests import DEFAULT_SLEEP_SECONDS, Load

# Runs start after market close, Monday to Friday. The trailing window is long enough to cover a missed run.
EXCHANGE_ZONE = "Asia/Ho_Chi_Minh"
RUN_TIME = time(15, 30)
TRAILING_DAYS = 5
INTERVAL = "1D"


def build_scheduled_load(
    run_date: date,
    sleep_seconds: float = DEFAULT_SLEEP_SECONDS,
    started_at: datetime | None = None,
) -> Load:
    """Build the daily bar load for a run date's trailing window. ``started_at`` defaults to the scheduled time."""
    started_at = started_at or datetime.combine(
        run_date, RUN_TIME, ZoneInfo(EXCHANGE_ZONE)
    )
    start = run_date - timedelta(days=TRAILING_DAYS)
    return Load(
        start, run_date, INTERVAL, sleep_seconds=sleep_seconds, started_at=started_at
    )


def run_dates(start: Column, end: Column) -> Column:
    """Return an array of the weekdays from ``start`` to ``end``, inclusive."""
    return F.filter(
        when(start <= end, sequence(start, end)), lambda day: weekday(day) < 5
    )


def scheduled_run_timestamp(run_date: Column) -> Column:
    time_parts = (lit(part) for part in (RUN_TIME.hour, RUN_TIME.minute, 0))
    return make_timestamp_ltz(
        year(run_date),
        month(run_date),
        F.day(run_date),
        *time_parts,
        lit(EXCHANGE_ZONE)
    )


def plan_run_windows(
    feed: DataFrame, members: DataFrame, start: date, end: date
) -> DataFrame:
    """Summarize the bars that each run from ``start`` to ``end`` would load for each basket symbol.

    To avoid a range join, bars are aggregated once per day, then exploded to the few runs whose window covers that day.
    """
    is_in_range = within_dates(col("time"), start - timedelta(days=TRAILING_DAYS), end)
    daily_stats = (
        feed.where((col("bar_interval") == INTERVAL) & is_in_range)
        .groupBy("symbol", col("time").cast("date").alias("day"))
        .agg(
            count("*").alias("bars"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.sum("volume").alias("volume"),
        )
        .join(members.select("symbol").distinct(), "symbol", "left_semi")
    )
    covering_runs = run_dates(
        greatest("day", lit(start)), least(date_add("day", TRAILING_DAYS), lit(end))
    )
    return (
        daily_stats.withColumn("run_date", explode(covering_runs))
        .groupBy("run_date", "symbol")
        .agg(
            scheduled_run_timestamp(col("run_date")).alias("run_at"),
            F.sum("bars").alias("bar_count"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
            F.sum("volume").alias("total_volume"),
        )
    )
