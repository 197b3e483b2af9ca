"""Build OHLCV bars at any interval by aggregating trades or resampling finer-grained bars."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_last,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from candlelake.datasets import BAR_VALUES
from candlelake.functions.intervals import period_start, step_minutes
from candlelake.functions.times import within_dates
from candlelake.functions.values import is_price
from candlelake.operators.ranking import top_per_group

# Number of bars a provider returns when the request does not specify a count.
PROVIDER_DEFAULT_COUNT = 100


def filter_valid_trades(ticks: DataFrame) -> DataFrame:
    """Return trades with a positive finite price and a positive volume. Duplicates are not removed."""
    return ticks.where(is_price(col("price")) & (col("volume") > 0))


def aggregate_trades(trades: DataFrame, interval: str) -> DataFrame:
    """Aggregate deduplicated trades into one bar per symbol and period, breaking timestamp ties by trade ID."""
    trade = struct("time", "trade_id", "price")
    return trades.groupBy(
        "symbol", period_start(col("time"), interval).alias("time")
    ).agg(
        F.min(trade)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(trade)["price"].alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("trade_count"),
    )


def bars_from_trades(ticks: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Deduplicate valid trades and build one bar per interval, symbol and period.

    Trades are aggregated once, at the greatest common divisor of the intervals, and every interval is rolled up
    from those base bars.
    """
    trades = (
        filter_valid_trades(ticks)
        .select("trade_id", "symbol", "time", "price", "volume")
        .distinct()
    )
    base_bars = aggregate_trades(trades, f"{math.gcd(*map(step_minutes, intervals))}m")
    return _roll_up(base_bars, intervals, F.sum("trade_count").alias("trade_count"))


def resample(bars: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Resample deduplicated bars to coarser intervals. Nulls are ignored, including for open and close."""
    return _roll_up(
        bars.where(col("time").isNotNull()), intervals, count("*").alias("bar_count")
    )


def _roll_up(
    bars: DataFrame, intervals: Sequence[str], count_expr: Column
) -> DataFrame:
    """Aggregate bars by ``bar_interval``, ``symbol`` and period, for all intervals in one pass."""
    time = col("time")
    periods = [
        struct(
            lit(interval).alias("bar_interval"),
            period_start(time, interval).alias("period"),
        )
        for interval in dict.fromkeys(intervals)
    ]
    return (
        bars.select("*", inline(array(*periods)))
        .groupBy("bar_interval", "symbol", col("period").alias("time"))
        .agg(*ohlcv_aggregates(), count_expr)
    )


def ohlcv_aggregates() -> list[Column]:
    """Return the aggregate expressions that combine bars with distinct timestamps into one OHLCV bar."""
    time = col("time")
    return [
        min_by("open", when(col("open").isNotNull(), time)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", when(col("close").isNotNull(), time)).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def get_latest_bars(
    feed: DataFrame, start: date, end: date, limit: int = PROVIDER_DEFAULT_COUNT
) -> DataFrame:
    """Return the latest ``limit`` bars of each series within a date range, with ``place`` 1 for the newest."""
    newest_first = [desc_nulls_last(name) for name in ("time", *BAR_VALUES)]
    in_range = feed.where(within_dates(col("time"), start, end))
    latest_bars = top_per_group(
        in_range, ["symbol", "bar_interval"], newest_first, limit
    )
    return latest_bars.select("symbol", "bar_interval", "place", "time", *BAR_VALUES)
