"""Aggregate daily and intraday bars to a common daily grain and compute returns."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lag, lit, max_by

from candlelake.functions.values import is_price


def symbol_history_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. Row frames count the symbol's trading days, not calendar days."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def aggregate_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last ``close`` and total ``volume`` per symbol and ``trade_date``.

    Bars with a null timestamp or an invalid close are excluded.
    """
    return (
        bars.where(col("time").isNotNull() & is_price(col("close")))
        .groupBy("symbol", col("time").cast("date").alias("trade_date"))
        .agg(
            max_by("close", "time").alias("close"),
            coalesce(F.sum("volume"), lit(0)).alias("volume"),
        )
    )


def with_returns(daily_closes: DataFrame) -> DataFrame:
    """Add ``prev_close``, ``gap_days`` and ``daily_return`` using the symbol's previous row, even across date gaps."""
    lagged = {
        name: lag(name).over(symbol_history_window())
        for name in ("close", "trade_date")
    }
    return daily_closes.withColumns(
        {
            "prev_close": lagged["close"],
            "gap_days": datediff("trade_date", lagged["trade_date"]),
        }
    ).withColumn("daily_return", col("close") / col("prev_close") - 1)


def select_daily_returns(daily_closes: DataFrame) -> DataFrame:
    """Return ``(symbol, trade_date, daily_return)`` rows, excluding each symbol's first day."""
    return (
        with_returns(daily_closes)
        .select("symbol", "trade_date", "daily_return")
        .where(col("daily_return").isNotNull())
    )
