"""Per-symbol technical indicators. All functions take the output of ``aggregate_daily_closes``."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
    when,
    year,
)

from candlelake.analytics.daily import symbol_history_window, with_returns

DAYS_IN_52_WEEKS = 364


def compute_moving_statistics(
    daily_closes: DataFrame,
    sma_days: tuple[int, ...] = (20, 50),
    volatility_days: int = 20,
) -> DataFrame:
    """Compute moving averages of the close and the rolling standard deviation of returns.

    Each statistic is null until its window is full.
    """

    def rolling_aggregate(
        window_size: int, aggregate: Column, min_periods: int
    ) -> Column:
        return when(
            row_number().over(symbol_history_window()) >= min_periods,
            aggregate.over(symbol_history_window().rowsBetween(1 - window_size, 0)),
        )

    volatility = rolling_aggregate(
        volatility_days, stddev_samp("daily_return"), volatility_days + 1
    )
    return with_returns(daily_closes).select(
        "symbol",
        "trade_date",
        "close",
        *(
            rolling_aggregate(window_size, avg("close"), window_size).alias(
                f"sma_{window_size}"
            )
            for window_size in sma_days
        ),
        volatility.alias(f"volatility_{volatility_days}"),
    )


def compute_52_week_high_low(daily_closes: DataFrame) -> DataFrame:
    """Compute the highest and lowest close over the trailing 52 weeks for each day, and flag new highs.

    Spark would rescan a sliding frame for every row. To avoid this, dates are bucketed into blocks as long as the
    lookback, and each row gets a copy shifted forward by one block. The prior closes in a day's window are then the
    original rows before it in its block plus the shifted rows at or after it, so both parts need only a running
    min/max.
    """
    block_size = DAYS_IN_52_WEEKS - 1
    epoch_day = unix_date("trade_date")
    is_shifted = col("position") != epoch_day
    block_window = Window.partitionBy("symbol", floor(col("position") / block_size))
    prefix_window = block_window.orderBy("position").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("position")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    window_parts = [
        (when(~is_shifted, col("close")), prefix_window),
        (when(is_shifted, col("close")), suffix_window),
    ]
    prior_extremes = {
        "high": greatest(
            *(F.max(closes).over(frame) for closes, frame in window_parts)
        ),
        "low": least(*(F.min(closes).over(frame) for closes, frame in window_parts)),
    }
    return (
        daily_closes.withColumn(
            "position", explode(array(epoch_day, epoch_day + block_size))
        )
        .withColumns(prior_extremes)
        .where(~is_shifted)
        .select(
            "symbol",
            "trade_date",
            "close",
            greatest("high", "close").alias("high_52w"),
            least("low", "close").alias("low_52w"),
            coalesce(col("close") > col("high"), lit(False)).alias("new_high"),
        )
    )


def compute_max_drawdown(daily_closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    close = col("close")
    trade_date = col("trade_date")
    trough = col("worst")
    drawdown = struct((close / col("peak")).alias("ratio"), trade_date, "peak")
    full_history_window = symbol_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def first_date_where(condition: Column) -> Column:
        return F.min(when((trough["ratio"] < 1) & condition, trade_date))

    return (
        daily_closes.withColumn(
            "peak",
            F.max(close).over(
                symbol_history_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("worst", F.min(drawdown).over(full_history_window))
        .groupBy("symbol")
        .agg(
            (1 - F.min(trough["ratio"])).alias("max_drawdown"),
            first_date_where(close == trough["peak"]).alias("peak_date"),
            first_date_where(trade_date == trough["trade_date"]).alias("trough_date"),
            first_date_where(
                (trade_date > trough["trade_date"]) & (close >= trough["peak"])
            ).alias("recovery_date"),
        )
    )


def find_volume_spikes(
    daily_closes: DataFrame, lookback: int = 20, multiplier: float = 3.0
) -> DataFrame:
    """Find days whose volume exceeds ``multiplier`` times the median of the previous ``lookback`` trading days.

    Days without a full lookback window or a positive median are excluded.
    """
    recent_volumes = col("recent")
    median = col("median_volume")
    middle_values = [
        get(recent_volumes, index).cast("double")
        for index in ((lookback - 1) // 2, lookback // 2)
    ]
    return (
        daily_closes.withColumn(
            "recent",
            collect_list("volume").over(
                symbol_history_window().rowsBetween(-lookback, -1)
            ),
        )
        .where(size(recent_volumes) == lookback)
        # Wrap the sort in a generator so it runs once per row, not again in every predicate that uses the median.
        .withColumn("recent", explode(array(sort_array(recent_volumes))))
        .withColumn("median_volume", (middle_values[0] + middle_values[1]) / 2)
        .where((median > 0) & (col("volume") > multiplier * median))
        .select(
            "symbol",
            "trade_date",
            "volume",
            median,
            (col("volume") / median).alias("volume_ratio"),
        )
    )


def get_latest_quotes(daily_closes: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each symbol's latest quote, with its company name, daily return and year-to-date return."""
    year_window = Window.partitionBy("symbol").orderBy(year("trade_date"))
    prior_years_window = year_window.rangeBetween(Window.unboundedPreceding, -1)
    year_end_closes = (
        with_returns(daily_closes)
        .withColumn("next_date", lead("trade_date").over(symbol_history_window()))
        .where(~year("next_date").eqNullSafe(year("trade_date")))
    )
    return (
        year_end_closes.withColumn(
            "ytd_return", col("close") / last("close").over(prior_years_window) - 1
        )
        .where(col("next_date").isNull())
        .join(listing, "symbol", "left")
        .select(
            "symbol",
            "organ_name",
            "trade_date",
            "close",
            "volume",
            "daily_return",
            "ytd_return",
        )
    )


def compute_recursive_indicators(
    daily_closes: DataFrame, spans: tuple[int, ...] = (12, 26), strength_days: int = 14
) -> DataFrame:
    """Compute exponential moving averages of the close and Wilder's RSI over each symbol's full history.

    Each value depends on the previous one, which window functions cannot express, so each symbol is processed in
    Python with ``applyInArrow``.
    """
    output_names = [*(f"ema_{span}" for span in spans), f"rsi_{strength_days}"]

    def compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
        return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()

    def compute_symbol_indicators(history: pa.Table) -> pa.Table:
        history = history.sort_by("trade_date")
        close = history["close"].to_numpy()
        change = np.diff(close, prepend=np.nan)
        avg_gain, avg_loss = (
            compute_ema(np.maximum(delta, 0), 1 / strength_days)
            for delta in (change, -change)
        )
        with np.errstate(invalid="ignore"):
            results = [
                *(compute_ema(close, 2 / (span + 1)) for span in spans),
                100 * avg_gain / (avg_gain + avg_loss),
            ]
        columns = {
            name: pa.array(values, from_pandas=True)
            for name, values in zip(output_names, results)
        }
        return pa.table(
            {
                "symbol": history["symbol"],
                "trade_date": history["trade_date"],
                **columns,
            }
        )

    schema = ", ".join(
        [
            "symbol STRING",
            "trade_date DATE",
            *(f"{name} DOUBLE" for name in output_names),
        ]
    )
    return (
        daily_closes.select("symbol", "trade_date", "close")
        .groupBy("symbol")
        .applyInArrow(compute_symbol_indicators, schema)
    )
