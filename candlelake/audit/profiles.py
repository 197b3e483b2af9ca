"""Lightweight profiling of bar data, using aggregates and sketches whose size is independent of the row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_diff,
    when,
    xxhash64,
)

from candlelake.datasets import BAR_VALUES
from candlelake.functions.intervals import step_minutes
from candlelake.functions.times import midnight
from candlelake.functions.values import is_finite

# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% above that.
SKETCH_BITS = 14

# The rank error of a quantile is at most 0.1% of the row count.
QUANTILE_ACCURACY = 1000

# Intraday and daily bar intervals that providers support, ordered from finest to coarsest.
SUPPORTED_INTERVALS = ("1m", "5m", "15m", "30m", "1H", "1D")


def estimate_volume_quantiles(
    bars: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate bar volume percentiles per symbol. Each estimate is a volume actually observed for that symbol."""
    quantiles = percentile_approx(
        "volume", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        bars.dropna(subset="volume")
        .groupBy("symbol")
        .agg(
            count("*").alias("bar_count"),
            *(
                quantiles[index].alias(f"volume_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_distinct_bar_growth(bronze: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct bar counts by ingest date. The latter is Silver's size as of that date.

    Theta sketches retain the smallest hashes, so estimates are unaffected by row order or duplicates.
    """
    sketch = theta_sketch_agg(xxhash64("symbol", "time"), SKETCH_BITS)
    bars = bronze.dropna(subset="time")
    daily_sketches = bars.groupBy("ingest_date").agg(
        count("*").alias("row_count"), sketch.alias("bars")
    )
    cumulative_sketch = theta_union_agg("bars", SKETCH_BITS).over(
        Window.orderBy("ingest_date")
    )
    return daily_sketches.select(
        "ingest_date",
        "row_count",
        theta_sketch_estimate("bars").alias("distinct_bars"),
        theta_sketch_estimate(cumulative_sketch).alias("distinct_bars_so_far"),
    )


def infer_intervals(bronze: DataFrame) -> DataFrame:
    """Infer each symbol's bar intervals from its timestamps. Bronze does not record intervals, and Silver mixes them.

    Each day is assigned the coarsest supported interval that all its bars align to, or ``irregular`` if there is none.
    ``mixed_days`` counts days with both daily and intraday bars, whose volume is double-counted in every total.
    """
    time = col("time")
    labels = ("irregular", *SUPPORTED_INTERVALS)
    micros = timestamp_diff("MICROSECOND", midnight(time), time)
    # Each interval divides the next, so counting those a timestamp aligns to gives the coarsest one's index in labels.
    label_index = sum(
        (micros % (step_minutes(interval) * 60_000_000) == 0).cast("int")
        for interval in SUPPORTED_INTERVALS
    )
    is_mixed = (col("finest") < col("coarsest")) & (
        col("coarsest") == len(SUPPORTED_INTERVALS)
    )
    return (
        bronze.where(time.isNotNull())
        .groupBy("symbol", time.cast("date").alias("day"))
        .agg(F.min(label_index).alias("finest"), F.max(label_index).alias("coarsest"))
        .groupBy("symbol", lit(list(labels))[col("finest")].alias("bar_interval"))
        .agg(
            count("*").alias("day_count"),
            count_if(is_mixed).alias("mixed_days"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile each raw column by ingest date: null count, plus range, distinct count and median of finite values."""
    profiles = array(*(_profile_column(column_name) for column_name in BAR_VALUES))
    return (
        bronze.groupBy("ingest_date")
        .agg(profiles.alias("profiles"))
        .select("ingest_date", inline("profiles"))
    )


def _profile_column(column_name: str) -> Column:
    value = col(column_name).cast("double")
    finite_value = when(is_finite(value), value)
    return struct(
        lit(column_name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        theta_sketch_estimate(theta_sketch_agg(finite_value, SKETCH_BITS)).alias(
            "distinct_values"
        ),
        percentile_approx(finite_value, 0.5, QUANTILE_ACCURACY).alias("median_value"),
    )
