"""Analytics for named baskets. Symbols are deduplicated within each basket."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    product,
    struct,
    unix_date,
)

from candlelake.analytics.daily import select_daily_returns
from candlelake.operators.correlation import correlate_within_groups
from candlelake.operators.joins import salted_join


def compute_equal_weight_index(
    daily_closes: DataFrame, members: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute an equal-weight index for each basket by compounding the mean daily return of its members."""
    cumulative_window = (
        Window.partitionBy("basket")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_join(
            select_daily_returns(daily_closes),
            members.select("basket", "symbol").distinct(),
            "symbol",
            col("basket"),
        )
        .groupBy("basket", "trade_date")
        .agg(
            count("*").alias("member_count"), (1 + avg("daily_return")).alias("factor")
        )
        .withColumn(
            "index_level", base_level * product("factor").over(cumulative_window)
        )
        .drop("factor")
    )


def compute_member_correlations(
    daily_closes: DataFrame, members: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute daily return correlations within each basket, for member pairs sharing at least ``min_days`` dates."""
    observation = struct(
        unix_date("trade_date").alias("step"), col("daily_return").alias("value")
    )
    return_series = (
        select_daily_returns(daily_closes)
        .groupBy(col("symbol").alias("id"))
        .agg(collect_list(observation).alias("history"))
        .select(
            "id",
            col("history.step").alias("steps"),
            col("history.value").alias("values"),
        )
    )
    groups = members.select(col("basket").alias("group"), col("symbol").alias("id"))
    correlations = correlate_within_groups(groups, return_series, min_days)
    return correlations.toDF(
        "basket", "symbol_a", "symbol_b", "shared_days", "correlation"
    )
