"""Market-wide analytics. All functions take the output of ``aggregate_daily_closes``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count_if,
    dayofyear,
    explode,
    lit,
    map_from_entries,
    regr_intercept,
    regr_slope,
    signum,
    size,
    struct,
    transform,
    when,
)

from candlelake.analytics.daily import select_daily_returns, with_returns
from candlelake.operators.joins import join_on_keys
from candlelake.operators.neighbours import nearest_neighbours
from candlelake.operators.quantiles import exact_median
from candlelake.operators.ranking import top_per_group
from candlelake.session import materialize


def rank_top_movers(daily_closes: DataFrame, count: int = 5) -> DataFrame:
    """Rank each day's top gainers and losers, breaking ties by symbol in ascending order."""
    daily_return = col("daily_return")
    movers = (
        with_returns(daily_closes)
        .where(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
    )
    top_movers = top_per_group(
        movers,
        ["trade_date", "side"],
        [F.abs(daily_return).desc(), asc("symbol")],
        count,
    )
    return top_movers.select(
        "trade_date", "side", "place", "symbol", "close", "daily_return"
    )


def compute_market_breadth(daily_closes: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged symbols per day.

    The cumulative advance-decline line is computed over these daily totals.
    """
    close = col("close")
    prev_close = col("prev_close")
    return (
        with_returns(daily_closes)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("symbol_count"),
            F.sum("volume").alias("total_volume"),
            count_if(close > prev_close).alias("advancers"),
            count_if(close < prev_close).alias("decliners"),
            count_if(close == prev_close).alias("unchanged"),
        )
        .withColumn(
            "ad_line",
            F.sum(col("advancers") - col("decliners")).over(
                Window.orderBy("trade_date")
            ),
        )
    )


def compute_yearly_beta(daily_closes: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute beta and alpha per symbol and year by least-squares regression on the market's median daily return."""
    returns = materialize(select_daily_returns(daily_closes))
    market_returns = exact_median(
        returns, ["trade_date"], "daily_return", "market_return"
    )
    has_market_variance = F.min("market_return") < F.max("market_return")
    return (
        join_on_keys(returns, market_returns, ["trade_date"])
        .groupBy("symbol", F.year("trade_date").alias("trade_year"))
        .agg(
            F.count("*").alias("day_count"),
            when(
                has_market_variance, regr_slope("daily_return", "market_return")
            ).alias("beta"),
            when(
                has_market_variance, regr_intercept("daily_return", "market_return")
            ).alias("alpha"),
        )
        .where(col("day_count") >= min_days)
    )


def find_similar_symbols(
    daily_closes: DataFrame, year: int, count: int = 5, min_moves: int = 20
) -> DataFrame:
    """Find each symbol's nearest neighbours by daily price direction in ``year``.

    Only symbols with at least ``min_moves`` price changes in that year are compared.
    """
    direction = signum(col("close") - col("prev_close")).cast("tinyint")
    price_move = struct(
        dayofyear("trade_date").alias("day"), direction.alias("direction")
    )
    symbol_moves = materialize(
        with_returns(daily_closes)
        .where((F.year("trade_date") == year) & (direction != 0))
        .groupBy("symbol")
        .agg(collect_list(price_move).alias("moves"))
        .where(size("moves") >= min_moves)
    )
    # Only days with at least one price change become vector dimensions, so at most 366 rows are collected.
    active_days = sorted(
        row[0] for row in symbol_moves.select(explode("moves.day")).distinct().collect()
    )
    direction_maps = symbol_moves.select(
        col("symbol").alias("id"),
        explode(array(map_from_entries("moves"))).alias("moves"),
    )
    vector = transform(
        lit(active_days).cast("array<int>"),
        lambda day: coalesce(col("moves")[day], lit(0).cast("tinyint")),
    )
    neighbours = nearest_neighbours(
        direction_maps.select("id", vector.alias("vector")), count
    )
    return neighbours.select(col("id").alias("symbol"), "place", "peer", "similarity")
