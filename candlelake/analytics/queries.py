"""Market analytics queries over the Silver bars of an export."""

from pyspark.sql import DataFrame, SparkSession

from candlelake.analytics import baskets, indicators, market
from candlelake.analytics.daily import aggregate_daily_closes, with_returns
from candlelake.plans.queries import read_exported_bars, read_exported_listing
from candlelake.sources.export import RUN_DATE, read_table


def read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported bars and aggregate them into daily closes and volumes."""
    return aggregate_daily_closes(read_exported_bars(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily close, volume and return."""
    return with_returns(read_daily_closes(spark, data_dir))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day and 50-day moving averages and the 20-day volatility."""
    return indicators.compute_moving_statistics(read_daily_closes(spark, data_dir))


def year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low for each day, and flag new highs."""
    return indicators.compute_52_week_high_low(read_daily_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return indicators.compute_max_drawdown(read_daily_closes(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose volume exceeds three times the median of the previous 20 trading days."""
    return indicators.find_volume_spikes(read_daily_closes(spark, data_dir))


def quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest close, with its daily and year-to-date returns."""
    return indicators.get_latest_quotes(
        read_daily_closes(spark, data_dir), read_exported_listing(spark, data_dir)
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-day and 26-day exponential moving averages and the 14-day relative strength index."""
    return indicators.compute_recursive_indicators(read_daily_closes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and losers."""
    return market.rank_top_movers(read_daily_closes(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per day and compute the advance-decline line."""
    return market.compute_market_breadth(read_daily_closes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta per calendar year."""
    return market.compute_yearly_beta(read_daily_closes(spark, data_dir))


def similar_symbols(
    spark: SparkSession, data_dir: str, year: int = RUN_DATE.year
) -> DataFrame:
    """Find each symbol's five nearest neighbours across the market by daily price direction in ``year``."""
    return market.find_similar_symbols(read_daily_closes(spark, data_dir), year)


def basket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index for each basket, with a base level of 100."""
    return baskets.compute_equal_weight_index(
        read_daily_closes(spark, data_dir),
        read_table(spark, data_dir, "basket_members"),
    )


def basket_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns within each basket."""
    return baskets.compute_member_correlations(
        read_daily_closes(spark, data_dir),
        read_table(spark, data_dir, "basket_members"),
    )
