"""Standard dashboard queries over the Silver data of an export."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc_nulls_last,
    sort_array,
    try_divide,
)

from candlelake.functions.intervals import GRAINS, period_start
from candlelake.metrics.answers import execute_request, aggregate_at_levels
from candlelake.metrics.models import BARS_MODEL, COMPANIES_MODEL
from candlelake.metrics.requests import parse_request
from candlelake.metrics.saved import execute_saved_requests
from candlelake.operators.joins import join_on_keys
from candlelake.operators.ranking import top_per_group
from candlelake.plans.queries import read_exported_bars, read_exported_listing
from candlelake.session import materialize
from candlelake.sources.export import read_table, working_lake

ALL_MEASURES = [f"{BARS_MODEL.name}.{name}" for name in BARS_MODEL.measures]

# Select mid-priced stocks in the first half of the year, excluding the index fund.
MID_PRICE_FILTERS = (
    {"member": "Ohlcv.symbol", "operator": "notEquals", "values": ["ZIDX0"]},
    {"member": "Ohlcv.close", "operator": "gte", "values": [10]},
    {"member": "Ohlcv.close", "operator": "lte", "values": [50]},
    {
        "member": "Ohlcv.time",
        "operator": "inDateRange",
        "values": ["2025-01-01", "2025-06-27"],
    },
)


def _query_bar_metrics(spark: SparkSession, data_dir: str, **request: Any) -> DataFrame:
    return execute_request(
        read_exported_bars(spark, data_dir), parse_request(request)
    ).withColumnRenamed("row_count", "bar_count")


def answer_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all saved requests. Each invalid one yields one ``rejected`` row and is quarantined with its reason."""
    silver_dfs = {
        BARS_MODEL.name: read_exported_bars(spark, data_dir),
        COMPANIES_MODEL.name: read_exported_listing(spark, data_dir),
    }
    quarantine_path = working_lake(spark).path("quarantine", "metric_requests")
    return execute_saved_requests(
        read_table(spark, data_dir, "metric_requests"), silver_dfs, quarantine_path
    ).drop("reason")


def metrics_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count, total volume and closing price statistics per symbol."""
    return _query_bar_metrics(
        spark, data_dir, measures=ALL_MEASURES, dimensions=["Ohlcv.symbol"]
    )


def metrics_filtered(
    spark: SparkSession,
    data_dir: str,
    filters: Sequence[Mapping[str, Any]] = MID_PRICE_FILTERS,
) -> DataFrame:
    """Return all bar measures per symbol for the Silver bars that match ``filters``."""
    return _query_bar_metrics(
        spark,
        data_dir,
        measures=ALL_MEASURES,
        dimensions=["Ohlcv.symbol"],
        filters=list(filters),
    )


def metric_top_n(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the top symbols by all-time volume, using the request's ``order`` and ``limit`` fields."""
    members = {
        "measures": ["Ohlcv.totalVolume", "Ohlcv.count"],
        "dimensions": ["Ohlcv.symbol"],
    }
    return _query_bar_metrics(
        spark, data_dir, **members, order={"Ohlcv.totalVolume": "desc"}, limit=top_n
    )


def metrics_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market-wide bar measures at every time grain from hour to year."""
    grains = ("hour", "day", "week", "month", "quarter", "year")
    levels = {
        grain: {"period_start": period_start(col("hour"), GRAINS[grain])}
        for grain in grains
    }
    hour = period_start(col("time"), GRAINS["hour"]).alias("hour")
    metrics_df = aggregate_at_levels(
        read_exported_bars(spark, data_dir),
        BARS_MODEL.measures.values(),
        levels,
        "grain",
        [hour],
    )
    return metrics_df.withColumnRenamed("row_count", "bar_count")


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of the bar measures by symbol and year, including both subtotals and the grand total."""
    symbol = {"symbol": col("symbol")}
    year = {"trade_year": col("trade_year")}
    levels = {"symbol_year": symbol | year, "symbol": symbol, "year": year, "total": {}}
    base_grain = ["symbol", F.year("time").alias("trade_year")]
    metrics_df = aggregate_at_levels(
        read_exported_bars(spark, data_dir),
        BARS_MODEL.measures.values(),
        levels,
        "group_level",
        base_grain,
    )
    return metrics_df.withColumnRenamed("row_count", "bar_count")


def top_symbols_by_volume(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top symbols by volume for each month."""
    monthly_df = _query_bar_metrics(
        spark,
        data_dir,
        measures=["Ohlcv.totalVolume", "Ohlcv.count"],
        dimensions=["Ohlcv.symbol"],
        timeDimensions=[{"dimension": "Ohlcv.time", "granularity": "month"}],
        filters=[{"member": "Ohlcv.time", "operator": "set"}],
    )
    top_symbols_df = top_per_group(
        monthly_df, ["time"], [desc_nulls_last("total_volume"), asc("symbol")], top_n
    )
    month_start = col("time").cast("date").alias("month_start")
    return top_symbols_df.select(
        month_start, "place", "symbol", "total_volume", "bar_count"
    )


def volume_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume per symbol and closing price, with its share of the symbol's total volume."""
    members = {
        "measures": ["Ohlcv.count", "Ohlcv.totalVolume"],
        "dimensions": ["Ohlcv.symbol", "Ohlcv.close"],
    }
    price_volume_df = materialize(_query_bar_metrics(spark, data_dir, **members))
    symbol_totals_df = price_volume_df.groupBy("symbol").agg(
        F.sum("total_volume").alias("whole")
    )
    return join_on_keys(price_volume_df, symbol_totals_df, ["symbol"]).select(
        *price_volume_df.columns,
        try_divide("total_volume", "whole").alias("volume_share"),
    )


def companies_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company count and sorted symbols for each company name in the listing."""
    company_count = COMPANIES_MODEL.measures["count"].aggregate().alias("company_count")
    symbols = sort_array(collect_list("symbol")).alias("symbols")
    return (
        read_exported_listing(spark, data_dir)
        .groupBy("organ_name")
        .agg(company_count, symbols)
    )
