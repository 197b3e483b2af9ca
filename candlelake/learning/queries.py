"""Train and apply models on the Silver bars of an export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlelake.analytics.queries import read_daily_closes
from candlelake.datasets import OHLCV
from candlelake.learning import clusters, forecasts, suspects
from candlelake.plans.silver import build_silver_rows
from candlelake.session import bounded_sorts
from candlelake.sources.export import read_table

LAST_QUARTER = date(2025, 4, 1)


def forecast_volume(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Return actual, predicted and previous-day log volume from the cutoff on. Logs model and baseline MSE."""
    return forecasts.forecast_volumes(read_daily_closes(spark, data_dir), cutoff).rows


def predict_large_moves(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Return the daily probability of a move over 3% and the outcome, from the cutoff on. Logs model and baseline MSE."""
    return forecasts.forecast_large_moves(
        read_daily_closes(spark, data_dir), cutoff
    ).rows


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into up to four clusters by liquidity and price movement."""
    return clusters.assign_clusters(
        clusters.compute_symbol_features(read_daily_closes(spark, data_dir))
    )


def score_suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank Silver bars that look like provider errors, each with an anomaly score and likely reason."""
    bronze = read_table(spark, data_dir, "bronze_ohlcv")
    with bounded_sorts(bronze, OHLCV.key) as candidates:
        return suspects.rank_anomalies(build_silver_rows(candidates, OHLCV))
