"""Replay an export through the streaming jobs.

A replay delivers a full table in several out-of-order batches. The job is stopped after each batch and restarted
from its checkpoint, and the function returns the job's final output table.
Bronze data is compacted by date, since a stream incurs overhead for every file it lists, opens and tracks.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from candlelake.datasets import OHLCV, SYMBOLS, Dataset
from candlelake.lake import Lake
from candlelake.plans.silver import rebuild_silver, silver_table
from candlelake.session import small_splits
from candlelake.sources.export import LAST_WEEK_START, read_table, working_lake
from candlelake.sources.parquet import write_folder
from candlelake.streaming.summaries import (
    HOURLY_ERRORS,
    start_ingest_errors_stream,
    start_tick_bars_stream,
    build_tick_bars_table,
)

WEEK_BEFORE_LAST = "2025-06-16"


def _replay_bronze(
    bronze_df: DataFrame,
    lake: Lake,
    dataset: Dataset,
    run_stream: Callable[[], StreamingQuery],
) -> None:
    """Append ingest date partitions in three batches (oldest, newest, middle), running the stream after each."""
    ingest_date = col("ingest_date")
    folder = lake.bronze_folder(dataset)
    for batch_filter in (
        ingest_date < WEEK_BEFORE_LAST,
        ingest_date >= LAST_WEEK_START,
        (ingest_date >= WEEK_BEFORE_LAST) & (ingest_date < LAST_WEEK_START),
    ):
        with small_splits(bronze_df.sparkSession):
            write_folder(
                bronze_df.where(batch_filter),
                folder,
                ["ingest_date"],
                mode="append",
                regroup=False,
            )
        run_stream()
