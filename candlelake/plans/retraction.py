"""Retract bars loaded from a source that is no longer trusted."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col

from candlelake.datasets import OHLCV
from candlelake.lake import Lake
from candlelake.operators.joins import join_on_keys
from candlelake.plans.merge import SilverMerge
from candlelake.plans.silver import silver_table
from candlelake.session import materialized
from candlelake.sources.bronze import (
    list_ingest_dates,
    truncate_bronze_partitions,
    record_archive_dependency,
    read_bronze_with_merged_schema,
    overwrite_bronze_partitions,
    revise_archive,
)
from candlelake.sources.catalog import sync_registered
from candlelake.sources.parquet import create_empty_df, read_folder, write_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetractionResult:
    """The number of rows removed from Bronze, their quarantine path, and the number of Silver rows written."""

    rows_retracted: int
    quarantine: str
    rows_written: int


def retract_bars(spark: SparkSession, lake: Lake, source: str) -> RetractionResult:
    """Move a source's rows from Bronze to quarantine and recompute the affected Silver rows from the remaining loads.

    Each step is idempotent, so a rerun completes an interrupted retraction and is otherwise a no-op. Silver is updated
    atomically: readers see either the old or the new version of the table.
    """
    bronze = read_bronze_with_merged_schema(spark, lake, OHLCV)
    is_retracted = col("_source").eqNullSafe(source)
    partition_cols = OHLCV.bronze_partition_by
    with (
        materialized(
            bronze.where(is_retracted).select(*partition_cols).distinct()
        ) as affected_partitions,
        materialized(
            join_on_keys(bronze, affected_partitions, partition_cols, "left_semi")
        ) as affected_df,
    ):
        counts_by_date = dict(
            affected_df.where(is_retracted).groupBy("ingest_date").count().collect()
        )
        if counts_by_date:
            _append_to_quarantine(affected_df.where(is_retracted), lake)
            record_archive_dependency(spark, lake)
            revise_archive(bronze.where(~is_retracted), lake, OHLCV, counts_by_date)
            landed_df = affected_df.where(
                col("ingest_date").isin(
                    list_ingest_dates(spark, lake.bronze_folder(OHLCV))
                )
            )
            overwrite_bronze_partitions(landed_df.where(~is_retracted), lake, OHLCV)
            truncate_bronze_partitions(
                landed_df.groupBy(*partition_cols)
                .agg(bool_and(is_retracted).alias("gone"))
                .where("gone"),
                lake,
                OHLCV,
            )
            sync_registered(spark, lake, OHLCV, counts_by_date)
    result = RetractionResult(
        sum(counts_by_date.values()),
        _quarantine_path(lake),
        _retract_from_silver(spark, lake, source),
    )
    log.info("%s", result)
    return result


def read_retracted(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_folder(spark, _quarantine_path(lake), OHLCV.bronze_schema)


def _quarantine_path(lake: Lake) -> str:
    return lake.path("quarantine", OHLCV.name)


def _append_to_quarantine(df: DataFrame, lake: Lake) -> None:
    existing_df = read_folder(df.sparkSession, _quarantine_path(lake), df.schema)
    write_folder(
        df.exceptAll(existing_df),
        _quarantine_path(lake),
        ["ingest_date"],
        OHLCV.key,
        mode="append",
    )


def _retract_from_silver(spark: SparkSession, lake: Lake, source: str) -> int:
    if silver_table(spark, lake, OHLCV).current() is None:
        return 0
    merge = SilverMerge(spark, lake, OHLCV)
    with materialized(merge.keys_where(col("source") == source)) as retracted_keys:
        return merge.apply(create_empty_df(spark, OHLCV.bronze_schema), retracted_keys)
