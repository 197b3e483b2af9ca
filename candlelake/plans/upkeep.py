"""Bronze maintenance jobs. Every job writes a new copy and leaves its source unchanged."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, rank
from pyspark.sql.types import LongType, StructField, StructType

from candlelake.datasets import OHLCV, SYMBOLS, Dataset
from candlelake.functions.times import from_nanos
from candlelake.lake import Lake
from candlelake.operators.joins import join_on_keys
from candlelake.session import materialize
from candlelake.sources.bronze import (
    archive_table_path,
    read_bronze_with_merged_schema,
    restore_archived_dates,
    overwrite_bronze_partitions,
)
from candlelake.sources.parquet import read_folder, write_folder

log = logging.getLogger(__name__)


def read_nanosecond_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read Bronze files with nanosecond timestamps. Spark can only read these as longs, returned in ``time_ns``."""
    fields = [
        StructField("time", LongType()) if field.name == "time" else field
        for field in OHLCV.bronze_schema
    ]
    return read_folder(spark, path, StructType(fields)).withColumnRenamed(
        "time", "time_ns"
    )


def rewrite_nanosecond_bars(legacy_df: DataFrame, target_lake: Lake) -> int:
    """Convert ``time_ns`` to microsecond timestamps and write the bars to Bronze. Return the number of rows written."""
    if target_lake.archive is not None:
        ingest_dates = [
            ingest_date
            for (ingest_date,) in legacy_df.select("ingest_date").distinct().collect()
        ]
        restore_archived_dates(legacy_df.sparkSession, target_lake, OHLCV, ingest_dates)
    return overwrite_bronze_partitions(
        legacy_df.select(from_nanos(col("time_ns")).alias("time"), "*").drop("time_ns"),
        target_lake,
        OHLCV,
    )


def archive_bronze(
    spark: SparkSession, lake: Lake, archive_path: str, keep_from: str | None = None
) -> None:
    """Compact both Bronze tables into a new archive.

    A lake configured with this archive reads the same rows, even if a retention policy has since deleted the folders
    of those ingest dates. With ``keep_from``, older bar partitions that are fully superseded are excluded.
    """
    compact(
        read_bronze_with_merged_schema(spark, lake, SYMBOLS),
        archive_table_path(archive_path, SYMBOLS),
        SYMBOLS,
    )
    if keep_from is None:
        compact(
            read_bronze_with_merged_schema(spark, lake, OHLCV),
            archive_table_path(archive_path, OHLCV),
        )
    else:
        expire_superseded(
            read_bronze_with_merged_schema(spark, lake, OHLCV),
            archive_table_path(archive_path, OHLCV),
            keep_from,
        )


def compact(bronze_df: DataFrame, target_path: str, dataset: Dataset = OHLCV) -> int:
    """Copy Bronze to a new folder with a few large files per ingest date, and reconcile row counts with the source.

    Files are sorted by the dataset's key, so their statistics still allow data skipping by symbol.
    """
    rows_written = write_folder(
        bronze_df, target_path, ["ingest_date"], sort_by=dataset.key
    )
    compacted_df = read_folder(bronze_df.sparkSession, target_path, bronze_df.schema)
    signed_counts_df = bronze_df.select("ingest_date", lit(1).alias("rows")).union(
        compacted_df.select("ingest_date", lit(-1))
    )
    mismatch = (
        signed_counts_df.groupBy("ingest_date")
        .agg(F.sum("rows").alias("missing"))
        .where("missing != 0")
        .first()
    )
    if mismatch is not None:
        raise RuntimeError(
            f"the copy in {target_path} does not match its source: {mismatch}"
        )
    log.info("Compacted %d rows into %s", rows_written, target_path)
    return rows_written


def compute_partition_liveness(bronze_df: DataFrame, keep_from: str) -> DataFrame:
    """Return the total row count, live row count and ``expired`` flag of each partition.

    A row is live if no later load supersedes it. A partition expires if it has no live rows and its ingest date is
    before ``keep_from``.
    """
    partition_columns = OHLCV.bronze_partition_by
    recency_rank = rank().over(
        Window.partitionBy(*OHLCV.key).orderBy(desc("_ingested_at"))
    )
    live_counts_df = (
        bronze_df.groupBy(*OHLCV.key, "ingest_date", "_ingested_at")
        .agg(count("*").alias("live"))
        .withColumn("recency", recency_rank)
        .where(col("recency") == 1)
    )
    return (
        bronze_df.select(*partition_columns, lit(1).alias("rows"), lit(0).alias("live"))
        .unionByName(
            live_counts_df.select(*partition_columns, lit(0).alias("rows"), "live")
        )
        .groupBy(*partition_columns)
        .agg(F.sum("rows").alias("row_count"), F.sum("live").alias("live_rows"))
        .withColumn(
            "expired", (col("live_rows") == 0) & (col("ingest_date") < keep_from)
        )
    )


def expire_superseded(
    bronze_df: DataFrame, target_path: str, keep_from: str
) -> DataFrame:
    """Write a compacted copy of Bronze without its expired partitions, which Silver does not need.

    Return the result of ``compute_partition_liveness``.
    """
    partition_columns = OHLCV.bronze_partition_by
    liveness_df = materialize(compute_partition_liveness(bronze_df, keep_from))
    retained_df = join_on_keys(
        bronze_df,
        liveness_df.where("expired").select(*partition_columns),
        partition_columns,
        "left_anti",
    )
    rows_written = write_folder(
        retained_df, target_path, ["ingest_date"], sort_by=OHLCV.key
    )
    log.info("Kept %d rows in %s", rows_written, target_path)
    return liveness_df
