"""The Silver layer: Bronze deduplicated to the latest row per bar and per company.

Every scheduled run reloads a trailing window, so Bronze holds the same bar under several ingest dates. The latest row
is kept as is: its nulls are not filled from older loads, and its invalid values are not corrected.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, trunc, xxhash64

from candlelake.datasets import Dataset
from candlelake.errors import UsageError
from candlelake.lake import Lake
from candlelake.operators.ranking import max_row_per_key
from candlelake.session import bounded_sorts, count_rows_per_split
from candlelake.sources.bronze import has_bronze, record_archive_dependency, read_bronze
from candlelake.sources.versioned import MIN_BUCKETS, Version, VersionedTable

log = logging.getLogger(__name__)

# Partitioning for a bar table that is merged incrementally. A daily load touches every symbol but only a month or two,
# and a backfill touches every month but only the buckets of its symbols.
TRADE_MONTH = "trade_month"
SYMBOL_BUCKET = "symbol_bucket"
MERGE_PARTITION_COLUMNS = (TRADE_MONTH, SYMBOL_BUCKET)

# Partitioning for a table that is written and read in full. Its file count scales with data size, not symbol count.
REBUILD_PARTITION_COLUMNS = (SYMBOL_BUCKET,)

# A build scales the bucket count with the Bronze row count, so the cost of a backfill does not grow with the table.
ROWS_PER_BUCKET = 1_000_000_000

LINEAGE_COLUMN_MAPPING = {
    "_source": "source",
    "_ingested_at": "ingested_at",
    "_batch_id": "batch_id",
}


def trade_month() -> Column:
    return trunc(col("time").cast("date"), "month").alias(TRADE_MONTH)


def symbol_bucket(buckets: int) -> Column:
    return pmod(xxhash64("symbol"), buckets).cast("int").alias(SYMBOL_BUCKET)


def derive_partition_columns(partition_by: Sequence[str], buckets: int) -> list[Column]:
    """Return expressions for the derived partition columns named in ``partition_by``."""
    derived_columns = {
        TRADE_MONTH: trade_month(),
        SYMBOL_BUCKET: symbol_bucket(buckets),
    }
    return [column for name, column in derived_columns.items() if name in partition_by]


def get_latest_values(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the key and value columns of the latest row per key, for analyses that need no lineage."""
    return max_row_per_key(bronze_df, dataset.key, dataset.precedence).select(
        *dataset.key, *dataset.values
    )


def build_silver_rows(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate Bronze rows and project them to the stored Silver schema.

    Besides the public columns, the result keeps ``batch_id``, so a later merge breaks ties the same way as a rebuild,
    and ``ingest_date``, so the merge can find rows whose Bronze partition was overwritten.
    """
    latest_df = max_row_per_key(bronze_df, dataset.key, _stored_precedence(dataset))
    renamed_df = latest_df.withColumnsRenamed(LINEAGE_COLUMN_MAPPING)
    return renamed_df.select(*dataset.silver_columns, "batch_id", "ingest_date")


def _stored_precedence(dataset: Dataset) -> list[str]:
    return [*dataset.precedence, "_source", "ingest_date"]


def silver_table(spark: SparkSession, lake: Lake, dataset: Dataset) -> VersionedTable:
    return VersionedTable(spark, lake, dataset.name, dataset.silver_columns)


def read_silver(spark: SparkSession, lake: Lake, dataset: Dataset) -> DataFrame:
    """Read the published Silver table, even if another session built it."""
    table = silver_table(spark, lake, dataset)
    table.attach(table.published())
    return spark.table(table.name)


def stage_silver(
    bronze_df: DataFrame,
    lake: Lake,
    dataset: Dataset,
    partition_by: Sequence[str] | None = None,
) -> Version:
    """Write a new Silver version from the given Bronze rows without publishing it."""
    partition_columns = (
        dataset.silver_partition_by if partition_by is None else partition_by
    )
    split_row_counts = (
        count_rows_per_split(bronze_df) if SYMBOL_BUCKET in partition_columns else None
    )
    buckets = max(math.ceil(sum(split_row_counts or ()) / ROWS_PER_BUCKET), MIN_BUCKETS)
    with bounded_sorts(
        bronze_df.select(*dataset.key, *_stored_precedence(dataset)),
        dataset.key,
        split_row_counts,
    ) as input_df:
        silver_df = build_silver_rows(input_df, dataset).select(
            "*", *derive_partition_columns(partition_columns, buckets)
        )
        version = silver_table(bronze_df.sparkSession, lake, dataset).stage(
            silver_df, partition_columns, sort_by=dataset.key
        )
    return replace(version, buckets=buckets)


def replace_silver(
    bronze_df: DataFrame,
    lake: Lake,
    dataset: Dataset,
    partition_by: Sequence[str] | None = None,
) -> int:
    """Create or fully replace the Silver table from the given Bronze rows. Return the number of rows written."""
    version = stage_silver(bronze_df, lake, dataset, partition_by)
    silver_table(bronze_df.sparkSession, lake, dataset).publish(version)
    log.info("Wrote %d rows to %s", version.rows_written, lake.silver_table(dataset))
    return version.rows_written


def rebuild_silver(
    spark: SparkSession,
    lake: Lake,
    dataset: Dataset,
    partition_by: Sequence[str] | None = None,
) -> int:
    """Rebuild the Silver table from all of its Bronze data. Return the number of rows written.

    The table keeps its current partitioning unless ``partition_by`` overrides it. If no Bronze table exists, not even
    an empty one, raise ``UsageError`` and leave the published table unchanged.
    """
    if not has_bronze(spark, lake, dataset):
        raise UsageError(
            f"there is no Bronze at {lake.bronze_folder(dataset)} to build Silver from"
        )
    record_archive_dependency(spark, lake)
    current_version = silver_table(spark, lake, dataset).current()
    if partition_by is None and current_version is not None:
        partition_by = current_version.partition_by
    return replace_silver(
        read_bronze(spark, lake, dataset), lake, dataset, partition_by
    )


def copy_to_catalog(
    spark: SparkSession,
    lake: Lake,
    dataset: Dataset,
    table: str,
    using: str = "iceberg",
) -> None:
    """Create or replace a transactional catalog table with the current Silver data, for engines that use the catalog."""
    writer = read_silver(spark, lake, dataset).writeTo(table).using(using)
    if dataset.silver_partition_by:
        writer = writer.partitionedBy(*dataset.silver_partition_by)
    writer.createOrReplace()
