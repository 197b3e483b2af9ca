"""Entry points that run the lake's jobs on an export. Each takes the export directory and returns the job's result.

Jobs run in a temporary lake that uses the export's Bronze data as its archive, so they write only their changes and
do not copy history. The default dates assume an export taken on ``RUN_DATE``, before that day's scheduled run.
"""

from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from candlelake.datasets import BAR_VALUES, DATASETS, OHLCV, SYMBOLS
from candlelake.functions.values import fields_differ
from candlelake.operators.joins import (
    join_on_keys,
    prefilter_by_region,
    sparse_left_join,
)
from candlelake.plans import bars, schedule, upkeep
from candlelake.plans.periods import PeriodProvider
from candlelake.plans.refresh import read_run_log, refresh_day
from candlelake.plans.retraction import read_retracted, retract_bars
from candlelake.plans.silver import (
    MERGE_PARTITION_COLUMNS,
    REBUILD_PARTITION_COLUMNS,
    get_latest_values,
    rebuild_silver,
    replace_silver,
    stage_silver,
    trade_month,
)
from candlelake.plans.validation import quarantine_bars
from candlelake.session import batched_listing, materialize
from candlelake.sources.bronze import append_bronze, archive_table_path, read_bronze
from candlelake.sources.catalog import register_bronze
from candlelake.sources.export import (
    LAST_WEEK_START,
    RUN_DATE,
    SOURCE,
    read_table,
    working_lake,
)
from candlelake.sources.manifests import (
    explode_manifest_items,
    read_manifest_files,
    parse_valid_manifests,
)


def read_exported_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Silver bars from an export on the fly."""
    return get_latest_values(read_table(spark, data_dir, "bronze_ohlcv"), OHLCV)


def read_exported_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the Silver symbol listing from an export on the fly."""
    return get_latest_values(read_table(spark, data_dir, "bronze_symbols"), SYMBOLS)


def register_bronze_tables(
    spark: SparkSession, data_dir: str, later_from: str = LAST_WEEK_START
) -> DataFrame:
    """Register Bronze before and after loading ingest dates from ``later_from`` on, and count rows visible to SQL."""
    lake = working_lake(spark)
    is_later = col("ingest_date") >= later_from
    counts = []
    for date_filter in (~is_later, is_later):
        for dataset in DATASETS.values():
            append_bronze(
                read_table(spark, data_dir, f"bronze_{dataset.name}").where(
                    date_filter
                ),
                lake,
                dataset,
            )
        register_bronze(spark, lake)
    first = counts[0].withColumnRenamed("row_count", "rows_at_first_sync")
    final = counts[1]
    return join_on_keys(
        final, first, ["dataset", "ingest_date", "symbol"], "left"
    ).fillna({"rows_at_first_sync": 0})


def build_silver_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Silver OHLCV table and read it back from the catalog."""
    lake = working_lake(spark, data_dir)
    rebuild_silver(spark, lake, OHLCV)
    return spark.table(lake.silver_table(OHLCV))


def build_silver_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Silver symbols table and read it back from the catalog."""
    lake = working_lake(spark, data_dir)
    rebuild_silver(spark, lake, SYMBOLS)
    return spark.table(lake.silver_table(SYMBOLS))


def build_silver_restart(
    spark: SparkSession, data_dir: str, later_from: str = LAST_WEEK_START
) -> DataFrame:
    """Simulate a rebuild that stops before publishing, and summarize the Silver table before and after the restart."""
    lake = working_lake(spark, data_dir)
    bronze = read_bronze(spark, lake, OHLCV)

    def summarize_silver(stage: str) -> DataFrame:
        return (
            spark.table(lake.silver_table(OHLCV))
            .groupBy(lit(stage).alias("stage"), "symbol")
            .agg(
                count("*").alias("bar_count"),
                F.sum("volume").alias("total_volume"),
                F.max("ingested_at").alias("last_ingested_at"),
            )
        )

    replace_silver(
        bronze.where(col("ingest_date") < later_from),
        lake,
        OHLCV,
        REBUILD_PARTITION_COLUMNS,
    )
    stage_silver(bronze, lake, OHLCV, REBUILD_PARTITION_COLUMNS)
    after_stop = materialize(summarize_silver("after_stop"))
    rebuild_silver(spark, lake, OHLCV)
    return after_stop.union(summarize_silver("after_restart"))


def retract_source(
    spark: SparkSession, data_dir: str, source: str = "FEEDB"
) -> DataFrame:
    """Retract a source's bars and return the outcome in Silver for each bar it supplied."""
    lake = working_lake(spark, data_dir)

    def read_silver_as_struct(struct_col: str) -> DataFrame:
        df = spark.table(lake.silver_table(OHLCV))
        return df.select(
            *OHLCV.key, struct(*df.drop(*OHLCV.key).columns).alias(struct_col)
        )

    rebuild_silver(spark, lake, OHLCV, MERGE_PARTITION_COLUMNS)
    before = read_silver_as_struct("old")
    retract_bars(spark, lake, source)
    quarantined = read_retracted(spark, lake)
    retracted_counts = quarantined.groupBy(*OHLCV.key).agg(
        count("*").alias("retracted_rows")
    )
    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), "removed")
        .when(old["source"] != source, "kept")
        .when(fields_differ(old, new, BAR_VALUES), "restated")
        .otherwise("confirmed")
    )
    before, after = (
        prefilter_by_region(df, quarantined, ["symbol", trade_month()])
        for df in (before, read_silver_as_struct("new"))
    )
    joined = join_on_keys(
        join_on_keys(retracted_counts, before, OHLCV.key), after, OHLCV.key, "left"
    )
    return joined.select(*retracted_counts.columns, outcome.alias("outcome"), "new.*")


def scheduled_run_windows(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = RUN_DATE,
) -> DataFrame:
    """Plan a backfill: summarize what each weekday run from ``first`` to ``last`` would load per basket symbol."""
    members = read_table(spark, data_dir, "basket_members")
    return schedule.plan_run_windows(
        read_table(spark, data_dir, "feed_bars"), members, first, last
    )


def last_n_bars(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2025, 5, 30),
) -> DataFrame:
    """Return the latest bars of each series in a date range, as the provider does when no count is specified."""
    return bars.get_latest_bars(read_table(spark, data_dir, "feed_bars"), start, end)


def bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade ticks into 1-minute, 15-minute, hourly and daily bars."""
    return bars.bars_from_trades(
        read_table(spark, data_dir, "trade_ticks"), ["1m", "15m", "1H", "1D"]
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily or intraday Silver bars to daily, weekly and monthly intervals."""
    return bars.resample(read_exported_bars(spark, data_dir), ["1D", "1W", "1M"])


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Silver bars into clean and quarantine tables, and return all rows with their validation result."""
    clean_table, quarantine_table = quarantine_bars(
        read_exported_bars(spark, data_dir), working_lake(spark)
    )
    return spark.table(clean_table).union(spark.table(quarantine_table))


def rewrite_legacy_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy bars that have nanosecond timestamps, and read them back with the current Bronze schema."""
    lake = working_lake(spark)
    upkeep.rewrite_nanosecond_bars(read_table(spark, data_dir, "legacy_ohlcv"), lake)
    return read_bronze(spark, lake, OHLCV)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of Bronze and return its per-load statistics, with the file count per ingest date."""
    target_path = archive_table_path(working_lake(spark).path("archive"), OHLCV)
    upkeep.compact(read_table(spark, data_dir, "bronze_ohlcv"), target_path)
    compacted = spark.read.schema(OHLCV.bronze_schema).parquet(target_path)
    file_counts = compacted.groupBy("ingest_date").agg(
        count_distinct("_metadata.file_path").alias("files_in_date")
    )
    load_stats = compacted.groupBy("ingest_date", "symbol", "_batch_id").agg(
        count("*").alias("row_count"),
        count_distinct("time").alias("distinct_times"),
        F.sum("volume").alias("total_volume"),
    )
    return join_on_keys(load_stats, file_counts, ["ingest_date"])


def expire_superseded_partitions(
    spark: SparkSession, data_dir: str, keep_from: str = LAST_WEEK_START
) -> DataFrame:
    """Copy Bronze without old partitions superseded by later loads, and return each partition's expiration status."""
    target_path = archive_table_path(working_lake(spark).path("archive"), OHLCV)
    return upkeep.expire_superseded(
        read_table(spark, data_dir, "bronze_ohlcv"), target_path, keep_from
    )
