"""Audit past batches using their manifests. All functions take manifests as ``(file_path, json_text)`` rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from candlelake.datasets import OHLCV
from candlelake.functions.times import format_date
from candlelake.operators.joins import join_on_keys
from candlelake.operators.ranges import count_in_ranges
from candlelake.operators.ranking import max_row_per_key
from candlelake.plans.bars import PROVIDER_DEFAULT_COUNT
from candlelake.session import materialize
from candlelake.sources.manifests import (
    ERROR,
    OK,
    SKIPPED,
    count_items,
    count_rate_limited_items,
    explode_manifest_items,
    parse_manifests,
    parse_valid_manifests,
)
from candlelake.sources.parquet import read_folder, write_folder

log = logging.getLogger(__name__)


def flatten_manifests(manifest_files: DataFrame, quarantine_path: str) -> DataFrame:
    """Flatten manifests to one row per item.

    Unreadable manifests are written to a new folder at ``quarantine_path`` and returned as one row each.
    """
    unreadable = (
        parse_manifests(manifest_files)
        .where(col("batch_id").isNull())
        .select("file_path", "json_text")
    )
    log.info(
        "Set %d unreadable manifests aside in %s",
        write_folder(unreadable, quarantine_path),
        quarantine_path,
    )
    quarantined = read_folder(
        manifest_files.sparkSession, quarantine_path, unreadable.schema
    ).select("file_path", lit(0).alias("item_pos"), lit("unreadable").alias("status"))
    items = explode_manifest_items(parse_valid_manifests(manifest_files)).select(
        "file_path",
        "item_pos",
        "dataset",
        "batch_id",
        "created_at",
        col("params.start").alias("range_start"),
        col("params.end").alias("range_end"),
        col("params.interval").alias("bar_interval"),
        "params.source",
        "params.sleep_seconds",
        "symbol",
        "status",
        "row_count",
        "error_text",
    )
    return items.unionByName(quarantined, allowMissingColumns=True)


def _select_ohlcv_items(manifest_files: DataFrame, *statuses: str) -> DataFrame:
    return explode_manifest_items(parse_valid_manifests(manifest_files, OHLCV)).where(
        col("status").isin(*statuses)
    )


def reconcile(manifest_files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Reconcile manifest row counts with actual Bronze row counts per batch and symbol."""
    manifest_row_count = coalesce("row_count", lit(0)).alias("claimed")
    manifest_counts = _select_ohlcv_items(manifest_files, OK).select(
        "batch_id", "symbol", manifest_row_count
    )
    bronze_rows = bronze.select(
        col("_batch_id").alias("batch_id"), "symbol", lit(True).alias("found")
    )
    expected_count = col("claimed_rows")
    actual_count = col("found_rows")
    match_status = (
        when(expected_count.isNull(), "unclaimed")
        .when(expected_count == actual_count, "match")
        .when(actual_count == 0, "gone")
        .otherwise("differs")
    )
    return (
        manifest_counts.unionByName(bronze_rows, allowMissingColumns=True)
        .groupBy("batch_id", "symbol")
        .agg(F.sum("claimed").alias("claimed_rows"), count("found").alias("found_rows"))
        .withColumn("verdict", match_status)
    )


def summarize_daily_health(manifest_files: DataFrame) -> DataFrame:
    """Summarize batches, item statuses, rows written and error rate per day, dataset and source.

    Counts are recomputed from the manifest items.
    """
    zero = lit(0).cast("long")
    batch_row_count = aggregate(
        "items", zero, lambda total, item: total + coalesce(item["rows"], zero)
    )
    ok_count = col("ok_items")
    error_count = col("error_items")
    return (
        parse_valid_manifests(manifest_files)
        .withColumns(
            {
                "load_date": col("created_at").substr(1, 10),
                "source": col("params.source"),
            }
        )
        .groupBy("load_date", "dataset", "source")
        .agg(
            count("*").alias("batch_count"),
            count_if(count_items(ERROR) > 0).alias("failed_batches"),
            *(
                F.sum(count_items(status)).alias(f"{status}_items")
                for status in (OK, SKIPPED, ERROR)
            ),
            F.sum(coalesce(batch_row_count, zero)).alias("rows_written"),
        )
        .withColumn("error_rate", try_divide(error_count, ok_count + error_count))
    )


def summarize_rate_limit_stops(manifest_files: DataFrame) -> DataFrame:
    """Summarize rate-limited batches per source and delay between calls.

    Reports how often the rate limit stopped a batch and the lowest call count at which it did.
    """
    call_count = col("calls")
    is_rate_limited = col("is_stopped")
    return (
        parse_valid_manifests(manifest_files, OHLCV)
        .select(
            "params.*",
            count_items(OK, ERROR).alias("calls"),
            (count_rate_limited_items() > 0).alias("is_stopped"),
        )
        .groupBy("source", "sleep_seconds")
        .agg(
            count("*").alias("batch_count"),
            F.sum(call_count).alias("call_count"),
            count_if(is_rate_limited).alias("stopped_batches"),
            F.min(when(is_rate_limited, call_count)).alias("earliest_stop"),
        )
        .withColumn("stops_per_call", try_divide("stopped_batches", "call_count"))
    )


def find_failure_streaks(manifest_files: DataFrame) -> DataFrame:
    """Find symbols whose latest fetch failed, and count their errors since the last success.

    Uses two aggregations to avoid skew: a window would send all attempts for a frequently requested symbol to one task.
    """
    attempts = materialize(
        _select_ohlcv_items(manifest_files, OK, ERROR).select(
            "symbol",
            "status",
            struct("created_at", "file_path", "item_pos", "error_text").alias(
                "attempt"
            ),
        )
    )
    latest_successes = (
        attempts.where(col("status") == OK)
        .groupBy("symbol")
        .agg(F.max("attempt").alias("success"))
    )
    return (
        join_on_keys(
            attempts.where(col("status") == ERROR), latest_successes, ["symbol"], "left"
        )
        .where(col("success").isNull() | (col("attempt") > col("success")))
        .groupBy("symbol")
        .agg(
            count("*").alias("failure_streak"),
            F.min("attempt")["created_at"].alias("failing_since"),
            F.max("attempt")["error_text"].alias("last_error"),
            F.max("success.created_at").alias("last_ok_at"),
        )
    )


def get_latest_bar_intervals(manifest_files: DataFrame) -> DataFrame:
    """Return the ``bar_interval`` of each symbol's latest non-empty load. Bronze does not record intervals."""
    non_empty_loads = (
        _select_ohlcv_items(manifest_files, OK)
        .where(col("row_count") > 0)
        .select("*", "params.interval")
    )
    latest_loads = max_row_per_key(
        non_empty_loads, ["symbol"], ["created_at", "file_path", "interval"]
    )
    return latest_loads.select("symbol", col("interval").alias("bar_interval"))


def find_truncated_loads(
    manifest_files: DataFrame, feed: DataFrame, row_limit: int = PROVIDER_DEFAULT_COUNT
) -> DataFrame:
    """Find loads that returned exactly ``row_limit`` bars although the provider has more for the requested range."""
    loads_at_limit = _select_ohlcv_items(manifest_files, OK).where(
        col("row_count") == row_limit
    )
    candidates = materialize(
        loads_at_limit.select(
            "file_path",
            "item_pos",
            "symbol",
            col("params.interval").alias("bar_interval"),
            col("params.start").alias("range_start"),
            col("params.end").alias("range_end"),
        )
    )
    join_keys = ["symbol", "bar_interval"]
    range_columns = ("range_start", "range_end")
    matching_bars = join_on_keys(
        feed, candidates.select(join_keys).distinct(), join_keys, "left_semi"
    )
    bar_times = matching_bars.select(*join_keys, "time").distinct()
    candidate_counts = count_in_ranges(
        candidates,
        bar_times,
        join_keys,
        format_date(col("time")),
        range_columns,
        "available_bars",
    )
    truncated = candidate_counts.where(col("available_bars") > row_limit)
    return truncated.select(
        "file_path", "item_pos", "symbol", *range_columns, "available_bars"
    )
