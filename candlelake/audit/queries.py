"""Audit report queries over exported tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlelake.audit import (
    batches,
    coverage,
    listing,
    profiles,
    queue,
    reloads,
    repairs,
)
from candlelake.plans.queries import read_exported_bars
from candlelake.plans.schedule import build_scheduled_load
from candlelake.sources.export import RUN_DATE, SOURCE, read_table, working_lake

# The first day of the provider's history.
FEED_START = date(2024, 1, 1)


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all manifests into one table of items, quarantining malformed documents."""
    quarantine_path = working_lake(spark).path("quarantine", "manifests")
    return batches.flatten_manifests(
        read_table(spark, data_dir, "manifest_files"), quarantine_path
    )


def reconcile_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts in each batch's manifest against Bronze."""
    return batches.reconcile(
        read_table(spark, data_dir, "manifest_files"),
        read_table(spark, data_dir, "bronze_ohlcv"),
    )


def ingest_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load outcomes by day, dataset and source."""
    return batches.summarize_daily_health(read_table(spark, data_dir, "manifest_files"))


def quota_stops_by_pause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rate limit stops by the delay between calls, to help choose a safe delay."""
    return batches.summarize_rate_limit_stops(
        read_table(spark, data_dir, "manifest_files")
    )


def queue_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queued requests that would be incorrectly skipped, be overwritten, or drop already loaded bars."""
    return queue.find_queue_hazards(
        read_table(spark, data_dir, "ingest_runs"),
        read_table(spark, data_dir, "bronze_ohlcv"),
    )


def failing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry backlog: symbols whose latest fetch failed, and how long they have been failing."""
    return batches.find_failure_streaks(read_table(spark, data_dir, "manifest_files"))


def truncated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past loads that were probably truncated by the provider's default row limit."""
    return batches.find_truncated_loads(
        read_table(spark, data_dir, "manifest_files"),
        read_table(spark, data_dir, "feed_bars"),
    )


def silver_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2025-06-17"
) -> DataFrame:
    """Return a point-in-time view of the Silver bars, flagging those that have since been restated."""
    return reloads.get_bars_as_of(read_table(spark, data_dir, "bronze_ohlcv"), as_of)


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision that a reload made to a bar."""
    return reloads.find_revisions(read_table(spark, data_dir, "bronze_ohlcv"))


def reload_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, restated and unchanged bars by age at load time, to help size the lookback window."""
    return reloads.summarize_reloads_by_age(read_table(spark, data_dir, "bronze_ohlcv"))


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mismatches between providers for bars with the same symbol and time."""
    return reloads.compare_sources(read_table(spark, data_dir, "bronze_ohlcv"))


def silver_feed_drift(
    spark: SparkSession, data_dir: str, since: date = FEED_START
) -> DataFrame:
    """Find daily bars that differ between Silver and the provider, by default over the provider's full history."""
    feed = read_table(spark, data_dir, "feed_bars")
    return reloads.find_feed_drift(
        read_table(spark, data_dir, "bronze_ohlcv"), feed, since
    )


def price_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges whose prices the provider adjusted after they were loaded, with the adjustment factor."""
    bronze = read_table(spark, data_dir, "bronze_ohlcv")
    feed = read_table(spark, data_dir, "feed_bars")
    return reloads.find_adjusted_histories(
        reloads.compare_with_feed(bronze, feed, FEED_START)
    )


def missed_scheduled_loads(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 6, 9),
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Find missed scheduled loads and report whether a later load backfilled them."""
    members = read_table(spark, data_dir, "basket_members")
    return coverage.find_missed_loads(
        read_table(spark, data_dir, "bronze_ohlcv"), members, start_date, end_date
    )


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges to backfill within each symbol's history."""
    return coverage.find_session_gaps(read_table(spark, data_dir, "bronze_ohlcv"))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's freshness (fresh, stale or never loaded) and listing state."""
    return coverage.compute_symbol_coverage(
        read_table(spark, data_dir, "bronze_ohlcv"),
        read_table(spark, data_dir, "bronze_symbols"),
    )


def plan_repairs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a queue of forced reloads to repair gaps, missed runs, failures, truncated loads and price adjustments."""
    bronze = read_table(spark, data_dir, "bronze_ohlcv")
    feed = read_table(spark, data_dir, "feed_bars")
    manifests = read_table(spark, data_dir, "manifest_files")
    missed_loads = (
        missed_scheduled_loads(spark, data_dir)
        .where("made_up_on IS NULL")
        .select("symbol", "run_date")
    )
    findings = repairs.gather_audit_findings(bronze, manifests, feed, FEED_START) | {
        "missed": missed_loads
    }
    intervals = batches.get_latest_bar_intervals(manifests)
    return repairs.build_repair_queue(
        findings, intervals, bronze, feed, build_scheduled_load(run_date), SOURCE
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's company name history, with validity periods."""
    return listing.build_name_history(read_table(spark, data_dir, "bronze_symbols"))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings, delistings and renames between consecutive snapshots."""
    return listing.diff_snapshots(read_table(spark, data_dir, "bronze_symbols"))


def bars_with_company_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every close with the company name as of its trading date."""
    snapshots = read_table(spark, data_dir, "bronze_symbols")
    return listing.join_closes_with_names(
        read_table(spark, data_dir, "bronze_ohlcv"), snapshots
    )


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols by issuer, following renames and symbol changes transitively."""
    return listing.group_symbols_by_issuer(
        read_table(spark, data_dir, "bronze_symbols")
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile volumes per symbol, for liquidity screening."""
    return profiles.estimate_volume_quantiles(read_exported_bars(spark, data_dir))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Silver's growth by ingest date without building the table."""
    return profiles.estimate_distinct_bar_growth(
        read_table(spark, data_dir, "bronze_ohlcv")
    )


def infer_bar_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the bar intervals loaded for each symbol, and count the days that mix daily and intraday bars."""
    return profiles.infer_intervals(read_table(spark, data_dir, "bronze_ohlcv"))


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns by ingest date, to help detect drift in the provider's data."""
    return profiles.profile_columns(read_table(spark, data_dir, "bronze_ohlcv"))
