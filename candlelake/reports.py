"""Registry of audit and analytics reports, keyed by their CLI names."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from candlelake.analytics import daily, indicators, market
from candlelake.audit import (
    batches,
    coverage,
    listing,
    profiles,
    queue,
    reloads,
    repairs,
)
from candlelake.datasets import OHLCV, SYMBOLS
from candlelake.errors import UsageError
from candlelake.lake import Lake
from candlelake.learning import clusters, suspects
from candlelake.plans.refresh import read_run_log
from candlelake.plans.schedule import EXCHANGE_ZONE, build_scheduled_load
from candlelake.plans.silver import read_silver
from candlelake.sources.bronze import read_bronze
from candlelake.sources.manifests import read_manifest_files
from candlelake.streaming.silver import MonthlyMetrics
from candlelake.streaming.summaries import HOURLY_ERRORS


@dataclass(frozen=True, eq=False)
class LakeTables:
    """A lake's tables, exposed as input DataFrames for the ``audit``, ``analytics`` and ``learning`` functions.

    Some audits also need the path to the provider's bars, the path to a run queue, or the provider's name.
    """

    spark: SparkSession
    lake: Lake
    feed_path: str | None = None
    runs_path: str | None = None
    source: str | None = None

    @property
    def feed(self) -> DataFrame:
        return self.spark.read.parquet(
            _require_setting(self.feed_path, "the provider's bars")
        )

    @property
    def runs(self) -> DataFrame:
        return self.spark.read.parquet(
            _require_setting(self.runs_path, "a queue of runs")
        )

    @property
    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self.lake, OHLCV)

    @property
    def snapshots(self) -> DataFrame:
        return read_bronze(self.spark, self.lake, SYMBOLS)

    @property
    def manifest_files(self) -> DataFrame:
        return read_manifest_files(self.spark, self.lake)

    @property
    def bars(self) -> DataFrame:
        return read_silver(self.spark, self.lake, OHLCV)

    @property
    def listing(self) -> DataFrame:
        return read_silver(self.spark, self.lake, SYMBOLS)

    @property
    def days(self) -> DataFrame:
        return daily.aggregate_daily_closes(self.bars)


def _require_setting(setting: str | None, description: str) -> str:
    if setting is None:
        raise UsageError(f"this report needs {description}")
    return setting


def _build_adjustments_report(tables: LakeTables) -> DataFrame:
    return reloads.find_adjusted_histories(
        reloads.compare_with_feed(tables.bronze, tables.feed, date.min)
    )


def _build_repairs_report(tables: LakeTables) -> DataFrame:
    bronze_df = tables.bronze
    manifest_files_df = tables.manifest_files
    feed_df = tables.feed
    now = datetime.now(ZoneInfo(EXCHANGE_ZONE))
    source = _require_setting(tables.source, "the provider's name")
    findings = repairs.gather_audit_findings(
        bronze_df, manifest_files_df, feed_df, date.min
    )
    load = build_scheduled_load(now.date(), started_at=now)
    return repairs.build_repair_queue(
        findings,
        batches.get_latest_bar_intervals(manifest_files_df),
        bronze_df,
        feed_df,
        load,
        source,
    )


REPORTS: dict[str, Callable[[LakeTables], DataFrame]] = {
    "health": lambda tables: batches.summarize_daily_health(tables.manifest_files),
    "errors": lambda tables: HOURLY_ERRORS.read(tables.spark, tables.lake),
    "pauses": lambda tables: batches.summarize_rate_limit_stops(tables.manifest_files),
    "failing": lambda tables: batches.find_failure_streaks(tables.manifest_files),
    "reconcile": lambda tables: batches.reconcile(tables.manifest_files, tables.bronze),
    "coverage": lambda tables: coverage.compute_symbol_coverage(
        tables.bronze, tables.snapshots
    ),
    "gaps": lambda tables: coverage.find_session_gaps(tables.bronze),
    "drift": lambda tables: reloads.find_feed_drift(
        tables.bronze, tables.feed, date.min
    ),
    "adjustments": _build_adjustments_report,
    "repairs": _build_repairs_report,
    "hazards": lambda tables: queue.find_queue_hazards(tables.runs, tables.bronze),
    "run-log": lambda tables: read_run_log(tables.spark, tables.lake),
    "revisions": lambda tables: reloads.find_revisions(tables.bronze),
    "reload-yield": lambda tables: reloads.summarize_reloads_by_age(tables.bronze),
    "sources": lambda tables: reloads.compare_sources(tables.bronze),
    "profile": lambda tables: profiles.profile_columns(tables.bronze),
    "intervals": lambda tables: profiles.infer_intervals(tables.bronze),
    "growth": lambda tables: profiles.estimate_distinct_bar_growth(tables.bronze),
    "names": lambda tables: listing.build_name_history(tables.snapshots),
    "listing-changes": lambda tables: listing.diff_snapshots(tables.snapshots),
    "issuers": lambda tables: listing.group_symbols_by_issuer(tables.snapshots),
    "suspects": lambda tables: suspects.rank_anomalies(tables.bars),
    "liquidity": lambda tables: profiles.estimate_volume_quantiles(tables.bars),
    "monthly": lambda tables: MonthlyMetrics(tables.spark, tables.lake).read(),
    "quotes": lambda tables: indicators.get_latest_quotes(tables.days, tables.listing),
    "returns": lambda tables: daily.with_returns(tables.days),
    "moving-averages": lambda tables: indicators.compute_moving_statistics(tables.days),
    "indicators": lambda tables: indicators.compute_recursive_indicators(tables.days),
    "extremes": lambda tables: indicators.compute_52_week_high_low(tables.days),
    "drawdowns": lambda tables: indicators.compute_max_drawdown(tables.days),
    "spikes": lambda tables: indicators.find_volume_spikes(tables.days),
    "movers": lambda tables: market.rank_top_movers(tables.days),
    "breadth": lambda tables: market.compute_market_breadth(tables.days),
    "beta": lambda tables: market.compute_yearly_beta(tables.days),
    "clusters": lambda tables: clusters.assign_clusters(
        clusters.compute_symbol_features(tables.days)
    ),
}
