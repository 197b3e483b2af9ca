"""Run the daily refresh pipeline end to end in a single Spark application."""

import json
import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlelake.datasets import OHLCV, SYMBOLS
from candlelake.lake import Lake
from candlelake.plans.ingest import BatchReport, ingest_bars, ingest_listing
from candlelake.plans.requests import DEFAULT_SLEEP_SECONDS
from candlelake.plans.schedule import build_scheduled_load
from candlelake.plans.silver import rebuild_silver
from candlelake.session import batched_listing
from candlelake.sources import files
from candlelake.sources.baskets import VN30
from candlelake.sources.catalog import register_bronze
from candlelake.sources.parquet import count_rows, create_empty_df
from candlelake.sources.providers import Provider

log = logging.getLogger(__name__)

# Maps each pipeline step to its upstream dependencies.
STEP_DEPENDENCIES = {
    "ingest_symbols": (),
    "ingest_ohlcv": (),
    "register": ("ingest_symbols", "ingest_ohlcv"),
    "silver_symbols": ("ingest_symbols",),
    "silver_ohlcv": ("ingest_ohlcv",),
}

LOG_SCHEMA = """
    run_date DATE, attempt INT, step STRING, status STRING, row_count BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP,
    finished BOOLEAN, error STRING
"""


@dataclass
class RefreshReport:
    """Step results and failures, plus steps blocked by an upstream failure or finished by an earlier attempt."""

    attempt: int
    results: dict[str, Any] = field(default_factory=dict)
    failures: dict[str, Exception] = field(default_factory=dict)
    blocked: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)

    def raise_failures(self) -> None:
        if self.failures:
            raise ExceptionGroup(
                f"failed steps: {', '.join(self.failures)}",
                list(self.failures.values()),
            )


def refresh_day(
    spark: SparkSession,
    lake: Lake,
    provider: Provider,
    run_date: date,
    symbols: str | tuple[str, ...] | DataFrame = VN30,
    sleep_seconds: float = DEFAULT_SLEEP_SECONDS,
    started_at: datetime | None = None,
) -> RefreshReport:
    """Ingest the symbol listing and the trailing window of bars, register Bronze, and rebuild both Silver tables.

    Each step starts as soon as its dependencies complete, and a failure blocks only downstream steps. Every outcome
    is written to the lake's run log. After an incomplete attempt, the next one runs only the unfinished steps and
    their dependents. After a complete attempt, it reruns every step, skipping symbols that are already loaded. Rows
    use ``started_at`` as their ingestion timestamp, which defaults to the scheduled time.
    """
    load = build_scheduled_load(run_date, sleep_seconds, started_at)
    actions = {
        "ingest_symbols": lambda: ingest_listing(
            spark, lake, provider, load.started_at
        ),
        "ingest_ohlcv": lambda: ingest_bars(spark, lake, provider, symbols, load),
        "register": lambda: _register_and_count(spark, lake, load.landing_date),
        "silver_symbols": lambda: rebuild_silver(spark, lake, SYMBOLS),
        "silver_ohlcv": lambda: rebuild_silver(spark, lake, OHLCV),
    }
    log_dir = lake.path("runs", run_date.isoformat())
    last_attempt, finished_steps = _read_last_attempt(spark, log_dir)
    report = RefreshReport(last_attempt + 1)
    for step, upstream in STEP_DEPENDENCIES.items():
        if (
            step in finished_steps
            and set(upstream) <= set(report.kept)
            and finished_steps != STEP_DEPENDENCIES.keys()
        ):
            report.kept.append(step)

    def run_and_log_step(step: str, upstream_futures: list[Future]) -> None:
        wait(upstream_futures)
        entry = {
            "run_date": run_date,
            "attempt": report.attempt,
            "step": step,
        } | _run_step(step, actions[step], report)
        entry_json = json.dumps(entry, default=lambda value: value.isoformat())
        files.write_bytes(
            spark, f"{log_dir}/{report.attempt:04d}/{step}.json", entry_json.encode()
        )

    futures = {}
    with ThreadPoolExecutor(len(STEP_DEPENDENCIES)) as pool:
        for step, upstream in STEP_DEPENDENCIES.items():
            task = inheritable_thread_target(spark)(run_and_log_step)
            futures[step] = pool.submit(
                task, step, [futures[name] for name in upstream]
            )
    for future in futures.values():
        future.result()
    log.info("Refresh of %s: %s", run_date, report)
    return report


def read_run_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the run log, with one ``LOG_SCHEMA`` row per step and attempt. Steps that were killed have no row."""
    if not files.exists(spark, lake.path("runs")):
        return create_empty_df(spark, StructType.fromDDL(LOG_SCHEMA))
    return spark.read.json(lake.path("runs"), LOG_SCHEMA, recursiveFileLookup=True)


def _read_last_attempt(spark: SparkSession, log_dir: str) -> tuple[int, set[str]]:
    """Return the run date's latest attempt number and the steps finished as of that attempt."""
    last_attempt = max(files.list_folder(spark, log_dir), key=int, default="0")
    paths = (
        f"{log_dir}/{last_attempt}/{name}"
        for name in files.list_folder(spark, f"{log_dir}/{last_attempt}")
    )
    entries = (json.loads(files.read_bytes(spark, path)) for path in paths)
    return int(last_attempt), {entry["step"] for entry in entries if entry["finished"]}


def _run_step(
    step: str, action: Callable[[], BatchReport | int], report: RefreshReport
) -> dict[str, Any]:
    """Run a step unless it is already finished or blocked, and record the outcome.

    A load stopped by a rate limit counts as successful but unfinished.
    """
    if step in report.kept:
        return {"status": "kept", "finished": True}
    if any(
        name not in report.results and name not in report.kept
        for name in STEP_DEPENDENCIES[step]
    ):
        report.blocked.append(step)
        return {"status": "blocked", "finished": False}
    started_at = datetime.now(UTC)
    try:
        report.results[step] = result = action()
        is_batch_report = isinstance(result, BatchReport)
        row_count, rate_limited = (
            (result.rows_written, result.rate_limited)
            if is_batch_report
            else (result, False)
        )
        outcome = {"status": "ok", "row_count": row_count, "finished": not rate_limited}
    except Exception as exc:
        log.exception("Step %s failed", step)
        report.failures[step] = exc
        outcome = {"status": "failed", "finished": False, "error": str(exc)}
    return outcome | {"started_at": started_at, "ended_at": datetime.now(UTC)}


def _register_and_count(spark: SparkSession, lake: Lake, ingest_date: str) -> int:
    """Register the partitions for ``ingest_date`` and return the total row count of the Bronze catalog tables."""
    register_bronze(spark, lake, [ingest_date])
    bars, listing = (
        spark.table(lake.bronze_table(dataset)).select() for dataset in (OHLCV, SYMBOLS)
    )
    with batched_listing(spark):
        return count_rows(bars.union(listing))
