"""Build a queue of repair loads from audit findings."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    date_sub,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    when,
)

from candlelake.audit import batches, coverage, reloads
from candlelake.datasets import BAR_VALUES, OHLCV, RUN_SCHEMA
from candlelake.functions.text import symbol_list
from candlelake.functions.times import parse_date
from candlelake.operators.joins import join_on_keys
from candlelake.operators.ranking import max_row_per_key, with_global_row_number
from candlelake.plans.requests import Load
from candlelake.plans.schedule import TRAILING_DAYS
from candlelake.plans.silver import get_latest_values
from candlelake.session import materialize


def gather_audit_findings(
    bronze: DataFrame, manifest_files: DataFrame, feed: DataFrame, since: date
) -> dict[str, DataFrame]:
    """Find adjusted histories from ``since`` on, failing symbols, gaps and truncated loads for ``build_repair_queue``."""
    failure_window_start = date_sub(
        parse_date(col("failing_since").substr(1, 10)), TRAILING_DAYS
    )
    adjusted = reloads.find_adjusted_histories(
        reloads.compare_with_feed(bronze, feed, since)
    )
    return {
        "adjusted": adjusted.select("symbol", "first_date"),
        "failing": batches.find_failure_streaks(manifest_files).select(
            "symbol", failure_window_start
        ),
        "gap": coverage.find_session_gaps(bronze).select("symbol", "gap_start"),
        "truncated": batches.find_truncated_loads(manifest_files, feed).select(
            "symbol", parse_date(col("range_start"))
        ),
    }


def build_repair_queue(
    findings: Mapping[str, DataFrame],
    intervals: DataFrame,
    bronze: DataFrame,
    feed: DataFrame,
    load: Load,
    source: str,
) -> DataFrame:
    """Build an ``ingest_queue`` input with one forced reload per symbol that ``feed`` can repair, plus its ``reasons``.

    ``findings`` maps each reason to rows of (symbol, first affected date); ``intervals`` provides the ``bar_interval``
    of known symbols. A run starts at the first feed bar on or after that date that is missing or different in Silver.
    If there is no such bar, no run is queued, so completed repairs are not queued again. A finding with a null date
    cannot be ruled out this way and always produces a run. A forced reload overwrites the data already loaded for its
    ingest date, so each run also covers the date range of that day's regular ``load``. Symbols that do not round-trip
    through the symbol list parser, such as lowercase ones, are skipped.
    """
    base_run = load.as_run(source)
    bar_date = col("time").cast("date")
    all_findings = reduce(
        DataFrame.union,
        (
            df.toDF("symbol", "since").withColumn("reason", lit(reason))
            for reason, df in findings.items()
        ),
    )
    symbols = materialize(
        all_findings.where(symbol_list(col("symbol"), lit(0)) == array("symbol"))
        .groupBy("symbol")
        .agg(
            when(bool_and(isnotnull("since")), F.min("since")).alias("since"),
            array_join(sort_array(collect_set("reason")), ",").alias("reasons"),
        )
        .join(intervals, "symbol", "left")
        .fillna({"bar_interval": load.interval})
    )
    candidate_bars = join_on_keys(feed, symbols, ["symbol", "bar_interval"])
    candidate_bars = candidate_bars.where(
        bar_date.between(coalesce("since", bar_date), base_run["end_date"])
    )
    feed_bars = max_row_per_key(candidate_bars, OHLCV.key, BAR_VALUES)
    silver_bars = get_latest_values(bronze.join(symbols, "symbol", "left_semi"), OHLCV)
    unmatched_bars = join_on_keys(
        feed_bars, silver_bars, feed_bars.columns, "left_anti"
    )
    first_unmatched_dates = unmatched_bars.groupBy("symbol").agg(
        F.min(bar_date).alias("first")
    )
    repair_symbols = symbols.join(first_unmatched_dates, "symbol", "left").where(
        isnotnull("first") | isnull("since")
    )
    repair_overrides = {
        "run_id": col("number"),
        "symbols": col("symbol"),
        "start_date": least("first", base_run["start_date"]),
        "bar_interval": col("bar_interval"),
        "force_reload": lit(True),
    }
    numbered = with_global_row_number(materialize(repair_symbols), ["symbol"], "number")
    return numbered.withColumns(base_run | repair_overrides).select(
        *RUN_SCHEMA.names, "reasons"
    )
