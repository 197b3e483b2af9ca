"""Bronze completeness checks for missing scheduled loads, trading days and symbols."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    when,
)

from candlelake.functions.times import parse_date
from candlelake.operators.calendar import build_calendar
from candlelake.plans.schedule import TRAILING_DAYS, run_dates


def find_missed_loads(
    bronze: DataFrame, members: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find the weekdays from ``start_date`` to ``end_date`` on which a basket symbol was not loaded.

    ``made_up_on`` is the date of the next load whose trailing window covered the missed day. Null means a backfill
    is required.
    """
    scan_end_date = end_date + timedelta(days=TRAILING_DAYS)
    load_dates = (
        bronze.where(
            col("ingest_date").between(
                start_date.isoformat(), scan_end_date.isoformat()
            )
        )
        .select("symbol", "ingest_date")
        .distinct()
        .groupBy("symbol")
        .agg(collect_list(parse_date(col("ingest_date"))).alias("loaded"))
    )
    run_date = col("run_date")
    catchup_date = col("made_up_on")
    covering_load_dates = F.filter(
        "loaded",
        lambda load_date: load_date.between(
            run_date, date_add(run_date, TRAILING_DAYS)
        ),
    )
    return (
        members.select("symbol")
        .distinct()
        .join(load_dates, "symbol", "left")
        .withColumn("run_date", explode(run_dates(lit(start_date), lit(end_date))))
        .select(run_date, "symbol", array_min(covering_load_dates).alias("made_up_on"))
        .where(~catchup_date.eqNullSafe(run_date))
    )


def find_session_gaps(bronze: DataFrame) -> DataFrame:
    """Find ranges of missing trading days within each symbol's history.

    A trading day is a date on which any symbol has a bar.
    """
    symbol_dates = (
        bronze.where(col("time").isNotNull())
        .select("symbol", col("time").cast("date").alias("day"))
        .distinct()
    )
    history_window = Window.partitionBy("symbol").orderBy("day")
    return (
        symbol_dates.join(build_calendar(symbol_dates, "day"), "day")
        .select(
            "symbol",
            lag("day_after").over(history_window).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_number") - lag("day_number").over(history_window) - 1)
            .cast("long")
            .alias("session_count"),
        )
        .where(col("session_count") > 0)
    )


def compute_symbol_coverage(bronze: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Report each known symbol's listing status and its data freshness relative to the market's latest bar date."""
    loaded_symbols = bronze.groupBy("symbol").agg(
        count_distinct("time").alias("bar_count"),
        F.max("time").cast("date").alias("last_date"),
    )
    listed_symbols = (
        snapshots.dropna(subset="symbol")
        .groupBy("symbol")
        .agg(F.max("ingest_date").alias("last_listed"))
    )
    latest_snapshot_date = snapshots.agg(F.max("ingest_date")).scalar()
    latest_trade_date = bronze.agg(F.max("time").cast("date")).scalar()
    last_listed = col("last_listed")
    days_behind = col("days_behind")
    listing_state = (
        when(last_listed.isNull(), "unknown")
        .when(last_listed == latest_snapshot_date, "listed")
        .otherwise("delisted")
    )
    is_stale = days_behind > TRAILING_DAYS
    freshness = (
        when(days_behind.isNull(), "never_loaded")
        .when(is_stale, "stale")
        .otherwise("fresh")
    )
    return (
        loaded_symbols.join(listed_symbols, "symbol", "full")
        .select(
            "symbol",
            listing_state.alias("listing_state"),
            coalesce("bar_count", lit(0)).alias("bar_count"),
            "last_date",
            datediff(latest_trade_date, "last_date").alias("days_behind"),
        )
        .withColumn("freshness", freshness)
    )
