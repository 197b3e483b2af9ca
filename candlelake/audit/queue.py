"""Preflight checks for queued runs, before they consume any API quota."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    greatest,
    lit,
    next_day,
    struct,
    weekday,
    when,
)

from candlelake.datasets import OHLCV
from candlelake.operators.joins import join_on_keys
from candlelake.plans.requests import ingest_dates_of, plan_requests


def find_queue_hazards(runs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find requests that will not load as intended, given that a symbol has only one partition per ingest date.

    ``hazard`` is the first of these that applies, assuming that no call fails:

    - ``reversed_range``: the range ends before it starts.
    - ``skipped_backfill``: the symbol is skipped as already loaded, but the range includes weekdays outside the
      existing partition's date range, ``held_from`` to ``held_to``.
    - ``overwritten``: a later run on the same day, ``last_run_id``, overwrites the same partition.
    - ``drops_bars``: the request overwrites a partition that contains bars outside the requested range.
    """
    partition_cols = OHLCV.bronze_partition_by
    loaded_ranges = (
        bronze.where(col("ingest_date").isin(ingest_dates_of(runs)))
        .groupBy(*partition_cols)
        .agg(
            F.min("time").cast("date").alias("held_from"),
            F.max("time").cast("date").alias("held_to"),
        )
        .withColumn("is_loaded", lit(True))
    )
    requests = join_on_keys(plan_requests(runs), loaded_ranges, partition_cols, "left")
    is_skipped = col("is_loaded").isNotNull() & ~col("force_reload")
    last_run_id = F.max(struct("started_at", "run_id"))["run_id"].alias("last_run_id")
    last_writers = requests.where(~is_skipped).groupBy(*partition_cols).agg(last_run_id)

    start, end, loaded_from, loaded_to = map(
        col, ("start_date", "end_date", "held_from", "held_to")
    )
    first_weekday = when(weekday(start) < 5, start).otherwise(next_day(start, "Mon"))
    last_weekday = date_sub(end, greatest(weekday(end) - 4, lit(0)))
    is_covered = (first_weekday > last_weekday) | (
        (loaded_from <= first_weekday) & (last_weekday <= loaded_to)
    )
    hazard = (
        when(end < start, "reversed_range")
        .when(is_skipped & ~is_covered.eqNullSafe(True), "skipped_backfill")
        .when(is_skipped, None)
        .when(col("run_id") != col("last_run_id"), "overwritten")
        .when((loaded_from < start) | (loaded_to > end), "drops_bars")
    )
    return (
        join_on_keys(requests, last_writers, partition_cols, "left")
        .select(
            "run_id",
            "symbol",
            hazard.alias("hazard"),
            start,
            end,
            loaded_from,
            loaded_to,
            "last_run_id",
        )
        .dropna(subset="hazard")
    )
