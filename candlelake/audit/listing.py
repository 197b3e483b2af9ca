"""Company listing history, derived from the daily Bronze snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    first,
    inline,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from candlelake.datasets import OHLCV, SYMBOLS
from candlelake.functions.text import plain_name
from candlelake.functions.times import format_date
from candlelake.functions.values import differs
from candlelake.operators.calendar import build_calendar
from candlelake.operators.components import connected_components
from candlelake.operators.joins import join_on_keys
from candlelake.operators.ranking import max_row_per_key
from candlelake.plans.silver import get_latest_values
from candlelake.session import materialize


def get_daily_names(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one name per symbol and snapshot date, so a per-symbol window has one row per day."""
    names = max_row_per_key(
        snapshots.dropna(subset="symbol"), ["symbol", "ingest_date"], SYMBOLS.precedence
    )
    return names.select("symbol", "ingest_date", "organ_name")


def build_name_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's name. Absence from a snapshot does not close a version."""
    symbol_window = Window.partitionBy("symbol").orderBy("ingest_date")
    is_first = lag("ingest_date").over(symbol_window).isNull()
    is_renamed = differs(col("organ_name"), lag("organ_name").over(symbol_window))
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("symbol").orderBy("version_no")
    )
    return (
        get_daily_names(snapshots)
        .withColumn("starts_version", is_first | is_renamed)
        .withColumn(
            "version_no", count_if("starts_version").over(symbol_window).cast("int")
        )
        .groupBy("symbol", "version_no", "organ_name")
        .agg(
            F.min("ingest_date").alias("valid_from"),
            F.max("ingest_date").alias("last_seen"),
        )
        .select(
            "symbol",
            "version_no",
            "organ_name",
            "valid_from",
            next_valid_from.alias("valid_to"),
            "last_seen",
        )
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the listings, delistings and renames between consecutive snapshots."""
    names = get_daily_names(snapshots)
    symbol_window = Window.partitionBy("symbol").orderBy("ingest_date")
    flagged_names = names.join(
        build_calendar(names, "ingest_date"), "ingest_date"
    ).withColumns(
        {
            "is_new": differs(
                lag("ingest_date").over(symbol_window), col("day_before")
            ),
            "is_leaving": differs(
                lead("ingest_date").over(symbol_window), col("day_after")
            ),
            "name_before": lag("organ_name").over(symbol_window),
        }
    )
    day = col("ingest_date")
    name = col("organ_name")
    prev_name = col("name_before")
    null_name = lit(None)
    is_renamed = col("day_before").isNotNull() & differs(name, prev_name)
    listing_or_rename = when(
        col("is_new"), _build_change_struct(day, "listed", null_name, name)
    ).when(is_renamed, _build_change_struct(day, "renamed", prev_name, name))
    delisting = when(
        col("is_leaving"),
        _build_change_struct(col("day_after"), "delisted", name, null_name),
    )
    return flagged_names.select(
        inline(array_compact(array(listing_or_rename, delisting)))
    )


def _build_change_struct(
    ingest_date: Column, change_type: str, old_name: Column, new_name: Column
) -> Column:
    return struct(
        ingest_date.alias("ingest_date"),
        "symbol",
        lit(change_type).alias("change_type"),
        old_name.cast("string").alias("old_name"),
        new_name.cast("string").alias("new_name"),
    )


def get_names_as_of(symbol_days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each distinct ``(symbol, day)`` to the latest snapshot, adding ``organ_name`` and ``name_date``.

    Days before a symbol's first snapshot fall back to its earliest name. The join uses a union and a per-symbol
    window, so its cost scales with the sum of days and snapshots rather than their product.
    """
    name = struct(col("ingest_date").alias("name_date"), "organ_name")
    names = get_daily_names(snapshots).select(
        "symbol", col("ingest_date").alias("day"), name.alias("name")
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day", col("name").isNull())
    running_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of_name = coalesce(
        last("name", ignorenulls=True).over(running_window),
        first("name", ignorenulls=True).over(full_window),
    )
    return (
        symbol_days.select("symbol", "day")
        .distinct()
        .unionByName(names, allowMissingColumns=True)
        .withColumn("known", as_of_name)
        .where(col("name").isNull())
        .select("symbol", "day", "known.*")
    )


def join_closes_with_names(bronze: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the close of each Silver bar with a non-null time, along with the company name as of that date.

    The join key includes both symbol and day, which avoids skew by spreading a hot symbol's bars across partitions.
    """
    bars = bronze.where(col("time").isNotNull())
    day = format_date(col("time")).alias("day")
    closes = get_latest_values(bars, OHLCV).select("symbol", day, "time", "close")
    return closes.join(
        get_names_as_of(bars.select("symbol", day), snapshots), ["symbol", "day"]
    ).drop("day")


def group_symbols_by_issuer(snapshots: DataFrame) -> DataFrame:
    """Group symbols into connected components by shared name, using each group's minimum symbol as its issuer.

    Symbols that share a name are linked only to that name's minimum symbol, so the edge count stays linear
    even when many symbols share a name.
    """
    raw_names = (
        snapshots.dropna(subset="symbol").select("symbol", "organ_name").distinct()
    )
    normalized_names = materialize(
        raw_names.select("symbol", plain_name(col("organ_name")).alias("name"))
    )
    valid_names = normalized_names.dropna(subset="name")
    hubs = valid_names.groupBy("name").agg(F.min("symbol").alias("hub"))
    components = connected_components(
        join_on_keys(valid_names, hubs, ["name"]).select("symbol", "hub")
    ).toDF("symbol", "issuer")
    non_root_counts = components.groupBy("issuer").count()
    return (
        normalized_names.select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .withColumn("issuer", coalesce("issuer", "symbol"))
        .transform(join_on_keys, non_root_counts, ["issuer"], "left")
        .select("symbol", "issuer", (coalesce("count", lit(0)) + 1).alias("group_size"))
    )
