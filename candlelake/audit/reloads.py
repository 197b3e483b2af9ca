"""Compare bars across loads, across sources, and against the provider's current feed."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    lag,
    median,
    row_number,
    struct,
    try_divide,
    when,
)

from candlelake.datasets import BAR_VALUES, OHLCV
from candlelake.functions.times import midnight, parse_date
from candlelake.functions.values import differs, fields_differ, is_finite, is_price
from candlelake.operators.ranking import max_row_per_key
from candlelake.session import bounded_sorts, materialize

# Providers round adjusted prices to this increment.
PRICE_STEP = 0.01


def get_bars_as_of(bronze: DataFrame, as_of: str) -> DataFrame:
    """Reconstruct Silver from the loads before ``as_of`` (a UTC string), flagging bars restated since then."""
    version = struct(*OHLCV.precedence)
    as_of_version = col("then")
    latest_version = col("now")
    return (
        bronze.groupBy(*OHLCV.key)
        .agg(
            F.max(when(col("_ingested_at") < as_of, version)).alias("then"),
            F.max(version).alias("now"),
        )
        .where(as_of_version.isNotNull())
        .select(
            *OHLCV.key,
            *(as_of_version[name].alias(name) for name in BAR_VALUES),
            as_of_version["_ingested_at"].alias("ingested_at"),
            fields_differ(as_of_version, latest_version, BAR_VALUES).alias(
                "restated_since"
            ),
        )
    )


def _get_bar_versions(bronze: DataFrame) -> DataFrame:
    """Return one row per bar and load time, with that load's values (``seen``) and the previous load's (``before``).

    Each load is deduplicated first, so a bar's window has one row per load.
    """
    bars = bronze.where(col("time").isNotNull())
    deduplicated = max_row_per_key(
        bars, [*OHLCV.key, "_ingested_at"], ["_batch_id", *BAR_VALUES]
    )
    versions = deduplicated.select(
        *OHLCV.key, "_ingested_at", struct(*BAR_VALUES).alias("seen")
    )
    return versions.withColumn(
        "before",
        lag("seen").over(Window.partitionBy(*OHLCV.key).orderBy("_ingested_at")),
    )


def find_revisions(bronze: DataFrame) -> DataFrame:
    """Return one row per bar revision, with the changed columns and the old and new close and volume."""
    current, previous = col("seen"), col("before")
    changed_columns = [
        when(differs(current[name], previous[name]), name) for name in BAR_VALUES
    ]
    return (
        _get_bar_versions(bronze)
        .where(previous.isNotNull() & fields_differ(current, previous, BAR_VALUES))
        .select(
            *OHLCV.key,
            row_number()
            .over(Window.partitionBy(*OHLCV.key).orderBy("_ingested_at"))
            .alias("revision"),
            col("_ingested_at").alias("ingested_at"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
            previous["close"].alias("old_close"),
            current["close"].alias("close"),
            previous["volume"].alias("old_volume"),
            current["volume"].alias("volume"),
        )
    )


def summarize_reloads_by_age(bronze: DataFrame) -> DataFrame:
    """Count new, restated and unchanged bars by their age in days at load time."""
    is_new = col("before").isNull()
    is_changed = fields_differ(col("seen"), col("before"), BAR_VALUES)
    age_days = datediff(
        parse_date(col("_ingested_at").substr(1, 10)), col("time").cast("date")
    )
    return (
        _get_bar_versions(bronze)
        .groupBy(age_days.alias("age_days"))
        .agg(
            count_if(is_new).alias("new_bars"),
            count_if(~is_new & is_changed).alias("restated_bars"),
            count_if(~is_new & ~is_changed).alias("unchanged_bars"),
        )
    )


def compare_sources(bronze: DataFrame) -> DataFrame:
    """Summarize mismatches in shared bars for each symbol and pair of providers.

    Bars are first deduplicated to each provider's latest version, so a bar's window has one row per provider.
    """
    key_cols = [*OHLCV.key, "_source"]
    with bounded_sorts(
        bronze.select(*key_cols, *OHLCV.precedence), key_cols
    ) as source_bars:
        latest_bars = max_row_per_key(
            source_bars.dropna(subset=OHLCV.key), key_cols, OHLCV.precedence
        )
        return materialize(_diff_source_pairs(latest_bars))


def _diff_source_pairs(latest_bars: DataFrame) -> DataFrame:
    """Compare providers' versions of each bar pairwise. A window needs one sort, whereas a self-join needs two."""
    source_values = struct("_source", "close", "volume")
    preceding_window = (
        Window.partitionBy(*OHLCV.key)
        .orderBy("_source")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = latest_bars.select(
        "symbol",
        collect_list(source_values).over(preceding_window).alias("others"),
        source_values.alias("b"),
    )
    a, b = col("a"), col("b")
    close_diff = when(
        is_finite(a["close"]) & is_finite(b["close"]), F.abs(a["close"] - b["close"])
    )
    return (
        versions.select("symbol", explode("others").alias("a"), b)
        .where(a["_source"] < b["_source"])
        .groupBy(
            "symbol", a["_source"].alias("source_a"), b["_source"].alias("source_b")
        )
        .agg(
            count("*").alias("shared_bars"),
            count_if(differs(a["close"], b["close"])).alias("close_differs"),
            count_if(differs(a["volume"], b["volume"])).alias("volume_differs"),
            F.max(close_diff).alias("max_close_gap"),
        )
    )


def find_feed_drift(bronze: DataFrame, feed: DataFrame, since: date) -> DataFrame:
    """Find daily bars on or after ``since`` that exist only in Silver, exist only in the feed, or differ."""
    return compare_with_feed(bronze, feed, since).where(col("drift").isNotNull())


def compare_with_feed(bronze: DataFrame, feed: DataFrame, since: date) -> DataFrame:
    """Compare daily bars in Silver and the feed on or after ``since``, classifying any mismatch in ``drift``.

    Both sides are deduplicated and matched in the same aggregation, so only one shuffle is needed.
    """
    time = col("time")
    silver_bar = col("ours")
    feed_bar = col("theirs")
    is_daily_in_range = (time == midnight(time)) & (time >= midnight(since))
    bronze_rows = bronze.select(*OHLCV.key, struct(*OHLCV.precedence).alias("ours"))
    feed_rows = feed.where(col("bar_interval") == "1D").select(
        *OHLCV.key, struct(*BAR_VALUES).alias("theirs")
    )
    drift = (
        when(silver_bar.isNull(), "not_loaded")
        .when(feed_bar.isNull(), "withdrawn")
        .when(fields_differ(silver_bar, feed_bar, BAR_VALUES), "changed")
    )
    return (
        bronze_rows.unionByName(feed_rows, allowMissingColumns=True)
        .where(is_daily_in_range)
        .groupBy(*OHLCV.key)
        .agg(F.max(silver_bar).alias("ours"), F.max(feed_bar).alias("theirs"))
        .select(
            *OHLCV.key,
            drift.alias("drift"),
            silver_bar["close"].alias("silver_close"),
            feed_bar["close"].alias("feed_close"),
            silver_bar["volume"].alias("silver_volume"),
            feed_bar["volume"].alias("feed_volume"),
        )
    )


def find_adjusted_histories(
    comparison: DataFrame, min_change: float = 0.005, min_stable_days: int = 5
) -> DataFrame:
    """Find date ranges in ``compare_with_feed`` output whose closes the provider has adjusted, e.g. after a split.

    Within a range, the ratio of the feed close to the Silver close is stable and differs from 1 by more than
    ``min_change``; ``factor`` is the median ratio. Two splits therefore produce two ranges. Ordinary corrections vary
    from day to day, so a ratio must persist for ``min_stable_days``, or for two days at the start of the history.
    Shorter runs are ignored and do not break up a range.
    """
    valid_closes = comparison.where(
        is_price(col("feed_close")) & is_price(col("silver_close"))
    )
    runs = _number_constant_ratio_runs(
        valid_closes.withColumn("ratio", col("feed_close") / col("silver_close")),
        min_change,
    )
    run_length = count("*").over(Window.partitionBy("symbol", "run"))
    is_stable = run_length >= when(col("run") == 0, 2).otherwise(min_stable_days)
    return (
        _number_constant_ratio_runs(
            runs.withColumn("lasts", is_stable).where("lasts"), min_change
        )
        .groupBy("symbol", "run")
        .agg(
            count("*").alias("bar_count"),
            F.min("time").cast("date").alias("first_date"),
            F.max("time").cast("date").alias("last_date"),
            median("ratio").alias("factor"),
        )
        .where(F.abs(col("factor") - 1) > min_change)
        .drop("run")
    )


def _number_constant_ratio_runs(
    daily_ratios: DataFrame, min_change: float
) -> DataFrame:
    """Number each symbol's runs from 0. A run ends when ``ratio`` moves by over ``min_change`` plus rounding error."""
    symbol_window = Window.partitionBy("symbol").orderBy("time")
    rounding_error = PRICE_STEP / col("feed_close")
    is_new_run = (
        F.abs(try_divide("ratio", lag("ratio").over(symbol_window)) - 1)
        > min_change + rounding_error
    )
    return daily_ratios.withColumn("jumps", is_new_run).withColumn(
        "run", count_if("jumps").over(symbol_window)
    )
