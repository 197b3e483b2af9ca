"""Rank likely provider errors in bars by their deviation from per-symbol baselines."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    exp,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    max_by,
    min_by,
    percentile_approx,
    rint,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from candlelake.analytics.daily import symbol_history_window
from candlelake.datasets import BAR_VALUES, PRICES
from candlelake.functions.values import is_price
from candlelake.operators.ranking import with_global_row_number
from candlelake.session import materialize

# A bar's expected close is the median close over this many days before and after its trade date.
NEIGHBOUR_DAYS = 3

# Log price change thresholds: JUMP exceeds exchanges' daily limits, and IMPOSSIBLE_JUMP exceeds any stock split.
JUMP = math.log(1.3)
IMPOSSIBLE_JUMP = math.log(50)

# Minimum spread per feature, in log units, to avoid constantly flagging low-volatility symbols.
SPREAD_FLOORS = {"level": 0.01, "gap": 0.005, "span": 0.02, "size": 0.5}

# Per-symbol baselines are approximate quantiles with a relative rank error of 1 / accuracy.
BASELINE_QUANTILE_ACCURACY = 1000


def rank_anomalies(bars: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return Silver bars scoring at least ``threshold``, with a ``reason`` and a rank (``place`` 1 scores highest).

    Four features are measured on a log scale: the deviation from the expected close, the day's opening gap, the
    bar's price range, and its volume. The score is the largest deviation from the symbol's baseline, scaled by its
    typical spread. A gap counts only between days from different loads, where it indicates that only one of them was
    adjusted. Runs of days at an incorrect price level, of any length, are rescaled first, so the whole run is flagged
    and its valid neighbours are not. Missing and invalid values are left to validation.
    """
    dated_bars = materialize(
        bars.select(
            "symbol", "time", *BAR_VALUES, xxhash64("ingested_at").alias("load")
        )
    )
    dated_bars = dated_bars.withColumn("trade_date", col("time").cast("date"))
    log10_deviation = _close_deviation() / math.log(10)
    at_load_boundary = col("at_seam")
    is_unit_error = (log10_deviation > 0.5) & (
        F.abs(log10_deviation - rint(log10_deviation)) < 0.1
    )
    is_rescaled = at_load_boundary | (col("shift") != 0)
    price_reason = (
        when(is_unit_error, "unit_slip")
        .when(is_rescaled, "half_adjusted")
        .otherwise("price_jump")
    )
    boundary_gap = when(at_load_boundary & (col("time") == col("opens_at")), col("gap"))
    findings = [
        _build_finding_struct(
            greatest(
                _scaled_deviation("level", _close_deviation()),
                _scaled_deviation("gap", boundary_gap),
            ),
            price_reason,
        ),
        _build_finding_struct(
            _scaled_deviation("span", _log_price_range()), lit("wide_range")
        ),
        _build_finding_struct(
            F.abs(_scaled_deviation("size", _log_price("volume"))), lit("odd_volume")
        ),
    ]
    anomalies = materialize(
        dated_bars.join(
            _with_feature_baselines(_summarize_days(dated_bars)),
            ["symbol", "trade_date"],
            "left",
        )
        .select(
            "symbol",
            "time",
            *BAR_VALUES,
            "expected_close",
            inline(array(greatest(*findings))),
        )
        .where(col("score") >= threshold)
    )
    ranked = with_global_row_number(
        anomalies.withColumn("innocence", -col("score")),
        ["innocence", "symbol", "time"],
        "place",
    )
    return ranked.select("place", *anomalies.columns)


def _summarize_days(bars: DataFrame) -> DataFrame:
    """Aggregate bars by symbol and day, adding ``expected_close``, the opening ``gap``, and ``at_seam``.

    ``at_seam`` marks a load boundary: the previous day came from a different load.
    """
    days = (
        bars.where(col("time").isNotNull() & is_price(col("close")))
        .withColumns({"span": _log_price_range(), "size": _log_price("volume")})
        .groupBy("symbol", "trade_date")
        .agg(
            F.min("time").alias("opens_at"),
            min_by("open", "time").alias("open"),
            max_by("close", "time").alias("close"),
            max_by("load", "time").alias("load"),
            *(avg(feature).alias(f"mean_{feature}") for feature in ("span", "size")),
            *(F.max(feature).alias(f"peak_{feature}") for feature in ("span", "size")),
        )
    )
    days = _correct_scale_errors(
        days.withColumn(
            "at_seam", lag("load").over(symbol_history_window()) != col("load")
        )
    )
    offsets = [
        offset for offset in range(-NEIGHBOUR_DAYS, NEIGHBOUR_DAYS + 1) if offset
    ]
    closes = {
        offset: lag("close", offset).over(symbol_history_window()) for offset in offsets
    }
    return days.withColumns(
        {
            # Use the smaller gap to the last two closes, so the day after a bad close is not flagged.
            "gap": least(
                *(F.abs(_log_price("open") - log(closes[offset])) for offset in (1, 2))
            ),
            "around": sort_array(array_compact(array(*closes.values()))),
        }
    ).withColumn("expected_close", get("around", floor(size("around") / 2).cast("int")))


def _correct_scale_errors(days: DataFrame) -> DataFrame:
    """Correct level shifts by a power of ten, then shifts by any factor at load boundaries."""
    log_return = _log_price("close") - lag(_log_price("close")).over(
        symbol_history_window()
    )
    power_of_ten_jump = rint(log_return / math.log(10)) * math.log(10)
    days = _remove_level_shifts(
        days, when(F.abs(log_return - power_of_ten_jump) < JUMP, power_of_ten_jump)
    )
    return _remove_level_shifts(
        days, when(col("at_seam") & (F.abs(log_return) > JUMP), log_return)
    )


def _remove_level_shifts(days: DataFrame, jump: Column) -> DataFrame:
    """Accumulate jumps into a level, and undo shifts from the median that are extreme or lie between baseline days."""
    level, shift = col("level"), col("shift")
    days = days.withColumn("jump", zeroifnull(jump)).withColumn(
        "level", F.sum("jump").over(symbol_history_window())
    )
    symbol_window = Window.partitionBy("symbol")
    days = days.withColumn(
        "shift",
        level
        - percentile_approx(level, 0.5, BASELINE_QUANTILE_ACCURACY).over(symbol_window),
    )
    baseline_date = when(F.abs(shift) <= JUMP, col("trade_date"))
    in_baseline_range = col("trade_date").between(
        F.min(baseline_date).over(symbol_window),
        F.max(baseline_date).over(symbol_window),
    )
    needs_correction = (F.abs(shift) > IMPOSSIBLE_JUMP) | (
        in_baseline_range & (F.abs(shift) > JUMP)
    )
    days = days.withColumn("shift", when(needs_correction, shift).otherwise(0))
    prices = {name: col(name) * exp(-shift) for name in ("open", "close")}
    # The jump back to baseline after a shifted run is expected, so don't flag the following day.
    return days.withColumns(
        {
            **prices,
            "at_seam": col("at_seam") & (lag(shift).over(symbol_history_window()) == 0),
        }
    )


def _with_feature_baselines(days: DataFrame) -> DataFrame:
    """Add per-symbol feature baselines: ``usual`` (median daily mean) and ``high`` (90th percentile daily peak)."""
    means_and_peaks = {
        "level": (_close_deviation(), _close_deviation()),
        "gap": ("gap", "gap"),
        "span": ("mean_span", "peak_span"),
        "size": ("mean_size", "peak_size"),
    }
    symbol_window = Window.partitionBy("symbol")
    baselines = {}
    for feature, (mean, peak) in means_and_peaks.items():
        baselines[f"usual_{feature}"] = percentile_approx(
            mean, 0.5, BASELINE_QUANTILE_ACCURACY
        ).over(symbol_window)
        baselines[f"high_{feature}"] = percentile_approx(
            peak, 0.9, BASELINE_QUANTILE_ACCURACY
        ).over(symbol_window)
    context_columns = ("opens_at", "expected_close", "gap", "at_seam", "shift")
    return days.withColumns(baselines).select(
        "symbol", "trade_date", *context_columns, *baselines
    )


def _log_price(name: str) -> Column:
    return when(is_price(col(name)), log(name))


def _close_deviation() -> Column:
    return F.abs(_log_price("close") - _log_price("expected_close"))


def _log_price_range() -> Column:
    prices = [when(is_price(col(name)), col(name)) for name in PRICES]
    return log(greatest(*prices) / least(*prices))


def _scaled_deviation(feature: str, value: Column) -> Column:
    median = col(f"usual_{feature}")
    p90 = col(f"high_{feature}")
    return (value - median) / greatest(p90 - median, lit(SPREAD_FLOORS[feature]))


def _build_finding_struct(score: Column, reason: Column) -> Column:
    return struct(score.alias("score"), reason.alias("reason"))
