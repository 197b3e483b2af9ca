"""Tests for ML model accuracy on held-out days and injected anomalies."""

import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from candlelake.analytics.equivalent_sql import DAILY_RETURNS_SQL
from candlelake.analytics.queries import read_daily_closes
from candlelake.learning import queries
from candlelake.learning.clusters import FEATURE_COLUMNS, assign_clusters
from candlelake.learning.forecasts import forecast_large_moves, forecast_volumes
from tests.compare import assert_tables_equal, to_sorted_rows, run_duckdb
from tests.rows import (
    parse_datetime,
    make_bar,
    make_df,
    make_price_fields,
    weekdays,
    write_export,
)

SAMPLES_SQL = f"""
SELECT symbol, trade_date, ln(1 + greatest(volume, 0)) AS actual, lag(actual) OVER history AS baseline,
       close / prev_close NOT BETWEEN 0.97 AND 1.03 AS large_move
FROM ({DAILY_RETURNS_SQL})
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER history > 20 AND trade_date >= '2025-04-01'"""

SYMBOL_FEATURES_SQL = f"""
SELECT symbol, avg(ln(1 + greatest(volume, 0))) AS liquidity, median(abs(daily_return)) AS typical_move
FROM ({DAILY_RETURNS_SQL}) GROUP BY symbol HAVING count(*) >= 20"""


def generate_market_rows():
    """Generate bars for each combination of low and high volatility and liquidity, plus a few edge-case rows."""
    rng = random.Random(0)
    rows = [
        make_bar("S00", None),
        make_bar("S00", "2025-05-03", close=math.nan),
        make_bar("NEW", "2025-06-02"),
    ]
    for i in range(16):
        close = 50.0
        volatility = (0.005, 0.03)[i % 2]
        mean_log_volume = (6, 12)[i // 8]
        for day in weekdays("2024-10-01", "2025-06-30"):
            prev_close = close
            close = close * math.exp(rng.gauss(0, volatility))
            prices = make_price_fields(
                close,
                open=prev_close,
                high=max(prev_close, close),
                low=min(prev_close, close),
            )
            rows.append(
                make_bar(f"S{i:02d}", str(day))
                | prices
                | {"volume": int(rng.lognormvariate(mean_log_volume, 0.5))}
            )
    rows[50]["volume"], rows[60]["volume"] = None, -5
    return rows + rows[:9]


@pytest.fixture(scope="module")
def market_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("market"), bronze_ohlcv=generate_market_rows()
    )


@pytest.fixture(params=["market_export", "sample_export"])
def market(request):
    return request.getfixturevalue(request.param)


def test_volume_forecast_beats_previous_day_baseline(spark, market):
    forecast = queries.forecast_volume(spark, market).toArrow()
    assert_tables_equal(
        forecast.drop_columns("predicted"),
        run_duckdb(SAMPLES_SQL, market).drop_columns("large_move"),
    )
    forecast = forecast.to_pandas()
    assert forecast.predicted.map(math.isfinite).all()
    assert ((forecast.predicted - forecast.actual) ** 2).mean() < (
        (forecast.baseline - forecast.actual) ** 2
    ).mean()


def test_large_move_probabilities_beat_constant_baseline(spark, market):
    forecast = queries.predict_large_moves(spark, market).toArrow()
    expected = run_duckdb(SAMPLES_SQL, market).drop_columns(["actual", "baseline"])
    assert_tables_equal(forecast.drop_columns("probability"), expected)
    forecast = forecast.to_pandas()
    report = forecast_large_moves(
        read_daily_closes(spark, market), queries.LAST_QUARTER
    )
    assert forecast.probability.between(0, 1).all()
    assert report.model_error == pytest.approx(
        ((forecast.probability - forecast.large_move) ** 2).mean()
    )
    assert report.model_error < report.baseline_error


@pytest.mark.parametrize(
    ("model", "output"),
    [(forecast_volumes, "predicted"), (forecast_large_moves, "probability")],
)
def test_forecasts_do_not_leak_same_day_or_future_data(
    spark, market_export, model, output
):
    daily_df = read_daily_closes(spark, market_export)
    cutoff = date(2025, 5, 15)
    factor = when(col("trade_date") >= cutoff, 3).otherwise(1)
    perturbed_df = daily_df.withColumns(
        {name: col(name) * factor for name in ("close", "volume")}
    )
    forecasts = (
        model(df, queries.LAST_QUARTER).rows.where(col("trade_date") <= cutoff)
        for df in (daily_df, perturbed_df)
    )
    assert_tables_equal(
        *(df.select("symbol", "trade_date", output) for df in forecasts)
    )


@pytest.mark.parametrize("model", [forecast_volumes, forecast_large_moves])
def test_forecasts_fall_back_without_training_data(spark, awkward_export, model):
    rows = to_sorted_rows(
        model(read_daily_closes(spark, awkward_export), date(2000, 1, 1)).rows
    )
    assert rows and all(math.isfinite(row[-1]) for row in rows)


def test_clusters_explain_most_of_the_variance(spark, market):
    clustered = queries.cluster_symbols(spark, market).toArrow()
    assert_tables_equal(
        clustered.drop_columns("cluster_id"), run_duckdb(SYMBOL_FEATURES_SQL, market)
    )
    clustered = clustered.to_pandas()
    points = clustered[list(FEATURE_COLUMNS)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = points.groupby(clustered.cluster_id).mean()
    nearest_cluster = points.apply(
        lambda point: ((centroids - point) ** 2).sum(axis=1).idxmin(), axis=1
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (nearest_cluster == clustered.cluster_id).mean() >= 0.95
    )
    assert (
        (points - centroids.loc[clustered.cluster_id].to_numpy()) ** 2
    ).to_numpy().sum() <= (points**2).to_numpy().sum() / 2


@pytest.mark.parametrize(
    ("liquidities", "clusters"),
    [([], 0), ([1, 1], 1), ([1, 1, 5], 2), ([1] * 300 + [2, 3, 4], 4)],
)
def test_cluster_count_is_limited_by_distinct_points(spark, liquidities, clusters):
    features_df = make_df(
        spark,
        "liquidity DOUBLE, typical_move DOUBLE",
        [(liquidity, 0.1) for liquidity in liquidities],
    )
    assert to_sorted_rows(
        assign_clusters(features_df).select("cluster_id").distinct()
    ) == list(zip(range(clusters)))


def make_rescaled_bars(
    symbol, start, end, factor, columns=("open", "high", "low", "close")
):
    matching_rows = (
        row
        for row in generate_market_rows()
        if row["symbol"] == symbol
        and parse_datetime(start) <= row["time"] <= parse_datetime(end)
    )
    return [
        row
        | {name: row[name] * factor for name in columns}
        | {"_ingested_at": "2025-07"}
        for row in matching_rows
    ]


def test_multi_day_scale_error_flags_all_affected_bars_but_not_adjacent_bars(
    spark, tmp_path
):
    scale_errors = [
        ("S01", "2025-02-03", "2025-02-28", 1000),
        ("S01", "2025-03-05", "2025-03-18", 1000),
        ("S02", "2025-06-02", "2025-06-30", 0.001),
        ("S03", "2025-01-06", "2025-01-31", 0.5),
    ]
    rows = generate_market_rows() + [
        row for scale_error in scale_errors for row in make_rescaled_bars(*scale_error)
    ]
    ranked_df = queries.score_suspect_bars(
        spark, write_export(tmp_path, bronze_ohlcv=rows)
    )
    expected = [
        (symbol, parse_datetime(str(day)), factor != 0.5)
        for symbol, *date_range, factor in scale_errors
        for day in weekdays(*date_range)
    ]
    assert (
        to_sorted_rows(ranked_df.select("symbol", "time", col("reason") == "unit_slip"))
        == expected
    )


def test_ranking_contains_exactly_the_injected_anomalies(spark, tmp_path):
    rows = generate_market_rows()
    rows += make_rescaled_bars("S01", "2025-02-12", "2025-02-12", 1000)
    rows += make_rescaled_bars("S02", "2025-03-03", "2025-06-30", 0.5)
    rows += make_rescaled_bars("S04", "2025-04-09", "2025-04-09", 2, ["high"])
    rows += make_rescaled_bars("S06", "2025-05-14", "2025-05-14", 100_000, ["volume"])
    ranked_df = queries.score_suspect_bars(
        spark, write_export(tmp_path, bronze_ohlcv=rows)
    )
    anomalies = to_sorted_rows(ranked_df.select("place", "symbol", "time", "reason"))
    assert [row[0] for row in anomalies] == list(range(1, len(anomalies) + 1))
    assert {row[1:] for row in anomalies} == {
        ("S01", parse_datetime("2025-02-12"), "unit_slip"),
        ("S02", parse_datetime("2025-03-03"), "half_adjusted"),
        ("S04", parse_datetime("2025-04-09"), "wide_range"),
        ("S06", parse_datetime("2025-05-14"), "odd_volume"),
    }
