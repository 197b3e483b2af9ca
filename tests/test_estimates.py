"""Test sketches and approximate searches against exact results computed in plain Python."""

import bisect
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from candlelake.analytics.equivalent_sql import DAILY_RETURNS_SQL
from candlelake.analytics.queries import similar_symbols
from candlelake.audit import queries as audit
from candlelake.audit.profiles import SKETCH_BITS, estimate_distinct_bar_growth
from candlelake.datasets import BAR_VALUES
from candlelake.plans.equivalent_sql import SILVER_BARS_SQL
from candlelake.sources.export import read_table
from tests.compare import assert_tables_equal, to_sorted_rows, run_duckdb
from tests.rows import make_bar, write_export


@pytest.fixture(scope="module")
def crowded_export(tmp_path_factory):
    """Write an export whose cardinality per ingest date exceeds the sketch size, with most keys shared across dates."""
    rng = random.Random(0)
    rows_per_date = 3 * 2**SKETCH_BITS
    rows = [
        make_bar(
            f"S{second % 3}",
            None,
            load_date,
            rng.uniform(1, 99),
            volume=int(rng.paretovariate(1) * 1000),
        )
        | {"time": datetime(2025, 6, 1) + timedelta(seconds=second)}
        for offset, load_date in ((0, "2025-06-10"), (rows_per_date // 4, "2025-06-11"))
        for second in range(offset, offset + rows_per_date)
    ]
    return write_export(tmp_path_factory.mktemp("crowded"), bronze_ohlcv=rows)


@pytest.fixture(params=["awkward_export", "crowded_export"])
def sketched(request):
    return request.getfixturevalue(request.param)


def assert_approx_distinct_count(estimate, values):
    assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def assert_approx_quantile(estimate, values, quantile):
    sorted_values = sorted(values)
    tolerance = 0.01 * len(values) + 1
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_volume_quantiles(spark, sketched):
    bars = [
        row
        for row in run_duckdb(SILVER_BARS_SQL, sketched).to_pylist()
        if row["volume"] is not None
    ]
    actual = to_sorted_rows(audit.approx_volume_quantiles(spark, sketched))
    assert [row[0] for row in actual] == sorted({row["symbol"] for row in bars})
    for symbol, count, *estimates in actual:
        volumes = [row["volume"] for row in bars if row["symbol"] == symbol]
        assert count == len(volumes) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_approx_quantile(estimate, volumes, quantile)


def test_distinct_bars(spark, sketched):
    rows = to_sorted_rows(
        run_duckdb(
            "SELECT ingest_date, symbol, time FROM bronze_ohlcv WHERE time IS NOT NULL",
            sketched,
        )
    )
    actual = to_sorted_rows(audit.approx_distinct_bars(spark, sketched))
    assert [row[0] for row in actual] == sorted({row[0] for row in rows})
    for ingest_date, row_count, distinct_count, cumulative_distinct_count in actual:
        keys = [row[1:] for row in rows if row[0] == ingest_date]
        assert row_count == len(keys)
        assert_approx_distinct_count(distinct_count, keys)
        assert_approx_distinct_count(
            cumulative_distinct_count,
            [row[1:] for row in rows if row[0] <= ingest_date],
        )


def test_duplicate_rows_do_not_change_distinct_estimates(spark, crowded_export):
    bronze_df = read_table(spark, crowded_export, "bronze_ohlcv")
    duplicated_df = bronze_df.union(bronze_df).repartition(7)
    expected_df, actual_df = (
        estimate_distinct_bar_growth(df).drop("row_count")
        for df in (bronze_df, duplicated_df)
    )
    assert_tables_equal(actual_df, expected_df)


def test_column_profiles(spark, sketched):
    rows = run_duckdb("FROM bronze_ohlcv", sketched).to_pylist()
    actual = to_sorted_rows(audit.profile_bronze_columns(spark, sketched))
    assert [row[:2] for row in actual] == sorted(
        {(row["ingest_date"], column) for row in rows for column in BAR_VALUES}
    )
    for (
        ingest_date,
        column,
        row_count,
        null_count,
        min_value,
        max_value,
        distinct_count,
        median,
    ) in actual:
        values = [row[column] for row in rows if row["ingest_date"] == ingest_date]
        finite_values = [
            value for value in values if value is not None and math.isfinite(value)
        ]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert (min_value, max_value) == (
            min(finite_values, default=None),
            max(finite_values, default=None),
        )
        if finite_values:
            assert_approx_distinct_count(distinct_count, finite_values)
            assert_approx_quantile(median, finite_values, 0.5)
        else:
            assert (distinct_count, median) == (0, None)


def test_similar_symbols_match_exact_search_on_small_market(spark, export):
    daily_pdf = run_duckdb(
        f"FROM ({DAILY_RETURNS_SQL}) WHERE year(trade_date) = 2025", export
    ).to_pandas()
    daily_pdf["move"] = np.sign(daily_pdf.close - daily_pdf.prev_close)
    moves = daily_pdf.pivot(index="symbol", columns="trade_date", values="move").fillna(
        0
    )
    moves = moves[moves.abs().sum(axis=1) >= 20]
    unit_vectors = moves.div(np.linalg.norm(moves, axis=1), axis=0)
    cosine_similarities = unit_vectors @ unit_vectors.T

    actual = to_sorted_rows(similar_symbols(spark, export))
    assert (
        len(actual)
        == len({(symbol, peer) for symbol, _, peer, _ in actual})
        == len(moves) * min(5, len(moves) - 1)
    )
    for symbol, rank, peer, similarity in actual:
        peer_similarities = cosine_similarities[symbol].drop(symbol)
        assert (
            similarity
            == pytest.approx(peer_similarities[peer])
            == sorted(peer_similarities, reverse=True)[rank - 1]
        )
