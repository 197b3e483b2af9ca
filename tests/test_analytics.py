"""Test each market analysis against hand-calculated results for a few days of data."""

import math
from datetime import date, timedelta

import pytest

from candlelake.analytics import baskets, indicators, market
from candlelake.analytics.daily import aggregate_daily_closes, with_returns
from tests.compare import to_sorted_rows
from tests.rows import make_bar, make_df, table

DAILY_BARS_SCHEMA = "symbol STRING, trade_date DATE, close DOUBLE, volume BIGINT"

# A returns +10% then -10%, B has twice A's returns, C is flat, and D moves opposite to A.
CLOSES_BY_SYMBOL = {
    "A": [100, 110, 99],
    "B": [100, 120, 96],
    "C": [100, 100, 100],
    "D": [100, 90, 99],
}


def day(offset):
    return date(2025, 1, 1) + timedelta(offset)


def make_closes_df(spark, first=0, **closes):
    rows = (
        (symbol, day(n), float(close), 10)
        for symbol in closes
        for n, close in enumerate(closes[symbol], first)
    )
    return make_df(spark, DAILY_BARS_SCHEMA, rows)


def to_rounded_rows(df):
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in to_sorted_rows(df)
    ]


def test_daily_close_is_last_non_null_close(spark):
    closes_by_time = {
        "2025-01-01": 10.0,
        "2025-01-04T09:00": 50.0,
        "2025-01-04T10:00": 12.0,
        "2025-01-04T11:00": None,
    }
    daily_df = aggregate_daily_closes(
        table(
            spark,
            "bronze_ohlcv",
            [
                make_bar("A", time, close=close)
                for time, close in closes_by_time.items()
            ],
        )
    )
    assert to_rounded_rows(with_returns(daily_df)) == [
        ("A", day(0), 10, 100, None, None, None),
        ("A", day(3), 12, 200, 10, 3, 0.2),
    ]


def test_moving_statistics_are_null_until_window_is_full(spark):
    stats_df = indicators.compute_moving_statistics(
        make_closes_df(spark, A=CLOSES_BY_SYMBOL["A"]), (2,), 2
    ).drop("symbol", "close")
    assert to_rounded_rows(stats_df) == [
        (day(0), None, None),
        (day(1), 105, None),
        (day(2), 104.5, round(math.sqrt(0.02), 6)),
    ]


def test_52_week_high_excludes_prices_outside_window(spark):
    daily_df = make_df(
        spark,
        DAILY_BARS_SCHEMA,
        [("A", day(0), 50.0, 1), ("A", day(363), 20.0, 1), ("A", day(364), 30.0, 1)],
    )
    rows = [
        row[3:]
        for row in to_rounded_rows(indicators.compute_52_week_high_low(daily_df))
    ]
    assert rows == [(50, 50, False), (50, 20, False), (30, 20, True)]


def test_max_drawdown_is_relative_to_peak(spark):
    drawdown_df = indicators.compute_max_drawdown(
        make_closes_df(spark, A=[10, 5, 8, 10, 100, 60], B=[1, 2])
    )
    assert to_rounded_rows(drawdown_df) == [
        ("A", 0.5, day(0), day(1), day(3)),
        ("B", 0, None, None, None),
    ]


def test_volume_spike_exceeds_three_times_trailing_median(spark):
    daily_df = make_df(
        spark,
        DAILY_BARS_SCHEMA,
        [("A", day(n), 1.0, volume) for n, volume in enumerate([10, 30, 60, 180])],
    )
    assert to_rounded_rows(indicators.find_volume_spikes(daily_df, lookback=2)) == [
        ("A", day(3), 180, 45, 4)
    ]


def test_latest_quote_includes_daily_and_ytd_returns(spark):
    listing_df = make_df(spark, "symbol STRING, organ_name STRING", [("A", "Alpha")])
    quotes_df = indicators.get_latest_quotes(
        make_closes_df(spark, first=-2, A=[5, 10, 20, 25]), listing_df
    )
    assert to_rounded_rows(quotes_df) == [("A", "Alpha", day(1), 25, 10, 0.25, 1.5)]


def test_recursive_indicators(spark):
    indicators_df = indicators.compute_recursive_indicators(
        make_closes_df(spark, A=[10, 16, 14]), spans=(3,), strength_days=2
    )
    assert to_rounded_rows(indicators_df) == [
        ("A", day(0), 10, None),
        ("A", day(1), 13, 100),
        ("A", day(2), 13.5, 75),
    ]


def test_ranks_top_gainers_and_losers(spark):
    movers_df = market.rank_top_movers(
        make_closes_df(spark, **CLOSES_BY_SYMBOL), count=1
    ).select("trade_date", "side", "symbol")
    assert [row[1:] for row in to_sorted_rows(movers_df)] == [
        ("gainer", "B"),
        ("loser", "D"),
        ("gainer", "D"),
        ("loser", "B"),
    ]


def test_market_breadth(spark):
    rows = [
        row[1:]
        for row in to_sorted_rows(
            market.compute_market_breadth(make_closes_df(spark, **CLOSES_BY_SYMBOL))
        )
    ]
    assert rows == [(4, 40, 0, 0, 0, 0), (4, 40, 2, 1, 1, 1), (4, 40, 1, 2, 1, 0)]


def test_beta_uses_median_return_as_benchmark(spark):
    beta_df = market.compute_yearly_beta(
        make_closes_df(spark, **CLOSES_BY_SYMBOL), min_days=2
    ).select("symbol", "beta", "alpha")
    assert to_rounded_rows(beta_df) == [
        ("A", 2, 0),
        ("B", 4, 0),
        ("C", 0, 0),
        ("D", -2, 0),
    ]


def test_symbol_similarity_uses_direction_of_price_moves(spark):
    similar_df = market.find_similar_symbols(
        make_closes_df(spark, **CLOSES_BY_SYMBOL), 2025, min_moves=2
    ).where("symbol = 'A'")
    assert to_rounded_rows(similar_df) == [("A", 1, "B", 1), ("A", 2, "D", -1)]


@pytest.fixture
def members(spark):
    return make_df(
        spark,
        "basket STRING, symbol STRING",
        [("pair", "B"), ("pair", "D"), ("pair", "B")],
    )


def test_equal_weight_index_compounds_mean_member_return(spark, members):
    index_df = baskets.compute_equal_weight_index(
        make_closes_df(spark, **CLOSES_BY_SYMBOL), members
    )
    assert to_rounded_rows(index_df) == [
        ("pair", day(1), 2, 105),
        ("pair", day(2), 2, 99.75),
    ]


def test_opposite_returns_correlate_negatively(spark, members):
    correlations_df = baskets.compute_member_correlations(
        make_closes_df(spark, **CLOSES_BY_SYMBOL), members, min_days=2
    )
    assert to_rounded_rows(correlations_df) == [("pair", "B", "D", 2, -1)]
