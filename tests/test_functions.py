import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from candlelake.functions import lineage
from candlelake.functions.intervals import period_start, estimate_row_limit
from candlelake.functions.times import from_nanos, parse_date, within_dates
from tests.rows import parse_datetime, parse_utc_datetime


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def timestamp_ntz_lit(text):
    return lit(text).cast("timestamp_ntz")


@pytest.mark.parametrize(
    ("interval", "expected"),
    [
        ("1D", 386),
        (" ", 386),
        ("1w", 72),
        ("1M", 33),
        ("1H", 18320),
        ("15m", 35156),
        ("60m", 18320),
        ("0m", 33),
    ],
)
def test_row_limit_for_leap_year(value, interval, expected):
    assert (
        value(
            estimate_row_limit(
                lit(date(2024, 1, 1)), lit(date(2024, 12, 31)), lit(interval)
            )
        )
        == expected
    )


def test_row_limit_is_null_for_reversed_date_range(value):
    assert (
        value(
            estimate_row_limit(lit(date(2024, 1, 2)), lit(date(2024, 1, 1)), lit("1D"))
        )
        is None
    )


@pytest.mark.parametrize(
    ("interval", "expected"),
    [
        ("1m", "2025-03-09T02:44"),
        ("15m", "2025-03-09T02:30"),
        ("1H", "2025-03-09T02:00"),
        ("1D", "2025-03-09"),
        ("1W", "2025-03-03"),
        ("1M", "2025-03-01"),
        ("3M", "2025-01-01"),
    ],
)
def test_period_start_ignores_session_timezone_dst_gap(value, interval, expected):
    assert value(
        period_start(timestamp_ntz_lit("2025-03-09 02:44:59.999999"), interval)
    ) == parse_datetime(expected)


@pytest.mark.parametrize("interval", ["", "0m", "2D", "1Y"])
def test_period_start_rejects_unknown_intervals(spark, interval):
    with pytest.raises(ValueError, match="unknown interval"):
        period_start(col("time"), interval)


@pytest.mark.parametrize(
    ("time", "expected"),
    [
        ("2024-06-04 23:59:59.999999", False),
        ("2024-06-05", True),
        ("2024-06-10 23:59:59", True),
        ("2024-06-11", False),
    ],
)
def test_date_range_includes_entire_end_date(value, time, expected):
    assert (
        value(
            within_dates(timestamp_ntz_lit(time), date(2024, 6, 5), date(2024, 6, 10))
        )
        is expected
    )


@pytest.mark.parametrize(
    ("nanos", "expected"),
    [
        (1704067200123456789, "2024-01-01T00:00:00.123456"),
        (1999, "1970-01-01T00:00:00.000001"),
        (-1, "1969-12-31T23:59:59.999999"),
        (-1000, "1969-12-31T23:59:59.999999"),
    ],
)
def test_nanoseconds_are_rounded_down(value, nanos, expected):
    assert value(from_nanos(lit(nanos).cast("long"))) == parse_datetime(expected)


@pytest.mark.parametrize(
    "text", ["2025-6-1", "2025-02-30", "2025-06-01 ", "2025-06-01\n", "2025"]
)
def test_parse_date_returns_null_for_malformed_dates(value, text):
    assert value(parse_date(lit(text))) is None


def test_lineage_uses_fixed_width_utc_format(value):
    timestamp = lit(parse_utc_datetime("2025-07-01T00:00:05"))
    assert value(lineage.ingest_date(timestamp)) == "2025-07-01"
    assert value(lineage.ingested_at(timestamp)) == "2025-07-01T00:00:05.000000+00:00"
    assert (
        value(lineage.batch_ingest_date(lineage.batch_id(timestamp, lit(1), "a")))
        == "2025-07-01"
    )


def test_batch_id_is_deterministic_and_varies_by_nonce(value):
    started_at = lit(parse_utc_datetime("2025-06-30T09:00"))
    first_id, same_nonce_id, other_nonce_id = (
        value(lineage.batch_id(started_at, lit(1), nonce)) for nonce in "aab"
    )
    assert re.fullmatch("20250630T090000Z-[0-9a-f]{8}", first_id)
    assert first_id == same_nonce_id != other_nonce_id


def test_batch_ids_are_unique_for_runs_in_same_second(spark):
    batch_id = lineage.batch_id(
        lit(parse_utc_datetime("2025-06-30T09:00")), col("id"), "a"
    )
    assert (
        spark.range(10**10, 10**10 + 500_000).select(batch_id).distinct().count()
        == 500_000
    )
