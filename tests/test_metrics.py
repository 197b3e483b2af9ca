import json
import re
from collections import Counter

import pyarrow.compute as pc
import pytest

from candlelake import OHLCV, SYMBOLS
from candlelake.metrics.answers import execute_request, query_metrics
from candlelake.metrics.queries import metric_rollup
from candlelake.metrics.requests import RequestError, parse_request
from candlelake.metrics.saved import execute_saved_requests
from candlelake.plans.silver import get_latest_values, replace_silver
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.rows import parse_datetime, make_bar, make_listing_row, table, write_export

BARS = [
    make_bar("AAA", "2025-01-31T23:59", close=99.0),
    make_bar("AAA", "2025-01-31T23:59", "2025-06-11", close=10.0),
    make_bar("AAA", "2025-02-03", close=20.0, volume=None),
    make_bar("BBB", "2025-02-03", close=60.0, volume=300),
    make_bar("CCC", None, close=None),
]


@pytest.fixture
def silver(spark):
    return get_latest_values(table(spark, "bronze_ohlcv", BARS), OHLCV)


def make_count_request(**overrides):
    return {"measures": ["Ohlcv.count"], **overrides}


def where(member, operator, *values):
    return make_count_request(
        filters=[
            {"member": f"Ohlcv.{member}", "operator": operator, "values": list(values)}
        ]
    )


def make_requests_df(spark, *requests):
    records = (
        {"request_id": request_id, "json_text": json.dumps(body)}
        for request_id, body in enumerate(requests)
    )
    return table(spark, "metric_requests", records)


def test_query_metrics_reads_published_tables(spark, lake):
    replace_silver(table(spark, "bronze_ohlcv", BARS), lake, OHLCV)
    replace_silver(
        table(
            spark,
            "bronze_symbols",
            [make_listing_row(*pair) for pair in ("AX", "BX", "CY")],
        ),
        lake,
        SYMBOLS,
    )
    volumes_df = query_metrics(
        spark,
        lake,
        '{"measures": ["Ohlcv.totalVolume", "Ohlcv.count"], "dimensions": ["Ohlcv.symbol"]}',
    )
    assert volumes_df.columns == ["symbol", "total_volume", "row_count"]
    assert to_sorted_rows(volumes_df) == [
        ("AAA", 100, 2),
        ("BBB", 300, 1),
        ("CCC", 100, 1),
    ]
    name_counts_df = query_metrics(
        spark,
        lake,
        {"measures": ["Symbols.count"], "dimensions": ["Symbols.organName"]},
    )
    assert to_sorted_rows(name_counts_df) == [("X", 2), ("Y", 1)]


FILTERS = [
    (where("symbol", "equals", "AAA", "ccc"), 2),
    (where("symbol", "contains", "b"), 1),
    (where("close", "notEquals", 10), 2),
    (where("close", "gt", "20"), 1),
    (where("close", "gte", 99), 0),
    (where("close", "lte", 20), 2),
    (where("time", "lt", "2025-02-03"), 1),
    (where("time", "inDateRange", "2025-01-01", "2025-01-31"), 1),
    (where("time", "set"), 3),
    (where("close", "notSet"), 1),
]


@pytest.mark.parametrize(("request_body", "count"), FILTERS)
def test_filters_apply_after_deduplication(silver, request_body, count):
    assert to_sorted_rows(execute_request(silver, parse_request(request_body))) == [
        (count,)
    ]


def test_time_dimension_groups_by_granularity(silver):
    monthly = {
        "dimension": "Ohlcv.time",
        "granularity": "month",
        "dateRange": ["2025-01-01", "2025-12-31"],
    }
    request = parse_request(
        {"measures": ["Ohlcv.avgClose"], "timeDimensions": [monthly]}
    )
    assert to_sorted_rows(execute_request(silver, request)) == [
        (parse_datetime("2025-01-01"), 10.0),
        (parse_datetime("2025-02-01"), 40.0),
    ]


def test_limit_breaks_ties_deterministically(silver):
    request = parse_request(
        make_count_request(
            dimensions=["Ohlcv.symbol"], order={"Ohlcv.count": "desc"}, limit=2
        )
    )
    assert [tuple(row) for row in execute_request(silver, request).collect()] == [
        ("AAA", 2),
        ("BBB", 1),
    ]


@pytest.mark.parametrize(
    ("request_body", "reason"),
    [
        (None, "not a JSON object"),
        ('{"measures": [', "not valid JSON"),
        ({"measures": []}, "no measure and no dimension"),
        ({"measures": "Ohlcv.count"}, "not a list"),
        ({"measures": ["ohlcv.count"]}, "unknown member"),
        ({"measures": ["Ohlcv.symbol"]}, "is a dimension"),
        ({"dimensions": ["Ohlcv.count"]}, "is a measure"),
        (make_count_request(dimensions=["Symbols.symbol"]), "mixes the models"),
        (where("symbol", "gt", "A"), "no operator"),
        (where("close", "gt", 1, 2), "takes a list of 1"),
        (where("time", "gt", "yesterday"), "bad value"),
        (
            make_count_request(
                timeDimensions=[{"dimension": "Ohlcv.close", "granularity": "day"}]
            ),
            "no granularity",
        ),
        (make_count_request(order={"Ohlcv.symbol": "asc"}), "cannot order"),
        (make_count_request(limit=-1), "not a count"),
    ],
)
def test_invalid_request_raises_with_reason(request_body, reason):
    with pytest.raises(RequestError, match=reason):
        parse_request(request_body)


def test_rejected_request_does_not_block_other_saved_requests(spark, silver):
    results_df = execute_saved_requests(
        make_requests_df(spark, {"measures": ["Ohlcv.median"]}, make_count_request()),
        {"Ohlcv": silver},
    )
    assert to_sorted_rows(
        results_df.select("request_id", "status", "reason", "row_count", "total_volume")
    ) == [
        (0, "rejected", "unknown member 'Ohlcv.median'", None, None),
        (1, "ok", None, 4, None),
    ]


def test_every_rejection_is_stored_with_its_reason(spark, silver, tmp_path):
    requests_df = make_requests_df(
        spark, *({"measures": [f"Ohlcv.m{i}"]} for i in range(100))
    )
    execute_saved_requests(requests_df, {"Ohlcv": silver}, str(tmp_path / "reasons"))
    reasons = to_sorted_rows(spark.read.parquet(str(tmp_path / "reasons")))
    assert reasons == [(i, f"unknown member 'Ohlcv.m{i}'") for i in range(100)]


def test_batched_saved_requests_match_individual_execution(spark, silver):
    by_symbol = {"dimensions": ["Ohlcv.symbol"]}
    monthly = {"dimension": "Ohlcv.time", "granularity": "month"}
    request_bodies = [
        *(body for body, _ in FILTERS),
        where("close", "notEquals", 10, 60) | by_symbol,
        {"measures": ["Ohlcv.avgClose"], "timeDimensions": [monthly]},
        make_count_request(
            timeDimensions=[monthly | {"dateRange": ["2025-02-01", "2025-02-28"]}],
            **by_symbol,
            limit=1,
        ),
        make_count_request(**by_symbol, order={"Ohlcv.count": "asc"}, limit=1),
        {
            "measures": ["Ohlcv.maxClose"],
            "order": {"Ohlcv.maxClose": "desc"},
            "limit": 2,
        }
        | by_symbol,
        {"dimensions": ["Ohlcv.close", "Ohlcv.symbol"], "limit": 3},
        make_count_request(limit=0),
        make_count_request(**by_symbol),
    ]
    batch_results = execute_saved_requests(
        make_requests_df(spark, *request_bodies), {"Ohlcv": silver}
    ).toArrow()
    for request_id, body in enumerate(request_bodies):
        expected_df = execute_request(silver, parse_request(body))
        assert_tables_equal(
            batch_results.filter(pc.field("request_id") == request_id).select(
                expected_df.columns
            ),
            expected_df,
        )


def test_coarse_grouping_sets_are_rolled_up_from_single_silver_scan(
    spark, silver, tmp_path
):
    silver.write.parquet(str(tmp_path / "silver"))
    grouping_sets = [[], ["symbol"], ["close"], ["time"], ["symbol", "close"]]
    requests_df = make_requests_df(
        spark,
        *(
            make_count_request(dimensions=[f"Ohlcv.{name}" for name in names])
            for names in grouping_sets
        ),
    )
    results_df = execute_saved_requests(
        requests_df, {"Ohlcv": spark.read.parquet(str(tmp_path / "silver"))}
    )
    totals = Counter()
    for row in results_df.collect():
        totals[row.request_id] += row.row_count
    assert totals == dict.fromkeys(range(len(grouping_sets)), 4)
    plan = (
        results_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[symbol", plan)) == 1
    assert [
        line.count("struct(detail")
        for line in re.findall(r"Generate inline\(array.*", plan)
    ] == [2]


def test_grand_totals_return_one_row_for_empty_input(spark, silver, tmp_path):
    results_df = execute_saved_requests(
        make_requests_df(
            spark, make_count_request(), make_count_request(dimensions=["Ohlcv.time"])
        ),
        {"Ohlcv": silver.limit(0)},
    )
    assert to_sorted_rows(results_df.select("request_id", "row_count")) == [(0, 0)]
    assert to_sorted_rows(metric_rollup(spark, write_export(tmp_path))) == [
        ("total", None, None, 0, None, None, None, None)
    ]
