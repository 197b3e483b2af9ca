import json

import pytest
from pyspark import cloudpickle

from candlelake.cli import EXIT_RATE_LIMITED, main
from candlelake.plans.bars import bars_from_trades
from candlelake.reports import REPORTS
from candlelake.sources.export import read_table
from candlelake.streaming.summaries import build_tick_bars_table
from tests import clients
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.rows import get_data_file_mtimes

DATE_RANGE_ARGS = ("--start", "2024-01-01", "--end", "2025-06-30")


@pytest.fixture(scope="module")
def filled(spark, awkward_export, tmp_path_factory):
    """Return a CLI runner for a lake populated with an archive, a backfill and one scheduled daily refresh."""
    lake_args = (
        "--lake",
        str(tmp_path_factory.mktemp("cli") / "the lake"),
        "--archive",
        awkward_export,
    )
    feed_args = (
        "--feed",
        f"{awkward_export}/feed_bars.parquet",
        "--listing",
        f"{awkward_export}/feed_listing.parquet",
    )

    def run_cli(*arguments):
        assert (
            main(
                [
                    *lake_args,
                    "--bronze-namespace",
                    "raw",
                    "--silver-namespace",
                    "refined",
                    *map(str, arguments),
                ]
            )
            == 0
        )

    run_cli("symbols", "--source", "FEEDA", *feed_args)
    run_cli(
        "queue",
        f"{awkward_export}/ingest_runs.parquet",
        "--source",
        "FEEDA",
        *feed_args,
    )
    run_cli(
        "ohlcv",
        "--symbols",
        "aaa, bbb",
        *DATE_RANGE_ARGS,
        "--source",
        "FEEDB",
        *feed_args,
    )
    run_cli(
        "refresh",
        "--baskets",
        f"{awkward_export}/basket_members.parquet",
        "--source",
        "FEEDA",
        *feed_args,
    )
    run_cli("follow", "monthly")
    run_cli("follow", "errors")
    return run_cli


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_on_populated_lake(spark, filled, awkward_export, tmp_path, name):
    input_args = (
        "--feed",
        f"{awkward_export}/feed_bars.parquet",
        "--runs",
        f"{awkward_export}/ingest_runs.parquet",
    )
    filled(
        "report",
        name,
        *input_args,
        "--source",
        "FEEDA",
        "--output",
        tmp_path / "report",
    )
    assert spark.read.parquet(str(tmp_path / "report")).isEmpty() == (name == "failing")


def test_sql_and_metrics_match_after_batch_and_streaming_silver_builds(
    spark, filled, tmp_path, capsys
):
    filled("silver", "ohlcv", "--partition-by", "trade_month")
    filled("follow", "ohlcv")
    filled("validate")
    filled("register")
    count_sql = "SELECT count(*) FROM (FROM refined.ohlcv_clean UNION ALL FROM refined.ohlcv_quarantine)"
    filled("sql", count_sql, "--output", tmp_path / "count")
    ((count,),) = to_sorted_rows(spark.read.parquet(str(tmp_path / "count")))
    assert count == spark.table("raw.ohlcv").select("symbol", "time").distinct().count()
    filled("metrics", '{"measures": ["Ohlcv.count"]}')
    assert f"|{count} " in capsys.readouterr().out


def test_expiring_superseded_partitions_shrinks_archive(spark, filled, tmp_path):
    filled("compact", tmp_path / "whole")
    filled("compact", tmp_path / "live", "--expire-before", "2025-07-01")
    total_count, retained_count = (
        spark.read.parquet(f"{tmp_path}/{name}/bronze_ohlcv.parquet").count()
        for name in ("whole", "live")
    )
    assert 0 < retained_count < total_count


def test_loads_and_retracts_market_wide_weekly_bars(
    spark, lake, awkward_export, capsys
):
    feed_args = (
        "--feed",
        f"{awkward_export}/feed_bars.parquet",
        "--listing",
        f"{awkward_export}/feed_listing.parquet",
    )
    weekly_args = ("--interval", "1W", "--roll-up", "--ingest-date", "2025-06-27")
    assert (
        main(
            [
                "--lake",
                lake.root,
                "ohlcv",
                "--market",
                *DATE_RANGE_ARGS,
                *weekly_args,
                "--source",
                "FEEDB",
                *feed_args,
            ]
        )
        == 0
    )
    assert {path.split("/")[2] for path in get_data_file_mtimes(lake.root)} == {
        "ingest_date=2025-06-27"
    }
    assert main(["--lake", lake.root, "retract", "FEEDB"]) == 0
    load_result, retract_result = map(json.loads, capsys.readouterr().out.splitlines())
    assert (
        load_result["requested"] == 2
        and retract_result["rows_retracted"] == load_result["rows_written"] > 0
    )


def test_aggregates_trades_into_bars(spark, lake, awkward_export):
    assert (
        main(
            [
                "--lake",
                lake.root,
                "trades",
                f"{awkward_export}/trade_ticks.parquet",
                "--interval",
                "1H",
            ]
        )
        == 0
    )
    expected_df = bars_from_trades(
        read_table(spark, awkward_export, "trade_ticks"), ["1H"]
    ).drop("bar_interval")
    assert_tables_equal(build_tick_bars_table("1H").read(spark, lake), expected_df)


def test_export_query_does_not_require_lake(spark, awkward_export, capsys):
    assert main(["query", "audit.price_adjustments", awkward_export]) == 0
    assert "|CCC " in capsys.readouterr().out


def test_results_are_printed_as_json(spark, lake, tmp_path, capsys):
    assert main(["--lake", lake.root, "migrate", str(tmp_path / "nothing")]) == 0
    assert json.loads(capsys.readouterr().out) == {"rows_written": 0}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["metrics", '{"measures": ["Ohlcv.median"]}'],
            "unknown member 'Ohlcv.median'",
        ),
        (["report", "quotes"], "silver.ohlcv has not been built yet"),
        (["symbols", "--source", "FEEDA"], "provider FEEDA has no listing"),
        (["query", "audit", "export"], "unknown query 'audit'"),
    ],
)
def test_usage_errors_print_single_line_message(
    spark, lake, capsys, arguments, message
):
    with pytest.raises(SystemExit, match="2"):
        main(["--lake", lake.root, *arguments])
    assert capsys.readouterr().err == f"candlelake: error: {message}\n"


def test_reads_settings_from_env_and_reports_rate_limit_in_exit_code(
    spark, lake, tmp_path, monkeypatch
):
    cloudpickle.register_pickle_by_value(clients)
    client = clients.ScriptedClient(tmp_path / "calls")
    monkeypatch.setattr(clients, "connect", lambda: client, raising=False)
    for name, value in {"LAKE": lake.root, "SOURCE": "LIVE", "SLEEP": "0"}.items():
        monkeypatch.setenv(f"CANDLELAKE_{name}", value)
    assert (
        main(
            [
                "ohlcv",
                "--symbols",
                "a,quota,b",
                *DATE_RANGE_ARGS,
                "--client",
                "tests.clients:connect",
            ]
        )
        == EXIT_RATE_LIMITED
    )
    assert (
        main(
            [
                "ohlcv",
                "--vn30",
                "--limit",
                "1",
                *DATE_RANGE_ARGS,
                "--client",
                "tests.clients:connect",
            ]
        )
        == 0
    )
    assert [call["symbol"] for call in client.calls()] == ["A", "QUOTA", "ACB"]
    assert len(get_data_file_mtimes(lake.root)) == 2
