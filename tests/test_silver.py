"""Tests for building, publishing, merging and validating Silver."""

from dataclasses import replace
from pathlib import Path

import pytest

from candlelake import OHLCV, UsageError
from candlelake.plans.silver import (
    MERGE_PARTITION_COLUMNS,
    get_latest_values,
    read_silver,
    rebuild_silver,
    replace_silver,
    build_silver_rows,
    silver_table,
    stage_silver,
)
from candlelake.sources import files
from candlelake.sources.bronze import append_bronze
from candlelake.sources.catalog import register_bronze
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.rows import (
    parse_datetime,
    make_bar,
    get_data_file_mtimes,
    make_lineage_fields,
    table,
    write_export,
)

EXISTING_BARS = [
    *(make_bar("A", time) for time in ("2025-04-01", "2025-06-02", "2025-06-03", None)),
    make_bar("B", "2025-04-01"),
]
INCOMING_BARS = [
    make_bar("A", "2025-06-02", "2025-06-11", None),
    make_bar("A", "2025-06-03", "2025-06-09", 99.0),
    make_bar("A", None, "2025-06-11"),
    make_bar("0007", "2025-06-04", "2025-06-11"),
]


def bars(spark, records):
    return table(spark, "bronze_ohlcv", records)


def build_expected_silver(spark, records):
    return build_silver_rows(bars(spark, records), OHLCV).select(*OHLCV.silver_columns)


def with_fresh_catalog(lake):
    """Return a lake with the same files but unregistered namespaces, to simulate a new Spark application."""
    return replace(
        lake,
        bronze_namespace=f"{lake.bronze_namespace}_2",
        silver_namespace=f"{lake.silver_namespace}_2",
    )


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        (make_lineage_fields("2025-06-10"), make_lineage_fields("2025-06-11")),
        (
            make_lineage_fields("2025-06-10", "08:30:00", suffix="ffffffff"),
            make_lineage_fields("2025-06-10", "08:30:00.000001"),
        ),
        (
            make_lineage_fields("2025-06-10", suffix="0000000a"),
            make_lineage_fields("2025-06-10", suffix="0000000b"),
        ),
        ({"open": None}, {"open": -1.0}),
    ],
)
def test_deduplication_keeps_latest_record_including_nulls(spark, loser, winner):
    rows = [
        make_bar("A", "2025-06-02", close=99.0) | loser,
        make_bar("A", "2025-06-02", close=None) | winner,
    ]
    for ordered_rows in (rows, rows[::-1]):
        assert to_sorted_rows(
            get_latest_values(bars(spark, ordered_rows), OHLCV).select("close")
        ) == [(None,)]


def test_ohlcv_table_is_partitioned_by_symbol(spark, lake):
    append_bronze(bars(spark, EXISTING_BARS + INCOMING_BARS), lake, OHLCV)
    assert rebuild_silver(spark, lake, OHLCV) == 6
    partition_dirs = sorted(
        Path(file_path).parent.name
        for file_path in get_data_file_mtimes(lake.path("silver"))
    )
    assert partition_dirs == ["symbol=0007", "symbol=A", "symbol=B"]
    assert_tables_equal(
        spark.table(lake.silver_table(OHLCV)),
        build_expected_silver(spark, EXISTING_BARS + INCOMING_BARS),
    )


def test_version_is_visible_to_readers_only_after_publish(spark, lake):
    with pytest.raises(UsageError, match="has not been built"):
        read_silver(spark, lake, OHLCV)
    replace_silver(bars(spark, EXISTING_BARS), lake, OHLCV)
    snapshot_df = spark.table(lake.silver_table(OHLCV))
    stage_silver(bars(spark, INCOMING_BARS), lake, OHLCV)
    assert_tables_equal(
        read_silver(spark, with_fresh_catalog(lake), OHLCV),
        build_expected_silver(spark, EXISTING_BARS),
    )

    replace_silver(bars(spark, INCOMING_BARS), with_fresh_catalog(lake), OHLCV)
    assert_tables_equal(
        read_silver(spark, lake, OHLCV), build_expected_silver(spark, INCOMING_BARS)
    )
    assert_tables_equal(snapshot_df, build_expected_silver(spark, EXISTING_BARS))
    assert len(silver_table(spark, lake, OHLCV).unused_folders()) == 2


def test_publish_rejects_version_with_missing_rows(spark, lake):
    replace_silver(bars(spark, EXISTING_BARS), lake, OHLCV)
    staged_version = stage_silver(bars(spark, INCOMING_BARS), lake, OHLCV)
    with pytest.raises(RuntimeError, match="holds 4 rows instead of 5"):
        silver_table(spark, lake, OHLCV).publish(
            replace(staged_version, rows_written=5)
        )
    assert_tables_equal(
        read_silver(spark, lake, OHLCV), build_expected_silver(spark, EXISTING_BARS)
    )


def test_old_versions_are_dropped_from_catalog_but_files_are_retained(spark, lake):
    for _ in range(4):
        replace_silver(bars(spark, EXISTING_BARS[:1]), lake, OHLCV)
    assert len(spark.catalog.listTables(lake.silver_namespace, "ohlcv_v*")) == 2
    assert len(get_data_file_mtimes(lake.root)) == 4


def test_rebuild_with_incomplete_bronze_leaves_silver_unchanged(spark, lake, tmp_path):
    replace_silver(bars(spark, EXISTING_BARS), lake, OHLCV)
    with pytest.raises(UsageError, match="no Bronze"):
        rebuild_silver(spark, lake, OHLCV)
    rebuild_silver(
        spark,
        replace(
            lake, archive=write_export(tmp_path / "older", bronze_ohlcv=EXISTING_BARS)
        ),
        OHLCV,
    )
    append_bronze(bars(spark, INCOMING_BARS), lake, OHLCV)
    with pytest.raises(UsageError, match="lies in an archive.*older"):
        rebuild_silver(spark, lake, OHLCV)
    assert_tables_equal(
        read_silver(spark, lake, OHLCV), build_expected_silver(spark, EXISTING_BARS)
    )


def test_rebuild_preserves_partitioning(spark, lake):
    register_bronze(spark, lake)
    rebuild_silver(spark, lake, OHLCV, MERGE_PARTITION_COLUMNS)
    assert rebuild_silver(spark, lake, OHLCV) == 0
    assert silver_table(spark, lake, OHLCV).published().partition_by == list(
        MERGE_PARTITION_COLUMNS
    )


def test_second_concurrent_writer_fails_to_publish(spark, lake):
    stale_version = stage_silver(bars(spark, INCOMING_BARS), lake, OHLCV)
    replace_silver(bars(spark, EXISTING_BARS), lake, OHLCV)
    with pytest.raises(FileExistsError):
        silver_table(spark, lake, OHLCV).publish(stale_version)
