"""Test writing, reading and registering Bronze tables, with and without an archive."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StringType, StructField

from candlelake import OHLCV, SYMBOLS, UsageError
from candlelake.plans import upkeep
from candlelake.plans.silver import build_silver_rows
from candlelake.sources import files
from candlelake.sources.bronze import (
    append_bronze,
    truncate_bronze_partitions,
    read_bronze,
    read_bronze_with_merged_schema,
    restore_archived_dates,
    overwrite_bronze_partitions,
)
from candlelake.sources.catalog import register_bronze
from candlelake.sources.export import read_table
from candlelake.sources.parquet import read_folder, write_folder
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.rows import (
    parse_datetime,
    make_bar,
    get_data_file_mtimes,
    table,
    write_export,
)

ARCHIVED_BARS = [
    make_bar("AAA", "2025-06-09"),
    make_bar("0007", "2025-06-09"),
    make_bar("AAA", "2025-06-10", "2025-06-11"),
]


def bars(spark, *records):
    return table(spark, "bronze_ohlcv", records)


def collect_closes(df):
    return to_sorted_rows(df.select("ingest_date", "symbol", "close"))


@pytest.fixture
def archived_lake(lake, tmp_path):
    return replace(
        lake, archive=write_export(tmp_path / "archive", bronze_ohlcv=ARCHIVED_BARS)
    )


def test_writes_one_snappy_file_per_partition(spark, lake):
    df = bars(
        spark, *(make_bar("0007", f"2025-06-0{day}") for day in range(1, 6))
    ).repartition(3)
    assert overwrite_bronze_partitions(df, lake, OHLCV) == 5
    (relative_path,) = get_data_file_mtimes(lake.bronze_folder(OHLCV))
    assert relative_path.startswith("ingest_date=2025-06-10/symbol=0007/")
    assert (
        pq.read_metadata(Path(lake.bronze_folder(OHLCV), relative_path))
        .row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )
    assert_tables_equal(read_bronze(spark, lake, OHLCV), df)


def test_overwrite_and_truncate_affect_only_target_partition(spark, lake):
    overwrite_bronze_partitions(
        bars(spark, *ARCHIVED_BARS, make_bar("AAA", "2025-06-06")), lake, OHLCV
    )
    reload_df = bars(spark, make_bar("AAA", "2025-06-09", close=11.0))
    overwrite_bronze_partitions(reload_df, lake, OHLCV)
    unchanged_rows = [("2025-06-10", "0007", 10.0), ("2025-06-11", "AAA", 10.0)]
    assert collect_closes(read_bronze(spark, lake, OHLCV)) == sorted(
        [*unchanged_rows, ("2025-06-10", "AAA", 11.0)]
    )
    truncate_bronze_partitions(reload_df, lake, OHLCV)
    assert collect_closes(read_bronze(spark, lake, OHLCV)) == unchanged_rows


def test_casts_known_columns_and_preserves_extra_columns(spark, lake):
    overwrite_bronze_partitions(
        bars(spark, make_bar("AAA", "2025-06-09", close=10.5)), lake, OHLCV
    )
    schema_drift_df = (
        bars(spark, make_bar("BBB", "2025-06-09"))
        .withColumns({"close": lit(100), "venue": lit("X")})
        .drop("low")
    )
    overwrite_bronze_partitions(schema_drift_df, lake, OHLCV)
    bronze_df = read_bronze(
        spark, lake, OHLCV, extra_columns=[StructField("venue", StringType())]
    )
    actual = to_sorted_rows(bronze_df.select("symbol", "close", "low", "venue"))
    assert actual == [("AAA", 10.5, 10.5, None), ("BBB", 100, None, "X")]


def test_failed_write_leaves_partition_unchanged(spark, lake):
    df = bars(spark, make_bar("AAA", "2025-06-09"))
    overwrite_bronze_partitions(df, lake, OHLCV)
    with pytest.raises(Exception, match="disk on fire"):
        overwrite_bronze_partitions(
            df.repartition(2).withColumn("close", raise_error(lit("disk on fire"))),
            lake,
            OHLCV,
        )
    assert_tables_equal(read_bronze(spark, lake, OHLCV), df)


@pytest.mark.parametrize(
    ("mode", "regroup"), [("append", False), ("overwrite", False), ("overwrite", True)]
)
def test_task_retries_do_not_duplicate_or_double_count_rows(
    spark, tmp_path, mode, regroup
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(0, 1000, numPartitions=3).withColumn("part", col("id") % 2)
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    path = str(tmp_path / "table")
    assert write_folder(flaky_df, path, ["part"], mode=mode, regroup=regroup) == 1000
    assert_tables_equal(read_folder(spark, path, df.schema), df)


def test_new_lake_is_empty(spark, lake):
    register_bronze(spark, lake)
    for dataset, num_columns in ((OHLCV, 12), (SYMBOLS, 6)):
        assert read_bronze(spark, lake, dataset).isEmpty()
        assert spark.table(lake.bronze_table(dataset)).toArrow().shape == (
            0,
            num_columns,
        )


def test_new_partitions_are_queryable_after_registration(spark, lake):
    append_bronze(bars(spark, *ARCHIVED_BARS[:2]), lake, OHLCV)
    register_bronze(spark, lake)
    append_bronze(bars(spark, ARCHIVED_BARS[2]), lake, OHLCV)
    assert spark.table(lake.bronze_table(OHLCV)).count() == 2
    mtimes_before = get_data_file_mtimes(lake.root)
    for _ in range(2):
        register_bronze(spark, lake)
        assert_tables_equal(
            spark.table(lake.bronze_table(OHLCV)), bars(spark, *ARCHIVED_BARS)
        )
    assert get_data_file_mtimes(lake.root) == mtimes_before


def test_registration_does_not_replace_managed_table(spark, lake):
    spark.sql(f"CREATE SCHEMA {lake.bronze_namespace}")
    spark.range(3).write.saveAsTable(lake.bronze_table(OHLCV))
    with pytest.raises(ValueError, match="not an external table"):
        register_bronze(spark, lake)
    assert spark.table(lake.bronze_table(OHLCV)).count() == 3


def test_updating_archived_date_restores_only_that_date(spark, archived_lake):
    register_bronze(spark, archived_lake)
    assert_tables_equal(
        spark.table(archived_lake.bronze_table(OHLCV)), bars(spark, *ARCHIVED_BARS)
    )

    restore_archived_dates(spark, archived_lake, OHLCV, ["2025-06-10", "2025-06-12"])
    overwrite_bronze_partitions(
        bars(spark, make_bar("AAA", "2025-06-09", close=11.0)), archived_lake, OHLCV
    )
    restore_archived_dates(spark, archived_lake, OHLCV, ["2025-06-10"])
    register_bronze(spark, archived_lake)
    expected = [
        ("2025-06-10", "0007", 10.0),
        ("2025-06-10", "AAA", 11.0),
        ("2025-06-11", "AAA", 10.0),
    ]
    assert collect_closes(read_bronze(spark, archived_lake, OHLCV)) == expected
    assert collect_closes(spark.table(archived_lake.bronze_table(OHLCV))) == expected
    assert len(get_data_file_mtimes(archived_lake.root)) == 2


def test_nonexistent_archive_path_raises_usage_error(spark, archived_lake):
    with pytest.raises(UsageError, match="does not exist"):
        read_bronze(
            spark, replace(archived_lake, archive=f"{archived_lake.archive}s"), OHLCV
        )


def test_interrupted_restore_keeps_archived_rows_readable(
    spark, archived_lake, monkeypatch
):
    def fail_rename(*_):
        raise OSError("stopped")

    monkeypatch.setattr(files, "rename", fail_rename)
    with pytest.raises(OSError, match="stopped"):
        restore_archived_dates(spark, archived_lake, OHLCV, ["2025-06-10"])
    assert_tables_equal(
        read_bronze(spark, archived_lake, OHLCV), bars(spark, *ARCHIVED_BARS)
    )


def test_compacted_archive_preserves_all_rows(spark, lake, awkward_export, tmp_path):
    upkeep.archive_bronze(
        spark, replace(lake, archive=awkward_export), str(tmp_path / "compacted")
    )
    new_lake = replace(lake, archive=str(tmp_path / "compacted"))
    register_bronze(spark, new_lake)
    for dataset in (OHLCV, SYMBOLS):
        original_df = read_table(spark, awkward_export, f"bronze_{dataset.name}")
        assert_tables_equal(read_bronze(spark, new_lake, dataset), original_df)
        assert_tables_equal(spark.table(new_lake.bronze_table(dataset)), original_df)


def test_archive_round_trip_preserves_extra_raw_columns(spark, lake, tmp_path):
    overwrite_bronze_partitions(bars(spark, *ARCHIVED_BARS), lake, OHLCV)
    overwrite_bronze_partitions(
        bars(spark, make_bar("BBB", "2025-06-09")).withColumn("venue", lit("X")),
        lake,
        OHLCV,
    )
    upkeep.archive_bronze(spark, lake, str(tmp_path / "archive"))
    new_lake = replace(
        lake, root=str(tmp_path / "successor"), archive=str(tmp_path / "archive")
    )
    restore_archived_dates(spark, new_lake, OHLCV, ["2025-06-10"])
    bronze_df = read_bronze_with_merged_schema(spark, new_lake, OHLCV).select(
        "symbol", "venue"
    )
    assert to_sorted_rows(bronze_df) == [
        ("0007", None),
        ("AAA", None),
        ("AAA", None),
        ("BBB", "X"),
    ]


def test_compaction_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        upkeep.compact(bars(spark, *ARCHIVED_BARS), str(tmp_path))


def test_expiry_drops_superseded_partitions_without_changing_silver(spark, tmp_path):
    bronze_df = bars(
        spark,
        *(
            make_bar("AAA", time, load_date)
            for time in ("2025-06-09", None)
            for load_date in ("2025-06-10", "2025-06-24")
        ),
        make_bar("AAA", "2025-06-09", "2025-06-23"),
        make_bar("BBB", "2025-06-09", "2025-06-10"),
    )
    expiry_report_df = upkeep.expire_superseded(
        bronze_df, str(tmp_path / "kept"), "2025-06-23"
    )
    retained_df = read_folder(spark, str(tmp_path / "kept"), OHLCV.bronze_schema)
    assert to_sorted_rows(expiry_report_df.where("expired")) == [
        ("2025-06-10", "AAA", 2, 0, True)
    ]
    assert retained_df.count() == 4
    assert_tables_equal(
        build_silver_rows(retained_df, OHLCV), build_silver_rows(bronze_df, OHLCV)
    )


def test_nanosecond_migration_preserves_existing_rows_of_same_date(
    spark, archived_lake, tmp_path
):
    partition_dir = tmp_path / "legacy" / "ingest_date=2025-06-11" / "symbol=OLD"
    partition_dir.mkdir(parents=True)
    timestamps = pa.array([1704067200123456789], pa.timestamp("ns"))
    pq.write_table(
        pa.table({"time": timestamps, "close": [1.5]}), partition_dir / "part-0.parquet"
    )
    upkeep.rewrite_nanosecond_bars(
        upkeep.read_nanosecond_bronze(spark, str(tmp_path / "legacy")), archived_lake
    )
    bronze_df = read_bronze(spark, archived_lake, OHLCV, ["2025-06-11"]).select(
        "symbol", "time", "close"
    )
    assert to_sorted_rows(bronze_df) == [
        ("AAA", parse_datetime("2025-06-10"), 10.0),
        ("OLD", parse_datetime("2024-01-01T00:00:00.123456"), 1.5),
    ]
