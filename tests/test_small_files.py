"""Tables partitioned by symbol are written and registered in bulk, and read back like any other table."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from candlelake import OHLCV
from candlelake.session import overridden
from candlelake.sources import parquet, small_files
from candlelake.sources.bronze import (
    append_bronze,
    read_bronze,
    overwrite_bronze_partitions,
)
from candlelake.sources.catalog import register_bronze
from tests.compare import assert_tables_equal
from tests.rows import make_bar, get_data_file_mtimes, table

# Synthetic symbols with characters that may need escaping in partition directory names.
EDGE_CASE_SYMBOLS = [
    "",
    "0007",
    "a",
    "A",
    "..",
    "A/B",
    "%41",
    "A B+",
    "Đ",
    "\t\x7f\"#'*:=?\\{}[]^",
]


def bars(spark, *records):
    return table(spark, "bronze_ohlcv", records)


def get_data_folders(path):
    return {str(Path(file_path).parent) for file_path in get_data_file_mtimes(path)}


def test_new_partitions_bypass_file_committer_and_match_spark_directory_names(
    spark, lake, tmp_path, monkeypatch
):
    bars_df = bars(
        spark,
        *(
            make_bar(symbol, time)
            for symbol in EDGE_CASE_SYMBOLS
            for time in ("1500-01-01", None)
        ),
    )
    bars_df.write.partitionBy(*OHLCV.bronze_partition_by).parquet(
        str(tmp_path / "plain")
    )
    monkeypatch.setattr(parquet, "_writer", None)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert append_bronze(bars_df, lake, OHLCV) == 2 * len(EDGE_CASE_SYMBOLS)
    assert get_data_folders(lake.bronze_folder(OHLCV)) == get_data_folders(
        str(tmp_path / "plain")
    )
    assert len(get_data_file_mtimes(lake.root)) == len(EDGE_CASE_SYMBOLS)
    assert_tables_equal(read_bronze(spark, lake, OHLCV), bars_df)


def test_full_registration_uses_no_explicit_partition_specs(spark, lake, monkeypatch):
    bars_df = bars(
        spark, *(make_bar(symbol, "2025-06-09") for symbol in EDGE_CASE_SYMBOLS)
    )
    statements = []
    original_sql = spark.sql
    append_bronze(bars_df, lake, OHLCV)
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement, **kwargs: statements.append(statement)
        or original_sql(statement, **kwargs),
    )
    register_bronze(spark, lake)
    assert not [statement for statement in statements if "PARTITION (" in statement]
    assert_tables_equal(spark.table(lake.bronze_table(OHLCV)), bars_df)


def test_filter_pushdown_does_not_skip_nan_prices(spark, lake):
    append_bronze(
        bars(
            spark,
            make_bar("A", "2025-06-06"),
            make_bar("A", "2025-06-09", close=float("nan")),
        ),
        lake,
        OHLCV,
    )
    assert read_bronze(spark, lake, OHLCV).where("close > 100").count() == 1


@pytest.mark.parametrize("worth_a_job", [0, 1000])
def test_staged_files_from_failed_task_attempts_are_not_committed(
    spark, tmp_path, monkeypatch, worth_a_job
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    monkeypatch.setattr(small_files, "_WORTH_A_JOB", worth_a_job)
    source_df = spark.range(0, 200_000, numPartitions=2).withColumn(
        "symbol", expr("string(id div 30000)")
    )
    path = tmp_path / "table"
    path.mkdir()
    flaky_df = source_df.mapInArrow(fail_on_first_attempt, source_df.schema)
    attempts = small_files.write_staged_files(
        flaky_df, str(tmp_path / "drafts"), ["symbol"]
    )
    for _ in range(2):
        small_files.commit_staged_files(spark, attempts, str(path), beside_others=False)
    assert sum(attempt.row_count for attempt in attempts) == 200_000
    stored_df = parquet.read_folder(spark, str(path), source_df.schema)
    assert_tables_equal(
        stored_df.groupBy("symbol").sum("id"), source_df.groupBy("symbol").sum("id")
    )


def test_overwrite_commit_fails_after_concurrent_write_to_same_partition(
    spark, lake, tmp_path
):
    bars_df = bars(spark, make_bar("A", "2025-06-09"))
    path = lake.bronze_folder(OHLCV)
    attempts = small_files.write_staged_files(
        bars_df, str(tmp_path / "drafts"), OHLCV.bronze_partition_by, path
    )
    append_bronze(bars_df, lake, OHLCV)
    with pytest.raises(Exception, match="another job has written"):
        small_files.commit_staged_files(spark, attempts, path, beside_others=False)
    assert_tables_equal(read_bronze(spark, lake, OHLCV), bars_df)


def test_overwrite_uses_file_committer_only_for_existing_partitions(
    spark, lake, monkeypatch
):
    append_bronze(
        bars(spark, make_bar("0007", "2025-06-06"), make_bar("KEPT", "2025-06-06")),
        lake,
        OHLCV,
    )
    incoming_bars = [make_bar(symbol, "2025-06-09") for symbol in EDGE_CASE_SYMBOLS]
    committed_rows = []
    original_writer = parquet._writer
    monkeypatch.setattr(
        parquet,
        "_writer",
        lambda df, *args: committed_rows.extend(df.collect())
        or original_writer(df, *args),
    )
    assert overwrite_bronze_partitions(bars(spark, *incoming_bars), lake, OHLCV) == len(
        incoming_bars
    )
    assert [row.symbol for row in committed_rows] == ["0007"]
    assert_tables_equal(
        read_bronze(spark, lake, OHLCV),
        bars(spark, *incoming_bars, make_bar("KEPT", "2025-06-06")),
    )
