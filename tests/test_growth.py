"""Check that file counts, shuffles and task sizes of full Bronze scans stay bounded as data volume grows."""

import secrets
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, timestamp_add, when, xxhash64

from candlelake import OHLCV
from candlelake.audit.queries import source_disagreement
from candlelake.audit.reloads import compare_sources
from candlelake.learning.queries import score_suspect_bars
from candlelake.plans import queries as plans
from candlelake.plans.silver import stage_silver
from candlelake.session import bounded_sorts, overridden
from candlelake.sources.bronze import read_bronze
from candlelake.sources.versioned import VersionedTable
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.rows import make_bar, get_data_file_mtimes, table, write_export

SYMBOL_COUNT = 100
MARKET_BARS = [make_bar(f"S{index}", "2025-06-02") for index in range(SYMBOL_COUNT)]


@pytest.fixture
def market_export(tmp_path):
    return write_export(tmp_path / "market", bronze_ohlcv=MARKET_BARS)


def make_history_df(spark, row_count):
    """Generate bars across all symbols, with unique timestamps one second apart."""
    symbol = concat(lit("S"), (col("id") % SYMBOL_COUNT).cast("string"))
    cols = {
        "symbol": symbol,
        "time": timestamp_add("SECOND", "id", "time"),
        "volume": xxhash64("id"),
    }
    return (
        spark.range(row_count)
        .crossJoin(table(spark, "bronze_ohlcv", MARKET_BARS[:1]))
        .withColumns(cols)
        .drop("id")
    )


def capture_stages(spark, action):
    sc = spark.sparkContext
    group_id = secrets.token_hex(4)
    sc.setJobGroup(group_id, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        status_store.lastStageAttempt(stage)
        for stage in sorted(stage_ids)
        if tracker.getStageInfo(stage)
    ]


def count_shuffled_rows(spark, action):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return sum(
            stage.shuffleWriteRecords() for stage in capture_stages(spark, action)
        )


def test_retraction_does_not_write_one_file_per_symbol(
    spark, lake, tmp_path, monkeypatch
):
    retracted_bar = make_bar("S0", "2025-06-03", _source="FEEDB")
    lake = replace(
        lake,
        archive=write_export(
            tmp_path / "archive", bronze_ohlcv=[*MARKET_BARS, retracted_bar]
        ),
    )
    monkeypatch.setattr(plans, "working_lake", lambda *_: lake)
    assert to_sorted_rows(
        plans.retract_source(spark, lake.archive).select("symbol", "outcome")
    ) == [("S0", "removed")]
    assert_tables_equal(
        read_bronze(spark, lake, OHLCV), table(spark, "bronze_ohlcv", MARKET_BARS)
    )
    assert len(read_bronze(spark, lake, OHLCV).inputFiles()) == 2
    assert len(get_data_file_mtimes(lake.path("silver"))) < SYMBOL_COUNT / 4


def test_restarted_rebuild_does_not_write_one_file_per_symbol(
    spark, lake, market_export, monkeypatch
):
    monkeypatch.setattr(
        plans, "working_lake", lambda *_: replace(lake, archive=market_export)
    )
    assert plans.build_silver_restart(spark, market_export).count() == 2 * SYMBOL_COUNT
    assert len(get_data_file_mtimes(lake.path("silver"))) < SYMBOL_COUNT / 2


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory):
    """Return Bronze data larger than one input split, in a session configured to sort it in a single task."""
    path = str(tmp_path_factory.mktemp("long") / "bronze_ohlcv.parquet")
    writer = (
        make_history_df(spark, 120_000)
        .coalesce(1)
        .write.option("parquet.enable.dictionary", "false")
    )
    writer.option("parquet.block.size", 1 << 20).parquet(path, compression="none")
    session = spark.newSession()
    for key in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"):
        session.conf.set(key, "1")
    return session.read.parquet(path)


def test_sort_parallelism_scales_with_bronze_size(spark, lake, long_history):
    stages = capture_stages(spark, lambda: stage_silver(long_history, lake, OHLCV, ()))
    assert [
        stage.numCompleteTasks() for stage in stages if stage.numCompleteTasks()
    ] == [2, 2]
    assert (
        long_history.sparkSession.conf.get("spark.sql.files.maxPartitionBytes", None)
        is None
    )


def test_score_suspect_bars_uses_small_splits(spark, long_history):
    export_dir = long_history.inputFiles()[0].partition("/bronze_ohlcv.parquet")[0]
    assert (
        capture_stages(
            spark, lambda: score_suspect_bars(long_history.sparkSession, export_dir)
        )[0].numTasks()
        == 2
    )


def test_compare_sources_uses_small_splits(spark, long_history):
    assert (
        capture_stages(spark, lambda: compare_sources(long_history).collect())[
            0
        ].numTasks()
        == 2
    )


@pytest.fixture
def large_splits(long_history):
    """Yield the `long_history` session with 128 MB input splits, a common cluster default."""
    with overridden(
        long_history.sparkSession, {"spark.sql.files.maxPartitionBytes": "128m"}
    ):
        yield long_history.sparkSession
        assert (
            long_history.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
            == "128m"
        )


@pytest.fixture
def splits_per_build(long_history, monkeypatch):
    """Record how many input splits `long_history` would have under each Silver build's config."""
    split_counts = []
    original_stage = VersionedTable.stage

    def stage_spy(*args, **kwargs):
        split_counts.append(long_history.select("*").rdd.getNumPartitions())
        return original_stage(*args, **kwargs)

    monkeypatch.setattr(VersionedTable, "stage", stage_spy)
    return split_counts


def test_small_build_does_not_reduce_shuffle_partitions_of_concurrent_large_build(
    spark,
):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with bounded_sorts(spark.range(100, numPartitions=50)):
        with bounded_sorts(spark.range(100, numPartitions=10)):
            assert spark.conf.get(key) == "50"
        assert spark.conf.get(key) == "50"
    assert spark.conf.get(key, None) is None


def test_bounded_sorts_preserves_smaller_session_split_size(spark):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2m"}), bounded_sorts(
        spark.range(1)
    ):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "2m"


def test_compare_sources_overrides_large_session_split_size(
    spark, long_history, large_splits
):
    assert (
        capture_stages(spark, lambda: compare_sources(long_history).collect())[
            0
        ].numTasks()
        == 2
    )


# Per-task memory limit: enough to sort 500,000 bars, but not a quarter of `dense_export`.
TASK_MEGABYTES = 180
DENSE_BAR_COUNT = 3_000_000


@pytest.fixture(scope="module")
def dense_export(spark, tmp_path_factory):
    """Write skewed synthetic bars (half share one symbol) that compress enough to fit a quarter in one small split."""
    export_dir = tmp_path_factory.mktemp("dense")
    for path in Path(write_export(tmp_path_factory.mktemp("empty"))).iterdir():
        if path.name != "bronze_ohlcv.parquet":
            (export_dir / path.name).symlink_to(path)
    skewed_symbol = when(col("volume") < 0, "S0").otherwise(col("symbol"))
    bars_df = make_history_df(spark, DENSE_BAR_COUNT).withColumn(
        "symbol", skewed_symbol
    )
    bars_df.write.option("maxRecordsPerFile", 125_000).parquet(
        str(export_dir / "bronze_ohlcv.parquet")
    )
    return str(export_dir)


def measure_peak_task_memory(spark, query, export_dir):
    """Run a query with large partition sizes configured and return its rows and peak task memory in MB."""
    rows = []
    status_store = spark.sparkContext._jsc.sc().statusStore()
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    with overridden(spark, dict.fromkeys(size_keys, "128m")):
        stages = capture_stages(
            spark, lambda: rows.extend(query(spark, export_dir).collect())
        )
        assert [spark.conf.get(key) for key in size_keys] == ["128m", "128m"]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    task_lists = [
        status_store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for stage in stages
    ]
    metrics = [
        tasks.apply(index).taskMetrics().get()
        for tasks in task_lists
        for index in range(tasks.size())
    ]
    return rows, max(task.peakExecutionMemory() for task in metrics) / 1e6


def test_compare_sources_bounds_task_memory_on_highly_compressed_data(
    spark, dense_export
):
    def run_comparison(session, export_dir):
        feed_b_df = table(
            session,
            "bronze_ohlcv",
            [make_bar("S0", "2025-06-02", "2025-06-11", 11.0, _source="FEEDB")],
        )
        return compare_sources(
            session.read.parquet(f"{export_dir}/bronze_ohlcv.parquet").unionByName(
                feed_b_df
            )
        )

    rows, peak_memory_mb = measure_peak_task_memory(spark, run_comparison, dense_export)
    assert rows == [("S0", "FEEDA", "FEEDB", 1, 1, 1, 1.0)]
    assert peak_memory_mb < TASK_MEGABYTES


DISTINCT_BAR_COUNT = 1_000_000


@pytest.fixture(scope="module")
def one_row_group(spark, tmp_path_factory):
    """Write one Parquet row group of synthetic bars plus as many versions of the first bar from a second source."""
    export_dir = write_export(tmp_path_factory.mktemp("grouped"))
    bars_df = make_history_df(spark, DISTINCT_BAR_COUNT)
    hot_key = {"symbol": lit("S0"), "time": lit("2025-06-02").cast("timestamp_ntz")}
    versions_df = bars_df.withColumns(
        hot_key | {"_source": lit("FEEDB"), "close": lit(11.0)}
    )
    bars_df.union(versions_df).coalesce(1).write.parquet(
        f"{export_dir}/bronze_ohlcv.parquet", mode="overwrite"
    )
    return export_dir


def test_large_row_group_without_hot_key_is_shuffled_once_and_sorted_in_parallel(
    spark, lake, tmp_path
):
    row_count = 1_300_000
    path = str(tmp_path / "bronze")
    make_history_df(spark, row_count).coalesce(1).write.parquet(path)
    stages = capture_stages(
        spark, lambda: stage_silver(spark.read.parquet(path), lake, OHLCV, ())
    )
    shuffle_stages = [stage for stage in stages if stage.shuffleWriteRecords() > 100]
    assert [
        (stage.shuffleWriteRecords(), stage.peakExecutionMemory())
        for stage in shuffle_stages
    ] == [(row_count, 0)]
    assert (stages[-1].numCompleteTasks(), stages[-1].outputRecords()) == (4, row_count)


def test_source_disagreement_bounds_task_memory_on_large_row_group(
    spark, one_row_group
):
    rows, peak_memory_mb = measure_peak_task_memory(
        spark, source_disagreement, one_row_group
    )
    assert rows == [("S0", "FEEDA", "FEEDB", 1, 1, 1, 1.0)]
    assert peak_memory_mb < TASK_MEGABYTES
