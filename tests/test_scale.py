"""Tests for the physical plan properties that performance at scale depends on."""

import re
import secrets
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    make_date,
    spark_partition_id,
    when,
    xxhash64,
)

from candlelake import OHLCV
from candlelake.metrics import queries as metrics
from candlelake.metrics.answers import query_metrics
from candlelake.operators.joins import join_on_keys, semi_join_with_pruning, salted_join
from candlelake.plans import queries as plans
from candlelake.plans.silver import replace_silver
from candlelake.session import overridden
from candlelake.sources.export import read_table
from candlelake.sources.parquet import read_folder, write_folder
from tests.rows import make_bar, get_data_file_mtimes, make_run, table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the AQE thresholds so a hot key in test data behaves like a multi-gigabyte one on a cluster.
SMALL_TASKS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 200).cast("string"))
    return spark.range(0, 300_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_bars_are_partially_deduplicated_before_shuffle(spark, awkward_export, plan_of):
    before_first_shuffle = plan_of(
        metrics.metrics_by_symbol(spark, awkward_export)
    ).rpartition("Exchange")[2]
    assert re.search("WindowGroupLimit.*Partial", before_first_shuffle)
    assert "_source" not in before_first_shuffle


def test_key_filters_are_pushed_down_but_value_filters_are_not(
    spark, awkward_export, plan_of
):
    pushed_filters = re.search(
        "PushedFilters: (.*), ReadSchema",
        plan_of(metrics.metrics_filtered(spark, awkward_export)),
    )[1]
    assert (
        "GreaterThanOrEqual(time" in pushed_filters
        and "EqualTo(symbol" in pushed_filters
        and "close" not in pushed_filters
    )


def test_symbol_filter_prunes_silver_partitions(spark, lake, plan_of):
    replace_silver(
        table(
            spark,
            "bronze_ohlcv",
            [make_bar("A", "2025-06-02"), make_bar("B", "2025-06-02")],
        ),
        lake,
        OHLCV,
    )
    symbol_filter = {"member": "Ohlcv.symbol", "operator": "equals", "values": ["A"]}
    plan = plan_of(
        query_metrics(
            spark, lake, {"measures": ["Ohlcv.totalVolume"], "filters": [symbol_filter]}
        )
    )
    assert (
        re.search(r"PartitionFilters: \[[^\]]*= A\)", plan)
        and "ReadSchema: struct<volume:bigint>" in plan
    )


def test_semi_join_on_few_months_prunes_partitions(spark, tmp_path, plan_of):
    months_df = spark.range(1, 13).withColumn(
        "month", make_date(lit(2025), "id", lit(1))
    )
    write_folder(months_df, str(tmp_path / "table"), ["month"])
    stored_df = read_folder(spark, str(tmp_path / "table"), months_df.schema)
    pruned_df = semi_join_with_pruning(stored_df, months_df.where("id <= 2"), ["month"])
    assert pruned_df.count() == 2 and re.search(
        r"PartitionFilters: \[month#\d+ IN", plan_of(pruned_df)
    )


def test_join_with_own_aggregate_splits_skewed_partition(spark, skewed, plan_of):
    with overridden(spark, NO_BROADCAST_CONF | SMALL_TASKS_CONF):
        joined_df = join_on_keys(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.toArrow()) == 300_000
    assert "skew=true" in plan_of(joined_df)


def test_salted_join_distributes_hot_key_across_tasks(spark, skewed):
    with overridden(spark, SMALL_TASKS_CONF):
        joined_df = salted_join(
            skewed.select("key").distinct(), skewed, "key", col("value")
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 30_000


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    with overridden(spark, SMALL_TASKS_CONF):
        assert write_folder(skewed, str(tmp_path / "table"), ["key"]) == 300_000
    assert len(get_data_file_mtimes(str(tmp_path / "table" / "key=hot"))) >= 4


def count_jobs(spark, action):
    job_group = secrets.token_hex(4)
    spark.sparkContext.setJobGroup(job_group, "counted")
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
