"""Exact streaming aggregates over duplicate and late data: bars from trades and error counts from manifests.

The streaming queries are stateless. Deduplicated facts are stored by day and bucket instead, and each micro-batch
recomputes the affected groups from them. Every fact is therefore counted exactly once, however late it arrives.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlelake.datasets import OHLCV
from candlelake.functions.intervals import period_start
from candlelake.functions.times import parse_date
from candlelake.lake import Lake
from candlelake.operators.joins import join_on_keys
from candlelake.plans.bars import filter_valid_trades, aggregate_trades
from candlelake.session import materialized
from candlelake.sources.manifests import (
    ERROR,
    OK,
    count_items,
    count_rate_limited_items,
    parse_valid_manifests,
)
from candlelake.sources.parquet import (
    create_empty_df,
    list_existing_subfolders,
    read_folder,
    write_folder,
)
from candlelake.sources.small_files import NULL_PARTITION
from candlelake.sources.versioned import VersionedFolder
from candlelake.streaming.runner import CATCH_UP, Pace, run

BUCKETS = 16
_LAYOUT = ("day", "bucket")


@dataclass(frozen=True)
class SummaryTable:
    """A streaming aggregate with one row per ``key``, backed by a fact table.

    Both are partitioned by the key's ``day`` and a hash bucket of its first column. Facts include the grouping key.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    day: Callable[[], Column]
    summarise: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession, lake: Lake) -> DataFrame:
        table = self._table(spark, lake)
        schema = StructType.fromDDL(self.columns)
        version = table.current()
        return (
            create_empty_df(spark, schema)
            if version is None
            else table.read(version).select(schema.names)
        )

    def follow(self, facts_df: DataFrame, lake: Lake, pace: Pace) -> StreamingQuery:
        def process_batch(batch_df: DataFrame) -> None:
            with materialized(self._placed(batch_df.distinct())) as incoming_df:
                self._update(incoming_df, lake)

        return run(facts_df, process_batch, lake.checkpoint(self.name), pace)

    def _update(self, incoming_df: DataFrame, lake: Lake) -> None:
        """Append new facts, then recompute and upsert every group in the batch. This operation is idempotent."""
        spark = incoming_df.sparkSession
        folder = lake.path("facts", self.name)
        partition_values = (
            incoming_df.select(*_LAYOUT)
            .distinct()
            .select(col("day").cast("string"), "bucket")
            .collect()
        )
        affected_partitions = [
            f"day={day or NULL_PARTITION}/bucket={bucket}"
            for day, bucket in partition_values
        ]

        def read_affected_facts() -> DataFrame:
            facts_df = read_folder(
                spark,
                folder,
                incoming_df.schema,
                list_existing_subfolders(spark, folder, affected_partitions),
            )
            return join_on_keys(
                facts_df,
                incoming_df.select(*self.key).distinct(),
                self.key,
                "left_semi",
            )

        if affected_partitions:
            new_facts_df = join_on_keys(
                incoming_df, read_affected_facts(), incoming_df.columns, "left_anti"
            )
            write_folder(new_facts_df, folder, _LAYOUT, self.key, mode="append")
            table = self._table(spark, lake)
            summary_df = self._placed(self.summarise(read_affected_facts()))
            if base := table.current():
                keys_df = incoming_df.select(*self.key, *_LAYOUT).distinct()
                table.publish(table.stage_changes(base, keys_df, summary_df, self.key))
            else:
                table.publish(table.stage(summary_df, _LAYOUT, self.key))

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "day": self.day(),
                "bucket": pmod(xxhash64(self.key[0]), BUCKETS).cast("int"),
            }
        )

    def _table(self, spark: SparkSession, lake: Lake) -> VersionedFolder:
        return VersionedFolder(spark, lake.path("summaries", self.name))


def _count_by_hour(documents: DataFrame) -> DataFrame:
    """Aggregate manifests by hour, taking each one's totals from its first exploded row to avoid double counting."""
    exploded_df = documents.select(
        "*", posexplode_outer("failed").alias("place", "symbol")
    )
    is_first = zeroifnull("place") == 0
    return exploded_df.groupBy("load_hour").agg(
        count_if(is_first).alias("batch_count"),
        *(
            F.sum(when(is_first, col(name))).alias(name)
            for name in ("attempts", "error_items", "quota_errors")
        ),
        count_distinct("symbol").alias("failed_symbols"),
    )


HOURLY_ERRORS = SummaryTable(
    "hourly_errors",
    """
    load_hour STRING, batch_count BIGINT, attempts BIGINT, error_items BIGINT, quota_errors BIGINT,
    failed_symbols BIGINT
    """,
    ("load_hour",),
    lambda: parse_date(col("load_hour").substr(1, 10)),
    _count_by_hour,
)


def build_tick_bars_table(interval: str) -> SummaryTable:
    def aggregate_to_bars(trades_df: DataFrame) -> DataFrame:
        return aggregate_trades(
            trades_df.withColumn("time", col("traded_at")), interval
        )

    schema_ddl = """
        symbol STRING, time TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE,
        volume BIGINT, trade_count BIGINT
    """
    name = f"tick_bars_{interval}"
    return SummaryTable(
        name,
        schema_ddl,
        ("symbol", "time"),
        lambda: col("time").cast("date"),
        aggregate_to_bars,
    )


def start_tick_bars_stream(
    ticks_df: DataFrame, lake: Lake, interval: str = "15m", pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Update the tick bars table from a stream of individual trades, deduplicating replayed trades."""
    time_columns = period_start(col("time"), interval).alias("time"), col("time").alias(
        "traded_at"
    )
    trades_df = filter_valid_trades(ticks_df).select(
        "symbol", *time_columns, "trade_id", "price", "volume"
    )
    return build_tick_bars_table(interval).follow(trades_df, lake, pace)


def start_ingest_errors_stream(
    manifest_files_df: DataFrame, lake: Lake, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Update ``HOURLY_ERRORS`` from a stream of ``(file_path, json_text)`` rows, skipping malformed manifests."""
    error_items = F.filter("items", lambda item: item["status"] == ERROR)
    manifests_df = parse_valid_manifests(manifest_files_df, OHLCV).select(
        col("created_at").substr(1, 13).alias("load_hour"),
        "file_path",
        count_items(OK, ERROR).alias("attempts"),
        count_items(ERROR).alias("error_items"),
        count_rate_limited_items().alias("quota_errors"),
        array_distinct(error_items["symbol"]).alias("failed"),
    )
    return HOURLY_ERRORS.follow(manifests_df, lake, pace)
