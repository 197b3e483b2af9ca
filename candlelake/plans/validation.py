"""Validate Silver bars and quarantine the invalid ones."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from candlelake.datasets import BAR_VALUES, PRICES
from candlelake.functions.values import all_of, any_of, is_price
from candlelake.lake import Lake
from candlelake.sources.catalog import create_or_alter_view
from candlelake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

VALID_STATUS = "ok"

# The clean and quarantine tables are views over the two partitions of one stored table.
_VALIDATED_TABLE = "ohlcv_validated"
_OUTPUT_TABLES = ("ohlcv_clean", "ohlcv_quarantine")


def validation_status() -> Column:
    """Return a column with the first validation rule that a bar fails, or ``ok``."""
    is_within_range = all_of(
        col(name).between(col("low"), col("high")) for name in ("open", "close")
    )
    return (
        when(col("time").isNull(), "no_time")
        .when(any_of(col(name).isNull() for name in BAR_VALUES), "missing_value")
        .when(~all_of(is_price(col(name)) for name in PRICES), "bad_price")
        .when(~is_within_range, "bad_range")
        .when(col("volume") < 0, "negative_volume")
        .otherwise(VALID_STATUS)
    )


def quarantine_bars(bars_df: DataFrame, lake: Lake) -> list[str]:
    """Write valid bars to ``ohlcv_clean`` and invalid bars to ``ohlcv_quarantine``. Return the two table names.

    The tables are written in one pass and published atomically, so readers find each bar in exactly one of them.
    """
    clean_table, quarantine_table = _OUTPUT_TABLES
    destination = when(col("verdict") == VALID_STATUS, clean_table).otherwise(
        quarantine_table
    )
    routed_df = bars_df.withColumn("verdict", validation_status()).withColumn(
        "outlet", destination
    )
    validated_table = VersionedTable(bars_df.sparkSession, lake, _VALIDATED_TABLE)
    version = validated_table.stage(routed_df, ["outlet"], regroup=False)
    validated_table.publish(version)
    log.info(
        "Wrote %d bars to %s and %s",
        version.rows_written,
        clean_table,
        quarantine_table,
    )
    return _register_output_tables(validated_table, lake)


def register_validated_tables(spark: SparkSession, lake: Lake) -> None:
    """Register the clean and quarantine tables in this session's catalog, if the lake has them."""
    validated_table = VersionedTable(spark, lake, _VALIDATED_TABLE)
    if (version := validated_table.current()) is not None:
        validated_table.attach(version)
        _register_output_tables(validated_table, lake)


def _register_output_tables(validated_table: VersionedTable, lake: Lake) -> list[str]:
    columns = ", ".join(
        validated_table.spark.table(validated_table.name).drop("outlet").columns
    )
    view_names = [
        f"{lake.silver_namespace}.{output_table}" for output_table in _OUTPUT_TABLES
    ]
    for view_name, output_table in zip(view_names, _OUTPUT_TABLES):
        create_or_alter_view(
            validated_table.spark,
            view_name,
            f"SELECT {columns} FROM {validated_table.name} WHERE outlet = '{output_table}'",
        )
    return view_names
