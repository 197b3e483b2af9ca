"""Ranking operators: maximum row per key, top N per group, and global row numbers."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from candlelake.session import materialize


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``order_by`` columns of the maximum row for each key.

    Nulls sort lowest, and null keys are grouped together. Each task emits one candidate per key, so duplicate keys
    add almost no shuffle cost.
    """
    return top_per_group(
        df, keys, [desc_nulls_last(name) for name in order_by], 1
    ).select(*keys, *order_by)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle. Above it, the limit is first
    applied per input partition, so a skewed group still shuffles at most ``limit`` rows from each partition.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_share", spark_partition_id())
        df = _rank_and_limit(
            with_partition_id, [*keys, "_share"], order_by, limit
        ).drop("_share", "place")
    return _rank_and_limit(df, keys, order_by, limit)


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without shuffling all rows to a single partition.

    Rows are range-partitioned, then sorted and numbered within each partition. Only per-partition statistics are
    collected to the driver to compute the offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    numbered = materialize(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    partition_ids, min_ids, row_counts = (
        np.array(partition_stats, np.int64).reshape(-1, 3).T
    )
    offsets = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    offsets[partition_ids] = 1 + np.cumsum(row_counts) - row_counts - min_ids
    return numbered.withColumn(
        output_col, col(output_col) + lit(offsets)[col("_range")]
    ).drop("_range")
