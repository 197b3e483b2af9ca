"""Corpus-wide lookups that avoid shuffling documents.

Documents are stored in *blocks* of bounded size. A block sends each distinct lookup key once to the key's hash
*bucket*, which sends back the result. A bucket therefore receives a word or passage at most once per block, however
frequent it is. Items exchanged between a block and a bucket are batched into one *message*: a row of lists, which is
much cheaper than one row per item.
"""

import secrets
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from candlelake.llm.arrays import Rows, list_array, run_starts
from candlelake.session import new_scratch_folder


def numbered(blocks: Iterable[Rows]) -> Iterator[tuple[int, Rows]]:
    """Enumerate the current task's blocks with ids that are unique across tasks."""
    return enumerate(blocks, TaskContext.get().partitionId() << 24)


def write_bucketed_by_block(df: DataFrame) -> DataFrame:
    """Write rows to a scratch table in the shared folder that can be grouped by ``block`` without a shuffle.

    Spark reads bucketing metadata only from the catalog, so the table stays registered until it has been resolved.
    """
    spark = df.sparkSession
    table_name = f"blocks_{secrets.token_hex(8)}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = df.write.bucketBy(
        min(int(spark.conf.get(key)) for key in limit_keys), "block"
    )
    # Texts and slots have high cardinality, so Parquet dictionary encoding would only hurt compression.
    writer = writer.option("parquet.enable.dictionary", False)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=f"{new_scratch_folder(spark)}/blocks",
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def cogroup_with_texts(
    texts: DataFrame, messages: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block's texts and messages. Texts are sorted by ``row``, the order positions refer to."""
    cogrouped = texts.groupBy("block").cogroup(messages.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block_texts, block_messages: func(
            block_texts.sort_by("row"), block_messages
        ),
        schema,
    )


def pack_messages(
    items: dict[str, pa.Array | np.ndarray], key_column: str, **labels: int
) -> pa.Table:
    """Group items into one row of lists per ``key_column`` value, preserving order and adding constant ``labels``."""
    rows = pa.table(items).sort_by(key_column)
    keys = rows[key_column].to_numpy()
    starts = run_starts(keys)
    list_columns = {
        name: list_array(rows[name], np.append(starts, len(rows)))
        for name in items
        if name != key_column
    }
    constants = {name: np.full(len(starts), value) for name, value in labels.items()}
    return pa.table({**constants, key_column: keys[starts], **list_columns})


def unpack_messages(messages: pa.Table) -> pa.Table:
    """Explode messages into one row per item, repeating the key and labels. Null lists produce no rows."""
    list_columns = [
        field.name for field in messages.schema if pa.types.is_list(field.type)
    ]
    parent_indices = np.repeat(
        np.arange(len(messages)),
        pc.list_value_length(messages[list_columns[0]]).fill_null(0).to_numpy(),
    )
    columns = zip(messages.column_names, messages.columns)
    return pa.table(
        {
            name: (
                pc.list_flatten(column)
                if name in list_columns
                else column.take(parent_indices)
            )
            for name, column in columns
        }
    )
