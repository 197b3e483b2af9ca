"""Write large numbers of small partitions to a mounted disk.

On such disks, Hadoop spawns a process to set permissions on every file and folder, and the driver then moves them
serially. This takes far longer than writing a few rows, so here Spark groups the rows and its tasks write and move
the files directly.
"""

import os
import re
import secrets
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, Row, SparkSession

from candlelake.session import ship_package
from candlelake.sources import files

# The value Spark uses in partition folder names for both nulls and empty strings.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters that Spark escapes in partition folder names.
_RESERVED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Types that read back identically whether written by Arrow or Spark.
_SUPPORTED_TYPES = {
    "string",
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp_ntz",
}

_ROW_GROUP_BYTES = 32 << 20
_FILE_OPTIONS = {
    "compression": "snappy",
    "write_page_checksum": True,
    "store_schema": False,
}

# Up to this many folders, moving them on the driver is faster than starting a Spark job.
_WORTH_A_JOB = 1000


def supports_staged_write(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> bool:
    """Check the requirements for a staged write: supported types, string partition columns and a mounted disk."""
    dtypes = dict(rows.dtypes)
    is_supported_schema = _SUPPORTED_TYPES.issuperset(dtypes.values()) and len(
        partition_by
    ) < len(dtypes) == len(rows.columns)
    has_string_partitions = all(dtypes.get(name) == "string" for name in partition_by)
    return (
        is_supported_schema
        and has_string_partitions
        and files.is_mounted(rows.sparkSession, path)
    )


def write_staged_files(
    rows: DataFrame,
    drafts: str,
    partition_by: Sequence[str],
    replacing: str | None = None,
) -> list[Row]:
    """Stage rows under ``drafts``, in one folder per task attempt. The rows must be sorted by partition.

    Returns the ``folder``, ``partitions`` and ``row_count`` of each successful attempt. Partitions that already exist
    in the table at ``replacing`` get no staging folder; their rows, if any, go to one ``set_aside`` file per attempt.
    """
    spark = rows.sparkSession
    ship_package(spark)
    local_paths = _to_local_path(spark, drafts), replacing and _to_local_path(
        spark, replacing
    )
    write_task = partial(
        _write_attempt, *local_paths, list(partition_by), secrets.token_hex(8)
    )
    return rows.mapInArrow(
        write_task,
        "folder STRING, partitions BIGINT, row_count BIGINT, set_aside STRING",
    ).collect()


def commit_staged_files(
    spark: SparkSession, attempts: Sequence[Row], path: str, beside_others: bool
) -> None:
    """Move staged files into a table. Fail on a concurrent write to the same partition unless ``beside_others``."""
    folders = [attempt.folder for attempt in attempts]
    move = partial(_move_into, _to_local_path(spark, path), beside_others)
    if sum(attempt.partitions for attempt in attempts) > _WORTH_A_JOB:
        spark.sparkContext.parallelize(folders, len(folders)).foreach(move)
    else:
        for folder in folders:
            move(folder)


def _to_local_path(spark: SparkSession, path: str) -> str:
    return files.qualify_path(spark, path).removeprefix("file:")


def _write_attempt(
    drafts: str,
    replacing: str | None,
    partition_by: list[str],
    label: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    folder = f"{drafts}/{secrets.token_hex(8)}"
    partition_count = 0
    row_count = 0
    replacement_writer = None
    os.makedirs(folder)
    for partition, slices in groupby(
        _split_by_partition(batches, partition_by), itemgetter(0)
    ):
        partition_count += 1
        is_replacement = replacing and os.path.exists(f"{replacing}/{partition}")
        partition_writer = None
        file_path = (
            f"{folder}/{partition}/part-{label}-{secrets.token_hex(8)}.snappy.parquet"
        )
        for row_group in _iter_row_groups(map(itemgetter(1), slices)):
            row_count += row_group.num_rows
            if is_replacement:
                replacement_writer = _write_row_group(
                    row_group, replacement_writer, f"{folder}.parquet"
                )
            else:
                partition_writer = _write_row_group(
                    row_group.drop_columns(partition_by), partition_writer, file_path
                )
        if partition_writer:
            partition_writer.close()
    if replacement_writer:
        replacement_writer.close()
    if row_count:
        attempt = {
            "folder": [folder],
            "partitions": [partition_count],
            "row_count": [row_count],
        }
        yield pa.record_batch(
            attempt
            | {
                "set_aside": pa.array(
                    [replacement_writer and replacement_writer.where], pa.string()
                )
            }
        )


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], partition_by: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries and yield each slice with its partition folder name."""
    for batch in batches:
        boundaries = {
            end
            for name in partition_by
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(boundaries)]):
            segments = (
                f"{name}={_escape_partition_value(batch[name][start].as_py())}"
                for name in partition_by
            )
            yield "/".join(segments), batch.slice(start, end - start)


def _escape_partition_value(value: str | None) -> str:
    return (
        _RESERVED_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
        if value
        else NULL_PARTITION
    )


def _iter_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into row groups of bounded size, so a skewed partition is never fully held in memory."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
    yield pa.Table.from_batches(buffer)


def _write_row_group(
    rows: pa.Table, writer: pq.ParquetWriter | None, path: str
) -> pq.ParquetWriter:
    """Append a row group to a file, opening the writer on first use."""
    if writer is None:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        # Arrow omits NaN from min/max statistics, but Spark treats NaN as the largest value, so filters would miss it.
        stats_columns = [
            field.name for field in rows.schema if not pa.types.is_floating(field.type)
        ]
        writer = pq.ParquetWriter(
            path,
            rows.schema,
            LocalFileSystem(),
            write_statistics=stats_columns,
            **_FILE_OPTIONS,
        )
    writer.write_table(rows)
    return writer


def _move_into(path: str, beside_others: bool, folder: str) -> None:
    """Move a folder's contents into ``path``, with one rename per new subfolder. A retry moves only what remains."""
    for entry in list(os.scandir(folder)):
        target = f"{path}/{entry.name}"
        if entry.is_file() and not beside_others:
            write_prefix = entry.name.rpartition("-")[0]
            if not all(name.startswith(write_prefix) for name in os.listdir(path)):
                raise FileExistsError(f"another job has written {path} in the meantime")
        try:
            os.rename(entry.path, target)
        except OSError:
            if not os.path.isdir(target):
                raise
            _move_into(target, beside_others, entry.path)
