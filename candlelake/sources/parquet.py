"""Read and write partitioned Parquet folders."""

from collections.abc import Sequence
from typing import Literal
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from candlelake.session import batched_listing, tuned
from candlelake.sources import files, small_files
from candlelake.sources.small_files import NULL_PARTITION

# By default, a file stream skips files a week older than the newest it has seen, which could exclude restored files.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "1000000d"}

# Per-file overhead dominates when writing small partitions, so spread the write across all cores.
_MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

# On a mounted disk, Hadoop writes a checksum sidecar for every file, although Parquet pages have their own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    subfolders: Sequence[str] | None = None,
) -> DataFrame:
    """Read a folder or selected partitions. A missing folder yields no rows, but any given ``subfolders`` must exist.

    The schema also applies to partition columns, so a symbol such as ``0007`` remains a string.
    """
    paths = [
        f"{path}/{name}"
        for name in (
            list_existing_subfolders(spark, path, [""])
            if subfolders is None
            else subfolders
        )
    ]
    if not paths:
        return create_empty_df(spark, schema)
    options = {} if subfolders is None else {"basePath": path}
    with batched_listing(spark):
        return (
            spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .to(schema.toNullable())
        )


def list_existing_subfolders(
    spark: SparkSession, path: str, subfolders: Sequence[str]
) -> list[str]:
    return [name for name in subfolders if files.exists(spark, f"{path}/{name}")]


def list_partition_folders(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> list[str]:
    """List the partition folders under a path, such as ``a=1/b=2``. Return ``[""]`` if ``partition_by`` is empty."""
    if not partition_by:
        return [""]
    top_level_folders = (
        name
        for name in files.list_folder(spark, path)
        if name.startswith(f"{partition_by[0]}=")
    )
    subpartition_by = partition_by[1:]
    partitions = (
        f"{name}/{subpath}"
        for name in top_level_folders
        for subpath in list_partition_folders(spark, f"{path}/{name}", subpartition_by)
    )
    return [name.rstrip("/") for name in partitions]


def parse_partition_values(folder: str) -> dict[str, str]:
    """Parse a partition folder name into string values keyed by column. Nulls become empty strings."""
    parts = (part.partition("=") for part in folder.split("/") if part)
    return {
        column: "" if value == NULL_PARTITION else unquote(value)
        for column, _, value in parts
    }


def read_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Return the merged schema of all files under a path, or an empty schema if it is missing or has no files."""
    try:
        with batched_listing(spark):
            return spark.read.parquet(
                path, mergeSchema=True, recursiveFileLookup=True
            ).schema
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return StructType()


def write_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    mode: Literal["error", "append", "overwrite"] = "error",
    regroup: bool = True,
) -> int:
    """Write Snappy-compressed Parquet and return the row count observed during the write.

    ``overwrite`` is dynamic: it replaces only the partitions that receive rows, and only after all tasks succeed.
    ``regroup`` rebalances the data so a small partition becomes one file and a skewed one is split across tasks.
    Disable it when there are so few partitions that every task can write to all of them.
    """
    if mode == "overwrite" and not partition_by:
        raise ValueError(
            "only partitions can be overwritten; write a whole table to a new folder"
        )
    if partition_by and regroup:
        rows = rows.hint("rebalance", *partition_by)
        use_spark_writer = mode == "error" and files.exists(rows.sparkSession, path)
        if (
            "symbol" in partition_by
            and not use_spark_writer
            and small_files.supports_staged_write(rows, path, partition_by)
        ):
            return _write_by_symbol(rows, path, partition_by, sort_by, mode)
    return _write(rows, path, partition_by, sort_by, mode, regroup)


def _write_by_symbol(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    mode: str,
) -> int:
    """Stage and commit high-cardinality symbol partitions. Spark's own writer handles overwrites of existing ones."""
    spark = rows.sparkSession
    sorted_rows = rows.sortWithinPartitions(*dict.fromkeys([*partition_by, *sort_by]))
    with files.working_folder(spark, path, hidden=True) as staging_folder:
        files.make_folder(spark, staging_folder)
        with tuned(spark, _MAX_PARALLELISM_CONF):
            attempts = small_files.write_staged_files(
                sorted_rows,
                staging_folder,
                partition_by,
                path if mode == "overwrite" else None,
            )
        if replacement_paths := [
            f"file:{attempt.set_aside}" for attempt in attempts if attempt.set_aside
        ]:
            replacements = (
                spark.read.schema(rows.schema)
                .parquet(*replacement_paths)
                .hint("rebalance", *partition_by)
            )
            _write(replacements, path, partition_by, sort_by, mode, regroup=True)
        small_files.commit_staged_files(
            spark, attempts, path, beside_others=mode == "append"
        )
    spark.catalog.refreshByPath(path)
    return sum(attempt.row_count for attempt in attempts)


def _write(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    mode: str,
    regroup: bool,
) -> int:
    observation = Observation()
    rows = rows.observe(observation, count("*").alias("rows"))
    if sort_by:
        rows = rows.sortWithinPartitions(*dict.fromkeys([*partition_by, *sort_by]))
    with tuned(
        rows.sparkSession, _MAX_PARALLELISM_CONF if partition_by and regroup else {}
    ):
        _writer(rows, path, partition_by, mode).parquet(path, compression="snappy")
    return observation.get["rows"]


def count_rows(rows: DataFrame) -> int:
    """Count rows during the scan, avoiding the shuffle and second job that an aggregation requires."""
    observation = Observation()
    rows.select().observe(observation, count("*").alias("rows")).write.format(
        "noop"
    ).mode("append").save()
    return observation.get["rows"]


def truncate_partitions(partitions: DataFrame, path: str) -> None:
    """Truncate the partitions listed in ``partitions`` in a single job.

    A dynamic overwrite only affects partitions that receive a row, so each one is overwritten with a marker file.
    The marker's name starts with an underscore, so readers ignore it.
    """
    markers = partitions.distinct().withColumn("emptied", lit(True))
    writer = _writer(markers, path, partitions.columns, "overwrite").option(
        "mapreduce.output.basename", "_emptied"
    )
    with tuned(partitions.sparkSession, _MAX_PARALLELISM_CONF):
        writer.json(path)


def _writer(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> DataFrameWriter:
    options = _NO_CHECKSUM_OPTIONS if files.is_mounted(rows.sparkSession, path) else {}
    return (
        rows.write.mode(mode)
        .partitionBy(*partition_by)
        .options(partitionOverwriteMode="dynamic", **options)
    )
