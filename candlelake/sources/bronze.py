"""The Bronze layer: raw provider rows plus lineage columns, in one overwritable partition per load.

In a lake with an archive, a landed partition shadows all archived rows of its ingest date. Call
``restore_archived_dates`` before writing only part of a date, as the ingest jobs do. To modify archived dates and keep
them compacted, call ``revise_archive``.
"""

import zlib
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from candlelake.datasets import Dataset
from candlelake.errors import UsageError
from candlelake.lake import Lake
from candlelake.sources import files
from candlelake.sources.parquet import (
    truncate_partitions,
    list_existing_subfolders,
    read_folder,
    read_merged_schema,
    write_folder,
)

_DATE_PARTITION_PREFIX = "ingest_date="


@dataclass(frozen=True)
class ArchivePart:
    """A table of archived rows. Reads exclude the ``hidden`` ingest dates, which newer data in the lake supersedes."""

    name: str
    path: str
    hidden: list[str]

    def still_counts(self) -> Column:
        return ~col("ingest_date").isin(self.hidden)


def read_bronze(
    spark: SparkSession,
    lake: Lake,
    dataset: Dataset,
    ingest_dates: Sequence[str] | None = None,
    extra_columns: Iterable[StructField] = (),
) -> DataFrame:
    """Read landed and archived Bronze data with the declared schema.

    With ``ingest_dates``, other partitions are pruned before file listing. ``extra_columns`` are additional raw
    columns to read; they follow the declared raw columns and are null in loads that lack them.
    """
    declared_fields = dataset.bronze_schema.fields
    num_raw_fields = len(dataset.raw_schema)
    schema = StructType(
        [
            *declared_fields[:num_raw_fields],
            *extra_columns,
            *declared_fields[num_raw_fields:],
        ]
    )
    folder = lake.bronze_folder(dataset)
    subfolders = (
        None
        if ingest_dates is None
        else list_existing_subfolders(
            spark, folder, list(map(date_folder, ingest_dates))
        )
    )
    bronze_df = restore_empty_symbols(
        read_folder(spark, folder, schema, subfolders), dataset
    )
    for part in list_archive_parts(spark, lake, dataset):
        bronze_df = bronze_df.union(
            read_folder(spark, part.path, schema).where(part.still_counts())
        )
    return (
        bronze_df
        if ingest_dates is None
        else bronze_df.where(col("ingest_date").isin(list(ingest_dates)))
    )


def restore_empty_symbols(landed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Restore empty-string symbols, which partition paths cannot represent and Spark reads back as null."""
    return landed_df.fillna("", list(dataset.bronze_partition_by[1:]))


def has_bronze(spark: SparkSession, lake: Lake, dataset: Dataset) -> bool:
    """Return whether the dataset has a Bronze folder or an archive table, even an empty one."""
    return find_archive_table(spark, lake, dataset) is not None or files.exists(
        spark, lake.bronze_folder(dataset)
    )


def read_bronze_with_merged_schema(
    spark: SparkSession, lake: Lake, dataset: Dataset
) -> DataFrame:
    """Read Bronze with the raw columns of all loads. Merging the schemas requires reading every file's footer."""
    table_paths = filter(
        None, (find_archive_table(spark, lake, dataset), lake.bronze_folder(dataset))
    )
    return read_bronze(
        spark,
        lake,
        dataset,
        extra_columns=_find_undeclared_columns(spark, dataset, table_paths),
    )


def _find_undeclared_columns(
    spark: SparkSession, dataset: Dataset, paths: Iterable[str]
) -> list[StructField]:
    fields_by_name = {
        field.name: field for path in paths for field in read_merged_schema(spark, path)
    }
    return [
        field
        for name, field in fields_by_name.items()
        if name not in dataset.bronze_schema.names
    ]


def find_archive_table(spark: SparkSession, lake: Lake, dataset: Dataset) -> str | None:
    """Return the path of the dataset's table in the lake's archive, or ``None`` if there is none."""
    if lake.archive is None:
        if archive_markers := files.list_folder(spark, _archive_markers_path(lake)):
            raise UsageError(
                f"part of this lake lies in an archive; name it: {', '.join(map(unquote, archive_markers))}"
            )
        return None
    if not files.exists(spark, lake.archive):
        raise UsageError(f"the archive {lake.archive} does not exist")
    path = archive_table_path(lake.archive, dataset)
    return path if files.exists(spark, path) else None


def record_archive_dependency(spark: SparkSession, lake: Lake) -> None:
    """Mark the lake as depending on its archive, so jobs run without an archive fail instead of losing history."""
    if lake.archive is not None and files.exists(spark, lake.archive):
        files.make_folder(
            spark,
            f"{_archive_markers_path(lake)}/{quote(files.qualify_path(spark, lake.archive), safe='')[:200]}",
        )


def _archive_markers_path(lake: Lake) -> str:
    return lake.path("bronze", "_archives")


def archive_table_path(archive_path: str, dataset: Dataset) -> str:
    return f"{archive_path.rstrip('/')}/bronze_{dataset.name}.parquet"


def date_folder(ingest_date: str) -> str:
    return _DATE_PARTITION_PREFIX + ingest_date


def list_ingest_dates(spark: SparkSession, folder: str) -> list[str]:
    """List the ingest dates that have a partition under ``folder``."""
    return [
        name.removeprefix(_DATE_PARTITION_PREFIX)
        for name in files.list_folder(spark, folder)
        if name.startswith(_DATE_PARTITION_PREFIX)
    ]


def list_archive_parts(
    spark: SparkSession, lake: Lake, dataset: Dataset
) -> list[ArchivePart]:
    """List the tables of archived rows. Per date, landed data shadows the revision, and both shadow the archive."""
    if (archive_table := find_archive_table(spark, lake, dataset)) is None:
        return []
    landed_dates = list_ingest_dates(spark, lake.bronze_folder(dataset))
    if (revision_path := find_latest_revision(spark, lake, dataset)) is None:
        return [ArchivePart("archived", archive_table, landed_dates)]
    superseded_dates = sorted({*landed_dates, *list_ingest_dates(spark, revision_path)})
    return [
        ArchivePart("archived", archive_table, superseded_dates),
        ArchivePart("revised", revision_path, landed_dates),
    ]


def find_latest_revision(
    spark: SparkSession, lake: Lake, dataset: Dataset
) -> str | None:
    """Return the path of the latest revision (the lake's own copy of modified archived dates), or ``None``."""
    if lake.archive is None:
        return None
    revisions_folder = _revisions_path(spark, lake, dataset)
    return (
        f"{revisions_folder}/{revision_numbers[-1]}"
        if (revision_numbers := files.list_folder(spark, revisions_folder))
        else None
    )


def _revisions_path(spark: SparkSession, lake: Lake, dataset: Dataset) -> str:
    archive_path_hash = zlib.crc32(files.qualify_path(spark, lake.archive).encode())
    return lake.path("bronze", "_revised", dataset.name, f"{archive_path_hash:08x}")


def revise_archive(
    bronze_df: DataFrame, lake: Lake, dataset: Dataset, ingest_dates: Collection[str]
) -> None:
    """Write a compacted revision that replaces the still-archived ``ingest_dates`` with their rows in ``bronze_df``.

    ``bronze_df`` must be the complete desired Bronze table, since a revision also rewrites the dates of the previous
    one. The revision is published atomically inside the lake; the archive itself is not modified.
    """
    spark = bronze_df.sparkSession
    landed_dates = set(list_ingest_dates(spark, lake.bronze_folder(dataset)))
    if lake.archive is None or landed_dates.issuperset(ingest_dates):
        return
    revisions_folder = _revisions_path(spark, lake, dataset)
    latest_revision = find_latest_revision(spark, lake, dataset)
    revised_dates = sorted(
        {
            *ingest_dates,
            *(list_ingest_dates(spark, latest_revision) if latest_revision else ()),
        }
        - landed_dates
    )
    revision_number = (
        int(latest_revision.rpartition("/")[2]) + 1 if latest_revision else 1
    )
    with files.working_folder(
        spark, lake.path("bronze", "_revising")
    ) as staging_folder:
        write_folder(
            bronze_df.where(col("ingest_date").isin(revised_dates)),
            f"{staging_folder}/rows",
            ["ingest_date"],
        )
        for ingest_date in revised_dates:
            files.make_folder(
                spark, f"{staging_folder}/rows/{date_folder(ingest_date)}"
            )
        files.make_folder(spark, revisions_folder)
        files.rename(
            spark,
            f"{staging_folder}/rows",
            f"{revisions_folder}/{revision_number:010d}",
        )


def restore_archived_dates(
    spark: SparkSession, lake: Lake, dataset: Dataset, ingest_dates: Sequence[str]
) -> None:
    """Copy ingest dates from the archive to the Bronze folder. Call this before partially updating a date.

    Each date is restored atomically, so an interrupted copy never hides archived rows. Other dates are unaffected.
    """
    archive_table = find_archive_table(spark, lake, dataset)
    folder = lake.bronze_folder(dataset)
    record_archive_dependency(spark, lake)
    if archive_table is None or not (
        dates_to_restore := set(ingest_dates) - set(list_ingest_dates(spark, folder))
    ):
        return
    source_paths = (
        [
            f"{archive_table}/{date_folder(ingest_date)}"
            for ingest_date in dates_to_restore
        ]
        if list_ingest_dates(spark, archive_table)
        else [archive_table]
    )
    archived_df = read_bronze(
        spark,
        lake,
        dataset,
        sorted(dates_to_restore),
        _find_undeclared_columns(spark, dataset, source_paths),
    )
    with files.working_folder(
        spark, lake.path("bronze", "_reopening")
    ) as staging_folder:
        write_folder(archived_df, staging_folder, dataset.bronze_partition_by)
        files.make_folder(spark, folder)
        for name in files.list_folder(spark, staging_folder):
            files.rename(spark, f"{staging_folder}/{name}", f"{folder}/{name}")


def append_bronze(df: DataFrame, lake: Lake, dataset: Dataset) -> int:
    """Append rows that already have lineage columns, such as exported rows. Return the number of rows written."""
    folder = lake.bronze_folder(dataset)
    return write_folder(
        _cast_to_schema(df, dataset), folder, dataset.bronze_partition_by, mode="append"
    )


def overwrite_bronze_partitions(df: DataFrame, lake: Lake, dataset: Dataset) -> int:
    """Overwrite only the partitions present in ``df``. Return the number of rows written."""
    folder = lake.bronze_folder(dataset)
    return write_folder(
        _cast_to_schema(df, dataset),
        folder,
        dataset.bronze_partition_by,
        mode="overwrite",
    )


def truncate_bronze_partitions(
    partitions_df: DataFrame, lake: Lake, dataset: Dataset
) -> None:
    """Truncate the given partitions, after a load for which the provider returned no rows."""
    truncate_partitions(
        partitions_df.select(*dataset.bronze_partition_by), lake.bronze_folder(dataset)
    )


def _cast_to_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast declared columns to their declared types, add missing raw columns as nulls, and pass others through.

    Without the cast, a load with integer prices would write files that the declared schema cannot read.
    """
    padded_df = df.withColumns(
        {name: lit(None) for name in dataset.raw_schema.names if name not in df.columns}
    )
    mismatched_fields = (
        field
        for field in dataset.bronze_schema
        if padded_df.schema[field.name].dataType != field.dataType
    )
    return padded_df.withColumns(
        {
            field.name: col(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
    )
