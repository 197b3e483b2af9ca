"""Register lake folders in the Spark catalog. All tables are external, so no statement here modifies data.

Registration is idempotent: an object that is already registered is only described, and no DDL is issued.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from candlelake.datasets import DATASETS, Dataset
from candlelake.errors import UsageError
from candlelake.lake import Lake
from candlelake.session import tuned
from candlelake.sources import files
from candlelake.sources.bronze import list_archive_parts, date_folder, list_ingest_dates
from candlelake.sources.parquet import list_partition_folders, parse_partition_values
from candlelake.sources.small_files import NULL_PARTITION

# Table property that stores a Bronze table's ingest date count and latest ingest date as of its last sync.
_SYNCED_DATES_PROPERTY = "synced_dates"

_PARTITIONS_PER_STATEMENT = 1000

# During partition discovery, skip listing each partition's files just to gather size statistics.
_ADD_PARTITION_SETTINGS = {
    "spark.sql.hive.gatherFastStats": "false",
    "spark.sql.addPartitionInBatch.size": str(_PARTITIONS_PER_STATEMENT),
}


def create_namespace(spark: SparkSession, name: str, folder: str) -> None:
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(files.qualify_path(spark, folder))}"
        )


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> bool:
    """Register an external Parquet table at ``path``. Return True if it is new and therefore has no partitions yet."""
    if has_location(spark, name, path):
        return False
    drop_table_or_view(spark, name)
    if not files.exists(spark, path):
        files.make_folder(spark, path)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    location = _quote_literal(files.qualify_path(spark, path))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {location}"
    )
    return True


def add_partitions(
    spark: SparkSession, name: str, locations: Mapping[str, str]
) -> None:
    """Add missing partitions to a table. ``locations`` maps partition folder names, such as ``a=1/b=2``, to paths."""
    clauses = []
    for folder, location in locations.items():
        values = (
            f"{key} = {_quote_literal(text) if text else 'NULL'}"
            for key, text in parse_partition_values(folder).items()
        )
        clauses.append(
            f"PARTITION ({', '.join(values)}) LOCATION {_quote_literal(location)}"
        )
    for offset in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
        batch = clauses[offset : offset + _PARTITIONS_PER_STATEMENT]
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(batch)}")


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or update a view. An existing view is altered rather than replaced, so its name always resolves."""
    if (current_query := describe(spark, name).get("view_text")) is None:
        drop_table_or_view(spark, name)
    if current_query != query:
        spark.sql(f"{'ALTER' if current_query else 'CREATE'} VIEW {name} AS {query}")


def drop_table_or_view(spark: SparkSession, name: str) -> None:
    if metadata := describe(spark, name):
        spark.sql(f"DROP {'VIEW' if metadata['type'] == 'VIEW' else 'TABLE'} {name}")


def describe(spark: SparkSession, name: str) -> dict[str, Any]:
    """Return the catalog metadata of an external table or view, or an empty dict if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    if metadata["type"] not in ("EXTERNAL", "VIEW"):
        raise UsageError(
            f"{name} exists and is not an external table; give the lake other namespaces"
        )
    return metadata


def has_location(spark: SparkSession, name: str, path: str) -> bool:
    location = describe(spark, name).get("location", "")
    return files.qualify_path(spark, path) in (location, unquote(location))


def build_select_list(columns: Sequence[str], non_nullable: Collection[str]) -> str:
    """Build a view's SELECT list, restoring empty strings that partitioning made null in ``non_nullable`` columns."""
    return ", ".join(
        f"coalesce({name}, '') AS {name}" if name in non_nullable else name
        for name in columns
    )


def register_bronze(
    spark: SparkSession, lake: Lake, ingest_dates: Collection[str] | None = None
) -> None:
    """Register both Bronze tables and all their landed partitions in the catalog. Partitions are never dropped.

    If ``ingest_dates`` is given, partition listing for an already registered table covers only those and any new dates.
    """
    create_namespace(spark, lake.bronze_namespace, lake.path("bronze"))
    for dataset in DATASETS.values():
        _register_dataset(spark, lake, dataset, ingest_dates)


def sync_registered(
    spark: SparkSession, lake: Lake, dataset: Dataset, ingest_dates: Collection[str]
) -> None:
    """Sync the catalog after a load into ``ingest_dates``, if any of the dataset's tables is already registered."""
    name = lake.bronze_table(dataset)
    folder = lake.bronze_folder(dataset)
    locations = {name: folder, f"{name}_landed": folder}
    locations |= {
        f"{name}_{part.name}": part.path
        for part in list_archive_parts(spark, lake, dataset)
    }
    if any(has_location(spark, table, path) for table, path in locations.items()):
        _register_dataset(spark, lake, dataset, ingest_dates)


def _register_dataset(
    spark: SparkSession,
    lake: Lake,
    dataset: Dataset,
    changed_dates: Collection[str] | None,
) -> None:
    """Register the dataset's folder as a table, exposed through a view if there is an archive or an empty symbol."""
    name = lake.bronze_table(dataset)
    schema = dataset.bronze_schema
    folder = lake.bronze_folder(dataset)
    archive_parts = list_archive_parts(spark, lake, dataset)
    landed_dates = list_ingest_dates(spark, folder)
    is_view = bool(archive_parts) or has_location(spark, f"{name}_landed", folder)
    if not is_view and not _sync_partitions(
        spark, name, folder, dataset, landed_dates, changed_dates
    ):
        return
    queries = []
    for part in archive_parts:
        table = f"{name}_{part.name}"
        partition_by = ["ingest_date"] if list_ingest_dates(spark, part.path) else []
        if (
            register_table(spark, table, part.path, schema, partition_by)
            and partition_by
        ):
            spark.sql(f"MSCK REPAIR TABLE {table} ADD PARTITIONS")
        where_clause = (
            f" WHERE ingest_date NOT IN ({', '.join(map(_quote_literal, part.hidden))})"
            if part.hidden
            else ""
        )
        queries.append(f"SELECT {', '.join(schema.names)} FROM {table}{where_clause}")
    if landed_dates or not archive_parts:
        _sync_partitions(
            spark, f"{name}_landed", folder, dataset, landed_dates, changed_dates
        )
        queries.append(
            f"SELECT {build_select_list(schema.names, dataset.bronze_partition_by[1:])} FROM {name}_landed"
        )
    create_or_alter_view(spark, name, " UNION ALL ".join(queries))


def _sync_partitions(
    spark: SparkSession,
    table: str,
    folder: str,
    dataset: Dataset,
    landed_dates: list[str],
    changed_dates: Collection[str] | None,
) -> bool:
    """Register a Bronze table and add partitions for changed and new dates. Return True if any has an empty symbol."""
    register_table(
        spark, table, folder, dataset.bronze_schema, dataset.bronze_partition_by
    )
    synced_count, _, last_synced = (
        describe(spark, table)
        .get("table_properties", {})
        .get(_SYNCED_DATES_PROPERTY, "0")
        .partition(" ")
    )
    if changed_dates is None or sum(day <= last_synced for day in landed_dates) != int(
        synced_count
    ):
        changed_dates = landed_dates
    date_folders = [
        date_folder(day)
        for day in landed_dates
        if day in changed_dates or day > last_synced
    ]
    subpartition_by = dataset.bronze_partition_by[1:]
    root = files.qualify_path(spark, folder)
    sync_state = f"{len(landed_dates)} {max(landed_dates, default='')}"
    if date_folders and len(date_folders) == len(landed_dates):
        with tuned(spark, _ADD_PARTITION_SETTINGS):
            spark.sql(f"MSCK REPAIR TABLE {table} ADD PARTITIONS")
    else:
        for day in date_folders:
            partitions = (
                f"{day}/{name}".rstrip("/")
                for name in list_partition_folders(
                    spark, f"{folder}/{day}", subpartition_by
                )
            )
            add_partitions(
                spark, table, {name: f"{root}/{name}" for name in partitions}
            )
    if sync_state != f"{synced_count} {last_synced}":
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ({_SYNCED_DATES_PROPERTY} = {_quote_literal(sync_state)})"
        )
    spark.catalog.refreshTable(table)
    return any(
        files.exists(spark, f"{folder}/{day}/{name}={NULL_PARTITION}")
        for day in date_folders
        for name in subpartition_by
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"
