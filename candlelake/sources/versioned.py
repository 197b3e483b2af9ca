"""Versioned tables that support full and per-partition overwrites without disrupting concurrent readers."""

import json
import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.types import StringType, StructType

from candlelake.errors import UsageError
from candlelake.lake import Lake
from candlelake.operators.joins import sparse_left_join
from candlelake.sources import catalog, files
from candlelake.sources.parquet import (
    count_rows,
    list_partition_folders,
    parse_partition_values,
    read_folder,
    write_folder,
)

MIN_BUCKETS = 16


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``partitions`` maps each partition folder to the label of the version that wrote it.

    ``buckets`` is the number of buckets for a hash-based partition column.
    """

    number: int
    label: str
    columns: str
    partition_by: list[str]
    partitions: dict[str, str]
    rows_written: int
    made_from: int | None = None
    buckets: int = MIN_BUCKETS

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def text_partition_columns(self) -> list[str]:
        """String partition columns. They must not contain nulls, as Spark writes empty strings to the null partition."""
        return [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that match ``rows`` on whichever partition columns it contains."""
        available_columns = [name for name in self.partition_by if name in rows.columns]
        values_df = rows.select(
            *(coalesce(col(name).cast("string"), lit("")) for name in available_columns)
        )
        target_values = set(map(tuple, values_df.distinct().collect()))
        return [
            folder
            for folder in self.partitions
            if tuple(map(parse_partition_values(folder).get, available_columns))
            in target_values
        ]


class VersionedFolder:
    """A versioned Parquet table with immutable data files.

    Each version writes its partitions to a new folder and becomes visible only once its commit record exists under
    ``_published``. A job that stops before committing leaves an orphaned folder that is never read. Concurrency is
    optimistic: if two jobs start from the same version, the second to publish fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.name = spark, folder
        self._folder = folder
        self._records = f"{folder}/_published"

    def read(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read all or selected partitions of a version, without listing any other folders."""
        selected_partitions = version.partitions if partitions is None else partitions
        df = read_folder(
            self.spark,
            self._folder,
            version.schema,
            [_partition_path(version, name) for name in selected_partitions],
        )
        return df.fillna("", version.text_partition_columns)

    def stage(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        regroup: bool = True,
        base: Version | None = None,
        replacing: Collection[str] = (),
    ) -> Version:
        """Write a new, unpublished version that inherits the partitions of ``base`` except those being replaced."""
        previous = base or self.current()
        label = f"version={secrets.token_hex(8)}"
        rows_written = write_folder(
            rows, f"{self._folder}/{label}", partition_by, sort_by, regroup=regroup
        )
        inherited_partitions = (
            {name: base.partitions[name] for name in base.partitions.keys() - replacing}
            if base
            else {}
        )
        new_partitions = dict.fromkeys(
            list_partition_folders(self.spark, f"{self._folder}/{label}", partition_by),
            label,
        )
        number = previous.number + 1 if previous else 1
        return Version(
            number,
            label,
            rows.schema.toNullable().toDDL(),
            list(partition_by),
            inherited_partitions | new_partitions,
            rows_written,
        )

    def stage_changes(
        self,
        base: Version,
        keys_df: DataFrame,
        rows: DataFrame,
        key_columns: Sequence[str],
    ) -> Version:
        """Stage ``base`` with the records matching ``keys_df`` replaced by ``rows``, rewriting those keys' partitions."""
        affected_partitions = base.partitions_of(keys_df)
        partition_columns = [
            name
            for name in base.partition_by
            if name in keys_df.columns and name not in key_columns
        ]
        changed_keys_df = keys_df.select(
            *key_columns, *partition_columns, lit(True).alias("_changed")
        )
        flagged_df = sparse_left_join(
            self.read(base, affected_partitions),
            changed_keys_df,
            [*key_columns, *partition_columns],
            [key_columns[0], *partition_columns],
        )
        unchanged_df = flagged_df.where(isnull("_changed")).drop("_changed")
        merged_df = unchanged_df.union(rows.select(unchanged_df.columns))
        return replace(
            self.stage(
                merged_df,
                base.partition_by,
                key_columns,
                base=base,
                replacing=affected_partitions,
            ),
            buckets=base.buckets,
        )

    def publish(self, version: Version) -> None:
        """Commit a staged version, making it visible to readers."""
        files.write_bytes(
            self.spark,
            self._record(version.number),
            json.dumps(asdict(version)).encode(),
        )

    def current(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        commit_files = files.list_folder(self.spark, self._records)
        return (
            self.numbered(int(commit_files[-1].removesuffix(".json")))
            if commit_files
            else None
        )

    def published(self) -> Version:
        """Return the latest published version, raising ``UsageError`` if there is none."""
        if (version := self.current()) is None:
            raise UsageError(f"{self.name} has not been built yet")
        return version

    def numbered(self, number: int) -> Version:
        return Version(**json.loads(files.read_bytes(self.spark, self._record(number))))

    def unused_folders(self) -> list[str]:
        """List the folders that the current version does not reference, for cleanup by a retention policy."""
        current, unused_paths = self.current(), []
        for label in files.list_folder(self.spark, self._folder):
            path = f"{self._folder}/{label}"
            if current is None or label not in current.partitions.values():
                unused_paths.append(path)
            else:
                stored_partitions = list_partition_folders(
                    self.spark, path, current.partition_by
                )
                unused_paths += [
                    f"{path}/{name}"
                    for name in stored_partitions
                    if current.partitions.get(name) != label
                ]
        return unused_paths

    def _record(self, number: int) -> str:
        return f"{self._records}/{number:010d}.json"


def _partition_path(version: Version, partition: str) -> str:
    return f"{version.partitions[partition]}/{partition}"


class VersionedTable(VersionedFolder):
    """A Silver table exposed in the catalog as a view over its latest published version."""

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        name: str,
        visible_columns: Sequence[str] | None = None,
    ):
        super().__init__(spark, lake.path("silver", name))
        self.name = f"{lake.silver_namespace}.{name}"
        self._lake = lake
        self._visible_columns = visible_columns

    def publish(self, version: Version) -> None:
        """Validate a staged version's row count, commit it and point the view at it.

        The previous version stays in the catalog for in-flight queries.
        """
        path = f"{self._folder}/{version.label}"
        row_count = count_rows(read_folder(self.spark, path, version.schema))
        if row_count != version.rows_written:
            raise RuntimeError(
                f"{path} holds {row_count} rows instead of {version.rows_written}"
            )
        super().publish(version)
        self.attach(version)
        if version.number > 2:
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self._stored_name(self.numbered(version.number - 2))}"
            )

    def attach(self, version: Version) -> None:
        """Register a version in this session's catalog and point the view at it, unless it already points there."""
        external_table = self._stored_name(version)
        select_list = catalog.build_select_list(
            self._visible_columns or version.schema.names,
            version.text_partition_columns,
        )
        query = f"SELECT {select_list} FROM {external_table}"
        if catalog.describe(self.spark, self.name).get("view_text") != query:
            catalog.create_namespace(
                self.spark, self._lake.silver_namespace, self._lake.path("silver")
            )
            path = f"{self._folder}/{version.label}"
            catalog.register_table(
                self.spark, external_table, path, version.schema, version.partition_by
            )
            catalog.add_partitions(self.spark, external_table, self._locations(version))
            catalog.create_or_alter_view(self.spark, self.name, query)

    def _locations(self, version: Version) -> Mapping[str, str]:
        folder = files.qualify_path(self.spark, self._folder)
        return {
            name: f"{folder}/{_partition_path(version, name)}"
            for name in version.partitions
            if name
        }

    def _stored_name(self, version: Version) -> str:
        """Return the name of the external table over a version's folders."""
        return f"{self.name}_v{version.label.removeprefix('version=')}"
