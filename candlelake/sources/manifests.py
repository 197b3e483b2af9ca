"""Read and write manifests: JSON audit documents that record each batch's parameters and per-symbol results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    json_array_length,
    lit,
    lower,
    posexplode,
    struct,
    substring_index,
    to_json,
    when,
)

from candlelake.datasets import DATASETS, MANIFEST_FILE_SCHEMA, Dataset
from candlelake.lake import Lake
from candlelake.session import batched_listing
from candlelake.sources import files
from candlelake.sources.parquet import NO_FILE_AGE_LIMIT_OPTIONS, create_empty_df
from candlelake.sources.task_folder import TaskFolder

OK, SKIPPED, ERROR = "ok", "skipped", "error"

# Placeholder symbol for the single item in a listing batch.
ALL_SYMBOLS = "__all__"

# Substring that identifies a rate limit error in a provider's message.
RATE_LIMIT_MARKER = "rate limit"

DOCUMENT_SCHEMA = """
    dataset STRING,
    batch_id STRING,
    created_at STRING,
    params STRUCT<
        start: STRING, `end`: STRING, `interval`: STRING, source: STRING, sleep_seconds: DOUBLE, ingest_date: STRING
    >,
    summary STRUCT<total: BIGINT, ok: BIGINT, error: BIGINT, `rows`: BIGINT>,
    items ARRAY<STRUCT<symbol: STRING, `rows`: BIGINT, status: STRING, error: STRING>>
"""


def write_manifests(
    batches: DataFrame, items: DataFrame, lake: Lake, dataset: Dataset
) -> None:
    """Write ``BATCH.json`` for every batch, including batches with no items.

    ``batches`` has ``batch_id``, ``created_at`` and the struct ``params``. ``items`` has ``batch_id``, ``pos``,
    ``symbol``, ``status``, ``row_count`` and ``error_text``. The executors stream the sorted items into the files and
    compute the summary incrementally, so a batch of any size produces one document without being held in memory.
    """
    folder = TaskFolder(batches.sparkSession, lake.manifest_folder(dataset))

    def write_partition(rows: Iterator[Row]) -> None:
        for batch_id, batch_rows in groupby(rows, attrgetter("batch_id")):
            with folder.writing(f"{batch_id}.json") as stream:
                for chunk in _iter_manifest_json(batch_rows):
                    stream.write(chunk.encode())

    def to_json_column(*fields: Column | str) -> Column:
        return to_json(struct(*fields), {"ignoreNullFields": "true"}).alias("text")

    header_json = to_json_column(
        lit(dataset.name).alias("dataset"), "batch_id", "created_at", "params"
    )
    headers = batches.select("batch_id", header_json)
    item_json = to_json_column(
        "symbol",
        col("row_count").alias("rows"),
        "status",
        col("error_text").alias("error"),
    )
    lines = items.select(
        "batch_id", "pos", "status", "row_count", item_json
    ).unionByName(headers, allowMissingColumns=True)
    lines.repartition("batch_id").sortWithinPartitions(
        "batch_id", asc_nulls_first("pos")
    ).foreachPartition(write_partition)


def _iter_manifest_json(rows: Iterator[Row]) -> Iterator[str]:
    """Yield a manifest's JSON in chunks, given a header row followed by one row per item."""
    yield f'{next(rows).text.removesuffix("}")},\n "items": ['
    summary = Counter()
    for item in rows:
        yield f"{',' if summary else ''}\n  {item.text}"
        summary.update({"total": 1, item.status: 1, "rows": item.row_count or 0})
    totals = {name: summary[name] for name in ("total", OK, ERROR, "rows")}
    yield f'\n ],\n "summary": {json.dumps(totals)}}}\n'


def read_manifest_files(
    spark: SparkSession, lake: Lake, datasets: Iterable[Dataset] = DATASETS.values()
) -> DataFrame:
    """Read the lake's manifests, including empty files, as ``(file_path, json_text)`` with paths relative to Bronze."""
    manifest_files = create_empty_df(spark, MANIFEST_FILE_SCHEMA)
    for folder in map(lake.manifest_folder, datasets):
        if files.exists(spark, folder):
            with batched_listing(spark):
                text_df = spark.read.text(folder, wholetext=True)
            manifest_files = manifest_files.union(_with_file_path(text_df)).union(
                _find_empty_files(spark, folder)
            )
    return manifest_files


def _find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List empty files in a separate task, because Spark's readers skip them."""
    manifest_folder = TaskFolder(spark, folder)

    def list_empty_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "path": pa.array(
                    [f"{folder}/{name}" for name in manifest_folder.empty_files()],
                    pa.string(),
                )
            }
        )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_empty_files, "path STRING")
        .select(_relative_path(col("path")), lit(""))
    )


def stream_manifest_files(
    spark: SparkSession, lake: Lake, dataset: Dataset
) -> DataFrame:
    """Read a dataset's manifests as a stream of ``(file_path, json_text)``."""
    files.make_folder(spark, lake.manifest_folder(dataset))
    reader = spark.readStream.schema("value STRING").options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return _with_file_path(reader.text(lake.manifest_folder(dataset), wholetext=True))


def _with_file_path(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _relative_path(col("_metadata.file_path")), col("value").alias("json_text")
    )


def _relative_path(path: Column) -> Column:
    return substring_index(path, "/", -3).alias("file_path")


def parse_manifests(manifest_files: DataFrame) -> DataFrame:
    """Add the ``DOCUMENT_SCHEMA`` fields, which are null unless the text is one valid JSON object with a batch ID."""
    text = col("json_text")
    parsed = when(
        _is_single_json_value(text),
        from_json(text, DOCUMENT_SCHEMA, {"allowSingleQuotes": "false"}),
    )
    # The explode blocks predicate pushdown, so the JSON is parsed once rather than for every filter on its fields.
    documents = manifest_files.select("*", explode(array(parsed)).alias("_document"))
    valid_document = when(col("_document.batch_id").isNotNull(), col("_document"))
    return documents.withColumn("_document", valid_document).select(
        *manifest_files.columns, "_document.*"
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that there is no trailing content after the first JSON value, which ``from_json`` would ignore.

    Wrapped in an array with a trailing null sentinel, the text must parse to exactly two elements.
    """
    return json_array_length(concat(lit("["), text, lit(",null]"))) == 2


def parse_valid_manifests(
    manifest_files: DataFrame, dataset: Dataset | None = None
) -> DataFrame:
    """Parse manifests and return the valid ones, optionally filtered to one dataset."""
    documents = (
        parse_manifests(manifest_files)
        .drop("json_text")
        .where(col("batch_id").isNotNull())
    )
    return (
        documents
        if dataset is None
        else documents.where(col("dataset") == dataset.name)
    )


def explode_manifest_items(documents: DataFrame) -> DataFrame:
    """Return one row per item, with its manifest's fields, a 1-based ``item_pos`` and the item's result."""
    items = documents.select("*", posexplode("items").alias("_index", "_item"))
    return items.withColumns(
        {
            "item_pos": col("_index") + 1,
            "symbol": col("_item.symbol"),
            "status": col("_item.status"),
            "row_count": col("_item.rows"),
            "error_text": col("_item.error"),
        }
    ).drop("items", "_index", "_item")


def count_items(*statuses: str) -> Column:
    """Count a manifest's items that have any of the given statuses."""
    return _count_where(lambda item: item["status"].isin(*statuses))


def count_rate_limited_items() -> Column:
    """Count a manifest's items that failed with a rate limit error."""
    return _count_where(
        lambda item: (item["status"] == ERROR)
        & lower(item["error"]).contains(RATE_LIMIT_MARKER)
    )


def _count_where(predicate: Callable[[Column], Column]) -> Column:
    return coalesce(array_size(F.filter("items", predicate)), lit(0)).cast("long")
