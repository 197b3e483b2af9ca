"""Helpers for reading document tables, building row keys, and applying an operator's keep/drop decisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from candlelake.operators.joins import with_bloom_filter_flag
from candlelake.operators.ranking import top_per_group
from candlelake.session import materialize

# Word separators: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` as all operators read it: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Spark would otherwise re-evaluate it inside a lambda."""
    return transform(array(value), func)[0]


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether ``doc_id`` hashes to the given deterministic fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. It sorts by ``doc_id``, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def select_texts_by_row_key(docs: DataFrame) -> DataFrame:
    """Select texts with ``row_key`` as ``doc_id``, for operators whose output is passed to ``filter_rows_by_key``."""
    return docs.select(row_key().alias("doc_id"), "text")


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``: the ``row_key`` and all columns nested in a struct to avoid name collisions."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def filter_rows_by_key(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per retained key. ``decisions`` holds each row's key and keep flag."""
    by_key = decisions.toDF("key", "kept").groupBy("key")
    key_stats = by_key.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    dropped_or_duplicate_keys = materialize(
        key_stats.where(~col("kept") | (col("rows") > 1))
    )
    rows = with_bloom_filter_flag(
        wrap_rows_with_key(docs), dropped_or_duplicate_keys, "key"
    )
    tiebreaker = col("row").withField("text", isnull("row.text")).cast("string")
    deduplicated = top_per_group(rows.where("suspect"), ["key"], [tiebreaker], 1).join(
        dropped_or_duplicate_keys, "key", "left"
    )
    return (
        rows.where("NOT suspect")
        .select("row.*")
        .union(deduplicated.where("kept IS NOT FALSE").select("row.*"))
    )
