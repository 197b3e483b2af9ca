"""Exact deduplication: find candidates with a 128-bit hash, then confirm them by comparing bytes."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    when,
)

from candlelake.llm.corpus import (
    WHITE_SPACE,
    select_texts_by_row_key,
    filter_rows_by_key,
    sanitized_text,
)
from candlelake.operators.joins import join_on_keys, with_bloom_filter_flag
from candlelake.session import materialize


def without_white_space(text: Column) -> Column:
    return reduce(
        lambda acc, character: replace(acc, lit(character)), reversed(WHITE_SPACE), text
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefer_longest: bool = True,
    content_hash: Callable[[Column], Column] = md5,
) -> DataFrame:
    """Group by normalised text and return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Exactly one row per group is ``kept``: the one with the most code points before normalisation (if
    ``prefer_longest``), then the one with the smallest id. Null ids sort last, identical rows count as separate group
    members, and null text is treated as empty. Texts are compared in full regardless of length. Extra columns are
    ignored, and empty input returns no rows.

    Only texts with a potentially duplicate hash are shuffled and compared. Both groupings use partial aggregation
    before the shuffle, and adaptive query execution splits skewed groups in both joins.
    """
    length = F.length(sanitized_text()) if prefer_longest else lit(0)
    texts = docs.select(
        "doc_id",
        length.alias("length"),
        normalise(sanitized_text()).cast("binary").alias("content"),
    )
    hashed = texts.withColumn("hash", content_hash(col("content")))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().where(col("count") > 1)
    )
    flagged = with_bloom_filter_flag(hashed, duplicate_hashes, "hash").withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(col("suspect"), col("content")),
        }
    )
    rows = materialize(
        join_on_keys(flagged, duplicate_hashes.hint("merge"), ["hash"], "left").select(
            "hash",
            when(isnotnull("count"), col("content")).alias("content"),
            "text_sha256",
            _dedup_priority().alias("claim"),
        )
    )
    unique_rows = rows.where(isnull("content")).withColumns(
        {"winner": col("claim"), "group_size": lit(1)}
    )
    candidates = rows.where(isnotnull("content"))
    groups = candidates.groupBy("hash", "content").agg(
        F.min("claim").alias("winner"), count("*").alias("group_size")
    )
    return unique_rows.unionByName(
        join_on_keys(candidates, groups.hint("merge"), ["hash", "content"])
    ).select(
        "claim.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.serial") == col("winner.serial")).alias("kept"),
        "text_sha256",
    )


def _dedup_priority() -> Column:
    """Build the sort key whose minimum is kept. ``serial`` only breaks ties between otherwise identical output rows."""
    return struct(
        (-col("length")).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        monotonically_increasing_id().alias("serial"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns."""
    return filter_rows_by_key(
        docs,
        find_exact_duplicates(select_texts_by_row_key(docs)).select("doc_id", "kept"),
    )
