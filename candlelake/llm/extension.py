"""Extend partial repeats (seeds) into maximal repeats across the corpus.

A repeat is extended in both directions while the adjacent bytes match in all its occurrences. The longest common
prefix of a set of strings equals that of its lexicographic minimum and maximum, so only those two are shuffled, however
often the repeat occurs. Each pass uses a window eight times larger, and seeds of the same repeat merge once they meet.
"""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
)

from candlelake.llm import arrays
from candlelake.llm.blocks import cogroup_with_texts
from candlelake.operators.joins import join_on_keys
from candlelake.session import materialize

_FIRST_REACH, _GROWTH = 4, 8
_CHUNK_BYTES = 1 << 20

_EXTREMES = [(side, agg) for side in ("left", "right") for agg in ("min", "max")]
_CONTEXT_SCHEMA = pa.schema(
    {"repeat_id": pa.int64()}
    | {f"{side}_{agg}": pa.binary() for side, agg in _EXTREMES}
)


def extend_to_maximal_repeats(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(repeat_id, doc_id, start, length)`` for the distinct maximal repeats that share a seed's occurrences.

    ``seeds`` has these columns for every occurrence of each seed, plus the ``block`` and ``row`` in ``texts``.
    """
    seeds = materialize(seeds)
    first_occurrence = F.min(struct("block", "row", "start", "length")).alias("first")
    repeats = seeds.groupBy("repeat_id").agg(
        first_occurrence, count("*").alias("copies")
    )
    initial_state = {"before": lit(0), "after": lit(0), "growing": lit(True)}
    repeats = materialize(
        repeats.select("repeat_id", "copies", "first.*").withColumns(initial_state)
    )
    window_bytes = _FIRST_REACH
    while not (active_repeats := repeats.where("growing")).isEmpty():
        extensions = _compute_common_extension(
            _get_extended_spans(seeds, active_repeats), texts, window_bytes
        )
        extended = repeats.join(extensions, "repeat_id", "left").fillna(
            0, ["left", "right"]
        )
        updates = {
            "before": col("before") + col("left"),
            "after": col("after") + col("right"),
            "growing": greatest("left", "right") == window_bytes,
        }
        repeats = materialize(_merge_contained_repeats(extended.withColumns(updates)))
        window_bytes = window_bytes * _GROWTH
    return _get_extended_spans(seeds, repeats).drop("block", "row")


def _get_extended_spans(seeds: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return the occurrences of ``repeats``, extending each seed by its ``before`` and ``after`` byte counts."""
    return join_on_keys(
        seeds, repeats.select("repeat_id", "before", "after"), ["repeat_id"]
    ).select(
        "repeat_id",
        "block",
        "row",
        "doc_id",
        (col("start") - col("before")).alias("start"),
        (col("before") + col("length") + col("after")).alias("length"),
    )


def _compute_common_extension(
    spans: DataFrame, texts: DataFrame, window_bytes: int
) -> DataFrame:
    """Count the bytes to the ``left`` and ``right`` that match across all spans of a repeat, up to ``window_bytes``."""

    @arrow_udf("long")
    def common_prefix_length(min_values: pa.Array, max_values: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(commonprefix(pair))
                for pair in zip(min_values.to_pylist(), max_values.to_pylist())
            ],
            pa.int64(),
        )

    def extension_length(side: str) -> Column:
        return common_prefix_length(F.min(f"{side}_min"), F.max(f"{side}_max")).alias(
            side
        )

    schema = "repeat_id long, left_min binary, left_max binary, right_min binary, right_max binary"
    contexts = cogroup_with_texts(
        texts,
        spans.drop("doc_id"),
        lambda block_texts, block_spans: _compute_context_bounds(
            block_texts, block_spans, window_bytes
        ),
        schema,
    )
    return contexts.groupBy("repeat_id").agg(
        extension_length("left"), extension_length("right")
    )


def _compute_context_bounds(
    texts: pa.Table, spans: pa.Table, window_bytes: int
) -> pa.Table:
    """Compute the min and max context on each side of a repeat's spans in a block, reading outward from the span."""
    data, offsets = arrays.flatten_to_bytes(texts["text"])
    bounds = [_CONTEXT_SCHEMA.empty_table()]
    for chunk in arrays.slice_by_size(
        spans, np.full(len(spans), window_bytes), _CHUNK_BYTES
    ):
        rows, starts, lengths = (
            chunk[name].to_numpy() for name in ("row", "start", "length")
        )
        start_offsets = offsets[rows] + starts
        end_offsets = offsets[rows] + starts + lengths
        contexts = {
            "repeat_id": chunk["repeat_id"],
            "left": arrays.substrings(
                data[::-1], len(data) - start_offsets, np.minimum(starts, window_bytes)
            ),
            "right": arrays.substrings(
                data,
                end_offsets,
                np.minimum(offsets[rows + 1] - end_offsets, window_bytes),
            ),
        }
        bounds.append(
            pa.table(contexts)
            .group_by("repeat_id", use_threads=False)
            .aggregate(_EXTREMES)
        )
    return pa.concat_tables(bounds)


def _merge_contained_repeats(repeats: DataFrame) -> DataFrame:
    """Merge each seed into an extended repeat that contains it and has the same occurrence count.

    Such repeats have identical occurrences. They are compared at their first occurrence, where the seeds of one repeat
    appear consecutively in the same text.
    """
    group_keys = ["block", "row", "copies"]
    start = col("start")
    end = col("start") + col("length")
    window = Window.partitionBy(*group_keys).orderBy("start", "length", "repeat_id")
    previous_max_end = F.max(end + col("after")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = repeats.withColumn(
        "apart", previous_max_end.isNull() | (previous_max_end < end)
    )
    chains = flagged.withColumn("chain", count_if("apart").over(window)).groupBy(
        *group_keys, "chain"
    )
    merged = chains.agg(
        F.min(struct("start", "length", "repeat_id")).alias("first"),
        F.min(start - col("before")).alias("low"),
        F.max(end + col("after")).alias("high"),
        bool_and("growing").alias("growing"),
    )
    updates = {"before": start - col("low"), "after": col("high") - end}
    return (
        merged.select(*group_keys, "first.*", "low", "high", "growing")
        .withColumns(updates)
        .drop("low", "high")
    )
