"""Bin-pack documents into training sequences, splitting only those that exceed the sequence capacity.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired greedily: longest first,
each with the longest partner that fits. The shorter pieces are then placed using best-fit decreasing.

Pieces of equal length are interchangeable. The plan is therefore computed from a length histogram, whose size depends
only on the capacity, and each piece is assigned a position by its rank. The result is equivalent to packing the whole
corpus at once, regardless of partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from candlelake.errors import UsageError
from candlelake.llm import arrays
from candlelake.llm.byte_bpe import encode_texts, require_byte_level
from candlelake.llm.corpus import sanitized_text
from candlelake.llm.vocabulary import Vocabulary
from candlelake.operators.ranking import with_global_row_number
from candlelake.session import materialize, ship_package

_CHUNK_BYTES = 40 << 20


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document in full, append ``end_id`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, packed_ids)``. Only documents longer than the capacity are split, and every
    piece but the first is full. ``start`` is the piece's token offset in the document, and ``packed_ids`` holds its
    token ids as little-endian 32-bit integers. Null or empty text yields only the end token. Rows with null or
    duplicate ids are processed normally, other columns are ignored, and empty input returns no rows.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, _CHUNK_BYTES):
            for chunk, ids, offsets in encode_texts(batch, vocabulary):
                yield _build_piece_batch(
                    chunk["doc_id"],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    require_byte_level(vocabulary)
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, packed_ids binary"
    return docs.select("doc_id", sanitized_text().alias("text")).mapInArrow(
        tokenize_batches, schema
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = arrays.concatenate_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    packed_ids = arrays.binary_array(
        token_ids.astype("<u4", copy=False), arrays.sizes_to_offsets(lengths)
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(
        columns, ["doc_id", "piece", "start", "length", "packed_ids"]
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. Rows of equal length are ordered by a hash to
    mix the sources, and duplicate rows each get their own position. Existing ``sequence_id`` and ``offset`` columns are
    replaced; all others are preserved. Raises ``UsageError`` if a ``length`` is null or not between 1 and ``capacity``.
    """
    rows_df = pieces.drop("sequence_id", "offset").select(
        col("length").cast("long"), struct("*").alias("row")
    )
    tiebreakers = {
        "shuffled": xxhash64(to_json("row")),
        "serial": monotonically_increasing_id(),
    }
    rows_df = materialize(rows_df.withColumns(tiebreakers))
    histogram = dict(
        rows_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise UsageError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = np.array(sorted(plan_packing(histogram, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = dict(zip(Placement._fields, placements.T))
    plan = pieces.sparkSession.createDataFrame(
        pa.table(plan | {"first": 1 + arrays.sizes_to_offsets(plan["pieces"])[:-1]})
    )
    rank = col("ordinal") - col("first")
    per_sequence = col("per_sequence")
    ranked_df = with_global_row_number(rows_df, ["length", *tiebreakers], "ordinal")
    assigned_df = ranked_df.join(broadcast(plan), "length").where(
        rank.between(0, col("pieces") - 1)
    )
    return assigned_df.select(
        "row.*",
        (col("sequence_id") + call_function("div", rank, per_sequence)).alias(
            "sequence_id"
        ),
        (col("offset") + rank % per_sequence * col("length")).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return ``(sequence_id, offsets, packed_ids)``: each sequence's piece offsets and concatenated token ids."""
    pieces = array_sort(collect_list(struct("offset", "packed_ids")))
    tokens = aggregate("pieces.packed_ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences_df = packed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id", col("pieces.offset").alias("offsets"), tokens.alias("packed_ids")
    )


class Placement(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences, ``per_sequence`` in each from ``offset`` on."""

    length: int
    sequence_id: int
    offset: int
    per_sequence: int
    pieces: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths. Runtime depends on the capacity, not on the counts."""
    bins = _OpenBins(capacity)
    remaining = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    large_lengths = sorted(remaining)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths[: bisect_right(large_lengths, capacity - longest)]
        partner = next(
            (
                length
                for length in reversed(candidates)
                if remaining[length] > (length == longest)
            ),
            None,
        )
        bin_lengths = [longest] if partner is None else [longest, partner]
        count = min(
            remaining[length] // bin_lengths.count(length) for length in bin_lengths
        )
        bins.open(count, bin_lengths)
        for length in bin_lengths:
            remaining[length] -= count
            if not remaining[length]:
                large_lengths.remove(length)
    for length in sorted(histogram.keys() - remaining.keys(), reverse=True):
        bins.fit(length, histogram[length])
    return bins.placements


class _OpenBins:
    """Open sequences, stored as ``(free_space, first_id, count)`` runs sorted by ascending free space."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity, self._begun = capacity, 0
        self._runs: list[tuple[int, int, int]] = []

    def open(self, count: int, lengths: list[int]) -> None:
        """Open ``count`` sequences, each holding one piece per entry in ``lengths``."""
        for i, length in enumerate(lengths):
            self.placements.append(
                Placement(length, self._begun, sum(lengths[:i]), 1, count)
            )
        self._keep(self._capacity - sum(lengths), self._begun, count)
        self._begun += count

    def fit(self, length: int, num_pieces: int) -> None:
        """Place equal-length pieces by best fit. A bin that takes one remains the best fit until no more fit in it."""
        while num_pieces:
            best_fit_index = bisect_left(self._runs, (length,))
            if best_fit_index == len(self._runs):
                self.open(-(-num_pieces // (self._capacity // length)), [])
            free_space, first_id, count = self._runs.pop(best_fit_index)
            per_bin = min(free_space // length, num_pieces)
            num_filled = min(count, num_pieces // per_bin)
            self.placements.append(
                Placement(
                    length,
                    first_id,
                    self._capacity - free_space,
                    per_bin,
                    per_bin * num_filled,
                )
            )
            self._keep(free_space - per_bin * length, first_id, num_filled)
            self._keep(free_space, first_id + num_filled, count - num_filled)
            num_pieces -= per_bin * num_filled

    def _keep(self, free_space: int, first_id: int, count: int) -> None:
        if free_space and count:
            insort(self._runs, (free_space, first_id, count))
