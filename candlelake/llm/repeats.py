"""Find and remove repeated substrings with a distributed suffix array.

Suffixes that share their first ``min_length`` bytes have the same anchor (see ``windows``), so the array can be
sharded by anchor without splitting any relevant interval.

1. Count the anchors. Text around an anchor that occurs only once cannot repeat and is excluded from the array.
2. Route the remaining segments to shards by anchor, deduplicated within each block. A rare anchor is routed by the
   documents it occurs in, so a copied passage stays in one segment. A frequent anchor is routed by its own hash. The
   windows of a hot anchor are routed individually, so a common phrase cannot skew a shard.
3. Sort the suffixes in each shard and report its maximal repeats with all their occurrences.
4. Shuffle the reports back to the source blocks. The texts themselves stay in place.
5. When listing repeats, reassemble those that were split across shards (see ``extension``).

Hashes only determine where bytes are compared, so collisions cause neither false positives nor false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from xxhash import xxh32_intdigest

from candlelake.errors import UsageError
from candlelake.llm import arrays
from candlelake.llm.blocks import (
    cogroup_with_texts,
    unpack_messages,
    numbered,
    write_bucketed_by_block,
    pack_messages,
)
from candlelake.llm.corpus import sanitized_text
from candlelake.llm.extension import extend_to_maximal_repeats
from candlelake.llm.suffix_array import find_maximal_repeats
from candlelake.llm.windows import split_into_fragments, hash_integers
from candlelake.session import core_count, ship_package

_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_SHARDS_PER_BUCKET = 8
_CHUNK_BYTES = 1 << 20
_CHUNK_OCCURRENCES = 1 << 19

# Each page of a long text is routed as a separate document, which bounds the size of a single segment.
_PAGE_BYTES = 1 << 16

# Sentinel routes for anchors that are not co-located in one shard with their neighbours.
_BY_ANCHOR, _BY_WINDOW = -1, -2

_ANCHOR_SCHEMA = (
    "block long, bucket long, anchor array<int>, count array<int>, pages array<byte>"
)
_ROUTE_SCHEMA = "bucket long, block long, anchor array<int>, route array<int>"
_ENTRY_SCHEMA = """block long, shard long, entry array<int>, stretch array<binary>, copies array<int>, first_id array<long>,
    positions array<array<int>>"""
_REPORT_SCHEMA = """shard long, block long, entry array<int>, offset array<int>, length array<int>, repeat array<int>,
    first_id array<long>"""


class RepeatIndex:
    """Index of repeated substrings of at least ``min_length`` bytes in UTF-8 documents with integer ids.

    Repeats never span documents. Null text is treated as empty, and texts are never truncated. Null ids sort last.
    Rows with the same id, including duplicate rows, are not deduplicated against each other. Other columns are
    ignored, and empty input produces no rows.

    An anchor is rare if it occurs at most ``rare`` times, and hot if it occurs more than ``crowd`` times. Like
    ``block_bytes``, these thresholds bound task memory and do not affect what is removed.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_length: int = 50,
        block_bytes: int = 8 << 20,
        rare: int = 32,
        crowd: int = 16_384,
    ):
        if not 2 <= min_length <= 1000:
            raise UsageError("the least length of a repeat is 2 to 1,000 bytes")
        ship_package(docs.sparkSession)
        self._texts = _partition_into_blocks(docs, block_bytes)
        total_bytes = self._texts.agg(F.sum("size")).first()[0] or 0
        buckets = max(
            math.ceil(total_bytes / block_bytes), core_count(docs.sparkSession)
        )
        blocks = self._texts.groupBy("block")
        anchors = blocks.applyInArrow(
            lambda rows: _count_anchors(rows.sort_by("row"), min_length, buckets),
            _ANCHOR_SCHEMA,
        )
        routes = anchors.groupBy("bucket").applyInArrow(
            lambda rows: _route_anchors(rows, buckets, rare, crowd), _ROUTE_SCHEMA
        )
        entries = cogroup_with_texts(
            self._texts,
            routes,
            partial(_build_entries, min_length=min_length, buckets=buckets),
            _ENTRY_SCHEMA,
        )
        entries = write_bucketed_by_block(entries)
        shards = entries.drop("positions").groupBy("shard")
        reports = shards.applyInArrow(
            lambda rows: _build_repeat_reports(rows, min_length), _REPORT_SCHEMA
        )
        self._findings = reports.unionByName(
            entries.select("block", "entry", "positions"), allowMissingColumns=True
        )

    def deduplicated(self) -> DataFrame:
        """Return ``(doc_id, n_bytes, removed, kept)`` per row, removing repeats that also occur under a smaller id.

        ``removed`` lists the maximal runs of removed bytes as ``(start, end)``. ``kept`` is binary because a repeat
        may begin or end inside a multi-byte character.
        """
        schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
        return cogroup_with_texts(
            self._texts, self._findings, _remove_later_occurrences, schema
        )

    def occurrences(self) -> DataFrame:
        """Return one ``(repeat_id, doc_id, start, length)`` row per occurrence of each distinct maximal repeat.

        A maximal repeat cannot be extended in either direction without losing an occurrence. For every repeated
        window, the result includes the maximal repeat with exactly the same occurrences. A repeat consisting entirely
        of more frequent windows may be omitted, as their number is quadratic in the number of near-duplicates.
        """
        schema = (
            "repeat_id long, block long, row long, doc_id long, start long, length long"
        )
        return extend_to_maximal_repeats(
            cogroup_with_texts(self._texts, self._findings, _list_occurrences, schema),
            self._texts,
        )


def _partition_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def assign_block_and_row(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, batch in numbered(arrays.slice_batches(batches, block_bytes)):
            index_columns = [pa.repeat(block_id, len(batch)), np.arange(len(batch))]
            yield pa.record_batch(
                [*batch.columns, *index_columns], [*batch.column_names, "block", "row"]
            )

    texts = docs.select(
        col("doc_id").cast("long"), sanitized_text().cast("binary").alias("text")
    )
    blocks = texts.mapInArrow(
        assign_block_and_row, "doc_id long, text binary, block long, row long"
    )
    return write_bucketed_by_block(blocks.withColumn("size", octet_length("text")))


def _compute_bucketed_fragments(
    texts: pa.Table, min_length: int, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``split_into_fragments``, but encode each anchor as a bucket (high 32 bits) and a hash (low 32 bits)."""
    starts, window_counts, hashes = split_into_fragments(
        *arrays.flatten_to_bytes(texts["text"]), min_length
    )
    return starts, window_counts, hash_integers(hashes) % (buckets << 32)


def _count_anchors(texts: pa.Table, min_length: int, buckets: int) -> pa.Table:
    """Return the block's distinct anchors, each with its count and a checksum of the pages it occurs on."""
    starts, _, anchors = _compute_bucketed_fragments(texts, min_length, buckets)
    offsets = arrays.sizes_to_offsets(pc.binary_length(texts["text"]))
    rows = _positions_to_rows(offsets, starts)
    page_hashes = (
        hash_integers((rows << 32) + (starts - offsets[rows]) // _PAGE_BYTES) % 256
    )
    anchors, group_ids, counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    items = {
        "bucket": anchors >> 32,
        "anchor": anchors.astype(np.int32),
        "count": counts.astype(np.int32),
        "pages": np.bincount(group_ids, page_hashes).astype(np.int64).astype(np.int8),
    }
    return pack_messages(items, "bucket", block=texts["block"][0].as_py())


def _route_anchors(messages: pa.Table, buckets: int, rare: int, crowd: int) -> pa.Table:
    """Assign a route to each anchor that occurs more than once, and return the routes grouped by block."""
    items = unpack_messages(messages.drop_columns("bucket"))
    group_ids = np.unique(items["anchor"].to_numpy(), return_inverse=True)[1]
    totals = np.bincount(group_ids, items["count"].to_numpy())[group_ids]
    items = items.filter(totals > 1)
    group_ids = group_ids[totals > 1]
    totals = totals[totals > 1]
    num_shards = buckets * _SHARDS_PER_BUCKET
    location_hashes = (
        hash_integers((items["block"].to_numpy() << 8) + items["pages"].to_numpy())
        % num_shards
    )
    location_shards = np.bincount(group_ids, location_hashes)[group_ids] % num_shards
    routes = np.select(
        [totals > crowd, totals > rare], [_BY_WINDOW, _BY_ANCHOR], location_shards
    ).astype(np.int32)
    anchor_routes = {
        "block": items["block"],
        "anchor": items["anchor"],
        "route": routes,
    }
    return pack_messages(anchor_routes, "block", bucket=messages["bucket"][0].as_py())


def _build_entries(
    texts: pa.Table, parcels: pa.Table, min_length: int, buckets: int
) -> pa.Table:
    """Return the block's distinct candidate segments, each with the positions of its occurrences in the block."""
    data, offsets = arrays.flatten_to_bytes(texts["text"])
    starts, window_counts, routes = _build_segments(
        unpack_messages(parcels),
        *_compute_bucketed_fragments(texts, min_length, buckets),
    )
    distinct_segments, entry_ids = _deduplicate_substrings(
        data, starts, window_counts + min_length - 1
    )
    order = np.argsort(entry_ids, kind="stable")
    copy_counts = np.bincount(entry_ids)
    entry_offsets = arrays.sizes_to_offsets(copy_counts)
    routes = routes[order[entry_offsets[:-1]]]
    hot_indices = np.flatnonzero(routes == _BY_WINDOW)
    routes[hot_indices] = [
        xxh32_intdigest(window)
        for window in distinct_segments.take(hot_indices).to_pylist()
    ]
    items = {
        "shard": routes % (buckets * _SHARDS_PER_BUCKET),
        "entry": np.arange(len(distinct_segments), dtype=np.int32),
        "stretch": distinct_segments,
        "copies": copy_counts.astype(np.int32),
        "first_id": np.minimum.reduceat(
            _get_doc_ids(texts)[_positions_to_rows(offsets, starts)][order],
            entry_offsets[:-1],
        ),
        "positions": arrays.list_array(starts[order].astype(np.int32), entry_offsets),
    }
    return pack_messages(items, "shard", block=texts["block"][0].as_py())


def _build_segments(
    anchor_routes: pa.Table,
    starts: np.ndarray,
    window_counts: np.ndarray,
    anchors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge or split fragments of repeated anchors by route. Return each segment's start, window count and route."""
    repeated_anchors = (anchor_routes["bucket"].to_numpy() << 32) + anchor_routes[
        "anchor"
    ].to_numpy().view(np.uint32)
    rows = pc.index_in(anchors, pa.array(repeated_anchors)).fill_null(-1).to_numpy()
    starts, window_counts, anchors, rows = (
        values[rows >= 0] for values in (starts, window_counts, anchors, rows)
    )
    routes = anchor_routes["route"].to_numpy()[rows]
    extends_previous = np.zeros(len(rows), bool)
    extends_previous[1:] = (
        (routes[1:] >= 0)
        & (routes[1:] == routes[:-1])
        & (starts[1:] == starts[:-1] + window_counts[:-1])
    )
    first_indices = np.flatnonzero(~extends_previous)
    window_counts, routes = (
        np.add.reduceat(window_counts, first_indices),
        np.where(routes == _BY_ANCHOR, anchors, routes)[first_indices],
    )
    split_counts = np.where(routes == _BY_WINDOW, window_counts, 1)
    return (
        arrays.concatenate_ranges(starts[first_indices], split_counts),
        np.repeat(window_counts // split_counts, split_counts),
        np.repeat(routes, split_counts),
    )


def _build_repeat_reports(parcels: pa.Table, min_length: int) -> pa.Table:
    """Return the repeats found in each block's entries, with the smallest document id containing each repeat."""
    items = unpack_messages(parcels.drop_columns("shard"))
    encoded = arrays.to_contiguous(items["stretch"]).dictionary_encode()
    string_indices = encoded.indices.to_numpy()
    num_strings = len(encoded.dictionary)
    occurrences = find_maximal_repeats(
        encoded.dictionary,
        np.bincount(string_indices, items["copies"].to_numpy()),
        min_length,
    )
    min_id_by_string = np.full(num_strings, _NULL_ID_SENTINEL)
    np.minimum.at(min_id_by_string, string_indices, items["first_id"].to_numpy())
    min_id_by_repeat = np.minimum.reduceat(
        min_id_by_string[occurrences.string], arrays.run_starts(occurrences.repeat)
    )
    item_indices, occurrence_indices = _equi_join_indices(
        string_indices, occurrences.string, num_strings
    )
    reports = {
        "block": items["block"].take(item_indices),
        "entry": items["entry"].take(item_indices),
        "offset": occurrences.offset[occurrence_indices].astype(np.int32),
        "length": occurrences.length[occurrence_indices].astype(np.int32),
        "repeat": occurrences.repeat[occurrence_indices].astype(np.int32),
        "first_id": min_id_by_repeat[occurrences.repeat[occurrence_indices]],
    }
    return pack_messages(reports, "block", shard=parcels["shard"][0].as_py())


def _get_doc_ids(texts: pa.Table) -> np.ndarray:
    return texts["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()


def _positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _deduplicate_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode substrings of ``data``, returning the distinct values and each substring's index into them."""
    encoded_chunks = []
    for chunk in arrays.slice_by_size(
        pa.table({"start": starts, "length": lengths}), lengths, _CHUNK_BYTES
    ):
        chunk_starts, chunk_lengths = (column.to_numpy() for column in chunk.columns)
        encoded_chunks.append(
            arrays.substrings(data, chunk_starts, chunk_lengths).dictionary_encode()
        )
    encoded = (
        pa.chunked_array(encoded_chunks, pa.dictionary(pa.int32(), pa.binary()))
        .unify_dictionaries()
        .combine_chunks()
    )
    return encoded.dictionary, encoded.indices.to_numpy()


def _equi_join_indices(
    left: np.ndarray, right: np.ndarray, num_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching left and right indices for two arrays of integer join keys below ``num_keys``."""
    counts = np.bincount(right, minlength=num_keys)
    sorted_positions = arrays.concatenate_ranges(
        arrays.sizes_to_offsets(counts)[left], counts[left]
    )
    return (
        np.repeat(np.arange(len(left)), counts[left]),
        np.argsort(right, kind="stable")[sorted_positions],
    )


def _locate_occurrences(
    findings: pa.Table, offsets: np.ndarray
) -> Iterator[dict[str, np.ndarray]]:
    """Explode a block's reports by entry position, adding the block-relative ``start`` and the text's ``row``."""
    is_report = pc.is_valid(findings["shard"])
    reports = unpack_messages(
        findings.drop_columns(["block", "positions"]).filter(is_report)
    )
    entries = unpack_messages(
        findings.select(["entry", "positions"]).filter(pc.invert(is_report))
    )
    positions = arrays.to_contiguous(entries.sort_by("entry")["positions"])
    for chunk in arrays.slice_by_size(
        reports, positions.value_lengths().take(reports["entry"]), _CHUNK_OCCURRENCES
    ):
        exploded = unpack_messages(
            chunk.append_column("position", positions.take(chunk["entry"]))
        )
        occurrences = {
            name: exploded[name].to_numpy() for name in exploded.column_names
        }
        starts = occurrences["position"].astype(np.int64) + occurrences["offset"]
        yield occurrences | {
            "start": starts,
            "row": _positions_to_rows(offsets, starts),
        }


def _list_occurrences(texts: pa.Table, findings: pa.Table) -> pa.Table:
    offsets = arrays.sizes_to_offsets(pc.binary_length(texts["text"]))
    schema = pa.schema(
        dict.fromkeys(
            ["repeat_id", "block", "row", "doc_id", "start", "length"], pa.int64()
        )
    )
    tables = [schema.empty_table()]
    for occurrences in _locate_occurrences(findings, offsets):
        repeat_ids = (occurrences["shard"] << 32) + occurrences["repeat"]
        rows = occurrences["row"]
        doc_keys = texts.select(["block", "row", "doc_id"]).take(rows)
        columns = [
            repeat_ids,
            *doc_keys.columns,
            occurrences["start"] - offsets[rows],
            occurrences["length"],
        ]
        tables.append(pa.table(columns, schema=schema))
    return pa.concat_tables(tables)


def _remove_later_occurrences(texts: pa.Table, findings: pa.Table) -> pa.Table:
    data, offsets = arrays.flatten_to_bytes(texts["text"])
    doc_ids = _get_doc_ids(texts)
    max_lengths = np.zeros(len(data), np.int32)
    for occurrences in _locate_occurrences(findings, offsets):
        is_duplicate = doc_ids[occurrences["row"]] > occurrences["first_id"]
        np.maximum.at(
            max_lengths,
            occurrences["start"][is_duplicate],
            occurrences["length"][is_duplicate],
        )
    starts, ends = _merge_spans(max_lengths, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    retained_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": arrays.list_array(spans, span_offsets),
            "kept": arrays.binary_array(
                retained_bytes,
                offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def _merge_spans(
    lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given the span length at each position, return the starts and ends of the merged spans within each text."""
    starts = np.flatnonzero(lengths)
    max_ends = np.maximum.accumulate(starts + lengths[starts])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > max_ends[:-1]) | np.isin(starts[1:], offsets)
    return starts[is_run_start], max_ends[np.roll(is_run_start, -1)]
