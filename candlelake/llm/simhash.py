"""Near-duplicate detection with SimHash, using a grid join on the bit counts of fingerprint segments.

Counting the set bits in each segment maps a fingerprint to a grid point. Flipping a bit moves that point one step
along one axis, so the Manhattan distance between two points never exceeds the Hamming distance between their
fingerprints. A range join on the grid therefore has no false negatives, and a bitwise comparison removes the false
positives.
"""

from functools import reduce
from itertools import islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from xxhash import xxh64_intdigest

from candlelake.errors import UsageError
from candlelake.llm.corpus import (
    select_texts_by_row_key,
    filter_rows_by_key,
    sanitized_text,
)
from candlelake.operators.components import connected_components
from candlelake.operators.joins import join_on_keys
from candlelake.session import materialize, ship_package

FINGERPRINT_BITS = 64
SEED = 42
SEGMENTS = 32
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 2,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    Texts are connected when their fingerprints differ by at most ``max_distance`` bits. A fingerprint is the bitwise
    majority of the XXH64 hashes of all the text's ASCII-lowercased word shingles; ties resolve to 0. A text shorter
    than a shingle counts as one shingle, and null, empty and blank texts all have fingerprint 0. Rows with null or
    duplicate ids are connected by text only, and a component with only null ids has a null ``component_id``. Other
    columns are ignored, and empty input produces no rows.

    Fingerprints are deduplicated before the search, so any number of exact duplicates costs a single grid point. The
    number of ``segments`` affects the cost of the search (see ``generate_grid_candidates``) but never its result.
    """
    ship_package(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            "doc_id",
            _fingerprint_column(sanitized_text(), shingle_length).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    edges = find_similar_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance, segments
    )
    # Use sort-merge joins: these tables grow with the corpus and take many times their stored size when broadcast.
    roots = connected_components(edges).toDF("fingerprint", "root").hint("merge")
    members = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    fingerprint_components = join_on_keys(
        members, component_ids.hint("merge"), ["root"]
    ).select("fingerprint", "component_id")
    return join_on_keys(
        fingerprints, fingerprint_components.hint("merge"), ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one full row per ``find_near_duplicates`` component, choosing the smallest id (nulls last)."""
    components = find_near_duplicates(
        select_texts_by_row_key(docs), shingle_length, max_distance
    )
    return filter_rows_by_key(
        docs, components.select("doc_id", col("doc_id") == col("component_id"))
    )


def _fingerprint_column(text: Column, shingle_length: int) -> Column:
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_length) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_length: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_length, len(words)))
            )
        ),
    )
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while hashes := [
        xxh64_intdigest(shingle, SEED)
        for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = SEGMENTS,
    tile_size: int = 256,
) -> DataFrame:
    """Return ``(one, other)`` pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``."""
    candidates = generate_grid_candidates(
        fingerprints, max_distance, segments, tile_size
    )
    return candidates.where(
        bit_count(col("one").bitwiseXOR(col("other"))) <= max_distance
    ).distinct()


def generate_grid_candidates(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = SEGMENTS,
    tile_size: int = 256,
) -> DataFrame:
    """Return ``(one, other)`` for all fingerprints whose grid points are within Manhattan distance ``max_distance``.

    The result may contain duplicates and a few false positives. Each point is replicated to the cells within half
    that distance, so any two points in range share a cell. Chance collisions grow quadratically with corpus size. At
    distance 2, two unrelated fingerprints collide with probability 1 in 1.4 million for 16 segments, and 1 in 22
    billion for 32, at twice the replication. Larger distances multiply the replication and call for fewer segments.
    Skewed cells are split into tiles of about ``tile_size`` points per side.
    """
    if segments not in (2, 4, 8, 16, 32):
        raise UsageError("a fingerprint has 2, 4, 8, 16 or 32 segments")
    points = fingerprints.select(
        "fingerprint", _grid_cell_id(col("fingerprint"), segments).alias("cell")
    )
    offsets = _neighbour_offsets(segments, (max_distance + 1) // 2)
    cell_counts = _explode_neighbour_cells(
        points.groupBy("cell").count().where(col("count") * len(offsets) > tile_size),
        offsets,
    )
    skewed_cells = (
        cell_counts.groupBy("cell")
        .agg(ceil(F.sum("count") / tile_size).alias("shards"))
        .where("shards > 1")
    )
    replicated = _replicate_to_tiles(
        _explode_neighbour_cells(points, offsets)
        .join(materialize(skewed_cells), "cell", "left")
        .fillna({"shards": 1})
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it would collect and broadcast these rows.
    pairs = replicated.toDF("cell", "tile", "one").join(
        replicated.toDF("cell", "tile", "other").hint("merge"), ["cell", "tile"]
    )
    return pairs.where(col("one") < col("other")).select("one", "other")


def _grid_strides(segments: int) -> list[int]:
    """Return the cell id increment for one step along each axis."""
    return [(FINGERPRINT_BITS // segments + 1) ** axis for axis in range(segments)]


def _grid_cell_id(fingerprint: Column, segments: int) -> Column:
    width = FINGERPRINT_BITS // segments
    bit_counts = (
        bit_count(shiftright(fingerprint, shift).bitwiseAND(2**width - 1))
        for shift in range(0, FINGERPRINT_BITS, width)
    )
    return reduce(
        add,
        (
            count.cast("long") * stride
            for count, stride in zip(bit_counts, _grid_strides(segments))
        ),
    )


def _neighbour_offsets(segments: int, radius: int) -> list[int]:
    """Return the id offsets from a cell to all cells within Manhattan distance ``radius``."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in _grid_strides(segments)
            for sign in (-1, 1)
        }
    return sorted(offsets)


def _explode_neighbour_cells(points: DataFrame, offsets: list[int]) -> DataFrame:
    exploded = points.withColumn("step", explode(lit(np.array(offsets, np.int64))))
    return exploded.withColumn("cell", col("cell") + col("step")).drop("step")


def _replicate_to_tiles(points: DataFrame) -> DataFrame:
    """Hash each cell's points into its ``shards`` and replicate each point to one tile per partner shard."""
    num_shards = col("shards")
    shard = pmod(xxhash64("fingerprint"), num_shards)
    partner_shard = col("partner")
    tile = least(shard, partner_shard) * num_shards + greatest(shard, partner_shard)
    return points.withColumn(
        "partner", explode(sequence(lit(0), num_shards - 1))
    ).select("cell", tile, "fingerprint")
