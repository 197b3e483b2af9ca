"""Approximate nearest neighbour search by cosine similarity, avoiding an all-pairs comparison."""

import itertools
import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    asc,
    avg,
    col,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlelake.operators.joins import with_shards
from candlelake.operators.ranking import top_per_group
from candlelake.session import materialize, ship_package
from candlelake.sources.parquet import create_empty_df

log = logging.getLogger(__name__)

PAIR_SCHEMA = "id STRING, peer STRING, similarity DOUBLE"

# Number of vectors sampled as pivots. A second sample of the same size is searched exactly to measure search quality.
SAMPLE_SIZE = 256
SPLITS_PER_PASS = 8


def nearest_neighbours(
    vectors_df: DataFrame, k: int, tolerance: float = 0.025, cell_size: int = 512
) -> DataFrame:
    """Return ``k`` approximate neighbours of each non-zero ``(id, vector)`` row as ``(id, peer, similarity, place)``.

    Each split assigns every vector to the cell of its nearest pivot. Vectors are compared only within a cell, so a
    split costs ``cell_size`` comparisons per vector. Splits with different pivots are added until the mean similarity
    on a sample is within ``tolerance`` of the exact search result. The returned similarities are always exact.
    """
    ship_package(vectors_df.sparkSession)
    vectors_df = materialize(vectors_df)
    num_vectors = vectors_df.count()
    if num_vectors < 2:
        return _select_top_peers(
            create_empty_df(vectors_df.sparkSession, StructType.fromDDL(PAIR_SCHEMA)), k
        )

    sample = vectors_df.orderBy(xxhash64("id"), "id").limit(2 * SAMPLE_SIZE).toArrow()
    eval_queries = sample[: len(sample) // 2]
    pivots = _to_matrix(sample["vector"][len(sample) // 2 :])
    exact_mean = _exact_mean_similarity(eval_queries, vectors_df, k)
    eval_similarity = when(
        col("id").isin(eval_queries["id"].to_pylist()), col("similarity")
    )

    neighbours_df = None
    for seed in itertools.count():
        pairs_df = _search_cells(
            _assign_cells(vectors_df, pivots, num_vectors, cell_size, seed),
            ["split", "cell", "shard"],
            k,
        )
        neighbours_df = materialize(
            _select_top_peers(
                (
                    pairs_df
                    if neighbours_df is None
                    else pairs_df.union(neighbours_df.drop("place"))
                ),
                k,
            )
        )
        num_pairs, approx_mean = neighbours_df.agg(
            count("*"), avg(eval_similarity)
        ).first()
        log.info(
            "Pass %d: mean similarity %s of an attainable %s",
            seed + 1,
            approx_mean,
            exact_mean,
        )
        if (
            num_pairs == num_vectors * min(k, num_vectors - 1)
            and approx_mean >= exact_mean - tolerance
        ):
            return neighbours_df


def _assign_cells(
    vectors_df: DataFrame,
    pivots: np.ndarray,
    num_vectors: int,
    cell_size: int,
    seed: int,
) -> DataFrame:
    """Return one row per vector and ``split``, with its ``cell`` and ``shard``. Oversized cells get multiple shards.

    One split is assigned purely by hash so that outlier vectors still get enough candidates.
    """
    num_cells = math.ceil(num_vectors / cell_size)
    hash_cell = pmod(xxhash64("id", lit(seed)), lit(num_cells))
    pivot_cells = _pivot_cells(pivots, num_cells, np.random.default_rng(seed))
    assigned_df = vectors_df.select(
        "*", posexplode(array_append(pivot_cells, hash_cell)).alias("split", "cell")
    )
    return with_shards(
        assigned_df, ["split", "cell"], struct("id", "split", lit(seed)), 2 * cell_size
    )


def _pivot_cells(
    pivots: np.ndarray, num_cells: int, rng: np.random.Generator
) -> Column:
    """Return a vector's cell ID per split. For large cell counts, combine its nearest pivots from multiple sets."""
    num_sets = max(1, math.ceil(math.log(num_cells, SAMPLE_SIZE // 4)))
    set_size = min(math.ceil(num_cells ** (1 / num_sets)), len(pivots))
    unit_pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    pivot_sets_by_split = [
        [rng.choice(len(pivots), set_size, replace=False) for _ in range(num_sets)]
        for _ in range(SPLITS_PER_PASS)
    ]

    @arrow_udf("ARRAY<BIGINT>")
    def compute_cell_ids(vectors: pa.Array) -> pa.Array:
        scores = _to_matrix(vectors) @ unit_pivots.T
        cell_ids = [
            np.ravel_multi_index(
                [scores[:, pivot_set].argmax(axis=1) for pivot_set in pivot_sets],
                [set_size] * num_sets,
            )
            for pivot_sets in pivot_sets_by_split
        ]
        return pa.array(list(np.column_stack(cell_ids)), pa.list_(pa.int64()))

    return compute_cell_ids("vector")


def _search_cells(assigned_df: DataFrame, cell_cols: list[str], k: int) -> DataFrame:
    return assigned_df.groupBy(cell_cols).applyInArrow(
        lambda vectors: _find_most_similar(vectors, vectors, k), PAIR_SCHEMA
    )


def _exact_mean_similarity(queries: pa.Table, vectors_df: DataFrame, k: int) -> float:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_most_similar(queries, pa.table(batch), k).to_batches()

    pairs_df = vectors_df.mapInArrow(search_batches, PAIR_SCHEMA)
    return (
        top_per_group(pairs_df, ["id"], [desc("similarity")], k)
        .agg(avg("similarity"))
        .first()[0]
    )


def _select_top_peers(pairs_df: DataFrame, k: int) -> DataFrame:
    """Deduplicate pairs and keep the top ``k`` per id. Each id has few candidates per split, so one shuffle suffices."""
    deduplicated_df = pairs_df.repartition("id").dropDuplicates(["id", "peer"])
    return top_per_group(deduplicated_df, ["id"], [desc("similarity"), asc("peer")], k)


def _find_most_similar(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the most similar candidates for each query vector, excluding self-matches."""
    candidates = candidates.sort_by("id")
    left = _to_matrix(queries["vector"])
    right = _to_matrix(candidates["vector"])
    similarity = (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )
    num_matches = min(k + 1, len(right))
    col_indices = np.argpartition(-similarity, num_matches - 1, axis=1)[
        :, :num_matches
    ].ravel()
    row_indices = np.repeat(np.arange(len(left)), num_matches)
    ids = queries["id"].take(row_indices)
    peer_ids = candidates["id"].take(col_indices)
    pairs = pa.table(
        {
            "id": ids,
            "peer": peer_ids,
            "similarity": similarity[row_indices, col_indices],
        }
    )
    return pairs.filter(pc.not_equal(ids, peer_ids))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
