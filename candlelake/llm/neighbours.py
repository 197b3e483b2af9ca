"""Approximate nearest neighbour search: retrieve candidates by binary code, then rerank by exact cosine similarity.

The index is hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each block of queries probes
the substring tables of every shard for codes within a Hamming radius and scores those candidates exactly. A query's
radius is derived from its current k-th best score. A first pass with a small radius resolves queries that have close
neighbours, and determines the second-pass radius for the rest.
"""

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from candlelake.errors import UsageError
from candlelake.llm import arrays
from candlelake.llm.hamming import HammingBall, MultiIndex, Quantizer
from candlelake.operators.ranking import max_row_per_key, top_per_group
from candlelake.session import materialize, ship_package

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "radius": pa.int32(),
    }
)


class VectorIndex:
    """A nearest neighbour index over the valid rows of a DataFrame with ``vec_id`` and ``embedding`` columns.

    Index and query rows are dropped if the id is null or the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded.
    Other columns are ignored. The rotation is fitted on about ``sample_size`` rows, and never more than that.
    """

    def __init__(
        self,
        vectors: DataFrame,
        num_substrings: int = 16,
        sample_size: int = 10_000,
        shard_size: int = 8192,
    ):
        ship_package(vectors.sparkSession)
        valid_df = materialize(_filter_valid_vectors(vectors))
        num_rows, dim = valid_df.agg(count("*"), F.max(size("embedding"))).first()
        self._shard_size = shard_size
        self._shards = max(math.ceil(num_rows / shard_size), 1)
        sample_df = valid_df.where(
            pmod(
                xxhash64("vec_id", lit("sample")),
                max(math.ceil(num_rows / sample_size), 1),
            )
            == 0
        )
        sample = sample_df.orderBy("vec_id").limit(sample_size).toArrow()["embedding"]
        self._quantizer = Quantizer.fit(
            (
                _l2_normalize(_to_padded_matrix(sample, dim))
                if num_rows
                else np.ones((1, 1))
            ),
            num_substrings,
        )
        self._rows = materialize(self._with_codes(valid_df))

    def _with_codes(self, df: DataFrame) -> DataFrame:
        quantizer = self._quantizer

        @arrow_udf("array<short>")
        def encode(vectors: pa.Array) -> pa.Array:
            dim = len(quantizer.centre)
            codes = quantizer.encode(
                _l2_normalize(_to_padded_matrix(vectors, dim))[:, :dim]
            )
            return arrays.list_array(
                codes.ravel(), codes.shape[1] * np.arange(len(codes) + 1)
            )

        return df.withColumn("code", encode("embedding"))

    def search(self, queries: DataFrame, k: int, confidence: float = 0.95) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k``, excluding its own id.

        ``score`` is the exact cosine similarity, with ties broken by the smaller id. A query returns fewer than ``k``
        rows only if the index has no more. ``confidence`` is the minimum probability, under the ``Quantizer.radius``
        model, that a true neighbour's code lies within the search radius; use ``recall`` to measure the actual recall.
        """
        if k < 1:
            raise UsageError("ask for one neighbour or more")
        bits = self._quantizer.bits
        z_score = NormalDist().inv_cdf(confidence)
        initial_radius = bits // 4
        queries = materialize(self._with_codes(_filter_valid_vectors(queries)))
        first_search = _make_probe_search(self._quantizer, k, z_score, -1)
        first_pass_df = materialize(
            _select_top_k(
                self._visit(
                    queries.withColumn("radius", lit(initial_radius)), first_search
                ),
                k,
            )
        )
        radii_df = first_pass_df.where(col("rank") == k).select(
            col("query_id").alias("vec_id"), "radius"
        )
        with_radius_df = queries.join(radii_df, "vec_id", "left").fillna(
            {"radius": bits}
        )
        unresolved_df = materialize(
            with_radius_df.where(col("radius") > initial_radius)
        )
        second_pass_df = self._visit(
            unresolved_df,
            _make_probe_search(self._quantizer, k, z_score, initial_radius),
        )
        return _select_top_k(
            first_pass_df.drop("rank").unionByName(second_pass_df), k
        ).drop("radius")

    def scan(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ground truth for ``search`` using a brute-force scan of every shard."""
        return _select_top_k(
            self._visit(
                materialize(_filter_valid_vectors(queries)), _make_brute_force_search(k)
            ),
            k,
        ).drop("radius")

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of ``search``, or 1 if there are no true neighbours."""
        retrieved_df = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        joined_df = self.scan(queries, k).join(
            retrieved_df, ["query_id", "vec_id"], "left"
        )
        return joined_df.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]

    def _visit(
        self, queries: DataFrame, search_fn: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> DataFrame:
        """Apply ``search_fn`` to every (shard, query block) pair."""
        num_blocks = max(math.ceil(queries.count() / self._shard_size), 1)
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def partition_and_replicate(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            bucketed_df = df.withColumn(
                bucket_col, pmod(xxhash64("vec_id"), num_buckets).cast("int")
            )
            replicated_df = bucketed_df.withColumn(
                replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
            )
            return replicated_df.repartition(num_partitions, "shard", "block")

        index_groups = partition_and_replicate(
            self._rows, "shard", self._shards, "block", num_blocks
        ).groupBy("shard", "block")
        query_groups = partition_and_replicate(
            queries, "block", num_blocks, "shard", self._shards
        ).groupBy("shard", "block")
        return index_groups.cogroup(query_groups).applyInArrow(
            search_fn, "query_id long, vec_id long, score double, radius int"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = typed_df.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return max_row_per_key(valid_df, ["vec_id"], ["embedding"])


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked_df = top_per_group(
        candidates, ["query_id"], [desc("score"), asc("vec_id")], k
    )
    return ranked_df.select(
        "query_id", col("place").alias("rank"), "vec_id", "score", "radius"
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, min_dim: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, each scaled by a power of two to avoid overflow and keep cosines exact."""
    vectors = arrays.to_contiguous(vectors)
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


class _Tile:
    """The vectors of one (shard, query block) pair."""

    def __init__(self, shard: pa.Table, queries: pa.Table, min_dim: int = 1):
        embeddings = pa.concat_arrays(
            [arrays.to_contiguous(table["embedding"]) for table in (shard, queries)]
        )
        self._vectors, self.queries = np.split(
            _to_padded_matrix(embeddings, min_dim), [len(shard)]
        )
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self.ids = shard["vec_id"].to_numpy()
        self.query_ids = queries["vec_id"].to_numpy()

    def best(
        self, query_index: int, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of ``rows`` and their cosines, nearest first, excluding the query's own id."""
        rows = rows[self.ids[rows] != self.query_ids[query_index]]
        vector = self.queries[query_index]
        cosines = (self._vectors[rows] * vector).sum(axis=1) / (
            self._norms[rows] * math.sqrt((vector * vector).sum())
        )
        if len(rows) > k:
            top_k_mask = cosines >= np.partition(cosines, -k)[-k]
            rows = rows[top_k_mask]
            cosines = cosines[top_k_mask]
        order = np.lexsort((self.ids[rows], -cosines))[:k]
        return rows[order], cosines[order]


def _make_probe_search(
    quantizer: Quantizer, k: int, z_score: float, searched_radius: int
) -> Callable[..., pa.Table]:
    """Build a function that searches beyond ``searched_radius``. Each result includes the radius its score implies."""

    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not (len(shard) and len(queries)):
            return _RESULT_SCHEMA.empty_table()
        dim = len(quantizer.centre)
        tile = _Tile(shard, queries, dim)
        index = MultiIndex(_extract_codes(shard))
        results = []
        for query_index, (code, radius) in enumerate(
            zip(_extract_codes(queries), queries["radius"].to_pylist())
        ):
            unit_vector = _l2_normalize(tile.queries[query_index])[:dim]
            ball = HammingBall(index, code)
            rows, cosines = ball.grow(searched_radius)[:0], []
            while ball.radius < radius:
                new_rows = ball.grow(min(ball.radius + index.tables, radius))
                rows, cosines = tile.best(
                    query_index, np.concatenate([rows, new_rows]), k
                )
                if len(rows) == k:
                    radius = min(
                        radius, quantizer.radius(unit_vector, cosines[-1], z_score)
                    )
            for vec_id, cosine in zip(tile.ids[rows], cosines):
                results.append(
                    (
                        tile.query_ids[query_index],
                        vec_id,
                        cosine,
                        quantizer.radius(unit_vector, cosine, z_score),
                    )
                )
        return _to_result_table(results)

    return search


def _make_brute_force_search(k: int) -> Callable[..., pa.Table]:
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not (len(shard) and len(queries)):
            return _RESULT_SCHEMA.empty_table()
        tile, results = _Tile(shard, queries), []
        for query_index, query_id in enumerate(tile.query_ids):
            rows, cosines = tile.best(query_index, np.arange(len(shard)), k)
            results += [
                (query_id, vec_id, cosine, None)
                for vec_id, cosine in zip(tile.ids[rows], cosines)
            ]
        return _to_result_table(results)

    return search


def _extract_codes(table: pa.Table) -> np.ndarray:
    return (
        arrays.to_contiguous(table["code"]).flatten().to_numpy().reshape(len(table), -1)
    )


def _to_result_table(results: list[tuple]) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))
