import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlelake.llm.hamming import SUBSTRING_BITS, HammingBall, MultiIndex, Quantizer
from candlelake.llm.neighbours import VectorIndex
from candlelake.llm.queries import nearest_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def test_query_reaches_90_percent_recall_with_exact_scores(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    unit_vecs = dict(zip(ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
    query_ids = [vid for vid in ids if vid % 50 == 0]
    nearest = {
        qid: sorted(set(ids) - {qid}, key=lambda vid: -unit_vecs[vid] @ unit_vecs[qid])[
            :5
        ]
        for qid in query_ids
    }
    ground_truth = {(qid, vid) for qid in query_ids for vid in nearest[qid]}

    actual = sorted(nearest_embeddings(spark, corpus_dir).collect())
    assert [row[:2] for row in actual] == [
        (qid, rank) for qid in query_ids for rank in range(1, 6)
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        row.score
        == pytest.approx(unit_vecs[row.query_id] @ unit_vecs[row.vec_id], 1e-12)
        for row in actual
    )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(ground_truth)


@pytest.mark.parametrize(("width", "spread", "shift"), [(200, 0.2, 0), (16, 3, 4)])
def test_recall_with_many_shards_and_duplicate_vectors(spark, width, spread, shift):
    rng = np.random.default_rng(0)
    centroids = shift + rng.normal(size=(30, width))
    vectors = centroids[rng.integers(30, size=1500)] + spread * rng.normal(
        size=(1500, width)
    )
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(1500), "embedding": list(vectors)})
    )
    assert (
        VectorIndex(df, sample_size=300, shard_size=200).recall(
            df.where("vec_id % 5 = 0"), 5
        )
        >= 0.95
    )


def test_probing_retrieves_every_code_within_the_radius():
    rng = np.random.default_rng(0)
    flipped = rng.random((2000, 4, SUBSTRING_BITS)) < rng.random((2000, 1, 1))
    codes = (flipped @ (1 << np.arange(SUBSTRING_BITS)) ^ 1234).astype(np.int16)
    ball = HammingBall(MultiIndex(codes), np.full(4, 1234, np.int16))
    distances = flipped.sum(axis=(1, 2))
    for prev_radius, radius in zip((-1, 0, 1, 3, 4, 10, 23), (0, 1, 3, 4, 10, 23, 48)):
        assert list(ball.grow(radius)) == list(
            np.flatnonzero((distances > prev_radius) & (distances <= radius))
        )


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(1).normal(size=(500, 24)) * np.geomspace(1, 0.05, 24)
    initial, trained = (Quantizer.fit(sample, 2, iterations) for iterations in (1, 30))
    assert np.allclose(trained.rotation @ trained.rotation.T, np.eye(24))
    assert (
        np.abs(sample @ trained.rotation).sum()
        > 1.03 * np.abs(sample @ initial.rotation).sum()
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1e300]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (4, [-3.0, 4.0]),
        (4, [-9.0]),
    ]
    df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    df = df.selectExpr("*", "'x' AS code", "NULL AS score", "1 AS shard")
    result_df = VectorIndex(df).search(
        df.where("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), 5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, -0.6),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert VectorIndex(df).search(df, 5).isEmpty()
