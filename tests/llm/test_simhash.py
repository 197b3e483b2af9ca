import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from candlelake.llm.queries import simhash_components
from candlelake.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    generate_grid_candidates,
    find_near_duplicates,
)
from candlelake.session import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_multiset,
    mutate_text,
    id_order,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(rows):
    """Compare all pairs and return each row's ID, fingerprint and connected component (as row indices)."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2 and components[
            i
        ] is not components[j]:
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return [
        (row[0], fp, frozenset(component))
        for row, fp, component in zip(rows, fingerprints, components)
    ]


def expected_rows(rows):
    return [
        (doc_id, fp, min((rows[member][0] for member in component), key=id_order))
        for doc_id, fp, component in reference_components(rows)
    ]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_query_matches_all_pairs_reference(spark, corpus_dir, corpus):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected_rows(corpus)
    ]
    assert to_multiset(simhash_components(spark, corpus_dir)) == to_multiset(expected)


def test_edge_case_rows_and_large_near_duplicate_cluster(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + seed, mutate_text(generate_text(9, 200), seed)) for seed in range(150)
    ]
    expected = [
        (doc_id, to_signed_int64(fp), component_id)
        for doc_id, fp, component_id in expected_rows(rows)
    ]
    assert (
        len({fp for _, fp, _ in expected})
        > len({component_id for *_, component_id in expected}) + 30
    )
    assert to_multiset(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("distance", "segments", "tile_size"),
    [(2, 32, 256), (2, 32, 4), (2, 16, 256), (3, 8, 256), (0, 32, 256), (2, 2, 4)],
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, segments, tile_size):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    bits = [*range(8), 31, 32, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3))) for _ in range(400)
    )
    fingerprints = {
        to_signed_int64(centre ^ mask) for centre, mask in zip(centres * 40, flip_masks)
    }
    expected = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    assert to_multiset(
        find_similar_pairs(df, distance, segments, tile_size)
    ) == to_multiset(expected)


def test_unrelated_fingerprints_yield_few_candidate_pairs(spark):
    unrelated_df = spark.range(30_000).select(xxhash64("id").alias("fingerprint"))
    assert generate_grid_candidates(unrelated_df, 2).count() < 3


def test_grid_join_uses_sort_merge_for_small_materialized_input(spark, capsys):
    fingerprints_df = materialize(
        spark.range(100).select(xxhash64("id").alias("fingerprint"))
    )
    generate_grid_candidates(fingerprints_df, 2).explain()
    assert re.findall(r"(\w+Join) \[cell#\w+, tile#", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]


def test_component_labelling_does_not_broadcast_corpus(awkward, capsys):
    find_near_duplicates(awkward).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_deduplication_keeps_one_input_row_per_component(awkward):
    components = {component for *_, component in reference_components(EDGE_CASE_ROWS)}
    deduped_rows = drop_near_duplicates(awkward).collect()
    min_ids = [
        min((EDGE_CASE_ROWS[member][0] for member in component), key=id_order)
        for component in components
    ]
    assert to_multiset(row[:1] for row in deduped_rows) == to_multiset(zip(min_ids))
    assert to_multiset(deduped_rows) <= to_multiset(awkward)


def test_empty_input(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()
