import json
import struct
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlelake import UsageError
from candlelake.llm.byte_bpe import encode_texts
from candlelake.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack,
    plan_packing,
)
from candlelake.llm.queries import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    packed_sequences,
    sequence_layout,
)
from candlelake.llm.vocabulary import Vocabulary
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, to_multiset

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def indenting_vocabulary(vocabulary):
    """Extend the vocabulary with a synthetic two-space token, as found in source code vocabularies."""
    config = json.loads(vocabulary.definition)
    model, space = config["model"], "Ġ"
    model["vocab"][2 * space] = len(model["vocab"])
    model["merges"].append(
        f"{space} {space}" if isinstance(model["merges"][0], str) else [space, space]
    )
    return Vocabulary(json.dumps(config))


def reference_pieces(vocabulary, rows, capacity=2048):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, zlib.crc32(
                struct.pack(f"<{end - start}I", *ids[start:end])
            )


def pack_sequentially(lengths, capacity):
    """Pack pieces one at a time and return the sorted token counts of the resulting sequences."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large:
        seq_lengths.append(large.pop())
        if candidates := [
            length for length in large if length + seq_lengths[-1] <= capacity
        ]:
            large.remove(candidates[-1])
            seq_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if feasible := [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]:
            seq_lengths[seq_lengths.index(max(feasible))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def get_contiguous_fills(placements):
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert list(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


def assert_packed(layout_df, expected):
    rows = layout_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    seq_lengths = get_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert seq_lengths == pack_sequentially([row.length for row in rows], 2048)
    return seq_lengths


def test_query_matches_reference_tokenizer_with_high_packing_efficiency(
    spark, vocabulary, corpus_dir, corpus
):
    seq_lengths = assert_packed(
        packed_sequences(spark, corpus_dir), reference_pieces(vocabulary, corpus)
    )
    assert sum(seq_lengths) > 0.99 * 2048 * len(seq_lengths)


def test_edge_case_rows(awkward, vocabulary):
    assert_packed(
        sequence_layout(awkward), reference_pieces(vocabulary, EDGE_CASE_ROWS)
    )


def test_splits_only_oversized_documents_and_preserves_tokens(spark, vocabulary):
    docs_df = make_documents_df(spark, [(1, "a b c"), (2, "d e f g"), (3, None)])
    sequences = assemble_sequences(
        pack(tokenize_into_pieces(docs_df, vocabulary, 4, end_id=0), 4)
    ).collect()
    ids = [
        [token_id for (token_id,) in struct.iter_unpack("<I", row.packed_ids)]
        for row in sequences
    ]
    offsets_by_text = {
        vocabulary.tokenizer.decode(token_ids): row.offsets
        for token_ids, row in zip(ids, sequences)
    }
    assert offsets_by_text in (
        {"a b c!": [0], " e f g!": [0], remainder: [0, 1]} for remainder in ("d!", "!d")
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_packing_matches_sequential_packing(lengths):
    placements = [
        (
            run.sequence_id + rank // run.per_sequence,
            run.offset + rank % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_packing(Counter(lengths), 30)
        for rank in range(run.pieces)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_contiguous_fills(placements) == pack_sequentially(lengths, 30)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packing({length: 10**9 + length for length in range(1, 2049)}, 2048))
        < 20_000
    )


def test_duplicate_rows_get_distinct_placements_despite_column_name_collisions(spark):
    df = spark.createDataFrame(
        [(2, "kept", "old")] * 5, "length int, row string, offset string"
    )
    assert to_multiset(pack(df, 6)) == to_multiset(
        (2, "kept", i // 3, 2 * (i % 3)) for i in range(5)
    )


@pytest.mark.parametrize("length", [None, 0, 7])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(UsageError):
        pack(spark.createDataFrame([(length,)], "length int"), 6)


def test_rejects_lossy_vocabulary(awkward):
    with pytest.raises(UsageError):
        tokenize_into_pieces(awkward, Vocabulary.load(WORD_VOCABULARY), 8, 0)


def test_empty_input(no_documents):
    assert sequence_layout(no_documents).isEmpty()


_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\u00a0", "a", "'s", "1", "é", "<", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.lists(_FRAGMENTS, max_size=8).map("".join), min_size=1, max_size=5))
@example(["a  ", "a"])
def test_token_ids_are_independent_of_subsequent_texts_in_batch(
    indenting_vocabulary, texts
):
    [(_, ids, offsets)] = encode_texts(
        pa.record_batch({"text": texts}), indenting_vocabulary
    )
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == indenting_vocabulary.encode(texts)
