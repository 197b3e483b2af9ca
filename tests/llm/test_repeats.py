import hashlib
import random
import re
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlelake.llm.arrays import flatten_to_bytes
from candlelake.llm.queries import repeated_passage_removal
from candlelake.llm.repeats import RepeatIndex
from candlelake.llm.suffix_array import find_maximal_repeats
from candlelake.llm.windows import split_into_fragments
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_multiset,
    mutate_text,
    id_order,
    generate_text,
)


def reference_remove_repeats(rows, width):
    """Yield ``(doc_id, n_bytes, removed, kept)`` for each document, using a brute-force index of all windows."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, text in sorted(texts, key=lambda row: id_order(row[0])):
        sort_key, repeat_mask = id_order(doc_id), bytearray(len(text))
        for start in range(len(text) - width + 1):
            if first_seen.setdefault(text[start : start + width], sort_key) < sort_key:
                repeat_mask[start : start + width] = b"\1" * width
        kept = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", repeat_mask)
        )
        yield doc_id, len(text), tuple(
            run.span() for run in re.finditer(b"\1+", repeat_mask)
        ), kept


def deduplicated(df):
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


def collect_repeat_groups(index):
    groups = defaultdict(list)
    for repeat_id, *occurrence in index.occurrences().collect():
        groups[repeat_id].append(tuple(occurrence))
    return list(groups.values())


def find_occurrences(texts, passage):
    pattern = re.compile(b"(?=" + re.escape(passage) + b")")
    return [
        (doc_id, match.start())
        for doc_id, text in texts.items()
        for match in pattern.finditer(text)
    ]


def extend_matches(texts, matches, length):
    """Extend matches in both directions while their bytes agree, returning ``(doc_id, start, length)`` for each."""

    def all_match_at(offset):
        seen = {
            texts[doc_id][pos + offset : pos + offset + 1] if pos + offset >= 0 else b""
            for doc_id, pos in matches
        }
        return len(seen) == 1 and b"" not in seen

    left_extent = next(step for step in count() if not all_match_at(-1 - step))
    right_extent = next(step for step in count(length) if not all_match_at(step))
    return tuple(
        sorted(
            (doc_id, start - left_extent, left_extent + right_extent)
            for doc_id, start in matches
        )
    )


def test_query_matches_brute_force_reference(spark, corpus_dir, corpus):
    expected = [
        (doc_id, size, size - len(kept), len(removed), hashlib.sha256(kept).hexdigest())
        for doc_id, size, removed, kept in reference_remove_repeats(corpus, 50)
    ]
    assert to_multiset(repeated_passage_removal(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("width", "tuning"),
    [(50, {}), (50, {"block_bytes": 20_000, "rare": 2, "crowd": 9}), (7, {})],
)
def test_edge_case_rows_and_near_duplicates(spark, width, tuning):
    rows = EDGE_CASE_ROWS + [
        (100 + seed, mutate_text(generate_text(9, 60), seed, 2)) for seed in range(60)
    ]
    result_df = RepeatIndex(
        make_documents_df(spark, rows), width, **tuning
    ).deduplicated()
    assert deduplicated(result_df) == to_multiset(reference_remove_repeats(rows, width))


def test_ignores_matches_below_min_length_or_across_document_boundaries(spark):
    passage = generate_text(7, 40).encode("ascii", "ignore").decode()[:50]
    rows = [
        (1, f"<{passage}>"),
        (2, f"({passage[:49]})"),
        (3, passage[:25]),
        (4, passage[25:]),
        (5, f"[{passage}]"),
    ]
    actual = (
        RepeatIndex(make_documents_df(spark, rows).coalesce(1)).deduplicated().collect()
    )
    assert {row.doc_id: bytes(row.kept) for row in actual if row.removed} == {5: b"[]"}


def test_groups_all_occurrences_of_a_passage_into_one_repeat(spark):
    passage = generate_text(7, 300)
    size = len(passage.encode())
    rows = [
        (1, f"<{passage}>"),
        (2, f"{passage}.({passage})"),
        (None, f"....[{passage}"),
        (4, generate_text(8, 300)),
    ]
    groups = collect_repeat_groups(RepeatIndex(make_documents_df(spark, rows)))
    assert list(map(set, groups)) == [
        {(1, 1, size), (2, 0, size), (2, size + 2, size), (None, 5, size)}
    ]


def test_long_duplicate_containing_frequent_passage_is_one_repeat(spark):
    passage = generate_text(7, 40)
    prefix = generate_text(8, 20_000)
    text = f"{prefix}<{passage}>{generate_text(9, 20_000)}"
    passage_rows = [
        (doc_id, f"{chr(doc_id)}{passage}{chr(doc_id)}") for doc_id in range(65, 125)
    ]
    groups = collect_repeat_groups(
        RepeatIndex(
            make_documents_df(spark, [(1, text), (1, text), (2, None), *passage_rows])
        )
    )
    size = len(passage.encode())
    occurrences = [(1, len(prefix.encode()) + 1, size)] * 2 + [
        (doc_id, 1, size) for doc_id, _ in passage_rows
    ]
    assert sorted(map(sorted, groups)) == [
        [(1, 0, len(text.encode()))] * 2,
        occurrences,
    ]


@pytest.mark.parametrize(
    ("width", "tuning"),
    [(50, {}), (12, {"block_bytes": 4_000, "rare": 3, "crowd": 30})],
)
def test_repeats_are_maximal_complete_and_cover_every_duplicate_window(
    spark, width, tuning
):
    near_duplicates = [mutate_text(generate_text(9, 50), seed, 2) for seed in range(45)]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                "",
                "a" * 300,
                "ab" * 90 + "a" * 70,
                generate_text(3, 40),
                generate_text(3, 60),
            ]
        )
    )
    texts = {doc_id: text.encode() for doc_id, text in rows}
    windows = defaultdict(list)
    for doc_id, text in texts.items():
        for start in range(len(text) - width + 1):
            windows[text[start : start + width]].append((doc_id, start))
    groups = [
        tuple(sorted(occurrences))
        for occurrences in collect_repeat_groups(
            RepeatIndex(make_documents_df(spark, rows), width, **tuning)
        )
    ]
    assert len(groups) == len(set(groups))
    assert set(groups) >= {
        extend_matches(texts, matches, width)
        for matches in windows.values()
        if len(matches) > 1
    }
    for group in groups:
        doc_id, start, length = group[0]
        assert len(group) > 1 and length >= width
        assert group == extend_matches(
            texts,
            find_occurrences(texts, texts[doc_id][start : start + length]),
            length,
        )


def test_null_text_and_empty_input(spark, no_documents):
    assert deduplicated(
        RepeatIndex(make_documents_df(spark, [(1, None)])).deduplicated()
    ) == to_multiset([(1, 0, (), b"")])
    index = RepeatIndex(no_documents)
    assert index.deduplicated().isEmpty() and index.occurrences().isEmpty()


_PIECES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"a" * 70]), min_size=3, max_size=7
).map(b"".join)


@settings(deadline=None, max_examples=60, database=None)
@given(st.dictionaries(_PIECES, st.integers(1, 2), min_size=1, max_size=4))
def test_find_maximal_repeats_matches_brute_force(counts):
    strings = list(counts)
    substrings = defaultdict(list)
    for text_id, text in enumerate(strings):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                substrings[text[start:end]] += [
                    (text_id, start, text[:start][-1:], text[end:][:1])
                ] * counts[text]

    def cannot_extend(adjacent_bytes):
        return b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1

    expected = [
        sorted({(text_id, start, len(repeat)) for text_id, start, *_ in matches})
        for repeat, matches in substrings.items()
        if len(matches) > 1 and all(map(cannot_extend, list(zip(*matches))[2:]))
    ]
    groups = defaultdict(list)
    for repeat, *occurrence in zip(
        *find_maximal_repeats(pa.array(strings), np.array(list(counts.values())), 3)
    ):
        groups[repeat].append(tuple(occurrence))
    assert sorted(map(sorted, groups.values())) == sorted(expected)


def test_fragments_cover_each_window_once_and_equal_windows_share_an_anchor():
    rng = random.Random(0)
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, 11, 12, 70_000, 0, 13, 5)
    ]
    data, offsets = flatten_to_bytes(pa.array(texts))
    fragments = zip(*split_into_fragments(data, offsets, 12))
    anchors = [
        (start + step, anchor)
        for start, size, anchor in fragments
        for step in range(size)
    ]
    assert [pos for pos, _ in anchors] == [
        pos for low, high in zip(offsets, offsets[1:]) for pos in range(low, high - 11)
    ]
    window_anchor_pairs = {
        (data[pos : pos + 12].tobytes(), anchor) for pos, anchor in anchors
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))
