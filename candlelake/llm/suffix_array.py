"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes with a common prefix form an interval of the suffix array, and these intervals nest to form a tree. An
interval's longest common prefix (LCP) cannot be extended to the right without losing an occurrence. It is a maximal
repeat if it cannot be extended to the left either, that is, if the bytes preceding its occurrences are not all equal.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from candlelake.llm.arrays import flatten_to_bytes, concatenate_ranges, run_starts
from candlelake.llm.windows import window_hashes

# Sentinel for the preceding byte at the start of a string, or when the preceding bytes differ.
_LEFT_DIVERSE = -1
_INITIAL_KEY_BYTES = 64
_KEY_BYTES_PER_BATCH = 8 << 20


class Occurrences(NamedTuple):
    """Parallel arrays of each occurrence's repeat id, string index, offset and length, sorted by repeat id."""

    repeat: np.ndarray
    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def find_maximal_repeats(
    strings: pa.Array, copy_counts: np.ndarray, min_length: int
) -> Occurrences:
    """Return all occurrences of the maximal repeats of at least ``min_length`` bytes.

    ``strings`` must be distinct and at least that long. ``copy_counts`` gives the number of copies of each string.
    """
    data, offsets = flatten_to_bytes(strings)
    left_bytes = np.roll(data, 1).astype(np.int16)
    left_bytes[offsets[:-1]] = _LEFT_DIVERSE
    # Add the full-length suffix of each duplicated string a second time to represent its other copies.
    duplicate_starts = offsets[:-1][copy_counts > 1]
    unique_starts = np.union1d(
        _find_candidate_suffixes(data, offsets, left_bytes, min_length),
        duplicate_starts,
    )
    starts = np.concatenate([unique_starts, duplicate_starts])
    string_indices = np.searchsorted(offsets, starts, "right") - 1
    order, lcp = _sort_suffixes(data, starts, offsets[string_indices + 1])
    intervals = _left_diverse_intervals(
        (lcp * (lcp >= min_length)).tolist(), left_bytes[starts[order]].tolist()
    )
    lengths, first_ranks, counts = np.array(list(intervals), np.int64).reshape(-1, 3).T
    suffixes = order[concatenate_ranges(first_ranks, counts)]
    repeat_ids = np.repeat(np.arange(len(counts)), counts)
    suffixes, repeat_ids = (
        suffixes[suffixes < len(unique_starts)],
        repeat_ids[suffixes < len(unique_starts)],
    )
    return Occurrences(
        repeat_ids,
        string_indices[suffixes],
        starts[suffixes] - offsets[string_indices[suffixes]],
        lengths[repeat_ids],
    )


def _find_candidate_suffixes(
    data: np.ndarray, offsets: np.ndarray, left_bytes: np.ndarray, width: int
) -> np.ndarray:
    """Return the start positions of the suffixes that need sorting.

    If all suffixes with a given prefix are preceded by the same byte, their subtree contains no maximal repeat.
    """
    starts = concatenate_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    hashes = window_hashes(data, width)
    starts = starts[np.argsort(hashes[starts])]
    group_starts = run_starts(hashes[starts])
    suffix_left_bytes = left_bytes[starts]
    group_sizes = np.diff(group_starts, append=len(starts))
    min_left_bytes = np.minimum.reduceat(suffix_left_bytes, group_starts)
    is_left_diverse = (min_left_bytes == _LEFT_DIVERSE) | (
        min_left_bytes != np.maximum.reduceat(suffix_left_bytes, group_starts)
    )
    return starts[np.repeat(is_left_diverse & (group_sizes > 1), group_sizes)]


def _sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length between each entry and the next.

    Each pass sorts the runs of still-tied suffixes by their next bytes, using wider keys as fewer ties remain.
    """
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    tied_with_next, depth = order < len(starts) - 1, 0
    while tied_with_next.any():
        tied_with_previous = np.roll(tied_with_next, 1)
        ranks = np.flatnonzero(tied_with_next | tied_with_previous)
        width = max(
            _INITIAL_KEY_BYTES, min(2 * depth, _KEY_BYTES_PER_BATCH // len(ranks))
        )
        run_ids = np.cumsum(~tied_with_previous[ranks])
        suffixes = order[ranks]
        refined_order, partial_lcp = _sort_within_runs(
            data, run_ids, starts[suffixes] + depth, ends[suffixes], width
        )
        order[ranks] = suffixes[refined_order]
        lcp[ranks[:-1]] += partial_lcp * tied_with_next[ranks[:-1]]
        tied_with_next[ranks[:-1]] &= partial_lcp == width
        depth += width
    return order, lcp


def _sort_within_runs(
    data: np.ndarray,
    run_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings by run id and ``width``-byte prefix. Return the order and the LCP lengths of adjacent prefixes."""
    lengths = np.minimum(ends - starts, width)
    prefixes = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    prefixes *= np.arange(width) < lengths[:, None]
    # Append the length to the sort key to distinguish padding from actual zero bytes.
    run_key, length_key = (
        values.astype(">u4")[:, None].view(np.uint8) for values in (run_ids, lengths)
    )
    sort_keys = np.hstack([run_key, prefixes, length_key])
    order = np.argsort(sort_keys.view(f"S{sort_keys.shape[1]}").ravel(), kind="stable")
    prefixes, lengths = prefixes[order], lengths[order]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return order, np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))


def _left_diverse_intervals(
    lcp: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding each maximal repeat's length, first rank and interval size."""
    stack = [[0, 0, _LEFT_DIVERSE]]
    for rank, (next_depth, left_byte) in enumerate(zip(lcp, left_bytes)):
        first_rank = rank
        while next_depth < stack[-1][0]:
            depth, first_rank, interval_left_byte = stack.pop()
            if left_byte != interval_left_byte or left_byte == _LEFT_DIVERSE:
                left_byte = _LEFT_DIVERSE
                yield depth, first_rank, rank + 1 - first_rank
        if next_depth > stack[-1][0]:
            stack.append([next_depth, first_rank, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = _LEFT_DIVERSE
