"""Rolling hashes over byte windows, and minimizer-based text splitting (Roberts et al., 2004)."""

from collections.abc import Iterator

import numpy as np

from candlelake.llm.arrays import run_starts

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Small enough for a batch to stay in the CPU cache across passes.
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2**24 - 1)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one item to ``width``, at most doubling it each time."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each integer, well mixed in both the high and low bits."""
    hashes = values.astype(np.uint64)
    for _ in range(2):
        hashes *= np.uint64(_HASH_MULTIPLIER)
        hashes ^= hashes >> np.uint64(32)
    return (hashes >> np.uint64(1)).astype(np.int64)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` bytes. Only the high bits are well mixed."""
    hashes = data.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(width)):
        shifted = hashes[step:]
        hashes = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2**level, 2**64))
        hashes += shifted
    hashes *= np.uint64(_HASH_MULTIPLIER)
    return hashes


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of concatenated texts into runs, and return each run's start, window count and anchor hash.

    A window's anchor is its minimizer: the half-length substring with the smallest hash. It depends only on the
    window's bytes, so identical windows have the same anchor at any position, and adjacent windows usually share one.
    """
    boundaries, anchors = [], []
    for batch_start in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
        overlap_start = max(batch_start - 1, 0)
        starts, hashes = _find_anchor_runs(
            data[overlap_start : batch_start + _WINDOW_BATCH_SIZE + width - 1], width
        )
        boundaries.append(overlap_start + starts[batch_start - overlap_start :])
        anchors.append(hashes[batch_start - overlap_start :])
    if not boundaries:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    boundaries = np.concatenate(boundaries)
    anchors = np.concatenate(anchors)
    stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    split_points = np.sort(np.concatenate([boundaries, offsets, stops]))
    starts = split_points[:-1]
    sizes = np.diff(split_points)
    is_valid = (sizes > 0) & (
        starts < stops[np.searchsorted(offsets[:-1], starts, "right") - 1]
    )
    return (
        starts[is_valid],
        sizes[is_valid],
        anchors[np.searchsorted(boundaries, starts[is_valid], "right") - 1],
    )


def _find_anchor_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    anchor_width = (width + 1) // 2
    hashes = window_hashes(data, anchor_width)
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width - anchor_width + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = run_starts(minimizers)
    return starts, hashes[minimizers[starts] & _POSITION_MASK]
