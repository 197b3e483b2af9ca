"""Convert between variable-length Arrow arrays and flat NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch, pa.Table)


def slice_by_size(
    rows: Rows, sizes: pa.Array | np.ndarray, limit: int
) -> Iterator[Rows]:
    """Yield slices of whole rows whose ``sizes`` sum to roughly ``limit``, to bound a task's memory usage."""
    for start, end in pairwise(
        [*run_starts(sizes_to_offsets(sizes)[:-1] // limit), len(rows)]
    ):
        yield rows.slice(start, end - start)


def slice_by_text_bytes(rows: Rows, limit: int) -> Iterator[Rows]:
    """Yield slices with roughly ``limit`` bytes in their ``text`` column."""
    return slice_by_size(rows, pc.binary_length(rows["text"]), limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``slice_by_text_bytes`` to each of a task's batches."""
    for batch in batches:
        yield from slice_by_text_bytes(batch, limit)
        del batch
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory. The allocator retains freed memory, and Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: pa.Array | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the first index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def concatenate_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_contiguous(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null texts."""
    texts = to_contiguous(texts).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array backed by the memory of ``values``, split at ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return binary_array(
        data[concatenate_ranges(starts, sizes)], sizes_to_offsets(sizes)
    )


def list_array(
    values: pa.Array | pa.ChunkedArray | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), to_contiguous(values)
    )


def concatenate_lists(
    lists: pa.ListArray, indices: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ``lists`` selected by each row of ``indices``, returning flat values and their offsets."""
    selected = lists.take(indices.flatten())
    return (
        selected.flatten().to_numpy(),
        sizes_to_offsets(selected.value_lengths())[
            sizes_to_offsets(indices.value_lengths())
        ],
    )
