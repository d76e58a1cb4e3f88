"""Utilities for ragged arrays, stored as a flat NumPy array of values plus ``offsets``.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``, which matches Arrow's layout for lists and
strings.
"""

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def to_contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: ArrowColumn) -> np.ndarray:
    return to_contiguous(column).to_numpy(zero_copy_only=False)


def flat(lists: ArrowColumn) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return to_numpy(to_contiguous(lists).flatten())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_buffer(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = to_contiguous(texts.cast(pa.large_binary())).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray, binary: bool = False
) -> pa.Array:
    """Wrap bytes as an Arrow string or binary array without copying them."""
    offset_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    dtype = pa.binary() if binary else pa.string()
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )
