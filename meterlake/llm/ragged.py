"""Ragged array helpers. Variable-length lists are stored as a flat values array plus boundary offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated positions covered by all spans, and each span's offset into that array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions, offsets


def take(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the lists at ``indices``."""
    starts = offsets.take(indices)
    positions, new_offsets = expand_spans(starts, offsets[1:].take(indices) - starts)
    return values.take(positions), new_offsets


def reduce(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list to one value with ``ufunc``, summing by default. Empty lists yield 0."""
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty_idx], axis=0)
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), reduced.dtype)
    result[non_empty_idx] = reduced
    return result


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size is at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def from_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and its offsets. Nulls are not supported."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with each list's raw bytes as one value."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
