"""Helpers for ragged arrays and for running NumPy code on size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.operators.arrow import numbers

# Intermediate arrays need tens of bytes per byte of text, so each task uses about 100 MB.
SLICE_BYTES = 2**21


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``limit``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Group texts into slices of up to ``SLICE_BYTES``, without splitting any individual text."""
    return slice_by_size(numbers(pc.binary_length(texts).fill_null(0)), SLICE_BYTES)


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel(texts, *others)`` on one slice at a time."""

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        chunks = [
            [column[rows] for column in columns] for rows in text_slices(columns[0])
        ]
        return pa.concat_arrays([kernel(*chunk) for chunk in chunks])

    return F.arrow_udf(apply_kernel, return_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Reduce each consecutive segment of ``values``, returning zero for empty segments."""
    result = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    non_empty = sizes > 0
    result[non_empty] = operation.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty]
    )
    return result


def lists(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive segments of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array without copying ``data``; the inverse of :func:`byte_view`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
