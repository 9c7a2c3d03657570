"""Flat NumPy views of Arrow batches for vectorised, memory-efficient text processing."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
ROWS_PER_CHUNK = 256
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_ranges(pc.binary_length(texts).to_numpy() + 1, limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into batches containing roughly `limit` bytes of `column` each."""
    for batch in batches:
        for row_slice in text_slices(batch[column], limit):
            yield batch[row_slice]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of `batches` as Python dicts, converting one chunk at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CHUNK):
            yield from batch.slice(start, ROWS_PER_CHUNK).to_pylist()


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema, n_rows: int = ROWS_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, n_rows)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their start offsets, with the total length as the last offset."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))
