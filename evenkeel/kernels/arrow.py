"""Conversion helpers for Arrow batches and NumPy arrays.

Input nulls become NaN. Undefined results are returned as NaN, and the calling operator converts
them to null.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Approximate limit on cells per matrix, to bound task memory.
MAX_CELLS = 8_000_000
# Spark limits batches by rows and bytes, but processing a list takes many times its size in memory.
MAX_ELEMENTS = 250_000


def make_batch_mapper(kernel: Callable[..., dict], **kwargs) -> Callable:
    """Build a `mapInArrow` function that gets its output columns from `kernel(batch, **kwargs)`.

    Batches with long lists are split into row slices, each yielding its own output batch.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                with np.errstate(all="ignore"):
                    columns = kernel(chunk, **kwargs)
                yield pa.RecordBatch.from_pydict(columns)

    return map_batches


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most `MAX_ELEMENTS` list elements. An oversized row gets its own slice."""
    lengths = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if isinstance(column, pa.ListArray | pa.LargeListArray):
            lengths += to_numpy(column.value_lengths().fill_null(0))
    ends, start = np.cumsum(lengths), 0
    while start < batch.num_rows:
        max_end = ends[start] - lengths[start] + MAX_ELEMENTS
        stop = max(int(np.searchsorted(ends, max_end, side="right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def to_numpy(array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array."""
    return array.to_numpy(zero_copy_only=False)


def unnest(list_column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Flatten a list column and return its values with each list's end offset and length."""
    lengths = to_numpy(list_column.value_lengths()).astype(np.int64)
    return list_column.flatten(), np.cumsum(lengths), lengths


def columns_except(batch: pa.RecordBatch, excluded: str) -> dict:
    """Return all batch columns except `excluded`, keyed by name."""
    return {name: batch[name] for name in batch.schema.names if name != excluded}


def chunk_row_indices(row_indices: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    """Split row indices into non-empty chunks of at most roughly `MAX_CELLS` matrix cells."""
    chunks = np.array_split(
        row_indices, len(row_indices) * int(cells_per_row) // MAX_CELLS + 1
    )
    return [chunk for chunk in chunks if len(chunk)]
