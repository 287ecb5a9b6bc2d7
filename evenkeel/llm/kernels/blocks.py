"""Utilities for splitting Arrow columns into bounded blocks and viewing them as NumPy arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Counting kernels benefit from larger blocks. For other kernels they only increase memory usage.
COUNTING_BLOCK, ROW_BLOCK = 1 << 22, 1 << 20


def sizes(column: pa.Array) -> np.ndarray:
    """Return each row's length in bytes (text) or elements (list), summed across struct fields."""
    if pa.types.is_struct(column.type):
        return sum(map(sizes, column.flatten()))
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - offsets(lengths)[run_idx]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    binary = texts.cast(pa.large_binary())
    _, bounds, data = binary.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def block_slices(column: pa.Array, size: int) -> list[slice]:
    """Return slices of whole rows that start within `size` bytes or elements of each other."""
    block_ids = offsets(sizes(column))[:-1] // size
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    return [slice(start, end) for start, end in pairwise([*starts, len(column)])]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_block_udf(kernel: Callable[[pa.Array], pa.Array]) -> Callable:
    """Build an `arrow_udf` function that applies a kernel and yields one result per block."""

    def apply_kernel(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for rows in block_slices(column, ROW_BLOCK):
                yield kernel(column[rows])

    return apply_kernel


def make_block_mapper(
    kernel: Callable[..., dict], size: int = COUNTING_BLOCK, **kwargs
) -> Callable:
    """Build a `mapInArrow` function that maps each block of `text` rows to result columns."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in block_slices(batch["text"], size):
                yield pa.RecordBatch.from_pydict(kernel(batch[rows], **kwargs))

    return apply_kernel
