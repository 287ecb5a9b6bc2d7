"""Shuffle the columns of integer matrices between tasks as compressed messages.

The first row of a matrix holds each column's sender key and is sorted in ascending order.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

_ESCAPE = (1 << 31) - 1


def dispatch(
    matrix: np.ndarray, destinations: np.ndarray, n_tasks: int, stride: int
) -> dict:
    """Build one `payload` per group of `stride` consecutive destinations, for one `task` in it.

    Unless the stride is 1, that task must forward the columns with a smaller stride.
    """
    groups = (destinations // stride).astype(np.min_scalar_type(n_tasks))
    sort_order = np.argsort(groups, kind="stable")
    groups, starts = np.unique(groups[sort_order], return_index=True)
    base_task = groups.astype(np.int64) * stride
    salt = xxhash.xxh32_intdigest(matrix[0].tobytes())
    batches = (
        sort_order[start:end] for start, end in pairwise([*starts, len(sort_order)])
    )
    return {
        "task": (base_task + salt % np.minimum(stride, n_tasks - base_task)).astype(
            np.int32
        ),
        "payload": pa.array(
            [_pack(matrix.take(batch, axis=1)) for batch in batches], pa.binary()
        ),
    }


def receive(messages: pa.Table, n_rows: int) -> np.ndarray:
    """Decode all messages into one matrix, with columns sorted by sender."""
    matrices = (
        _unpack(payload.as_buffer(), n_rows)
        for payload in messages["payload"].drop_null()
    )
    matrix = np.hstack([np.zeros((n_rows, 0), np.int64), *matrices])
    return matrix.take(np.argsort(matrix[0], kind="stable"), axis=1)


def _pack(matrix: np.ndarray) -> bytes:
    """Compress the rows as int32 byte planes, and append the few oversized values uncompressed."""
    matrix[0] = np.diff(matrix[0], prepend=0)
    clipped = np.clip(matrix, -_ESCAPE, _ESCAPE).astype("<i4")
    planes = clipped.view(np.uint8).reshape(len(matrix), -1, 4).transpose(0, 2, 1)
    overflow = matrix[np.abs(clipped) == _ESCAPE].astype("<i8")
    return b"".join([*_compress_planes(planes.reshape(4 * len(matrix), -1)), overflow])


def _compress_planes(planes: np.ndarray) -> Iterator[bytes]:
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    for plane in planes:
        yield stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    yield stream.flush()


def _unpack(payload: pa.Buffer, n_rows: int) -> np.ndarray:
    stream = zstandard.ZstdDecompressor().decompressobj()
    planes = np.frombuffer(stream.decompress(payload), np.uint8).reshape(n_rows, 4, -1)
    clipped = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i4")[:, :, 0]
    matrix = clipped.astype(np.int64)
    matrix[np.abs(clipped) == _ESCAPE] = np.frombuffer(stream.unused_data, "<i8")
    np.cumsum(matrix[0], out=matrix[0])
    return matrix
