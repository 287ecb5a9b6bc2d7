"""Persist flat arrays as an Arrow IPC file on shared storage and memory-map them for reading."""

import mmap
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs


def save(uri: str, arrays: Iterable[np.ndarray]) -> None:
    """Write the arrays atomically, so concurrent task attempts never expose a partial file."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
    filesystem, path = _resolve_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


def load(uri: str) -> list[np.ndarray]:
    """Load the arrays as views of a memory map. Remote files are downloaded into memory first."""
    filesystem, path = _resolve_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        mapped = pa.memory_map(path)
    else:
        with filesystem.open_input_file(path) as source:
            mapped = pa.py_buffer(mmap.mmap(-1, source.size()))
            source.readinto(mapped)
    return [
        column.values.to_numpy()
        for column in pa.ipc.open_file(mapped).get_batch(0).columns
    ]


def save_and_mmap(
    uri: str, arrays: Iterable[np.ndarray], keep_file: bool
) -> list[np.ndarray]:
    """Save the arrays to a new file and return memory-mapped views of them.

    Unless `keep_file` is set, the file is deleted and its data lasts only as long as the views.
    """
    uri = uri if keep_file else f"{uri}.{uuid.uuid4().hex}"
    save(uri, arrays)
    mapped = load(uri)
    if not keep_file:
        filesystem, path = _resolve_uri(uri)
        filesystem.delete_file(path)
    return mapped


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return a URI's filesystem and path. Spark URIs are unescaped, but Arrow expects escaping."""
    return fs.FileSystem.from_uri(
        uri if uri.startswith("/") else quote(uri, safe=":/@")
    )
