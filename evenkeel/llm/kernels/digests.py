"""Checksums of encoded and decoded texts."""

import hashlib
from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa

from evenkeel.llm.kernels.blocks import offsets, sizes, to_struct_array


def checksums(trips: pa.StructArray) -> pa.Array:
    """Return the token count and SHA-256 of `token_ids` (little-endian uint32) and of `decoded`."""
    ids, decoded = trips.flatten()
    flat_ids = ids.flatten().to_numpy().astype("<u4")
    return to_struct_array(
        n_tokens=sizes(ids),
        ids_sha256=_sha256(
            flat_ids[start:end] for start, end in pairwise(offsets(sizes(ids)))
        ),
        decoded_sha256=_sha256(decoded.to_pylist()),
    )


def _sha256(buffers: Iterable) -> pa.Array:
    return pa.array([hashlib.sha256(buffer).hexdigest() for buffer in buffers])
