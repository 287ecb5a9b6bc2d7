"""No-random-access top-k (Fagin, Lotem and Naor, 2003) for one shard of integer vectors.

Each dimension is a list of the shard's rows sorted by value. Weights can be positive or negative,
so each list is scanned from both ends inward, and the two cursors bound every unseen value.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.kernels.blocks import run_indices, sizes

_BOUNDS_AT_ONCE = 1 << 19


def search_shard(rows: pa.Table, k: int) -> pa.Table:
    """Return the top `k` non-query rows for each `is_query` row, excluding those with its id."""
    queries = rows.filter(rows["is_query"])
    candidates = rows.filter(pc.invert(rows["is_query"])).sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    n_dims = max(1, sizes(rows["vector"]).max())
    weights = _to_matrix(queries, n_dims)
    vectors = _to_matrix(candidates, n_dims)

    top_k, _ = top_k_rows(weights, vectors, query_ids, ids, k)
    query_idx = np.repeat(np.arange(len(queries)), top_k.shape[1])
    match_idx = top_k.ravel()
    allowed = query_ids[query_idx] != ids[match_idx]
    query_idx = query_idx[allowed]
    match_idx = match_idx[allowed]
    dtype = _exact_dtype(weights, vectors)
    scores = (weights[query_idx].astype(dtype) * vectors[match_idx].astype(dtype)).sum(
        axis=1
    )
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "query_digest": queries["digest"].to_numpy()[query_idx],
            "vec_id": ids[match_idx],
            "score": scores.clip(-(2**63), 2**63 - 1).astype(np.int64),
        }
    )


def top_k_rows(
    weights: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` rows, unordered, and its scan depth from each end of the lists.

    Each pass scans three quarters of the remaining entries for the queries not yet converged.
    """
    n, k = len(vectors), min(k, len(vectors))
    top_k = np.zeros((len(weights), k), np.int64)
    depths = np.zeros(len(weights), np.int64)
    if not top_k.size:
        return top_k, depths
    dtype = _exact_dtype(weights, vectors)
    sorted_idx = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, sorted_idx, axis=0).astype(dtype)
    lower = np.empty_like(values)
    upper = np.empty_like(values)
    unseen = np.ones(vectors.shape, bool)
    dimensions = np.arange(vectors.shape[1])
    pending, depth = np.arange(len(weights)), 0
    while len(pending):
        next_depth = min(depth + max(1, 3 * (n - 2 * depth) // 8), (n + 1) // 2)
        for span in (slice(depth, next_depth), slice(n - next_depth, n - depth)):
            lower[sorted_idx[span], dimensions] = upper[
                sorted_idx[span], dimensions
            ] = values[span]
            unseen[sorted_idx[span], dimensions] = False
        np.copyto(lower, values[next_depth - 1], where=unseen)
        np.copyto(upper, values[n - next_depth], where=unseen)
        depth = next_depth
        midpoints = (upper + lower).T * n
        ranges = (upper - lower).T * n
        for batch in np.array_split(pending, -(-len(pending) * n // _BOUNDS_AT_ONCE)):
            batch_weights = weights[batch].astype(dtype)
            excluded = query_ids[batch, None] == ids
            top_k[batch], done = _top_k_candidates(
                batch_weights, midpoints, ranges, excluded, k
            )
            depths[batch[done]] = depth
        pending = pending[depths[pending] == 0]
    return top_k, depths


def _exact_dtype(weights: np.ndarray, vectors: np.ndarray) -> type:
    """Choose float64 for speed if all bounds stay below 2^53, and Python integers otherwise."""
    max_weight, max_value = (
        int(np.abs(matrix).max(initial=0)) for matrix in (weights, vectors)
    )
    return np.float64 if 8 * vectors.size * max_weight * max_value < 2**53 else object


def _top_k_candidates(
    weights: np.ndarray,
    midpoints: np.ndarray,
    ranges: np.ndarray,
    excluded: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` rows by lower bound, and whether no other row's upper bound beats them.

    Bounds are scaled by twice the row count, so that subtracting the row index breaks ties.
    """
    centre = weights @ midpoints - np.arange(midpoints.shape[1])
    centre[excluded] = -np.inf
    margin = np.abs(weights) @ ranges
    lower, upper = centre - margin, centre + margin
    top_k = np.argpartition(lower, -k, axis=1)[:, -k:]
    np.put_along_axis(upper, top_k, -np.inf, axis=1)
    return top_k, upper.max(axis=1) <= np.take_along_axis(lower, top_k, axis=1).min(
        axis=1
    )


def _to_matrix(rows: pa.Table, n_dims: int) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(rows), n_dims), np.int64)
    matrix[run_indices(sizes(vectors))] = vectors.flatten().to_numpy()
    return matrix
