"""In-memory connected components for the bounded set of edges in a single task."""

import numpy as np
import pyarrow as pa


class UnionFind:
    """Disjoint sets of integers, each rooted at its smallest member."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = np.unique(nodes)
        self._leader = np.arange(len(self._nodes))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of nodes."""
        endpoints = np.searchsorted(self._nodes, [left, right])
        while True:
            endpoints = self._leader[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            if not endpoints.size:
                return
            np.minimum.at(self._leader, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(
                grandparents := self._leader[self._leader], self._leader
            ):
                self._leader = grandparents

    def links(self) -> pa.RecordBatch:
        """Return every non-root `node` with its root as `parent`."""
        parents = self._nodes[self._leader]
        is_child = parents != self._nodes
        return pa.RecordBatch.from_pydict(
            {"node": self._nodes[is_child], "parent": parents[is_child]}
        )


def contract(links: pa.Table) -> pa.Table:
    """Rewrite the edges so that each points to the smallest node in its connected component."""
    nodes = links["node"].to_numpy()
    parents = links["parent"].to_numpy()
    union_find = UnionFind(np.concatenate([nodes, parents]))
    union_find.connect(nodes, parents)
    return pa.Table.from_batches([union_find.links()])
