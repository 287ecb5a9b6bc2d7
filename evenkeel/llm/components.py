"""Distributed connected components for graphs too large for a single machine."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode

from evenkeel.llm.frames import look_up, materialize
from evenkeel.llm.kernels.forest import contract
from evenkeel.operators.hot_groups import salt

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to the smallest node in its component as `parent`, omitting the roots.

    Two steps alternate until the graph is a star forest. First, tasks contract bounded buckets of
    edges, hashed by `node` to spread out the edges pointing to a hub. Then pointer jumping
    redirects each edge to its grandparent, which halves the paths that cross buckets.
    """
    edges = materialize(edges, "links")
    while True:
        n_buckets = max(1, math.ceil(edges.count() / links_per_task))
        bucketed = edges.withColumn("lot", salt(["node"], n_buckets)).groupBy("lot")
        edges = materialize(bucketed.applyInArrow(contract, EDGE_SCHEMA), "links")
        if _is_star_forest(edges):
            return edges.distinct()
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        joined = look_up(edges, grandparents, ["parent"], spread_by=["node"])
        compressed = joined.select("node", coalesce("above", "parent").alias("parent"))
        edges = materialize(compressed.distinct(), "links")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether, for every node, all incident edges have the same parent."""
    endpoints = edges.select(explode(array("node", "parent")).alias("end"), "parent")
    conflicts = endpoints.groupBy("end").agg(
        (F.min("parent") != F.max("parent")).alias("torn")
    )
    return conflicts.filter("torn").isEmpty()
