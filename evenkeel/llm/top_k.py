"""Exact top-k inner product search using no-random-access (NRA) aggregation of sorted lists."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from evenkeel.checks import require_at_least, require_columns
from evenkeel.execution import spread
from evenkeel.llm.kernels.sorted_lists import search_shard
from evenkeel.operators.hot_groups import salt

SHARD_ROWS = 4096
BLOCK_QUERIES = 8192

_MATCH_SCHEMA = "query_id bigint, query_digest bigint, vec_id bigint, score bigint"


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each element of `embedding` to `floor(scale * x)`, returning `vec_id` and `vector`.

    Rows are dropped if the id or embedding is null, or if any element is null, non-finite or
    overflows 64 bits after scaling.
    """
    require_columns(embeddings, "vec_id", "embedding")
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    in_range = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & in_range)
    vector = transform(scaled, lambda x: floor(x))
    return valid_embeddings.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs must come from `quantise`. Every query block is paired with every candidate shard.
    For each pair, a task scans the shard's sorted lists until no other candidate can enter a
    query's top k, then computes exact scores for those matches. Nothing is broadcast or collected.

    Ties are broken by the lowest id, and a query never matches its own id. If there are fewer than
    `k` candidates, all are returned, so empty input gives no rows. Shorter vectors are zero-padded.
    Duplicate candidates each get a rank, duplicate queries are deduplicated, and different queries
    with the same id are ranked separately. Scores saturate at 64 bits. Other columns are ignored.
    """
    require_at_least(1, k=k, shard_rows=shard_rows, block_queries=block_queries)
    queries = queries.select("vec_id", "vector").distinct()
    n_blocks = max(1, math.ceil(queries.count() / block_queries))
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))
    # Cap duplicates at k to limit skew: they all hash to one shard, and at most k can be ranked.
    capped_counts = candidates.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).alias("n")
    )
    candidates = capped_counts.select("vec_id", "vector", _explode_range(col("n")))
    key_cols = ["vec_id", "vector"]

    def with_partition_keys(
        df: DataFrame, is_query: bool, block: Column, shard: Column
    ) -> DataFrame:
        new_cols = {"is_query": lit(is_query), "block": block, "shard": shard}
        return df.select(*key_cols, xxhash64("vector").alias("digest")).withColumns(
            new_cols
        )

    query_rows = with_partition_keys(
        queries, True, salt(key_cols, n_blocks), _explode_range(lit(n_shards))
    )
    candidate_rows = with_partition_keys(
        candidates, False, _explode_range(lit(n_blocks)), salt(key_cols, n_shards)
    )
    grouped = spread(query_rows.unionByName(candidate_rows), "block", "shard").groupBy(
        "block", "shard"
    )
    matches = grouped.applyInArrow(lambda table: search_shard(table, k), _MATCH_SCHEMA)
    rank_window = Window.partitionBy("query_id", "query_digest").orderBy(
        desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _explode_range(limit: Column) -> Column:
    return explode(sequence(lit(0), limit.cast("bigint") - 1))
