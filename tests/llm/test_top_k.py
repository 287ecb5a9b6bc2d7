import math
import random

import numpy as np
import pytest

from evenkeel.llm.kernels.sorted_lists import top_k_rows
from evenkeel.llm.tables import EMBEDDINGS
from evenkeel.llm.top_k import quantise, top_k
from tests.llm.support import with_conflicting_columns


def run_top_k(spark, rows, query_filter="vec_id % 10 = 0", **kwargs):
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS.schema).coalesce(2)
    vectors_df = with_conflicting_columns(
        quantise(with_conflicting_columns(embeddings_df, "vector")),
        "score",
        "rank",
        "shard",
    )
    return sorted(
        top_k(vectors_df.filter(query_filter), vectors_df, **kwargs).collect()
    )


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query in vectors:
        neg_scores = [
            (-math.sumprod(query, vector), n) for n, vector in vectors if n != query_id
        ]
        if query_id % 10 == 0:
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
                yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    "component",
    [
        lambda rng: rng.gauss(0, 1),
        lambda rng: rng.choice([-1, 0, 1]) / 1024,
        lambda rng: 900_000 + rng.randrange(3) / 1024,
    ],
    ids=["spread", "tied", "beyond exact doubles"],
)
def test_sharded_top_k_matches_brute_force(spark, component):
    rng = random.Random(1)
    rows = [(n, [component(rng) for _ in range(5)]) for n in range(-100, 300)]
    actual = run_top_k(spark, rows, k=7, shard_rows=90, block_queries=15)
    assert actual == list(brute_force_top_k(rows, k=7))


def test_scan_terminates_early_once_top_k_is_determined():
    vectors = np.random.default_rng(0).integers(-9, 10, (1000, 8))
    vectors[[5, 6, 7]] += 100
    indices, depths = top_k_rows(
        np.ones((1, 8), int), vectors, np.array([-1]), np.arange(1000), k=3
    )
    assert sorted(indices[0]) == [5, 6, 7] and depths[0] < 500


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [(10 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [9.0, 9.0])
    ]
    rows += [(0, [1.0, 1.0]), (1, [-1e-9]), (2, []), (3, [0.5, 0.5, 9.0])]
    assert run_top_k(spark, rows) == [
        (0, 1, 3, 1024**2),
        (0, 2, 2, 0),
        (0, 3, 1, -1024),
    ]


def test_scores_large_components_and_saturates_on_overflow(spark):
    rows = [(0, [2.0**30]), (1, [1.0]), (2, [2.0**30]), (3, [-(2.0**30)])]
    assert [row[2:] for row in run_top_k(spark, rows)] == [
        (2, 2**63 - 1),
        (1, 2**50),
        (3, -(2**63)),
    ]


def test_handles_duplicate_rows_and_empty_inputs(spark):
    rows = [(0, [1.0])] * 2 + [(1, [1.0])] * 2 + [(2, [1.0])] * 500
    assert [row[1:3] for row in run_top_k(spark, rows, k=3, shard_rows=50)] == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert (
        run_top_k(spark, [])
        == run_top_k(spark, rows[:1])
        == run_top_k(spark, rows, "false")
        == []
    )
