import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, lag, row_number, struct

from evenkeel.operators.hot_groups import (
    replicate_across_salts,
    top_k_per_group,
    with_group_totals,
    with_previous,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with one hot key and dense, sparse, negative and extreme IDs."""
    rng = random.Random(3)
    ids = {
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 64) for _ in range(40)
    }
    groups = [
        rng.choice(["hot"] * 6 + ["warm", f"rare{i}"]) for i in range(len(ids) + 2)
    ]
    values = zip(
        groups, [-(2**63), 2**63 - 1, *ids], rng.choices([None, 1, 2, 3], k=len(groups))
    )
    return spark.createDataFrame(list(values), "group string, id bigint, value int")


def test_with_previous_matches_window_lag(rows):
    lagged = lag(struct("id", "value")).over(Window.partitionBy("group").orderBy("id"))
    expected = rows.withColumn("previous", lagged)
    actual = with_previous(rows, ["group"], "id", "id", "value")
    assert set(actual.collect()) == set(expected.collect())


def test_group_totals_match_window_aggregates(rows):
    window = Window.partitionBy("group")
    assert_same_rows(
        with_group_totals(
            rows, ["group"], ["id"], total=(F.sum, "value"), first=(F.min, "id")
        ),
        rows.withColumns(
            {"total": F.sum("value").over(window), "first": F.min("id").over(window)}
        ),
    )


def test_top_k_per_group_matches_window_ranking(rows):
    order = [desc("value"), asc("id")]
    window = Window.partitionBy("group")
    ranked = rows.withColumns(
        {
            "place": row_number().over(window.orderBy(*order)),
            "n_ranked": count("*").over(window),
        }
    )
    assert_same_rows(
        top_k_per_group(rows, ["group"], ["id"], order, 3), ranked.filter("place <= 3")
    )


def test_replicate_across_salts_matches_inner_join(spark, rows):
    small_df = rows.filter("id BETWEEN 0 AND 5")
    salts = spark.range(2000).selectExpr(
        "if(id < 5, 'warm', 'hot') AS group", "id % 700 AS part"
    )
    replicated = replicate_across_salts(small_df, salts, ["group"], "part")
    assert_same_rows(replicated, small_df.join(salts.distinct(), "group"))
