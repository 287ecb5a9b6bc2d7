"""Exact, skew-resistant operations on groups whose size is not bounded by the calendar.

A ticker can have any number of runs, a batch any number of rows and a price any number of
revisions. A window over such a group would put it in one task, so these operators split it first.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    last,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

NUM_SALTS = 4096
_SALTS_PER_BUCKET = 256

# Partition ids into ranges of 2^21, then ranges of 2^42, and finally by the group key alone.
_ID_RANGE_BITS = (21, 42, None)


def salt(salt_cols: Sequence[str], num_salts: Column | int = NUM_SALTS) -> Column:
    """Return a deterministic salt in [0, `num_salts`), so task retries partition identically."""
    # Never null, but marking it non-nullable avoids a join null filter that prevents shuffle reuse.
    return coalesce(pmod(xxhash64(*salt_cols), lit(num_salts)), lit(0))


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    **aggs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to every row, each given as `name=(F.sum | F.min | F.max, value)`.

    The group columns must not be null, and `salt_cols` should be unique within a group.
    """
    salted = df.withColumn("_salt", salt(salt_cols))
    partials = salted.groupBy(*group_cols, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()]
    )
    group_window = Window.partitionBy(*group_cols)
    totals = {
        name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()
    }
    return salted.join(partials.withColumns(totals), [*group_cols, "_salt"]).drop(
        "_salt"
    )


def replicate_across_salts(
    df: DataFrame, salts: DataFrame, group_cols: Sequence[str], salt_col: str
) -> DataFrame:
    """Replicate each row once per distinct value of the integer `salt_col` in its group.

    A single join would create all of a group's copies in one task. Instead, rows are replicated to
    salt buckets, repartitioned, and then replicated to the salts within each bucket.
    """
    salts = salts.select(*group_cols, salt_col).distinct()
    salts = salts.withColumn("_bundle", floor(col(salt_col) / _SALTS_PER_BUCKET))
    bucket_key = [*group_cols, "_bundle"]
    bucketed = df.join(
        salts.select(*bucket_key).distinct(), list(group_cols)
    ).repartition(*bucket_key)
    return bucketed.join(salts, bucket_key).drop("_bundle")


def with_previous(
    df: DataFrame, group_cols: Sequence[str], id_col: str, *value_cols: str
) -> DataFrame:
    """Add `previous`, a struct of `value_cols` from the group's preceding row in id order.

    Ids must be integers, unique within a group. The lag is computed within id ranges. Only the
    first row of each range moves on to a wider range, carrying the range's last values for the
    next one, so no window partition exceeds a few million rows.
    """
    pending = df.withColumn("_last", struct(*value_cols))
    resolved = []
    for bits in _ID_RANGE_BITS:
        id_range = [shiftright(id_col, bits)] if bits else []
        id_window = Window.partitionBy(*group_cols, *id_range).orderBy(id_col)
        full_window = id_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged = pending.withColumns(
            {
                "previous": lag("_last").over(id_window),
                "_last": last("_last").over(full_window),
            }
        )
        resolved.append(lagged.filter(col("previous").isNotNull()) if bits else lagged)
        pending = lagged.filter(col("previous").isNull())
    return reduce(DataFrame.unionByName, resolved).drop("_last")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
) -> DataFrame:
    """Return the top `k` rows per group, with 1-based rank `place` and group size `n_ranked`."""

    def take_top_k(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank_window = Window.partitionBy(*keys).orderBy(*order_by)
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Count each partition of the previous stage once, through its top-ranked row.
        n_ranked = F.sum(when(col("place") == 1, col("n_ranked"))).over(full_window)
        ranked = candidates.withColumns(
            {"place": row_number().over(rank_window), "n_ranked": n_ranked}
        )
        return ranked.filter(col("place") <= k)

    initial = df.withColumns({"place": lit(1), "n_ranked": lit(1)})
    return take_top_k(take_top_k(initial, *group_cols, salt(salt_cols)), *group_cols)
