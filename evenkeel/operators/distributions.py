"""Approximate quantiles and distinct counts over all runs, using mergeable bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    trunc,
    xxhash64,
)

from evenkeel.functions.numeric import finite
from evenkeel.functions.series import TICKER_DATE_KEY
from evenkeel.operators.backtest import BOTH_LEGS
from evenkeel.operators.forecast_accuracy import filter_positive_forecasts

FORECAST_PERCENTILES = (5, 25, 50, 75, 95, 99)
TAIL_PERCENTILES = (1, 5, 95, 99)

# A HyperLogLog sketch of 2^15 buckets has a standard error of 0.6%.
_SKETCH_BITS = 15
# A KLL sketch of size k has a rank error of about 1.1 / k. This factor gives a 7x safety margin.
_SKETCH_SIZE_TIMES_ERROR = 8
# Pre-merge each period's sketches into this many buckets so that no single task merges them all.
_NUM_PARTITION_BUCKETS = 256


def _partition_bucket() -> Column:
    return pmod(spark_partition_id(), lit(_NUM_PARTITION_BUCKETS))


def _period_label(pattern: str) -> Column:
    """Format the period's `start` date with `pattern`, or return `all` for the rollup total."""
    return coalesce(date_format("start", pattern), lit("all")).alias("period")


def _rollup_percentiles(
    df: DataFrame, group_cols: list[str], percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Compute the count `n` and percentiles of `value` per group, by period `start` and overall."""
    sketch_size = math.ceil(_SKETCH_SIZE_TIMES_ERROR / rank_error)
    partial_sketches = (
        df.dropna(subset="value")
        .withColumn("lot", _partition_bucket())
        .groupBy(*group_cols, "start", "lot")
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
    )
    periods = partial_sketches.groupingSets(
        [[*group_cols, "start"], group_cols], *group_cols, "start"
    ).agg(
        F.sum("n").alias("n"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    percentile_cols = {
        f"p{level:02d}": kll_sketch_get_quantile_double("sketch", lit(level / 100))
        for level in percentiles
    }
    return periods.withColumns(percentile_cols).drop("sketch")


def forecast_quantiles(
    forecasts: DataFrame,
    percentiles: Sequence[int] = FORECAST_PERCENTILES,
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate percentiles of finite forecasts, per month and overall, to within `rank_error`."""
    vols = forecasts.select(
        trunc("date", "month").alias("start"), finite("forecasted_vol").alias("value")
    )
    periods = _rollup_percentiles(vols, [], percentiles, rank_error).withColumnRenamed(
        "n", "n_forecasts"
    )
    return periods.select(_period_label("yyyy-MM"), *periods.columns[1:])


def return_tail_quantiles(
    days: DataFrame,
    percentiles: Sequence[int] = TAIL_PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each leg's daily returns, per year and overall.

    `days` is the output of `get_evaluation_days`.
    """
    legs = [
        col(return_col).alias(leg.rstrip("_")) for leg, return_col in BOTH_LEGS.items()
    ]
    wide = days.select(trunc("date", "year").alias("start"), *legs)
    returns = wide.unpivot("start", None, "leg", "value")
    periods = _rollup_percentiles(returns, ["leg"], percentiles, rank_error)
    periods = periods.withColumnRenamed("n", "n_returns")
    return periods.select("leg", _period_label("yyyy"), *periods.columns[2:])


def forecast_coverage(forecasts: DataFrame) -> DataFrame:
    """Estimate distinct tickers, runs and ticker-days with a forecast, per year and overall."""
    distinct_keys = {
        "n_tickers": ["ticker"],
        "n_runs": ["run_id"],
        "n_ticker_days": TICKER_DATE_KEY,
    }
    sketch_aggs = [
        hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
        for name, columns in distinct_keys.items()
    ]
    partial_sketches = (
        filter_positive_forecasts(forecasts)
        .withColumn("lot", _partition_bucket())
        .groupBy(trunc("date", "year").alias("start"), "lot")
        .agg(count("*").alias("n_forecasts"), *sketch_aggs)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_keys
    ]
    periods = partial_sketches.rollup("start").agg(
        F.sum("n_forecasts").alias("n_forecasts"), *estimates
    )
    return periods.select(_period_label("yyyy"), "n_forecasts", *distinct_keys)
