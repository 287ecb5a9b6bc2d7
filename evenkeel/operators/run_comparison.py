"""Compare runs of the same ticker without an all-pairs self-join."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, coalesce, col, count, lit, xxhash64

from evenkeel.functions.numeric import finite
from evenkeel.functions.series import RUN_KEY, TICKER_KEY
from evenkeel.operators.hot_groups import with_group_totals, with_previous
from evenkeel.sources.tables import PARAMETERS

_HALVES = ("first_half", "second_half")


def compare_runs(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare each run's forecasts with those of the ticker's previous run on shared dates."""
    lagged_runs = with_previous(runs.select(*RUN_KEY), TICKER_KEY, "run_id", "run_id")
    pairs = lagged_runs.select(
        *RUN_KEY, col("previous.run_id").alias("previous_run_id")
    ).dropna()
    valid_vols = forecasts.select(
        *RUN_KEY, "date", finite("forecasted_vol").alias("vol")
    ).dropna()
    previous_vols = valid_vols.withColumnsRenamed(
        {"run_id": "previous_run_id", "vol": "previous_vol"}
    )
    current_vols = pairs.join(valid_vols, RUN_KEY, "left")
    joined = current_vols.join(
        previous_vols, ["previous_run_id", "ticker", "date"], "left"
    )
    difference = col("vol") - col("previous_vol")
    return joined.groupBy(*RUN_KEY, "previous_run_id").agg(
        count(difference).alias("n_shared"),
        avg(difference).alias("mean_diff"),
        avg(F.abs(difference)).alias("mean_abs_diff"),
        F.max(F.abs(difference)).alias("max_abs_diff"),
    )


def find_duplicate_runs(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return registered runs with identical forecasts, along with each group's first run id.

    Each run is reduced to an order-independent 128-bit fingerprint of its rows. This allows
    map-side aggregation during the scan, so only one row per run is shuffled.
    """
    # Hashing skips nulls, so values in adjacent columns could collide. Use NaN as a null sentinel.
    numeric_cols = ("forecasted_vol", *PARAMETERS, "persistence")
    hash_inputs = [
        col("date"),
        *[coalesce(finite(name), lit(math.nan)) for name in numeric_cols],
    ]
    hashes = [
        bit_xor(xxhash64(lit(half), *hash_inputs, "refit_day")).alias(half)
        for half in _HALVES
    ]
    fingerprints = forecasts.groupBy(*RUN_KEY).agg(
        count("*").alias("n_forecasts"), *hashes
    )
    groups = with_group_totals(
        fingerprints.join(runs.select(*RUN_KEY), RUN_KEY),
        ["ticker", "n_forecasts", *_HALVES],
        ["run_id"],
        first_run_id=(F.min, "run_id"),
        n_copies=(F.sum, lit(1)),
    )
    duplicates = groups.filter(col("n_copies") > 1)
    return duplicates.select(*RUN_KEY, "first_run_id", "n_copies", "n_forecasts")
