"""Jobs that fit the model and write its forecasts."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, split

from evenkeel.defaults import REFIT_EVERY, TRAINING_WINDOW
from evenkeel.execution import broadcast_if_small, frozen, run_concurrently
from evenkeel.functions.numeric import nullify_non_finite
from evenkeel.functions.series import RUN_KEY, TICKER_KEY, TICKER_DATE_KEY
from evenkeel.operators import registry, walk_forward
from evenkeel.operators.forecast_reports import convergence_report, garch_report
from evenkeel.sources.csv_files import read_csv, write_csv, write_csv_per_series
from evenkeel.sources.deliveries import FORECAST_LAYOUT, PRICE_LAYOUT
from evenkeel.sources.filesystem import Folder
from evenkeel.sources.store import Store, append, upsert
from evenkeel.sources.tables import FORECASTS, PRICES, RUNS

MODEL_COLUMNS = {
    name: dtype for name, dtype in FORECAST_LAYOUT.items() if name not in PRICE_LAYOUT
}


def walk_forward_garch(
    prices: DataFrame,
    output: str,
    window: int = TRAINING_WINDOW,
    refit_every: int = REFIT_EVERY,
) -> DataFrame:
    """Compute one-day-ahead walk-forward forecasts per ticker and write them with reports.

    Overwrites these directories under `output` and returns the written forecasts:

    - `garch_forecasts`: input and model columns for each forecast day
    - `garch_report`: per-ticker summary, including the stationarity check
    - `convergence_report`: the count and first date of fits that did not converge
    - `short_history`: tickers with too few returns for the window
    - `fits`: model columns as Parquet, for downstream steps
    """
    spark = prices.sparkSession
    model_output = walk_forward.walk_forward_garch(prices, window, refit_every)
    Folder(spark, f"{output}/fits").vacate()
    model_output.write.parquet(f"{output}/fits")
    fits = read_fits(spark, output)
    inputs = nullify_non_finite(prices.drop(*MODEL_COLUMNS))
    fitted = inputs.join(
        broadcast_if_small(fits.select("ticker").distinct()), "ticker", "left_semi"
    )
    forecasts = fitted.join(
        fits.select(*TICKER_DATE_KEY, *MODEL_COLUMNS), TICKER_DATE_KEY
    )
    short_history = walk_forward.check_history_length(prices, window).filter(
        ~col("enough")
    )
    run_concurrently(
        spark,
        lambda: write_csv(forecasts, f"{output}/garch_forecasts"),
        lambda: write_csv(garch_report(fits, TICKER_KEY), f"{output}/garch_report"),
        lambda: write_csv(convergence_report(fits), f"{output}/convergence_report"),
        lambda: write_csv(
            short_history.select("ticker", "n_returns"), f"{output}/short_history"
        ),
    )
    return read_csv(spark, f"{output}/garch_forecasts", forecasts.schema)


def read_fits(spark: SparkSession, output: str) -> DataFrame:
    """Read the forecasts and parameters that `walk_forward_garch` wrote under `output`."""
    return spark.read.parquet(f"{output}/fits")


@contextmanager
def missing_forecasts(store: Store) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the latest runs that lag their prices, with new end dates, and their new forecasts."""
    latest_runs = registry.get_latest_run_per_ticker(store.read(RUNS))
    stored_forecasts = store.read(FORECASTS, within=latest_runs.select("run_id"))
    missing = walk_forward.continue_runs(
        latest_runs, stored_forecasts, store.read(PRICES)
    )
    with frozen(missing.select(*FORECASTS.columns)) as new_forecasts:
        end_dates = new_forecasts.groupBy("run_id").agg(F.max("date").alias("end_date"))
        yield latest_runs.drop("end_date").join(end_dates, "run_id"), new_forecasts


def extend_runs(spark: SparkSession, location: str) -> DataFrame:
    """Forecast the days missing from each ticker's latest run and return the new forecasts.

    The forecasts and the runs' new end dates are committed atomically, so the job is idempotent.
    Weights are populated the next time the runs are sized.
    """
    store = Store(spark, location)
    with missing_forecasts(store) as (extended_runs, new_forecasts):
        store.commit(append(FORECASTS, new_forecasts), upsert(RUNS, extended_runs))
    return store.last_written(FORECASTS).select(*FORECASTS.columns)


def export_forecast_files(
    forecasts: DataFrame, prices: DataFrame, output: str
) -> DataFrame:
    """Join forecasts to prices and write one CSV per run, in the layout `load_forecasts` expects.

    Overwrites `forecast_files` under `output` and returns the written rows. Each file's directory
    name contains its run ID and ticker.
    """
    joined = forecasts.select(*RUN_KEY, "date", *MODEL_COLUMNS).join(
        prices, TICKER_DATE_KEY
    )
    run_label = concat_ws("_", *RUN_KEY).alias("run")
    export_df = nullify_non_finite(joined.select(run_label, *FORECAST_LAYOUT))
    path = f"{output}/forecast_files"
    write_csv_per_series(export_df, path, ["run"])
    key_parts = split("run", "_", 2)
    return read_csv(forecasts.sparkSession, path, export_df.schema).select(
        key_parts[0].cast("bigint").alias("run_id"),
        key_parts[1].alias("ticker"),
        *FORECAST_LAYOUT,
    )
