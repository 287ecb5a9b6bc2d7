"""End-to-end pipelines that produce scored runs. Rerun an interrupted pipeline to resume it."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from evenkeel.checks import require_at_least
from evenkeel.defaults import (
    HISTORY_START,
    REFIT_EVERY,
    TARGET_VOL,
    TRAINING_WINDOW,
    WEIGHT_CLIP,
)
from evenkeel.execution import cached, run_concurrently
from evenkeel.functions.finance import ticker_too_long
from evenkeel.jobs import baseline, forecast, ingest, loading
from evenkeel.jobs.reporting import log_preview
from evenkeel.jobs.runs import RUN_SCORES, store_scores
from evenkeel.operators import backtest, bars, registry, sizing
from evenkeel.sources.csv_files import write_csv
from evenkeel.sources.filesystem import Folder
from evenkeel.sources.store import Store, append, overwrite, upsert
from evenkeel.sources.tables import FORECASTS, PRICES, Table

# Runs extended by the most recent nightly update, with the first new forecast date of each.
LAST_UPDATE = Table(
    "last_update",
    {
        "run_id": "bigint",
        "ticker": "string",
        "first_new_date": "date",
        "n_new": "bigint",
    },
    ("run_id",),
)


def store_scored_runs(
    store: Store, new_runs: loading.NewRuns, target_vol: float, weight_clip: float
) -> None:
    """Size and score new runs, then commit them atomically with their forecasts, weights and metrics."""
    runs = registry.set_sizing(new_runs.runs, target_vol, weight_clip)
    prices = store.read(PRICES, within=runs.select("ticker"))
    with cached(
        sizing.size_forecasts(runs, new_runs.forecasts), at_once=False
    ) as sized_forecasts:
        scores = backtest.evaluate_sized(runs, sized_forecasts, prices)
        store_scores(
            store, runs, scores, append(FORECASTS, sized_forecasts), *new_runs.records
        )


def get_scores_by_file(store: Store, files: DataFrame | None = None) -> DataFrame:
    """Return the stored scores of runs loaded from the given forecast files (default: all files)."""
    loaded_files = store.read(
        loading.LOADED_FILES, None if files is None else files.select("file_id")
    )
    scores = loaded_files.join(
        store.read(RUN_SCORES, within=loaded_files.select("run_id")), "run_id"
    )
    return scores.select("file_id", *RUN_SCORES.columns)


def run_files_pipeline(
    price_files: DataFrame,
    forecast_files: DataFrame,
    location: str,
    target_vol: float = TARGET_VOL,
    weight_clip: float = WEIGHT_CLIP,
) -> DataFrame:
    """Load price files, then register, size and score a run for each valid forecast file.

    Invalid price and forecast files are quarantined. Returns the scores of each accepted forecast file.
    """
    spark = price_files.sparkSession
    Store(spark, location).create(*loading.CORE_TABLES)
    loading.load_prices(price_files, location)
    store = Store(spark, location)
    with loading.new_runs_from_files(store, forecast_files) as new_runs:
        store_scored_runs(store, new_runs, target_vol, weight_clip)
    return get_scores_by_file(store, forecast_files)


def bars_to_evaluation(
    raw_bars: DataFrame,
    output: str,
    start: datetime.date = HISTORY_START,
    end: datetime.date | None = None,
    window: int = TRAINING_WINDOW,
    refit_every: int = REFIT_EVERY,
    target_vol: float = TARGET_VOL,
    weight_clip: float = WEIGHT_CLIP,
    tickers: bars.Tickers = None,
    location: str | None = None,
) -> DataFrame:
    """Ingest raw bars, fit the model, store one scored run per ticker and return the scores.

    Only the requested `tickers` are fitted (default: all). The store is at `location`, which defaults
    to `<output>/store`. CSV files and reports go to a directory named after the prices' date range
    and content hash, with one subdirectory per model. Completed steps are skipped, so a restart
    resumes and a different `target_vol` or `weight_clip` reuses the fits. New or corrected bars
    produce new files, and a new run for each ticker whose forecasts change.

    Requested tickers without bars are reported. Raises ValueError if `tickers` is None and there
    are no bars.
    """
    require_at_least(1, window=window, refit_every=refit_every)
    store = Store(raw_bars.sparkSession, location or f"{output}/store")
    store.create(*loading.CORE_TABLES)
    if tickers is None:
        selected_bars = bars.scan_bars(raw_bars, start=start, end=end)
    else:
        selected_bars = bars.get_current_bars(
            bars.select_deliveries(raw_bars, tickers, start, end)
        )

    with cached(
        bars.with_log_returns(selected_bars, drop_undefined=False), at_once=False
    ) as returns:
        prices = returns.dropna(subset="log_return").select(*PRICES.columns)
        prices_dir = _store_prices(
            store, prices, bars.find_tickers_without_prices(returns, tickers), output
        )
        model_dir = f"{prices_dir}/window_{window}_refit_{refit_every}"
        if not store.finished(model_dir):
            valid_prices = prices.filter(~ticker_too_long())
            forecast.walk_forward_garch(valid_prices, model_dir, window, refit_every)
            store.commit(step=model_dir)

    fits = forecast.read_fits(store.spark, model_dir)
    sizing_params = {"target_vol": float(target_vol), "weight_clip": float(weight_clip)}
    versions = registry.fingerprint_forecasts(
        fits, window_size=window, refit_every=refit_every, **sizing_params
    )
    with loading.new_runs_per_ticker(store, fits, versions) as new_runs:
        store_scored_runs(store, new_runs, **sizing_params)
    runs = loading.get_runs_for_versions(store, versions)
    scores = runs.join(store.read(RUN_SCORES), ["ticker", "run_id"])
    log_preview("Against buy-and-hold", backtest.round_scores(scores))
    return scores


def _store_prices(
    store: Store, prices: DataFrame, excluded_tickers: DataFrame, output: str
) -> str:
    """Idempotently write price and baseline files and upsert prices. Return the files' directory."""
    price_hashes = prices.select("date", xxhash64(*prices.columns).alias("row"))
    row_hashes = price_hashes.union(
        excluded_tickers.select(lit(None), xxhash64(*excluded_tickers.columns))
    )
    min_date, max_date, digest = row_hashes.agg(
        F.min("date"), F.max("date"), bit_xor("row")
    ).first()
    prefix = f"{min_date}_to_{max_date}" if min_date else "no_prices"
    prices_dir = Folder(
        store.spark, f"{output}/{prefix}_{(digest or 0) % 2**64:016x}"
    ).qualified()
    if not store.finished(prices_dir):
        run_concurrently(
            store.spark,
            lambda: ingest.write_price_files(prices, prices_dir),
            lambda: baseline.baseline_from_prices(prices, prices_dir),
            lambda: write_csv(excluded_tickers, f"{prices_dir}/left_out_tickers"),
        )
        store.commit(upsert(PRICES, prices.filter(~ticker_too_long())), step=prices_dir)
    return prices_dir


def nightly_update(raw_bars: DataFrame, location: str) -> DataFrame:
    """Append new bars, then extend, size and rescore each ticker's latest run if it is out of date.

    A run's new forecasts, weights, end date and metrics are committed atomically, and stored
    forecasts are not refitted. Returns the extended runs with their `first_new_date` and `n_new`,
    which are also saved to the `last_update` table. Rerunning leaves prices and runs unchanged.
    """
    ingest.append_new_bars(raw_bars, location)
    store = Store(raw_bars.sparkSession, location)
    with forecast.missing_forecasts(store) as (extended_runs, new_forecasts), cached(
        extended_runs
    ) as runs:
        stored_forecasts = store.read(FORECASTS, within=runs.select("run_id"))
        prices = store.read(PRICES, within=runs.select("ticker"))
        update_summary = new_forecasts.groupBy("run_id", "ticker").agg(
            F.min("date"), count("*")
        )
        summary_write = overwrite(
            LAST_UPDATE, update_summary.toDF(*LAST_UPDATE.columns)
        )
        all_forecasts = stored_forecasts.unionByName(
            new_forecasts, allowMissingColumns=True
        )
        with cached(
            sizing.size_forecasts(runs, all_forecasts), at_once=False
        ) as sized_forecasts:
            scores = backtest.evaluate_sized(runs, sized_forecasts, prices)
            store_scores(
                store, runs, scores, upsert(FORECASTS, sized_forecasts), summary_write
            )
    return store.read(LAST_UPDATE)
