"""Volatility forecasting, position sizing and backtesting on Spark."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from evenkeel import defaults
from evenkeel.checks import InvalidInputError
from evenkeel.jobs import baseline, end_to_end, forecast, ingest, loading, runs
from evenkeel.jobs.reporting import LOG, log_preview
from evenkeel.plans.catalog import named_queries
from evenkeel.session import get_session
from evenkeel.sources import deliveries, tables
from evenkeel.sources.csv_files import read_returns_csv
from evenkeel.sources.store import Store
from evenkeel.streaming import bars as bar_streams
from evenkeel.streaming import files as file_streams
from evenkeel.streaming import runs as run_streams
from evenkeel.streaming.weights import stream_next_day_weights

# Maps each stream name to its start function and source tables.
STREAMS = {
    "price-files": (file_streams.stream_price_files, tables.PRICE_FILES),
    "forecast-files": (file_streams.stream_forecast_files, tables.FORECAST_FILES),
    "log-returns": (bar_streams.stream_log_returns, tables.DAILY_BARS),
    "realized-volatility": (bar_streams.stream_realized_volatility, tables.DAILY_BARS),
    "feed-health": (bar_streams.stream_feed_health, tables.DAILY_BARS),
    "next-day-weights": (stream_next_day_weights, tables.PRICES),
    "run-metrics": (run_streams.stream_run_metrics, tables.FORECASTS),
    "forecast-breaches": (
        run_streams.stream_forecast_breaches,
        tables.PRICES,
        tables.FORECASTS,
    ),
}


def _option_with_default(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default {default})",
    }


_DATE = {"type": datetime.date.fromisoformat}

# Each command's options are looked up here by its handler's parameter names.
OPTIONS = {
    "data": {"required": True, "help": "folder of input tables"},
    "store": {"required": True, "help": "location of the store"},
    "into_store": {
        "help": "location of the store (default: `store` in the output folder)"
    },
    "output": {"required": True, "help": "folder for the results"},
    "csv": {"required": True, "help": "headed CSV input"},
    "tickers": {"nargs": "+", "help": "only these tickers (default all)"},
    "ticker": {"help": "the ticker of a file that has no ticker column"},
    "file_id": {
        "type": int,
        "help": "a number that identifies the delivery of such a file",
    },
    "start": {
        **_DATE,
        "default": defaults.HISTORY_START,
        "help": "first date, as yyyy-mm-dd",
    },
    "end": {**_DATE, "help": "first date to leave out (default none)"},
    "days": _option_with_default(
        defaults.BASELINE_WINDOW, "returns per realized volatility"
    ),
    "as_forecast": {"action": "store_true", "help": "leave each day's own return out"},
    "window": _option_with_default(
        defaults.TRAINING_WINDOW, "returns per training window"
    ),
    "refit_every": _option_with_default(
        defaults.REFIT_EVERY, "forecast days between fits"
    ),
    "target_vol": _option_with_default(
        defaults.TARGET_VOL, "annualized volatility to aim for"
    ),
    "weight_clip": _option_with_default(
        defaults.WEIGHT_CLIP, "highest position weight"
    ),
    "stream": {"required": True, "choices": STREAMS},
    "interval": {
        "help": "keep running, such as every '5 minutes' (default: catch up and stop)"
    },
    "query": {"required": True, "choices": named_queries(), "metavar": "NAME"},
}


def _ingest(spark, data, output, tickers, start, end):
    """Convert raw bars to price files with log returns and a data quality report."""
    return ingest.ingest_prices(
        tables.DAILY_BARS.read(spark, data), output, tickers, start, end
    )


def _flatten_downloads(spark, data, output):
    """Flatten provider responses into typed bars and list responses with no bars."""
    return ingest.flatten_downloads(tables.BAR_DOWNLOADS.read(spark, data), output)


def _baseline(spark, csv, ticker, output, days, as_forecast):
    """Add realized volatility to CSV prices and write a volatility report."""
    baseline.baseline_from_prices(
        read_returns_csv(spark, csv, ticker), output, days, as_forecast
    )


def _baseline_files(spark, data, output, days, as_forecast):
    """Add realized volatility to every delivered price file and write a volatility report."""
    files = tables.PRICE_FILES.read(spark, data)
    return baseline.baseline_from_files(files, output, days, as_forecast)


def _forecast(spark, csv, ticker, output, window, refit_every):
    """Forecast the volatility of CSV prices with a walk-forward GARCH(1,1) model."""
    prices = read_returns_csv(spark, csv, ticker)
    return forecast.walk_forward_garch(prices, output, window, refit_every)


def _create_store(spark, data, store):
    """Initialize the price, run and forecast tables from the input tables if they do not exist."""
    input_dfs = [spark.read.parquet(table.path(data)) for table in loading.CORE_TABLES]
    loading.create_store(*input_dfs, store)


def _load_prices(spark, data, store):
    """Upsert all delivered price files, quarantining invalid files."""
    loading.load_prices(tables.PRICE_FILES.read(spark, data), store)


def _load_forecasts(spark, data, store):
    """Register a run for every delivered forecast file, quarantining invalid files."""
    return loading.load_forecasts(tables.FORECAST_FILES.read(spark, data), store)


def _read_single_file(spark, csv, ticker, file_id, **settings):
    if ticker is None or file_id is None:
        raise InvalidInputError(
            "A file without a ticker column needs both --ticker and --file-id."
        )
    return deliveries.read_delivery(spark, csv, file_id, ticker, **settings)


def _raise_if_quarantined(csv, checked_files):
    if (
        rejected := deliveries.filter_rejected_files(checked_files)
        .select("reason")
        .first()
    ):
        raise InvalidInputError(f"{csv} is quarantined: {rejected.reason}.")


def _load_price_csv(spark, csv, ticker, file_id, store):
    """Upsert prices from ingest output, or from a single file given a ticker and file id."""
    if ticker is None and file_id is None:
        loading.load_price_folder(spark, csv, store)
    else:
        file_df = _read_single_file(spark, csv, ticker, file_id)
        loading.load_prices(file_df, store)
        _raise_if_quarantined(csv, deliveries.check_price_files(file_df))


def _load_forecast_csv(spark, csv, ticker, file_id, window, refit_every, store):
    """Register runs from forecast output, or from a single file given a ticker and file id."""
    if ticker is None and file_id is None:
        return loading.load_forecast_folder(spark, csv, store, window, refit_every)
    file_df = _read_single_file(
        spark, csv, ticker, file_id, window_size=window, refit_every=refit_every
    )
    loaded_df = loading.load_forecasts(file_df, store)
    _raise_if_quarantined(csv, deliveries.check_forecast_files(file_df))
    return loaded_df


def _append_bars(spark, data, store, start):
    """Append the bars that are newer than the stored prices."""
    return ingest.append_new_bars(tables.DAILY_BARS.read(spark, data), store, start)


def _correct_prices(spark, data, store):
    """Log and merge the staged price corrections, then rescore the affected runs."""
    staged_prices = tables.PRICES_STAGING.read(spark, data)
    loading.log_price_revisions(staged_prices, store)
    return runs.rescore_after_corrections(staged_prices, store)


def _extend_runs(spark, store):
    """Extend each ticker's latest run with forecasts for its missing dates."""
    return forecast.extend_runs(spark, store)


def _size_latest_run(spark, store, target_vol, weight_clip):
    """Set the latest run's volatility target and weight cap, and store its position weights."""
    runs.size_latest_run(spark, store, target_vol, weight_clip)


def _size_all_runs(spark, store):
    """Compute and store position weights for every run using its own sizing settings."""
    runs.size_all_runs(spark, store)


def _evaluate_latest_run(spark, store):
    """Score the latest run against buy-and-hold, and store its metrics."""
    return runs.evaluate_latest_run(spark, store)


def _evaluate_all_runs(spark, store):
    """Score every run, and store the metrics."""
    return runs.evaluate_all_runs(spark, store)


def _edit_runs(spark, data, store):
    """Apply delete and resize requests to stored runs."""
    edits = tables.RUN_EDITS.read(spark, data)
    runs.delete_runs(edits, store)
    runs.resize_runs(edits, store)


def _export_forecasts(spark, store, output):
    """Export each stored run as a reloadable forecast file."""
    forecasts, prices = map(Store(spark, store).read, (tables.FORECASTS, tables.PRICES))
    forecast.export_forecast_files(forecasts, prices, output)


def _export_tables(spark, store, output):
    """Export the store to a new directory of plain Parquet tables for reports and other tools."""
    loading.export_tables(spark, store, output)


def _compact(spark, store):
    """Compact the store into fewer, larger files using the session's bucket count."""
    Store(spark, store).compact()


def _run_files_pipeline(spark, data, store, target_vol, weight_clip):
    """Run the resumable pipeline from delivered price and forecast files to scored runs."""
    files = [
        table.read(spark, data) for table in (tables.PRICE_FILES, tables.FORECAST_FILES)
    ]
    return end_to_end.run_files_pipeline(*files, store, target_vol, weight_clip)


def _run_bars_pipeline(
    spark,
    data,
    output,
    into_store,
    tickers,
    start,
    end,
    window,
    refit_every,
    target_vol,
    weight_clip,
):
    """Build one scored run per ticker from raw bars. Resumable; reruns pick up newer bars."""
    settings = (
        start,
        end,
        window,
        refit_every,
        target_vol,
        weight_clip,
        tickers,
        into_store,
    )
    end_to_end.bars_to_evaluation(
        tables.DAILY_BARS.read(spark, data), output, *settings
    )


def _nightly_update(spark, data, store):
    """Append new bars, then extend, size and rescore each ticker's latest run."""
    return end_to_end.nightly_update(tables.DAILY_BARS.read(spark, data), store)


def _run_stream(spark, stream, data, store, interval):
    """Run a streaming query that updates a store table as new input files arrive."""
    start_stream, *source_tables = STREAMS[stream]
    input_streams = [table.read_stream(spark, data) for table in source_tables]
    start_stream(*input_streams, store, interval=interval).awaitTermination()


def _report(spark, query, data, output):
    """Write the result of a named query to a new Parquet directory."""
    named_queries()[query](spark, data).write.parquet(output)
    return spark.read.parquet(output)


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "ingest": _ingest,
    "flatten-downloads": _flatten_downloads,
    "baseline": _baseline,
    "baseline-files": _baseline_files,
    "forecast": _forecast,
    "create-store": _create_store,
    "load-prices": _load_prices,
    "load-forecasts": _load_forecasts,
    "load-price-csv": _load_price_csv,
    "load-forecast-csv": _load_forecast_csv,
    "append-bars": _append_bars,
    "correct-prices": _correct_prices,
    "extend": _extend_runs,
    "size": _size_latest_run,
    "size-all": _size_all_runs,
    "evaluate": _evaluate_latest_run,
    "evaluate-all": _evaluate_all_runs,
    "edit-runs": _edit_runs,
    "export-forecasts": _export_forecasts,
    "export-tables": _export_tables,
    "compact": _compact,
    "files-to-evaluation": _run_files_pipeline,
    "bars-to-evaluation": _run_bars_pipeline,
    "nightly-update": _nightly_update,
    "follow": _run_stream,
    "report": _report,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="evenkeel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and log a preview of its result. Exit with status 1 if the input is rejected."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    LOG.setLevel(logging.INFO)
    name = options.pop("command")
    try:
        result = COMMANDS[name](spark or get_session(), **options)
    except InvalidInputError as exc:
        raise SystemExit(str(exc)) from exc
    if result is not None:
        log_preview(name, result)
