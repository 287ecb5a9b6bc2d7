"""Jobs that size, score and delete stored runs. Each job writes only the affected runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.defaults import TARGET_VOL, WEIGHT_CLIP
from evenkeel.execution import cached
from evenkeel.functions.series import RUN_KEY, TICKER_DATE_KEY
from evenkeel.jobs.loading import REJECTED_BATCHES, judged_batches
from evenkeel.jobs.reporting import log_preview
from evenkeel.operators import backtest, corrections, registry, sizing
from evenkeel.operators.volatility import daily_returns
from evenkeel.sources.store import Change, Store, delete, overwrite, upsert
from evenkeel.sources.tables import FORECASTS, PRICES, RUNS, SIZING, Table

# Unrounded metrics for both backtest legs. The registry stores only three strategy metrics.
RUN_SCORES = Table(
    "run_scores",
    {"run_id": "bigint", "ticker": "string", "n_days": "bigint"}
    | dict.fromkeys(backtest.SCORE_COLUMNS, "double"),
    ("run_id",),
)


def _store_sizing(store: Store, runs: DataFrame, forecasts: DataFrame) -> None:
    """Upsert the runs' settings and their forecast weights in a single commit."""
    store.commit(
        upsert(RUNS, runs), upsert(FORECASTS, sizing.size_forecasts(runs, forecasts))
    )


def store_scores(
    store: Store, runs: DataFrame, scores: DataFrame, *extra_changes: Change
) -> None:
    """Upsert scores and the scored runs' metrics in a single commit with any `extra_changes`."""
    with cached(scores) as cached_scores:
        store.commit(
            upsert(RUNS, registry.with_metrics(runs, cached_scores)),
            upsert(RUN_SCORES, cached_scores.select(*RUN_SCORES.columns)),
            *extra_changes,
        )


def _get_latest_run(store: Store) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the registry row, forecasts and prices of the run with the highest ID.

    Filters use the run ID and ticker as literals so the scans can skip all other data.
    """
    run_id, ticker = registry.get_latest_run(store.read(RUNS)).select(
        *RUN_KEY
    ).first() or (None, None)
    run = store.rows_of(RUNS, ticker).filter(col("run_id") == run_id)
    return run, store.rows_of(FORECASTS, run_id), store.rows_of(PRICES, ticker)


def size_latest_run(
    spark: SparkSession,
    location: str,
    target_vol: float = TARGET_VOL,
    weight_clip: float = WEIGHT_CLIP,
) -> DataFrame:
    """Set the latest run's volatility target and weight cap, store weights and return forecasts."""
    store = Store(spark, location)
    run, forecasts, _ = _get_latest_run(store)
    run = registry.set_sizing(run, target_vol, weight_clip)
    _store_sizing(store, run, forecasts)
    stored = store.last_written(FORECASTS)
    log_preview(
        "Earliest weights", sizing.preview_weights(run, stored).orderBy("position")
    )
    return stored


def size_all_runs(spark: SparkSession, location: str) -> DataFrame:
    """Compute and store each run's weights from its own settings and return the sized forecasts.

    Missing settings are filled with defaults. Orphaned forecasts are retained with null weights.
    """
    store = Store(spark, location)
    runs = store.read(RUNS)
    forecasts = store.read(FORECASTS)
    store.commit(
        overwrite(RUNS, registry.with_default_sizing(runs)),
        overwrite(FORECASTS, sizing.size_forecasts(runs, forecasts)),
    )
    return store.read(FORECASTS).dropna(subset="weight_raw")


def resize_runs(edits: DataFrame, location: str) -> DataFrame:
    """Apply resize requests and return the updated runs' forecasts with settings and weights."""
    store = Store(edits.sparkSession, location)
    with cached(registry.apply_resize_requests(store.read(RUNS), edits)) as runs:
        _store_sizing(store, runs, store.read(FORECASTS, within=runs.select("run_id")))
    settings = store.last_written(RUNS).select("run_id", *SIZING)
    return store.last_written(FORECASTS).join(settings, "run_id")


def delete_runs(edits: DataFrame, location: str) -> Store:
    """Apply delete requests, cascading to each run's forecasts and scores."""
    store = Store(edits.sparkSession, location)
    to_delete = registry.find_runs_to_delete(store.read(RUNS), edits)
    store.commit(
        *[delete(t, to_delete) for t in (RUNS, FORECASTS, RUN_SCORES) if store.has(t)]
    )
    return store


def evaluate_latest_run(spark: SparkSession, location: str) -> DataFrame:
    """Score the latest run, store its unrounded metrics and return its rounded report."""
    store = Store(spark, location)
    run, forecasts, prices = _get_latest_run(store)
    store_scores(store, run, backtest.evaluate(run, forecasts, prices))
    log_preview("Latest run", registry.get_latest_run(store.read(RUNS)))
    return backtest.round_scores(store.last_written(RUN_SCORES))


def evaluate_all_runs(spark: SparkSession, location: str) -> DataFrame:
    """Score every run, store the unrounded metrics and return the registry."""
    store = Store(spark, location)
    runs = store.read(RUNS)
    store_scores(
        store, runs, backtest.evaluate(runs, store.read(FORECASTS), store.read(PRICES))
    )
    return store.last_written(RUNS)


def rescore_after_corrections(staged: DataFrame, location: str) -> DataFrame:
    """Merge staged price corrections and rescore only the runs with affected days.

    Only runs for the corrected tickers are read. Prices and metrics are committed atomically to
    keep them consistent. Returns the new scores with `n_changed` and `old_sharpe`, and stores them
    in the `last_rescoring` table.
    """
    store = Store(staged.sparkSession, location)
    with (
        judged_batches(staged) as (accepted, rejected),
        cached(
            corrections.deduplicate_by_delivery(accepted, "batch_id"), at_once=False
        ) as corrected,
    ):
        runs, prices = (
            store.read(t, within=corrected.select("ticker")) for t in (RUNS, PRICES)
        )
        forecasts = store.read(FORECASTS, within=runs.select("run_id"))
        with cached(
            forecasts.select(*RUN_KEY, "date", "forecasted_vol"), at_once=False
        ) as cached_forecasts:
            scores = backtest.rescore(runs, cached_forecasts, prices, corrected)
            report_table = Table("last_rescoring", dict(scores.dtypes), ("run_id",))
            upserts = upsert(PRICES, corrected), upsert(REJECTED_BATCHES, rejected)
            store_scores(store, runs, scores, *upserts, overwrite(report_table, scores))
    return store.last_written(report_table)


def read_run_days(store: Store, runs: DataFrame) -> DataFrame:
    """Read the given runs' forecasts and weights, joined to daily returns and run metrics."""
    metrics = store.read(RUNS, within=runs.select(*RUN_KEY)).select(
        *RUN_KEY, *registry.METRICS
    )
    returns = daily_returns(store.read(PRICES, within=runs.select("ticker")))
    forecasts = store.read(FORECASTS, within=runs.select("run_id"))
    return forecasts.join(returns, TICKER_DATE_KEY, "left").join(metrics, RUN_KEY)
