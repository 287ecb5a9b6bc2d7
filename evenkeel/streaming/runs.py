"""Streaming jobs that monitor run performance metrics and forecast breaches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from evenkeel.execution import cached
from evenkeel.functions.series import RUN_KEY, TICKER_DATE_KEY
from evenkeel.operators import backtest
from evenkeel.operators.forecast_accuracy import (
    ALERT_DEVIATIONS,
    find_forecast_breaches,
)
from evenkeel.sources.store import Store, append, upsert
from evenkeel.sources.tables import PRICES, RUNS, Table
from evenkeel.streaming.runner import start_foreach_batch

LIVE_SCORES = Table(
    "live_scores",
    {"run_id": "bigint", "ticker": "string", "n_days": "bigint"}
    | dict.fromkeys(backtest.FIGURES, "double"),
    ("run_id",),
)
BREACHES = Table(
    "forecast_breaches",
    {"run_id": "bigint", "ticker": "string", "date": "date"}
    | dict.fromkeys(["forecasted_vol", "log_return", "z"], "double"),
    (*RUN_KEY, "date"),
    bucket_by="date",
)


def _return_history_table(output_table: Table) -> Table:
    columns = {"ticker": "string", "date": "date", "log_return": "double"}
    return Table(
        f"{output_table.name}_returns",
        columns,
        (*TICKER_DATE_KEY,),
        output_table.bucket_by,
    )


def _forecast_history_table(output_table: Table) -> Table:
    columns = {
        "run_id": "bigint",
        "ticker": "string",
        "date": "date",
        "forecasted_vol": "double",
    }
    return Table(
        f"{output_table.name}_forecasts",
        columns,
        (*RUN_KEY, "date"),
        output_table.bucket_by,
    )


def _merge_with_history(
    store: Store, history_table: Table, batch_df: DataFrame, within: DataFrame
) -> DataFrame:
    """Merge the batch with stored rows matching `within`, preferring batch rows on key conflict."""
    history_df = store.read(history_table, within)
    return history_df.join(batch_df, list(history_table.key), "left_anti").unionByName(
        batch_df
    )


def stream_run_metrics(
    forecasts: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `live_scores` with each registered run's metrics on the forecasts received so far.

    A late forecast shifts subsequent weights, so each affected run is rescored from its first day.
    """
    history_table = _forecast_history_table(LIVE_SCORES)

    def upsert_metrics(store: Store, batch_df: DataFrame, _: int) -> None:
        # Each use of a micro-batch rereads its files, so cache the distinct run keys for lookups.
        with cached(batch_df.select(*RUN_KEY).distinct(), at_once=False) as run_keys:
            evaluation_days = backtest.get_evaluation_days(
                store.read(RUNS, within=run_keys),
                _merge_with_history(
                    store, history_table, batch_df, within=run_keys.select("run_id")
                ),
                store.read(PRICES, within=run_keys.select("ticker")),
            )
            metrics = backtest.score(evaluation_days, legs=backtest.STRATEGY_ONLY)
            store.commit(upsert(history_table, batch_df), upsert(LIVE_SCORES, metrics))

    # Prune columns here; columns dropped inside foreachBatch would still be read from the files.
    projected_df = forecasts.select(*history_table.columns)
    return start_foreach_batch(
        projected_df,
        location,
        LIVE_SCORES.name,
        upsert_metrics,
        interval,
        [RUNS, PRICES],
    )


def stream_forecast_breaches(
    prices: DataFrame,
    forecasts: DataFrame,
    location: str,
    deviations: float = ALERT_DEVIATIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append alerts to `forecast_breaches` for moves over `deviations` forecast standard deviations.

    Prices and forecasts are joined regardless of arrival order or delay. A stream-stream join would
    have to keep both sides in operator state, so they are stored in Parquet, bucketed by date.
    """
    returns_table = _return_history_table(BREACHES)
    forecasts_table = _forecast_history_table(BREACHES)

    def append_alerts(store: Store, batch_df: DataFrame, _: int) -> None:
        new_returns = batch_df.filter(col("run_id").isNull()).select(
            *returns_table.columns
        )
        new_forecasts = batch_df.filter(col("run_id").isNotNull()).select(
            *forecasts_table.columns
        )
        alerts = find_forecast_breaches(
            _merge_with_history(
                store,
                forecasts_table,
                new_forecasts,
                new_returns.select(*TICKER_DATE_KEY),
            ),
            _merge_with_history(
                store,
                returns_table,
                new_returns,
                new_forecasts.select(*TICKER_DATE_KEY),
            ),
            deviations,
        )
        existing_alerts = store.read(BREACHES, within=batch_df.select(*TICKER_DATE_KEY))
        store.commit(
            upsert(returns_table, new_returns),
            upsert(forecasts_table, new_forecasts),
            append(
                BREACHES, alerts.join(existing_alerts, list(BREACHES.key), "left_anti")
            ),
        )

    combined_df = forecasts.select(*forecasts_table.columns).unionByName(
        prices.select(*returns_table.columns), allowMissingColumns=True
    )
    return start_foreach_batch(
        combined_df, location, BREACHES.name, append_alerts, interval
    )
