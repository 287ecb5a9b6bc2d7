"""Streaming job that computes next-day position weights from incoming returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from evenkeel.execution import cached
from evenkeel.kernels.history import remember_returns
from evenkeel.operators import registry, sizing
from evenkeel.operators.garch import next_day_forecasts
from evenkeel.operators.volatility import daily_returns
from evenkeel.sources.store import Store, upsert
from evenkeel.sources.tables import FORECASTS, RUNS, Table
from evenkeel.streaming.runner import start_foreach_batch

NEXT_DAY_WEIGHTS = Table(
    "next_day_weights",
    {
        "ticker": "string",
        "run_id": "bigint",
        "as_of": "date",
        "forecasted_vol": "double",
        "weight_raw": "double",
    },
    ("ticker",),
)


def stream_next_day_weights(
    prices: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `next_day_weights` with each ticker's next-day forecast and target weight.

    No model is fitted. Each ticker uses the window, settings and last parameters of its latest
    stored run, so a new run takes effect on the ticker's next return. Return history is kept in
    operator state (12 bytes per ticker per day), and a micro-batch reads only its tickers' state.
    """
    returns = daily_returns(prices).withColumn("date", unix_date("date"))
    histories = returns.groupBy("ticker").applyInPandasWithState(
        remember_returns,
        outputStructType="ticker string, as_of int, returns array<double>",
        stateStructType="dates binary, returns binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    dated_histories = histories.withColumn("as_of", date_from_unix_date("as_of"))
    name = NEXT_DAY_WEIGHTS.name
    return start_foreach_batch(
        dated_histories, location, name, _refresh_weights, interval, [RUNS, FORECASTS]
    )


def _refresh_weights(store: Store, changed: DataFrame, _: int) -> None:
    with cached(changed) as histories:
        latest_runs = registry.get_latest_run_per_ticker(
            store.read(RUNS, within=histories.select("ticker"))
        )
        stored_forecasts = store.read(FORECASTS, within=latest_runs.select("run_id"))
        forecasts = next_day_forecasts(latest_runs, stored_forecasts, histories)
        weights = sizing.with_target_weights(registry.with_default_sizing(forecasts))
        updates = histories.select("ticker").join(weights, "ticker", "left")
        is_unmatched = col("run_id").isNull()
        store.commit(
            upsert(
                NEXT_DAY_WEIGHTS,
                updates.select(*NEXT_DAY_WEIGHTS.columns),
                is_unmatched,
            )
        )
