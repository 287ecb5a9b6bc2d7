"""Clean raw provider deliveries into one bar per ticker and date, and compute log returns."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    floor,
    get,
    lag,
    lit,
    lower,
    max_by,
    posexplode,
    struct,
    transform,
    unix_micros,
    when,
)

from evenkeel.defaults import HISTORY_START
from evenkeel.execution import broadcast_if_small
from evenkeel.functions.finance import log_return, ticker_too_long
from evenkeel.functions.numeric import finite, nullify_non_finite
from evenkeel.functions.series import (
    TICKER_KEY,
    TICKER_DATE_KEY,
    window_by_date,
    row_index,
)
from evenkeel.sources.tables import BAR_VALUES, PRICES

MIN_LIQUID_TURNOVER = 10_000_000

_MICROS_PER_DAY = 24 * 60 * 60 * 10**6

# A list of tickers, a DataFrame with a `ticker` column, or None for all tickers.
Tickers = Sequence[str] | DataFrame | None


def is_blank() -> Column:
    """Return whether all five bar values are null, as in a tombstone or weekend placeholder."""
    return coalesce(*BAR_VALUES).isNull()


def fetch_date() -> Column:
    """Return the UTC date on which a bar was fetched, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_micros("fetched_at") / _MICROS_PER_DAY).cast("int")
    )


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Drop bars whose values are all null, keeping partially populated ones."""
    return bars.filter(~is_blank())


def flatten_downloads(downloads: DataFrame) -> DataFrame:
    """Flatten provider responses into one typed row per bar, dropping blank bars.

    Columns are matched case-insensitively on the first header level. `position` is the bar's
    1-based index in its response.
    """
    header_names = transform("header", lambda levels: lower(get(levels, 0)))
    column_indices = [
        (array_position(header_names, name) - 1).cast("int").alias(name)
        for name in BAR_VALUES
    ]
    indexed = downloads.select(
        "download_id", "ticker", "bars", struct(*column_indices).alias("place")
    )
    exploded = indexed.select(
        "download_id", "ticker", "place", posexplode("bars").alias("i", "bar")
    )
    values = [
        finite(get("bar.cells", col("place")[name])).try_cast(dtype).alias(name)
        for name, dtype in BAR_VALUES.items()
    ]
    position = (col("i") + 1).alias("position")
    return drop_empty_bars(
        exploded.select("download_id", position, "ticker", "bar.date", *values)
    )


def find_empty_downloads(downloads: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the downloads that have no rows in the flattened `bars`."""
    non_empty_ids = bars.select("download_id").distinct()
    empty_downloads = downloads.join(non_empty_ids, "download_id", "left_anti")
    return empty_downloads.select(
        "download_id", "ticker", lit("no_bars").alias("error")
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per ticker and date, even if blank.

    Ties are broken by the highest `bar_id`. Uses an aggregate rather than a window so that
    repeatedly fetched bars are partially aggregated before the shuffle.
    """
    valid_deliveries = deliveries.filter(
        col("ticker").isNotNull() & col("date").isNotNull()
    )
    latest_bar = F.max(struct("fetched_at", "bar_id", *BAR_VALUES)).alias("bar")
    return nullify_non_finite(
        valid_deliveries.groupBy(*TICKER_DATE_KEY)
        .agg(latest_bar)
        .select(*TICKER_DATE_KEY, "bar.*")
    )


def get_current_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each bar, treating a blank version as a tombstone."""
    return drop_empty_bars(get_latest_versions(deliveries)).drop("fetched_at")


def select_deliveries(
    deliveries: DataFrame,
    tickers: Tickers,
    start: datetime.date,
    end: datetime.date | None,
) -> DataFrame:
    """Filter deliveries to `tickers` (all if None) and the date range [`start`, `end`)."""
    selected = deliveries.filter(col("date") >= start)
    if end is not None:
        selected = selected.filter(col("date") < end)
    if isinstance(tickers, DataFrame):
        return selected.join(
            broadcast_if_small(tickers.select("ticker")), "ticker", "left_semi"
        )
    return (
        selected
        if tickers is None
        else selected.filter(col("ticker").isin(list(tickers)))
    )


def scan_bars(
    deliveries: DataFrame,
    tickers: Sequence[str] | None = None,
    start: datetime.date = HISTORY_START,
    end: datetime.date | None = None,
) -> DataFrame:
    """Return the current bars for `tickers` (default all) in the date range [`start`, `end`).

    Raises ValueError if no bars match.
    """
    selected = select_deliveries(deliveries, tickers, start, end)
    bars = get_current_bars(selected)
    if not _is_first_bar_active(selected) and bars.isEmpty():
        raise ValueError(
            f"No bars for {tickers or 'any ticker'} from {start} to {end or 'today'}."
        )
    return bars


def _is_first_bar_active(deliveries: DataFrame) -> bool:
    """Return whether the first non-blank bar found is still active (not tombstoned).

    A true result confirms that a current bar exists without triggering a shuffle.
    """
    sample_key = (
        drop_empty_bars(deliveries)
        .dropna(subset=TICKER_DATE_KEY)
        .select(*TICKER_DATE_KEY)
        .first()
    )
    if sample_key is None:
        return False
    versions = deliveries.filter(
        (col("ticker") == sample_key.ticker) & (col("date") == sample_key.date)
    )
    ordered = nullify_non_finite(versions).orderBy(desc("fetched_at"), desc("bar_id"))
    return not ordered.select(is_blank()).first()[0]


def with_log_returns(
    bars: DataFrame, price_col: str = "close", drop_undefined: bool = True
) -> DataFrame:
    """Add `log_return` relative to the ticker's previous bar, regardless of date gaps.

    The return is undefined for a ticker's first bar, and when the current or previous price is
    missing or not positive.
    """
    previous_price = lag(price_col).over(window_by_date(TICKER_KEY))
    returns = bars.withColumn("_previous", previous_price).withColumn(
        "log_return", log_return(col(price_col), col("_previous"))
    )
    return (returns.dropna(subset="log_return") if drop_undefined else returns).drop(
        "_previous"
    )


def prices_from_bars(
    deliveries: DataFrame,
    tickers: Sequence[str] | None = None,
    start: datetime.date = HISTORY_START,
    end: datetime.date | None = None,
) -> DataFrame:
    """Build price rows from the bars selected by `scan_bars`, dropping those without a return."""
    return with_log_returns(scan_bars(deliveries, tickers, start, end)).select(
        *PRICES.columns
    )


def get_incremental_prices(
    deliveries: DataFrame, prices: DataFrame, start: datetime.date = HISTORY_START
) -> DataFrame:
    """Build price rows after each ticker's last stored date, or from `start` for new tickers.

    The first return is computed from the last stored close. Tickers over the length limit are
    excluded.
    """
    last_stored = prices.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        finite(max_by("close", "date")).alias("last_close"),
    )
    is_new = coalesce(col("date") > col("last_date"), col("date") >= start)
    bars = get_current_bars(deliveries.filter(~ticker_too_long())).join(
        last_stored, "ticker", "left"
    )
    previous_close = when(row_index(TICKER_KEY) == 0, col("last_close")).otherwise(
        lag("close").over(window_by_date(TICKER_KEY))
    )
    return (
        bars.filter(is_new)
        .withColumn("previous", previous_close)
        .withColumn("log_return", log_return(col("close"), col("previous")))
        .dropna(subset="log_return")
        .select(*PRICES.columns)
    )


def find_liquid_tickers(
    prices: DataFrame, min_turnover: float = MIN_LIQUID_TURNOVER
) -> DataFrame:
    """Return the tickers whose average turnover (close * volume) is at least `min_turnover`."""
    turnover = avg(col("close") * col("volume")).alias("turnover")
    by_ticker = prices.groupBy("ticker").agg(turnover)
    return by_ticker.filter(col("turnover") >= min_turnover).select("ticker")


def find_tickers_without_prices(returns: DataFrame, tickers: Tickers) -> DataFrame:
    """Return the requested tickers (all if None) that produce no price rows, with the reason.

    `returns` must contain all their bars, including those with a null `log_return`.
    """
    counts = returns.groupBy("ticker").agg(count("log_return").alias("n_returns"))
    if tickers is not None:
        if not isinstance(tickers, DataFrame):
            ticker_col = explode(lit(list(tickers)).cast("array<string>")).alias(
                "ticker"
            )
            tickers = returns.sparkSession.range(1).select(ticker_col)
        counts = tickers.select("ticker").distinct().join(counts, "ticker", "left")
    reason = (
        when(ticker_too_long(), "ticker_too_long")
        .when(col("n_returns").isNull(), "no_bars")
        .when(col("n_returns") == 0, "no_returns")
    )
    return counts.select("ticker", reason.alias("reason")).dropna(subset="reason")


def find_overlong_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct tickers that exceed the store's length limit."""
    tickers = df.filter(ticker_too_long()).select("ticker").distinct()
    return tickers.withColumn("reason", lit("ticker_too_long"))
