"""Point-in-time volatility from versioned bars, for a batch of tickers."""

import numpy as np
import pyarrow as pa

from evenkeel.kernels.arrow import to_numpy, unnest

_ANY_DELAY = (1 << 31) - 1


def known_and_final(batch: pa.RecordBatch, window: int) -> dict:
    """Compute each bar's volatility as known on its own date and after all revisions.

    Volatility is the standard deviation of the last `window` returns. Each ticker's `versions`
    must be sorted by date, then by arrival `delay` in days.
    """
    versions, ends, lengths = unnest(batch["versions"])
    day = to_numpy(versions.field("date").cast(pa.int32())).astype(np.int64)
    delay, blank, close = (
        to_numpy(versions.field(name)) for name in ("delay", "blank", "close")
    )
    ticker = np.arange(len(lengths)).repeat(lengths)
    is_bar_start = (np.diff(day, prepend=0) != 0) | (np.diff(ticker, prepend=-1) != 0)
    bar = np.cumsum(is_bar_start) - 1
    bar_starts = np.flatnonzero(is_bar_start)
    version_keys = bar << 32 | delay
    earliest_bar = bar[ends - lengths][ticker[bar_starts]]

    def compute_volatility(lookahead_days: int) -> np.ndarray:
        """Scan back from every bar through its ticker's history until it has `window` returns."""
        count, mean, sum_sq_dev = np.zeros((3, len(bar_starts)))
        next_close = np.full(len(bar_starts), np.nan)
        active = cursor = np.arange(len(bar_starts))
        while len(active):
            max_delay = (
                day[bar_starts[active]] - day[bar_starts[cursor]] + lookahead_days
            )
            version = (
                np.searchsorted(version_keys, cursor << 32 | max_delay, side="right")
                - 1
            )
            is_available = (version >= bar_starts[cursor]) & ~blank[version]
            rows = active[is_available]
            closes = close[version[is_available]]
            returns = np.log(next_close[rows] / closes)
            next_close[rows] = closes
            is_valid = (closes > 0) & np.isfinite(returns)
            rows, returns = rows[is_valid], returns[is_valid]
            count[rows] += 1
            delta = returns - mean[rows]
            mean[rows] += delta / count[rows]
            sum_sq_dev[rows] += delta * (returns - mean[rows])
            still_active = (count[active] < window) & (cursor > earliest_bar[active])
            active = active[still_active]
            cursor = cursor[still_active] - 1
        return np.where(count == window, np.sqrt(sum_sq_dev / (window - 1)), np.nan)

    return {
        "ticker": batch["ticker"].take(ticker[bar_starts]),
        "date": versions.field("date").take(bar_starts),
        "known_vol": compute_volatility(lookahead_days=0),
        "final_vol": compute_volatility(lookahead_days=_ANY_DELAY),
    }
