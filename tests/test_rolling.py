import numpy as np
import pytest

from evenkeel.functions.series import TICKER_KEY, window_by_date
from evenkeel.operators.rolling import falls, moments, totals, with_rolling
from evenkeel.sources.tables import PRICES
from tests.support import make_dataframe, simulate_garch_returns, make_price_rows


@pytest.mark.parametrize("windows", [[2], [7, 8], [5, 10, 11], [97], [21, 63, 126]])
def test_rolling_aggregates_match_numpy(spark, windows):
    returns = [
        1e9,
        *simulate_garch_returns(130, seed=1),
        None,
        *simulate_garch_returns(130, seed=2),
        *[0.003] * 130,
    ]
    prices = make_dataframe(
        spark, PRICES, make_price_rows("A", returns) + make_price_rows("B", [5.0] * 200)
    )
    aggregates = [
        make_aggregate("log_return") for make_aggregate in (moments, totals, falls)
    ]
    result = with_rolling(prices, window_by_date(TICKER_KEY), windows, *aggregates)
    for end, row in enumerate(
        result.filter("ticker = 'A'").orderBy("date").collect(), start=1
    ):
        for size in windows:
            actual = [
                row[f"{name}_{size}"] for name in ("mean", "scatter", "total", "fall")
            ]
            if end < size or None in returns[end - size : end]:
                assert actual[:3] == [None] * 3
                continue
            window = np.array(returns[end - size : end])
            max_drawdown = (window - np.maximum.accumulate(window)).min()
            expected = [window.mean(), window.var() * size, window.sum(), max_drawdown]
            assert actual == pytest.approx(expected, rel=1e-10, abs=1e-16)
            assert (actual[1] == 0) == (np.ptp(window) == 0)
