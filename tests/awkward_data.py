"""Small input tables covering the edge cases and bad data that the jobs must handle.

All data is synthetic, including the deliberately corrupted CSV text.
"""

import datetime
import itertools
import math
import random
from pathlib import Path

from evenkeel.sources import tables
from tests.support import add_parquet_file, day, simulate_garch_returns

NAN, INF = math.nan, math.inf
START = "2014-11-03"
NOON = datetime.datetime(2025, 1, 6, 12, tzinfo=datetime.UTC)
PRICE_HEADER = "date,Open,High,Low,Close,Volume,log_return"
FORECAST_HEADER = (
    f"{PRICE_HEADER},forecasted_vol,omega,alpha,beta,refit_day,persistence"
)
EDGE_CASE_TICKERS = [
    "aaa",
    "AAA ",
    "AAA\u00a0",
    "",
    'A,"B"/=%',
    "007",
    "A\nB",
    "\U0001d538" * 10,
]


def _corrupt_row(
    rng: random.Random, row: dict, columns: list[str], probability: float
) -> dict:
    bad_values = {c: rng.choice([None, NAN, INF, -INF, 0.0, -row[c]]) for c in columns}
    return row | {
        c: value for c, value in bad_values.items() if rng.random() < probability
    }


def _make_price_series(
    ticker: str, returns: list[float], first_day: int = 0
) -> list[dict]:
    closes = [
        100 * math.exp(cum_return) for cum_return in itertools.accumulate(returns)
    ]
    return [
        {"ticker": ticker, "date": day(first_day + i, START)}
        | {
            "open": close * 0.999,
            "high": close * 1.01,
            "low": close * 0.99,
            "close": close,
        }
        | {"volume": 1000 + i, "log_return": value}
        for i, (close, value) in enumerate(zip(closes, returns))
    ]


def _make_prices(rng: random.Random) -> list[dict]:
    crash_returns = simulate_garch_returns(400, 2)
    crash_returns[100], crash_returns[200:240], crash_returns[300] = (
        -2.3,
        [0.0] * 40,
        0.1,
    )
    clean = [
        *_make_price_series("LONG", simulate_garch_returns(790, 1)),
        *_make_price_series("CRASH", crash_returns),
        *_make_price_series("FLAT", [0.0] * 770),
        *_make_price_series("STEADY", [0.001] * 300),
        *_make_price_series("SEESAW", [0.01, -0.01] * 40),
        *_make_price_series("ONE", [0.02], 50),
    ]
    dirty = _make_price_series("AAA", simulate_garch_returns(600, 3))
    for seed, ticker in enumerate(EDGE_CASE_TICKERS):
        dirty += _make_price_series(
            ticker, simulate_garch_returns(90, 10 + seed), 20 * seed
        )
    numeric_cols = ["open", "high", "low", "close", "log_return"]
    corrupted = [
        _corrupt_row(rng, row, numeric_cols, 0.02)
        for row in dirty
        if rng.random() > 0.03
    ]
    return [*clean, *corrupted, {"ticker": "VOID", "date": day(70, START)}]


def _make_runs_and_forecasts(rng: random.Random) -> tuple[list[dict], list[dict]]:
    tickers = (
        ["LONG"] * 6 + ["AAA"] * 5 + ["CRASH"] * 4 + ["FLAT", "STEADY", "SEESAW", "ONE"]
    )
    tickers += ["VOID", "UNPRICED", *EDGE_CASE_TICKERS, "LONG"]
    ids = [-5, 0, 1, 2**21 - 1, 2**21, *(2**exponent + 7 for exponent in range(22, 60))]
    targets = itertools.cycle([0.1, None, 0.3, NAN, 0.05, 0.0, 0.2, -0.1, 0.15])
    clips = itertools.cycle([1.5, 3.0, None, 1.0, INF, 2.0, -0.5])
    runs, forecasts = [], []
    for run_id, ticker in zip(ids, tickers):
        refit_every = rng.choice([1, 5, 21, 0, -3])
        runs.append(
            {
                "run_id": run_id,
                "ticker": ticker,
                "window_size": rng.choice([1, 5, 30, 30, 252, 0]),
            }
            | {
                "refit_every": refit_every,
                "target_vol": next(targets),
                "weight_clip": next(clips),
            }
            | {
                "sharpe_ratio": 9.0,
                "calmar_ratio": 9.0,
                "created_at": NOON.replace(tzinfo=None),
            }
        )
        first_day = rng.randrange(40)
        n_days = rng.choice([0, 1, 2, 7, 150, 400, 400, 700, 700])
        for step in range(700 if len(runs) == len(tickers) else n_days):
            alpha = rng.uniform(0.05, 0.2)
            beta = rng.uniform(0.7, 0.9)
            row = {
                "run_id": run_id,
                "ticker": ticker,
                "date": day(first_day + step, START),
            }
            estimates = {
                "forecasted_vol": round(rng.uniform(0.03, 0.5), 2),
                "omega": 5e-6,
            }
            estimates |= {"alpha": alpha, "beta": beta, "persistence": alpha + beta}
            is_refit = None if rng.random() < 0.05 else step % 5 == 0
            forecasts.append(
                row
                | _corrupt_row(rng, estimates, list(estimates), 0.03)
                | {"refit_day": is_refit}
            )

    # Reloads of one run: two equivalent (null vs. NaN, 0.0 vs. -0.0), one with null and zero swapped.
    original = [row for row in forecasts if row["run_id"] == runs[-1]["run_id"]][:30]
    for run_id, first_omega, first_alpha in [
        (11, None, 0.0),
        (12, NAN, -0.0),
        (13, 0.0, None),
    ]:
        runs.append(runs[0] | {"run_id": run_id})
        reloaded = [
            original[0] | {"omega": first_omega, "alpha": first_alpha},
            *original[1:],
        ]
        forecasts += [row | {"run_id": run_id} for row in reloaded]
    forecasts += [row | {"run_id": 2**61} for row in original]
    forecasts += [row | {"ticker": "CRASH"} for row in original]
    return runs, forecasts


def _make_bars(rng: random.Random) -> list[dict]:
    rows = _make_price_series(
        "LONG", simulate_garch_returns(60, 4), 770
    ) + _make_price_series("NEW", simulate_garch_returns(120, 5))
    rows += _make_price_series(
        "VOID", simulate_garch_returns(30, 6), 60
    ) + _make_price_series("FLAT", [0.0] * 30, 760)
    for seed, ticker in enumerate([*EDGE_CASE_TICKERS, "FAR-TOO-LONG", None]):
        rows += _make_price_series(
            ticker, simulate_garch_returns(40, 30 + seed), 80 + 20 * seed
        )
    versions = rows + [
        row | {"close": row["close"] * 1.2} for row in rng.choices(rows, k=150)
    ]
    retracted = rng.sample(rows, 60)
    versions += [
        {"ticker": row["ticker"], "date": row["date"], "low": NAN} for row in retracted
    ]
    versions += [rows[0] | {"date": None}]
    bars = []
    for bar_id, row in enumerate(rng.sample(versions, len(versions)), start=2**40):
        date = row["date"] or NOON.date()
        hours = rng.choice([23.9, 23.9, 24, 47.9, 48, 900])
        midnight = datetime.datetime.combine(date, datetime.time(), datetime.UTC)
        fetched_at = midnight + datetime.timedelta(hours=hours)
        if "close" in row:
            row = _corrupt_row(rng, row, ["open", "close"], 0.04)
        bars += [row | {"bar_id": bar_id, "fetched_at": fetched_at}] * rng.choice(
            [1, 1, 1, 3]
        )
    return bars


def _make_staged_prices(rng: random.Random, prices: list[dict]) -> list[dict]:
    existing = [row for row in prices if row["ticker"] in ("AAA", "CRASH")]
    conflicting = rng.sample(existing, 8)
    ids = [-3, 1, 2, 2**21, 2**21 + 1, 2**43, 2**50]
    batches = {
        i: [_corrupt_row(rng, r | {"high": 1.0}, ["high"], 0.5) for r in conflicting]
        for i in ids
    }
    batches[3] = _make_price_series(
        "LONG", simulate_garch_returns(40, 7), 780
    ) + _make_price_series("UNPRICED", [0.01, 0.02], 45)
    batches[4] = existing[:20] + [{"ticker": "BLANK", "date": day(0, START)}]
    batches[5] = [
        row | {"log_return": rng.choice([None, NAN, 0.05])} for row in existing[50:70]
    ]
    overrides = [{"ticker": None}, {"date": None}, {"ticker": "ELEVENCHARS"}, {}]
    for batch_id, override in enumerate(overrides, start=2**51):
        batches[batch_id] = [
            row | {"close": 1.0} for row in [*conflicting, conflicting[0] | override]
        ]
    return [
        r | {"batch_id": i, "staged_at": NOON}
        for i, rows in batches.items()
        for r in rows
    ]


def _make_csv_texts(
    rng: random.Random, header: str, row_suffix: str
) -> list[str | None]:
    def make_lines(count: int) -> list[str]:
        rows = _make_price_series(
            "", simulate_garch_returns(count, rng.randrange(999)), rng.randrange(60)
        )
        suffixes = [row_suffix.format(vol=rng.uniform(0.03, 0.4)) for _ in rows]
        return [
            ",".join(map(str, list(r.values())[1:])) + suffix
            for r, suffix in zip(rows, suffixes)
        ]

    def make_csv(*extra_lines: str, header_row: str = header, eol: str = "\n") -> str:
        return (
            eol.join(
                [
                    header_row,
                    *make_lines(25),
                    *[line + row_suffix.format(vol=0.2) for line in extra_lines],
                ]
            )
            + eol
        )

    return [
        make_csv(),
        make_csv(eol="\r\n"),
        "\n\r\n" + make_csv(eol="\n\n").rstrip(),
        make_csv(header_row=header.lower().replace(",", " , ")),
        make_csv(header_row=header.upper()),
        make_csv(
            header_row=header.replace("Open", "x")
            .replace("Close", "Open")
            .replace("x", "Close")
        ),
        make_csv(header_row="log_return,a.b,,ticker,A.B,date,log_return"),
        make_csv(header_row="date,a.b,,ticker,A.B,Date,log_return"),
        make_csv(
            " 2020-01-02 , +1. ,.5,1E2,nan,+7, -inf ",
            "2020-01-03,,,,,,",
            "0001-01-01,1,1,1,1,1,0",
        ),
        *[
            make_csv(f"{date},1,1,1,1,1,0")
            for date in ("2023-02-29", "2020-1-2", "2020-01-02T0", "")
        ],
        *[
            make_csv(f"2020-01-02,1,1,1,1,{volume},0")
            for volume in ("1200.0", "inf", "9" * 19, "1e3")
        ],
        *[
            make_csv(f"2020-01-02,1,1,1,1,1,{value}")
            for value in ("1d", "0x1p3", "\t1", "-", '"1"')
        ],
        make_csv("2020-01-02,n/a,1,1,1,1,0"),
        make_csv("2020-01-02,1,1,1,1,1,0", "2020-01-02 ,2,2,2,2,2,0"),
        make_csv("2020-01-02,1,1", ",x,1,1,1,1,0"),
        make_csv("2020-01-02,1,1,1,1,1,0,"),
        make_csv() + "  \n",
        header,
        "",
        None,
    ]


def _files(
    rng: random.Random, texts: list[str | None], overrides: list[dict]
) -> list[dict]:
    defaults = {"window_size": 756, "refit_every": 0, "received_at": NOON}
    tickers = ["AAA", "CRASH", "NEW", ""]
    files = [{"ticker": rng.choice(tickers), "csv_text": text} for text in texts]
    overrides = [{"ticker": None}, {"ticker": "ELEVENCHARS"}, {}, *overrides]
    files += [files[0] | override for override in overrides]
    ids = rng.sample(range(-(2**61), 2**61), len(files))
    return [defaults | file | {"file_id": file_id} for file_id, file in zip(ids, files)]


def _make_downloads() -> list[dict]:
    cells = [
        [1.0, 2.0, 3.0, 4.0, 5.9],
        [NAN, None, INF],
        [],
        None,
        [-1.5] * 7,
        [None] * 4 + [1e30],
    ]
    bars = [{"date": day(i // 2), "cells": row} for i, row in enumerate(cells)]
    bars += [None, {"date": None, "cells": [9.0]}]
    headers = [
        [["Open"], ["High"], ["Low"], ["Close"], ["Volume"]],
        [
            ["volume", "X"],
            ["Adj Close", "X"],
            ["CLOSE", "X"],
            ["Close", "Y"],
            [" Open", "X"],
        ],
        [None, [], [None], ["X", "Close"], ["low"]],
        [],
        None,
    ]
    requests = itertools.product(["X", None], headers, [bars, [], None])
    return [
        {"download_id": i, "ticker": ticker, "header": header, "bars": response}
        for i, (ticker, header, response) in enumerate(requests)
    ]


def _make_run_edits(rng: random.Random, runs: list[dict]) -> list[dict]:
    ids = [run["run_id"] for run in runs] + [None, 999, 2**61]
    kinds = ["resize"] * 5 + ["delete", "delete", "Delete", "resize ", None]
    edits = [
        {
            "edit_id": i,
            "run_id": rng.choice(ids),
            "kind": rng.choice(kinds),
            "edited_at": NOON,
        }
        | {
            "target_vol": rng.choice([0.2, None, NAN]),
            "weight_clip": rng.choice([1.0, 2.5, None]),
        }
        for i in range(60)
    ]
    return [
        *edits,
        *edits[:5],
        edits[0] | {"edit_id": 99, "run_id": 2**61, "kind": "delete"},
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write each input table to `data_dir` as two Parquet files, with rows in random order."""
    rng = random.Random(seed)
    prices = _make_prices(rng)
    runs, forecasts = _make_runs_and_forecasts(rng)
    forecast_texts = _make_csv_texts(
        rng, FORECAST_HEADER, ",{vol},1e-06,0.1,0.8,True,0.9"
    )
    flags = ("fALSE", "", "t", "1")
    forecast_texts += [forecast_texts[0].replace("True", flag, 1) for flag in flags]
    rates = [rng.choice([0.01, 0.05, -0.002, None, NAN]) for _ in range(150)]
    settings = [(0.05, 1.0), (0.1, 2.0), (0.2, 1.5), (0.3, 3.0), (0.0, 1.0)]
    rows_by_table = {
        tables.PRICES: prices,
        tables.RUNS: runs,
        tables.FORECASTS: forecasts,
        tables.DAILY_BARS: _make_bars(rng),
        tables.BAR_DOWNLOADS: _make_downloads(),
        tables.PRICES_STAGING: _make_staged_prices(rng, prices),
        tables.PRICE_FILES: _files(rng, _make_csv_texts(rng, PRICE_HEADER, ""), []),
        tables.FORECAST_FILES: _files(
            rng, forecast_texts, [{"window_size": None}, {"refit_every": None}]
        ),
        tables.RUN_EDITS: _make_run_edits(rng, runs),
        tables.SIZING_GRID: [
            {"setting_id": 10 - i, "target_vol": target, "weight_clip": clip}
            for i, (target, clip) in enumerate(settings)
        ],
        tables.BILL_RATES: [
            {"rate_date": day(60 + 3 * i, START), "annual_rate": rate}
            for i, rate in enumerate(rates)
        ],
    }
    for table, rows in rows_by_table.items():
        shuffled = rng.sample(rows, len(rows))
        add_parquet_file(data_dir, table, shuffled[::2])
        add_parquet_file(data_dir, table, shuffled[1::2])
