"""Per-ticker return history stored as streaming state."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState


def remember_returns(
    key: tuple[str], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert incoming returns into the state and emit all finite returns in date order.

    Dates are integer day numbers. An incoming return overwrites the stored one for the same date,
    even if the new value is null.
    """
    chunks = [
        (pdf.date.to_numpy("<i4"), pdf.log_return.to_numpy("<f8")) for pdf in arrivals
    ]
    if state.exists:
        chunks.append(
            (np.frombuffer(state.get[0], "<i4"), np.frombuffer(state.get[1], "<f8"))
        )
    dates, returns = map(np.concatenate, zip(*chunks))
    _, latest_idx = np.unique(dates, return_index=True)
    valid_idx = latest_idx[np.isfinite(returns[latest_idx])]
    state.update((dates[valid_idx].tobytes(), returns[valid_idx].tobytes()))
    as_of = int(dates[valid_idx[-1]]) if valid_idx.size else None
    yield pd.DataFrame(
        {"ticker": key[0], "as_of": [as_of], "returns": [returns[valid_idx]]}
    )
