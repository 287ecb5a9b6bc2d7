"""Market conventions and default job settings."""

import datetime

TRADING_DAYS = 252
MAX_TICKER_LENGTH = 10
HISTORY_START = datetime.date(2015, 1, 1)

# A daily log return is extreme when its absolute value is strictly above this threshold.
EXTREME_RETURN = 0.10

# Window sizes are in rows, not calendar days: one month for the baseline, three years for the model.
BASELINE_WINDOW = 21
TRAINING_WINDOW = 756
REFIT_EVERY = 1

# The strategy's annualized volatility target and maximum leverage.
TARGET_VOL = 0.10
WEIGHT_CLIP = 1.5

REPORT_DECIMALS = 4
PREVIEW_ROWS = 5
