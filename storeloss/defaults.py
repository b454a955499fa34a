"""Default job settings."""

from datetime import datetime

SEED = 7

# Train/test split: visits on or after this date are held out for testing.
SPLIT_DATE = datetime(2017, 12, 1)

NUM_CLUSTERS = 4
FORECAST_PERIODS = 5
BACKTEST_HORIZONS = 12
