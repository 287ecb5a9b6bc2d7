"""Volatility forecasting, position sizing and backtesting on Spark."""

__version__ = "0.2.0"
