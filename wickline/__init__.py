"""Wickline turns a feed of trades into candles, indicators and trading signals on Spark."""

__version__ = "0.2.0"
