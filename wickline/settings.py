"""Defaults shared by the batch jobs and streaming services."""

CANDLE_SECONDS = 10
WATERMARK_SECONDS = 1

# Signals use a rolling frame of each symbol's latest candles; short averages use the last few.
FRAME_SIZE = 10
SHORT_FRAME_SIZE = 3

LOG_PARTITIONS = 2

# Symbols that each feed mode subscribes to when no subscription table is provided.
DEFAULT_SYMBOLS = {
    "stock": ("AMD", "TSLA", "NVDA", "AMZN"),
    "crypto": (
        "BTC/USD",
        "ETH/USD",
        "SOL/USD",
        "DOGE/USD",
        "XRP/USD",
        "AVAX/USD",
        "LINK/USD",
        "MATIC/USD",
        "ADA/USD",
        "DOT/USD",
    ),
}
FEED_MODES = tuple(DEFAULT_SYMBOLS)
DEFAULT_MODE = "stock"
