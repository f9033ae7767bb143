"""Learned alternatives to the hand-tuned rules, trained with Spark ML on historical candles."""
