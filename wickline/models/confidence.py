"""Empirical price increase rates per rule combination, as an alternative to fixed confidences."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.functions import with_expressions, aliased_columns
from wickline.models.examples import HAS_MOVED, WENT_UP, build_examples, split_by_date
from wickline.operators.signals import RULE_NAMES


def compute_pattern_rates(candles: DataFrame) -> DataFrame:
    """Compute the smoothed training and observed test rates of price increases per rule pattern."""
    split = split_by_date(build_examples(candles, *RULE_NAMES)).where(HAS_MOVED)
    train = with_expressions(split.train, held_out="false")
    test = with_expressions(split.test, held_out="true")
    examples = train.unionByName(test)
    pattern = " || ".join(f"IF({name}, '1', '0')" for name in RULE_NAMES)
    return examples.groupBy(*aliased_columns(rule_pattern=pattern)).agg(
        *aliased_columns(
            train_examples="count_if(NOT held_out)",
            p_up=f"(count_if(NOT held_out AND {WENT_UP}) + 1) / (count_if(NOT held_out) + 2)",
            test_examples="count_if(held_out)",
            test_rate=f"try_divide(count_if(held_out AND {WENT_UP}), count_if(held_out))",
        )
    )
