"""A skew-tolerant join of a large DataFrame to a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from wickline.functions import with_expressions

BROADCAST_THRESHOLD_BYTES = 32 << 20
NUM_SALT_BUCKETS = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Inner- or left-join a batch or streaming DataFrame to a typically small lookup table.

    The lookup table is broadcast if its estimated size is within ``broadcast_bytes``. Otherwise
    both sides are salted to spread skewed keys across tasks.
    """
    estimated_bytes = (
        lookup_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    if estimated_bytes <= broadcast_bytes:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    salted_df = df.withColumn("salt", pmod(F.hash(*df.columns), lit(NUM_SALT_BUCKETS)))
    salted_lookup_df = with_expressions(
        lookup_df, salt=f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))"
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], how).drop("salt")
