"""Lookup joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides are read directly from a shuffle. An
    aggregate on the join key is not, so a hot key would go to a single task. The rebalance hint adds that shuffle.
    It also gives Spark runtime size statistics, so the aggregate is broadcast only when it is actually small.
    """
    return df.join(
        lookup_df.hint("rebalance"),
        [keys] if isinstance(keys, str) else list(keys),
        how,
    )
