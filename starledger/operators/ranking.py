"""Top-N selection, globally or per group, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starledger.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For a small `n`, Spark applies the row number limit both before and after the shuffle. Each input partition
    therefore emits at most `n` rows per group, and a skewed group is never shuffled to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows, numbered from 1. Only each partition's local top `n` rows are shuffled."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
