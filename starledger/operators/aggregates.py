"""Exact medians from histograms, and helpers for combining small results."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, shiftright


def contains_upper_median(
    keys: Sequence[str], value_col: str, weight_col: str
) -> Column:
    """Return whether a histogram row holds its group's upper median, the value at zero-based index floor(n / 2).

    The window covers a group's distinct values rather than its raw rows. Count columns have low cardinality: k distinct
    counts sum to at least k (k - 1) / 2, so a group with a trillion stars has fewer than 1.5 million histogram rows.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_weight = F.sum(weight_col).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    median_index = shiftright(F.sum(weight_col).over(group_window), 1)
    return (cumulative_weight - col(weight_col) <= median_index) & (
        median_index < cumulative_weight
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_into_single_row(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames that have at most one row each into exactly one row."""
    union_df = union_by_name(dfs)
    return union_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in union_df.columns)
    )
