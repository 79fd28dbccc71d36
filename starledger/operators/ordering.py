"""Row numbers, running sums and lag operations for tables and groups too large for a single task.

A window function shuffles an entire group to one task. These operators instead sort the rows into range
partitions ("slices") of roughly equal size, so a skewed group spans as many slices as needed. Each slice is
processed independently and then adjusted with the carry-over from preceding slices. Only one group can span the
boundary between two slices, so there is at most one carry-over row per slice: the broadcast size is bounded by
the number of shuffle partitions, not by the data volume.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starledger.functions import ColumnOrName, typed_literal
from starledger.sources.scratch import checkpoint_df

SLICE_ID = "_slice"
SLICE_OFFSET = "_place"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_SLICE_OFFSET_MASK = (1 << 33) - 1


def sort_into_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort by a total order and add each row's slice ID and zero-based offset within the slice.

    Range boundaries are sampled, so the result is checkpointed to give every later pass the same slices, even
    after executor loss.
    """
    offset = monotonically_increasing_id().bitwiseAND(_SLICE_OFFSET_MASK)
    return checkpoint_df(
        df.orderBy(*order_by).withColumns(
            {SLICE_ID: spark_partition_id(), SLICE_OFFSET: offset}
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number all rows from 1 to N in a total order, with a single shuffle."""
    sliced_df = sort_into_slices(df, order_by)
    row_counts = dict(sliced_df.groupBy(SLICE_ID).count().collect())
    starts = accumulate(
        (row_counts.get(slice_id, 0) for slice_id in range(max(row_counts, default=0))),
        initial=1,
    )
    slice_start = typed_literal(list(starts), "array<bigint>")[col(SLICE_ID)]
    return sliced_df.withColumn(output_col, slice_start + col(SLICE_OFFSET)).drop(
        SLICE_ID, SLICE_OFFSET
    )


def with_running_sums(
    sliced_df: DataFrame, keys: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add running sums per group, including the current row. The slices must be sorted by `keys` first."""
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(SLICE_ID, *keys)
        .orderBy(SLICE_OFFSET)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carry_cols = {name: f"_carried_{name}" for name in sums}
    carry_df = (
        sliced_df.groupBy(SLICE_ID, *keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            SLICE_ID,
            *keys,
            *(F.sum(name).over(prior_slices).alias(carry_cols[name]) for name in sums),
        )
        .dropna(how="all", subset=list(carry_cols.values()))
    )
    return (
        sliced_df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in sums.items()}
        )
        .join(broadcast(carry_df), [SLICE_ID, *keys], "left")
        .withColumns(
            {name: col(name) + coalesce(carry_cols[name], lit(0)) for name in sums}
        )
        .drop(*carry_cols.values())
    )


def with_previous_row(
    sliced_df: DataFrame, keys: Sequence[str], columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add the group's previous row as a struct, null for the first row. The slices must be sorted by `keys` first."""
    row_struct = struct(*columns)
    carry_df = (
        sliced_df.groupBy(SLICE_ID, *keys)
        .agg(max_by(row_struct, SLICE_OFFSET).alias("_last"))
        .select(
            SLICE_ID,
            *keys,
            lag("_last")
            .over(Window.partitionBy(*keys).orderBy(SLICE_ID))
            .alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    return (
        sliced_df.withColumn(
            output_col,
            lag(row_struct).over(
                Window.partitionBy(SLICE_ID, *keys).orderBy(SLICE_OFFSET)
            ),
        )
        .join(broadcast(carry_df), [SLICE_ID, *keys], "left")
        .withColumn(output_col, coalesce(output_col, "_carried"))
        .drop("_carried")
    )


def with_last_non_null(
    sliced_df: DataFrame, keys: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add the last non-null values from the group's preceding rows. The slices must be sorted by `keys` first."""
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = (
        Window.partitionBy(SLICE_ID, *keys)
        .orderBy(SLICE_OFFSET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = {name: f"_carried_{name}" for name in values}
    carry_df = (
        sliced_df.groupBy(SLICE_ID, *keys)
        .agg(
            *(
                max_by(value, when(value.isNotNull(), col(SLICE_OFFSET))).alias(name)
                for name, value in values.items()
            )
        )
        .withColumns(
            {
                carry_cols[name]: last(name, ignorenulls=True).over(prior_slices)
                for name in values
            }
        )
        .drop(*values)
        .dropna(how="all", subset=list(carry_cols.values()))
    )
    return (
        sliced_df.withColumns(
            {
                name: last(value, ignorenulls=True).over(prior_rows)
                for name, value in values.items()
            }
        )
        .join(broadcast(carry_df), [SLICE_ID, *keys], "left")
        .withColumns({name: coalesce(name, carry_cols[name]) for name in values})
        .drop(*carry_cols.values())
    )
