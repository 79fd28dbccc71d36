"""Forecast next month's star count as the latest level plus a damped recent trend.

The lookback span and damping factor are selected per size class by grid search. All candidates are scored on
every earlier month in a single aggregation. The loss is the log of the absolute error, so that a few very large
repositories do not dominate the fit.
"""

from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    log10,
    log1p,
    rint,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from starledger.functions.times import month_index
from starledger.models.staging import MONTH_COLUMN
from starledger.sources.scratch import set_aside

_LOOKBACK_SPANS = (1, 2, 3, 6)
_DAMPING_FACTORS = (0.0, 0.5, 0.7, 0.85, 1.0, 1.15)
_NUM_SIZE_CLASSES = 4


class DampedTrend(NamedTuple):
    """Trend parameters: the forecast gain is `damping` times the mean monthly gain of the last `span` observations."""

    span: int
    damping: float


_CANDIDATE_TRENDS = [
    DampedTrend(*params) for params in product(_LOOKBACK_SPANS, _DAMPING_FACTORS)
]


def forecast_stars(monthly_snapshots: DataFrame, last_month: date) -> DataFrame:
    """Forecast next month's stars for each repository fetched in `last_month`, training only on data up to then."""
    month = col(MONTH_COLUMN)
    cutoff = lit(last_month)
    examples = set_aside(_build_examples(monthly_snapshots.filter(month <= cutoff)))
    prediction = col("level")
    for size_class, trend in fit_trends(examples).items():
        prediction = when(col("size_class") == size_class, _predict(trend)).otherwise(
            prediction
        )
    actuals = monthly_snapshots.filter(month == add_months(cutoff, 1)).select(
        "meta_full_name", col("stargazers_count").alias("actual_stars")
    )
    return (
        examples.filter(month == cutoff)
        .join(actuals, "meta_full_name", "left")
        .select(
            col("meta_full_name").alias("repo_full_name"),
            col("stargazers_count").alias("last_stars"),
            coalesce(prediction.try_cast("bigint"), "level").alias("predicted_stars"),
            "actual_stars",
        )
    )


def fit_trends(examples: DataFrame) -> dict[int, DampedTrend]:
    """Return the lowest-loss trend per size class. Losses are summed as integers, so row order cannot affect ties."""
    losses = (
        F.sum(floor(log1p(F.abs(_predict(trend) - col("next_stars"))) * 1_000))
        for trend in _CANDIDATE_TRENDS
    )
    losses_by_class = (
        examples.dropna(subset="next_stars")
        .groupBy("size_class")
        .agg(array(*losses).alias("losses"))
    )
    return {
        row.size_class: min(zip(row.losses, _CANDIDATE_TRENDS))[1]
        for row in losses_by_class.collect()
    }


def _build_examples(monthly_snapshots: DataFrame) -> DataFrame:
    """Build one example per repository and month: `level`, recent gains and, if known, the `next_stars` label."""
    repo_window = Window.partitionBy("meta_full_name").orderBy(MONTH_COLUMN)
    stars = col("stargazers_count")
    current_month = month_index(MONTH_COLUMN)
    observations = col("seen")
    # An incomplete payload has empty visibility and 0 stars. Treat it as a missing observation, not a drop to zero.
    observation = when(
        (col("visibility") != "") | (stars > 0),
        struct(stars.alias("stars"), current_month.alias("month")),
    )
    latest = try_element_at(observations, lit(-1))
    level = coalesce(latest.stars, stars)

    def compute_expected_gain(span: int) -> Column:
        start = get(observations, greatest(size(observations) - 1 - span, lit(0)))
        monthly_gain = try_divide(
            latest.stars - start.stars, latest.month - start.month
        )
        return coalesce(
            monthly_gain * (current_month + 1 - latest.month), lit(0.0)
        ).alias(f"gain_{span}")

    return monthly_snapshots.withColumns(
        {
            "seen": collect_list(observation).over(
                repo_window.rowsBetween(-max(_LOOKBACK_SPANS), 0)
            ),
            "next_stars": when(
                lead(current_month).over(repo_window) == current_month + 1,
                lead(stars).over(repo_window),
            ),
        }
    ).select(
        "meta_full_name",
        MONTH_COLUMN,
        stars,
        level.alias("level"),
        least(floor(log10(level + 1.0)), lit(_NUM_SIZE_CLASSES - 1)).alias(
            "size_class"
        ),
        *map(compute_expected_gain, _LOOKBACK_SPANS),
        "next_stars",
    )


def _predict(trend: DampedTrend) -> Column:
    return greatest(
        rint(col("level") + col(f"gain_{trend.span}") * trend.damping), lit(0)
    )
