"""Logistic regression model for the probability that a repository receives no pushes in the coming months."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from starledger.functions import is_true
from starledger.functions.metrics import ACTIVE_DAYS
from starledger.functions.times import age_days, month_index, utc_date
from starledger.models.staging import MONTH_COLUMN
from starledger.sources.scratch import checkpoint_df, set_aside

_RECENT_FETCH_COUNT = 6


def predict_dormancy(
    monthly_snapshots: DataFrame, last_month: date, months_ahead: int = 3
) -> DataFrame:
    """Predict `dormant_probability` for each repository fetched in `last_month`, with `was_dormant` where known.

    To avoid data leakage, the model is trained only on labels observed by `last_month`.
    """
    month = col(MONTH_COLUMN)
    cutoff = lit(last_month)
    examples = set_aside(
        _build_examples(
            monthly_snapshots.filter(month <= add_months(cutoff, months_ahead)),
            months_ahead,
        )
    )
    training_set = examples.filter(add_months(month, months_ahead) <= cutoff).dropna(
        subset="was_dormant"
    )
    return examples.filter(month == cutoff).select(
        col("meta_full_name").alias("repo_full_name"),
        F.round(_fit_dormancy_model(training_set), 6).alias("dormant_probability"),
        "was_dormant",
    )


def _build_examples(monthly_snapshots: DataFrame, months_ahead: int) -> DataFrame:
    """Build one example per repository and month: point-in-time `features` and the `was_dormant` label."""
    repo_window = Window.partitionBy("meta_full_name").orderBy("month_no")
    pushed_at = col("pushed_at")
    fetched_at = col("meta_fetched_at")
    # Use a running max so that a null or future push time falls back to the latest valid one.
    days_since_push = age_days(
        F.max(when(pushed_at <= fetched_at, pushed_at)).over(repo_window),
        utc_date(fetched_at),
    )
    horizon_snapshot = F.max(struct(pushed_at)).over(
        repo_window.rangeBetween(months_ahead, months_ahead)
    )
    idle_days = col("idle_days")
    features = (
        log1p(idle_days),
        idle_days > 2 * ACTIVE_DAYS,
        idle_days.isNull(),
        pushed_at.isNull(),
        col("archived") | col("disabled"),
        avg(is_true(idle_days <= ACTIVE_DAYS).cast("int")).over(
            repo_window.rowsBetween(1 - _RECENT_FETCH_COUNT, 0)
        ),
    )
    return (
        monthly_snapshots.withColumn("month_no", month_index(MONTH_COLUMN))
        .withColumns({"idle_days": days_since_push, "later": horizon_snapshot})
        .select(
            "meta_full_name",
            MONTH_COLUMN,
            array(
                *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
            ).alias("features"),
            when(
                col("later").isNotNull(), ~is_true(col("later.pushed_at") > fetched_at)
            ).alias("was_dormant"),
        )
    )


def _fit_dormancy_model(training_set: DataFrame) -> Column:
    """Fit the model and return the predicted probability as a column expression over `features`.

    The features have low cardinality, so identical examples are aggregated into weighted rows and the optimizer
    avoids iterating over the full history. The rows are sorted so that its sums do not depend on input order.
    """
    weighted_examples = training_set.groupBy(
        "features", col("was_dormant").cast("double").alias("label")
    ).count()
    weighted_examples = checkpoint_df(weighted_examples.orderBy("features", "label"))
    label_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    regression = LogisticRegression(weightCol="count", regParam=1e-4)
    model = regression.fit(
        weighted_examples.withColumn("features", array_to_vector("features"))
    )
    terms = (
        col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
