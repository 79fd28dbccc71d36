"""Models with one row per repository, or per repository and month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starledger.functions.metrics import (
    freshness_bucket,
    language_or_unknown,
    maturity_score,
    popularity_order,
    popularity_score,
)
from starledger.functions.times import age_days, utc_date
from starledger.models.staging import MONTH_COLUMN, STAGED_COLUMNS
from starledger.operators.ordering import with_global_row_number
from starledger.operators.ranking import top_n

_NAME_COLUMNS = ("meta_full_name", "meta_owner", "meta_repo")
_COUNT_COLUMNS = ("stargazers_count", "forks_count", "watchers_count")
_DETAIL_COLUMNS = ("html_url", "description")


def repo_latest(current_df: DataFrame) -> DataFrame:
    """Return the current state as a mart, with the repository name as the first column."""
    return current_df.selectExpr(
        "meta_full_name", *(name for name in STAGED_COLUMNS if name != "meta_full_name")
    )


def repo_health(current_df: DataFrame, as_of: date) -> DataFrame:
    """Compute age metrics, maturity and popularity scores, and the freshness bucket per repository."""
    days_since_push = age_days("pushed_at", as_of)
    return current_df.select(
        *_NAME_COLUMNS,
        "owner_login",
        "organization_login",
        MONTH_COLUMN,
        "meta_fetched_at",
        language_or_unknown().alias("language"),
        "license_name",
        "archived",
        "disabled",
        "fork",
        *_COUNT_COLUMNS,
        "subscribers_count",
        "network_count",
        "open_issues_count",
        "created_at",
        "updated_at",
        "pushed_at",
        age_days("created_at", as_of).alias("repo_age_days"),
        age_days("updated_at", as_of).alias("days_since_update"),
        days_since_push.alias("days_since_push"),
        maturity_score().alias("repo_maturity_score"),
        popularity_score().alias("repo_popularity_score"),
        freshness_bucket(days_since_push).alias("freshness_bucket"),
    )


def popularity_ranking(
    current_df: DataFrame,
    as_of: date,
    *,
    details: bool = False,
    best: int | None = None
) -> DataFrame:
    """Score all repositories and rank them from 1 to N.

    `details` carries the URL and description through the sort, so `repo_top` avoids joining two full repository
    tables. `best` limits the result to that many top-ranked rows, which avoids a global sort.
    """
    scored_df = current_df.select(
        *_NAME_COLUMNS,
        "meta_fetched_at",
        language_or_unknown().alias("language"),
        "archived",
        "fork",
        *_COUNT_COLUMNS,
        age_days("pushed_at", as_of).alias("days_since_push"),
        popularity_score().alias("repo_popularity_score"),
        *(_DETAIL_COLUMNS if details else ()),
    )
    sort_order = popularity_order("meta_full_name")
    if best is None:
        ranked_df = with_global_row_number(scored_df, sort_order, "popularity_rank")
    else:
        ranked_df = top_n(scored_df, sort_order, best, "popularity_rank")
    return ranked_df.select(col("popularity_rank").cast("bigint"), *scored_df.columns)


def drop_detail_columns(ranking_df: DataFrame) -> DataFrame:
    """Drop the URL and description from a ranking built with `details=True`."""
    return ranking_df.drop(*_DETAIL_COLUMNS)


def repo_top(ranking_df: DataFrame) -> DataFrame:
    """Project a ranking built with `details=True` onto the published schema."""
    return ranking_df.select(
        utc_date("meta_fetched_at").alias("snapshot_date"),
        col("meta_fetched_at").alias("generated_at"),
        "popularity_rank",
        *_published_name_columns(),
        col("html_url").alias("repo_url"),
        "description",
        col("language").alias("primary_language"),
        *_COUNT_COLUMNS,
        col("days_since_push").cast("bigint"),
        "repo_popularity_score",
        col("archived").alias("is_archived"),
        col("fork").alias("is_fork"),
    )


def repo_trend_monthly(monthly_df: DataFrame) -> DataFrame:
    """Return each repository's counts and score as of its last fetch in each month. Gaps are not filled."""
    return monthly_df.select(
        col(MONTH_COLUMN).alias("snapshot_month"),
        *_published_name_columns(),
        language_or_unknown().alias("primary_language"),
        *_COUNT_COLUMNS,
        "open_issues_count",
        popularity_score().alias("repo_popularity_score"),
    )


def _published_name_columns() -> list[Column]:
    """Alias the catalog names for publishing. Unlike payload names, they keep a time series intact across renames."""
    return [
        col(name).alias(alias)
        for name, alias in zip(
            _NAME_COLUMNS, ("repo_full_name", "owner_login", "repo_name")
        )
    ]
