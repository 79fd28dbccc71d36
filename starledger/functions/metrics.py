"""Business metric definitions shared by all models, expressed over staged snapshot columns."""

import operator
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    greatest,
    lit,
    log1p,
    rint,
    size,
    when,
)

from starledger.functions import ColumnOrName, as_column
from starledger.functions.times import age_days

UNKNOWN_LANGUAGE = "Unknown"
NO_TOPIC = "no_topic"

# Inclusive upper bound of each freshness bucket, in days since the last push; anything older is cold.
ACTIVE_DAYS = 30
WARM_DAYS = 90
STALE_DAYS = 180

# Weight of each log-scaled count in the popularity score.
POPULARITY_WEIGHTS = {
    "stargazers_count": 0.6,
    "forks_count": 0.3,
    "watchers_count": 0.1,
}

# Maturity points for each non-empty text column and each flag that is true.
MATURITY_TEXT_WEIGHTS = {"license_name": 1, "homepage": 1}
MATURITY_FLAG_WEIGHTS = {
    "has_issues": 1,
    "has_discussions": 1,
    "has_wiki": 1,
    "has_pages": 1,
    "allow_forking": 1,
    "archived": -2,
    "disabled": -2,
}


def language_or_unknown() -> Column:
    """Return the language, or `UNKNOWN_LANGUAGE` if it is null or empty."""
    return when(col("language") != "", col("language")).otherwise(UNKNOWN_LANGUAGE)


def topics_or_placeholder() -> Column:
    """Return the topics, falling back to a placeholder so that repositories without any are still counted."""
    return when(size("topics") > 0, col("topics")).otherwise(array(lit(NO_TOPIC)))


def owner_group() -> Column:
    """Return the organization login, falling back to the owner login."""
    organization = col("organization_login")
    return when(organization != "", organization).otherwise(col("owner_login"))


def popularity_score(weights: Mapping[str, float] = POPULARITY_WEIGHTS) -> Column:
    """Compute the weighted sum of log-scaled stars, forks and watchers, rounded half-even to four decimals."""
    score = reduce(
        operator.add, (log1p(col_name) * weight for col_name, weight in weights.items())
    )
    return rint(score * 10_000) / 10_000


def popularity_order(name: str) -> list[Column]:
    """Return the deterministic sort order for popularity ranks: score, then stars, then the name column."""
    return [desc("repo_popularity_score"), desc("stargazers_count"), asc(name)]


def maturity_score() -> Column:
    """Score how well a repository is set up for external contributors, from 0 to 7."""
    points = [
        (col(col_name) != "").cast("int") * weight
        for col_name, weight in MATURITY_TEXT_WEIGHTS.items()
    ]
    points += [
        col(flag).cast("int") * weight for flag, weight in MATURITY_FLAG_WEIGHTS.items()
    ]
    return greatest(reduce(operator.add, points), lit(0))


def freshness_bucket(days_since_push: ColumnOrName) -> Column:
    """Classify a repository as active, warm, stale or cold, or as unknown if it has no recorded push."""
    days = as_column(days_since_push)
    return (
        when(days.isNull(), "unknown")
        .when(days <= ACTIVE_DAYS, "active")
        .when(days <= WARM_DAYS, "warm")
        .when(days <= STALE_DAYS, "stale")
        .otherwise("cold")
    )


def is_active(as_of: date) -> Column:
    """Check whether the last push is within `ACTIVE_DAYS` or in the future; null if `pushed_at` is null."""
    return age_days("pushed_at", as_of) <= ACTIVE_DAYS


def is_stale(as_of: date) -> Column:
    """Check whether the last push is older than `WARM_DAYS`. Summaries also count cold repositories as stale."""
    return age_days("pushed_at", as_of) > WARM_DAYS
