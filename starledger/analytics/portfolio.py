"""Current-state analytics for the repository portfolio."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    desc,
    grouping_id,
    isnull,
    lit,
    try_divide,
    when,
)

from starledger.functions.metrics import (
    is_active,
    language_or_unknown,
    owner_group,
    popularity_order,
    popularity_score,
)
from starledger.functions.times import month_index
from starledger.models.staging import MONTH_COLUMN
from starledger.operators.ordering import sort_into_slices, with_running_sums
from starledger.operators.ranking import top_n_per_group

# Grain labels for the health cube, indexed by grouping_id().
_ROLLUP_LEVELS = ["language_bucket", "language", "bucket", "total"]


def compute_catalog_coverage(catalog_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Classify each repository as 'tracked', 'lapsed', 'never_fetched' or 'unlisted' and count its missing months."""
    catalog_names_df = catalog_df.select(
        concat_ws("/", "owner", "repo").alias("repo_full_name"),
        lit(True).alias("is_listed"),
    )
    fetch_stats_df = staged_df.groupBy(
        col("meta_full_name").alias("repo_full_name")
    ).agg(
        F.min(MONTH_COLUMN).alias("first_month"),
        F.max(MONTH_COLUMN).alias("last_month"),
        count_distinct(MONTH_COLUMN).cast("int").alias("months_seen"),
    )
    latest_month = col("newest_month")
    coverage = (
        when(isnull("is_listed"), "unlisted")
        .when(isnull("last_month"), "never_fetched")
        .when(col("last_month") == latest_month, "tracked")
        .otherwise("lapsed")
    )
    months_missed = (
        month_index(latest_month) - month_index("first_month") + 1 - col("months_seen")
    )
    return (
        catalog_names_df.join(fetch_stats_df, "repo_full_name", "full")
        .withColumn("newest_month", staged_df.agg(F.max(MONTH_COLUMN)).scalar())
        .select(
            "repo_full_name",
            coverage.alias("coverage"),
            "first_month",
            "last_month",
            "months_seen",
            months_missed.alias("months_missed"),
        )
        .fillna({"months_seen": 0, "months_missed": 0})
    )


def get_top_active_per_language(
    current_df: DataFrame, as_of: date, count: int = 10
) -> DataFrame:
    """Return the top `count` active repositories per language, ranked by popularity."""
    active_df = current_df.filter(is_active(as_of)).select(
        language_or_unknown().alias("language"),
        col("meta_full_name").alias("repo_full_name"),
        "stargazers_count",
        popularity_score().alias("repo_popularity_score"),
    )
    top_repos_df = top_n_per_group(
        active_df,
        ["language"],
        popularity_order("repo_full_name"),
        count,
        "language_rank",
    )
    return top_repos_df.select("language", "language_rank", *active_df.columns[1:])


def build_health_rollup(health_df: DataFrame) -> DataFrame:
    """Aggregate repository health by language and freshness bucket, with subtotals for each and a grand total."""
    dimensions = ("language", "freshness_bucket")
    sum_measures = {
        "repo_count": lit(1),
        "total_stars": col("stargazers_count"),
        "total_open_issues": col("open_issues_count"),
        "licensed_repo_count": (col("license_name") != "").cast("int"),
    }
    avg_measures = {
        "avg_maturity": col("repo_maturity_score"),
        "avg_popularity": col("repo_popularity_score"),
    }
    # Pre-aggregate to the finest grain, because cube() replicates its input once per grouping set.
    preaggregated_df = health_df.groupBy(*dimensions).agg(
        *(
            F.sum(value).alias(name)
            for name, value in (sum_measures | avg_measures).items()
        )
    )
    return (
        preaggregated_df.cube(*dimensions)
        .agg(
            lit(_ROLLUP_LEVELS)[grouping_id()].alias("grain"),
            *(F.sum(name).alias(name) for name in sum_measures),
            *((F.sum(name) / F.sum("repo_count")).alias(name) for name in avg_measures),
        )
        .fillna("", list(dimensions))
        .select("grain", *dimensions, *sum_measures, *avg_measures)
    )


def compute_owner_concentration(current_df: DataFrame) -> DataFrame:
    """Rank owners by total stars and compute each owner's share and cumulative share of all stars."""
    owners_df = current_df.groupBy(owner_group().alias("owner_group")).agg(
        F.count("*").alias("repo_count"), F.sum("stargazers_count").alias("total_stars")
    )
    sorted_df = sort_into_slices(
        owners_df, [desc("total_stars"), desc("repo_count"), "owner_group"]
    )
    return (
        with_running_sums(
            sorted_df,
            [],
            {"owner_rank": lit(1), "cumulative_stars": col("total_stars")},
        )
        .withColumn("all_stars", sorted_df.agg(F.sum("total_stars")).scalar())
        .select(
            "owner_group",
            "owner_rank",
            "repo_count",
            "total_stars",
            "cumulative_stars",
            try_divide("total_stars", "all_stars").alias("star_share"),
            try_divide("cumulative_stars", "all_stars").alias("cumulative_share"),
        )
    )
