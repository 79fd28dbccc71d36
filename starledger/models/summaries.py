"""Repository aggregates by language, owner and topic, plus overall totals.

The data is skewed: a few languages, owners and topics account for most repositories. Every summary therefore starts
with an aggregation that Spark can partially apply before the shuffle, and medians use a histogram of star counts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    posexplode,
    sort_array,
    when,
)

from starledger.functions import total
from starledger.functions.metrics import (
    is_active,
    is_stale,
    language_or_unknown,
    owner_group,
    topics_or_placeholder,
)
from starledger.functions.times import utc_date
from starledger.operators.aggregates import contains_upper_median


def language_summary(current_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate repository count, star totals, exact median stars and staleness per language."""
    histogram_df = current_df.groupBy(
        language_or_unknown().alias("language"), "stargazers_count"
    ).agg(
        *_common_aggregations(),
        F.sum("open_issues_count").alias("total_open_issues"),
        count_if(is_stale(as_of)).alias("stale_repo_count"),
    )
    return _select_with_snapshot_date(
        summarize_star_histogram(histogram_df, "language"),
        "language",
        "repo_count",
        "total_stars",
        "avg_stars",
        "median_stars",
        "total_forks",
        (col("total_forks") / col("repo_count")).alias("avg_forks"),
        "total_watchers",
        "total_open_issues",
        "archived_repo_count",
        "stale_repo_count",
    )


def owner_summary(current_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate repository count, star totals, activity and language count per organization or owner."""
    totals_df = current_df.groupBy(owner_group().alias("owner_group")).agg(
        *_common_aggregations(),
        F.sum("stargazers_count").alias("total_stars"),
        F.sum("open_issues_count").alias("total_open_issues"),
        count_if(is_active(as_of)).alias("active_repo_count"),
        count_distinct(language_or_unknown()).alias("language_count"),
    )
    return _select_with_snapshot_date(
        totals_df,
        "owner_group",
        "repo_count",
        "total_stars",
        (col("total_stars") / col("repo_count")).alias("avg_stars"),
        "total_forks",
        "total_watchers",
        "total_open_issues",
        "archived_repo_count",
        "active_repo_count",
        "language_count",
    )


def explode_topics(df: DataFrame) -> DataFrame:
    """Explode topics into one row per `topic`, or a single placeholder row if there are none.

    `is_repeat` flags each occurrence of a topic after its first within the same input row.
    """
    sorted_topics_df = df.withColumn("_sorted", sort_array(topics_or_placeholder()))
    return (
        sorted_topics_df.select("*", posexplode("_sorted").alias("_index", "topic"))
        .withColumn(
            "is_repeat", col("topic").eqNullSafe(get("_sorted", col("_index") - 1))
        )
        .drop("_sorted", "_index")
    )


def topic_summary(current_df: DataFrame) -> DataFrame:
    """Aggregate repository count, star totals and exact median stars per topic.

    A topic listed twice on a repository counts twice, except in `repo_uniq_count`.
    """
    histogram_df = (
        explode_topics(current_df)
        .groupBy("topic", "stargazers_count")
        .agg(
            *_common_aggregations(),
            count_if(~col("is_repeat")).alias("repo_uniq_count"),
        )
    )
    return _select_with_snapshot_date(
        summarize_star_histogram(histogram_df, "topic"),
        "topic",
        "repo_count",
        "repo_uniq_count",
        "total_stars",
        "avg_stars",
        "median_stars",
        "total_forks",
        "total_watchers",
        "archived_repo_count",
    )


def summarize_star_histogram(histogram_df: DataFrame, key: str) -> DataFrame:
    """Roll up a histogram of `repo_count` by (`key`, `stargazers_count`) into total, mean and upper median stars.

    All other columns are summed, except `snapshot_at`, which takes the maximum.
    """
    stars = col("stargazers_count")
    measures = [
        name for name in histogram_df.columns if name not in (key, "stargazers_count")
    ]
    return (
        histogram_df.withColumn(
            "_is_median", contains_upper_median([key], "stargazers_count", "repo_count")
        )
        .groupBy(key)
        .agg(
            *(
                (F.max if name == "snapshot_at" else F.sum)(name).alias(name)
                for name in measures
            ),
            F.sum(stars * col("repo_count")).alias("total_stars"),
            F.max(when(col("_is_median"), stars)).cast("double").alias("median_stars"),
        )
        .withColumn("avg_stars", col("total_stars") / col("repo_count"))
    )


def to_published_summary(summary_df: DataFrame) -> DataFrame:
    """Drop the snapshot timestamp, since published summaries include only the date."""
    return summary_df.drop("snapshot_at")


def site_kpis(current_df: DataFrame, as_of: date) -> DataFrame:
    """Compute overall totals and exact distinct counts as a single row, in one pass.

    Each repository is exploded into a row for its owner, its language and each of its topics, and the groups in
    each facet are counted. A repository has exactly one owner, so the totals are summed over the owner facet.
    """
    labels = concat(
        array(owner_group(), language_or_unknown()), topics_or_placeholder()
    )
    facet = (
        when(col("index") == 0, "owner")
        .when(col("index") == 1, "language")
        .otherwise("topic")
    )
    facet_totals_df = (
        current_df.withColumn("is_active", is_active(as_of))
        .select("*", posexplode(labels).alias("index", "label"))
        .groupBy(facet.alias("facet"), "label")
        .agg(
            *_common_aggregations(),
            F.sum("stargazers_count").alias("total_stars"),
            count_if("is_active").alias("active_repo_count"),
        )
    )

    def grand_total(measure: str) -> Column:
        return total(when(col("facet") == "owner", col(measure))).alias(measure)

    return facet_totals_df.agg(
        utc_date(F.max("snapshot_at")).alias("snapshot_date"),
        F.max("snapshot_at").alias("generated_at"),
        grand_total("repo_count"),
        *(
            count_if(col("facet") == name).alias(f"{name}_count")
            for name in ("owner", "language", "topic")
        ),
        *map(
            grand_total,
            ("total_stars", "total_forks", "active_repo_count", "archived_repo_count"),
        ),
    )


def _common_aggregations() -> list[Column]:
    return [
        count("*").alias("repo_count"),
        F.sum("forks_count").alias("total_forks"),
        F.sum("watchers_count").alias("total_watchers"),
        count_if("archived").alias("archived_repo_count"),
        F.max("meta_fetched_at").alias("snapshot_at"),
    ]


def _select_with_snapshot_date(
    summary_df: DataFrame, *columns: Column | str
) -> DataFrame:
    return summary_df.select(
        utc_date("snapshot_at").alias("snapshot_date"), *columns, "snapshot_at"
    )
