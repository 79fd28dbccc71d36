"""Query entry points that run each analysis on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starledger.analytics import identity, portfolio, sketches, topics, trends
from starledger.defaults import AS_OF, HOST
from starledger.ingest.fetch import get_catalog_repositories
from starledger.models.queries import (
    current_state,
    monthly_rows,
    repo_health,
    staged_rows,
)
from starledger.sources.inputs import read_input
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import Table


def repo_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's change in stars, forks and open issues since its previous observed month."""
    return trends.compute_repo_growth(monthly_rows(spark, data_dir))


def trending_repos(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the repositories that gained the most stars in each month."""
    return trends.get_trending_repos(monthly_rows(spark, data_dir), count)


def kpi_backfill_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill portfolio KPIs as of the end of each month."""
    return trends.backfill_kpis(monthly_rows(spark, data_dir))


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all repositories within each month and compute the month-over-month rank change."""
    return trends.compute_rank_movement(monthly_rows(spark, data_dir))


def language_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's share of repositories and stars per month."""
    return trends.compute_language_shares(monthly_rows(spark, data_dir))


def topic_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repositories that adopted, kept or dropped each topic per month."""
    return trends.compute_topic_momentum(monthly_rows(spark, data_dir))


def freshness_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month transitions between the active, warm, stale and cold freshness buckets."""
    return trends.compute_freshness_transitions(monthly_rows(spark, data_dir))


def star_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-month dips and spikes in star counts that distort totals and trending lists."""
    return trends.detect_star_anomalies(monthly_rows(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many repositories in each monthly cohort are still fetched and still active over time."""
    return trends.compute_cohort_retention(monthly_rows(spark, data_dir))


def repo_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history of each repository's name, language, license and archived status."""
    return identity.build_attribute_versions(staged_rows(spark, data_dir))


def repo_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog names that refer to the same project across renames, case variants and re-creation."""
    return identity.build_lineage_groups(staged_rows(spark, data_dir))


def double_counted_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories counted under multiple names, and the resulting star overcount."""
    return identity.find_double_counted_repos(current_state(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str, host: str = HOST) -> DataFrame:
    """Classify repositories as tracked, lapsed, never fetched or no longer listed."""
    catalog_df = get_catalog_repositories(
        read_input(spark, data_dir, "catalog_urls"), host
    )
    return portfolio.compute_catalog_coverage(catalog_df, staged_rows(spark, data_dir))


def top_active_repos_per_language(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, count: int = 10
) -> DataFrame:
    """Return the most popular active repositories for each language."""
    return portfolio.get_top_active_per_language(
        current_state(spark, data_dir), as_of, count
    )


def health_rollup(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate portfolio health by language and freshness bucket, with subtotals and a grand total."""
    return portfolio.build_health_rollup(repo_health(spark, data_dir, as_of))


def owner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's rank, share and cumulative share of all stars."""
    return portfolio.compute_owner_concentration(current_state(spark, data_dir))


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring topic pairs with their Jaccard index and lift."""
    return topics.compute_cooccurrence(current_state(spark, data_dir))


def topic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's PageRank centrality in the co-occurrence graph."""
    return topics.centrality(current_state(spark, data_dir))


def topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster topics into themes, with each theme's repository count and share of all stars."""
    return topics.detect_themes(current_state(spark, data_dir))


def approx_monthly_distincts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches, then estimate distinct repositories, owners and topics from them alone."""
    sketch_table = Table(spark, target or new_scratch_path(spark, "sketches"))
    sketch_table.replace(sketches.build_monthly_sketches(staged_rows(spark, data_dir)))
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of stars per language and month."""
    return sketches.estimate_star_quantiles(monthly_rows(spark, data_dir))


def approx_frequent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent topics across all months without counting the long tail."""
    return sketches.find_frequent_topics(monthly_rows(spark, data_dir))
