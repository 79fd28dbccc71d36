"""Query entry points that build the models from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starledger.defaults import AS_OF
from starledger.models import repositories, staging, summaries
from starledger.models.history import SnapshotHistory
from starledger.models.warehouse import Warehouse, describe, register_views
from starledger.sources.inputs import read_input
from starledger.sources.scratch import new_scratch_path


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid flattened snapshots, before deduplication."""
    return staging.stage(read_input(spark, data_dir, "repo_snapshots"))


def monthly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot per repository and fetch month."""
    return staging.drop_arrival_columns(
        staging.get_latest_per_month(staged_rows(spark, data_dir))
    )


def staged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot history, deduplicated to one version per repository and month."""
    return staging.drop_arrival_columns(
        staging.deduplicate_history(staged_rows(spark, data_dir))
    )


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of every repository ever fetched."""
    return staging.drop_arrival_columns(
        staging.get_latest_per_repository(staged_rows(spark, data_dir))
    )


def repo_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state as a mart keyed by repository name."""
    return repositories.repo_latest(current_state(spark, data_dir))


def repo_health(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return age metrics, maturity and popularity scores, and the freshness bucket per repository."""
    return repositories.repo_health(current_state(spark, data_dir), as_of)


def popularity_ranking(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return all repositories with their popularity score and global rank."""
    return repositories.popularity_ranking(current_state(spark, data_dir), as_of)


def repo_top(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the published ranking: every repository with its rank, URL and description."""
    ranking_df = repositories.popularity_ranking(
        current_state(spark, data_dir), as_of, details=True
    )
    return repositories.repo_top(ranking_df)


def repo_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts and popularity scores per repository."""
    return repositories.repo_trend_monthly(monthly_rows(spark, data_dir))


def language_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return repository count, star totals, exact median stars and staleness per language."""
    return summaries.language_summary(current_state(spark, data_dir), as_of)


def owner_summary(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return repository count, star totals, activity and language count per organization or owner."""
    return summaries.owner_summary(current_state(spark, data_dir), as_of)


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository count, star totals and exact median stars per topic."""
    return summaries.topic_summary(current_state(spark, data_dir))


def publish_language_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the language summary with only the published columns."""
    return summaries.to_published_summary(language_summary(spark, data_dir, as_of))


def publish_owner_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the owner summary with only the published columns."""
    return summaries.to_published_summary(owner_summary(spark, data_dir, as_of))


def publish_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic summary with only the published columns."""
    return summaries.to_published_summary(topic_summary(spark, data_dir))


def explode_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository-topic bridge table: one row per topic entry, with duplicates flagged."""
    repo_topics_df = summaries.explode_topics(current_state(spark, data_dir))
    return repo_topics_df.select(
        "meta_full_name", "topic", "is_repeat", "stargazers_count"
    )


def site_kpis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return overall totals and exact distinct counts as a single row."""
    return summaries.site_kpis(current_state(spark, data_dir), as_of)


def build_models(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, target: str | None = None
) -> DataFrame:
    """Build and persist all 14 models, register them as SQL views, and return summary statistics for each."""
    models = Warehouse(spark, target or new_scratch_path(spark, "warehouse")).build(
        staged_rows(spark, data_dir), as_of
    )
    register_views(models)
    return describe(models, "model")


def history_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact the history table at `target` and return the row counts per month before and after.

    If the table does not exist, it is first created from all staged snapshots, without deduplication.
    """
    history = SnapshotHistory(spark, target or new_scratch_path(spark, "history"))
    if not history.exists():
        history.append(staged_rows(spark, data_dir))
    before_df = history.read()
    after_df = history.read(history.compact())
    counts_before, counts_after = (
        df.groupBy(staging.MONTH_COLUMN).count() for df in (before_df, after_df)
    )
    return counts_before.join(counts_after, staging.MONTH_COLUMN).toDF(
        staging.MONTH_COLUMN, "rows_before", "rows_after"
    )
