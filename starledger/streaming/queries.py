"""Streaming query entry points. Each replays an input table in micro-batches and returns the final result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starledger.functions.times import truncate_to_seconds
from starledger.ingest.landing import SNAPSHOT_KEY
from starledger.models.staging import MONTH_COLUMN
from starledger.sources.inputs import read_input
from starledger.sources.scratch import new_scratch_path
from starledger.streaming import jobs
from starledger.streaming.sources import BYTES_PER_BATCH, replay_table


def stream_incremental_load(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Incrementally load snapshot files into the history exactly once, including late-arriving files."""
    job = jobs.LoadHistory(spark, new_scratch_path(spark, "load"))
    return job.run(
        replay_table(spark, data_dir, "snapshot_files", bytes_per_batch)
    ).select(
        col("arrival_no").alias("file_id"),
        MONTH_COLUMN,
        "meta_full_name",
        "meta_fetched_at",
        "id",
        "language",
        "topics",
        "stargazers_count",
        "forks_count",
        "pushed_at",
    )


def stream_current_state(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Maintain the latest snapshot of each repository from a stream of out-of-order snapshots."""
    output_columns = (
        "meta_full_name",
        "snapshot_id",
        "meta_fetched_at",
        "language",
        "stargazers_count",
        "forks_count",
        "watchers_count",
        "open_issues_count",
        "archived",
        "pushed_at",
    )
    job = jobs.TrackCurrentState(spark, new_scratch_path(spark, "current-state"))
    snapshots = replay_table(spark, data_dir, "repo_snapshots", bytes_per_batch)
    return job.run(snapshots.select("meta_entity", *output_columns)).select(
        *output_columns
    )


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Maintain monthly totals from a stream in which a re-fetch replaces the repository's earlier metrics."""
    job = jobs.TrackMonthlyTotals(spark, new_scratch_path(spark, "monthly-totals"))
    return job.run(replay_table(spark, data_dir, "repo_snapshots", bytes_per_batch))


def stream_language_summary(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Maintain the language summary from a stream, reassigning repositories whose language changes."""
    job = jobs.TrackLanguageSummary(spark, new_scratch_path(spark, "languages"))
    return job.run(
        replay_table(spark, data_dir, "repo_snapshots", bytes_per_batch)
    ).select(
        "language",
        "repo_count",
        "total_stars",
        "total_forks",
        "avg_stars",
        "median_stars",
        "archived_repo_count",
    )


def stream_land_responses(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Land one snapshot per repository and run month from a stream of responses with retries and duplicates."""
    job = jobs.LandResponses(spark, new_scratch_path(spark, "landing"))
    landed = job.run(replay_table(spark, data_dir, "fetch_responses", bytes_per_batch))
    return landed.select(
        *SNAPSHOT_KEY,
        "response_id",
        truncate_to_seconds("fetched_at").alias("fetched_at")
    )


def stream_catalog_discovery(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Extend the catalog from a stream of search pages and return the newly added URLs."""
    job = jobs.ExtendCatalog(
        spark,
        new_scratch_path(spark, "discovery"),
        read_input(spark, data_dir, "catalog_urls"),
    )
    return job.run(replay_table(spark, data_dir, "search_pages", bytes_per_batch))


def stream_fetch_failures(
    spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Monitor a running fetch with hourly counts of successes, rejected requests and other failures."""
    job = jobs.WatchFetches(spark, new_scratch_path(spark, "fetch-watch"))
    return job.run(replay_table(spark, data_dir, "fetch_responses", bytes_per_batch))
