"""Predefined discovery, fetch and load queries over a folder of input tables.

Queries that persist data write to `target`, or to a scratch path if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, json_object_keys, size

from starledger.defaults import AS_OF, HOST, RUN_DATE
from starledger.functions.times import truncate_to_seconds
from starledger.ingest import discovery, documents, fetch
from starledger.ingest.catalog import (
    Catalog,
    clean_lines,
    find_duplicate_entries,
    parse_urls,
    read_catalog_csv,
)
from starledger.ingest.landing import META_KEYS, LandingZone
from starledger.models.history import (
    CurrentState,
    SnapshotHistory,
    filter_fetched_after,
    find_late_snapshots,
    get_high_water_mark,
)
from starledger.models.queries import current_state, staged_rows
from starledger.models.staging import HISTORY_KEY, drop_arrival_columns
from starledger.operators.aggregates import combine_into_single_row
from starledger.sources.inputs import read_input
from starledger.sources.scratch import checkpoint_df, new_scratch_path


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog lines with whitespace trimmed and blank lines removed."""
    return clean_lines(read_input(spark, data_dir, "catalog_urls"))


def repo_url_parse(
    spark: SparkSession, data_dir: str, host: str = HOST, csv_file: str | None = None
) -> DataFrame:
    """Parse each URL in the catalog table or a CSV file into owner and repository, or give a rejection reason."""
    lines = (
        read_catalog_csv(spark, csv_file)
        if csv_file
        else read_input(spark, data_dir, "catalog_urls")
    )
    return parse_urls(lines, host)


def catalog_duplicates(
    spark: SparkSession, data_dir: str, host: str = HOST
) -> DataFrame:
    """Return the repositories with duplicate catalog entries, and whether they are double-counted as a result."""
    return find_duplicate_entries(read_input(spark, data_dir, "catalog_urls"), host)


def discovery_filter(
    spark: SparkSession,
    data_dir: str,
    phrase: str = "data warehouse",
    days_back: int = 365,
    count: int = 10,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the most recently updated live repositories whose README contains `phrase`."""
    candidates = read_input(spark, data_dir, "search_candidates")
    return discovery.search_repositories(
        candidates, as_of, phrase=phrase, days_back=days_back, count=count
    )


def search_results_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every search result URL, with first occurrences flagged."""
    return discovery.flag_first_occurrences(_load_search_results(spark, data_dir))


def new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview discovery: return the first occurrence of each URL and whether it is missing from the catalog."""
    discovered_urls = discovery.get_first_occurrences(
        _load_search_results(spark, data_dir)
    )
    return discovery.flag_new_urls(discovered_urls, catalog_scan(spark, data_dir))


def discover_repositories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new URLs from the logged searches to the catalog, and return the stored catalog."""
    catalog = Catalog(spark, target or new_scratch_path(spark, "catalog"))
    catalog.follow(read_input(spark, data_dir, "catalog_urls"))
    discovery.discover(read_input(spark, data_dir, "search_pages"), catalog)
    manual_catalog_size = catalog.hand_kept_size()
    return catalog.lines().select(
        col("line_no").alias("entry_no"),
        "url",
        (col("line_no") > manual_catalog_size).alias("is_new"),
    )


def pending_fetches(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    force: bool = False,
    only: str | None = None,
    host: str = HOST,
) -> DataFrame:
    """Return the catalog repositories to fetch: those without a snapshot for the run month."""
    catalog_repos = fetch.get_catalog_repositories(
        read_input(spark, data_dir, "catalog_urls"), host, only
    )
    landed_repos = fetch.get_landed_repositories(
        read_input(spark, data_dir, "snapshot_files"), run_date
    )
    return fetch.get_pending_repositories(catalog_repos, landed_repos, run_date, force)


def fetch_snapshots(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    force: bool = False,
    only: str | None = None,
    host: str = HOST,
    target: str | None = None,
) -> DataFrame:
    """Land the run month's missing snapshots, and return the outcome for each catalog repository."""
    run = _run_fetch(
        spark, data_dir, target, run_date=run_date, host=host, force=force, only=only
    )
    return run.outcomes.withColumn("fetched_at", truncate_to_seconds("fetched_at"))


def fetch_failure_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    host: str = HOST,
    target: str | None = None,
) -> DataFrame:
    """Run the monthly fetch, and return its stored report of invalid catalog lines and failed repositories."""
    return _run_fetch(spark, data_dir, target, run_date=run_date, host=host).failures


def snapshot_envelope(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land every successful response as a snapshot document, then read back each document's metadata and payload."""
    landing = LandingZone(spark, target or new_scratch_path(spark, "landing"))
    landing.land_missing(
        fetch.filter_successful_responses(
            read_input(spark, data_dir, "fetch_responses")
        )
    )
    return landing.documents().select(
        "response_id",
        *(col("meta")[key].alias(f"meta_{key}") for key in META_KEYS),
        size(array_distinct(json_object_keys("data_json"))).alias("data_key_count"),
        "data_json",
    )


def ingest_counters(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, host: str = HOST
) -> DataFrame:
    """Compute the discovery and fetch counters as a dry run, without storing any results."""
    outcomes = fetch.resolve_fetch_outcomes(
        fetch.get_catalog_repositories(
            read_input(spark, data_dir, "catalog_urls"), host
        ),
        fetch.get_landed_repositories(
            read_input(spark, data_dir, "snapshot_files"), run_date
        ),
        read_input(spark, data_dir, "fetch_responses"),
        run_date,
    )
    return combine_into_single_row(
        discovery.compute_discovery_counters(new_urls(spark, data_dir)),
        fetch.compute_fetch_counters(outcomes),
    )


def gone_repositories(
    spark: SparkSession, data_dir: str, host: str = HOST
) -> DataFrame:
    """Return the repositories last reported as deleted or blocked, which can be removed from the catalog."""
    catalog_repos = fetch.get_catalog_repositories(
        read_input(spark, data_dir, "catalog_urls"), host
    )
    return fetch.find_gone_repositories(
        catalog_repos, read_input(spark, data_dir, "fetch_responses")
    )


def json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every landed snapshot file into all 135 fields, filling missing values with defaults."""
    files = documents.filter_snapshot_paths(
        read_input(spark, data_dir, "snapshot_files")
    )
    return documents.flatten(files.select("file_id", "content")).drop("is_json_object")


def rejected_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files that are excluded from the history, each with its rejection reason."""
    return documents.find_rejected_files(read_input(spark, data_dir, "snapshot_files"))


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: unknown or mistyped payload fields that the load ignores or replaces with defaults."""
    return documents.detect_schema_drift(read_input(spark, data_dir, "snapshot_files"))


def load_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load landed files from the input table or `folder` into the snapshot history, and return its resolved view."""
    files = (
        documents.read_snapshot_folder(spark, folder)
        if folder
        else read_input(spark, data_dir, "snapshot_files")
    )
    history = SnapshotHistory(spark, target or new_scratch_path(spark, "history"))
    history.load(documents.stage_files(files))
    return drop_arrival_columns(history.resolved())


def high_water_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next load: return the landed snapshots fetched after the flat snapshots' high-water mark."""
    new_snapshots = filter_fetched_after(
        staged_files(spark, data_dir), get_high_water_mark(staged_rows(spark, data_dir))
    )
    return new_snapshots.select(
        col("arrival_no").alias("file_id"), *HISTORY_KEY, "meta_fetched_at"
    )


def incremental_history_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed the history from the flat snapshots, load the landed files, and flag the rows that came from the files."""
    history = SnapshotHistory(spark, target or new_scratch_path(spark, "history"))
    if not history.exists():
        history.load(staged_rows(spark, data_dir))
    history.load(staged_files(spark, data_dir))
    return history.resolved().select(
        *HISTORY_KEY,
        "meta_full_name",
        "meta_fetched_at",
        "id",
        "language",
        "topics",
        "stargazers_count",
        "forks_count",
        "pushed_at",
        (col("source_rank") == documents.SOURCE_RANK_FILES).alias("was_appended"),
    )


def current_state_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the landed files into the current state table, and return each repository with its `change_kind`."""
    state = CurrentState(spark, target or new_scratch_path(spark, "current-state"))
    if not state.exists():
        state.replace(current_state(spark, data_dir))
    changes = state.merge(staged_files(spark, data_dir))
    merged_state = state.read().select(
        "meta_full_name",
        "meta_fetched_at",
        "id",
        "language",
        "topics",
        "stargazers_count",
        "forks_count",
        "watchers_count",
        "archived",
        "pushed_at",
    )
    return merged_state.join(changes, "meta_full_name", "left").fillna(
        {"change_kind": "kept"}
    )


def late_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving snapshots that a daily load with one global high-water mark would silently drop."""
    return find_late_snapshots(read_input(spark, data_dir, "repo_snapshots"))


def staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid snapshot in the landed files, before deduplication."""
    return documents.stage_files(read_input(spark, data_dir, "snapshot_files"))


def _load_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.extract_result_urls(
        checkpoint_df(
            discovery.parse_pages(read_input(spark, data_dir, "search_pages"))
        )
    )


def _run_fetch(
    spark: SparkSession, data_dir: str, target: str | None, **options: object
) -> fetch.FetchRun:
    return fetch.fetch(
        read_input(spark, data_dir, "catalog_urls"),
        read_input(spark, data_dir, "fetch_responses"),
        LandingZone(spark, target or new_scratch_path(spark, "landing")),
        landed_files=read_input(spark, data_dir, "snapshot_files"),
        **options,
    )
