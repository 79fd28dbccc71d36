"""Monthly fetch run: select the repositories to request from the code host and process the logged responses."""

import logging
from collections import ChainMap
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
)

from starledger.functions import is_true, total
from starledger.ingest.catalog import parse_urls
from starledger.ingest.documents import SNAPSHOT_PATH_PATTERN, filter_snapshot_paths
from starledger.ingest.landing import FETCH_ORDER, LandingZone
from starledger.operators.json_objects import with_json_object
from starledger.session import run_concurrently
from starledger.sources.inputs import create_literal_df
from starledger.sources.scratch import set_aside
from starledger.sources.tables import Table

log = logging.getLogger(__name__)

REPOSITORY_KEY = ["owner", "repo"]

# HTTP Not Found, Gone, and Unavailable For Legal Reasons.
GONE_STATUSES = (404, 410, 451)


def flag_successful_responses(responses: DataFrame) -> DataFrame:
    """Add `is_ok`, which is true when the status is below 400 and the body is a single valid JSON object."""
    non_error_body = when(col("status_code") < 400, col("body"))
    parsed = with_json_object(responses, non_error_body, "struct<>", "_payload")
    return parsed.withColumn("is_ok", col("_payload").isNotNull()).drop("_payload")


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses, which can be written to the landing zone."""
    return flag_successful_responses(responses).filter("is_ok").drop("is_ok")


def get_catalog_repositories(
    lines: DataFrame, host: str, only: str | None = None
) -> DataFrame:
    """Return one row per catalog repository with its line count (`catalog_lines`) and `first_line_no`.

    If `only` is given as OWNER/REPO, that repository is used instead of the catalog.
    """
    if only is None:
        valid_lines = parse_urls(lines, host).filter(col("reject_reason").isNull())
    else:
        owner, _, repo = only.strip().partition("/")
        if not owner or not repo:
            raise ValueError(f"expected OWNER/REPO, got {only!r}")
        line = {"line_no": 1, "owner": owner, "repo": repo}
        valid_lines = create_literal_df(
            lines.sparkSession, [line], "line_no bigint, owner string, repo string"
        )
    return valid_lines.groupBy(*REPOSITORY_KEY).agg(
        count("*").alias("catalog_lines"), F.min("line_no").alias("first_line_no")
    )


def get_landed_repositories(files: DataFrame, run_date: date) -> DataFrame:
    """Return `owner` and `repo` for each snapshot file in the run month's partition. Only file paths are read."""
    month_files = files.filter(
        col("file_path").startswith(f"extract_date={run_date.replace(day=1)}/")
    )
    return filter_snapshot_paths(month_files).select(
        regexp_extract("file_path", SNAPSHOT_PATH_PATTERN, 2).alias("owner"),
        regexp_extract("file_path", SNAPSHOT_PATH_PATTERN, 3).alias("repo"),
    )


def get_pending_repositories(
    catalog_repos: DataFrame,
    landed_repos: DataFrame,
    run_date: date,
    force: bool = False,
) -> DataFrame:
    """Return the catalog repositories with no snapshot for the run month, or all of them if `force` is set."""
    pending_repos = (
        catalog_repos
        if force
        else catalog_repos.join(landed_repos.distinct(), REPOSITORY_KEY, "left_anti")
    )
    return pending_repos.select(
        *REPOSITORY_KEY,
        lit(run_date.replace(day=1)).alias("run_month"),
        "first_line_no",
    )


def resolve_fetch_outcomes(
    catalog_repos: DataFrame,
    landed_repos: DataFrame,
    responses: DataFrame,
    run_date: date,
    force: bool = False,
) -> DataFrame:
    """Return each catalog repository's `outcome` ('skipped', 'saved' or 'failed') and the ID of the response to save.

    A normal run selects the earliest successful response of the run month. A forced run skips nothing and selects the
    latest, since its purpose is to replace the landed snapshot. `attempt_count` and `last_attempt` help diagnose
    failures. Response bodies are validated before the aggregation, so they are never shuffled.
    """
    successful_attempt = when(col("is_ok"), struct(*FETCH_ORDER))
    attempts = (
        flag_successful_responses(_filter_run_month(responses, run_date))
        .groupBy(*REPOSITORY_KEY)
        .agg(
            (F.max(successful_attempt) if force else F.min(successful_attempt)).alias(
                "answer"
            ),
            count_distinct("response_id").alias("attempt_count"),
            F.max(struct(*FETCH_ORDER, "status_code")).alias("last_attempt"),
        )
    )
    skip_flags = landed_repos.distinct().withColumn("is_skipped", lit(not force))
    outcome = (
        when(is_true("is_skipped"), "skipped")
        .when(col("answer").isNull(), "failed")
        .otherwise("saved")
    )
    saved_columns = (
        when(outcome == "saved", col("answer")[name]).alias(name)
        for name in ("response_id", "fetched_at")
    )
    return (
        catalog_repos.join(skip_flags, REPOSITORY_KEY, "left")
        .join(attempts, REPOSITORY_KEY, "left")
        .select(
            *REPOSITORY_KEY,
            "catalog_lines",
            outcome.alias("outcome"),
            *saved_columns,
            "attempt_count",
            "last_attempt",
        )
    )


def build_failure_report(parsed_lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the catalog lines that were rejected or whose fetch failed, with a `reason` and last attempt details."""
    status = col("last_attempt.status_code")
    failure_reason = (
        when(col("last_attempt").isNull(), "not_logged")
        .when(status.isNull(), "no_answer")
        .when(status >= 400, "http_error")
        .otherwise("bad_body")
    )
    return (
        parsed_lines.join(
            outcomes.filter(col("outcome") == "failed"), REPOSITORY_KEY, "left"
        )
        .filter(isnotnull("reject_reason") | isnotnull("outcome"))
        .select(
            "line_no",
            "url",
            *REPOSITORY_KEY,
            coalesce("reject_reason", failure_reason).alias("reason"),
            status,
            coalesce("attempt_count", lit(0)).alias("attempt_count"),
            col("last_attempt.fetched_at").alias("last_attempt_at"),
        )
    )


class FailureReportStore(Table):
    """Table of `build_failure_report` output for each month's latest fetch run, stored under the landing zone root."""

    def __init__(self, landing: LandingZone):
        schema = """line_no bigint, url string, owner string, repo string, reason string, status_code int,
            attempt_count bigint, last_attempt_at timestamp, run_month date"""
        root = landing.table.log.root
        super().__init__(
            root.spark, root / "_failures", schema=schema, partition_by="run_month"
        )

    def of_month(self, month: date) -> DataFrame:
        """Read the report for a run month. `month` must be the first day of that month."""
        return self.read().filter(col("run_month") == month).drop("run_month")

    def store(self, report: DataFrame, month: date) -> None:
        """Overwrite the month's partition with `report`."""
        self.replace_partitions(
            report.withColumn("run_month", lit(month)), [month.isoformat()]
        )


def compute_fetch_counters(outcomes: DataFrame) -> DataFrame:
    """Return a single row of catalog line counts. `skipped` covers all unsaved lines, including the `failed` ones."""
    line_count = total("catalog_lines")
    saved_count = count_if(col("outcome") == "saved")
    failed_count = total(when(col("outcome") == "failed", col("catalog_lines")))
    return outcomes.agg(
        line_count.alias("total"),
        saved_count.alias("saved"),
        (line_count - saved_count).alias("skipped"),
        failed_count.alias("failed"),
    )


def find_gone_repositories(catalog_repos: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the catalog repositories whose latest status is in `GONE_STATUSES`. These waste a request on every run.

    Other client errors, server errors and missing responses are ignored because they do not indicate whether the
    repository exists.
    """
    status = col("status_code")
    fetched_at = col("fetched_at")
    latest_statuses = (
        responses.filter((status < 400) | status.isin(*GONE_STATUSES))
        .groupBy(*REPOSITORY_KEY)
        .agg(
            max_by(status, struct(*FETCH_ORDER)).alias("status_code"),
            F.max(fetched_at).alias("reported_at"),
            F.max(when(status < 400, fetched_at)).alias("last_seen_at"),
        )
    )
    return catalog_repos.join(
        latest_statuses.filter(status.isin(*GONE_STATUSES)), REPOSITORY_KEY
    )


@dataclass(frozen=True)
class FetchRun:
    """Result of a fetch run. Invalid catalog lines and failed requests are reported without aborting the run."""

    counters: dict[str, int]
    outcomes: DataFrame
    failures: DataFrame


def fetch(
    lines: DataFrame,
    responses: DataFrame,
    landing: LandingZone,
    *,
    run_date: date,
    host: str,
    landed_files: DataFrame | None = None,
    force: bool = False,
    only: str | None = None,
) -> FetchRun:
    """Land one snapshot for each catalog repository that has none for the run month yet.

    A repository counts as landed if `landing` or the optional `landed_files` table contains its snapshot, so a
    rerun writes only the missing snapshots.
    """
    month = run_date.replace(day=1)
    report_store = FailureReportStore(landing)
    landed_repos = (
        landing.receipts().filter(col("run_month") == month).select(*REPOSITORY_KEY)
    )
    if landed_files is not None:
        landed_repos = landed_repos.unionByName(
            get_landed_repositories(landed_files, run_date)
        )
    outcomes = set_aside(
        resolve_fetch_outcomes(
            get_catalog_repositories(lines, host, only),
            landed_repos,
            responses,
            run_date,
            force,
        )
    )

    def land_snapshots() -> dict[str, int]:
        counters = compute_fetch_counters(outcomes).first().asDict()
        if counters["saved"]:
            non_error_responses = _filter_run_month(responses, run_date).filter(
                col("status_code") < 400
            )
            landing.land_missing(
                non_error_responses.join(outcomes, "response_id", "left_semi")
            )
        return counters

    def write_failure_report() -> dict[str, int]:
        failures = build_failure_report(parse_urls(lines, host), outcomes)
        if only is not None:
            other_repo_failures = (
                report_store.of_month(month)
                .dropna(subset="owner")
                .join(outcomes, REPOSITORY_KEY, "left_anti")
            )
            failures = failures.unionByName(other_repo_failures)
        report_store.store(failures, month)
        return {
            "rejected_lines": report_store.of_month(month)
            .filter(isnull("owner"))
            .count()
        }

    counters = dict(
        ChainMap(
            *run_concurrently(
                lines.sparkSession,
                lambda step: step(),
                [write_failure_report, land_snapshots],
            )
        )
    )
    log.info("fetch: %s", counters)
    return FetchRun(
        counters,
        outcomes.drop("attempt_count", "last_attempt"),
        report_store.of_month(month),
    )


def _filter_run_month(responses: DataFrame, run_date: date) -> DataFrame:
    month = run_date.replace(day=1)
    next_month = (month + timedelta(days=31)).replace(day=1)
    return responses.filter((col("run_date") >= month) & (col("run_date") < next_month))
