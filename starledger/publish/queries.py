"""Query entry points for exports, build audits and dashboard panels over a directory of input tables.

Queries that write output use `target`, or a scratch path if none is given.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from starledger.defaults import AS_OF, NOW, RUN_DATE
from starledger.functions.csv_text import split_records
from starledger.models import queries as models
from starledger.models import lineup, repositories
from starledger.publish import audit, build_log, dashboard, json_rows, manifests
from starledger.publish.dashboard import PANELS, Dashboard
from starledger.publish.datasets import (
    Datasets,
    load_datasets,
    parse_csv_with_error_flags,
    write_dataset,
)
from starledger.publish.promotion import replay_promotions
from starledger.publish.site import GROWTH_LIMITS_ONLY, Limits, Site
from starledger.sources.commits import CommitLog
from starledger.sources.csv_files import read_parts
from starledger.sources.inputs import read_input
from starledger.sources.scratch import new_scratch_path, set_aside


def declared_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    """Load the dataset schemas declared in the settings table."""
    return load_datasets(read_input(spark, data_dir, "dataset_columns"))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total stars, forks, watchers and open issues per month."""
    return dashboard.monthly_totals(models.repo_trend_monthly(spark, data_dir))


def recent_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of the monthly trend, latest month first."""
    return PANELS["recent_trends"].rows(models.repo_trend_monthly(spark, data_dir))


def overview_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories by popularity rank, as shown on the overview page."""
    return _get_top_ranked_rows(spark, data_dir, PANELS["overview_repos"])


def top_repos_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 repositories by popularity rank."""
    return _get_top_ranked_rows(spark, data_dir, PANELS["top_repos_by_rank"])


def top_repos_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories by current star count."""
    current_df = models.current_state(spark, data_dir)
    return PANELS["top_repos_by_stars"].rows(
        current_df.withColumnRenamed("meta_full_name", "repo_full_name")
    )


def top_languages(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the top 25 languages by current star count."""
    return PANELS["top_languages"].rows(models.language_summary(spark, data_dir, as_of))


def top_owners(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the top 30 organizations or owners by current star count."""
    return PANELS["top_owners"].rows(models.owner_summary(spark, data_dir, as_of))


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 topics by current star count."""
    return PANELS["top_topics"].rows(models.topic_summary(spark, data_dir))


def build_meta_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parseable build metadata record as a typed row."""
    return build_log.parse_build_records(read_input(spark, data_dir, "site_builds"))


def site_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the age and freshness status of each build."""
    return build_log.compute_freshness(read_input(spark, data_dir, "site_builds"), now)


def headline_cards(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return portfolio totals and the age of the latest build."""
    return dashboard.build_kpi_cards(
        models.current_state(spark, data_dir), site_freshness(spark, data_dir, now)
    )


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate export rows against their dataset's columns, order, types and nullability, and return the violations."""
    return json_rows.find_schema_violations(
        read_input(spark, data_dir, "export_rows"), declared_datasets(spark, data_dir)
    )


def export_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the valid export rows as CSV records."""
    return json_rows.render_csv_lines(
        read_input(spark, data_dir, "export_rows"), declared_datasets(spark, data_dir)
    )


def csv_export(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, target: str | None = None
) -> DataFrame:
    """Write the full ranking as sorted CSV, replacing any previous export, and return the written records."""
    dataset = declared_datasets(spark, data_dir)["repo_top"]
    commit_log = CommitLog(spark, target or new_scratch_path(spark, "ranking"))
    head = commit_log.head()
    relative_path = f"{head.next_label()}/{dataset.file_name}"
    write_dataset(
        models.repo_top(spark, data_dir, as_of),
        dataset,
        commit_log.root / relative_path,
    )
    commit_log.commit(head, [relative_path])
    parts_df = read_parts(spark, commit_log.root / relative_path)
    position = col("place")
    part_offset = col("records_before")
    return (
        parts_df.select(
            part_offset, posexplode(split_records("content")).alias("place", "csv_line")
        )
        .filter((position > 0) | (part_offset == 0))
        .select((part_offset + position).alias("record_no"), "csv_line")
    )


def typed_csv_scan(
    spark: SparkSession, data_dir: str, dataset: str = "repo_top"
) -> DataFrame:
    """Read one dataset from every staged build as typed rows, flagging malformed records."""
    dataset_spec = declared_datasets(spark, data_dir)[dataset]
    files_df = read_input(spark, data_dir, "export_files").filter(
        col("file_name") == dataset_spec.file_name
    )
    return parse_csv_with_error_flags(files_df.drop("file_name"), dataset_spec)


def file_manifest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a manifest for each staged build, and return every file's hash, size, content type and row count."""
    files_df = read_input(spark, data_dir, "export_files")
    return manifests.write_folder_manifests(
        files_df, target or new_scratch_path(spark, "manifests")
    )


def file_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and unexpected files of each staged build."""
    dataset_files = [
        dataset.file_name for dataset in declared_datasets(spark, data_dir).values()
    ]
    return manifests.file_set_diff(
        read_input(spark, data_dir, "export_files"),
        [*dataset_files, manifests.BUILD_META_FILE],
    )


def check_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each build has the metadata, test result and manifest required for promotion."""
    return build_log.validate_builds(read_input(spark, data_dir, "site_builds"))


def check_volume(
    spark: SparkSession,
    data_dir: str,
    limits: audit.VolumeLimits = audit.SITE_VOLUME_LIMITS,
    fail_on_empty: bool = True,
) -> DataFrame:
    """Return each build's empty datasets and violations of the row count, file size and total size limits."""
    return build_log.find_volume_violations(
        read_input(spark, data_dir, "site_builds"), limits, fail_on_empty
    )


def growth_guard(
    spark: SparkSession,
    data_dir: str,
    limits: audit.GrowthLimits = audit.SITE_GROWTH_LIMITS,
) -> DataFrame:
    """Return the datasets that exceed the growth limits relative to their site's previous build."""
    return build_log.find_growth_violations(
        read_input(spark, data_dir, "site_builds"), limits
    )


def noop_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect builds whose datasets are identical to those of their site's previous build."""
    return build_log.changes(read_input(spark, data_dir, "site_builds"))


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each site's promotion decisions, validating every build against the last promoted one."""
    return replay_promotions(read_input(spark, data_dir, "site_builds"))


def export_site_data(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    as_of: date = AS_OF,
    build_id: str | None = None,
    limits: Limits = GROWTH_LIMITS_ONLY,
    target: str | None = None,
) -> DataFrame:
    """Export, audit and promote the six datasets without running data tests, and summarize the promoted files."""
    site = Site(
        spark,
        target or new_scratch_path(spark, "site"),
        declared_datasets(spark, data_dir),
        limits,
    )
    export = site.export(
        _build_export_models(spark, data_dir, as_of),
        run_date=run_date,
        tests_passed=True,
        build_id=build_id,
    )
    return export.describe(site.datasets)


def export_dry_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    as_of: date = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Stage and audit the owner summary without publishing it, and return the staged records as typed rows."""
    site = Site(
        spark,
        target or new_scratch_path(spark, "site"),
        declared_datasets(spark, data_dir),
        GROWTH_LIMITS_ONLY,
    )
    dataset = site.datasets["owner_summary"]
    current_df = set_aside(
        models.current_state(spark, data_dir).select(*lineup.SUMMARY_INPUT_COLUMNS)
    )
    export_models = lineup.summary_models(current_df, as_of)
    export_models |= lineup.build_published_summaries(export_models)
    export = site.export(
        export_models,
        run_date=run_date,
        tests_passed=True,
        dry_run=True,
        only=dataset.name,
    )
    return export.build.read(dataset, numbered=True).withColumn(
        "promoted", lit(site.current() is not None)
    )


def dashboard_build(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    now: datetime = NOW,
    target: str | None = None,
) -> DataFrame:
    """Publish the datasets, materialize every panel from the published files, and return a summary of the panels."""
    root = target or new_scratch_path(spark, "dashboard")
    site = Site(
        spark, f"{root}/site", declared_datasets(spark, data_dir), GROWTH_LIMITS_ONLY
    )
    export = site.export(
        _build_export_models(spark, data_dir, now.date()),
        run_date=run_date,
        tests_passed=True,
    )
    return dashboard.summarize_panels(
        Dashboard(spark, f"{root}/panels").build(export.build, site.datasets, now)
    )


def _get_top_ranked_rows(
    spark: SparkSession, data_dir: str, panel: dashboard.Panel
) -> DataFrame:
    current_df = models.current_state(spark, data_dir)
    return panel.rows(
        repositories.repo_top(
            repositories.popularity_ranking(
                current_df, AS_OF, details=True, best=panel.limit
            )
        )
    )


def _build_export_models(
    spark: SparkSession, data_dir: str, as_of: date
) -> lineup.Models:
    return lineup.build_ephemeral_models(
        models.staged_rows(spark, data_dir), as_of, for_export=True
    )
