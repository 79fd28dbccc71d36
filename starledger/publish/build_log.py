"""Batch audits of stored build records across multiple sites."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, datediff, inline, lit, size

from starledger.functions import is_true
from starledger.functions.times import epoch_hours, parse_date, parse_time
from starledger.operators.ordering import sort_into_slices, with_previous_row
from starledger.publish import audit
from starledger.publish.manifests import with_manifest_entries, with_build_record

FRESHNESS_THRESHOLD_HOURS = 48


def parse_build_records(builds: DataFrame) -> DataFrame:
    """Parse build records into typed columns. Missing or malformed records are dropped; invalid fields become null."""
    record = col("record")
    return (
        with_build_record(builds)
        .filter(record.isNotNull())
        .select(
            "build_no",
            "record.build_id",
            parse_date(record.snapshot_date).alias("snapshot_date"),
            parse_date(record.source_run_date).alias("source_run_date"),
            parse_time(record.generated_at).alias("generated_at"),
            "record.dbt_test_passed",
            "record.dataset_version",
            "record.datasets_dir",
        )
    )


def compute_freshness(
    builds: DataFrame, now: datetime, max_age_hours: int = FRESHNESS_THRESHOLD_HOURS
) -> DataFrame:
    """Return build records with their age. A build is fresh if its tests passed and it is within `max_age_hours`."""
    records = parse_build_records(builds)
    age_hours = epoch_hours(lit(now)) - epoch_hours("generated_at")
    return records.select(
        *(name for name in records.columns if name != "datasets_dir"),
        age_hours.alias("hours_since_generated"),
        datediff(lit(now.astimezone(UTC).date()), "snapshot_date").alias(
            "days_since_snapshot"
        ),
        is_true(col("dbt_test_passed") & (age_hours <= max_age_hours)).alias(
            "is_fresh"
        ),
        "datasets_dir",
    )


def validate_builds(builds: DataFrame) -> DataFrame:
    """Check each build against the promotion requirements and report its manifest's file count and total bytes."""
    entries = coalesce("files", array())
    return with_manifest_entries(with_build_record(builds)).select(
        "build_no",
        "output_root",
        audit.verdict(col("record"), col("files")).alias("verdict"),
        size(entries).cast("bigint").alias("file_count"),
        audit.total_size(entries).alias("total_bytes"),
    )


def find_volume_violations(
    builds: DataFrame, limits: audit.VolumeLimits, fail_on_empty: bool
) -> DataFrame:
    """Return a row for each exceeded volume limit and, if `fail_on_empty` is set, each empty dataset in each build."""
    return with_manifest_entries(builds).select(
        "build_no",
        inline(audit.check_volume_limits(col("files"), limits, fail_on_empty)),
    )


def find_growth_violations(builds: DataFrame, limits: audit.GrowthLimits) -> DataFrame:
    """Return datasets that exceed the growth limits relative to the site's previous build, valid or not."""
    violations = audit.check_growth_limits(
        col("previous.datasets"), col("datasets"), limits
    )
    return _with_previous_build(builds).select(
        "build_no", "output_root", "previous_build_no", inline(violations)
    )


def changes(builds: DataFrame) -> DataFrame:
    """Count the datasets each build changed since its site's previous build, and flag no-op builds."""
    changed_count = audit.count_changed_datasets(
        col("previous.datasets"), col("datasets")
    )
    return (
        _with_previous_build(builds)
        .select(
            "build_no",
            "output_root",
            "previous_build_no",
            changed_count.alias("changed_files"),
        )
        .withColumn("no_op", is_true(col("changed_files") == 0))
    )


def _with_previous_build(builds: DataFrame) -> DataFrame:
    """Pair each build that has a parseable manifest with the previous such build of the same site.

    A site with many builds is split across tasks to avoid skew.
    """
    parsed_df = (
        with_manifest_entries(builds)
        .dropna(subset="files")
        .select(
            "build_no",
            "output_root",
            audit.filter_dataset_entries(col("files")).alias("datasets"),
        )
    )
    sliced_df = sort_into_slices(parsed_df, ["output_root", "build_no"])
    paired_df = with_previous_row(
        sliced_df, ["output_root"], ["build_no", "datasets"], "previous"
    )
    return paired_df.withColumn("previous_build_no", col("previous.build_no"))
