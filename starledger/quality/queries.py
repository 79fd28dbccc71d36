"""Query entry points that run the data quality checks on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starledger.defaults import AS_OF
from starledger.models.lineup import build_ephemeral_models
from starledger.models.queries import staged_rows
from starledger.publish.queries import declared_datasets
from starledger.quality import public_safety, snapshots, staged_builds
from starledger.quality.rules import Rule, load_rules, find_failing_values, run_rules
from starledger.sources.inputs import read_input


def declared_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Load the rules from the `quality_rules` settings table."""
    return load_rules(read_input(spark, data_dir, "quality_rules"))


def quality_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the models, run every declared rule on them, and report the failure count per rule."""
    models = build_ephemeral_models(staged_rows(spark, data_dir), as_of)
    return run_rules(models, declared_rules(spark, data_dir), as_of)


def quality_failures(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the models and list the values that violate a declared rule, to show why a release is blocked."""
    models = build_ephemeral_models(staged_rows(spark, data_dir), as_of)
    return find_failing_values(models, declared_rules(spark, data_dir), as_of)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty default values in every column of the flattened snapshots."""
    return snapshots.profile_nulls(read_input(spark, data_dir, "repo_snapshots"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate single-column and composite keys in the flattened snapshots."""
    return snapshots.find_duplicate_keys(read_input(spark, data_dir, "repo_snapshots"))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity and visibility values in the flattened snapshots that are not among the accepted values."""
    return snapshots.find_unaccepted_values(
        read_input(spark, data_dir, "repo_snapshots")
    )


def check_expressions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find snapshots with a future timestamp or a run month that differs from their fetch month."""
    snapshots_df = read_input(spark, data_dir, "repo_snapshots")
    violations_df = snapshots.find_expression_violations(
        snapshots_df,
        snapshots.build_snapshot_rules(as_of),
        ["snapshot_id", "meta_full_name"],
    )
    return violations_df.select("snapshot_id", "rule_name", "meta_full_name")


def check_published_rules(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the declared rules that each staged build's CSV datasets violate."""
    files_df = read_input(spark, data_dir, "export_files")
    return staged_builds.find_rule_failures(
        files_df,
        declared_datasets(spark, data_dir),
        declared_rules(spark, data_dir),
        as_of,
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each staged build's ranking and summaries against its KPI totals."""
    return staged_builds.reconcile_totals(read_input(spark, data_dir, "export_files"))


def check_public_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields in CSV headers, build records and manifests that are not on the public allowlists."""
    files_df = read_input(spark, data_dir, "export_files")
    builds_df = read_input(spark, data_dir, "site_builds")
    folder_violations_df = public_safety.find_private_fields_in_folders(
        files_df, declared_datasets(spark, data_dir)
    )
    return folder_violations_df.unionByName(
        public_safety.find_private_fields_in_builds(builds_df)
    )


def check_forbidden_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the files staged for publication for private field names and credential prefixes."""
    return public_safety.count_forbidden_strings(
        read_input(spark, data_dir, "export_files")
    )
