"""Checks that detect private data in files before they are published."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    create_map,
    explode,
    flatten,
    from_json,
    inline,
    json_object_keys,
    lit,
    lower,
    map_keys,
    struct,
    transform,
    when,
)

from starledger.functions.csv_text import parse_field_names, extract_header
from starledger.functions.text import count_occurrences
from starledger.operators.json_objects import with_json_object
from starledger.publish.datasets import Datasets
from starledger.publish.manifests import ENTRY_COLUMNS, BUILD_META_FILE

# Allowlists of keys for the build record and the manifest.
PUBLIC_RECORD_KEYS = (
    "build_id",
    "generated_at",
    "snapshot_date",
    "source_run_date",
    "dbt_test_passed",
    "datasets_dir",
    "dataset_version",
    "git_commit",
    "git_branch",
    "exporter_version",
)
PUBLIC_MANIFEST_KEYS = ("dataset_version", "generated_at", "snapshot_date", "files")

# Private field and setting names, and common credential prefixes, in lowercase.
FORBIDDEN_STRINGS = (
    "node_id",
    "owner_id",
    "organization_id",
    "homepage",
    "email",
    "github_token",
    "dwh_password",
    "clickhouse_password",
    "ghp_",
    "github_pat_",
    "akia",
    "-----begin",
    "debug",
)

_JSON_OBJECT_TYPE = "map<string, string>"


def find_private_fields_in_folders(
    files_df: DataFrame, datasets: Datasets
) -> DataFrame:
    """Find CSV columns that no dataset declares and disallowed build record keys in staged folders."""
    name = col("file_name")
    declared_columns = sorted(
        {column for dataset in datasets.values() for column in dataset.columns}
    )
    relevant_df = files_df.filter(name.endswith(".csv") | (name == BUILD_META_FILE))
    parsed_df = with_json_object(
        relevant_df,
        when(name == BUILD_META_FILE, col("content")),
        _JSON_OBJECT_TYPE,
        "record",
    )
    disallowed = when(
        name == BUILD_META_FILE,
        _disallowed_names(map_keys("record"), PUBLIC_RECORD_KEYS),
    ).otherwise(
        _disallowed_names(
            parse_field_names(extract_header("content")), declared_columns
        )
    )
    return parsed_df.select(
        lit("folder").alias("origin"),
        col("folder_id").alias("source_id"),
        name.alias("place"),
        explode(disallowed).alias("field_name"),
    )


def find_private_fields_in_builds(builds_df: DataFrame) -> DataFrame:
    """Find disallowed keys in the build records, manifests and manifest entries of a build log."""
    parsed_df = with_json_object(builds_df, "build_meta", _JSON_OBJECT_TYPE, "record")
    parsed_df = with_json_object(parsed_df, "manifest", _JSON_OBJECT_TYPE, "members")
    entries = from_json(col("members")["files"], "array<string>")
    entry_keys = flatten(array_compact(transform(entries, json_object_keys)))
    disallowed_by_location = create_map(
        lit("build_meta"),
        _disallowed_names(map_keys("record"), PUBLIC_RECORD_KEYS),
        lit("manifest"),
        _disallowed_names(map_keys("members"), PUBLIC_MANIFEST_KEYS),
        lit("manifest_file"),
        _disallowed_names(entry_keys, ENTRY_COLUMNS),
    )
    return parsed_df.select(
        "build_no", explode(disallowed_by_location).alias("place", "names")
    ).select(
        lit("build").alias("origin"),
        col("build_no").alias("source_id"),
        "place",
        explode("names").alias("field_name"),
    )


def count_forbidden_strings(
    files_df: DataFrame, patterns: Sequence[str] = FORBIDDEN_STRINGS
) -> DataFrame:
    """Count case-insensitive matches of each forbidden string per file. The surrounding text is never returned."""
    counts = (
        struct(
            lit(pattern).alias("pattern"),
            count_occurrences("lowered", pattern.lower()).alias("hits"),
        )
        for pattern in patterns
    )
    return (
        files_df.withColumn("lowered", lower("content"))
        .select("*", inline(array(*counts)))
        .drop("content", "lowered")
        .filter(col("hits") > 0)
    )


def _disallowed_names(names: Column, allowed: Collection[str]) -> Column:
    return array_except(names, lit(list(allowed)))
