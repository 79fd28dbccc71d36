"""Checksums of published files, build manifests and build metadata."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    format_string,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from starledger.functions import ColumnOrName, as_column
from starledger.functions.csv_text import split_records
from starledger.operators.json_objects import with_json_object
from starledger.operators.ordering import sort_into_slices, with_running_sums
from starledger.sources.tables import Table

BUILD_META_FILE = "build_meta.json"
MANIFEST_FILE = "manifest.json"
CSV_CONTENT_TYPE = "text/csv"
JSON_CONTENT_TYPE = "application/json"

ENTRY_COLUMNS = ("path", "sha256", "size_bytes", "content_type", "row_count")
ENTRY_TYPE = "struct<path string, sha256 string, size_bytes bigint, content_type string, row_count bigint>"
ENTRIES_TYPE = f"array<{ENTRY_TYPE}>"
_BUILD_RECORD_TYPE = """struct<
    build_id string, generated_at string, snapshot_date string, source_run_date string,
    dbt_test_passed boolean, datasets_dir string, dataset_version int>"""

# Larger manifests are split across lines so that no task has to hold an entire manifest in memory.
ENTRIES_PER_LINE = 10_000


def with_build_record(builds_df: DataFrame) -> DataFrame:
    """Parse `build_meta` into a `record` struct column, which is null unless the text is a single JSON object."""
    return with_json_object(builds_df, "build_meta", _BUILD_RECORD_TYPE, "record")


def with_manifest_entries(builds_df: DataFrame) -> DataFrame:
    """Parse the entries of `manifest` into a `files` column, which is null unless the text is a single JSON object."""
    parsed_df = with_json_object(
        builds_df, "manifest", f"struct<files {ENTRIES_TYPE}>", "_manifest"
    )
    entries = when(col("_manifest").isNotNull(), coalesce("_manifest.files", array()))
    return parsed_df.withColumn("files", entries).drop("_manifest")


def fingerprint(path: ColumnOrName) -> list[Column]:
    """Return the manifest entry columns for the text in `content`. `row_count` is null for non-CSV files."""
    path = as_column(path)
    is_csv = path.endswith(".csv")
    content_type = when(is_csv, CSV_CONTENT_TYPE).when(
        path.endswith(".json"), JSON_CONTENT_TYPE
    )
    row_count = greatest(size(split_records("content")) - 1, lit(0))
    return [
        path.alias("path"),
        sha2("content", 256).alias("sha256"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        content_type.otherwise("application/octet-stream").alias("content_type"),
        when(is_csv, row_count).cast("bigint").alias("row_count"),
    ]


def fingerprint_datasets(parts_df: DataFrame) -> DataFrame:
    """Aggregate part files into one manifest entry per `path`, computed from the bytes as written.

    A dataset's hash is always the SHA-256 of its parts' hex digests in order, so no task has to read a whole dataset.
    """
    part_digests = sort_array(collect_list(struct("file_path", "sha256")))["sha256"]
    dataset_digest = sha2(array_join(part_digests, ""), 256)
    return (
        parts_df.select("file_path", *fingerprint("path"))
        .groupBy("path", "content_type")
        .agg(
            dataset_digest.alias("sha256"),
            F.sum("size_bytes").alias("size_bytes"),
            F.sum("row_count").alias("row_count"),
        )
        .select(*ENTRY_COLUMNS)
    )


def write_folder_manifests(files_df: DataFrame, root: str) -> DataFrame:
    """Fingerprint the files in each build folder, write one JSON manifest per folder, and return the entries.

    Concatenating the part files in name order yields the manifests in sequence, each starting on a new line.
    """
    entries_df = sort_into_slices(
        files_df.select("folder_id", *fingerprint("file_name")), ["folder_id", "path"]
    )
    line_no = col("line_no")
    last_lines_df = entries_df.groupBy("folder_id").agg(
        ceil(count("*") / ENTRIES_PER_LINE).alias("line_no")
    )
    json_entries = transform(
        sort_array(collect_list(struct(*ENTRY_COLUMNS))), lambda entry: to_json(entry)
    )
    line_prefix = when(
        line_no == 1, format_string('{"folder_id":%s,"files":[', "folder_id")
    ).otherwise(",")
    lines_df = (
        with_running_sums(entries_df, ["folder_id"], {"entry_no": lit(1)})
        .groupBy("folder_id", ceil(col("entry_no") / ENTRIES_PER_LINE).alias("line_no"))
        .agg(array_join(json_entries, ",").alias("entries"))
        .join(
            last_lines_df.withColumn("closing", lit("]}")),
            ["folder_id", "line_no"],
            "left",
        )
        .orderBy("folder_id", line_no)
        .select(concat_ws("", line_prefix, "entries", "closing").alias("value"))
    )
    Table(files_df.sparkSession, root, file_format="text").replace(lines_df)
    return entries_df.select("folder_id", *ENTRY_COLUMNS)


def file_set_diff(files_df: DataFrame, expected_files: Iterable[str]) -> DataFrame:
    """Return each folder's missing and unexpected file names, with `side` set to 'missing' or 'unexpected'."""
    expected_names = sorted(expected_files)
    is_expected = col("file_name").isin(expected_names)
    missing_df = (
        files_df.groupBy("folder_id")
        .agg(collect_set(when(is_expected, col("file_name"))).alias("present"))
        .select(
            "folder_id",
            explode(array_except(lit(expected_names), "present")).alias("file_name"),
        )
    )
    unexpected_df = files_df.filter(~is_expected).select("folder_id", "file_name")
    return missing_df.withColumn("side", lit("missing")).union(
        unexpected_df.withColumn("side", lit("unexpected"))
    )
