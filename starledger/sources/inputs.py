"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import inline

from starledger.functions import typed_literal

# Schema of a flattened repository snapshot, in the column order of the history table.
SNAPSHOT_SCHEMA = """
    meta_fetched_at timestamp, meta_entity string, meta_owner string, meta_repo string,
    meta_full_name string, meta_run_date string,
    id bigint, node_id string, name string, full_name string, private boolean,
    html_url string, description string, fork boolean,
    created_at timestamp, updated_at timestamp, pushed_at timestamp,
    homepage string, size bigint,
    stargazers_count bigint, watchers_count bigint, forks_count bigint, open_issues_count bigint,
    language string, has_issues boolean, has_projects boolean, has_downloads boolean,
    has_wiki boolean, has_pages boolean, has_discussions boolean,
    archived boolean, disabled boolean, allow_forking boolean, is_template boolean,
    visibility string, default_branch string, topics array<string>,
    network_count bigint, subscribers_count bigint,
    owner_login string, owner_id bigint, owner_type string, owner_html_url string, owner_site_admin boolean,
    organization_login string, organization_id bigint, organization_type string,
    organization_html_url string, organization_site_admin boolean,
    license_key string, license_name string, license_spdx_id string, license_url string
"""
SNAPSHOT_COLUMNS = tuple(field.split()[0] for field in SNAPSHOT_SCHEMA.split(","))

SCHEMAS = {
    "catalog_urls": "line_no bigint, url string",
    "search_candidates": """
        id bigint, html_url string, archived boolean, fork boolean, stargazers_count bigint,
        topics array<string>, pushed_at timestamp, updated_at timestamp, readme string""",
    "search_pages": """
        search_id bigint, page_no bigint, search_text string, status_code int, requested_at timestamp,
        body string""",
    "fetch_responses": """
        response_id bigint, owner string, repo string, run_date date, fetched_at timestamp, status_code int,
        body string""",
    "snapshot_files": "file_id bigint, file_path string, owner string, landed_at timestamp, content string",
    "repo_snapshots": f"snapshot_id bigint, landed_at timestamp, {SNAPSHOT_SCHEMA}",
    "export_rows": "row_id bigint, dataset string, row_json string",
    "export_files": "folder_id bigint, file_name string, content string",
    "site_builds": "build_no bigint, output_root string, build_meta string, manifest string",
    "dataset_columns": """
        dataset string, column_no bigint, column_name string, type_name string, is_required boolean""",
    "quality_rules": """
        rule_id bigint, model string, rule_kind string, column_names array<string>, accepted array<string>,
        bound bigint""",
}

MAX_SETTINGS_ROWS = 10_000


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def collect_settings(settings_df: DataFrame) -> list[Row]:
    """Collect a manually maintained settings table to build a query plan, failing if it exceeds `MAX_SETTINGS_ROWS`."""
    rows = settings_df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"a settings table may hold at most {MAX_SETTINGS_ROWS} rows")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from settings or metadata rows without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
