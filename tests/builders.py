"""Builders for test input rows. All names, URLs and payloads are synthetic."""

import json
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger.sources.inputs import SCHEMAS, SNAPSHOT_SCHEMA, input_path

_SETTINGS_TABLES = ("dataset_columns", "quality_rules")
_DEFAULTS_BY_TYPE = {
    "string": "",
    "bigint": 0,
    "boolean": False,
    "array<string>": [],
    "timestamp": None,
}
_id_counter = count(1)


def at(text: str) -> datetime:
    """Parse an ISO timestamp without a time zone as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def url(name: str) -> str:
    return f"https://forge.example/{name}"


def snapshot(
    repository: str, fetched: str | None = "2026-04-20T10:00", stars: int = 0, **values
) -> dict:
    """Build a flattened snapshot row. `snapshot_id` increases with each call to model arrival order."""
    owner, _, repo = repository.partition("/")
    row = {
        column: _DEFAULTS_BY_TYPE[spark_type]
        for column, spark_type in map(str.split, SNAPSHOT_SCHEMA.split(","))
    }
    row |= {
        "snapshot_id": next(_id_counter),
        "landed_at": at(fetched or "2026-04-20"),
        "meta_fetched_at": fetched and at(fetched),
        "meta_entity": "repository",
        "meta_owner": owner,
        "meta_repo": repo,
        "meta_full_name": repository,
        "owner_login": owner,
        "html_url": url(repository),
        "visibility": "public",
        "stargazers_count": stars,
    }
    return row | values


def make_payload(repository: str, stars: int = 0, **values) -> dict:
    owner = {"login": repository.partition("/")[0]}
    return {
        "full_name": repository,
        "owner": owner,
        "visibility": "public",
        "stargazers_count": stars,
    } | values


def make_snapshot_file(
    repository: str, fetched: str = "2026-04-20T10:00:00Z", stars: int = 0, **values
) -> dict:
    """Build a `snapshot_files` row whose path is in the partition for its fetch month."""
    owner, _, repo = repository.partition("/")
    meta = {
        "entity": "repository",
        "owner": owner,
        "repo": repo,
        "full_name": repository,
        "fetched_at": fetched,
    }
    file_id = next(_id_counter)
    return {
        "file_id": file_id,
        "file_path": f"extract_date={fetched[:7]}-01/owner={owner}/repo={repo}/{owner}__{file_id}.json",
        "owner": owner,
        "landed_at": at("2026-05-04"),
        "content": json.dumps(
            {"_meta": meta, "data": make_payload(repository, stars, **values)}, indent=2
        ),
    }


def response(
    repository: str, fetched: str = "2026-05-02T08:00", stars: int = 0, **values
) -> dict:
    owner, _, repo = repository.partition("/")
    row = {
        "response_id": next(_id_counter),
        "owner": owner,
        "repo": repo,
        "run_date": date(2026, 5, 2),
    }
    return (
        row
        | {
            "fetched_at": at(fetched),
            "status_code": 200,
            "body": json.dumps(make_payload(repository, stars)),
        }
        | values
    )


def catalog(*urls: str | None) -> list[dict]:
    return [
        {"line_no": 10 * index, "url": text} for index, text in enumerate(urls, start=1)
    ]


def page(
    search_id: int, page_no: int, *repositories: str, full: bool = False, **values
) -> dict:
    """Build a search page row. If `full` is set, pad it to ten items with entries that have no repository URL."""
    items = [
        {"html_url": url(name), "owner": {"html_url": url("owner")}}
        for name in repositories
    ]
    items += [{"owner": {"html_url": url("owner")}}] * (10 - len(items) if full else 0)
    row = {
        "search_id": search_id,
        "page_no": page_no,
        "search_text": "lake",
        "requested_at": at("2026-05-01"),
    }
    return row | {"status_code": 200, "body": json.dumps({"items": items})} | values


def make_site_build(
    build_no: int,
    row_count: int | None,
    site: str = "/site",
    passed: bool = True,
    size: int = 100,
) -> dict:
    """Create a site build row whose manifest lists only the monthly trend dataset."""
    entry = {
        "path": "repo_trend_monthly.csv",
        "sha256": f"{row_count}",
        "size_bytes": size,
        "content_type": "text/csv",
    }
    return {
        "build_no": build_no,
        "output_root": site,
        "build_meta": json.dumps({"dbt_test_passed": passed}),
        "manifest": json.dumps({"files": [entry | {"row_count": row_count}]}),
    }


def to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Convert rows to an Arrow table. `schema` is a DDL string or the name of an input table."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, table)).to_pylist()


def write_tables(
    output_dir: Path, template_dir: str, rows_by_table: dict[str, list[dict]]
) -> str:
    for table in SCHEMAS:
        arrow_table = pq.read_table(input_path(template_dir, table))
        if table in rows_by_table or table not in _SETTINGS_TABLES:
            arrow_table = pa.Table.from_pylist(
                rows_by_table.get(table, []), arrow_table.schema
            )
        pq.write_table(arrow_table, input_path(str(output_dir), table))
    return str(output_dir)
