"""Read, validate and flatten snapshot documents of the form `{"_meta": {...}, "data": PAYLOAD}`."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    is_variant_null,
    isnotnull,
    lit,
    lower,
    pmod,
    schema_of_variant,
    shiftleft,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from starledger.functions import typed_literal
from starledger.functions.times import parse_time
from starledger.models.staging import ENTITY, stage
from starledger.operators.json_objects import with_json_object
from starledger.sources.file_tree import read_file_tree
from starledger.sources.inputs import SNAPSHOT_COLUMNS
from starledger.sources.scratch import set_aside

# Expected path of a snapshot file, relative to the landing folder. Captures run date, owner and repository.
SNAPSHOT_PATH_PATTERN = (
    r"^extract_date=([^/]*)/owner=([^/]*)/repo=([^/]*)/[^/]*\.json\z"
)

FILE_KEY = ["file_id", "file_path"]

# Source precedence for breaking ties on fetch time: landing zone documents, then files, then flat snapshots.
SOURCE_RANK_FILES = 1
SOURCE_RANK_LANDING = 2

# Field name to field kind for each object in a document, in the order the code host returns them.
_META_FIELD_KINDS = {
    "entity": "text",
    "owner": "text",
    "repo": "text",
    "full_name": "text",
    "run_date": "text",
    "fetched_at": "time",
}
_PAYLOAD_FIELD_KINDS = {
    "id": "count",
    "node_id": "text",
    "name": "text",
    "full_name": "text",
    "private": "flag",
    "owner": "fragment",
    "html_url": "text",
    "description": "text",
    "fork": "flag",
    "url": "text",
    "forks_url": "text",
    "keys_url": "text",
    "collaborators_url": "text",
    "teams_url": "text",
    "hooks_url": "text",
    "issue_events_url": "text",
    "events_url": "text",
    "assignees_url": "text",
    "branches_url": "text",
    "tags_url": "text",
    "blobs_url": "text",
    "git_tags_url": "text",
    "git_refs_url": "text",
    "trees_url": "text",
    "statuses_url": "text",
    "languages_url": "text",
    "stargazers_url": "text",
    "contributors_url": "text",
    "subscribers_url": "text",
    "subscription_url": "text",
    "commits_url": "text",
    "git_commits_url": "text",
    "comments_url": "text",
    "issue_comment_url": "text",
    "contents_url": "text",
    "compare_url": "text",
    "merges_url": "text",
    "archive_url": "text",
    "downloads_url": "text",
    "issues_url": "text",
    "pulls_url": "text",
    "milestones_url": "text",
    "notifications_url": "text",
    "labels_url": "text",
    "releases_url": "text",
    "deployments_url": "text",
    "created_at": "time",
    "updated_at": "time",
    "pushed_at": "time",
    "git_url": "text",
    "ssh_url": "text",
    "clone_url": "text",
    "svn_url": "text",
    "homepage": "text",
    "size": "count",
    "stargazers_count": "count",
    "watchers_count": "count",
    "language": "text",
    "has_issues": "flag",
    "has_projects": "flag",
    "has_downloads": "flag",
    "has_wiki": "flag",
    "has_pages": "flag",
    "has_discussions": "flag",
    "forks_count": "count",
    "mirror_url": "nullable",
    "archived": "flag",
    "disabled": "flag",
    "open_issues_count": "count",
    "license": "fragment",
    "allow_forking": "flag",
    "is_template": "flag",
    "web_commit_signoff_required": "flag",
    "has_pull_requests": "flag",
    "pull_request_creation_policy": "text",
    "topics": "list",
    "visibility": "text",
    "forks": "count",
    "open_issues": "count",
    "watchers": "count",
    "default_branch": "text",
    "temp_clone_token": "nullable",
    "custom_properties": "fragment",
    "organization": "fragment",
    "network_count": "count",
    "subscribers_count": "count",
}
_ACCOUNT_FIELD_KINDS = {
    "login": "text",
    "id": "count",
    "node_id": "text",
    "avatar_url": "text",
    "gravatar_id": "text",
    "url": "text",
    "html_url": "text",
    "followers_url": "text",
    "following_url": "text",
    "gists_url": "text",
    "starred_url": "text",
    "subscriptions_url": "text",
    "organizations_url": "text",
    "repos_url": "text",
    "events_url": "text",
    "received_events_url": "text",
    "type": "text",
    "user_view_type": "text",
    "site_admin": "flag",
}
_LICENSE_FIELD_KINDS = {
    "key": "text",
    "name": "text",
    "spdx_id": "text",
    "url": "nullable",
    "node_id": "text",
}

# Spark type used to parse each kind. Only variant distinguishes strings from other JSON, and null from a missing key.
_SPARK_TYPE_BY_KIND = {
    "text": "variant",
    "time": "string",
    "count": "bigint",
    "flag": "boolean",
    "list": "variant",
    "nullable": "variant",
    "fragment": "variant",
}

# Expected JSON type for each kind. Kinds not listed here are strings.
_JSON_TYPE_BY_KIND = {
    "count": "number",
    "flag": "boolean",
    "list": "array",
    "fragment": "object",
}


class _Field(NamedTuple):
    path: tuple[str, ...]
    kind: str


def _fields(
    prefix: str, parent_path: tuple[str, ...], field_kinds: dict[str, str]
) -> dict[str, _Field]:
    return {
        prefix
        + key
        + ("_json" if kind == "fragment" else ""): _Field((*parent_path, key), kind)
        for key, kind in field_kinds.items()
    }


_FIELDS = (
    _fields("meta_", ("_meta",), _META_FIELD_KINDS)
    | _fields("", ("data",), _PAYLOAD_FIELD_KINDS)
    | _fields("owner_", ("data", "owner"), _ACCOUNT_FIELD_KINDS)
    | _fields("license_", ("data", "license"), _LICENSE_FIELD_KINDS)
    | _fields("organization_", ("data", "organization"), _ACCOUNT_FIELD_KINDS)
)
FLAT_COLUMNS = tuple(_FIELDS)


def read_snapshot_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder with one JSON document per file as `file_id`, `file_path` (relative to `root`) and `content`.

    IDs increase with modification time; a hash of the path breaks ties within the same millisecond.
    """
    file_id = shiftleft("modified_millis", 20) + pmod(
        xxhash64("file_path"), lit(1 << 20)
    )
    return read_file_tree(spark, root, levels=3).select(
        file_id.alias("file_id"), "file_path", "content"
    )


def filter_unprocessed_files(files: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return the files whose ID and path are not in `processed_files`, regardless of age.

    The anti-join reads only the key columns. Content is not read for files below the lowest unprocessed ID.
    """
    unprocessed_keys = set_aside(
        files.select(*FILE_KEY).join(processed_files, FILE_KEY, "left_anti")
    )
    min_file_id = unprocessed_keys.agg(F.min("file_id")).first()[0]
    return files.filter(col("file_id") >= lit(min_file_id)).join(
        unprocessed_keys, FILE_KEY, "left_semi"
    )


def filter_snapshot_paths(files: DataFrame) -> DataFrame:
    """Filter out files that do not match `SNAPSHOT_PATH_PATTERN`, such as temporary or nested files."""
    return files.filter(col("file_path").rlike(SNAPSHOT_PATH_PATTERN))


def flatten(documents: DataFrame, columns: Sequence[str] = FLAT_COLUMNS) -> DataFrame:
    """Replace `content` with flattened columns and `is_json_object`. Only the requested columns are parsed.

    Missing or invalid values default to '', 0, false or an empty array. Text fields and array elements accept only
    JSON strings. Timestamps default to null, and nullable text fields preserve an explicit JSON null. A malformed
    document gets the default in every column.
    """
    fields = {name: _FIELDS[name] for name in columns}
    # One pass cannot both parse an object into fields and preserve it as JSON, so fragments are parsed separately.
    struct_by_column = {
        name: "_whole" if field.kind == "fragment" else "_parsed"
        for name, field in fields.items()
    }
    struct_names = sorted(set(struct_by_column.values()))
    for struct_name in struct_names:
        schema = _build_struct_ddl(
            [
                field
                for name, field in fields.items()
                if struct_by_column[name] == struct_name
            ]
        )
        documents = with_json_object(documents, "content", schema, struct_name)
    flat_columns = (
        _with_default(
            col(".".join((struct_by_column[name], *field.path))), field.kind
        ).alias(name)
        for name, field in fields.items()
    )
    is_object = col(struct_names[0]).isNotNull().alias("is_json_object")
    return documents.select("*", is_object, *flat_columns).drop(
        "content", *struct_names
    )


def stage_documents(
    documents: DataFrame, arrival_column: str, source_rank: int
) -> DataFrame:
    """Convert documents to staged snapshots. URL templates, JSON fragments and tokens are never parsed."""
    return stage(
        flatten(documents.select(arrival_column, "content"), SNAPSHOT_COLUMNS),
        arrival_column,
        source_rank,
    )


def stage_files(files: DataFrame) -> DataFrame:
    """Convert a batch or stream of landed files to staged snapshots."""
    return stage_documents(filter_snapshot_paths(files), "file_id", SOURCE_RANK_FILES)


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that `stage_files` rejects, each with the first matching rejection reason."""
    reason = (
        when(~col("file_path").rlike(SNAPSHOT_PATH_PATTERN), "path")
        .when(~col("is_json_object"), "not_json")
        .when(col("meta_entity") != ENTITY, "entity")
        .when(col("meta_fetched_at").isNull(), "fetch_time")
    )
    flattened = flatten(files, ["meta_entity", "meta_fetched_at"])
    return flattened.select("file_id", "file_path", reason.alias("reason")).dropna(
        subset="reason"
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report top-level payload fields that do not match the expected schema, with file count and first file ID.

    `problem` is 'unknown' for an undeclared field and 'mistyped' for a declared field with an unexpected `json_type`.
    Flattening masks both, so this report is the first place a change in the host's API shows up.
    """
    payload_fields = [
        field for field in _FIELDS.values() if field.path[:-1] == ("data",)
    ]
    expected_types = {
        field.path[-1]: _JSON_TYPE_BY_KIND.get(field.kind, "string")
        for field in payload_fields
    }
    spark_type = substring_index(
        substring_index(schema_of_variant("value"), "<", 1), "(", 1
    )
    json_type = when(
        col("type").isin("BIGINT", "DECIMAL", "DOUBLE"), "number"
    ).otherwise(lower("type"))
    expected_type = typed_literal(expected_types, "map<string, string>")[
        col("field_name")
    ]
    return (
        with_json_object(
            filter_snapshot_paths(files),
            "content",
            "struct<data map<string, variant>>",
            "document",
        )
        .select("file_id", explode("document.data").alias("field_name", "value"))
        .groupBy("field_name", spark_type.alias("type"))
        .agg(count("*").alias("file_count"), F.min("file_id").alias("first_file_id"))
        .withColumn(
            "problem",
            when(expected_type.isNull(), "unknown").when(
                expected_type != json_type, "mistyped"
            ),
        )
        .groupBy("field_name", json_type.alias("json_type"), "problem")
        .agg(
            F.sum("file_count").alias("file_count"),
            F.min("first_file_id").alias("first_file_id"),
        )
        .filter(isnotnull("problem") & (col("json_type") != "void"))
    )


def _build_struct_ddl(fields: Sequence[_Field]) -> str:
    fields_by_key: dict[str, list[_Field]] = defaultdict(list)
    for field in fields:
        fields_by_key[field.path[0]].append(_Field(field.path[1:], field.kind))
    types = {
        key: (
            _build_struct_ddl(children)
            if children[0].path
            else _SPARK_TYPE_BY_KIND[children[0].kind]
        )
        for key, children in fields_by_key.items()
    }
    return f"struct<{', '.join(f'`{key}` {data_type}' for key, data_type in types.items())}>"


def _with_default(value: Column, kind: str) -> Column:
    match kind:
        case "time":
            return parse_time(value)
        case "count":
            return greatest(value, lit(0))
        case "flag":
            return coalesce(value, lit(False))
        case "list":
            return coalesce(transform(value.try_cast("array<variant>"), _text), array())
        case "nullable":
            return when(~is_variant_null(value), _text(value))
        case "fragment":
            return coalesce(to_json(value), lit(""))
    return _text(value)


def _text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string")).otherwise(
        ""
    )
