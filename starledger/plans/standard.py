"""Default datasets and data quality tests for a portfolio, used unless configuration tables override them."""

from collections.abc import Iterator

from starledger.publish.datasets import Dataset, Field
from starledger.quality.rules import Rule
from starledger.quality.snapshots import ACCEPTED_VALUES

# Schema of each published dataset, in output column order.
_DATASET_FIELDS = {
    "site_kpis": (
        Field("snapshot_date", "date"),
        Field("generated_at", "timestamp"),
        Field("repo_count", "integer"),
        Field("owner_count", "integer"),
        Field("language_count", "integer"),
        Field("topic_count", "integer"),
        Field("total_stars", "integer"),
        Field("total_forks", "integer"),
        Field("active_repo_count", "integer"),
        Field("archived_repo_count", "integer"),
    ),
    "repo_top": (
        Field("snapshot_date", "date"),
        Field("generated_at", "timestamp"),
        Field("popularity_rank", "integer"),
        Field("repo_full_name", "string"),
        Field("owner_login", "string"),
        Field("repo_name", "string"),
        Field("repo_url", "string"),
        Field("description", "string", is_required=False),
        Field("primary_language", "string"),
        Field("stargazers_count", "integer"),
        Field("forks_count", "integer"),
        Field("watchers_count", "integer"),
        Field("days_since_push", "integer", is_required=False),
        Field("repo_popularity_score", "number"),
        Field("is_archived", "boolean"),
        Field("is_fork", "boolean"),
    ),
    "repo_trend_monthly": (
        Field("snapshot_month", "date"),
        Field("repo_full_name", "string"),
        Field("owner_login", "string"),
        Field("repo_name", "string"),
        Field("primary_language", "string"),
        Field("stargazers_count", "integer"),
        Field("forks_count", "integer"),
        Field("watchers_count", "integer"),
        Field("open_issues_count", "integer"),
        Field("repo_popularity_score", "number"),
    ),
    "owner_summary": (
        Field("snapshot_date", "date"),
        Field("owner_group", "string"),
        Field("repo_count", "integer"),
        Field("total_stars", "integer"),
        Field("avg_stars", "number"),
        Field("total_forks", "integer"),
        Field("total_watchers", "integer"),
        Field("total_open_issues", "integer"),
        Field("archived_repo_count", "integer"),
        Field("active_repo_count", "integer"),
        Field("language_count", "integer"),
    ),
    "language_summary": (
        Field("snapshot_date", "date"),
        Field("language", "string"),
        Field("repo_count", "integer"),
        Field("total_stars", "integer"),
        Field("avg_stars", "number"),
        Field("median_stars", "number"),
        Field("total_forks", "integer"),
        Field("avg_forks", "number"),
        Field("total_watchers", "integer"),
        Field("total_open_issues", "integer"),
        Field("archived_repo_count", "integer"),
        Field("stale_repo_count", "integer"),
    ),
    "topic_summary": (
        Field("snapshot_date", "date"),
        Field("topic", "string"),
        Field("repo_count", "integer"),
        Field("repo_uniq_count", "integer"),
        Field("total_stars", "integer"),
        Field("avg_stars", "number"),
        Field("median_stars", "number"),
        Field("total_forks", "integer"),
        Field("total_watchers", "integer"),
        Field("archived_repo_count", "integer"),
    ),
}

_SNAPSHOT_IDENTITY_COLUMNS = (
    "meta_snapshot_month",
    "meta_owner",
    "meta_repo",
    "meta_full_name",
    "meta_fetched_at",
    "id",
    "visibility",
)

# Tests not derived from a dataset's schema, keyed by model and test kind. Two-column tests use a tuple.
_TESTS_BY_MODEL = {
    "staged_history": {
        "not_null": [*_SNAPSHOT_IDENTITY_COLUMNS, "meta_entity"],
        "accepted_values": ["meta_entity", "private", "fork", "visibility"],
    },
    "current_state": {
        "not_null": [*_SNAPSHOT_IDENTITY_COLUMNS],
        "accepted_values": ["private", "fork", "visibility"],
        "unique": ["meta_full_name"],
    },
    "repo_latest": {
        "not_null": ["meta_full_name", "meta_fetched_at", "id"],
        "accepted_values": ["visibility"],
        "unique": ["meta_full_name"],
    },
    "repo_health": {
        "not_null": ["meta_full_name", "repo_maturity_score", "freshness_bucket"],
        "accepted_values": ["freshness_bucket"],
        "at_least": ["repo_maturity_score"],
        "unique": ["meta_full_name"],
    },
    "popularity_ranking": {
        "not_null": [
            "popularity_rank",
            "meta_full_name",
            "meta_fetched_at",
            "repo_popularity_score",
        ],
        "at_least": ["popularity_rank"],
        "unique": ["meta_full_name"],
    },
    "language_summary": {
        "not_null": ["language", "repo_count", "total_stars", "snapshot_at"],
        "not_above": [("archived_repo_count", "repo_count")],
        "unique": ["language"],
    },
    "owner_summary": {
        "not_null": ["owner_group", "repo_count", "total_stars", "snapshot_at"],
        "not_above": [("active_repo_count", "repo_count")],
        "unique": ["owner_group"],
    },
    "topic_summary": {
        "not_null": ["topic", "repo_count", "total_stars", "snapshot_at"],
        "unique": ["topic"],
    },
    "site_kpis": {"unique": ["snapshot_date"]},
    "repo_top": {
        "unique": [
            ("snapshot_date", "repo_full_name"),
            ("snapshot_date", "popularity_rank"),
        ]
    },
    "repo_trend_monthly": {
        "unique": [("snapshot_month", "repo_full_name")],
        "month_start": ["snapshot_month"],
    },
    "publish_owner_summary": {"unique": [("snapshot_date", "owner_group")]},
    "publish_language_summary": {"unique": [("snapshot_date", "language")]},
    "publish_topic_summary": {"unique": [("snapshot_date", "topic")]},
}

# Test kind per published column type, plus overrides for the default lower bound (0) and accepted values (true/false).
_TEST_KIND_BY_TYPE = {
    "integer": "at_least",
    "number": "at_least",
    "boolean": "accepted_values",
    "date": "not_future",
}
_LOWER_BOUNDS = {"popularity_rank": 1}
_ACCEPTED_VALUES_BY_COLUMN = ACCEPTED_VALUES | {
    "freshness_bucket": ("unknown", "active", "warm", "stale", "cold")
}

STANDARD_DATASETS = {
    name: Dataset(name, fields) for name, fields in _DATASET_FIELDS.items()
}


def _generate_test_specs() -> Iterator[tuple[str, str, str | tuple[str, str]]]:
    for model, tests_by_kind in _TESTS_BY_MODEL.items():
        for kind, column_specs in tests_by_kind.items():
            yield from ((model, kind, columns) for columns in column_specs)
    for dataset in STANDARD_DATASETS.values():
        for field in dataset.fields:
            if field.is_required:
                yield dataset.model, "not_null", field.name
            if field.type_name in _TEST_KIND_BY_TYPE:
                yield dataset.model, _TEST_KIND_BY_TYPE[field.type_name], field.name


STANDARD_RULES = tuple(
    Rule(
        rule_id,
        model,
        kind,
        [columns] if isinstance(columns, str) else list(columns),
        accepted=(
            _ACCEPTED_VALUES_BY_COLUMN.get(columns, ("false", "true"))
            if kind == "accepted_values"
            else None
        ),
        bound=_LOWER_BOUNDS.get(columns, 0) if kind == "at_least" else None,
    )
    for rule_id, (model, kind, columns) in enumerate(_generate_test_specs(), start=1)
)
