"""The model dependency graph, keyed by the model names used in rules, exports and SQL."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starledger.models import repositories, staging, summaries
from starledger.session import run_concurrently
from starledger.sources.scratch import set_aside

Models = Mapping[str, DataFrame]

SUMMARY_MODELS = ("language_summary", "owner_summary", "topic_summary")

# Current-state columns required by `summary_models`, followed by the extra ones required by `ranking_models`.
SUMMARY_INPUT_COLUMNS = """
    meta_fetched_at owner_login organization_login language topics archived pushed_at
    stargazers_count forks_count watchers_count open_issues_count""".split()
_RANKED_COLUMNS = (
    "meta_full_name meta_owner meta_repo html_url description fork".split()
)


def build_history_models(staged_df: DataFrame) -> dict[str, DataFrame]:
    """Build the three models that read snapshots directly. All other models derive from the current state."""
    return {
        "staged_history": staging.drop_arrival_columns(
            staging.deduplicate_history(staged_df)
        ),
        "current_state": staging.drop_arrival_columns(
            staging.get_latest_per_repository(staged_df)
        ),
        "repo_trend_monthly": repositories.repo_trend_monthly(
            staging.get_latest_per_month(staged_df)
        ),
    }


def detail_models(current: DataFrame, as_of: date) -> dict[str, DataFrame]:
    """Build the marts that are tested but not published."""
    return {
        "repo_latest": repositories.repo_latest(current),
        "repo_health": repositories.repo_health(current, as_of),
    }


def ranking_models(current: DataFrame, as_of: date) -> dict[str, DataFrame]:
    """Build the base and published rankings from a single sort."""
    ranking_df = repositories.popularity_ranking(current, as_of, details=True)
    return {
        "popularity_ranking": repositories.drop_detail_columns(ranking_df),
        "repo_top": repositories.repo_top(ranking_df),
    }


def summary_models(current: DataFrame, as_of: date) -> dict[str, DataFrame]:
    """Build the language, owner and topic summaries and the site KPIs."""
    return {
        "language_summary": summaries.language_summary(current, as_of),
        "owner_summary": summaries.owner_summary(current, as_of),
        "topic_summary": summaries.topic_summary(current),
        "site_kpis": summaries.site_kpis(current, as_of),
    }


def build_published_summaries(models: Models) -> dict[str, DataFrame]:
    """Build the published versions of the three summaries."""
    return {
        f"publish_{name}": summaries.to_published_summary(models[name])
        for name in SUMMARY_MODELS
    }


def build_ephemeral_models(
    staged_df: DataFrame, as_of: date, for_export: bool = False
) -> Models:
    """Build the models for one-off use. The current state and summaries are materialized eagerly, and only once.

    `for_export` skips the two unpublished marts, which allows pruning two thirds of the current state's columns.
    """
    models = build_history_models(staged_df)
    if for_export:
        current = set_aside(
            models["current_state"].select(*SUMMARY_INPUT_COLUMNS, *_RANKED_COLUMNS)
        )
    else:
        current = models["current_state"] = set_aside(models["current_state"])
        models |= detail_models(current, as_of)
    summary_dfs = summary_models(current, as_of)
    steps = [
        partial(ranking_models, current, as_of),
        *(partial(set_aside, df) for df in summary_dfs.values()),
    ]
    rankings, *materialized_dfs = run_concurrently(
        current.sparkSession, lambda step: step(), steps
    )
    models |= rankings | dict(zip(summary_dfs, materialized_dfs))
    return models | build_published_summaries(models)
