"""Test the warehouse models on a dataset small enough to verify by hand."""

from datetime import date

import pytest

from starledger.models.history import SnapshotHistory
from starledger.models.staging import stage
from starledger.models.warehouse import Warehouse, describe, register_views
from tests.builders import at, make_df, snapshot
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

AS_OF = date(2026, 4, 20)


def make_ruby_snapshot(name, fetched_at, stars, forks, topics, pushed_at, **overrides):
    counts = {"forks_count": forks, "watchers_count": stars}
    return snapshot(
        name,
        fetched_at,
        stars,
        language="Ruby",
        topics=topics,
        organization_login="acme",
        pushed_at=at(pushed_at),
        **counts,
        **overrides,
    )


@pytest.fixture(scope="module")
def staged(spark):
    rows = [
        make_ruby_snapshot(
            "acme/a", "2026-04-20", 1644, 150, ["etl", "sql", "etl"], "2026-03-21"
        ),
        make_ruby_snapshot("acme/a", "2026-03-28", 1500, 140, ["etl"], "2026-03-20"),
        make_ruby_snapshot("acme/a", "2026-04-02", 1600, 145, ["etl"], "2026-03-21"),
        make_ruby_snapshot(
            "acme/b", "2026-04-18", 755, 44, ["sql"], "2026-01-19", archived=True
        ),
        snapshot("solo/d", "2026-04-19", language="Go", pushed_at=at("2026-01-20")),
        snapshot("solo/c", "2026-03-29"),
        snapshot("solo/e", "2026-04-19", 9, meta_entity="user"),
        snapshot("solo/f", None, 9),
    ]
    return stage(make_df(spark, "repo_snapshots", rows))


@pytest.fixture(scope="module")
def warehouse(spark, staged, tmp_path_factory):
    warehouse = Warehouse(spark, f"{tmp_path_factory.mktemp('models')}/warehouse")
    warehouse.build(staged, AS_OF)
    return warehouse


@pytest.fixture(scope="module")
def models(warehouse):
    return warehouse.tables()


def test_popularity_rank_orders_by_score_then_name(models):
    assert collect_sorted_rows(
        models["repo_top"], "popularity_rank", "repo_full_name", "repo_popularity_score"
    ) == [
        (1, "acme/a", 6.689),
        (2, "acme/b", 5.7816),
        (3, "solo/c", 0),
        (4, "solo/d", 0),
    ]


def test_freshness_is_relative_to_as_of_date(models):
    assert collect_sorted_rows(
        models["repo_health"], "meta_repo", "days_since_push", "freshness_bucket"
    ) == [
        ("a", 30, "active"),
        ("b", 91, "stale"),
        ("c", None, "unknown"),
        ("d", 90, "warm"),
    ]


def test_language_summary_uses_upper_median(models):
    assert collect_sorted_rows(
        models["language_summary"],
        "language",
        "avg_stars",
        "median_stars",
        "stale_repo_count",
    ) == [
        ("Go", 0, 0, 0),
        ("Ruby", 1199.5, 1644, 1),
        ("Unknown", 0, 0, 0),
    ]


def test_duplicate_topic_counts_twice_except_in_distinct_repo_count(models):
    assert collect_sorted_rows(
        models["topic_summary"], "topic", "repo_count", "repo_uniq_count", "total_stars"
    ) == [
        ("etl", 2, 1, 3288),
        ("no_topic", 2, 2, 0),
        ("sql", 2, 2, 2399),
    ]


def test_site_kpi_totals(models):
    assert collect_sorted_rows(models["site_kpis"]) == [
        (AS_OF, at("2026-04-20"), 4, 2, 3, 3, 2399, 194, 1, 1)
    ]


def test_models_can_be_queried_as_views(spark, models):
    register_views(models, prefix="worked_")
    monthly_stars_df = spark.sql(
        "SELECT month(snapshot_month), sum(stargazers_count) FROM worked_repo_trend_monthly GROUP BY 1"
    )
    assert collect_sorted_rows(monthly_stars_df) == [(3, 1500), (4, 2399)]
    assert len(models) == 14


def test_history_is_partitioned_by_month(models):
    partitions = {path.split("/")[-2] for path in models["staged_history"].inputFiles()}
    assert partitions == {
        "meta_snapshot_month=2026-03-01",
        "meta_snapshot_month=2026-04-01",
    }


def test_build_is_atomic_and_idempotent(warehouse, staged, stopped_at):
    initial_summary = collect_sorted_rows(describe(warehouse.tables(), "model"))
    with stopped_at("warehouse"):
        warehouse.build(staged.limit(1), AS_OF)
    assert collect_sorted_rows(describe(warehouse.tables(), "model")) == initial_summary
    assert (
        collect_sorted_rows(describe(warehouse.build(staged, AS_OF), "model"))
        == initial_summary
    )


def test_incremental_update_matches_full_build(spark, staged, models, tmp_path):
    history = SnapshotHistory(spark, f"{tmp_path}/history")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    history.load(staged.filter(staged.meta_fetched_at < at("2026-04-19")))
    initial_models = warehouse.update(history, AS_OF)
    history.load(staged)
    updated_models = warehouse.update(history, AS_OF)
    assert updated_models.keys() == models.keys()
    for name, expected_df in models.items():
        assert_same_rows(updated_models[name], expected_df)
    assert_same_rows(
        describe(warehouse.update(history, AS_OF, rebuild=True), "model"),
        describe(models, "model"),
    )
    assert initial_models["staged_history"].count() == 4
    assert "Exchange" not in get_executed_plan(history.resolved())
    assert not list(tmp_path.glob("warehouse/*/staged_history"))
