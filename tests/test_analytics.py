"""Tests for iterative and approximate analytics queries against exact results."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, when

from starledger.analytics import queries, sketches
from starledger.analytics.topics import LONG_TOPIC_LIST_THRESHOLD
from starledger.plain_sql import load_sql
from tests.builders import snapshot
from tests.support import (
    assert_matches_sql,
    collect_dicts,
    collect_sorted_rows,
    sql_connection,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def topic_graph(data_dir):
    """Return the sample's topics and their co-occurrence matrix (shared repositories per topic pair)."""
    topic_sets = [
        set(row["topics"]) for row in run_reference_sql(data_dir, "current_state")
    ]
    topic_index = {
        topic: position
        for position, topic in enumerate(sorted(set().union(*topic_sets)))
    }
    matrix = np.zeros((len(topic_index), len(topic_index)))
    for topics in topic_sets:
        for topic_a, topic_b in combinations(topics, 2):
            matrix[topic_index[topic_a], topic_index[topic_b]] += 1
    return list(topic_index), matrix + matrix.T


def test_centrality_matches_exact_pagerank(spark, data_dir, topic_graph):
    names, matrix = topic_graph
    n_topics = len(names)
    weighted_degree = matrix.sum(axis=0)
    transition_matrix = np.where(
        weighted_degree > 0, matrix / np.maximum(weighted_degree, 1), 1 / n_topics
    )
    exact = np.linalg.solve(
        np.eye(n_topics) - 0.85 * transition_matrix, np.full(n_topics, 0.15 / n_topics)
    )
    topics, neighbour_counts, centrality = zip(
        *collect_sorted_rows(queries.topic_centrality(spark, data_dir))
    )
    assert (list(topics), list(neighbour_counts)) == (
        names,
        (matrix > 0).sum(axis=0).tolist(),
    )
    assert centrality == pytest.approx(exact, rel=0.001)


def test_communities_have_high_modularity_and_count_each_repository_once(
    spark, data_dir, topic_graph
):
    names, matrix = topic_graph
    rows_by_topic = {
        row["topic"]: row
        for row in collect_dicts(queries.topic_communities(spark, data_dir))
    }
    assert sorted(rows_by_topic) == names
    themes = np.array([rows_by_topic[name]["theme"] for name in names])
    modularity_matrix = (
        matrix - np.outer(matrix.sum(axis=0), matrix.sum(axis=0)) / matrix.sum()
    )
    assert modularity_matrix[themes[:, None] == themes].sum() / matrix.sum() > 0.4

    repo_counts, star_totals = Counter(), Counter()
    for row in run_reference_sql(data_dir, "current_state"):
        for theme in {rows_by_topic[topic]["theme"] for topic in row["topics"]}:
            repo_counts[theme] += 1
            star_totals[theme] += row["stargazers_count"]
    for row in rows_by_topic.values():
        theme = row["theme"]
        assert (row["theme_repo_count"], row["theme_total_stars"]) == (
            repo_counts[theme],
            star_totals[theme],
        )
        assert (
            rows_by_topic[theme]["theme"] == theme
            and rows_by_topic[theme]["repo_count"] >= row["repo_count"]
        )


def test_cooccurrence_includes_all_pairs_of_long_topic_list(spark, tables):
    topics = [f"t{number}" for number in range(LONG_TOPIC_LIST_THRESHOLD + 20)]
    input_dir = tables(
        repo_snapshots=[
            snapshot("a/a", topics=topics),
            snapshot("a/b", topics=topics[:3]),
        ]
    )
    assert_matches_sql(
        queries.topic_cooccurrence(spark, input_dir),
        sql_connection(input_dir),
        load_sql("topic_cooccurrence"),
    )


def test_isolated_topics_have_uniform_centrality_and_singleton_communities(
    spark, tables
):
    input_dir = tables(
        repo_snapshots=[
            snapshot("a/a", topics=["x", "x"]),
            snapshot("a/b", topics=[""]),
            snapshot("a/c"),
        ]
    )
    assert collect_sorted_rows(queries.topic_centrality(spark, input_dir)) == [
        ("", 0, 0.5),
        ("x", 0, 0.5),
    ]
    assert collect_sorted_rows(
        queries.topic_communities(spark, input_dir), "topic", "theme"
    ) == [("", ""), ("x", "x")]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = defaultdict(lambda: (set(), set(), set()))
    for row in run_reference_sql(data_dir, "measured_snapshots"):
        for period in (
            f"{row['meta_fetched_at']:%Y-%m}",
            f"{row['meta_fetched_at']:%Y}",
            "all",
        ):
            for distinct_values, row_values in zip(
                exact[period],
                ([row["meta_full_name"]], [row["owner_group"]], row["listed_topics"]),
            ):
                distinct_values.update(row_values)
    estimates = {
        period: counts
        for period, *counts in collect_sorted_rows(
            queries.approx_monthly_distincts(spark, data_dir)
        )
    }
    assert estimates == {
        period: pytest.approx(list(map(len, sets)), rel=0.05, abs=2)
        for period, sets in exact.items()
    }


def test_empty_string_counts_as_distinct_value(spark, tables):
    input_dir = tables(repo_snapshots=[snapshot("", "2026-04-01", topics=[""])])
    assert collect_sorted_rows(queries.approx_monthly_distincts(spark, input_dir)) == [
        (period, 1, 1, 1) for period in ("2026", "2026-04", "all")
    ]


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    stars_by_group = defaultdict(list)
    for row in run_reference_sql(data_dir, "repo_trend_monthly"):
        stars_by_group[row["snapshot_month"], row["primary_language"]].append(
            row["stargazers_count"]
        )
    quantile_rows = collect_sorted_rows(queries.approx_star_quantiles(spark, data_dir))
    assert [row[:3] for row in quantile_rows] == sorted(
        (*key, len(stars)) for key, stars in stars_by_group.items()
    )
    for month, language, group_size, *estimates in quantile_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            ranks = [
                rank
                for rank, stars in enumerate(
                    sorted(stars_by_group[month, language]), start=1
                )
                if stars == estimate
            ]
            assert (
                min(abs(rank - quantile * group_size) for rank in ranks)
                <= 0.005 * group_size + 1
            )


def assert_frequency_estimates(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        topic for topic, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in estimates}
    for topic, estimate, total_occurrences in estimates:
        assert total_occurrences == total and exact_counts[topic] >= 0.004 * total
        assert abs(estimate - exact_counts[topic]) <= 0.001 * total


def test_frequent_topics_are_within_error_bound(spark, data_dir):
    exact_counts = Counter(
        topic
        for row in run_reference_sql(data_dir, "monthly_rows")
        for topic in row["listed_topics"]
    )
    assert_frequency_estimates(
        collect_sorted_rows(queries.approx_frequent_topics(spark, data_dir)),
        exact_counts,
    )


def test_frequent_topics_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = col("id")
    topic = (
        when(row_id % 200 == 0, "often")
        .when(row_id % 260 == 1, "nearly")
        .otherwise(row_id.cast("string"))
    )
    monthly_df = spark.range(200_000).select(array(topic).alias("topics"))
    exact_counts = Counter(topics[0] for topics, in collect_sorted_rows(monthly_df))
    assert_frequency_estimates(
        collect_sorted_rows(sketches.find_frequent_topics(monthly_df)), exact_counts
    )


@pytest.mark.parametrize(
    "name",
    [
        "topic_centrality",
        "topic_communities",
        "approx_monthly_distincts",
        "approx_star_quantiles",
        "approx_frequent_topics",
    ],
)
def test_empty_input_returns_no_rows(spark, tables, name):
    assert collect_sorted_rows(getattr(queries, name)(spark, tables())) == []
