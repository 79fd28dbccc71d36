"""Test the ML models for holdout accuracy, data leakage and handling of insufficient training data."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from starledger.learning import queries
from tests.builders import at, read_rows, snapshot
from tests.support import collect_sorted_rows, run_reference_sql


@pytest.fixture(scope="module")
def months(data_dir):
    """Return the sample dataset's monthly rows, keyed by month and then by repository name."""
    by_month = {}
    for row in run_reference_sql(data_dir, "monthly_rows"):
        by_month.setdefault(row["snapshot_month"], {})[row["meta_full_name"]] = row
    return by_month


@pytest.fixture(scope="module")
def current(months):
    return {
        name: row for month in sorted(months) for name, row in months[month].items()
    }


def test_star_forecast_beats_last_value_baseline(spark, data_dir, months):
    march = months[date(2026, 3, 1)]
    april = months[date(2026, 4, 1)]
    rows = collect_sorted_rows(queries.star_growth_forecast(spark, data_dir))
    assert [(name, baseline, actual) for name, baseline, _, actual in rows] == sorted(
        (name, row["stargazers_count"], april.get(name, {}).get("stargazers_count"))
        for name, row in march.items()
    )
    assert min(row[2] for row in rows) >= 0
    baseline, predicted, actual = np.array(
        [row[1:] for row in rows if row[3] is not None]
    ).T
    assert (
        np.log1p(abs(predicted - actual)).mean()
        <= 0.9 * np.log1p(abs(baseline - actual)).mean()
    )


def test_dormancy_prediction_meets_auc_and_brier_score_thresholds(
    spark, data_dir, months
):
    january = months[date(2026, 1, 1)]
    april = months[date(2026, 4, 1)]
    expected_labels = dict.fromkeys(january) | {
        name: april[name]["pushed_at"] is None
        or april[name]["pushed_at"] <= january[name]["meta_fetched_at"]
        for name in january.keys() & april.keys()
    }
    rows = collect_sorted_rows(queries.dormancy_prediction(spark, data_dir))
    assert {name: label for name, _, label in rows} == expected_labels
    assert all(0 <= row[1] <= 1 for row in rows)
    probabilities, labels = np.array(
        [row[1:] for row in rows if row[2] is not None], dtype=float
    ).T
    roc_auc = (
        np.sign(probabilities[labels == 1][:, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2
    assert roc_auc >= 0.88
    assert ((probabilities - labels) ** 2).mean() <= 0.14


@pytest.mark.parametrize(
    ("query", "cutoff", "guess"),
    [
        (queries.star_growth_forecast, "2026-04-01", "predicted_stars"),
        (queries.dormancy_prediction, "2026-02-01", "dormant_probability"),
    ],
)
def test_future_rows_do_not_leak_into_predictions(
    spark, data_dir, tables, query, cutoff, guess
):
    rows_before_cutoff = [
        row
        for row in read_rows(data_dir, "repo_snapshots")
        if (row["meta_fetched_at"] or at(cutoff)) < at(cutoff)
    ]
    with_future_df = query(spark, data_dir)
    without_future_df = query(spark, tables(repo_snapshots=rows_before_cutoff[::-1]))
    assert collect_sorted_rows(
        with_future_df, "repo_full_name", guess
    ) == collect_sorted_rows(without_future_df, "repo_full_name", guess)


def test_language_inference_beats_majority_class_baseline(
    spark, data_dir, months, current
):
    repos_before_cutoff = {
        name
        for month, rows in months.items()
        if month < date(2026, 1, 1)
        for name in rows
    }
    training_labels = {
        name: row["language"]
        for name, row in current.items()
        if row["language"] and name in repos_before_cutoff
    }
    rows = collect_sorted_rows(queries.language_inference(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (name, row["language"] or None)
        for name, row in current.items()
        if row["topics"] and name not in training_labels
    )
    assert {row[2] for row in rows} <= set(training_labels.values())
    topic_predictions = {
        (tuple(current[name]["topics"]), predicted) for name, _, predicted in rows
    }
    assert len(topic_predictions) == len(dict(topic_predictions))
    majority_class = Counter(training_labels.values()).most_common(1)[0][0]
    assert (
        np.mean(
            [
                (actual == predicted) - (actual == majority_class)
                for _, actual, predicted in rows
                if actual
            ]
        )
        >= 0.1
    )


def test_segments_have_low_inertia_and_converge(spark, data_dir, current):
    names, segments = map(
        np.array, zip(*collect_sorted_rows(queries.repo_segments(spark, data_dir)))
    )
    assert list(names) == sorted(
        name for name, row in current.items() if row["pushed_at"]
    )
    assert set(segments) == set(range(1, 7))
    feature_columns = (
        "stargazers_count",
        "forks_count",
        "open_issues_count",
        "days_since_push",
    )
    features = np.log1p(
        [
            [max(current[name][column], 0) for column in feature_columns]
            for name in names
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(1, 7)]
    )
    assert ((features - centroids[segments - 1]) ** 2).sum() <= 0.24 * (
        features**2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == segments - 1
    ).mean() >= 0.95


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.star_growth_forecast, (3, 3, None)),
        (queries.dormancy_prediction, (0.5, None)),
        (queries.language_inference, (None, None)),
        (queries.repo_segments, (1,)),
    ],
)
def test_handles_insufficient_training_data(spark, tables, query, expected):
    rows = [
        snapshot(name, fetched_at, 3, topics=["x"], pushed_at=at("2026-01-01"))
        for name in ("a/a", "a/twin")
        for fetched_at in ("2026-01-15", "2026-03-15")
    ]
    assert collect_sorted_rows(query(spark, tables(repo_snapshots=rows))) == [
        ("a/a", *expected),
        ("a/twin", *expected),
    ]
    assert collect_sorted_rows(query(spark, tables())) == []
