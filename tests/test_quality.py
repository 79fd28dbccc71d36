"""Tests for data quality rules on models and published files, and for reconciliation of published totals."""

from datetime import date

import pytest

from starledger.defaults import AS_OF
from starledger.plans.standard import STANDARD_DATASETS, STANDARD_RULES
from starledger.publish.queries import declared_datasets
from starledger.quality import queries
from starledger.quality.rules import Rule, failed_rules, find_failing_values, run_rules
from tests import brute_force
from tests.builders import make_df, read_rows
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def staged_dir(data_dir, tables):
    """The sample build folders plus synthetic ones with deliberately malformed files."""
    malformed_files = {
        "site_kpis.csv": "total_stars,repo_count\r\n1\r\n12k,2\r\n5,5",
        "owner_summary.csv": '"owner_group",repo_count,active_repo_count\n,1,2\n,01,x\n"a\nb",-1,\n',
        "repo_top.csv": "snapshot_date,popularity_rank\n2026-05-06,1\n2026-05-06,+1\n2026-02-30,0\n",
        "language_summary.csv": "",
        "repo_trend_monthly.csv": "snapshot_month\n2026-04-02",
    }
    files = [
        {"folder_id": 1, "file_name": name, "content": content}
        for name, content in malformed_files.items()
    ]
    files.append(
        {"folder_id": 2, "file_name": "site_kpis.csv", "content": "repo_count\r\n"}
    )
    return tables(export_files=read_rows(data_dir, "export_files") + files)


def test_standard_datasets_and_rules_match_declared_config(spark, data_dir):
    def normalize_rules(rules):
        return sorted(
            (str(rule), list(rule.accepted or ()), rule.bound) for rule in rules
        )

    assert declared_datasets(spark, data_dir) == STANDARD_DATASETS
    assert normalize_rules(queries.declared_rules(spark, data_dir)) == normalize_rules(
        STANDARD_RULES
    )


def test_each_rule_kind_detects_violations_and_handles_nulls(spark):
    rows = [
        {"name": "a", "low": 1, "high": 1, "day": date(2026, 5, 1)},
        {"name": "a", "low": 2, "high": 1, "day": date(2026, 5, 5)},
        {"name": "a", "low": -1, "high": 2, "day": date(2026, 5, 6)},
        {"name": ""},
        {"name": ""},
        {},
        {},
    ]
    rules = [
        Rule(1, "m", "not_null", ["name"]),
        Rule(2, "m", "unique", ["name"]),
        Rule(3, "m", "unique", ["name", "high"]),
        Rule(4, "m", "accepted_values", ["name"], accepted=["a"]),
        Rule(5, "m", "at_least", ["low"], bound=1),
        Rule(6, "m", "not_above", ["low", "high"]),
        Rule(7, "m", "not_future", ["day"]),
        Rule(8, "m", "month_start", ["day"]),
        Rule(9, "m", "unique", ["low"]),
        Rule(10, "m", "at_least", ["low"]),
        Rule(11, "m", "accepted_values", ["name"]),
    ]
    models = {"m": make_df(spark, "name string, low int, high int, day date", rows)}
    report_df = run_rules(models, rules, AS_OF)
    assert failed_rules(report_df) == {1: 2, 2: 2, 3: 1, 4: 2, 5: 1, 6: 1, 7: 1, 8: 2}
    assert collect_sorted_rows(report_df.filter("passed"), "rule_id", "failures") == [
        (9, 0),
        (10, 0),
        (11, 0),
    ]
    assert collect_sorted_rows(
        find_failing_values(models, rules, AS_OF), "rule_id", "value", "row_count"
    ) == [
        (1, "null", 2),
        (2, "", 2),
        (2, "a", 3),
        (3, "a, 1", 2),
        (4, "", 2),
        (5, "-1", 1),
        (6, "2, 1", 1),
        (7, "2026-05-06", 1),
        (8, "2026-05-05", 1),
        (8, "2026-05-06", 1),
    ]
    with pytest.raises(ValueError, match="unknown kind"):
        run_rules(models, [Rule(1, "m", "prime", ["low"])], AS_OF)


def test_rules_are_applied_per_published_file(spark, staged_dir):
    datasets = {dataset.file_name: dataset for dataset in STANDARD_DATASETS.values()}
    rules = queries.declared_rules(spark, staged_dir)
    expected = []
    for file in read_rows(staged_dir, "export_files"):
        dataset = datasets.get(file["file_name"])
        records = dataset and list(
            filter(None, brute_force.parse_typed_records(file["content"], dataset))
        )
        for rule in rules if records else ():
            is_applicable = rule.model.removeprefix("publish_") == dataset.name and set(
                rule.column_names
            ) <= set(records[0])
            if is_applicable and (
                failures := brute_force.count_rule_failures(records, rule)
            ):
                expected.append(
                    (
                        file["folder_id"],
                        rule.rule_id,
                        file["file_name"],
                        rule.rule_kind,
                        failures,
                    )
                )
    assert collect_sorted_rows(
        queries.check_published_rules(spark, staged_dir)
    ) == sorted(expected)


def test_rules_apply_to_mart_columns_outside_published_schema(spark, tables):
    files = [
        {
            "folder_id": 1,
            "file_name": "topic_summary.csv",
            "content": "topic,snapshot_at\na,\nb,noon\n",
        }
    ]
    violations_df = queries.check_published_rules(spark, tables(export_files=files))
    assert collect_sorted_rows(violations_df, "rule_kind", "failures") == [
        ("not_null", 1)
    ]


def test_summaries_are_reconciled_against_first_kpi_record(spark, staged_dir):
    files = {
        (row["folder_id"], row["file_name"]): row["content"]
        for row in read_rows(staged_dir, "export_files")
    }

    def read_int_column(folder_id, dataset, name):
        records = filter(
            None,
            brute_force.parse_csv_records(files.get((folder_id, f"{dataset}.csv"), ""))[
                1
            ],
        )
        return [
            int(record[name]) if record.get(name, "").lstrip("-").isdigit() else None
            for record in records
        ]

    expected = []
    for folder_id in {
        folder_id
        for folder_id, _ in files
        if read_int_column(folder_id, "site_kpis", "")
    }:
        for measure, repo_column in {
            "repo_count": "",
            "total_stars": "stargazers_count",
            "total_forks": "forks_count",
        }.items():
            kpi_total = read_int_column(folder_id, "site_kpis", measure)[0]
            values_by_dataset = {
                dataset: read_int_column(folder_id, dataset, measure)
                for dataset in ("owner_summary", "language_summary")
            }
            values_by_dataset["repo_top"] = [
                value if repo_column else 1
                for value in read_int_column(folder_id, "repo_top", repo_column)
            ]
            for dataset, values in values_by_dataset.items():
                dataset_total = sum(filter(None, values))
                expected.append(
                    (
                        folder_id,
                        dataset,
                        measure,
                        kpi_total,
                        dataset_total,
                        kpi_total == dataset_total,
                    )
                )
    assert collect_sorted_rows(
        queries.summary_reconciliation(spark, staged_dir)
    ) == sorted(expected)
