"""Checks on the CSV datasets in staged build folders, given as rows of `folder_id`, `file_name` and `content`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    try_sum,
    when,
)

from starledger.functions import is_true
from starledger.functions.csv_text import parse_field
from starledger.publish.datasets import Dataset, Datasets, Field, parse_csv_permissive
from starledger.quality.rules import Rule, count_failures, findings, build_rule_metadata
from starledger.sources.csv_files import explode_fields

_FILE_KEY = ["folder_id", "file_name"]

# The datasets that cover every repository exactly once, and the ranking column that each KPI total is summed from.
_COMPLETE_DATASETS = ("repo_top", "owner_summary", "language_summary")
_RANKING_COLUMN_BY_TOTAL = {
    "repo_count": None,
    "total_stars": "stargazers_count",
    "total_forks": "forks_count",
}


def find_rule_failures(
    files_df: DataFrame, datasets: Datasets, rules: Sequence[Rule], as_of: date
) -> DataFrame:
    """Apply the model rules to each published file and return one row per folder and failing rule.

    Records that are not aligned with their header are ignored, and unparseable values are treated as null.
    """

    def evaluate_rules(dataset: Dataset, dataset_rules: Sequence[Rule]) -> DataFrame:
        undeclared_columns = {
            name for rule in dataset_rules for name in rule.column_names
        }.difference(dataset.columns)
        string_fields = tuple(
            Field(name, "string", is_required=False)
            for name in sorted(undeclared_columns)
        )
        dataset_files_df = files_df.filter(col("file_name") == dataset.file_name)
        records_df = parse_csv_permissive(
            dataset_files_df, Dataset(dataset.name, dataset.fields + string_fields)
        ).filter("is_aligned")
        return findings(
            records_df, dataset_rules, as_of, _FILE_KEY, present=col("in_header")
        )

    rules_by_dataset = {
        dataset: _get_dataset_rules(dataset, rules) for dataset in datasets.values()
    }
    failures_df = count_failures(
        (
            evaluate_rules(dataset, dataset_rules)
            for dataset, dataset_rules in rules_by_dataset.items()
            if dataset_rules
        ),
        _FILE_KEY,
    )
    return failures_df.join(
        broadcast(build_rule_metadata(files_df.sparkSession, rules)), "rule_id"
    ).select("folder_id", "rule_id", "file_name", "rule_kind", "failures")


def reconcile_totals(files_df: DataFrame) -> DataFrame:
    """For each folder with KPI totals, check that its ranking and summaries sum to those totals."""
    file_name = col("file_name")
    is_ranking = file_name == "repo_top.csv"
    is_kpi = file_name == "site_kpis.csv"
    source_columns = {
        measure: when(is_ranking, column).otherwise(measure)
        for measure, column in _RANKING_COLUMN_BY_TOTAL.items()
    }
    parsed_measures = {
        measure: parse_field(col(measure), "bigint") for measure in source_columns
    }
    parsed_measures["repo_count"] = when(is_ranking, 1).otherwise(
        parsed_measures["repo_count"]
    )

    def build_comparison(dataset: str, measure: str) -> Column:
        dataset_value = coalesce(
            when(file_name == f"{dataset}.csv", col(measure)), lit(0)
        )
        return struct(
            lit(dataset).alias("dataset"),
            lit(measure).alias("measure"),
            min_by(measure, when(is_kpi, col("record_no"))).alias("expected"),
            try_sum(dataset_value).alias("actual"),
        )

    relevant_df = files_df.filter(
        is_kpi | file_name.isin([f"{name}.csv" for name in _COMPLETE_DATASETS])
    )
    comparisons = array(
        *(
            build_comparison(dataset, measure)
            for dataset in _COMPLETE_DATASETS
            for measure in source_columns
        )
    )
    return (
        explode_fields(relevant_df, source_columns)
        .filter("is_aligned")
        .withColumns(parsed_measures)
        .groupBy("folder_id")
        .agg(bool_or(is_kpi).alias("has_headline"), comparisons.alias("comparisons"))
        .filter("has_headline")
        .select("folder_id", inline("comparisons"))
        .withColumn("is_equal", is_true(col("expected") == col("actual")))
    )


def _get_dataset_rules(dataset: Dataset, rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules for a dataset's model and mart. Undeclared columns have no type, so only `not_null` applies."""
    return [
        rule
        for rule in rules
        if rule.model in (dataset.name, dataset.model)
        and (
            rule.rule_kind == "not_null"
            or set(rule.column_names) <= set(dataset.columns)
        )
    ]
