"""Declarative data quality rules, evaluated with one aggregation per table plus one per unique key."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_zip,
    broadcast,
    col,
    count_if,
    dayofmonth,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from starledger.functions import all_of, typed_literal, total
from starledger.functions.times import format_time, utc_date
from starledger.operators.aggregates import union_by_name
from starledger.sources.inputs import collect_settings, create_literal_df


@dataclass(frozen=True)
class Rule:
    """A data quality rule for one model. Nulls pass every kind except `not_null`, and a null limit always passes.

    - `not_null`: the column is not null; an empty string passes.
    - `unique`: the single-column or composite key has no duplicates. Each duplicated key counts as one failure.
    - `accepted_values`: the value, cast to string, is in `accepted`.
    - `at_least`: the value is greater than or equal to `bound`.
    - `not_above`: the first column does not exceed the second.
    - `not_future`: the date is on or before the as-of date.
    - `month_start`: the date is the first day of a month.
    """

    rule_id: int
    model: str
    rule_kind: str
    column_names: Sequence[str]
    accepted: Sequence[str] | None = None
    bound: int | None = None

    def __str__(self) -> str:
        return f"{self.model}: {self.rule_kind}({', '.join(self.column_names)})"


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Load the rules from a settings table."""
    return [Rule(**row.asDict()) for row in collect_settings(rules_df)]


def findings(
    df: DataFrame,
    rules: Sequence[Rule],
    as_of: date,
    group_cols: Sequence[str] = (),
    present: Column | None = None,
) -> DataFrame:
    """Return `rule_id` and `key` for each row-level violation and each key that a `unique` rule must compare.

    Columns in `group_cols` are passed through. `present` is an optional struct of flags that indicate which columns
    exist in the row's source; rules on a missing column are skipped.
    """
    dtypes = dict(df.dtypes)
    exprs = [_finding_expr(rule, dtypes, as_of) for rule in rules]
    if present is not None:
        exprs = [
            when(all_of(present[name] for name in rule.column_names), expr)
            for rule, expr in zip(rules, exprs)
        ]
    rule_ids = typed_literal([rule.rule_id for rule in rules], "array<bigint>")
    return (
        df.select(*group_cols, posexplode(array(*exprs)).alias("_index", "key"))
        .dropna(subset="key")
        .select(*group_cols, rule_ids[col("_index")].alias("rule_id"), "key")
    )


def count_failures(
    findings_dfs: Iterable[DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of `findings` into a `failures` count per rule, omitting rules with no failures."""
    is_key = col("key") != ""
    return (
        union_by_name(findings_dfs)
        .groupBy(*group_cols, "rule_id", "key")
        .count()
        .filter(~is_key | (col("count") > 1))
        .groupBy(*group_cols, "rule_id")
        .agg(F.sum(when(is_key, 1).otherwise(col("count"))).alias("failures"))
    )


def build_rule_metadata(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's `rule_id`, `model` and `rule_kind`. Rules are configuration, so this is safe to broadcast."""
    return create_literal_df(
        spark, map(vars, rules), "rule_id bigint, model string, rule_kind string"
    )


def run_rules(
    models: Mapping[str, DataFrame], rules: Sequence[Rule], as_of: date
) -> DataFrame:
    """Return one row per rule with its `failures` count and `passed` flag. A failing rule does not stop the others."""
    if not rules:
        raise ValueError("there are no rules to run")
    unique_rules = [rule for rule in rules if rule.rule_kind == "unique"]
    row_rules_by_model = groupby(
        sorted(
            (rule for rule in rules if rule not in unique_rules), key=_get_rule_model
        ),
        _get_rule_model,
    )
    count_dfs = [
        _count_failing_rows(models[name], list(model_rules), as_of)
        for name, model_rules in row_rules_by_model
    ]
    count_dfs += [
        _find_duplicate_key_failures(models[rule.model], rule) for rule in unique_rules
    ]
    report_df = (
        union_by_name(
            [
                build_rule_metadata(count_dfs[0].sparkSession, rules),
                reduce(lambda acc, df: acc.union(df), count_dfs),
            ]
        )
        .groupBy("rule_id")
        .agg(
            F.max("model").alias("model"),
            F.max("rule_kind").alias("rule_kind"),
            total("failures").alias("failures"),
        )
    )
    return report_df.withColumn("passed", col("failures") == 0)


def failed_rules(report_df: DataFrame) -> dict[int, int]:
    """Return failure counts by rule id for use as a quality gate. The result is empty if every rule passed."""
    return dict(
        report_df.filter(~col("passed")).select("rule_id", "failures").collect()
    )


def find_failing_values(
    models: Mapping[str, DataFrame], rules: Sequence[Rule], as_of: date
) -> DataFrame:
    """Return each `value` that violates a rule, with its `row_count`, to help debug failures.

    The value is the rule's columns cast to strings and joined with commas.
    """

    def find_candidates(model_name: str) -> DataFrame:
        df = models[model_name]
        dtypes = dict(models[model_name].dtypes)
        exprs = (
            when(
                _finding_expr(rule, dtypes, as_of).isNotNull(),
                struct(
                    lit(rule.rule_id).cast("bigint").alias("rule_id"),
                    array_join(_columns_as_strings(rule, dtypes), ", ", "null").alias(
                        "value"
                    ),
                ),
            )
            for rule in rules
            if rule.model == model_name
        )
        return df.select(inline(array(*exprs))).dropna(subset="rule_id")

    counts_df = (
        union_by_name(map(find_candidates, sorted({rule.model for rule in rules})))
        .groupBy("rule_id", "value")
        .count()
    )
    return (
        counts_df.join(
            broadcast(build_rule_metadata(counts_df.sparkSession, rules)), "rule_id"
        )
        .filter((col("rule_kind") != "unique") | (col("count") > 1))
        .select(
            "rule_id", "model", "rule_kind", "value", col("count").alias("row_count")
        )
    )


def _get_rule_model(rule: Rule) -> str:
    return rule.model


def _count_failing_rows(df: DataFrame, rules: Sequence[Rule], as_of: date) -> DataFrame:
    dtypes = dict(df.dtypes)
    counts_df = df.agg(
        array(
            *(count_if(_violation_condition(rule, dtypes, as_of)) for rule in rules)
        ).alias("failures")
    )
    rule_ids = typed_literal([rule.rule_id for rule in rules], "array<bigint>")
    return counts_df.select(inline(arrays_zip(rule_ids, "failures"))).toDF(
        "rule_id", "failures"
    )


def _find_duplicate_key_failures(df: DataFrame, rule: Rule) -> DataFrame:
    key_counts_df = (
        df.filter(all_of(map(isnotnull, rule.column_names)))
        .groupBy(*rule.column_names)
        .count()
    )
    return key_counts_df.filter("count > 1").selectExpr(
        f"{rule.rule_id:d}L AS rule_id", "1L AS failures"
    )


def _columns_as_strings(rule: Rule, dtypes: Mapping[str, str]) -> Column:
    return array(
        *(
            (
                format_time(name)
                if dtypes[name] == "timestamp"
                else col(name).cast("string")
            )
            for name in rule.column_names
        )
    )


def _finding_expr(rule: Rule, dtypes: Mapping[str, str], as_of: date) -> Column:
    """Return the non-null key as JSON for a `unique` rule, '' for a row-level violation, and null otherwise."""
    if rule.rule_kind == "unique":
        return when(
            all_of(map(isnotnull, rule.column_names)),
            to_json(_columns_as_strings(rule, dtypes)),
        )
    return when(_violation_condition(rule, dtypes, as_of), "")


def _violation_condition(rule: Rule, dtypes: Mapping[str, str], as_of: date) -> Column:
    column_name = rule.column_names[0]
    value = col(column_name)
    match rule.rule_kind:
        case "not_null":
            return value.isNull()
        case "accepted_values":
            return ~array_contains(
                typed_literal(rule.accepted, "array<string>"), value.cast("string")
            )
        case "at_least":
            return value < rule.bound
        case "not_above":
            return value > col(rule.column_names[1])
        case "not_future":
            return _as_date(value, dtypes[column_name]) > as_of
        case "month_start":
            return dayofmonth(_as_date(value, dtypes[column_name])) != 1
    raise ValueError(f"rule {rule.rule_id} has the unknown kind {rule.rule_kind!r}")


def _as_date(value: Column, spark_type: str) -> Column:
    return utc_date(value) if spark_type == "timestamp" else value
