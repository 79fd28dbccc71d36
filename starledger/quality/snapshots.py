"""Checks on raw tables, before any filtering or deduplication. Each check evaluates all its rules in one scan."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    lit,
    regexp_replace,
    size,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from starledger.functions.times import format_time, utc_date, utc_month
from starledger.models.staging import ENTITY

ACCEPTED_VALUES = {
    "meta_entity": (ENTITY,),
    "visibility": ("public", "private", "internal"),
}


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count nulls per column, along with empty strings and arrays, which can mask missing values."""

    def profile_column(name: str, spark_type: str) -> Column:
        if spark_type == "string":
            empty_count = count_if(col(name) == "")
        elif spark_type.startswith("array"):
            empty_count = count_if(size(name) == 0)
        else:
            empty_count = lit(0)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("filled"),
            empty_count.alias("empty_count"),
        )

    profiles = array(
        *(profile_column(name, spark_type) for name, spark_type in df.dtypes)
    )
    null_count = col("row_count") - col("filled")
    return (
        df.agg(count("*").alias("row_count"), profiles.alias("profiles"))
        .select("row_count", inline("profiles"))
        .select(
            "column_name",
            "row_count",
            null_count.alias("null_count"),
            col("empty_count").cast("bigint"),
            (null_count == 0).alias("passed"),
        )
    )


def find_duplicate_keys(snapshots_df: DataFrame) -> DataFrame:
    """Find duplicate snapshot ids, (repository, fetch time) keys and (repository, month) keys.

    Keys are shuffled as (name, number) pairs; only the duplicates are formatted as strings.
    """

    def build_key(key_name: str, name: Column, number: Column) -> Column:
        return struct(
            lit(key_name).alias("key_name"), name.alias("name"), number.alias("number")
        )

    name, number = col("name"), col("number")
    keys = array(
        build_key("snapshot", lit(""), col("snapshot_id")),
        build_key("fetch", col("meta_full_name"), unix_micros("meta_fetched_at")),
        build_key(
            "month", col("meta_full_name"), unix_date(utc_month("meta_fetched_at"))
        ),
    )
    month = regexp_replace(
        date_from_unix_date(number.cast("int")).cast("string"), r"-01\z", ""
    )
    key_text = (
        when(
            col("key_name") == "fetch",
            concat_ws(
                "@", name, format_time(timestamp_micros(number), always_fraction=True)
            ),
        )
        .when(col("key_name") == "month", concat_ws("@", name, month))
        .otherwise(number.cast("string"))
    )
    return (
        snapshots_df.select(inline(keys))
        .dropna()
        .groupBy("key_name", "name", "number")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
        .select("key_name", key_text.alias("key_text"), "row_count")
    )


def find_unaccepted_values(
    snapshots_df: DataFrame, accepted: Mapping[str, Sequence[str]] = ACCEPTED_VALUES
) -> DataFrame:
    """Return each value that is not accepted for its column, with its row count and distinct repository count."""
    violations = (
        struct(
            lit(name).alias("column_name"),
            when(~col(name).isin(*values), col(name)).alias("bad_value"),
        )
        for name, values in accepted.items()
    )
    return (
        snapshots_df.select("meta_full_name", inline(array(*violations)))
        .dropna(subset="bad_value")
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("meta_full_name").alias("repo_count"),
        )
    )


def build_snapshot_rules(as_of: date) -> dict[str, Column]:
    """Return the conditions every snapshot must meet: no future timestamps, and run month equal to fetch month."""
    return {
        "fetch_not_future": utc_date("meta_fetched_at") <= as_of,
        "push_not_future": utc_date("pushed_at") <= as_of,
        "run_month_matches": col("meta_run_date")
        == utc_month("meta_fetched_at").cast("string"),
    }


def find_expression_violations(
    df: DataFrame, rules: Mapping[str, Column], output_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct `output_cols` and `rule_name` wherever a rule evaluates to false. A null result passes."""
    violated_rules = array(
        *(when(~condition, name) for name, condition in rules.items())
    )
    return (
        df.select(*output_cols, explode(violated_rules).alias("rule_name"))
        .dropna(subset="rule_name")
        .distinct()
    )
