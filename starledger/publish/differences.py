"""Record-level diff between two builds, for review before a release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, nullif, struct, when

from starledger.operators.aggregates import union_by_name
from starledger.publish.datasets import Dataset, Datasets
from starledger.publish.site import Build

# Key columns used to match records across builds.
RECORD_KEYS = {
    "site_kpis": (),
    "repo_top": ("repo_full_name",),
    "repo_trend_monthly": ("snapshot_month", "repo_full_name"),
    "owner_summary": ("owner_group",),
    "language_summary": ("language",),
    "topic_summary": ("topic",),
}


def compare_builds(old_build: Build, new_build: Build, datasets: Datasets) -> DataFrame:
    """Return one row per `dataset` and `row_key` whose published text differs between the builds.

    `change_kind` is 'added', 'removed' or 'changed'. For changed records, `changed_columns` is a comma-separated
    list of the columns that differ. `old_stars` and `new_stars` indicate the impact of the change.
    """
    return union_by_name(
        _compare_dataset(old_build, new_build, dataset) for dataset in datasets.values()
    )


def _compare_dataset(old_build: Build, new_build: Build, dataset: Dataset) -> DataFrame:
    def read_keyed_records(build: Build, side: str) -> DataFrame:
        row_key = concat_ws(" ", *RECORD_KEYS[dataset.name])
        return build.texts(dataset).select(
            row_key.alias("row_key"), struct(*dataset.columns).alias(side)
        )

    def get_star_count(record: Column) -> Column:
        return record[
            "total_stars" if "total_stars" in dataset.columns else "stargazers_count"
        ].cast("bigint")

    before, after = col("before"), col("after")
    changed_columns = concat_ws(
        ",", *(when(before[name] != after[name], name) for name in dataset.columns)
    )
    # Union and aggregate instead of joining: a keyless dataset has a constant key, which causes a nested loop join.
    return (
        union_by_name(
            [
                read_keyed_records(old_build, "before"),
                read_keyed_records(new_build, "after"),
            ]
        )
        .groupBy("row_key")
        .agg(F.max(before).alias("before"), F.max(after).alias("after"))
        .filter(~before.eqNullSafe(after))
        .select(
            lit(dataset.name).alias("dataset"),
            "row_key",
            when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            nullif(changed_columns, lit("")).alias("changed_columns"),
            get_star_count(before).alias("old_stars"),
            get_star_count(after).alias("new_stars"),
        )
    )
