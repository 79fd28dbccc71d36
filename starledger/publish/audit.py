"""Checks that a build must pass before promotion, as column expressions over its build record and manifest.

The same expressions validate a single export and audit the stored records of any number of builds.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    concat,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from starledger.functions import typed_literal, is_true, let_binding
from starledger.publish.datasets import DATASET_FILES
from starledger.publish.manifests import (
    CSV_CONTENT_TYPE,
    MANIFEST_FILE,
    BUILD_META_FILE,
)

KIB = 1024
MIB = 1024 * KIB


@dataclass(frozen=True)
class VolumeLimits:
    """Maximum row count and byte size per file, and maximum total byte size per build."""

    rows: Mapping[str, int] = field(default_factory=dict)
    sizes: Mapping[str, int] = field(default_factory=dict)
    total_size: int | None = None


@dataclass(frozen=True)
class GrowthLimits:
    """Thresholds for growth between builds. A violation must exceed both the ratio and the absolute allowance."""

    ratio: int = 2
    size_allowance: int = 256 * KIB
    row_allowance: int = 1_000


NO_VOLUME_LIMITS = VolumeLimits()

# Sized so the static site can load the data in a browser. Exceeding a limit fails the build; nothing is truncated.
SITE_VOLUME_LIMITS = VolumeLimits(
    rows={
        "site_kpis.csv": 10,
        "repo_top.csv": 5_000,
        "repo_trend_monthly.csv": 100_000,
        "owner_summary.csv": 10_000,
        "language_summary.csv": 1_000,
        "topic_summary.csv": 20_000,
    },
    sizes={
        "site_kpis.csv": 100 * KIB,
        "repo_top.csv": 5 * MIB,
        "repo_trend_monthly.csv": 15 * MIB,
        "owner_summary.csv": 2 * MIB,
        "language_summary.csv": 1 * MIB,
        "topic_summary.csv": 3 * MIB,
        BUILD_META_FILE: 100 * KIB,
        MANIFEST_FILE: 500 * KIB,
    },
    total_size=25 * MIB,
)
SITE_GROWTH_LIMITS = GrowthLimits()


def verdict(record: Column, files: Column) -> Column:
    """Return 'ok' if a build has a record, a manifest, passing tests and files, otherwise the first failure reason."""
    return (
        when(record.isNull(), "no_record")
        .when(files.isNull(), "no_manifest")
        .when(~is_true(record.dbt_test_passed), "tests_not_passed")
        .when(size(files) == 0, "no_files")
        .otherwise("ok")
    )


def total_size(files: Column) -> Column:
    """Return the total size in bytes of all manifest entries."""
    return aggregate(array_compact(files.size_bytes), lit(0).cast("bigint"), try_add)


def check_volume_limits(
    files: Column, volume_limits: VolumeLimits, fail_on_empty: bool
) -> Column:
    """Return an array of (`path`, `problem`, `actual`, `cap`) for exceeded limits and, optionally, empty datasets."""
    row_limits, size_limits = (
        typed_literal(dict(limits), "map<string, bigint>")
        for limits in (volume_limits.rows, volume_limits.sizes)
    )

    def build_violation(
        path: Column, problem: str, actual: Column, limit: Column
    ) -> Column:
        return struct(
            path.alias("path"),
            lit(problem).alias("problem"),
            actual.alias("actual"),
            limit.cast("bigint").alias("cap"),
        )

    def check_limit(
        path: Column, problem: str, actual: Column, limit: Column
    ) -> Column:
        return when(actual > limit, build_violation(path, problem, actual, limit))

    def check_entry(entry: Column) -> Column:
        is_empty = (
            lit(fail_on_empty)
            & entry.path.isin(*DATASET_FILES)
            & (entry.row_count == 0)
        )
        return array(
            check_limit(entry.path, "rows", entry.row_count, row_limits[entry.path]),
            check_limit(entry.path, "bytes", entry.size_bytes, size_limits[entry.path]),
            when(
                is_empty,
                build_violation(entry.path, "empty", entry.row_count, lit(None)),
            ),
        )

    total_size_violation = check_limit(
        lit(""), "total", total_size(files), lit(volume_limits.total_size)
    )
    return array_compact(
        concat(flatten(transform(files, check_entry)), array(total_size_violation))
    )


def filter_dataset_entries(files: Column) -> Column:
    """Return a manifest's CSV entries. Only these are compared between builds, since the others always differ."""
    return F.filter(files, lambda entry: entry.content_type == CSV_CONTENT_TYPE)


def check_growth_limits(
    old_files: Column, new_files: Column, limits: GrowthLimits
) -> Column:
    """Return an array of (`path`, `measure`, `old_value`, `new_value`) for datasets that exceed the growth limits."""

    def check_growth(
        pair: Column, measure: str, field_name: str, allowance: int
    ) -> Column:
        before = pair.old[field_name]
        after = pair.new[field_name]
        exceeds_limit = (
            (before > 0)
            & (after > try_multiply(before, lit(limits.ratio)))
            & (after - before > allowance)
        )
        return when(
            exceeds_limit,
            struct(
                pair.new.path.alias("path"),
                lit(measure).alias("measure"),
                before.alias("old_value"),
                after.alias("new_value"),
            ),
        )

    def check_pair(pair: Column) -> Column:
        return array(
            check_growth(pair, "bytes", "size_bytes", limits.size_allowance),
            check_growth(pair, "rows", "row_count", limits.row_allowance),
        )

    return array_compact(
        flatten(transform(_pair_entries_by_path(old_files, new_files), check_pair))
    )


def count_changed_datasets(old_files: Column, new_files: Column) -> Column:
    """Count the datasets added, removed or modified between two builds."""
    # A path in both arrays starts out counted twice. Subtract so it counts once if changed and not at all otherwise.
    return aggregate(
        _pair_entries_by_path(old_files, new_files),
        (array_size(old_files) + array_size(new_files)).cast("bigint"),
        lambda acc, pair: acc - when(pair.old.eqNullSafe(pair.new), 2).otherwise(1),
    )


def _pair_entries_by_path(old_files: Column, new_files: Column) -> Column:
    """Inner join two manifest arrays on path, returning (`old`, `new`) structs.

    Paths are unique within each array, so sorting the combined entries makes matching ones adjacent.
    """

    def tag_with_side(entries: Column, side: int) -> Column:
        return transform(
            entries,
            lambda entry: struct(
                entry.path.alias("path"), lit(side).alias("side"), entry.alias("entry")
            ),
        )

    def pair_if_same_path(left: Column, right: Column) -> Column:
        return when(
            left.path == right.path,
            struct(left.entry.alias("old"), right.entry.alias("new")),
        )

    def pair_adjacent(merged: Column) -> Column:
        return array_compact(
            zip_with(merged, F.slice(merged, 2, array_size(merged)), pair_if_same_path)
        )

    return let_binding(
        sort_array(concat(tag_with_side(old_files, 0), tag_with_side(new_files, 1))),
        pair_adjacent,
    )
