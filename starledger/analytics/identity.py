"""Repository identity resolution and attribute history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    struct,
    when,
)

from starledger.models.staging import get_latest_per_key
from starledger.operators.graphs import connected_components
from starledger.operators.joins import skew_aware_join
from starledger.operators.ordering import (
    sort_into_slices,
    with_previous_row,
    with_running_sums,
)
from starledger.sources.scratch import set_aside

TRACKED_ATTRIBUTES = ("full_name", "language", "license_name", "archived")

_REPO_NAME_COLUMN = "meta_full_name"


def build_attribute_versions(
    staged_df: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of a repository's consecutive fetches with unchanged attributes.

    Every fetch is read, so frequently polled repositories can cause heavy skew. Rows are therefore processed in
    sorted range partitions instead of a single window per repository.
    """
    fetch_key = [_REPO_NAME_COLUMN, "meta_fetched_at"]
    fetches_df = get_latest_per_key(staged_df, fetch_key).select(
        *fetch_key, *attributes
    )
    lagged_df = with_previous_row(
        sort_into_slices(fetches_df, fetch_key),
        [_REPO_NAME_COLUMN],
        attributes,
        "previous",
    )
    flagged_df = lagged_df.withColumn(
        "is_start", ~col("previous").eqNullSafe(struct(*attributes))
    )
    versioned_df = with_running_sums(
        flagged_df, [_REPO_NAME_COLUMN], {"own_version": col("is_start").cast("int")}
    )

    # Each fetch contributes to its own version. The first fetch of a version also sets the previous one's `valid_to`.
    version = col("own_version")
    fetched_at = col("meta_fetched_at")
    affected_versions = when(
        col("is_start") & (version > 1), array(version, version - 1)
    ).otherwise(array(version))
    is_own_version = col("version_no") == version
    attribute_values = when(is_own_version, struct(*attributes)).otherwise(
        col("previous")
    )
    return (
        versioned_df.withColumn(
            "version_no", explode(affected_versions.cast("array<int>"))
        )
        .groupBy(
            _REPO_NAME_COLUMN,
            "version_no",
            *(attribute_values[name].alias(name) for name in attributes)
        )
        .agg(
            F.min(fetched_at).alias("valid_from"),
            F.max(when(~is_own_version, fetched_at)).alias("valid_to"),
            count_if(is_own_version).alias("fetch_count"),
        )
    )


def build_lineage_groups(staged_df: DataFrame) -> DataFrame:
    """Group catalog names into projects using connected components over shared non-zero ids."""
    repo_name = col(_REPO_NAME_COLUMN)
    has_id = col("id") != 0
    name_ids_df = set_aside(staged_df.select(_REPO_NAME_COLUMN, "id").distinct())
    valid_ids_df = name_ids_df.filter(has_id)
    # Link each name to the smallest name with the same id, which connects them all without pairwise edges.
    min_names_df = valid_ids_df.groupBy("id").agg(F.min(repo_name).alias("target"))
    components_df = connected_components(
        skew_aware_join(valid_ids_df, min_names_df, "id").select(
            repo_name.alias("source"), "target"
        )
    )
    grouped_df = name_ids_df.join(
        components_df.withColumnRenamed("node", _REPO_NAME_COLUMN),
        _REPO_NAME_COLUMN,
        "left",
    ).select(
        _REPO_NAME_COLUMN, "id", coalesce("component", repo_name).alias("group_name")
    )
    group_sizes_df = grouped_df.groupBy("group_name").agg(
        count_distinct(repo_name).alias("name_count"),
        count_distinct(when(has_id, col("id"))).alias("id_count"),
    )
    members_df = grouped_df.select(_REPO_NAME_COLUMN, "group_name").distinct()
    return skew_aware_join(members_df, group_sizes_df, "group_name").select(
        _REPO_NAME_COLUMN, "group_name", "name_count", "id_count"
    )


def find_double_counted_repos(current_df: DataFrame) -> DataFrame:
    """Find host ids that appear under multiple names in the current state, and the resulting star overcount.

    The most recently fetched name is treated as canonical; stars under the other names are reported as surplus.
    """
    stars = col("stargazers_count")
    latest_record = F.max(struct("meta_fetched_at", _REPO_NAME_COLUMN, stars))
    return (
        current_df.filter(col("id") != 0)
        .groupBy("id")
        .agg(
            latest_record[_REPO_NAME_COLUMN].alias("repo_full_name"),
            count("*").alias("name_count"),
            latest_record.stargazers_count.alias("stargazers_count"),
            (F.sum(stars) - latest_record.stargazers_count).alias("surplus_stars"),
        )
        .filter(col("name_count") > 1)
    )
