"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    substring_index,
    when,
)

from starledger.functions.metrics import (
    language_or_unknown,
    owner_group,
    topics_or_placeholder,
)
from starledger.models.staging import MONTH_COLUMN

# 2^14 registers take 8 to 16 KiB and have a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
_SKETCH_DIMENSIONS = ("repo", "owner", "topic")

QUANTILES = {"p50_stars": 0.5, "p90_stars": 0.9, "p99_stars": 0.99}


def build_monthly_sketches(staged_df: DataFrame) -> DataFrame:
    """Return one row per month with HyperLogLog sketches of its repositories, owner groups and topics."""
    is_first_topic = col("index") == 0
    dimension_values = {
        "repo": when(is_first_topic, col("meta_full_name")),
        "owner": when(is_first_topic, owner_group()),
        "topic": col("topic"),
    }
    # Prefix every value, because HLL sketches ignore empty strings and those must be counted here.
    sketch_aggs = (
        hll_sketch_agg(
            concat(lit("="), dimension_values[name]), _HLL_LG_CONFIG_K
        ).alias(f"{name}_sketch")
        for name in _SKETCH_DIMENSIONS
    )
    exploded_df = staged_df.select(
        "*", posexplode(topics_or_placeholder()).alias("index", "topic")
    )
    return exploded_df.groupBy(MONTH_COLUMN).agg(*sketch_aggs)


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall ('all') by merging the monthly sketches."""
    date_str = col(MONTH_COLUMN).cast("string")
    periods = array(
        substring_index(date_str, "-", 2), substring_index(date_str, "-", 1), lit("all")
    )
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
                    f"{name}_count"
                )
                for name in _SKETCH_DIMENSIONS
            )
        )
    )


def estimate_star_quantiles(
    monthly_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate star quantiles per month and language, each within `rank_error * group size` of its exact rank."""
    percentiles = percentile_approx(
        "stargazers_count", list(QUANTILES.values()), ceil(1 / rank_error)
    )
    return monthly_df.groupBy(
        col(MONTH_COLUMN).alias("snapshot_month"),
        language_or_unknown().alias("language"),
    ).agg(
        count("*").alias("repo_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_topics(
    monthly_df: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return every topic with at least `share` of all occurrences, and none with less than `share - 2 * error`.

    Counts are off by at most `error` times the total number of occurrences. The long tail is never shuffled.
    """
    if not 0 < 2 * error < share:
        raise ValueError("the error must be positive and less than half the share")
    # A frequent-items sketch that tracks n items has a count error of at most 2.625 / n of the total.
    k = ceil(1 / (share - 2 * error))
    max_items_tracked = ceil(3 / error)
    top_topics = expr(f"approx_top_k(topic, {k}, {max(k, max_items_tracked)})")
    return (
        monthly_df.select(explode(topics_or_placeholder()).alias("topic"))
        .agg(top_topics.alias("leaders"), count("*").alias("total_occurrences"))
        .select(
            inline("leaders").alias("topic", "estimated_count"), "total_occurrences"
        )
        .filter(col("estimated_count") >= col("total_occurrences") * (share - error))
    )
