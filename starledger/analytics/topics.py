"""Topic co-occurrence graph: pair statistics, centrality and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    md5,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    try_divide,
)

from starledger.operators import graphs
from starledger.operators.joins import skew_aware_join
from starledger.sources.scratch import Workspace, set_aside

# Code hosts allow about 20 topics. Lists above this threshold still produce all pairs, but are split across tasks.
LONG_TOPIC_LIST_THRESHOLD = 100

_MEASURES = ("repo_count", "total_stars")


def aggregate_topic_sets(current_df: DataFrame) -> DataFrame:
    """Aggregate repository and star counts per distinct sorted set of `topics`, materialized for reuse."""
    topic_set = sort_array(array_distinct("topics")).alias("topics")
    return set_aside(
        current_df.groupBy(topic_set).agg(
            count("*").alias("repo_count"),
            F.sum("stargazers_count").alias("total_stars"),
        )
    )


def aggregate_topic_totals(topic_sets_df: DataFrame) -> DataFrame:
    """Aggregate repository and star counts per `topic`."""
    return _sum_measures_by(
        topic_sets_df.withColumn("topic", explode("topics")), "topic"
    )


def aggregate_topic_pairs(topic_sets_df: DataFrame) -> DataFrame:
    """Aggregate repository and star counts per co-occurring pair, with `topic_a` < `topic_b`.

    Pairs are generated within each array to avoid a self-join, and each distinct topic set is exploded only once.
    """
    size, start = F.size("topics"), col("start")
    short_lists_df = topic_sets_df.filter(size <= LONG_TOPIC_LIST_THRESHOLD).withColumn(
        "start", lit(1)
    )
    # Split long lists into chunks and repartition them to avoid skew. Each chunk is paired with the rest of its list.
    chunks_df = topic_sets_df.filter(size > LONG_TOPIC_LIST_THRESHOLD).withColumn(
        "start", explode(sequence(lit(1), size, lit(LONG_TOPIC_LIST_THRESHOLD)))
    )
    pairs_df = (
        short_lists_df.union(
            chunks_df.repartition(
                topic_sets_df.sparkSession.sparkContext.defaultParallelism
            )
        )
        .select(
            "*",
            posexplode(F.slice("topics", start, LONG_TOPIC_LIST_THRESHOLD)).alias(
                "index", "topic_a"
            ),
        )
        .withColumn(
            "topic_b", explode(F.slice("topics", start + col("index") + 1, size))
        )
    )
    return _sum_measures_by(pairs_df, "topic_a", "topic_b")


def compute_cooccurrence(current_df: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift for every pair of topics that share a repository."""
    topic_sets_df = aggregate_topic_sets(current_df)
    topic_counts_df = aggregate_topic_totals(topic_sets_df).select(
        "topic", col("repo_count").cast("double")
    )
    pairs_df = skew_aware_join(
        aggregate_topic_pairs(topic_sets_df),
        topic_counts_df.toDF("topic_a", "uses_a"),
        "topic_a",
    )
    pairs_df = skew_aware_join(
        pairs_df, topic_counts_df.toDF("topic_b", "uses_b"), "topic_b"
    )
    pair_count = col("repo_count")
    count_a = col("uses_a")
    count_b = col("uses_b")
    total_repos = topic_sets_df.agg(F.sum("repo_count").cast("double")).scalar()
    return pairs_df.select(
        "topic_a",
        "topic_b",
        *_MEASURES,
        (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
        (pair_count * total_repos / (count_a * count_b)).alias("lift"),
    )


def centrality(current_df: DataFrame) -> DataFrame:
    """Compute each topic's degree and PageRank, weighting edges by the number of shared repositories."""
    topic_sets_df = aggregate_topic_sets(current_df)
    nodes_df = aggregate_topic_totals(topic_sets_df).select(col("topic").alias("node"))
    return graphs.page_rank(nodes_df, _build_edges(topic_sets_df)).toDF(
        "topic", "neighbor_count", "centrality"
    )


def detect_themes(current_df: DataFrame) -> DataFrame:
    """Assign each topic to a theme (a community named after its most frequent topic) and add theme-level totals.

    A repository counts once in every theme in which it has a topic, so the shares can add up to more than 1.
    """
    topic_sets_df = aggregate_topic_sets(current_df)
    communities_df = graphs.detect_communities(
        _build_edges(topic_sets_df)
    ).withColumnRenamed("node", "topic")
    members_df = set_aside(
        aggregate_topic_totals(topic_sets_df)
        .join(communities_df, "topic", "left")
        .withColumn("community", coalesce("community", "topic"))
    )
    exploded_df = topic_sets_df.select(
        md5(to_json("topics")).alias("set_id"),
        *_MEASURES,
        explode("topics").alias("topic"),
    )
    with Workspace(current_df.sparkSession):
        set_communities_df = (
            exploded_df.join(members_df.select("topic", "community"), "topic")
            .drop("topic")
            .distinct()
        )
        community_totals_df = set_aside(
            _sum_measures_by(set_communities_df, "community")
        )
    theme_totals_df = community_totals_df.toDF(
        "community", "theme_repo_count", "theme_total_stars"
    )
    theme_names_df = members_df.groupBy("community").agg(
        F.min(struct(-col("repo_count"), "topic")).topic.alias("theme"),
        count("*").alias("theme_topic_count"),
    )
    return skew_aware_join(
        members_df, theme_names_df.join(theme_totals_df, "community"), "community"
    ).select(
        "topic",
        "repo_count",
        "theme",
        "theme_topic_count",
        "theme_repo_count",
        "theme_total_stars",
        try_divide(
            "theme_total_stars", topic_sets_df.agg(F.sum("total_stars")).scalar()
        ).alias("theme_star_share"),
    )


def _build_edges(topic_sets_df: DataFrame) -> DataFrame:
    directions = (("topic_a", "topic_b"), ("topic_b", "topic_a"))
    bidirectional_edges = array(
        *(
            struct(col(src).alias("source"), col(dst).alias("target"))
            for src, dst in directions
        )
    )
    return aggregate_topic_pairs(topic_sets_df).select(
        inline(bidirectional_edges), col("repo_count").alias("weight")
    )


def _sum_measures_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _MEASURES))
