"""Predict a repository's language from its topics by weighted voting."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    lit,
    md5,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
)

from starledger.models.staging import get_latest_per_repository
from starledger.operators.joins import skew_aware_join
from starledger.sources.scratch import set_aside

# Pseudo-count added to each topic's repository total to down-weight rare topics.
_VOTE_SMOOTHING = 2

# Votes are scaled to integers so that scores do not depend on summation order.
_VOTES_PER_TOPIC = 1_000_000


def infer_languages(staged_snapshots: DataFrame, known_before: date) -> DataFrame:
    """Return `predicted_language` for every repository that has topics and is not in the training set.

    The model is trained on repositories that have a language and were first fetched before `known_before`.
    Newer repositories keep their actual language in `known_language`, which can be used to measure accuracy.
    """
    first_fetches = staged_snapshots.groupBy("meta_full_name").agg(
        F.min("meta_fetched_at").alias("first_fetched_at")
    )
    is_training = (col("language") != "") & (
        col("first_fetched_at") < datetime.combine(known_before, time(), UTC)
    )
    repositories = set_aside(
        get_latest_per_repository(staged_snapshots)
        .join(first_fetches, "meta_full_name")
        .select(
            "meta_full_name",
            "language",
            sort_array(array_distinct("topics")).alias("topics"),
            is_training.alias("is_training"),
        )
    )
    training_set = repositories.filter("is_training")
    inference_set = repositories.filter(~col("is_training") & (size("topics") > 0))
    inference_set = inference_set.withColumn("set_id", md5(to_json("topics")))

    exploded_topics = inference_set.select(
        "set_id", explode("topics").alias("topic")
    ).distinct()
    predictions = (
        skew_aware_join(exploded_topics, compute_topic_votes(training_set), "topic")
        .groupBy("set_id", "language")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("set_id")
        .agg(F.min(struct(-col("votes"), "language")).language.alias("elected"))
    )
    most_common_language = (
        training_set.groupBy("language")
        .count()
        .agg(F.min(struct(-col("count"), "language")).language)
        .scalar()
    )
    return skew_aware_join(inference_set, predictions, "set_id", "left").select(
        col("meta_full_name").alias("repo_full_name"),
        nullif("language", lit("")).alias("known_language"),
        coalesce("elected", most_common_language).alias("predicted_language"),
    )


def compute_topic_votes(training_set: DataFrame) -> DataFrame:
    """Compute the model weights: `votes` per topic and language, proportional to the language's share of the topic."""
    pair_counts = (
        training_set.select("language", explode("topics").alias("topic"))
        .groupBy("topic", "language")
        .count()
    )
    topic_totals = pair_counts.groupBy("topic").agg(F.sum("count").alias("total"))
    votes = floor(col("count") / (col("total") + _VOTE_SMOOTHING) * _VOTES_PER_TOPIC)
    return pair_counts.join(topic_totals, "topic").select(
        "topic", "language", votes.alias("votes")
    )
