"""Test the generic operators on skewed inputs spread over many partitions."""

import json
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from starledger.operators import graphs, ordering
from starledger.operators.aggregates import contains_upper_median
from starledger.operators.joins import skew_aware_join
from starledger.operators.json_objects import with_json_object
from tests import brute_force
from tests.builders import make_df
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    values,
)


@pytest.fixture
def skewed(spark, many_slices):
    """Return a skewed DataFrame in which about half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 97)
    return spark.range(3_000).select(
        "id", key.alias("key"), pmod(xxhash64("id"), lit(50)).alias("amount")
    )


def test_global_row_number_matches_window_row_number(skewed):
    order_by = [desc("amount"), "id"]
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )
    assert_same_rows(
        ordering.with_global_row_number(skewed, order_by, "n"), expected_df
    )


def test_hot_key_is_split_across_slices(skewed):
    sliced_df = ordering.sort_into_slices(skewed, ["key", "id"])
    assert (
        max(values(sliced_df.groupBy(ordering.SLICE_ID).count().select("count"))) < 600
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sum_and_lag_cross_slice_boundaries(skewed, keys):
    sliced_df = ordering.sort_into_slices(skewed, [*keys, "id"])
    summed_df = ordering.with_running_sums(sliced_df, keys, {"total": col("amount")})
    actual_df = ordering.with_previous_row(
        summed_df, keys, ["id", "amount"], "previous"
    ).drop(ordering.SLICE_ID, ordering.SLICE_OFFSET)
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = skewed.withColumns(
        {
            "total": F.sum("amount").over(window),
            "previous": lag(struct("id", "amount")).over(window),
        }
    )
    assert_same_rows(
        *(
            df.withColumn("previous", to_json("previous"))
            for df in (actual_df, expected_df)
        )
    )


def test_last_non_null_carries_across_all_null_slices(skewed):
    sparse_columns = {
        "rare": when(col("id") % 1_500 == 4, col("id")),
        "low": when(col("amount") < 9, col("id")),
    }
    actual_df = ordering.with_last_non_null(
        ordering.sort_into_slices(skewed, ["key", "id"]), ["key"], sparse_columns
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = {
        name: last(column, ignorenulls=True).over(preceding_window)
        for name, column in sparse_columns.items()
    }
    assert_same_rows(
        actual_df.drop(ordering.SLICE_ID, ordering.SLICE_OFFSET),
        skewed.withColumns(expected_columns),
    )


def test_contains_upper_median_flags_upper_middle_value(skewed):
    groups = defaultdict(list)
    for key, amount in collect_sorted_rows(skewed, "key", "amount"):
        groups[key].append(amount)
    histogram_df = skewed.groupBy("key", "amount").count()
    medians_df = histogram_df.withColumn(
        "is_median", contains_upper_median(["key"], "amount", "count")
    ).filter("is_median")
    assert collect_sorted_rows(medians_df, "key", "amount") == [
        (key, sorted(group)[len(group) // 2]) for key, group in groups.items()
    ]


def test_skew_aware_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", greatest(col("id") % 3_000 - 2_000, lit(0))
    )
    assert "skew=true" in get_executed_plan(
        skew_aware_join(df, df.groupBy("key").count(), "key")
    )


def test_parses_only_well_formed_json_objects(spark):
    # Synthetic documents, deliberately corrupted at every character position.
    valid_json = json.dumps(
        {
            "n": 1,
            "inner": {"n": "mistyped", "flag": True},
            "list": [1.5, None, {"k": 'a"\n'}],
            "x": {},
        }
    )
    texts = [
        valid_json,
        None,
        "null",
        "[]",
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
        f" {valid_json}\n",
        "{'n': 1}",
        '{"n": NaN}',
    ]
    for index in range(len(valid_json) + 1):
        texts += [
            valid_json[:index],
            valid_json[index:],
            valid_json[:index] + valid_json[index + 1 :],
        ]
        texts += [
            valid_json[:index] + char + valid_json[index:] for char in '{}[],:"x0\n'
        ]
    schema = (
        "struct<n bigint, inner struct<n bigint, flag boolean>, list array<string>>"
    )
    parsed_df = with_json_object(
        make_df(spark, "text string", [{"text": text} for text in texts]),
        "text",
        schema,
        "doc",
    )
    is_parsed_by_text = dict(zip(texts, values(parsed_df.select(isnotnull("doc")))))
    assert is_parsed_by_text == {
        text: brute_force.parse_json_object(text) is not None for text in texts
    }
    assert parsed_df.first().doc.inner.asDict() == {"n": None, "flag": True}


def test_connected_components_on_chain_and_star_graphs(spark, many_slices):
    nodes = random.Random(4).sample(range(1_000), 500)
    chain, star = nodes[:200], nodes[200:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (2_000, 2_000),
    ]
    edges_df = make_df(
        spark,
        "source bigint, target bigint",
        [{"source": a, "target": b} for a, b in edges * 2],
    )
    expected = sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )
    assert collect_sorted_rows(graphs.connected_components(edges_df)) == expected


def make_weighted_graph(spark, weights: dict[tuple[int, int], int]):
    rows = [
        {"source": source, "target": target, "weight": weight}
        for pair, weight in weights.items()
        for source, target in (pair, pair[::-1])
    ]
    return make_df(spark, "source bigint, target bigint, weight bigint", rows)


def test_page_rank_converges_to_exact_solution_without_broadcast(spark):
    num_nodes = 120
    weights = {(0, leaf): 1 + leaf % 3 for leaf in range(1, 80)} | {
        (node, node + 1): node for node in range(79, 110)
    }
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[source, target] = adjacency[target, source] = weight
    weighted_degrees = adjacency.sum(axis=0)
    transition_matrix = np.where(
        weighted_degrees > 0, adjacency / np.maximum(weighted_degrees, 1), 1 / num_nodes
    )
    expected_ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    nodes_df = spark.range(num_nodes).toDF("node")
    edges_df = make_weighted_graph(spark, weights)
    ranks_df = graphs.page_rank(
        nodes_df, edges_df, broadcast_bytes=0, edges_per_piece=10
    )
    _, degrees, actual_ranks = zip(*collect_sorted_rows(ranks_df))
    assert list(degrees) == (adjacency > 0).sum(axis=0).tolist()
    assert actual_ranks == pytest.approx(expected_ranks, rel=0.001)
    assert sum(actual_ranks) == pytest.approx(1)


def test_detect_communities_recovers_planted_communities(spark):
    rng = random.Random(5)
    groups = [range(start, start + 15) for start in range(0, 60, 15)]
    weights = {
        pair: rng.randint(2, 4) for group in groups for pair in combinations(group, 2)
    }
    weights |= {(node, (node + 15) % 60): 1 for node in range(0, 60, 4)}
    nodes_by_community = defaultdict(list)
    for node, community in collect_sorted_rows(
        graphs.detect_communities(make_weighted_graph(spark, weights))
    ):
        nodes_by_community[community].append(node)
    assert sorted(nodes_by_community.values()) == [list(group) for group in groups]
