"""Tests for exact top-k vector search against a brute-force reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from starledger.llm import queries
from starledger.llm.plain_sql import NEAREST_VECTORS_SQL
from starledger.llm.top_k import quantize, find_top_k
from tests.llm.corpus import row_counter, connect_duckdb, with_conflicting_columns
from tests.support import assert_matches_sql, values


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    return with_conflicting_columns(
        spark,
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
    )


def brute_force_top_k(query_rows, candidate_rows, k) -> Counter:
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    neighbours = Counter()
    for query_id, query in dict(sorted(filter_valid(query_rows))).items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(candidate_rows)
            if vec_id != query_id
        ]
        neighbours.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )
    return neighbours


@pytest.mark.parametrize(
    "lists, components_per_block", [(2, 1 << 21), (3, 100), (9, 700)]
)
def test_edge_case_vectors_and_ties_match_brute_force(
    spark, lists, components_per_block
):
    rng = random.Random(lists)
    rows = [(vec_id, [rng.randint(-3, 3) for _ in range(6)]) for vec_id in range(200)]
    rows += [(vec_id, [2] * 6) for vec_id in range(200, 300)]
    rows += [
        (300, None),
        (305, [1, None]),
        (None, [9] * 6),
        (310, []),
        (315, [5]),
        (5, [3] * 6),
        *[(320, [4] * 6)] * 3,
    ]
    query_rows = [row for row in rows if (row[0] or 0) % 5 == 0]
    result_df = find_top_k(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, rows),
        lists=lists,
        components_per_block=components_per_block,
    )
    assert row_counter(result_df) == brute_force_top_k(query_rows, rows, 10)


def test_fewer_candidates_than_k_and_scores_beyond_double_precision(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [-(2**30), 1])]
    assert row_counter(
        find_top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows))
    ) == brute_force_top_k(rows, rows, 10)


def test_empty_queries_or_candidates(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        find_top_k(non_empty_df, empty_df).isEmpty()
        and find_top_k(empty_df, non_empty_df).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    inputs = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(
        pa.table({"x": pa.array(inputs, pa.list_(pa.float32()))})
    )
    assert values(df.select(quantize("x"))) == [[512, -1], [], None, None, None, None]


def test_query_matches_reference_sql(spark, data_dir):
    connection = connect_duckdb(data_dir, "embeddings")
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), connection, NEAREST_VECTORS_SQL
    )
