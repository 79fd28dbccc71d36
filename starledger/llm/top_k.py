"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into m ranges, so each score is the sum of m partial scores, and each range defines its own
ranked list of candidates.

1. Each candidate shard reports the full scores of the top entries in its lists. The k-th best is a safe cutoff.
2. The cutoff is sent to all shards. Any candidate that reaches it scores at least cutoff / m in some list, so only
   entries at or above that uniform threshold need to be considered.
3. Their remaining partial scores are added locally on each shard, and only entries that reach the cutoff are ranked.

The number of queries also grows with the data, so each task pairs one query block with one candidate shard, and no
vectors are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from starledger.functions import ColumnOrName, as_column, evaluate_once
from starledger.llm.workers import prepare_workers
from starledger.sources.scratch import set_aside

COMPONENTS_PER_BLOCK = 1 << 21

_MAX_SCORES_PER_BATCH = 1 << 20
_SCORES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

ScoreEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(vector: ColumnOrName, scale: int = 1024) -> Column:
    """Quantize each component to floor(scale * x). A vector with a null or non-finite component becomes null."""
    doubles = as_column(vector).cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def find_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "vector",
    lists: int = 2,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top k candidates, for integer vectors.

    Ties are broken by the smaller id, and a query never matches its own id. Rows with a null id, vector or component
    are dropped. Shorter vectors, including empty ones, are zero-padded. Queries are deduplicated by id, keeping the
    greatest vector; candidates are not deduplicated. If either input is empty, so is the result. Other columns are
    ignored. Scores are exact and must fit in 64 bits. `lists` and `components_per_block` do not affect the result.
    """
    spark = queries.sparkSession
    prepare_workers(spark)

    def select_valid_vectors(df: DataFrame, id_alias: str) -> DataFrame:
        df = df.filter(col(vec_id).isNotNull())
        df = df.select(
            col(vec_id).cast("long").alias(id_alias),
            evaluate_once(col(vector).cast("array<long>")).alias("vector"),
        )
        return df.filter(forall("vector", lambda x: x.isNotNull()))

    def compute_block_count(df: DataFrame) -> int:
        n_rows, n_dims = df.agg(F.count("*"), F.max(size("vector"))).first()
        return max(1, math.ceil(n_rows * max(1, n_dims or 0) / components_per_block))

    queries = set_aside(
        select_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.max("vector").alias("vector"))
    )
    candidates = select_valid_vectors(candidates, "vec_id")
    n_blocks = compute_block_count(queries)
    n_shards = max(
        compute_block_count(candidates),
        math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / n_blocks),
    )
    # Shard by row position to spread out duplicates, and materialize so that a retried task sees the same shard.
    shard = pmod(xxhash64(monotonically_increasing_id()), lit(n_shards))
    candidates = set_aside(candidates.withColumn("shard", shard)).withColumn(
        "block", _explode_range(n_blocks)
    )

    def search_shards(queries_df: DataFrame, select_entries: Callable) -> DataFrame:
        queries_df = queries_df.withColumn(
            "block", pmod(xxhash64("query_id"), lit(n_blocks))
        )
        tiles = queries_df.withColumn("shard", _explode_range(n_shards)).groupBy(
            "block", "shard"
        )
        scores_df = tiles.cogroup(candidates.groupBy("block", "shard")).applyInArrow(
            lambda left, right: pa.Table.from_batches(
                _search_tile(left, right, lists, k, select_entries), _SCORES_SCHEMA
            ),
            "query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return scores_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    initial_top_k_df = search_shards(queries, partial(_select_top_per_list, k=k))
    cutoffs_df = initial_top_k_df.filter(col("rank") == k).select(
        "query_id", col("score").alias("cutoff")
    )
    top_k_df = search_shards(
        set_aside(queries.join(cutoffs_df, "query_id", "left")),
        _select_reaching_threshold,
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _select_top_per_list(
    queries: pa.Table, partial_scores: list[np.ndarray], k: int
) -> ScoreEntries:
    """Phase 1: select the top k + 1 entries of each list, since one of them may be the query itself."""
    is_top = np.zeros(partial_scores[0].shape, bool)
    depth = min(k + 1, is_top.shape[1])
    for scores in partial_scores:
        np.put_along_axis(
            is_top, np.argpartition(scores, -depth, axis=1)[:, -depth:], True, axis=1
        )
    return _sum_partial_scores(is_top, partial_scores)


def _select_reaching_threshold(
    queries: pa.Table, partial_scores: list[np.ndarray]
) -> ScoreEntries:
    """Phases 2 and 3: select entries that reach the cutoff. A query with fewer than k phase 1 results has no cutoff."""
    cutoff = queries["cutoff"].fill_null(np.iinfo(np.int64).min).to_numpy()
    threshold = (cutoff // len(partial_scores))[:, None]
    meets_threshold = np.logical_or.reduce(
        [scores >= threshold for scores in partial_scores]
    )
    row, column, score = _sum_partial_scores(meets_threshold, partial_scores)
    meets_cutoff = score >= cutoff[row]
    return row[meets_cutoff], column[meets_cutoff], score[meets_cutoff]


def _sum_partial_scores(
    mask: np.ndarray, partial_scores: list[np.ndarray]
) -> ScoreEntries:
    row, column = np.nonzero(mask)
    return row, column, sum(scores[row, column] for scores in partial_scores)


def _search_tile(
    queries: pa.Table, shard: pa.Table, lists: int, k: int, select_entries: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k among the entries that `select_entries` picks from the shard's lists."""
    if not len(queries) or not len(shard):
        return
    query_matrix, shard_matrix = _to_exact_matrices(
        queries["vector"].combine_chunks(), shard["vector"].combine_chunks()
    )
    submatrices = list(
        zip(
            np.array_split(query_matrix, lists, axis=1),
            np.array_split(shard_matrix, lists, axis=1),
        )
    )
    vec_ids = shard["vec_id"].to_numpy()
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(shard))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        row, column, score = select_entries(
            batch,
            [left[start : start + batch_size] @ right.T for left, right in submatrices],
        )
        query_id = batch["query_id"].to_numpy()[row]
        vec_id = vec_ids[column]
        is_not_self = query_id != vec_id
        query_id = query_id[is_not_self]
        vec_id = vec_id[is_not_self]
        score = score[is_not_self].astype(np.int64)
        order = np.lexsort((vec_id, ~score, query_id))
        top_indices = order[
            np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order])
            < k
        ]
        yield pa.record_batch(
            [query_id[top_indices], vec_id[top_indices], score[top_indices]],
            _SCORES_SCHEMA,
        )


def _to_exact_matrices(*vector_arrays: pa.ListArray) -> list[np.ndarray]:
    """Stack vectors as matrix rows, using float64 if it represents every sum exactly and Python integers otherwise."""
    lengths_per_array = [
        vectors.value_lengths().to_numpy() for vectors in vector_arrays
    ]
    n_dims = max(int(lengths.max()) for lengths in lengths_per_array)
    matrices = [np.zeros((len(vectors), n_dims), np.int64) for vectors in vector_arrays]
    for matrix, vectors, lengths in zip(matrices, vector_arrays, lengths_per_array):
        matrix[np.arange(n_dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    score_bound = math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in matrices)
    return [
        matrix.astype(np.float64 if score_bound < 2**52 else object)
        for matrix in matrices
    ]
