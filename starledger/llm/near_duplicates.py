"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into a single node.
2. Each node is indexed by all of its (coordinate, value) tokens, and token frequencies are counted.
3. Prefix filtering: signatures that match in T of K coordinates share one of their K - T + 1 rarest tokens, so only
   those posting lists are scanned. Long lists are skipped; their collisions are counted by comparing the two
   signatures directly.
4. Candidate pairs are generated in two passes. The first emits at most two candidates per node, which connects a large
   cluster of near-duplicates in linear time. The second emits all remaining pairs that are not already connected.
5. A candidate pair becomes an edge only after it is verified against the full shingle sets.

No task holds more than two blocks of a posting list, and no list is truncated.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from starledger.llm.columns import text_or_empty
from starledger.llm.minhash import SimilarityConfig
from starledger.llm.workers import (
    sizes_to_offsets,
    prepare_workers,
    iter_batch_ranges,
    unpack_binary,
)
from starledger.operators.graphs import connected_components
from starledger.operators.joins import skew_aware_join
from starledger.operators.ranking import top_n_per_group
from starledger.sources.scratch import Workspace, set_aside

BLOCK_SIZE = 256

_SKETCH_SCHEMA = (
    "set_digest binary, n_shingles long, signature array<long>, summary binary"
)
_FIRST_PASS_POSTING_LISTS = 4
_MAX_PAIRS_PER_BATCH = 50_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` (whether `doc_id`
    equals `component_id`). There is one output row per input row, including duplicates, so empty input gives empty
    output. Null, empty and blank texts have no shingles and never match. Rows with a null id are matched normally, but
    `component_id` is null only if every id in the component is null. Texts are never truncated, and other columns are
    ignored. `block_size` does not affect the result.
    """
    return _assign_duplicate_groups(docs, similarity, doc_id, text, block_size).drop(
        "row_key", "component"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several texts in a group share that id, or all ids are null, the text hash breaks the tie. Texts without words
    belong to no group and are retained. Rows with the same id and text are deduplicated to one row.
    """
    kept_rows = _assign_duplicate_groups(
        docs, similarity, doc_id, text, BLOCK_SIZE
    ).filter("kept")
    ungrouped_key = when(col("component").isNull(), col("row_key"))
    kept_keys = (
        kept_rows.groupBy("component", ungrouped_key)
        .agg(F.min("row_key").alias("row_key"))
        .select("row_key")
    )
    keyed_rows = docs.select(_build_row_key(doc_id, text), struct("*").alias("row"))
    return (
        keyed_rows.dropDuplicates(["row_key"])
        .join(kept_keys, "row_key", "left_semi")
        .select("row.*")
    )


def _build_row_key(doc_id: str, text: str) -> Column:
    text_hash = xxhash64(text_or_empty(text))
    return struct(col(doc_id).alias("doc_id"), text_hash.alias("text_hash")).alias(
        "row_key"
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    doc_id: str,
    text: str,
    block_size: int,
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        _build_row_key(doc_id, text), text_or_empty(text).cast("binary").alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.keep(_compute_sketches(texts, similarity))
        first_value_aggs = [
            first(name).alias(name) for name in ("row_key", "signature", "summary")
        ]
        nodes = workspace.keep(
            sketches.filter("n_shingles > 0")
            .groupBy("set_digest", "n_shingles")
            .agg(F.min("row_key.doc_id").alias("doc_id"), *first_value_aggs)
            .withColumn("node", monotonically_increasing_id())
        )
        rows = workspace.supersede(
            sketches, sketches.select("row_key", "set_digest", "n_shingles")
        )
        postings = _build_prefix_postings(workspace, nodes, similarity)
        nodes = workspace.supersede(nodes, nodes.drop("signature"))
        members = nodes.join(
            _find_connected_components(
                workspace, nodes, postings, texts, similarity, block_size
            ),
            "node",
            "left",
        ).select(
            "set_digest", "doc_id", coalesce("component", "node").alias("component")
        )
        members_with_min_id = skew_aware_join(
            members,
            members.groupBy("component").agg(F.min("doc_id").alias("smallest")),
            "component",
        )
        row_doc_id = col("row_key.doc_id")
        component_id = coalesce("smallest", row_doc_id)
        return set_aside(
            skew_aware_join(
                rows, members_with_min_id.drop("doc_id"), "set_digest", "left"
            ).select(
                "row_key",
                "component",
                row_doc_id,
                "n_shingles",
                component_id.alias("component_id"),
                row_doc_id.eqNullSafe(component_id).alias("kept"),
            )
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketch(text: bytes) -> tuple:
        hashes = similarity.shingle_hashes(text)
        if not len(hashes):
            return None, 0, None, None
        signature = similarity.signature(hashes)
        return (
            xxh3_128_digest(hashes),
            len(hashes),
            signature.view(np.int64),
            similarity.summary(hashes, signature),
        )

    @arrow_udf(_SKETCH_SCHEMA)
    def sketch_udf(batch: pa.Array) -> pa.Array:
        fields = {
            "set_digest": pa.binary(),
            "n_shingles": pa.int64(),
            "signature": pa.list_(pa.int64()),
            "summary": pa.binary(),
        }
        return pa.array(
            [compute_sketch(text) for text in batch.to_pylist()], pa.struct(fields)
        )

    return texts.select("row_key", sketch_udf("text").alias("sketch")).select(
        "row_key", "sketch.*"
    )


def _find_connected_components(
    workspace: Workspace,
    nodes: DataFrame,
    postings: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return `node` and `component` for every node that is connected to a node with a smaller id."""
    indexed_nodes = nodes.join(postings.select("node").distinct(), "node").select(
        "node", "row_key", "n_shingles", "summary"
    )
    indexed_nodes = workspace.keep(
        texts.join(indexed_nodes, "row_key").dropDuplicates(["node"]).drop("row_key")
    )

    def find_candidates(tiled_postings: DataFrame, first_only: bool) -> DataFrame:
        member = struct(
            "block",
            "node",
            "component",
            "n_shingles",
            "summary",
            *([] if first_only else ["earlier"]),
        )
        members = sort_array(collect_list(member))
        tiles = (
            tiled_postings.join(indexed_nodes.drop("text"), "node")
            .groupBy("token", "low", "high")
            .agg(members.alias("members"))
        )
        generate_pairs = partial(
            _generate_candidate_pairs, similarity=similarity, first_only=first_only
        )
        return tiles.filter(size("members") > 1).mapInArrow(
            generate_pairs, "source long, target long"
        )

    candidates_by_source = find_candidates(
        _single_blocks(postings, block_size), first_only=True
    ).groupBy("source")
    min_max_targets = candidates_by_source.agg(
        array_distinct(array(F.min("target"), F.max("target"))).alias("targets")
    )
    edges = _verify_candidate_pairs(
        min_max_targets.select("source", explode("targets").alias("target")),
        indexed_nodes,
        similarity,
    )
    initial_components = connected_components(edges)

    remaining_pairs = find_candidates(
        _build_unresolved_block_pairs(
            workspace, postings, initial_components, block_size
        ),
        first_only=False,
    ).distinct()
    new_edges = workspace.keep(
        _verify_candidate_pairs(remaining_pairs, indexed_nodes, similarity)
    )
    return (
        initial_components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(initial_components))
    )


def _build_prefix_postings(
    workspace: Workspace, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the prefix posting lists that contain at least two nodes.

    Each row holds the list's `token` and `size`, a member `node`, and that node's number of `collisions` with the
    list's first member.
    """

    def explode_tokens(df: DataFrame) -> DataFrame:
        coordinate_values = df.select(
            "node", posexplode("signature").alias("coordinate", "value")
        )
        return coordinate_values.select(
            "node", xxhash64("coordinate", "value").alias("token")
        )

    # Compute the frequency of each shared token and each node's number of unshared tokens in a single pass.
    is_shared = col("count") > 1
    token_counts = workspace.keep(
        explode_tokens(nodes)
        .groupBy("token")
        .agg(count("*").alias("count"), F.min("node").alias("node"))
        .groupBy(
            when(is_shared, col("token")).alias("token"),
            when(~is_shared, col("node")).alias("node"),
        )
        .agg(F.sum("count").alias("count"))
    )
    unmatchable_nodes = token_counts.filter(
        col("count") > similarity.coordinates - similarity.min_matches
    ).select("node")
    # A node's unshared tokens are its rarest, so its prefix excludes only its T - 1 most frequent shared tokens.
    tokens_by_frequency = sort_array(collect_list(struct("count", "token")))["token"]
    prefixes = (
        explode_tokens(nodes.join(unmatchable_nodes, "node", "left_anti"))
        .join(token_counts.select("token", "count"), "token")
        .groupBy("node")
        .agg(
            F.slice(
                tokens_by_frequency,
                1,
                (count("*") - similarity.min_matches + 1).cast("int"),
            ).alias("prefix")
        )
    )
    postings = workspace.supersede(
        token_counts, prefixes.select("node", explode("prefix").alias("token"))
    )
    # Near-duplicates co-occur in dozens of almost identical posting lists. Merging lists that have the same first
    # member, keyed by that member's id, preserves every pair and leaves only a few lists per cluster.
    list_heads = (
        postings.groupBy("token")
        .agg(F.min("node").alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    merged = skew_aware_join(postings, list_heads, "token").groupBy(
        col("first").alias("token"), "node"
    )
    merged = workspace.supersede(postings, merged.agg(count("*").alias("collisions")))
    return workspace.supersede(
        merged,
        skew_aware_join(
            merged, merged.groupBy("token").agg(count("*").alias("size")), "token"
        ),
    )


def _assign_block(num_blocks: Column) -> Column:
    """Hash each posting to a block. Each list is partitioned differently, so blocks overlap across a cluster's lists."""
    return pmod(xxhash64("token", "node"), num_blocks)


def _single_blocks(postings: DataFrame, block_size: int) -> DataFrame:
    """Build one tile per posting-list block, keeping each node only in the few lists where it has the most collisions."""
    block = _assign_block(ceil(col("size") / block_size))
    top_postings = top_n_per_group(
        postings,
        ["node"],
        [desc("collisions"), "token"],
        _FIRST_PASS_POSTING_LISTS,
        "place",
    )
    return top_postings.withColumns(
        {"component": col("node"), "block": block, "low": block, "high": block}
    )


def _build_unresolved_block_pairs(
    workspace: Workspace, postings: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles of block pairs (`low`, `high`) that cover all pairs in a posting list that are not yet connected.

    The largest component of a long list is isolated in the last blocks, which are never paired with each other. Each
    member carries the tokens of its `earlier` lists, so a pair is emitted only by the first list that contains both.
    """
    members = workspace.keep(
        postings.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    unresolved_lists = (
        members.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    is_long = col("size") > block_size
    block = col("block")
    other_block = col("other")
    isolated_count = when(is_long, col("largest.count")).otherwise(0)
    is_isolated = is_long & (col("component") == col("largest.component"))
    num_regular_blocks = ceil((col("size") - isolated_count) / block_size)
    num_isolated_blocks = ceil(isolated_count / block_size)
    num_paired_blocks = when(is_isolated, num_regular_blocks).otherwise(
        num_regular_blocks + num_isolated_blocks
    )
    earlier_lists_window = (
        Window.partitionBy("node")
        .orderBy("token")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        skew_aware_join(members, unresolved_lists, "token")
        .withColumn("earlier", collect_list("token").over(earlier_lists_window))
        .withColumn(
            "block",
            when(
                is_isolated, num_regular_blocks + _assign_block(num_isolated_blocks)
            ).otherwise(_assign_block(num_regular_blocks)),
        )
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
    )


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, first_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's candidate pairs: the first per member if `first_only`, else all that share no earlier list."""
    for batch in batches:
        members, tile_sizes = (
            batch["members"].flatten(),
            batch["members"].value_lengths().to_numpy(),
        )
        block, node, component, shingle_counts = (
            members.field(name).to_numpy()
            for name in ("block", "node", "component", "n_shingles")
        )
        summaries = unpack_binary(members.field("summary"), np.uint8)[0].reshape(
            len(members), -1
        )
        tile_idx = np.repeat(np.arange(len(batch)), tile_sizes)
        tile_starts = sizes_to_offsets(tile_sizes)[:-1]
        low = batch["low"].to_numpy()[tile_idx]
        high = batch["high"].to_numpy()[tile_idx]
        # In a single-block tile, pair each member with those before it. In a two-block tile, cross join the blocks.
        low_block_sizes = np.add.reduceat(block == low, tile_starts, dtype=np.int64)[
            tile_idx
        ]
        pair_counts = np.where(
            low == high,
            np.arange(len(members)) - tile_starts[tile_idx],
            low_block_sizes * (block == high),
        )
        for start, end in iter_batch_ranges(pair_counts, _MAX_PAIRS_PER_BATCH):
            counts = pair_counts[start:end]
            left = np.repeat(np.arange(start, end), counts)
            right = np.arange(len(left)) + np.repeat(
                tile_starts[tile_idx[start:end]] - sizes_to_offsets(counts)[:-1], counts
            )
            candidates = np.flatnonzero(component[left] != component[right])
            candidates = candidates[
                similarity.may_link(
                    summaries, shingle_counts, left[candidates], right[candidates]
                )
            ]
            if first_only:
                candidates = candidates[
                    np.unique(left[candidates], return_index=True)[1]
                ]
            else:
                candidates = candidates[
                    _are_disjoint(
                        members.field("earlier"), left[candidates], right[candidates]
                    )
                ]
            endpoints = node[left[candidates]], node[right[candidates]]
            yield pa.record_batch(
                {"source": np.maximum(*endpoints), "target": np.minimum(*endpoints)}
            )


def _are_disjoint(
    lists: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    as_set = cache(lambda index: frozenset(lists[index].values.to_numpy().tolist()))
    return np.fromiter(
        (
            as_set(a).isdisjoint(as_set(b))
            for a, b in zip(left.tolist(), right.tolist())
        ),
        bool,
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def is_linked(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(similarity.is_linked, left.to_pylist(), right.to_pylist()), pa.bool_()
        )

    for endpoint in ("source", "target"):
        pairs = pairs.join(
            texts.select(
                col("node").alias(endpoint), col("text").alias(f"{endpoint}_text")
            ),
            endpoint,
        )
    return pairs.filter(is_linked("source_text", "target_text")).select(
        "source", "target"
    )
