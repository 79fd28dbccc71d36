"""Tests for near-duplicate detection, validated against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starledger.llm import near_duplicates, queries
from starledger.llm.minhash import SimilarityConfig
from starledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from starledger.llm.plain_sql import NEAR_DUPLICATES_SQL
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    row_counter,
    connect_duckdb,
    make_corpus_df,
    generate_text,
)
from tests.support import assert_matches_sql


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_near_threshold_documents() -> list[Document]:
    base_words = generate_text(7, 300).split()
    numbered_words = [f"w{index}" for index in range(12)]
    texts = [
        *(
            apply_random_edits(generate_text(5, 100), seed, seed % 6)
            for seed in range(90)
        ),
        *(" ".join(base_words[start : start + 100]) for start in range(0, 120, 8)),
        *(
            f"{generate_text(8, 60)} {generate_text(100 + seed, 12)}"
            for seed in range(25)
        ),
        " ".join(numbered_words[:9]),
        " ".join(numbered_words[:11]).upper(),
        "É only",
        "é only",
        "ONE",
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts, 100))


def brute_force_clusters(documents: list[Document], shingle_size: int) -> Counter:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
        } - {()}

    shingle_sets = [get_shingles(text) for _, text in documents]
    clusters = [{index} for index in range(len(shingle_sets))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if index in merged else cluster
                for index, cluster in enumerate(clusters)
            ]
    cluster_ids = [
        min({documents[index][0] for index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (doc_id, len(shingles), cluster_id, doc_id == cluster_id)
        for (doc_id, _), shingles, cluster_id in zip(
            documents, shingle_sets, cluster_ids
        )
    )


@pytest.mark.parametrize("width, block_size", [(2, 4), (5, 256)])
def test_components_match_brute_force(spark, width, block_size):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *make_near_threshold_documents(),
        (10, apply_random_edits(generate_text(3, 30_000), 1, 200)),
    ]
    result_df = find_near_duplicates(
        make_corpus_df(spark, documents),
        SimilarityConfig(shingle_words=width),
        block_size=block_size,
    )
    assert row_counter(result_df) == brute_force_clusters(documents, width)


def test_second_pass_recovers_edges_missed_by_first_pass(spark, monkeypatch):
    original_single_blocks = near_duplicates._single_blocks
    monkeypatch.setattr(
        near_duplicates,
        "_single_blocks",
        lambda *args: original_single_blocks(*args).filter("node % 3 = 0"),
    )
    documents = make_near_threshold_documents()
    result_df = find_near_duplicates(
        make_corpus_df(spark, documents),
        SimilarityConfig(shingle_words=2),
        block_size=5,
    )
    assert row_counter(result_df) == brute_force_clusters(documents, 2)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    documents = [
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 1, 2)),
        (None, text),
        (5, None),
        (6, ""),
        (7, generate_text(2, 200)),
    ]
    expected = [documents[index] for index in (0, 4, 5, 6)]
    assert row_counter(
        drop_near_duplicates(make_corpus_df(spark, documents))
    ) == row_counter(make_corpus_df(spark, expected))


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    texts = {doc_id: generate_text(seed, 200) for seed, doc_id in enumerate((1, None))}
    similar_docs = [
        (doc_id, f"{text} {suffix}")
        for doc_id, text in texts.items()
        for suffix in ("first", "second", "third")
    ]
    unrelated_docs = [
        (1, generate_text(5, 200)),
        (None, generate_text(6, 200)),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, [*similar_docs, *unrelated_docs])
    )
    assert row_counter(deduplicated_df, "doc_id") == {(1,): 2, (None,): 3}
    assert row_counter(deduplicated_df, "doc_id", "text").keys() >= set(unrelated_docs)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).isEmpty()


def test_minhash_match_counts_follow_binomial_distribution():
    config = SimilarityConfig()
    rng = np.random.default_rng(1)
    match_counts = []
    for _ in range(2_000):
        hashes = rng.integers(0, 2**64, 100, np.uint64)
        match_counts.append(
            (config.signature(hashes[:90]) == config.signature(hashes[10:])).sum()
        )
    assert np.mean(match_counts) == pytest.approx(128 * 0.8, abs=0.5)
    assert np.std(match_counts) == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.1)
    assert min(match_counts) >= config.min_matches


def test_query_matches_reference_sql(spark, data_dir):
    connection = connect_duckdb(data_dir, "documents")
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), connection, NEAR_DUPLICATES_SQL
    )
