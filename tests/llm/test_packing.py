"""Tests for tokenization, the cutting-stock solver and sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from starledger.llm import queries
from starledger.llm.cutting_stock import (
    find_best_patterns,
    round_pattern_counts,
    solve_lp_relaxation,
)
from starledger.llm.packing import PackingConfig, assemble_sequences, pack_documents
from starledger.llm.token_ids import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    decode_token_ids,
    reference_token_ids,
    generate_text,
    vocabulary_path,
)
from tests.support import collect_dicts, evaluate_column_function


def validate_and_group_sequences(
    pieces: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        assert 0 < piece["length"] <= capacity - piece["offset"]
        sequences[piece["sequence_id"]].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_cached_word_encoding_matches_full_text_encoding(byte_encoder, word_encoder):
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r\x1c\x85\u00a0\u3000\u0301",
        *"aΣİé×,\U0010fffe",
        "'s",
        "'",
        "7",
        ".",
        "the",
        "中",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)]
    texts += [
        f"a{character}. {character}\n\n{character}  b"
        for character in map(chr, range(0x900))
    ]
    for encoder, vocabulary in (
        (byte_encoder, queries.BYTE_VOCABULARY),
        (word_encoder, queries.WORD_VOCABULARY),
    ):
        assert encoder._words_stand_alone
        for text, ids in zip(
            texts, encoder.encode(pa.array(texts)).to_pylist(), strict=True
        ):
            assert (*np.frombuffer(ids, encoder.dtype), 1) == reference_token_ids(
                vocabulary, text
            )


def test_prepend_normalizer_falls_back_to_full_text_encoding(spark):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.BYTE_VOCABULARY))
    tokenizer.normalizer = normalizers.Prepend("^")
    encoder = TextEncoder(tokenizer.to_str(), end_id=70_000)
    (ids,) = evaluate_column_function(
        spark, lambda text: encoder.ids(spark, text), ["a b c"]
    )
    assert np.frombuffer(ids, encoder.dtype).tolist() == [
        *tokenizer.encode("a b c").ids,
        70_000,
    ]


def test_knapsack_matches_brute_force():
    sizes = np.array([3, 5, 7, 11])
    rng = np.random.default_rng(1)
    patterns = [
        np.array(counts)
        for counts in product(range(8), repeat=4)
        if counts @ sizes <= 23
    ]
    for _ in range(20):
        prices = rng.uniform(-0.2, 1, 4)
        for size_index, pattern in enumerate(find_best_patterns(sizes, prices, 23)):
            assert pattern @ sizes <= 23 and pattern[size_index]
            assert pattern @ prices == pytest.approx(
                max(
                    candidate @ prices
                    for candidate in patterns
                    if candidate[size_index]
                )
            )


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_lp_relaxation(sizes, demands, 100, gap=1e-9)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demands)
    rounded_counts = round_pattern_counts(patterns, pattern_counts, demands)
    assert (
        rounded_counts @ patterns <= demands
    ).all() and rounded_counts.sum() > 452 - len(sizes)


def test_each_token_of_edge_case_documents_is_packed_exactly_once(
    spark, byte_encoder, many_slices
):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + n, generate_text(n, n % 40)) for n in range(300)),
        (20, " a" * 127),
        (21, " a" * 128),
    ]
    packed_df = pack_documents(
        make_corpus_df(spark, documents),
        byte_encoder,
        PackingConfig(capacity=128, size_classes=64),
    )
    pieces = collect_dicts(packed_df)
    packed_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(decode_token_ids(piece["ids"]), piece["start"])
    )
    encoded = [
        (doc_id, reference_token_ids(queries.BYTE_VOCABULARY, text))
        for doc_id, text in documents
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in encoded
        for position, token in enumerate(ids)
    )

    sequences = validate_and_group_sequences(pieces, 128)
    for row in collect_dicts(assemble_sequences(packed_df, 128, pad_id=9)):
        ids = [
            token
            for piece in sequences.pop(row["sequence_id"])
            for token in decode_token_ids(piece["ids"])
        ]
        assert list(decode_token_ids(row["ids"])) == ids + [9] * (
            0 if len(ids).bit_count() == 1 else 128 - len(ids)
        )
    assert not sequences


def test_documents_that_fill_sequences_exactly_are_not_split(spark, byte_encoder):
    documents = enumerate(
        " a" * (n_tokens - 1)
        for n_tokens in [600, 1_448] * 30 + [1_000, 1_000, 48] * 20
    )
    pieces = collect_dicts(
        pack_documents(make_corpus_df(spark, documents), byte_encoder)
    )
    assert len(pieces) == 120 and len(validate_and_group_sequences(pieces, 2_048)) == 50


def test_short_documents_are_packed_by_pattern_without_splitting(spark, byte_encoder):
    documents = enumerate(
        " a" * (n_tokens - 1) for n_tokens in ([33] * 31 + [41] * 25) * 20
    )
    pieces = collect_dicts(
        pack_documents(make_corpus_df(spark, documents), byte_encoder)
    )
    assert (
        len(pieces) == 1_120 and len(validate_and_group_sequences(pieces, 2_048)) == 20
    )


@pytest.mark.parametrize("tokens, n_documents", [(1_100, 100), (1, 5_000)])
def test_documents_that_fit_no_pattern_are_concatenated(
    spark, byte_encoder, tokens, n_documents
):
    pieces = collect_dicts(
        pack_documents(
            make_corpus_df(spark, enumerate([" a" * (tokens - 1)] * n_documents)),
            byte_encoder,
        )
    )
    assert sum(piece["length"] for piece in pieces) == tokens * n_documents
    assert len(validate_and_group_sequences(pieces, 2_048)) == -(
        -tokens * n_documents // 2_048
    )


def test_empty_corpus(spark, byte_encoder):
    assert assemble_sequences(
        pack_documents(make_corpus_df(spark, []), byte_encoder)
    ).isEmpty()


def test_query_padding_is_below_one_percent(spark, data_dir):
    pieces = collect_dicts(queries.packed_sequences(spark, data_dir))
    total_tokens = sum(piece["length"] for piece in pieces)
    assert total_tokens == sum(
        {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}.values()
    )
    assert total_tokens > 0.99 * 2_048 * len(
        validate_and_group_sequences(pieces, 2_048)
    )
