"""Tests for SentencePiece encoding and decoding."""

import random
from collections import Counter
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from starledger.llm import queries
from starledger.llm.double_array import DoubleArrayTrie
from starledger.llm.unigram import FALLBACK_PENALTY, UnigramModel, encode_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    row_counter,
    make_corpus_df,
    vocabulary_path,
)
from tests.support import collect_dicts, evaluate_column_function


@pytest.fixture(scope="module")
def model(spark) -> UnigramModel:
    return UnigramModel.from_file(
        spark, queries.resolve_vocabulary_path(queries.PIECE_VOCABULARY)
    )


def test_trie_prefix_search_matches_brute_force():
    rng = random.Random(1)
    words = [
        bytes(rng.choices([0, 1, 97, 98, 255], k=rng.randint(1, 6)))
        for _ in range(3_000)
    ]
    entries = {word: index for index, word in enumerate(words[:1_000])}
    trie = DoubleArrayTrie(entries)
    for word in words:
        expected = [
            (end, entries[word[1:end]])
            for end in range(2, len(word) + 1)
            if word[1:end] in entries
        ]
        assert list(trie.prefixes(word, 1)) == expected
    assert not list(DoubleArrayTrie({}).prefixes(b"\xff", 0))


@pytest.mark.parametrize("more_pieces", [[], ["a▁b"]])
def test_segmentation_is_optimal(spark, more_pieces):
    rng = random.Random(2)
    piece_texts = [
        "▁",
        "▁▁",
        "a",
        "b",
        "ab",
        "ba",
        "▁a",
        "▁ab",
        "aba",
        "é",
        "éc",
        *more_pieces,
    ]
    pieces = {
        256 + index: (piece, -rng.randint(1, 9))
        for index, piece in enumerate(piece_texts)
    }
    fallback_score = min(score for _, score in pieces.values()) - FALLBACK_PENALTY

    @cache
    def best_score(suffix: str) -> float:
        candidates = [
            (piece, score)
            for piece, score in [*pieces.values(), (suffix[:1], fallback_score)]
            if suffix.startswith(piece)
        ]
        return (
            max(score + best_score(suffix[len(piece) :]) for piece, score in candidates)
            if suffix
            else 0
        )

    texts = ["".join(rng.choices("aabb  éc", k=rng.randint(1, 14))) for _ in range(300)]
    for row in collect_dicts(
        encode_documents(
            make_corpus_df(spark, enumerate(texts)), UnigramModel(pieces, range(256))
        )
    ):
        score = sum(
            pieces[token_id][1] if token_id in pieces else fallback_score
            for token_id in row["ids"]
        )
        assert row["round_trip"] and score == best_score(
            "▁" + texts[row["doc_id"]].replace(" ", "▁")
        )


def test_edge_case_documents_round_trip(spark, model):
    encoded_df = encode_documents(make_corpus_df(spark, EDGE_CASE_DOCUMENTS), model)
    decoded_df = encoded_df.select("doc_id", model.decode(spark, "ids"), "round_trip")
    assert row_counter(decoded_df) == Counter(
        (doc_id, text or "", True) for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    letter_a, lone_lead_byte = 3 + ord("a"), 3 + 0xC3
    inputs = [
        None,
        [],
        [1, letter_a, 2],
        [None, -5, 99_999, letter_a],
        [lone_lead_byte],
    ]
    assert evaluate_column_function(
        spark, lambda ids: model.decode(spark, ids), inputs, "array<int>"
    ) == ["", "", "a", "a", "\ufffd"]


def test_empty_corpus(spark, model):
    assert encode_documents(make_corpus_df(spark, []), model).isEmpty()


def test_sentencepiece_library_decodes_query_output(spark, small_dir):
    processor = SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_VOCABULARY)
    )
    texts = dict(queries.documents(spark, small_dir).select("doc_id", "text").collect())
    rows = collect_dicts(queries.sentence_pieces(spark, small_dir))
    assert {row["doc_id"]: processor.decode(row["ids"]) for row in rows} == texts
