"""Tests for Huffman coding and Huffman-compressed token files."""

import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from starledger.llm import queries
from starledger.llm.huffman import HuffmanCode, compute_limited_code_lengths
from starledger.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    row_counter,
    make_corpus_df,
    decode_token_ids,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_dicts, collect_sorted_rows


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=6)
        if sum(0.5**bits for bits in candidate) <= 1
    ]
    for counts in ([1, 1, 2, 4, 8, 100], [5] * 6, [9, 1, 30, 2, 2, 7]):
        lengths = compute_limited_code_lengths(np.array([0, *counts]), max_bits)
        assert lengths[0] == 0 and tuple(lengths[1:]) in valid_lengths
        assert lengths[1:] @ counts == (np.array(valid_lengths) @ counts).min()


def test_too_many_ids_for_max_bits_raises():
    with pytest.raises(ValueError, match="cannot code 9 ids in 3 bits"):
        compute_limited_code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode([2, 1, 3, 3], stride=2).encode(
        np.array([0, 1, 2, 3])
    )
    assert bits == bytes([0b10_0_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@pytest.mark.parametrize("max_bits", [6, 24])
def test_decoding_can_start_at_any_checkpoint(max_bits):
    code = HuffmanCode(
        compute_limited_code_lengths(2 ** np.arange(40), max_bits), stride=10
    )
    ids = np.random.default_rng(1).integers(0, 40, 1_003)
    bits, checkpoints = code.encode(ids)
    decoded = code.decode(
        np.frombuffer(bits, np.uint8), checkpoints[[100, 37]], np.array([3, 10])
    )
    assert code.lengths.max() == max_bits and decoded.tolist() == [
        *ids[1_000:],
        *ids[370:380],
    ]


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, word_encoder, tmp_path, many_slices
):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((900 - n, generate_text(n, n % 50)) for n in range(200)),
    ]
    write_token_files(
        make_corpus_df(spark, documents),
        word_encoder,
        str(tmp_path),
        block_tokens=300,
        stride=16,
    )
    rows = sorted(
        collect_dicts(read_token_files(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )

    expected = Counter(
        (doc_id, reference_token_ids(queries.WORD_VOCABULARY, text))
        for doc_id, text in documents
    )
    assert (
        Counter((row["doc_id"], decode_token_ids(row["ids"])) for row in rows)
        == expected
    )
    assert [row["start"] for row in rows] == list(
        accumulate((row["n_tokens"] for row in rows[:-1]), initial=0)
    )
    sorted_doc_ids = [
        None,
        *sorted(doc_id for doc_id, _ in documents if doc_id is not None),
    ]
    blocks = [
        block
        for path in sorted(tmp_path.glob("blocks/part-*"))
        for block in pq.read_table(path).to_pylist()
    ]
    assert (
        [row["doc_id"] for row in rows]
        == sorted_doc_ids
        == [doc_id for block in blocks for doc_id in block["doc_ids"]]
    )
    assert sum(len(block["bits"]) for block in blocks) < sum(
        row["n_tokens"] for row in rows
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_round_trip_with_zero_or_one_distinct_token(
    spark, word_encoder, tmp_path, documents
):
    write_token_files(make_corpus_df(spark, documents), word_encoder, str(tmp_path))
    assert row_counter(read_token_files(spark, str(tmp_path))) == {
        (doc_id, doc_id - 1, 1, b"\1\0\0\0"): 1 for doc_id, _ in documents
    }


def test_query_matches_reference_tokenizer(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        queries.documents(spark, small_dir), "doc_id", "text"
    ):
        ids = np.array(reference_token_ids(queries.WORD_VOCABULARY, text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.token_files(spark, small_dir)) == expected
