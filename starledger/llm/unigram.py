"""SentencePiece encoding and decoding with a unigram model.

Viterbi search over a double-array trie finds the segmentation with the highest total log score. Out-of-vocabulary
characters fall back to their UTF-8 bytes. Text is not normalised, so decoding is lossless.
"""

import math
import struct
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor

from starledger.functions import ColumnOrName, as_column, evaluate_once
from starledger.llm.columns import text_or_empty
from starledger.llm.double_array import DoubleArrayTrie
from starledger.llm.segments import SegmentCache
from starledger.llm.workers import (
    sizes_to_offsets,
    pack_binary,
    prepare_workers,
    read_file,
    unpack_binary,
)

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Subtracted from the lowest piece score to get the score of a byte-fallback character.
FALLBACK_PENALTY = 10.0


class UnigramModel:
    """Unigram tokenizer. `pieces` maps token ids to (text, log score); `byte_ids` holds the 256 byte token ids.

    Pieces represent a space as `WHITESPACE_MARKER`, and a space is prepended to every text. A literal marker in the
    input is encoded with byte fallback, so it is not decoded as a space.
    """

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        if len(byte_ids) != 256:
            raise ValueError("the model needs one piece for each of the 256 bytes")
        piece_texts = {
            token_id: piece.replace(WHITESPACE_MARKER, " ")
            for token_id, (piece, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie(
            {piece.encode(): token_id for token_id, piece in piece_texts.items()}
        )
        self._scores = {token_id: score for token_id, (_, score) in pieces.items()}
        self._fallback_score = min(self._scores.values(), default=0) - FALLBACK_PENALTY
        self._byte_ids = list(byte_ids)
        surfaces = {token_id: piece.encode() for token_id, piece in piece_texts.items()}
        # A character boundary is always a token boundary if the byte pair spanning it occurs in no piece.
        self._is_border = np.ones((256, 256), bool)
        self._is_border[:, 0x80:0xC0] = False
        for pair in {pair for piece in surfaces.values() for pair in pairwise(piece)}:
            self._is_border[pair] = False
        surfaces |= {token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)}
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(max(surfaces) + 2)], pa.large_binary()
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "UnigramModel":
        """Load pieces and scores from a SentencePiece model file with byte fallback enabled.

        BPE models store negated merge ranks as scores. These produce a valid encoding, but not the BPE encoding.
        """
        processor = SentencePieceProcessor(model_proto=read_file(spark, path))
        token_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = (
            token_id
            for token_id in token_ids
            if not any(check(token_id) for check in special_checks)
        )
        pieces = {
            token_id: (processor.id_to_piece(token_id), processor.get_score(token_id))
            for token_id in normal_ids
        }
        return cls(
            pieces,
            sorted(filter(processor.is_byte, token_ids), key=processor.id_to_piece),
        )

    def encode(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array. Ties go to the longer last piece."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("array<int>")
        def piece_ids(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.encode_batch(texts)

        return piece_ids(text_or_empty(text))

    def decode(self, spark: SparkSession, ids: ColumnOrName) -> Column:
        """Decode token ids to text. Null, control and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("string")
        def piece_text(id_lists: pa.Array) -> pa.Array:
            return broadcast_model.value.decode_batch(id_lists)

        return piece_text(as_column(ids).cast("array<int>"))

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow batch of non-null texts. See `encode`."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        ids, offsets = unpack_binary(self._memo.encode(prefixed), "<i4")
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow batch of token id lists. See `decode`."""
        empty_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        data, offsets = unpack_binary(
            self._surfaces.take(np.minimum(ids.view(np.uint32), empty_id)), np.uint8
        )
        texts = pack_binary(
            data,
            offsets[
                sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
            ],
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(" ") for text in texts],
            pa.string(),
        )

    @cached_property
    def _memo(self) -> SegmentCache:
        return SegmentCache(
            find_cuts=lambda data: np.flatnonzero(self._is_border[data[:-1], data[1:]])
            + 1,
            encode=lambda segments: map(self._viterbi, segments),
        )

    def _viterbi(self, data: bytes) -> bytes:
        scores = self._scores
        prefixes = self._trie.prefixes
        neg_inf = -math.inf
        best_scores = [0.0] + [neg_inf] * len(data)
        backpointers = [(0, None)] * (len(data) + 1)
        start = 0
        while start < len(data):
            lead_byte = data[start]
            prefix_score = best_scores[start]
            for end, token_id in prefixes(data, start):
                if (score := prefix_score + scores[token_id]) > best_scores[end]:
                    best_scores[end], backpointers[end] = score, (start, token_id)
            end = start + (
                1
                if lead_byte < 0xC0
                else 2 if lead_byte < 0xE0 else 3 if lead_byte < 0xF0 else 4
            )
            if (score := prefix_score + self._fallback_score) > best_scores[end]:
                best_scores[end], backpointers[end] = score, (start, None)
            start = end
        reversed_ids, end = [], len(data)
        while end:
            start, token_id = backpointers[end]
            reversed_ids += (
                [self._byte_ids[byte] for byte in reversed(data[start:end])]
                if token_id is None
                else [token_id]
            )
            end = start
        return struct.pack(f"<{len(reversed_ids)}i", *reversed(reversed_ids))


def encode_documents(
    docs: DataFrame, model: UnigramModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize documents without a shuffle, returning `doc_id`, `ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text. The output has one row per input row, including
    duplicates and rows with a null id, so empty input gives empty output. Null text is treated as empty and has no
    tokens. Text is never truncated, and other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    # Encode and decode in one UDF, so each task uses one Python worker and sends the ids to the JVM only once.
    @arrow_udf("ids array<int>, round_trip boolean")
    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = broadcast_model.value.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(broadcast_model.value.decode_batch(ids), texts)],
            ["ids", "round_trip"],
        )

    encoded_df = docs.select(
        col(id_col).alias("doc_id"),
        encode_and_verify(text_or_empty(text_col)).alias("encoded"),
    )
    n_tokens = size("encoded.ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "encoded.ids", n_tokens, "encoded.round_trip")
