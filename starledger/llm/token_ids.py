"""Tokenize text with the `tokenizers` library and store the token ids as packed binary values."""

import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, concat, lit
from tokenizers import Tokenizer

from starledger.functions import ColumnOrName
from starledger.llm.columns import text_or_empty
from starledger.llm.segments import SegmentCache
from starledger.llm.workers import (
    pack_binary,
    prepare_workers,
    read_file,
    unpack_binary,
)

# The dtype of the token ids that operators return: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Common tokenizers never merge a visible character with trailing whitespace, or a letter with the punctuation below.
_VISIBLE, _LETTER = 1, 2
_SPLIT_THRESHOLD_BY_BYTE = np.zeros(256, np.uint8)
_SPLIT_THRESHOLD_BY_BYTE[list(b" \n")] = _VISIBLE
_SPLIT_THRESHOLD_BY_BYTE[list(b".,;:!?#$%&*)")] = _LETTER

_PROBE_TEXT = "It's  a test, of 12 345 ways;\n to cut \n\n text . . . Ünï 'll 中 文 (e.g. C#, AT&T)!\nend.\n\nx* 5% a$b? "

# Segments are encoded in batches, delimited by a character that is registered as a special token.
_SEPARATOR = "\U0010fffe"
_SEGMENTS_PER_CALL = 200


class TextEncoder:
    """Encodes whole texts without special tokens, and appends `end_id` to each.

    Most words in a corpus are repeats, so each worker caches token ids per word. If a probe text shows that the
    tokenizer cannot encode words independently, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int = 1):
        self._definition = tokenizer_json
        self.end_id = end_id
        self.id_limit = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2") if self.id_limit <= 1 << 16 else ID_TYPE
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._words_stand_alone = self._memo.encode(pa.array([probe]))[
            0
        ].as_py() == self._at_once(probe)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, end_id: int = 1
    ) -> "TextEncoder":
        """Load a tokenizer from a JSON file. Executors do not need access to the file."""
        return cls(read_file(spark, path).decode(), end_id)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text packed as `dtype`, without the end id."""
        if self._words_stand_alone:
            return self._memo.encode(texts)
        return pa.array(map(self._at_once, texts.to_pylist()), pa.binary())

    def ids(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return a column of token ids packed as `dtype`. Null text is treated as empty and yields only the end id."""
        prepare_workers(spark)
        broadcast_encoder = spark.sparkContext.broadcast(self)

        @arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            return broadcast_encoder.value.encode(texts)

        return concat(
            token_ids(text_or_empty(text)),
            lit(np.array(self.end_id, self.dtype).tobytes()),
        )

    def widened(self, ids: ColumnOrName) -> Column:
        """Upcast a column of packed token ids from `dtype` to `ID_TYPE`."""
        dtype = self.dtype

        @arrow_udf("binary")
        def wide_ids(packed_ids: pa.Array) -> pa.Array:
            values, offsets = unpack_binary(packed_ids, dtype)
            return pack_binary(values.astype(ID_TYPE), offsets)

        return wide_ids(ids)

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name]
            for name in (
                "_definition",
                "end_id",
                "id_limit",
                "dtype",
                "_words_stand_alone",
            )
        }

    def _at_once(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype
        ).tobytes()

    def _each(self, segments: list[bytes]) -> Iterator[bytes]:
        separator_id = self._separating.token_to_id(_SEPARATOR)
        itemsize = self.dtype.itemsize
        for batch_start in range(0, len(segments), _SEGMENTS_PER_CALL):
            batch = segments[batch_start : batch_start + _SEGMENTS_PER_CALL]
            joined_text = _SEPARATOR.encode().join(batch).decode()
            ids = np.array(
                self._separating.encode(joined_text, add_special_tokens=False).ids,
                np.int64,
            )
            separator_indices, data = (
                np.flatnonzero(ids == separator_id).tolist(),
                ids.astype(self.dtype).tobytes(),
            )
            if len(separator_indices) == len(batch) - 1:
                yield from (
                    data[(start + 1) * itemsize : end * itemsize]
                    for start, end in pairwise([-1, *separator_indices, len(ids)])
                )
            else:
                yield from (self._at_once(segment.decode()) for segment in batch)

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _separating(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.add_special_tokens([_SEPARATOR])
        return tokenizer

    @cached_property
    def _memo(self) -> SegmentCache:
        return SegmentCache(_find_word_boundaries, self._each)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    offsets = np.flatnonzero(_SPLIT_THRESHOLD_BY_BYTE.take(data[2:]) != 0) + 2
    return offsets[
        _build_char_class_table()[data[offsets - 2], data[offsets - 1]]
        >= _SPLIT_THRESHOLD_BY_BYTE[data[offsets]]
    ]


@cache
def _build_char_class_table() -> np.ndarray:
    """Map the two UTF-8 bytes before an offset to a character class. Three- and four-byte characters are unclassified."""
    char_classes = np.zeros((256, 256), np.uint8)
    for character in map(chr, range(0x800)):
        *lead_bytes, last_byte = character.encode()
        is_letter = (
            character + unicodedata.normalize("NFKC", character).lower()
        ).isalpha()
        char_classes[lead_bytes or slice(None), last_byte] = (
            _LETTER if is_letter else _VISIBLE * (not character.isspace())
        )
    return char_classes
