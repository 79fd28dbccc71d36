"""Segment-level caching for text encoding, so that each worker encodes a distinct word only once."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from starledger.llm.workers import pack_binary, unpack_binary


class SegmentCache:
    """Caches the output of `encode` for short segments. The cache is cleared when full to bound memory usage.

    `find_cuts` takes UTF-8 bytes and returns the offsets at which they can be split without changing the encoding.
    """

    CAPACITY = 1_200_000
    LONGEST_SEGMENT = 32

    def __init__(
        self,
        find_cuts: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[bytes]], Iterable[bytes]],
    ):
        self._find_cuts, self._encode = find_cuts, encode
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated segment encodings of each text."""
        data, text_offsets = unpack_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self._find_cuts(data)] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pack_binary(data, segment_offsets).dictionary_encode()
        encodings = self._results(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        encoded, encoded_offsets = unpack_binary(
            pa.array(encodings, pa.large_binary()).take(segments.indices), np.uint8
        )
        return pack_binary(
            encoded, encoded_offsets[np.searchsorted(segment_offsets, text_offsets)]
        )

    def _results(self, segments: list[bytes]) -> list[bytes]:
        encodings = list(map(self._known.get, segments))
        miss_indices = [i for i, encoding in enumerate(encodings) if encoding is None]
        if len(self._known) + len(miss_indices) > self.CAPACITY:
            self._known.clear()
        uncached_segments = [segments[i] for i in miss_indices]
        for i, segment, encoding in zip(
            miss_indices,
            uncached_segments,
            self._encode(uncached_segments),
            strict=True,
        ):
            encodings[i] = encoding
            if len(segment) <= self.LONGEST_SEGMENT:
                self._known[segment] = encoding
        return encodings
