"""Shingling, MinHash signatures and pairwise similarity checks for near-duplicate detection."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

PARITY_BITS = 2048

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if their word shingle sets have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    has a single shingle. `coordinates` is the number of MinHash permutations. The false negative rate is at most
    `miss_rate` for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of signature positions in which a candidate pair must match."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    def is_linked(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two UTF-8 texts' shingle sets meets the threshold."""
        left_set = self._shingles(left)
        right_set = self._shingles(right)
        overlap = len(left_set & right_set)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left_set) + len(right_set) - overlap
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        shingle_size = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - shingle_size + 1]
        for offset in range(1, shingle_size):
            hashes = (
                hashes * _WORD_HASH_MULTIPLIER
                + word_hashes[offset : offset + len(hashes)]
            )
        hashes = np.sort(hashes)
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the shingle hash that ranks first under each random permutation."""
        keys = (hashes >> 32).astype(np.uint32) | 1
        batch_size = max(1, _MAX_CELLS_PER_BATCH // len(keys))
        argmins = [
            (self._orders[i : i + batch_size] * keys).argmin(axis=1)
            for i in range(0, self.coordinates, batch_size)
        ]
        return hashes[np.concatenate(argmins)]

    def summary(self, hashes: np.ndarray, signature: np.ndarray) -> bytes:
        """Build the sketch for `may_link`: a byte per signature position, then each bucket's shingle count parity."""
        parity = (
            np.bincount((hashes % PARITY_BITS).astype(np.intp), minlength=PARITY_BITS)
            & 1
        )
        return (signature >> 16).astype(np.uint8).tobytes() + np.packbits(
            parity
        ).tobytes()

    def may_link(
        self,
        sketches: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of candidate pairs that reach `min_matches` and pass the size and parity filters.

        Both filters are exact: the difference in set sizes and the Hamming distance between the parity bitmaps are
        lower bounds on the size of the symmetric difference.
        """
        signatures = sketches[:, : self.coordinates]
        parities = sketches[:, self.coordinates :]
        max_difference = (
            (sizes[left] + sizes[right]) * (100 - self.percent) // (100 + self.percent)
        )
        indices = np.flatnonzero(np.abs(sizes[left] - sizes[right]) <= max_difference)
        match_counts = (signatures[left[indices]] == signatures[right[indices]]).sum(
            axis=1, dtype=np.uint16
        )
        indices = indices[match_counts >= self.min_matches]
        parity_xor = (parities[left[indices]] ^ parities[right[indices]]).view(
            np.uint64
        )
        return indices[
            np.bitwise_count(parity_xor).sum(axis=1) <= max_difference[indices]
        ]

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    @cached_property
    def _orders(self) -> np.ndarray:
        multipliers = [
            xxh3_64_intdigest(b"coordinate", seed) >> 32 | 1
            for seed in range(self.coordinates)
        ]
        return np.array(multipliers, np.uint32)[:, None]
