"""Canonical, length-limited Huffman coding for arrays of ids. Codes are written most significant bit first."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from starledger.llm.workers import sizes_to_offsets

# A code must fit in the four-byte window that begins at the byte containing its first bit.
MAX_CODE_LENGTH = 24


def compute_limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids in {max_bits} bits; the most is {MAX_CODE_LENGTH} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages, leaf_masks = np.zeros(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(1, 2 * len(used_ids) - 2)
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given code lengths. Codes are assigned in order of length, then id.

    Each block is encoded with checkpoints: the bit offset of every `stride`-th id. Decoding can start at any
    checkpoint, and `decode` is vectorized across all of them.
    """

    def __init__(self, lengths: Sequence[int], stride: int):
        self.lengths = np.asarray(lengths, np.int64)
        self.stride = stride
        self._bits = max(1, int(self.lengths.max(initial=0)))
        used_ids = np.flatnonzero(self.lengths)
        self._in_order = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        self._table_shares = 1 << self._bits - self.lengths[self._in_order]

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty block of ids and return its bitstream and checkpoints."""
        ids = ids.astype(np.intp)
        bit_offsets = sizes_to_offsets(self.lengths[ids])
        starts = bit_offsets[:-1]
        # Shift each code into a 64-bit window starting at its 32-bit word. Codes never overlap, so summing merges them.
        shifted_codes = self._left_aligned[ids] >> (starts & 31).view(np.uint64)
        merged = np.add.reduceat(
            shifted_codes, np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        )
        words = np.zeros(len(merged) + 1, np.uint32)
        words[:-1] = merged >> 32
        words[1:] |= merged.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            starts[:: self.stride].copy(),
        )

    def decode(
        self, bitstream: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode `counts[i]` ids (at most `stride`) from a byte array, starting at each bit offset `checkpoints[i]`."""
        ids_table, lengths_table = self._tables
        num_steps = int(counts.max(initial=0))
        padded = np.concatenate(
            [bitstream, np.zeros(num_steps * self._bits // 8 + 8, np.uint8)]
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        ids = np.empty((num_steps, len(checkpoints)), np.uint32)
        bit_offsets = checkpoints.astype(np.int64)
        for step in range(num_steps):
            lookahead = (
                windows[bit_offsets >> 3] >> 32 - self._bits - (bit_offsets & 7)
            ) & (1 << self._bits) - 1
            ids[step] = ids_table[lookahead]
            bit_offsets += lengths_table[lookahead]
        return ids.T[np.arange(num_steps) < counts[:, None]]

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = (
            sizes_to_offsets(self._table_shares)[:-1].astype(np.uint64)
            << 64 - self._bits
        )
        return codes

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from each bit pattern of the longest code length to the id and length of its first code."""
        ids = np.resize(np.repeat(self._in_order, self._table_shares), 1 << self._bits)
        return ids.astype(np.uint32), self.lengths[ids].astype(np.uint8)
