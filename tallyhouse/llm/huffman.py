"""Canonical, length-limited Huffman codes for token ids, with table-driven decoding from checkpoints."""

from functools import cached_property

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, run_start_mask

MAX_CODE_BITS = 18
# Number of ids between a block's checkpoints, the recorded bit offsets at which decoding can start.
CHECKPOINT_INTERVAL = 256

# A code must fit in a byte-aligned 32-bit read, whichever bit of the first byte it starts at.
_MAX_DECODABLE_BITS = 25
# Each decoding table entry packs an id in the high bits and its code length in this many low bits.
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Return the optimal code length of each id, limited to `max_bits`. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). If only one id occurs, it gets a one-bit code.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= _MAX_DECODABLE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded and decoded with at most {max_bits} bits each."
        )
    weights = counts[used_ids]
    items = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        merged = np.append(weights, items[:-1:2] + items[1::2])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        leaf_masks.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._shares = 1 << (self._bits - lengths[self._ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code of each id, left-aligned in a uint64."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._bits)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each bit pattern of the maximum code length to its first id and code length."""
        return np.repeat(
            self._ids << _LENGTH_BITS | self.lengths[self._ids], self._shares
        ).astype(np.uint32)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, most significant bit first, and return the payload and checkpoint bit offsets."""
        ids = ids.astype(np.intp)
        bit_offsets = lengths_to_offsets(self.lengths.take(ids))[:-1]
        shifted = self._codes.take(ids) >> (bit_offsets & 31).view(np.uint64)
        # Sum the codes that start in the same 32-bit word, then carry any overflow bits into the next word.
        sums = np.add.reduceat(
            shifted, np.flatnonzero(run_start_mask(bit_offsets >> 5))
        )
        words = np.append(sums >> np.uint64(32), np.uint64(0))
        words[1:] |= sums & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), bit_offsets[::CHECKPOINT_INTERVAL]

    def decode(self, payload: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode `count` ids starting at the first of the consecutive `checkpoints`, vectorised across segments."""
        windows = np.ndarray(len(payload), ">u4", payload + bytes(3), strides=1).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty(
            (min(count, CHECKPOINT_INTERVAL), len(bit_offsets)), np.uint32
        )
        for step_entries in entries:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(
                lookahead >> (32 - self._bits), out=step_entries, mode="clip"
            )
            bit_offsets += step_entries & ((1 << _LENGTH_BITS) - 1)
        return entries.T.ravel()[:count] >> _LENGTH_BITS
