"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-mixed bits: the golden ratio constant and the first SplitMix64 multiplier.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and sequence lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def from_list_array(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and lengths of an Arrow list array, which must not contain nulls."""
    return array.flatten().to_numpy(), array.value_lengths().to_numpy().astype(np.int64)


def from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and lengths of an Arrow string or binary array, which must not contain nulls."""
    items = array.cast(pa.large_binary()).to_pylist()
    return np.frombuffer(b"".join(items), np.uint8), np.fromiter(
        map(len, items), np.int64, len(items)
    )


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [np.asarray(table[name]) for name in names]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that each output bit depends on all input bits."""
    mixed = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class RangeHasher:
    """Constant-time polynomial hashing of array ranges. Equal subarrays have the same hash at any position."""

    def __init__(self, values: np.ndarray):
        num_powers = 1 << max(len(values).bit_length(), 20)
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), num_powers)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * _powers(_HASH_BASE, num_powers)[: len(values)], out=self._sums[1:]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
