"""Split texts into phrases by content-defined chunking, so a repeated passage is split the same way everywhere.

Among any `stride` consecutive positions, the one whose byte n-gram has the lowest hash is a cut point (winnowing:
Schleimer, Wilkerson and Aiken, 2003). A window of `min_bytes` is assigned to the cut point selected from its first
`stride` positions. Its *core* extends from there to the cut point selected from its last positions. Both depend only on
the window's bytes. Identical windows are therefore assigned to suffixes that start with the same phrases, which sort
together in a suffix array over phrases. That array has about one entry per `stride / 2` bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    RangeHasher,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    to_list_array,
)

# A byte range's fingerprint is 55 bits of its hash, followed by its length in these low bits.
LENGTH_MASK = 0xFF
# A byte span is packed into one integer: its start, followed by its exclusive end in this many low bits.
END_BITS = 32
# Size of each encoded word in the output of `word_codes`.
CODE_BYTES = 8

PARSE_SCHEMA = "names array<long>, leads array<long>, periodic array<long>"
# Per suffix: its index in the bundle, its text id, its offset in that text, the fingerprint of the bytes from its first
# window to its cut point, the start of its last window, its shortest core in bytes, and the phrase count in `min_bytes`.
_SUFFIX_FIELDS = ("position", "text_id", "cut", "lead", "last_window", "core", "depth")
BUNDLE_SCHEMA = (
    "symbols array<long>, lengths array<long>, "
    f"suffixes array<struct<{', '.join(f'{name}: long' for name in _SUFFIX_FIELDS)}>>"
)


@dataclass(frozen=True)
class PhraseParser:
    """Splits texts into phrases sized for detecting repeats of at least `min_bytes`."""

    min_bytes: int

    def __post_init__(self) -> None:
        if self.min_bytes < 8:
            raise ValueError("Repeats must be at least 8 bytes long.")

    @property
    def stride(self) -> int:
        """The maximum distance between cut points, always a power of two."""
        return min(128, 1 << (self.min_bytes // 3).bit_length() - 1)

    @property
    def _gram(self) -> int:
        return min(8, self.min_bytes // 4)

    @property
    def _sight(self) -> int:
        """The number of bytes examined to select one cut point."""
        return self.stride + self._gram - 1

    @property
    def least_core(self) -> int:
        """The minimum length of a window's core, in bytes."""
        return self.min_bytes - self._sight - self.stride + 1

    def last_start(self, core_ends: np.ndarray) -> np.ndarray:
        """Return the latest window start for each core end. Any later window's core extends past that end."""
        return core_ends + self._sight - self.min_bytes

    def parse(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Parse texts of at least `min_bytes` into the columns of `PARSE_SCHEMA`.

        A long run of the same phrase is itself a repeat and is recorded in `periodic`. Only its ends need sorting,
        so the fingerprints of its interior phrases are reduced to their lengths.
        """
        data, sizes = from_binary_array(texts)
        offsets = lengths_to_offsets(sizes)
        selected_cuts = self._choices(data)
        is_new_cut = run_start_mask(selected_cuts)
        is_new_cut[offsets[:-1]] = True
        first_windows = np.flatnonzero(is_new_cut)
        text_indices = np.searchsorted(offsets, first_windows, "right") - 1
        in_bounds = first_windows + self._sight <= offsets[text_indices + 1]
        first_windows = first_windows[in_bounds]
        text_indices = text_indices[in_bounds]
        cuts = selected_cuts[first_windows].astype(np.int64)
        ends = np.minimum(np.append(cuts[1:], len(data)), offsets[text_indices + 1])
        hasher = RangeHasher(data)
        fingerprints = _fingerprint_phrases(hasher, cuts, ends)

        run_starts = np.flatnonzero(run_start_mask(fingerprints, text_indices))
        run_lengths = np.diff(run_starts, append=len(fingerprints))
        span_starts = cuts[run_starts]
        span_ends = ends[run_starts + run_lengths - 1]
        margin = 2 * self.min_bytes
        fingerprints[
            (cuts >= np.repeat(span_starts + margin, run_lengths))
            & (ends <= np.repeat(span_ends - margin, run_lengths))
        ] &= LENGTH_MASK
        is_long_run = span_ends - span_starts > 2 * margin
        text_starts = offsets[text_indices[run_starts]]
        periodic_spans = (
            (span_starts - text_starts) << END_BITS | (span_ends - text_starts)
        )[is_long_run]

        phrase_counts = np.bincount(text_indices)
        return {
            "names": to_list_array(fingerprints, phrase_counts),
            "leads": to_list_array(
                _fingerprint_phrases(hasher, first_windows, cuts), phrase_counts
            ),
            "periodic": to_list_array(
                periodic_spans,
                np.bincount(
                    text_indices[run_starts][is_long_run], minlength=len(sizes)
                ),
            ),
        }

    def _choices(self, data: np.ndarray) -> np.ndarray:
        """Return the minimum-hash position in each sliding window of `stride` positions, taking the leftmost on ties."""
        padded = np.append(data, np.zeros(8, np.uint8))
        ngrams = np.ndarray(len(data) - self._gram + 1, "<u8", padded, strides=1)
        min_hashes = ngrams * np.uint64(
            (0x9E3779B97F4A7C15 << 8 * (8 - self._gram)) % (1 << 64)
        )
        min_hashes.view("<u4")[::2] = np.arange(len(min_hashes), dtype=np.uint32)
        for level in range(self.stride.bit_length() - 1):
            min_hashes = np.minimum(
                min_hashes[: -(1 << level)], min_hashes[1 << level :]
            )
        return min_hashes.astype(np.uint32)

    def bundle(self, parsed: pa.RecordBatch) -> pa.RecordBatch:
        """Build one `BUNDLE_SCHEMA` row from parsed texts and the indices of their `repeated` phrases.

        No common prefix can extend past a phrase that occurs only once in the corpus. Only runs of repeated phrases
        therefore need sorting, and only those that contain the entire core of at least one window.
        """
        (fingerprints, phrase_counts), (lead_fingerprints, _) = from_list_array(
            parsed["names"]
        ), from_list_array(parsed["leads"])
        text_indices = parent_indices(phrase_counts)
        phrase_offsets = lengths_to_offsets(phrase_counts)
        bytes_before_first_cut = np.where(
            run_start_mask(text_indices), lead_fingerprints & LENGTH_MASK, 0
        )
        byte_offsets = lengths_to_offsets(
            bytes_before_first_cut + (fingerprints & LENGTH_MASK)
        )
        cuts = byte_offsets[:-1] + bytes_before_first_cut
        text_starts = byte_offsets[phrase_offsets[text_indices]]
        text_ends = byte_offsets[phrase_offsets[text_indices + 1]]
        first_windows = cuts - (lead_fingerprints & LENGTH_MASK)
        last_windows = np.minimum(
            np.append(first_windows[1:], byte_offsets[-1]) - 1,
            text_ends - self.min_bytes,
        )

        repeated_indices, repeated_counts = from_list_array(parsed["repeated"])
        is_repeated = np.zeros(len(fingerprints), bool)
        is_repeated[
            repeated_indices + np.repeat(phrase_offsets[:-1], repeated_counts)
        ] = True
        is_run_start = run_start_mask(is_repeated, text_indices)
        run_ids = np.cumsum(is_run_start) - 1
        run_ends = np.append(np.flatnonzero(is_run_start)[1:], len(fingerprints))[
            run_ids
        ]

        core_ends = (
            np.searchsorted(
                first_windows, first_windows + self.min_bytes - self._sight, "right"
            )
            - 1
        )
        (candidates,) = np.nonzero(
            is_repeated & (first_windows <= last_windows) & (core_ends <= run_ends)
        )
        in_candidate_run = np.isin(run_ids, run_ids[candidates])
        suffix_fields = (
            np.cumsum(in_candidate_run)[candidates] - 1,
            np.asarray(parsed["text_id"])[text_indices[candidates]],
            (cuts - text_starts)[candidates],
            lead_fingerprints[candidates],
            (last_windows - text_starts)[candidates],
            cuts[core_ends[candidates]] - cuts[candidates],
            np.minimum(
                np.searchsorted(byte_offsets, cuts[candidates] + self.min_bytes),
                run_ends[candidates],
            )
            - candidates,
        )
        run_lengths = np.unique(run_ids[in_candidate_run], return_counts=True)[1]
        columns = (
            fingerprints[in_candidate_run],
            run_lengths,
            pa.StructArray.from_arrays(suffix_fields, _SUFFIX_FIELDS),
        )
        list_arrays = [to_list_array(column, [len(column)]) for column in columns]
        return pa.record_batch(list_arrays, names=["symbols", "lengths", "suffixes"])


def word_codes(texts: pa.Array) -> pa.Array:
    """Encode each text as the concatenated fingerprints of its words, splitting on ASCII whitespace."""
    data, sizes = from_binary_array(texts)
    offsets = lengths_to_offsets(sizes)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.append(run_start_mask(in_word), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(in_word[boundaries[:-1]])
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    fingerprints = _fingerprint_phrases(RangeHasher(data), starts, ends)
    buffers = [
        None,
        pa.py_buffer(np.searchsorted(starts, offsets) * CODE_BYTES),
        pa.py_buffer(fingerprints),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _fingerprint_phrases(
    hasher: RangeHasher, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack each byte range's hash and length into a fingerprint.

    The hash is inverted because all-zero bytes hash to zero, which would leave only the length.
    """
    return (~hasher(starts, ends) >> np.uint64(1)).astype(np.int64) & ~LENGTH_MASK | (
        ends - starts
    )
