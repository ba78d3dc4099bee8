"""Distributed suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003).

Positions are split into three residue classes modulo 3. Classes 1 and 2 form the difference-cover sample.

1. Sort and rank the symbol triples that start at the sample positions.
2. Build reduced sequences from those ranks (two thirds of the total length) and sort their suffixes recursively.
3. Merge in the remaining suffixes. Any two suffixes both reach sample positions at an offset of 0, 1 or 2,
   so they can be compared using that many symbols and one rank.

Sequences are stored in batches: rows with a unique `id`, the concatenated positive `symbols`, and the sequence
`lengths`. This makes neighbouring symbols and ranks available without a join. Sorting and merging use sample
sort with four buckets per shuffle partition; only the rows sampled for range bounds are collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tallyhouse.llm.arrays import (
    columns_to_numpy,
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
    run_start_mask,
    to_list_array,
)
from tallyhouse.llm.workers import distribute_library, get_shuffle_partitions
from tallyhouse.sources.files import Scratch

_BUCKETS_PER_PARTITION = 4
_SAMPLES_PER_BUCKET = 16
# A rank stores the bucket id in its high bits and the offset within the bucket in this many low bits.
_BUCKET_OFFSET_BITS = 32

_TRIPLE_COLUMNS = ("first", "second", "third")
_SUFFIX_KEY = ("id", "position")
_MERGE_COLUMNS = ("residue", "first", "second", "rank", "next_rank", "after_next_rank")
_RANK_SCHEMA = "id long, position long, rank long"

_Columns = dict[str, np.ndarray]


def with_suffix_ranks(batches_df: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    """Add a `ranks` column (the inverse suffix array) to materialized sequence batches.

    Ranks are unique but not consecutive. They order the suffixes of all sequences by at least their first `depth`
    symbols, with end-of-sequence sorting before any symbol. Each recursion level triples the prefix length compared.
    """
    distribute_library(batches_df.sparkSession)
    symbol_count = batches_df.agg(F.sum(F.size("symbols"))).first()[0] or 0
    ranks_df = _RecursionLevel(0, symbol_count, scratch).suffix_ranks(
        batches_df.select("id", "symbols", "lengths"), depth
    )
    return _attach_ranks(batches_df, ranks_df)


@dataclass(frozen=True)
class _RecursionLevel:
    """One level of the DC3 recursion. `symbols` is the estimated symbol count at this level."""

    number: int
    symbols: float
    scratch: Scratch

    def suffix_ranks(self, batches_df: DataFrame, depth: int) -> DataFrame:
        """Return the suffix `rank` for each `position` in each batch."""
        if depth <= 3:
            sample_ranks_df = self._name_triples(
                batches_df, (*_TRIPLE_COLUMNS, *_SUFFIX_KEY)
            )
        else:
            triple_ranks_df = self._name_triples(batches_df, _TRIPLE_COLUMNS)
            cogrouped = batches_df.groupBy("id").cogroup(triple_ranks_df.groupBy("id"))
            level = self.number
            reduced_df = cogrouped.applyInArrow(
                lambda batch, ranks: _build_reduced_batch(batch, ranks, level),
                batches_df.schema,
            )
            next_level = _RecursionLevel(level + 1, self.symbols * 2 / 3, self.scratch)
            sample_ranks_df = next_level.suffix_ranks(
                self.scratch.keep(reduced_df), ceil(depth / 3)
            )
        return self._merge(
            self.scratch.keep(_attach_ranks(batches_df, sample_ranks_df))
        )

    def _name_triples(
        self, batches_df: DataFrame, sort_keys: Sequence[str]
    ) -> DataFrame:
        """Rank the sample positions by `sort_keys`, giving equal keys the same rank."""
        build_triples = partial(_build_sample_triples, level=self.number)
        columns = (*_SUFFIX_KEY, *_TRIPLE_COLUMNS)
        splitters = _sample_range_bounds(
            _explode_batches(batches_df, build_triples, columns),
            self.symbols * 2 / 3,
            sort_keys,
        )
        bounds = np.unique(_encode_sort_keys(splitters, sort_keys))

        def assign_buckets(batch: pa.RecordBatch) -> _Columns:
            # Avoid skew: a triple equal to a splitter, as any frequent triple is, gets its own odd-numbered bucket.
            # The bucket alone determines its rank, so its rows can be spread across tasks.
            rows = build_triples(batch)
            encoded_keys = _encode_sort_keys(rows, sort_keys)
            bucket = np.searchsorted(bounds, encoded_keys, "left") + np.searchsorted(
                bounds, encoded_keys, "right"
            )
            salted_task = (rows["id"] + rows["position"]) % (len(bounds) + 1)
            return rows | {
                "bucket": bucket,
                "task": np.where(bucket % 2, salted_task, bucket // 2),
            }

        task_groups = _explode_batches(
            batches_df, assign_buckets, (*columns, "bucket", "task")
        ).groupBy("task")
        return task_groups.applyInArrow(
            lambda rows: _rank_by_keys(rows, sort_keys), _RANK_SCHEMA
        )

    def _merge(self, batches_df: DataFrame) -> DataFrame:
        """Rank all suffixes from the sample `ranks`. Splitters come from class 1, which is comparable to all classes."""
        build_keys = partial(_build_merge_keys, level=self.number)
        columns = (*_SUFFIX_KEY, *_MERGE_COLUMNS)
        splitters = _sample_range_bounds(
            _explode_batches(batches_df, build_keys, columns).filter("residue = 1"),
            self.symbols / 3,
            ["rank"],
        )
        one_step_keys = ("first", "next_rank", "id")
        rank_bounds = splitters["rank"]
        one_step_bounds = np.sort(_encode_sort_keys(splitters, one_step_keys))

        def assign_buckets(batch: pa.RecordBatch) -> _Columns:
            rows = build_keys(batch)
            nonsample_bucket = np.searchsorted(
                one_step_bounds, _encode_sort_keys(rows, one_step_keys)
            )
            return rows | {
                "bucket": np.where(
                    rows["residue"],
                    np.searchsorted(rank_bounds, rows["rank"]),
                    nonsample_bucket,
                )
            }

        return (
            _explode_batches(batches_df, assign_buckets, (*columns, "bucket"))
            .groupBy("bucket")
            .applyInArrow(_rank_merged_suffixes, _RANK_SCHEMA)
        )


class _SequenceBatch:
    """Position index for one batch. Each sequence starts in a random residue class to spread duplicates evenly."""

    def __init__(self, row: pa.RecordBatch | pa.Table, level: int):
        self.id = row["id"][0].as_py()
        self.symbols = row["symbols"][0].values.to_numpy()
        lengths = row["lengths"][0].values.to_numpy()
        self._sequence = parent_indices(lengths)
        self._ends = np.repeat(lengths_to_offsets(lengths)[1:], lengths)
        self.residues = (
            expand_ranges(
                np.random.default_rng([self.id, level]).integers(3, size=len(lengths)),
                lengths,
            )
            % 3
        )
        self.sample = np.concatenate(
            [np.flatnonzero(self.residues == residue) for residue in (1, 2)]
        )

    def ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` positions after each position, or 0 past the end of its sequence."""
        lead_indices = np.arange(len(values)) + offset
        return np.where(
            lead_indices < self._ends, np.append(values, [0, 0])[lead_indices], 0
        )

    def sample_lengths(self) -> np.ndarray:
        """Return the reduced sequence lengths, one per sampled residue class of each sequence."""
        is_start = run_start_mask(
            self._sequence[self.sample], self.residues[self.sample]
        )
        return np.diff(np.flatnonzero(is_start), append=len(is_start))

    def numbered(self, count: int) -> _Columns:
        """Return the `id` and `position` key columns for `count` positions."""
        return {"id": np.full(count, self.id), "position": np.arange(count)}


def _build_sample_triples(row: pa.RecordBatch, level: int) -> _Columns:
    batch = _SequenceBatch(row, level)
    triples = {
        name: batch.ahead(batch.symbols, offset)[batch.sample]
        for offset, name in enumerate(_TRIPLE_COLUMNS)
    }
    return batch.numbered(len(batch.sample)) | triples


def _build_merge_keys(row: pa.RecordBatch, level: int) -> _Columns:
    batch = _SequenceBatch(row, level)
    ranks = np.zeros_like(batch.symbols)
    ranks[batch.sample] = row["ranks"][0].values.to_numpy()
    keys = [batch.residues, batch.symbols, batch.ahead(batch.symbols, 1)]
    keys += [batch.ahead(ranks, offset) for offset in range(3)]
    return batch.numbered(len(ranks)) | dict(zip(_MERGE_COLUMNS, keys))


def _explode_batches(
    batches_df: DataFrame,
    build_rows: Callable[[pa.RecordBatch], _Columns],
    columns: Sequence[str],
) -> DataFrame:
    def explode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for row in range(record_batch.num_rows):
                yield pa.record_batch(build_rows(record_batch.slice(row, 1))).select(
                    columns
                )

    return batches_df.mapInArrow(
        explode_partition, ", ".join(f"{name} long" for name in columns)
    )


def _sort_ranks_by_position(rank_table: pa.Table) -> pa.ListArray:
    positions, ranks = columns_to_numpy(rank_table, "position", "rank")
    ranks_by_position = np.empty(len(ranks), np.int64)
    ranks_by_position[positions] = ranks
    return to_list_array(ranks_by_position, [len(ranks_by_position)])


def _attach_ranks(batches_df: DataFrame, ranks_df: DataFrame) -> DataFrame:
    schema = StructType(list(batches_df.schema)).add("ranks", ArrayType(LongType()))
    cogrouped = batches_df.groupBy("id").cogroup(ranks_df.groupBy("id"))
    return cogrouped.applyInArrow(
        lambda batch, rows: batch.append_column("ranks", _sort_ranks_by_position(rows)),
        schema,
    )


def _build_reduced_batch(
    batch: pa.Table, triple_ranks: pa.Table, level: int
) -> pa.Table:
    lengths = _SequenceBatch(batch, level).sample_lengths()
    columns = [
        batch["id"],
        _sort_ranks_by_position(triple_ranks),
        to_list_array(lengths, [len(lengths)]),
    ]
    return pa.table(columns, names=["id", "symbols", "lengths"])


def _sample_range_bounds(
    rows: DataFrame, estimated_count: float, sort_keys: Sequence[str]
) -> _Columns:
    """Pick evenly spaced splitters from a sample sorted by `sort_keys` and sized by the shuffle partition count."""
    bucket_count = _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    sample = rows.sample(
        min(1.0, bucket_count * _SAMPLES_PER_BUCKET / max(estimated_count, 1)), seed=0
    ).toArrow()
    sorted_sample = sample.sort_by([(key, "ascending") for key in sort_keys])
    return {
        name: np.asarray(sorted_sample[name])[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
        for name in rows.columns
    }


def _encode_sort_keys(rows: _Columns, sort_keys: Sequence[str]) -> np.ndarray:
    """Encode each row's sort keys as a single byte string that preserves tuple ordering."""
    return (
        np.column_stack([rows[key] for key in sort_keys])
        .astype(">u8")
        .view(f"S{8 * len(sort_keys)}")
        .ravel()
    )


def _rank_by_keys(rows: pa.Table, sort_keys: Sequence[str]) -> pa.Table:
    rows = rows.sort_by([(key, "ascending") for key in sort_keys])
    bucket, *key_values = columns_to_numpy(rows, "bucket", *sort_keys)
    dense_rank = np.cumsum(run_start_mask(*key_values))
    rank_in_bucket = (
        dense_rank
        - np.maximum.accumulate(np.where(run_start_mask(bucket), dense_rank, 0))
        + 1
    )
    return rows.select(_SUFFIX_KEY).append_column(
        "rank", pa.array(bucket << _BUCKET_OFFSET_BITS | rank_in_bucket)
    )


def _rank_merged_suffixes(rows: pa.Table) -> pa.Table:
    """Rank a bucket's suffixes by counting the smaller suffixes across each pair of residue classes."""
    rows = rows.sort_by([(key, "ascending") for key in _SUFFIX_KEY])
    bucket, residue, first, second, rank, next_rank, after_next_rank = columns_to_numpy(
        rows, "bucket", *_MERGE_COLUMNS
    )

    def argsort_excluding(excluded_residue: int, *sort_keys: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(residue != excluded_residue)
        return indices[np.lexsort([key[indices] for key in reversed(sort_keys)])]

    smaller_counts = np.zeros(len(rows), np.int64)
    sample_order = argsort_excluding(0, rank)
    smaller_counts[sample_order] = np.arange(len(sample_order))

    one_step_order = argsort_excluding(2, first, next_rank)
    is_nonsample = residue[one_step_order] == 0
    smaller_counts[one_step_order] += np.where(
        is_nonsample, np.arange(len(one_step_order)), np.cumsum(is_nonsample)
    )

    two_step_order = argsort_excluding(1, first, second, after_next_rank)
    is_nonsample = residue[two_step_order] == 0
    smaller_counts[two_step_order] += np.where(
        is_nonsample, np.cumsum(~is_nonsample), np.cumsum(is_nonsample)
    )

    rank_in_bucket = np.empty_like(smaller_counts)
    rank_in_bucket[np.argsort(smaller_counts, kind="stable")] = np.arange(
        1, len(smaller_counts) + 1
    )
    return rows.select(_SUFFIX_KEY).append_column(
        "rank", pa.array(bucket << _BUCKET_OFFSET_BITS | rank_in_bucket)
    )
