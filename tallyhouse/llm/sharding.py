"""Assign documents to shards balanced by byte size using Karmarkar-Karp differencing, keeping groups together.

Each group starts as a partial partition with one non-empty shard. The two partial partitions with the largest
spread are merged, pairing the largest shard of one with the smallest of the other, until one partition remains.

The algorithm is sequential, so it is applied hierarchically to batches of bounded size. Each level defers the
largest items and partitions random batches of the rest into balanced bundles, which become the next level's items.
The final batch contains the remaining items and all deferred ones: outliers that must be balanced against
everything else, and items of every scale to reduce the remaining imbalance.
"""

import heapq
from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    skew_join_with_row_number,
    digest,
    row_key,
    temp_column_name,
    text_key,
    text_or_empty,
)
from tallyhouse.llm.workers import distribute_library
from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import SortedSlices
from tallyhouse.sources.files import Scratch, materialize

# A batch has about this many items per shard, so each level reduces the item count by this factor.
ITEMS_PER_BATCH = 512


def stored_size_bytes() -> Column:
    """Return a document's stored size in a shard: the UTF-8 byte length of its text plus one separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    group_by: Sequence[str] = (),
    bundle_items: int = ITEMS_PER_BATCH,
) -> DataFrame:
    """Add each row's zero-based `shard` and `slot`, its position within the shard. Slots have no gaps.

    Rows with the same `group_by` values (by default, the same text) get consecutive slots in the same shard.
    Nulls compare equal, and null text is treated as empty. A group larger than the average shard size gets its own
    shard; with fewer groups than shards, some shards are empty. Duplicate rows each get their own slot. Ties are
    broken by digest, so the result does not depend on row order or partitioning.
    """
    distribute_library(docs.sparkSession)
    group_key = digest(F.to_json(F.struct(*group_by))) if group_by else text_key()
    doc_sizes = docs.select(
        *alias_columns(item=group_key, key=row_key(*group_by), size=stored_size_bytes())
    )
    with Scratch(docs.sparkSession) as scratch:
        key_totals = scratch.keep(
            doc_sizes.groupBy("item", "key").agg(
                *alias_columns(rows=F.count("*"), size=F.sum("size"))
            )
        )
        assignments = lookup_join(
            key_totals,
            _assign_items_to_shards(
                _totals(key_totals, "item"), shards, bundle_items, scratch
            ),
            ["item"],
        )
        sorted_slices = SortedSlices.of(
            scratch.keep(assignments), ["shard", "item", "key"], scratch
        )
        running_counts = sorted_slices.with_running_sum(
            "rows_so_far", F.col("rows"), within=["shard"]
        ).rows()
        plan = materialize(
            running_counts.select(
                "key", "rows", "shard", *alias_columns(slot="rows_so_far - rows")
            )
        )
    row_number_col = temp_column_name()
    assigned = skew_join_with_row_number(docs, row_key(*group_by), plan, row_number_col)
    return assigned.withColumn("slot", F.col("slot") + F.col(row_number_col)).drop(
        row_number_col
    )


def range_partition_by_slot(assigned: DataFrame) -> DataFrame:
    """Range-partition and sort the output of `assign_shards` by shard and slot, so many tasks can write each shard."""
    return assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard, with files and rows in slot order."""
    range_partition_by_slot(assigned).write.partitionBy("shard").parquet(path)


def partition_by_largest_differencing(
    sizes: Sequence[int], num_subsets: int
) -> list[int]:
    """Partition items into `num_subsets` balanced subsets and return each item's subset index, largest first from 0."""
    # A partial partition lists its non-empty subsets as (total size, representative item), largest first.
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tie_breaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        subsets = (
            first[: num_subsets - len(second)] + second[: num_subsets - len(first)]
        )
        subset_pairs = zip(
            first[num_subsets - len(second) :],
            reversed(second[num_subsets - len(first) :]),
        )
        for (total, item), (other_total, other_item) in subset_pairs:
            subsets.append((total + other_total, item))
            merges.append((other_item, item))
        subsets.sort(reverse=True)
        spread = subsets[0][0] - (subsets[-1][0] if len(subsets) == num_subsets else 0)
        heapq.heappush(heap, (-spread, tie_breaker, subsets))

    subset_by_item = {
        item: subset for *_, subsets in heap for subset, (_, item) in enumerate(subsets)
    }
    for other_item, item in reversed(merges):
        subset_by_item[other_item] = subset_by_item[item]
    return [subset_by_item[item] for item in range(len(sizes))]


def _totals(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(F.col(group_col).alias("item")).agg(F.sum("size").alias("size"))


def _partition_in_batches(
    items: DataFrame, num_batches: int, num_subsets: int
) -> DataFrame:
    """Hash items into batches and partition each batch, adding the `batch` and `subset` columns."""

    def partition_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("item")
        subsets = partition_by_largest_differencing(
            batch["size"].to_pylist(), num_subsets
        )
        return batch.append_column("subset", pa.array(subsets, pa.int32()))

    batched_items = items.select(
        "item", "size", F.pmod(F.xxhash64("item"), F.lit(num_batches)).alias("batch")
    )
    return batched_items.groupBy("batch").applyInArrow(
        partition_batch, "item binary, size long, batch long, subset int"
    )


def _assign_items_to_shards(
    groups: DataFrame, shards: int, bundle_items: int, scratch: Scratch
) -> DataFrame:
    """Assign each `item` to a `shard` by hierarchical differencing."""
    batch_size = shards * bundle_items
    items = scratch.keep(groups)
    deferred_items = []
    levels = []
    while (excess_count := items.count() - batch_size) > 0:
        largest_items = scratch.keep(
            items.orderBy(F.desc("size"), F.desc("item")).limit(batch_size)
        )
        cutoff = largest_items.agg(F.min(F.struct("size", "item"))).scalar()
        partitioned = _partition_in_batches(
            items.filter(F.struct("size", "item") < cutoff),
            ceil(excess_count / batch_size),
            shards,
        )
        bundle_id = F.concat_ws("/", F.lit(len(levels)), "batch", "subset").cast(
            "binary"
        )
        levels.append(
            scratch.keep(partitioned.select("item", "size", bundle_id.alias("bundle")))
        )
        deferred_items.append(largest_items)
        items = scratch.keep(_totals(levels[-1], "bundle"))

    final_batch = _partition_in_batches(union_all([items, *deferred_items]), 1, shards)
    assignments = root_assignments = scratch.keep(
        final_batch.select("item", F.col("subset").alias("shard"))
    )
    for members in reversed(levels):
        member_assignments = lookup_join(
            members,
            assignments.withColumnRenamed("item", "bundle"),
            ["bundle"],
            "inner",
        )
        assignments = root_assignments.unionByName(
            member_assignments.select("item", "shard")
        )
    return assignments
