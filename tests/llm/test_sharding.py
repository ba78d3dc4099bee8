"""Tests for the largest differencing method on known inputs, and for sharding invariants."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tallyhouse.llm.sharding import (
    assign_shards,
    partition_by_largest_differencing,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    identities,
    numbered,
    make_random_text,
    records,
)


def loads(sizes, assignments):
    totals = Counter()
    for size, shard in zip(sizes, assignments, strict=True):
        totals[shard] += size
    return sorted(totals.values())


def check_shard_sizes(actual, input_rows, group_key):
    assert identities(actual) == Counter(input_rows)
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in actual:
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_group[row[group_key]].add(row["shard"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return loads(
        [len((row["text"] or "").encode()) + 1 for row in actual],
        [row["shard"] for row in actual],
    )


def test_largest_differencing_on_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert loads(sizes, partition_by_largest_differencing(sizes, 2)) == [14, 16]
    assert loads(sizes, partition_by_largest_differencing(sizes, 3)) == [8, 11, 11]
    assert loads(sizes, partition_by_largest_differencing(sizes, 8)) == sorted(sizes)
    assert partition_by_largest_differencing([], 8) == []


def test_largest_differencing_balances_better_than_greedy():
    rng = random.Random(1)
    sizes = [rng.randint(1, 10**9) for _ in range(1_000)]
    greedy_totals = [0] * 8
    for size in sorted(sizes, reverse=True):
        greedy_totals[greedy_totals.index(min(greedy_totals))] += size
    totals = loads(sizes, partition_by_largest_differencing(sizes, 8))
    assert totals[-1] - totals[0] < (max(greedy_totals) - min(greedy_totals)) / 10


def test_multilevel_sharding_balances_skewed_groups_regardless_of_row_order(spark):
    rng = random.Random(2)
    texts = [make_random_text(rng, rng.randint(1, 90)) for _ in range(900)] + [
        make_random_text(rng, 20)
    ] * 450
    rows = numbered([*texts, make_random_text(rng, 8_000)]) + EDGE_CASE_ROWS
    actual, actual_reversed = (
        records(assign_shards(make_corpus_df(spark, input_rows), 4, bundle_items=12))
        for input_rows in (rows, rows[::-1])
    )
    totals = check_shard_sizes(actual, rows, "text")
    assert len(totals) == 4
    assert totals[-1] - totals[0] < 0.005 * totals[0]
    assert sorted(actual, key=repr) == sorted(actual_reversed, key=repr)


def test_oversized_group_is_not_split_and_shards_are_written_in_order(spark, tmp_path):
    rows = numbered(["x" * 99] * 30) + [(100 + i, "y" * 9, f"s{i}") for i in range(20)]
    sharded_df = assign_shards(make_corpus_df(spark, rows), 3, group_by=["source"])
    assert check_shard_sizes(records(sharded_df), rows, "source") == [100, 100, 3_000]
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(30))


def test_handles_empty_input(spark):
    assert records(assign_shards(make_corpus_df(spark, []), 8)) == []
