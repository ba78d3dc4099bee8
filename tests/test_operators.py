"""Tests for the relational operators against brute-force implementations and under data skew."""

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.graph import connected_components, shortest_paths
from tallyhouse.operators.groups import with_first_occurrences
from tallyhouse.operators.joins import as_of_join, lookup_join
from tallyhouse.operators.ranking import SortedSlices, top_n
from tallyhouse.operators.records import get_latest_records
from tests.support import collect_as_dict, get_executed_plan, rows


@pytest.fixture
def small_tasks(configure):
    """Simulate large inputs by disabling auto-broadcast and partition coalescing and lowering skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "24",
        }
    )


@pytest.fixture
def scored_rows(spark):
    """Return skewed data where one team and one score each cover about half the rows, with nulls in both columns."""
    rng = random.Random(1)
    data = [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", "a", "z", None]),
            rng.choice([5, 5, 5, None, -2, row_id]),
        )
        for row_id in range(600)
    ]
    return spark.createDataFrame(data, "id int, team string, score int")


def test_get_latest_records_keeps_highest_id_and_treats_null_keys_as_equal(spark):
    versions_df = spark.createDataFrame(
        [("a", 2), ("a", 2), ("a", 1), (None, 3), (None, 4), ("", 5)],
        "k string, record_id int",
    )
    latest_df = get_latest_records(versions_df, ["k"])
    assert rows(latest_df) == [(None, 4), ("", 5), ("a", 2)]
    assert "row_number(), 1, Partial" in get_executed_plan(latest_df)


def test_first_occurrences_count_distinct_values_per_group_in_one_shuffle(spark):
    data = [
        ("a", "x", 1),
        ("a", "y", 1),
        ("a", "x", None),
        ("a", "", 1),
        ("b", None, None),
    ]
    data += [(None, "x", 2), (None, "x", 2), (None, "x", 1)]
    df = spark.createDataFrame(data, "k string, word string, size int")
    flagged_df = with_first_occurrences(
        df, ["k"], new_word="word", new_size=F.col("size")
    )
    counts_df = flagged_df.groupBy("k").agg(
        F.count("new_word"), F.count("new_size"), F.sum("size")
    )
    assert rows(counts_df) == [(None, 1, 2, 5), ("a", 3, 1, 3), ("b", 0, 0, None)]
    assert get_executed_plan(counts_df).count("Exchange ") == 1


@pytest.mark.usefixtures("small_tasks")
def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark):
    id_col = F.col("id")
    join_key = F.when(id_col % 3 == 0, 0).when(id_col > 1, id_col % 1100).alias("key")
    facts_df = spark.range(0, 60_000, 1, 12).select(
        join_key, F.md5(id_col.cast("string")).alias("payload")
    )
    lookup_df = spark.range(3000).groupBy((id_col % 1000).alias("key")).count()

    lookup_join_df = lookup_join(facts_df, lookup_df, ["key"])
    plain_join_df = facts_df.join(lookup_df, "key", "left")
    assert "skew=true" in get_executed_plan(lookup_join_df)
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert rows(lookup_join_df) == rows(plain_join_df)


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(2)

    def random_date():
        return date(2024, 1, 1) + timedelta(days=rng.randrange(700))

    starts = {(key, random_date()) for key in ["dense"] * 300 + ["sparse"] * 4} | {
        ("open", date.min),
        ("open", date.max),
    }
    history = [(key, since, float(i)) for i, (key, since) in enumerate(sorted(starts))]
    lookup_dates = [None, date.min, date.max, *(random_date() for _ in range(150))]
    lookups = [
        (key, day)
        for key in ("dense", "sparse", "open", "unknown", None)
        for day in lookup_dates
    ]

    def find_rate_as_of(key, day):
        return max(
            (
                (since, rate)
                for k, since, rate in history
                if k == key and day and since <= day
            ),
            default=(None, None),
        )

    joined_df = as_of_join(
        spark.createDataFrame(lookups, "key string, day date"),
        spark.createDataFrame(history, "key string, since date, rate double"),
        ["key"],
        day="day",
        since="since",
    )
    assert sorted(rows(joined_df), key=repr) == sorted(
        ((*row, *find_rate_as_of(*row)) for row in lookups), key=repr
    )


def test_top_n_adds_row_numbers_and_handles_fewer_than_n_rows(spark):
    assert rows(top_n(spark.range(5), [F.desc("id")], 2)) == [(3, 2), (4, 1)]
    assert rows(top_n(spark.range(1), ["id"], 20)) == [(0, 1)]


@pytest.mark.usefixtures("small_tasks")
def test_rank_and_running_sum_across_partitions_match_global_window(scored_rows):
    order_by = [F.desc("score"), "id"]
    slices = (
        SortedSlices.of(scored_rows, order_by)
        .with_rank("rank", by="score")
        .with_running_sum("sum", F.col("score"))
    )
    expected_df = scored_rows.select(
        "*",
        F.rank().over(Window.orderBy(order_by[0])).alias("rank"),
        F.sum("score").over(Window.orderBy(*order_by)).alias("sum"),
    )
    assert rows(slices.rows(), *expected_df.columns) == rows(expected_df)


@pytest.mark.usefixtures("small_tasks")
def test_running_sum_distributes_skewed_group_across_partitions(scored_rows):
    slices = SortedSlices.of(scored_rows, ["team", "id"]).with_running_sum(
        "sum", F.col("score"), within=["team"]
    )
    expected_df = scored_rows.withColumn(
        "sum", F.sum("score").over(Window.partitionBy("team").orderBy("id"))
    )
    assert rows(slices.rows(), *expected_df.columns) == rows(expected_df)
    assert slices.stored.filter("team = 'hot'").select("_slice").distinct().count() >= 8
    partition_counts_df = (
        slices.rows().groupBy(F.spark_partition_id()).agg(F.count("sum").alias("rows"))
    )
    assert max(rows(partition_counts_df, "rows")) < (40,)


def bfs_distances(edges, start):
    """Return the shortest path length from `start` to each node reachable via at least one edge."""
    depths, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            target for source, target in edges if source in frontier
        } - depths.keys()
        depths |= dict.fromkeys(frontier, depth)
    return depths


def make_edge_case_graph():
    """Build a long shuffled chain, a bidirectional hub, a cycle, a self-loop, a duplicate edge and random edges."""
    rng = random.Random(3)
    chain = [f"c{i:02}" for i in rng.sample(range(60), 60)]
    hub_edges = [edge for i in range(30) for edge in (("zz", f"h{i}"), (f"h{i}", "zz"))]
    random_edges = [
        (f"t{rng.randrange(25)}", f"t{rng.randrange(25)}") for _ in range(30)
    ]
    return [
        *pairwise(chain),
        *hub_edges,
        *pairwise("abcda"),
        ("s", "s"),
        ("a", "b"),
        ("", "é"),
        *random_edges,
    ]


def test_connected_components_match_bfs(spark):
    edges = make_edge_case_graph()
    undirected_edges = edges + [edge[::-1] for edge in edges]
    roots = {
        node: min(bfs_distances(undirected_edges, node)) for node, _ in undirected_edges
    }
    result_df = connected_components(
        spark.createDataFrame(edges, "source string, target string")
    )
    assert collect_as_dict(result_df, "node", "component") == {
        node: root for node, root in roots.items() if node != root
    }


def test_shortest_paths_match_bfs(spark):
    edges = make_edge_case_graph()
    expected = {
        (start, *node_depth)
        for start, _ in edges
        for node_depth in bfs_distances(edges, start).items()
    }
    assert rows(
        shortest_paths(spark.createDataFrame(edges, "source string, target string"))
    ) == sorted(expected)
