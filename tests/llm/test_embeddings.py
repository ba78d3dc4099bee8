"""Tests for embedding near-duplicate detection, checked against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.llm.embeddings import link_near_duplicates
from tallyhouse.llm.multi_index import MultiIndex, multi_sequence
from tests.llm.support import COLLIDING_COLUMNS, records, find_component_min_ids

SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)


def collect_near_duplicate_links(spark, rows, **options):
    vectors = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    vectors = vectors.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*COLLIDING_COLUMNS, "kept", "n_links")
        ),
    )
    return records(link_near_duplicates(vectors, **options))


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_cells_are_visited_in_order_of_distance():
    row_distances = [0, 1, 5, 9]
    column_distances = [0, 2, 3, 20]
    cell_distances = [
        row_distances[row] + column_distances[column]
        for row, column in multi_sequence(row_distances, column_distances, 9)
    ]
    assert cell_distances == sorted(
        x + y for x in row_distances for y in column_distances if x + y <= 9
    )


def test_calibrated_index_meets_recall_target_while_probing_few_cells():
    rng = np.random.default_rng(1)
    sample = normalize_rows(rng.normal(size=(4_000, 64)))
    queries = normalize_rows(rng.normal(size=(2_000, 64)))
    index = MultiIndex.fit(sample, centroids=32, threshold=0.98, recall=0.95)
    neighbours = queries + 0.2 * normalize_rows(rng.normal(size=queries.shape))
    query_cells, neighbour_cells = (
        index.cells(pa.array(vectors.tolist())).to_pylist()
        for vectors in (queries, neighbours)
    )
    assert (
        np.mean(
            [
                cells[0] in probed_cells
                for cells, probed_cells in zip(neighbour_cells, query_cells)
            ]
        )
        > 0.93
    )
    assert np.mean(list(map(len, query_cells))) < 0.02 * 32**2


def test_links_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.normal(size=(400, 32)))
    points = np.repeat(centres, [250, *rng.integers(1, 5, 399)], axis=0)
    points = normalize_rows(
        points + 0.14 * normalize_rows(rng.normal(size=points.shape))
    )
    points = np.vstack([points, points[:40]]) * 3
    labels = rng.integers(0, 2, len(points))
    expected_adjacency = (
        (normalize_rows(points) @ normalize_rows(points).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    expected_components = find_component_min_ids(
        list(range(len(points))), np.argwhere(expected_adjacency).tolist()
    )

    rows = zip(range(len(points)), points.tolist(), labels.tolist())
    actual = sorted(
        collect_near_duplicate_links(spark, rows, sample_rows=600, tile_rows=40),
        key=lambda row: row["vec_id"],
    )
    link_counts = np.array([row["n_links"] for row in actual])
    assert (link_counts <= expected_adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.99 * expected_adjacency.sum()
    assert all(
        expected_components[row["component_id"]] == expected_components[row["vec_id"]]
        for row in actual
    )
    assert (
        np.mean(
            [
                row["component_id"] == expected_components[row["vec_id"]]
                for row in actual
            ]
        )
        >= 0.99
    )
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
        (24, [1.0], 1),
    ]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    actual = [
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in collect_near_duplicate_links(spark, rows + duplicate_rows)
    ]
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicate_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    assert collect_near_duplicate_links(spark, []) == []
