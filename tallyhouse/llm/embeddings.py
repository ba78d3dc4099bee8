"""Cluster near-duplicate embeddings: search an inverted multi-index, then verify by exact cosine similarity.

Each vector is indexed in one cell and probes nearby cells as a query. A cell's indexed vectors are compared with its
queries in tiles of bounded size, which spreads a skewed cell across many tasks. Each tile emits only link counts and
a spanning forest of its links, never the full list of pairs. Identical vectors are deduplicated before the search.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import columns_to_numpy
from tallyhouse.llm.corpus import skew_join, digest
from tallyhouse.llm.multi_index import MultiIndex, l2_normalise
from tallyhouse.llm.workers import distribute_library
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.files import Scratch, materialize

THRESHOLD = 0.98
TARGET_RECALL = 0.999
# Maximum number of vectors used to fit and calibrate the codebooks.
SAMPLE_ROWS = 20_000
# Approximate limit on the number of indexed vectors, and of queries, in one tile.
TILE_ROWS = 512

# The grid is sized so that the most frequent label has about this many vectors per cell.
_TARGET_ROWS_PER_CELL = 32
_MIN_CENTROIDS = 8
_SAMPLE_ROWS_PER_CENTROID = 8
_CELL_KEY = ("label", "width", "cell")


def link_near_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to a DataFrame with `vec_id`, `embedding` and `label` columns.

    Two rows are linked if the search finds the pair, their labels and dimensions match, and their double-precision
    cosine similarity is at least `threshold`. `component_id` is the minimum id in a row's connected component, and
    the row with that id is marked `kept`. A row has no links if its label is null, or if its vector is null, empty,
    all zeros or contains a null or non-finite value. Duplicate rows are linked to each other. Rows with a null id
    are linked normally but never marked `kept`.
    """
    spark = vectors.sparkSession
    distribute_library(spark)
    key = digest(F.to_json(F.struct("label", "embedding")))
    aggs = alias_columns(
        label=F.first("label"),
        embedding=F.first("embedding"),
        rows=F.count("*"),
        vec_id=F.min("vec_id"),
    )
    deduplicated = vectors.filter(_is_comparable()).groupBy(key.alias("key")).agg(*aggs)
    with_node_ids = deduplicated.withColumns(
        {"node": F.monotonically_increasing_id(), "width": F.size("embedding")}
    )
    with Scratch(spark) as scratch:
        nodes = scratch.keep(with_node_ids)
        index = _fit_index(nodes, threshold, target_recall, sample_rows)

        def find_probe_cells(embeddings: pa.Array) -> pa.Array:
            return index.cells(embeddings)

        cells = F.arrow_udf(find_probe_cells, "array<long>")("embedding").alias("cells")
        assignments = _assign_tiles(
            scratch.keep(nodes.select("node", "label", "width", cells)), tile_rows
        )
        tiles = lookup_join(
            assignments, nodes.select("node", "rows", "embedding"), ["node"]
        ).groupBy(*_CELL_KEY, "tile")
        tile_links = tiles.applyInArrow(
            lambda tile: _verify_tile_pairs(tile, threshold),
            "node long, links long, root long",
        )
        link_summary = materialize(_summarise_links(nodes, scratch.keep(tile_links)))
    component_id = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return skew_join(vectors, key, link_summary).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component_id,
            "kept": F.coalesce(F.col("vec_id") == component_id, F.lit(False)),
        }
    )


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _fit_index(
    nodes: DataFrame, threshold: float, target_recall: float, sample_rows: int
) -> MultiIndex:
    total_count, max_label_count = (
        nodes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total_count:
        return MultiIndex((np.zeros((1, 1)),) * 2)
    uniform_hash = F.shiftrightunsigned(F.xxhash64("key"), 11) / 2.0**53
    sampled_nodes = nodes.select("embedding", uniform_hash.alias("draw")).filter(
        F.col("draw") < sample_rows / total_count
    )
    sample = (
        sampled_nodes.orderBy("draw")
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    target_centroids = max(
        ceil(sqrt(max_label_count / _TARGET_ROWS_PER_CELL)), _MIN_CENTROIDS
    )
    num_centroids = min(target_centroids, ceil(len(sample) / _SAMPLE_ROWS_PER_CENTROID))
    return MultiIndex.fit(l2_normalise(sample), num_centroids, threshold, target_recall)


def _assign_tiles(node_cells: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each node to its tiles, as an indexed vector (`stop` = 0) or as a query (`stop` > 0).

    A node probes only its own cell and cells with higher ids, so each pair is compared in at most one cell.
    """
    indexed_cell = F.col("cells")[0]
    assigned_cells = F.concat(
        F.array(indexed_cell), F.filter("cells", lambda cell: cell >= indexed_cell)
    )
    assignments = node_cells.select(
        "node", "label", "width", F.posexplode(assigned_cells).alias("stop", "cell")
    )
    is_indexed = F.col("stop") == 0
    cell_sizes = assignments.groupBy(*_CELL_KEY).agg(
        *alias_columns(
            residents=F.count_if(is_indexed), visitors=F.count_if(~is_indexed)
        )
    )
    assignments = lookup_join(
        assignments,
        cell_sizes.filter("residents > 0 AND visitors > 1"),
        _CELL_KEY,
        "inner",
    )

    grid_width = F.ceil(F.col("residents") / tile_rows)
    grid_height = F.ceil(F.col("visitors") / tile_rows)
    grid_col = F.pmod(F.xxhash64("node"), grid_width)
    grid_row = F.pmod(F.xxhash64("node"), grid_height)
    tiles_in_col = F.sequence(grid_col, grid_width * grid_height - 1, grid_width)
    tiles_in_row = F.sequence(grid_row * grid_width, (grid_row + 1) * grid_width - 1)
    return assignments.select(
        "node",
        "stop",
        *_CELL_KEY,
        F.explode(F.when(is_indexed, tiles_in_col).otherwise(tiles_in_row)).alias(
            "tile"
        ),
    )


def _verify_tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's pairs by cosine similarity, returning each linked node's link count and local component root."""
    node_ids, probe_rank, row_counts = columns_to_numpy(tile, "node", "stop", "rows")
    unit_vectors = l2_normalise(tile["embedding"].combine_chunks())
    (indexed,), (queries,) = np.nonzero(probe_rank == 0), np.nonzero(probe_rank > 0)
    is_canonical_pair = (probe_rank[queries, None] > 1) | (
        node_ids[queries, None] < node_ids[indexed]
    )
    query_pos, indexed_pos = np.nonzero(
        (unit_vectors[queries] @ unit_vectors[indexed].T >= threshold)
        & is_canonical_pair
    )
    src = np.append(queries[query_pos], indexed[indexed_pos])
    dst = np.append(indexed[indexed_pos], queries[query_pos])

    root = np.arange(len(node_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, root[src], root[dst])
        root = root[root]
    link_counts = np.zeros_like(row_counts)
    np.add.at(link_counts, src, row_counts[dst])
    return pa.table(
        {"node": node_ids, "links": link_counts, "root": node_ids[root]}
    ).filter(link_counts > 0)


def _summarise_links(nodes: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return the link count and connected component id of each distinct vector."""
    components = connected_components(
        tile_links.select(*alias_columns(source="node", target="root"))
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = nodes.join(link_counts, "node", "left").join(components, "node", "left")
    clustered = clustered.withColumn("component", F.coalesce("component", "node"))
    component_ids = clustered.groupBy("component").agg(
        F.min("vec_id").cast("long").alias("component_id")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("rows") - 1
    return lookup_join(clustered, component_ids, ["component"]).select(
        "key", n_links.alias("n_links"), "component_id"
    )
