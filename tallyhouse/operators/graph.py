"""Connected components and reachability using iterative joins. Each iteration is written to shared storage."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.files import Scratch, materialize

# Double the search depth only if that generates at most this many candidates per known path.
_CANDIDATES_PER_PATH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node.

    `edges` has the columns `source` and `target` and is treated as undirected. The minimum node of a
    component has no row of its own.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows and long chains are halved in each
    iteration. A node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    endpoints = alias_columns(
        high=F.greatest("source", "target"), low=F.least("source", "target")
    )
    with Scratch(edges.sparkSession) as scratch:
        graph = scratch.keep(
            edges.filter(F.col("source") != F.col("target"))
            .select(*endpoints)
            .distinct()
        )
        while not _is_star_forest(graph):
            graph = scratch.keep(_small_star(_large_star(graph)))
        return materialize(graph.select(*alias_columns(node="high", component="low")))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        lookup_join(edges, parents, ["low"])
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _find_min_neighbours(edges), ["high"])
        .select(*alias_columns(high=child, low="lowest"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("has_lower", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(links=F.count("*"), has_lower=F.max("has_lower"))
    )
    return degrees.filter((F.col("has_lower") == 1) & (F.col("links") > 1)).isEmpty()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable (`source`, `target`) pair in a directed graph, with its minimum `depth`.

    A node on a cycle reaches itself. Each iteration extends only the frontier (the longest paths so far) and drops
    known pairs, so the search terminates on cycles. The frontier is extended by every known path, doubling the depth,
    or by one edge if the join fan-out would be too large, as around a high-degree node. Both give the same result.
    """
    paths = materialize(
        edges.select("source", "target", F.lit(1).alias("depth")).distinct()
    )
    new_paths, depth = paths, 1
    while True:
        frontier = new_paths.filter(F.col("depth") == depth).select(
            "source", F.col("target").alias("via")
        )
        outgoing = paths.withColumnRenamed("source", "via")
        path_count, candidate_count = _count_extensions(frontier, outgoing)
        if not candidate_count:
            return paths
        stride = depth if candidate_count <= _CANDIDATES_PER_PATH * path_count else 1
        new_paths = materialize(
            lookup_join(
                frontier, outgoing.filter(F.col("depth") <= stride), ["via"], "inner"
            )
            .groupBy("source", "target")
            .agg((F.min("depth") + depth).alias("depth"))
            .join(paths, ["source", "target"], "left_anti")
        )
        paths = paths.unionByName(new_paths)
        depth = depth + stride


def _count_extensions(frontier: DataFrame, outgoing: DataFrame) -> Row:
    """Count the outgoing paths and the rows that joining them to the frontier would produce."""
    endpoints = union_all(
        [
            frontier.selectExpr("via", "1 AS arriving"),
            outgoing.selectExpr("via", "1 AS leaving"),
        ]
    )
    degrees = endpoints.groupBy("via").agg(
        *alias_columns(arriving=F.count("arriving"), leaving=F.count("leaving"))
    )
    return degrees.agg(
        F.sum("leaving"), F.sum(F.col("arriving").cast("double") * F.col("leaving"))
    ).first()
