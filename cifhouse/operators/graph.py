"""Connected components and shortest paths to sink nodes, in iterations that shorten chains geometrically.

Each iteration is checkpointed to shared scratch storage, so a lost executor costs at most one iteration. A node's
neighbours are only aggregated or joined, never collected, so node degrees can be arbitrarily skewed.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import skew_join, union_all
from cifhouse.runtime.scratch import Scratch

# Number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_CONTRACTION = 100
# Maximum fan-out for pointer jumping. At a node with more unfinished paths, a path waits for the sinks they reach.
JUMPED_WAYS = 16

_PATH = ("source", "target", "hops", "is_finished")
# The search has converged when an iteration's only finished paths are those carried over from the previous one.
_FINISHED = {"finished": "is_finished", "carried": "is_finished AND ways > 0"}


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component` (smallest node id) and `component_size`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Nodes that have only self-loops are omitted.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    for scratch in _iter_scratch_dirs(edges.sparkSession, "components"):
        edges = scratch.store(edges.mapInArrow(_contract_edges, edges.schema))
        nodes, counts = scratch.store_measured(
            aggregate(
                edges.selectExpr(
                    "stack(2, node, parent, parent, NULL) AS (node, parent)"
                ),
                ["node"],
                "coalesce(min(parent), node) AS component",
                "count(parent) = 0 OR (count(parent) = count(*) AND min(parent) = max(parent)) AS is_settled",
            ),
            "count_if(NOT is_settled) AS unsettled",
        )
        nodes = nodes.drop("is_settled")
        if not counts["unsettled"]:
            return skew_join(
                nodes,
                aggregate(nodes, ["component"], "count(*) AS component_size"),
                ["component"],
            )
        edges = _small_star(_large_star(edges, nodes))


def _iter_scratch_dirs(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Yield one scratch directory per iteration, releasing each once the following iteration completes."""
    previous = None
    while True:
        scratch = Scratch(spark, label)
        yield scratch
        if previous:
            previous.release()
        previous = scratch


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = nodes.selectExpr("node AS parent", "component")
    return skew_join(edges, min_neighbours, ["parent"]).selectExpr(
        "node", "component AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate(edges, ["node"], "min(parent) AS least")
    joined = skew_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each component within a bounded chunk of edges into a star, as a map-side combine."""
    for chunk in batched(batches, BATCHES_PER_CONTRACTION):
        endpoints = pa.concat_arrays(
            [batch.column(side) for side in (0, 1) for batch in chunk]
        )
        node_ids = endpoints.unique().sort()
        root = local_connected_components(
            *pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1), len(node_ids)
        )
        leaves = np.flatnonzero(root != np.arange(len(node_ids)))
        yield pa.record_batch(
            [node_ids.take(leaves), node_ids.take(root[leaves])], ["node", "parent"]
        )


def local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, for in-memory edges between `a` and `b`."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def find_reachable_sinks(edges: DataFrame) -> DataFrame:
    """Return each `source` of a directed two-column edge list, each reachable sink (a node with no outgoing edges)
    as `target`, and the minimum `hops` between them. A source that reaches no sink gets one row with nulls.

    Each iteration doubles path lengths along chains. Doubling stops at nodes with high fan-out to avoid building the
    transitive closure. A source whose paths have all finished is stored separately and excluded from later iterations.
    """
    result_dir = Scratch(edges.sparkSession, "ends")
    resolved_paths = []
    edges = edges.toDF("source", "target").filter("source != target")
    sources = edges.select("source").distinct()
    non_sinks = sources.selectExpr("source AS target", "true AS goes_on")
    paths = skew_join(edges, non_sinks, ["target"]).selectExpr(
        "source", "target", "1L AS hops", "goes_on IS NULL AS is_finished"
    )
    edge_count, carried_totals = None, None
    for scratch in _iter_scratch_dirs(edges.sparkSession, "paths"):
        shortest = aggregate(
            paths, ["source", "target", "is_finished"], "min(hops) AS hops"
        )
        paths, counts = scratch.store_measured(
            skew_join(
                shortest,
                aggregate(shortest, ["source"], "count_if(NOT is_finished) AS ways"),
                ["source"],
            ),
            "count(*) AS paths",
            "count_if(ways = 0) AS settled",
            *(
                f"count_if({predicate}) AS {name}"
                for name, predicate in _FINISHED.items()
            ),
            *(
                f"sum(if({predicate}, hops, 0)) AS {name}_hops"
                for name, predicate in _FINISHED.items()
            ),
        )
        if (
            counts["paths"] == counts["finished"]
            or (counts["finished"], counts["finished_hops"]) == carried_totals
        ):
            sink_paths = union_all(
                [*resolved_paths, paths.filter("is_finished")]
            ).selectExpr("source", "target", "int(hops) AS hops")
            return skew_join(sink_paths, sources, ["source"], "right")
        edge_count = edge_count or counts["paths"]
        carried_totals = (counts["carried"], counts["carried_hops"])
        active_paths = paths.filter("ways > 0")
        self_loops = (
            active_paths.filter(f"ways > {JUMPED_WAYS}")
            .selectExpr("source", "source", "0L", "false")
            .distinct()
        )
        next_paths = (
            active_paths.filter(f"is_finished OR ways <= {JUMPED_WAYS}")
            .select(*_PATH)
            .union(self_loops)
        )
        extended = _extend_paths(active_paths, next_paths)
        if counts["settled"]:
            resolved_paths.append(result_dir.store(paths.filter("ways = 0")))
            extended = _extend_paths(extended, resolved_paths[-1])
        paths = extended.filter(f"source != target AND hops <= {edge_count}")


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with every path in `next_paths` that starts at its target. Unmatched paths are unchanged."""
    steps = next_paths.selectExpr(
        "source AS target", "struct(target, hops, is_finished) AS step"
    )
    return skew_join(paths, steps, ["target"]).selectExpr(
        "source",
        "coalesce(step.target, target) AS target",
        "hops + coalesce(step.hops, 0) AS hops",
        "coalesce(step.is_finished, is_finished) AS is_finished",
    )
