"""Graph algorithms that run in a logarithmic number of iterations, materializing the result of each."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.functions import kernels
from stallwatch.operators.joins import lookup_join
from stallwatch.operators.scans import scan_groups
from stallwatch.operators.timeline import BLOCK_COLUMN, Timeline
from stallwatch.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked to another by `edges` (`a`, `b`), with one member node as its `component` label.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration assigns new random ranks, finds
    each node's lowest-ranked neighbour and that neighbour's lowest-ranked neighbour, and labels the node with the
    lower of the two. This collapses a star of any size in one iteration, shortens a chain by a constant factor,
    and produces a smaller graph of labels.
    """
    edges = materialize(edges.select("a", "b").filter("a != b"))
    label_history = []
    while not edges.isEmpty():
        rank = partial(F.xxhash64, F.lit(len(label_history)))
        min_neighbours = (
            edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
            .groupBy("node")
            .agg(F.min_by("neighbour", rank("neighbour")).alias("near"))
        )
        two_hops = lookup_join(
            min_neighbours,
            min_neighbours.selectExpr("node AS near", "near AS far"),
            ["near"],
        )
        min_rank_node = F.when(rank("near") < rank("far"), F.col("near")).otherwise(
            F.col("far")
        )
        labels = materialize(two_hops.select("node", min_rank_node.alias("component")))
        label_history.append(labels)
        contracted = _relabel(_relabel(edges, "a", labels), "b", labels).filter(
            "a != b"
        )
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    components = (
        label_history.pop()
        if label_history
        else edges.selectExpr("a AS node", "b AS component")
    )
    for labels in reversed(label_history):
        components = _relabel(labels, "component", components)
    return components


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    renamed = labels.selectExpr(f"node AS {column}", "component AS _label")
    return (
        lookup_join(df, renamed, [column], "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def roots(parents: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the `root` and `depth` of each `node` with a `parent`, in a forest where parents sort first by `order`.

    Paths are first compressed within each block of the sort order. Pointer jumping then runs only on the
    nodes where paths enter a block, so one long chain costs little more than a scan.
    """
    parents = materialize(parents).withColumn("forest", F.lit(0))
    blocks = Timeline(parents, ["forest"], order).with_blocks(parents)
    root_kernel = kernels.find_root_ancestors("node", "parent")
    compressed_paths = materialize(
        scan_groups(
            blocks, [BLOCK_COLUMN], order, root_kernel, "root bigint, depth bigint"
        )
    )

    def jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
        next_hops = known_paths.selectExpr(
            "node AS root", "root AS beyond", "depth AS further", "arrived AS arrives"
        )
        updates = {
            "root": F.expr("coalesce(beyond, root)"),
            "depth": F.expr("depth + zeroifnull(further)"),
            "arrived": F.expr("arrives IS NOT FALSE"),
        }
        return (
            lookup_join(paths, next_hops, ["root"], "left")
            .withColumns(updates)
            .select(*paths.columns)
        )

    entry_nodes = compressed_paths.join(
        compressed_paths.selectExpr("root AS node").distinct(), "node", "semi"
    )
    entry_nodes = materialize(
        entry_nodes.selectExpr("node", "root", "depth", "false AS arrived")
    )
    while not entry_nodes.filter("NOT arrived").isEmpty():
        entry_nodes = materialize(
            entry_nodes.filter("arrived").unionByName(
                jump_pointers(entry_nodes.filter("NOT arrived"), entry_nodes)
            )
        )
    return jump_pointers(compressed_paths, entry_nodes).drop("forest", BLOCK_COLUMN)


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `start_nodes` and every `node` reachable from them along acyclic `edges` (`node`, `successor`).

    Each iteration doubles both the number of hops an edge spans and the explored length of each path.
    """
    visited = materialize(start_nodes)
    edges = materialize(edges)
    while True:
        successors = materialize(
            lookup_join(visited, edges, ["node"]).selectExpr("successor AS node")
        )
        if successors.isEmpty():
            return visited
        visited = visited.unionByName(successors)
        # Only start nodes and edge targets can be on a path; where paths merge, each iteration prunes more nodes.
        candidate_edges = lookup_join(
            edges,
            edges.selectExpr("successor AS node").union(visited).distinct(),
            ["node"],
            "semi",
        )
        next_hops = edges.selectExpr("node AS successor", "successor AS beyond")
        edges = materialize(
            lookup_join(candidate_edges, next_hops, ["successor"]).selectExpr(
                "node", "beyond AS successor"
            )
        )
