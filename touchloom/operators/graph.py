"""Compute connected components and resolve root nodes in a logarithmic number of joins."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.operators.lookup import LookupTable
from touchloom.session import materialize_with_metrics


def merge_priority(node_col: str) -> Column:
    """Return the sort key used to pick a representative when merging nodes; the lowest wins.

    IDs are hashed because a chain of ascending IDs would only shrink by one node per iteration.
    """
    return F.struct(F.xxhash64(node_col).alias("hash"), F.col(node_col).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its connected ``component``.

    Nodes with no edge to another node are omitted. Each iteration merges every node into the node
    with the lowest :func:`merge_priority` among itself and its neighbours, contracting the graph
    by a constant factor. Labels are then propagated back through the iterations.
    """
    merge_lookups = []
    while True:
        normalized_df = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            normalized_df.filter("a <> b").distinct(), edges=F.count("*")
        )
        if metrics["edges"] == 0:
            break
        min_priority = F.least(merge_priority("a"), merge_priority("b")).alias(
            "foremost"
        )
        merges_df = (
            edges.select(F.explode(F.array("a", "b")).alias("node"), min_priority)
            .groupBy("node")
            .agg(F.min("foremost")["node"].alias("component"))
        )
        merge_lookups.append(LookupTable(merges_df, ["node"]))
        for endpoint in ("a", "b"):
            edges = (
                merge_lookups[-1]
                .join(edges, on=[endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )

    if not merge_lookups:
        return edges.toDF("node", "component")
    labels_df = merge_lookups.pop().table
    for merge_lookup in reversed(merge_lookups):
        label_lookup = LookupTable(
            labels_df.toDF("component", "merged_into"), ["component"]
        )
        labels_df = label_lookup.join(merge_lookup.table).select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels_df


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Resolve a ``(node, parent, value)`` hierarchy to ``(node, root, depth, value)``.

    A node is a root if its parent is null, itself or unknown. ``value`` becomes the first non-null
    value on the path to the root. Nodes that lead into a cycle get a null root and depth and keep
    their own value.

    Uses pointer jumping: each iteration extends every unresolved path with its next ancestor's
    path, doubling its length. Both sides of the join are materialized, so adaptive query execution
    can split skewed parent keys.
    """
    paths_df = nodes.select(
        "node",
        F.col("node").alias("root"),
        F.lit(0).alias("depth"),
        "value",
        F.col("value").alias("own_value"),
        F.nullif("parent", "node").alias("above"),
    )
    resolved_dfs, prev_unresolved_count = [], None
    while True:
        paths_df, metrics = materialize_with_metrics(
            paths_df, unfinished=F.count("above")
        )
        all_paths_df = reduce(DataFrame.unionByName, [*resolved_dfs, paths_df])
        # Each iteration resolves a path if any can reach a root, so a stall leaves only cycles.
        if metrics["unfinished"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["unfinished"]
        resolved_dfs.append(paths_df.filter("above IS NULL"))
        paths_df = (
            paths_df.filter("above IS NOT NULL")
            .alias("low")
            .join(
                all_paths_df.alias("high"),
                F.col("low.above") == F.col("high.node"),
                "left",
            )
            .select(
                "low.node",
                F.coalesce("high.root", "low.root").alias("root"),
                (F.col("low.depth") + F.zeroifnull(F.col("high.depth") + 1)).alias(
                    "depth"
                ),
                F.coalesce("low.value", "high.value").alias("value"),
                "low.own_value",
                "high.above",
            )
        )
    has_root = F.col("above").isNull()
    return all_paths_df.select(
        "node",
        F.when(has_root, F.col("root")).alias("root"),
        F.when(has_root, F.col("depth")).alias("depth"),
        F.when(has_root, F.col("value")).otherwise(F.col("own_value")).alias("value"),
    )
