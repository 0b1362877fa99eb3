"""Traverse parent-child hierarchies of any depth, including cycles, using pointer doubling.

Each iteration at least doubles the distance covered, so depth ``d`` takes about ``log2(d)``
iterations, and the transitive closure is never built. Only internal nodes take part in the
iterations; leaf nodes, usually most of the table, are joined once.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.operators.joins import anti_join_keys, join_on, semi_join_keys
from chargelake.sources.scratch import materialize, materialize_with_metrics


def trace_roots(nodes: DataFrame) -> DataFrame:
    """Return ``(id, root_id, depth, looped)`` for each ``(id, parent)`` row.

    A root is a node whose parent is null or unknown. Nodes that are on a cycle or lead into one are
    flagged as ``looped`` and have a null root and depth.
    """
    edges = materialize(
        semi_join_keys(nodes, nodes.select("id"), {"parent": "id"}), "links"
    )
    initial_paths = edges.selectExpr(
        "id", "parent AS top", "1L AS depth", "false AS rooted"
    )

    internal_paths = semi_join_keys(
        initial_paths, edges.select("parent").distinct(), {"id": "parent"}
    )
    extended = _extend_paths(internal_paths, internal_paths)
    resolved_dfs: list[DataFrame] = []
    prev_unresolved_count = None
    while True:
        paths, metrics = materialize_with_metrics(
            extended, "ancestors", n_climbing=F.count_if(~F.col("rooted"))
        )
        resolved_dfs.append(paths.where("rooted"))
        unresolved = paths.where("NOT rooted")
        internal_paths = reduce(DataFrame.union, resolved_dfs, unresolved)
        # Each iteration resolves at least one node of every unfinished acyclic chain, so an
        # unchanged count means that only cycles remain.
        if metrics["n_climbing"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["n_climbing"]
        # Few nodes remain after the first iteration, so use each shuffle of ``internal_paths``
        # three times.
        extended = reduce(_extend_paths, [internal_paths] * 3, unresolved)

    node_paths = join_on(
        nodes.select("id"), _extend_paths(initial_paths, internal_paths), "id"
    )
    has_root = F.coalesce("rooted", F.lit(True))
    return node_paths.select(
        "id",
        F.when(has_root, F.coalesce("top", "id")).alias("root_id"),
        F.when(has_root, F.coalesce("depth", F.lit(0))).cast("int").alias("depth"),
        (~has_root).alias("looped"),
    )


def _extend_paths(paths: DataFrame, onward: DataFrame) -> DataFrame:
    """Extend each path with the ``onward`` path starting at its ``top`` node.

    A ``top`` node with no onward path is a root.
    """
    next_paths = onward.select("id", F.struct("top", "depth", "rooted").alias("rest"))
    return join_on(paths, next_paths, {"top": "id"}).selectExpr(
        "id",
        "coalesce(rest.top, top) AS top",
        "depth + coalesce(rest.depth, 0) AS depth",
        "coalesce(rest.rooted, true) AS rooted",
    )


def subtree_sums(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum non-null measures over each internal node and its descendants.

    ``nodes`` contains ``id``, ``parent`` and the measure columns. Nodes on a cycle are descendants
    of one another, so they all get the totals of the cycle and everything below it.
    """
    parent_ids = nodes.select("parent").distinct()
    leaves = anti_join_keys(nodes, parent_ids, {"id": "parent"})
    internal_nodes = semi_join_keys(nodes, parent_ids, {"id": "parent"})
    base_sums = materialize(
        _propagate_measures(internal_nodes, leaves, "parent", measures), "subtrees"
    )
    active = base_sums.selectExpr("id", "parent AS top", "id AS low", *measures)

    # After k iterations, a node holds the sums of the nodes fewer than 2**k levels below it,
    # ``top`` is its ancestor 2**k levels up, and ``low`` is the minimum id on that path. A node
    # with no ancestor or descendant at that distance is finished. Only nodes on cycles keep
    # receiving values, and once ``low`` converges it identifies their cycle.
    finished_dfs: list[DataFrame] = []
    prev_receiver_count = None
    while True:
        ancestors = active.selectExpr("id", "top AS next_top", "low AS next_low")
        joined = join_on(
            _propagate_measures(active, active, "top", measures),
            ancestors,
            {"top": "id"},
        )
        next_state = joined.selectExpr(
            "id",
            "next_top AS top",
            "least(low, next_low) AS low",
            "received",
            "received AND next_low < low AS unsettled",
            *measures,
        )
        state, metrics = materialize_with_metrics(
            next_state,
            "subtrees",
            receivers=F.count_if("received"),
            unsettled=F.count_if("unsettled"),
        )
        if (
            metrics["receivers"] in (0, prev_receiver_count)
            and not metrics["unsettled"]
        ):
            break
        prev_receiver_count = metrics["receivers"]
        finished_dfs.append(state.where("top IS NULL AND NOT received"))
        active = state.where("top IS NOT NULL OR received")

    tree_sums = reduce(
        DataFrame.union, finished_dfs, state.where("NOT received")
    ).select("id", *measures)
    if not metrics["receivers"]:
        return tree_sums
    return tree_sums.union(
        _cycle_sums(base_sums, tree_sums, state.where("received"), measures)
    )


def _propagate_measures(
    nodes: DataFrame, senders: DataFrame, target_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add the senders' measures to their ``target_col`` nodes, and flag those as ``received``."""
    totals = F.struct(*(F.sum(name).alias(name) for name in measures))
    incoming_sums = senders.groupBy(target_col).agg(totals.alias("inbox"))

    def add_incoming(name: str) -> Column:
        return F.col(name) + F.coalesce(f"inbox.{name}", F.lit(0))

    return (
        join_on(nodes, incoming_sums, {"id": target_col})
        .withColumns(
            {
                "received": F.col("inbox").isNotNull(),
                **{m: add_incoming(m) for m in measures},
            }
        )
        .drop("inbox")
    )


def _cycle_sums(
    base_sums: DataFrame,
    tree_sums: DataFrame,
    cycle_nodes: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """Return, for each node on a cycle, the totals of that cycle and its attached subtrees."""
    cycles = cycle_nodes.select("id", "low")
    member_sums = join_on(base_sums, cycles, "id", "inner").select("low", *measures)
    cycle_children = join_on(
        base_sums.select("id", "parent"), cycles, {"parent": "id"}, "inner"
    )
    child_sums = join_on(cycle_children, tree_sums, "id", "inner").select(
        "low", *measures
    )
    totals = (
        member_sums.union(child_sums)
        .groupBy("low")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return join_on(cycles, totals, "low").select("id", *measures)
