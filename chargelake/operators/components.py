"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a leader, the node with the smallest hash among itself and its
neighbours, and rebuilds the graph over the leaders. An iteration is expected to remove at least a
quarter of the nodes for any graph, so long chains take logarithmically many iterations over
shrinking data. High-degree nodes are handled by partial aggregation and joins whose skewed
partitions can be split; no adjacency list is built.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.operators.joins import join_on
from chargelake.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node that has an ``(a, b)`` edge to another node.

    The component id is the smallest node id in the component.
    """
    leader_mappings = []
    for seed in count():
        canonical_edges = edges.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), "edges", n_edges=F.count("*")
        )
        if leader_mappings and not metrics["n_edges"]:
            break
        leaders = _select_leaders(edges, seed)
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            with_leader = join_on(edges, leaders, {endpoint: "node"})
            edges = with_leader.withColumn(endpoint, F.col("leader")).drop("leader")

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        propagated = join_on(
            leaders, labels.withColumnRenamed("leader", "last"), {"leader": "node"}
        )
        labels = propagated.select("node", F.coalesce("last", "leader").alias("leader"))
    labels = materialize(labels, "components")
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return join_on(labels, component_ids, "leader").select("node", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours.

    The first iteration orders by node id instead, which immediately collapses the star graphs
    produced by ``build_shared_value_edges``.
    """
    sort_keys = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0),
            F.col(endpoint).alias("id"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def build_shared_value_edges(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Connect nodes that share a value in a star around the smallest node, avoiding all pairs."""
    hubs = df.groupBy(*value_cols).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("_largest")
    )
    shared_values = hubs.where("b <> _largest")
    return join_on(df, shared_values, value_cols, "inner").select(
        F.col(node_col).alias("a"), "b"
    )


def label_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    """Add each node's component id (the component's smallest node id) and component size."""
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count("*").alias(size_col))
    labelled = join_on(
        nodes, join_on(components, sizes, "component"), {node_col: "node"}
    )
    return labelled.select(
        *nodes.columns,
        F.coalesce("component", node_col).alias(group_col),
        F.coalesce(size_col, F.lit(1)).alias(size_col),
    )
