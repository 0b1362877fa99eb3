"""Connected components over duplicate links, converging in few iterations on dense clusters.

Links point from the larger node to the smaller. Iterations alternate the two star operations of
Kiveris et al. (SoCC 2014): each link is redirected to its target's smallest neighbour, and then each
node's outgoing links are merged. A hub node only ever appears as a target, so it goes through a
partial aggregation and a splittable join, and its links are never shuffled to a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.operators.joins import join_on
from chargelake.sources.scratch import materialize, materialize_with_metrics

LINK_SCHEMA = "node long, parent long"


class UnionFind:
    """Vectorised union-find over the nodes of one batch, operating on arrays of row pairs."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._places = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the sets containing each pair of rows."""
        left = self._places[left_rows]
        right = self._places[right_rows]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def parents(self) -> np.ndarray:
        """Return the root of each row, which is the smallest node in its set."""
        return self._nodes[self._roots[self._places]]

    def links(self) -> pa.RecordBatch:
        """Return one link from each non-root node to its root, however many pairs were merged."""
        parents = self._nodes[self._roots]
        is_child = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_child], "parent": parents[is_child]}
        )


def assign_component_ids(
    nodes_df: DataFrame, links_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component of each row's ``node``.

    ``links_df`` is read more than once, so it should be materialised. Null ids are ignored when
    choosing the component id.
    """
    with_roots_df = join_on(nodes_df, _roots(links_df), "node").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids_df = with_roots_df.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    return join_on(with_roots_df, component_ids_df, "root").drop("root")


def _roots(links_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each linked node, where root is its component's smallest node."""
    while True:
        endpoints_df = links_df.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        roots_df, metrics = materialize_with_metrics(
            endpoints_df.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("top")
            ),
            "roots",
            unsettled=F.count_if(F.col("root") != F.col("top")),
        )
        if not metrics["unsettled"]:
            return roots_df.drop("top")
        redirected_df = join_on(links_df, roots_df, {"parent": "node"}).selectExpr(
            "node", "root AS parent"
        )
        sorted_df = redirected_df.repartition("node").sortWithinPartitions("node")
        links_df = materialize(
            sorted_df.mapInArrow(_contract_links, LINK_SCHEMA), "links"
        )


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of sorted links into star graphs.

    If a node's links span two batches, its last link is carried over to keep both parts connected.
    """
    last_link = np.empty((0, 2), dtype=np.int64)
    for batch in batches:
        pairs = np.column_stack((batch["node"].to_numpy(), batch["parent"].to_numpy()))
        pairs = np.concatenate((last_link[last_link[:, 0] == pairs[0, 0]], pairs))
        union_find = UnionFind(pairs.ravel())
        union_find.unite(np.arange(0, pairs.size, 2), np.arange(1, pairs.size, 2))
        last_link = pairs[-1:]
        yield union_find.links()
