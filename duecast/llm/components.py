"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duecast.functions.expressions import named_columns
from duecast.llm.tables import materialise
from duecast.operators.joins import skew_aware_join
from duecast.sources.scratch import release_materialized

EDGES_DDL = "high long, low long"


class UnionFind:
    """Union-find over the nodes of one batch. Reduces the edges to one per non-root node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._node_at = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._node_at[left]
        right = self._node_at[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its set."""
        root_nodes = self._nodes[self._roots]
        is_non_root = root_nodes != self._nodes
        return pa.record_batch(
            {"high": self._nodes[is_non_root], "low": root_nodes[is_non_root]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, the smallest node reachable from it.

    Edges must satisfy `high` > `low`. In each iteration, every node takes its smallest neighbour
    as its parent and edges are rewired to their endpoints' parents. This halves path lengths and
    merges adjacent trees until only star graphs remain. High-degree nodes are pre-aggregated and
    broadcast-joined to avoid skewing a single task.
    """
    edges = materialise(edges.distinct())
    while True:
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        parents = materialise(
            endpoints.groupBy("node").agg(
                *named_columns(parent="min(low)", n_rows="count(*)")
            )
        )
        if parents.filter("parent < node AND n_rows > 1").isEmpty():
            release_materialized(edges)
            return parents.selectExpr("node", "parent AS component")
        rewired = edges
        for endpoint in ("high", "low"):
            rewired = skew_aware_join(
                rewired,
                parents.toDF(endpoint, f"above_{endpoint}", "n_rows"),
                [endpoint],
            )
        rewired = rewired.selectExpr(
            "if(low = above_high, high, above_high) AS a", "above_low AS b"
        )
        # Contraction depends on which edges share a batch, so sort to make retries deterministic.
        sorted_edges = rewired.sortWithinPartitions("b", "a")
        contracted = materialise(
            sorted_edges.mapInArrow(_contract_edges, EDGES_DDL).distinct()
        )
        release_materialized(edges, parents)
        edges = contracted


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        union_find = UnionFind(
            np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        )
        union_find.link(np.arange(len(batch)), np.arange(len(batch)) + len(batch))
        yield union_find.stars()
