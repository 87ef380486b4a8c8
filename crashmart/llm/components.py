"""Connected components, computed locally on NumPy arrays or distributed over an edge DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
)

from crashmart.llm.documents import checkpoint_and_release


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components joined by the given edges. Each node's label is the smallest index in its component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def connected_components(edges: DataFrame, slice_links: int = 1_000_000) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the smallest node connected to it.

    Each iteration first contracts every slice of up to ``slice_links`` edges into star graphs. It then moves both
    endpoints of each edge to their smallest neighbours (Liu and Tarjan, 2019), which shortens paths by a constant
    factor. Iteration stops when every component is a single star. No task needs to hold an entire component.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = None
    while True:
        endpoints = [
            greatest(*edges.columns).alias("high"),
            least(*edges.columns).alias("low"),
        ]
        distinct_edges = edges.select(*endpoints).filter("high != low").distinct()
        coalesced = (
            distinct_edges.coalesce(num_partitions)
            if num_partitions
            else distinct_edges
        )
        contracted = checkpoint_and_release(
            coalesced.mapInArrow(
                partial(_contract_edges, slice_links), "high bigint, low bigint"
            )
        )
        # Size partitions for full slices, which contract best. An iteration at most doubles the edge count.
        star_edges = contracted.frame
        num_partitions = max(parallelism, 2 * contracted.rows // slice_links)

        # Check for convergence: in a star graph, a node with a smaller neighbour has no other neighbours.
        adjacency = star_edges.selectExpr(
            "inline(array(struct(high, low), struct(low AS high, bigint(NULL) AS low)))"
        )
        parents = adjacency.groupBy("high").agg(
            F.min("low").alias("parent"), count("*").alias("neighbours")
        )
        parents = checkpoint_and_release(
            parents.filter("parent IS NOT NULL"),
            tangled=count_if(col("neighbours") > 1),
        )
        if not parents.observed["tangled"]:
            return star_edges.union(star_edges.select("low", "low").distinct()).toDF(
                "node", "component"
            )

        parents = parents.frame.drop("neighbours")
        with_parents = star_edges.join(parents, "high").join(
            parents.toDF("low", "above_low"), "low", "left"
        )
        targets = ["parent", coalesce("above_low", "low")]
        edges = with_parents.select(
            explode(array("high", greatest(*targets))), least(*targets)
        ).toDF("one", "other")


def component_leaders(components: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``leader``, the minimum rank in its component. ``ranks`` has (node, rank) rows."""
    ranked = components.join(ranks.toDF("node", "rank"), "node")
    leaders = checkpoint_and_release(
        ranked.groupBy("component").agg(F.min("rank").alias("leader"))
    ).frame
    return components.join(leaders, "component").select("node", "leader")


def _contract_edges(
    slice_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((0, 2), np.int64)
    for batch in batches:
        buffer = np.vstack([buffer, np.column_stack(batch.columns)])
        while len(buffer) >= slice_links:
            yield _to_star_edges(buffer[:slice_links])
            buffer = buffer[slice_links:]
    yield _to_star_edges(buffer)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = nodes[merge_labels(np.arange(len(nodes)), *node_indices.reshape(-1, 2).T)]
    return pa.record_batch(
        {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
    )
