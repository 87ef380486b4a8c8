"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Vectors are deduplicated, then partitioned into regions by their nearest pivot. Each region is split into cover
trees of bounded size. Regions form the top level of the traversal: region pairs are pruned with the same
covering-radius bound as tree nodes. Each remaining tree pair is one unit of work, which emits neighbour counts and
a spanning forest instead of materializing every similar pair.

The result is exact, but the cost depends on the data. Clustered or low-dimensional vectors prune well, while
uniformly distributed high-dimensional vectors cannot be pruned and take quadratic time.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    xxhash64,
)

from crashmart.llm.arrays import sizes_to_bounds, concat_ranges, bounds_to_row_indices
from crashmart.llm.components import (
    component_leaders,
    connected_components,
    merge_labels,
)
from crashmart.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_node_pairs,
    rowwise_cosine,
    normalize_vectors,
)
from crashmart.llm.documents import (
    NULL_ID,
    document_id,
    join_results,
    map_groups,
    checkpoint_and_release,
    broadcast_with_code,
    with_computed_columns,
    with_result_columns,
)
from crashmart.operators.frames import literal_frame
from crashmart.operators.sizing import SizedFrame

_TREE_VALUES = 1 << 20


@dataclass(frozen=True)
class EmbeddingSettings:
    """Only ``threshold`` affects the result. Pivots are chosen from a sample of at most ``pivot_sample`` vectors."""

    threshold: float = 0.9
    tree_size: int = 8192
    max_regions: int = 256
    pivot_sample: int = 4096


@dataclass(frozen=True)
class _TreePayload:
    """A serializable cover tree with the point id and input row count of each vector."""

    tree: CoverTree
    points: np.ndarray
    copies: np.ndarray

    def to_bytes(self) -> bytes:
        np.savez(
            buffer := io.BytesIO(),
            points=self.points,
            copies=self.copies,
            **vars(self.tree),
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> _TreePayload:
        arrays = dict(np.load(io.BytesIO(data)))
        points = arrays.pop("points")
        copies = arrays.pop("copies")
        return cls(CoverTree(**arrays), points, copies)

    def copies_under(self) -> np.ndarray:
        """Return the number of input rows in each node's subtree."""
        prefix_sums = sizes_to_bounds(self.copies)
        return (
            prefix_sums[self.tree.first + self.tree.size] - prefix_sums[self.tree.first]
        )


def mark_similar_vectors(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the smallest ``vec_id`` in the connected component) and ``kept``.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least the threshold.
    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Dimensions may vary,
    but only vectors of the same dimension are compared. Duplicate rows are linked like any other equal vectors.
    Null ids sort last, and all rows with the smallest id in their component are kept. Existing columns with the
    output names are overwritten. Empty input produces empty output.
    """
    points = _distinct_points(vectors)
    schema = "point bigint, partners bigint, root bigint"
    link_stats = map_groups(
        _candidate_tree_pairs(points, settings),
        ["left", "right"],
        lambda pair: _count_and_link_neighbours(pair, settings),
        schema,
    )
    link_stats = checkpoint_and_release(link_stats).frame
    components = connected_components(link_stats.select("point", "root"))
    leaders = component_leaders(
        components, points.frame.select("point", "owner")
    ).withColumnRenamed("node", "point")
    neighbour_counts = link_stats.groupBy("point").agg(
        F.sum("partners").alias("partners")
    )
    vector_stats = points.frame.join(neighbour_counts, "point").join(
        leaders, "point", "left"
    )

    vector_stats = vector_stats.select(
        "vector", "partners", coalesce("leader", "owner").alias("leader")
    )
    joined, result_col = join_results(
        vectors, vector_stats, {"vector": col("embedding")}
    )
    leader = coalesce(col(result_col).leader, document_id("vec_id"))
    results = {
        "n_links": coalesce(col(result_col).partners - 1, lit(0)),
        "component_id": nullif(leader, lit(NULL_ID)),
        "kept": leader == document_id("vec_id"),
    }
    return with_result_columns(joined, results).drop(result_col)


def similar_vector_pairs(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``cosine`` for distinct vectors linked by :func:`mark_similar_vectors`.

    Equal vectors are deduplicated to their smallest id. A cluster of n near-duplicates still yields
    n * (n - 1) / 2 pairs.
    """
    points = _distinct_points(vectors)
    schema = "one bigint, other bigint, cosine double"
    pairs = map_groups(
        _candidate_tree_pairs(points, settings),
        ["left", "right"],
        lambda pair: _expand_similar_pairs(pair, settings),
        schema,
    )
    id_lookup = points.frame.select("point", "owner")
    pairs_with_ids = pairs.join(id_lookup.toDF("one", "one_id"), "one").join(
        id_lookup.toDF("other", "other_id"), "other"
    )
    id_cols = [
        nullif(func("one_id", "other_id"), lit(NULL_ID)) for func in (least, greatest)
    ]
    return pairs_with_ids.select(*id_cols, "cosine").toDF(
        "left_id", "right_id", "cosine"
    )


def _distinct_points(vectors: DataFrame) -> SizedFrame:
    df = vectors.select(
        document_id("vec_id").alias("vec_id"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    deduplicated = df.filter(
        is_finite & exists("vector", lambda value: value != 0)
    ).groupBy("vector")
    deduplicated = deduplicated.agg(
        F.min("vec_id").alias("owner"), F.count("*").alias("copies")
    )
    return checkpoint_and_release(
        deduplicated.withColumn("point", monotonically_increasing_id())
    )


def _candidate_tree_pairs(points: SizedFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return one (``left``, ``right``, ``content``) row per distinct tree in each candidate tree pair."""
    if not -1 <= settings.threshold <= 1:
        raise ValueError("threshold must be a cosine")
    spark = points.frame.sparkSession
    pivots = _choose_pivots(points, settings)
    broadcast_pivots = broadcast_with_code(spark, pivots)
    schema = "length int, pivot int, distance double"
    assigned = with_computed_columns(
        points.frame,
        lambda batch: _place(batch, broadcast_pivots.value),
        schema,
        col("vector"),
    )
    assigned = checkpoint_and_release(assigned).frame
    regions = assigned.groupBy("length", "pivot").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )
    # Collects at most max_regions rows, plus one per distinct vector dimension.
    regions = regions.collect()

    tree_counts = [
        -(
            -region.size
            // max(min(settings.tree_size, _TREE_VALUES // region.length), 1)
        )
        for region in regions
    ]
    tree_offsets = sizes_to_bounds(np.array(tree_counts, np.int64)).tolist()
    layout = [
        (region.length, region.pivot, offset, count)
        for region, offset, count in zip(regions, tree_offsets, tree_counts)
    ]
    layout = broadcast(
        literal_frame(
            spark, layout, "length int, pivot int, first bigint, trees bigint"
        )
    )
    tree_id = (col("first") + pmod(xxhash64("point"), "trees")).alias("tree")
    bucketed = assigned.join(layout, ["length", "pivot"]).select(
        tree_id.alias("group"), tree_id, "point", "copies", "vector"
    )
    trees = checkpoint_and_release(
        map_groups(bucketed, ["group"], _build_tree, "tree bigint, content binary")
    ).frame

    tree_ranges = [
        (
            tree_offsets[i],
            tree_offsets[i + 1] - 1,
            tree_offsets[j],
            tree_offsets[j + 1] - 1,
        )
        for i, j in combinations_with_replacement(range(len(regions)), 2)
        if i == j
        or _may_have_similar_pairs(regions[i], regions[j], pivots, settings.threshold)
    ]
    tree_ranges = literal_frame(
        spark,
        tree_ranges,
        "left_from bigint, left_to bigint, right_from bigint, right_to bigint",
    )
    left_trees = tree_ranges.withColumn(
        "left", explode(sequence("left_from", "left_to"))
    ).repartition("left")
    pairs = left_trees.select(
        "left",
        explode(sequence(greatest("left", "right_from"), "right_to")).alias("right"),
    )
    pair_members = pairs.withColumn(
        "tree", explode(array_distinct(array("left", "right")))
    )
    return pair_members.join(trees, "tree").drop("tree")


def _group_by_dimension(
    vectors: pa.ListArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its row indices and unit vectors."""
    dims = vectors.value_lengths().to_numpy()
    indices_by_dim = {
        dim: np.flatnonzero(dims == dim) for dim in np.unique(dims).tolist()
    }
    return {
        dim: (indices, normalize_vectors(_to_matrix(vectors.take(indices))))
        for dim, indices in indices_by_dim.items()
    }


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _choose_pivots(
    points: SizedFrame, settings: EmbeddingSettings
) -> dict[int, np.ndarray]:
    """Choose pivots by farthest-first traversal for each vector dimension in the sample."""
    sample = (
        points.frame.select("vector")
        .orderBy(xxhash64("vector"))
        .limit(settings.pivot_sample)
        .toArrow()
    )
    num_regions = min(settings.max_regions, points.rows // settings.tree_size)
    pivots = {}
    for dim, (_, unit_vectors) in _group_by_dimension(
        sample["vector"].combine_chunks()
    ).items():
        pivot_indices = [0]
        max_similarity = unit_vectors @ unit_vectors[0]
        while len(pivot_indices) < num_regions * len(unit_vectors) // len(sample):
            pivot_indices.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, unit_vectors @ unit_vectors[pivot_indices[-1]]
            )
        pivots[dim] = unit_vectors[pivot_indices]
    return pivots


def _place(vectors: pa.ListArray, pivots: dict[int, np.ndarray]) -> list:
    """Return each vector's dimension, nearest pivot and distance to it. An unsampled dimension forms one region."""
    nearest_pivots = np.zeros(len(vectors), np.int32)
    distances = np.zeros(len(vectors))
    for dim, (indices, unit_vectors) in _group_by_dimension(vectors).items():
        if dim in pivots:
            similarity = unit_vectors @ pivots[dim].T
            nearest_pivots[indices], distances[indices] = similarity.argmax(
                axis=1
            ), chord_distance(similarity.max(axis=1))
    return [vectors.value_lengths(), nearest_pivots, distances]


def _may_have_similar_pairs(
    left: Row, right: Row, pivots: dict[int, np.ndarray], threshold: float
) -> bool:
    if left.length != right.length:
        return False
    pivot_distance = chord_distance(
        pivots[left.length][left.pivot] @ pivots[left.length][right.pivot]
    )
    return (
        pivot_distance
        <= left.radius + right.radius + chord_distance(threshold) + DISTANCE_TOLERANCE
    )


def _build_tree(
    trees: pa.Array, points: pa.Array, copies: pa.Array, vectors: pa.ListArray
) -> list:
    tree, order = CoverTree.build(_to_matrix(vectors))
    return [
        trees[:1],
        [
            _TreePayload(
                tree, points.to_numpy()[order], copies.to_numpy()[order]
            ).to_bytes()
        ],
    ]


def _count_and_link_neighbours(
    serialized_trees: pa.Array, settings: EmbeddingSettings
) -> list:
    """For each matched point, return its id, similar row count (including its own rows) and local component root."""
    payloads = [_TreePayload.from_bytes(blob.as_py()) for blob in serialized_trees]
    left, right = payloads[0], payloads[-1]
    # Offset the right tree's point and node indices past the left tree's, unless this is a self-join.
    point_offset, node_offset = (
        (0, 0) if left is right else (len(left.points), len(left.tree.first))
    )
    points = np.concatenate([payload.points for payload in payloads])
    row_counts = np.concatenate([payload.copies_under() for payload in payloads])
    node_sizes = np.concatenate([payload.tree.size for payload in payloads])
    node_starts = np.append(
        left.tree.first[:node_offset], right.tree.first + point_offset
    )

    node_match_counts, labels = np.zeros(len(node_starts), np.int64), np.arange(
        len(points)
    )
    for left_nodes, right_nodes in find_similar_node_pairs(
        left.tree, right.tree, settings.threshold
    ):
        right_nodes = right_nodes + node_offset
        np.add.at(node_match_counts, left_nodes, row_counts[right_nodes])
        if left is not right:
            np.add.at(node_match_counts, right_nodes, row_counts[left_nodes])
        labels = merge_labels(labels, node_starts[left_nodes], node_starts[right_nodes])

    matched_nodes = np.flatnonzero(node_match_counts)
    point_indices = concat_ranges(node_starts[matched_nodes], node_sizes[matched_nodes])
    neighbour_counts = np.zeros(len(points), np.int64)
    np.add.at(
        neighbour_counts,
        point_indices,
        np.repeat(node_match_counts[matched_nodes], node_sizes[matched_nodes]),
    )
    labels = merge_labels(
        labels,
        point_indices,
        np.repeat(node_starts[matched_nodes], node_sizes[matched_nodes]),
    )
    roots = points.copy()
    np.minimum.at(roots, labels, points)
    return [
        column[neighbour_counts > 0]
        for column in (points, neighbour_counts, roots[labels])
    ]


def _expand_similar_pairs(
    serialized_trees: pa.Array, settings: EmbeddingSettings
) -> list:
    payloads = [_TreePayload.from_bytes(blob.as_py()) for blob in serialized_trees]
    left, right = payloads[0], payloads[-1]
    batches = [(left.points[:0], left.points[:0], np.zeros(0))]
    for left_nodes, right_nodes in find_similar_node_pairs(
        left.tree, right.tree, settings.threshold
    ):
        right_sizes = right.tree.size[right_nodes]
        pair_counts = left.tree.size[left_nodes] * right_sizes
        pair_idx = bounds_to_row_indices(sizes_to_bounds(pair_counts))
        left_offsets, right_offsets = np.divmod(
            concat_ranges(0, pair_counts), right_sizes[pair_idx]
        )
        left_idx = left.tree.first[left_nodes][pair_idx] + left_offsets
        right_idx = right.tree.first[right_nodes][pair_idx] + right_offsets
        if left is right:
            left_idx, right_idx = (
                left_idx[left_idx < right_idx],
                right_idx[left_idx < right_idx],
            )
        similarity = rowwise_cosine(
            left.tree.vectors[left_idx], right.tree.vectors[right_idx]
        )
        batches.append((left.points[left_idx], right.points[right_idx], similarity))
    return [np.concatenate(column) for column in zip(*batches)]
