"""The chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018) over MinHash signatures.

Each tree node samples ``1 / threshold`` signature positions on average and routes each of its sets to one
child per position, keyed by the set's token at that position. In expectation, a similar pair shares at least
one child per level, while dissimilar pairs diverge quickly. Small nodes compare all pairs of their sets, large
nodes are split recursively, and independent trees recover the pairs that a single tree misses.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    min_by,
    struct,
    xxhash64,
)

from crashmart.llm.arrays import (
    sizes_to_bounds,
    list_parts,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
    binary_to_matrix,
)
from crashmart.llm.components import merge_labels
from crashmart.llm.documents import map_slices, checkpoint_and_release
from crashmart.llm.shingles import SIGNATURE_TOKENS, SKETCH_BITS, TOKEN_TYPE
from crashmart.operators.frames import union_all

LEAF_SIZE = 64

# Levels to descend between node size checks, since each check requires a shuffle.
_STRIDES = (3, 4, 7)
# A dense cluster has this fraction of sketches within this Hamming distance (the mean at similarity 0.5) of a sample.
_CROWD_SHARE, _CROWD_BITS = 0.75, 16


@dataclass(frozen=True)
class ForestSettings:
    """The number of trees, and the signature and sketch similarity thresholds for candidate pairs."""

    threshold: float
    trees: int
    agreeing_tokens: int
    differing_bits: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> ForestSettings:
        """Return settings for the smallest forest that finds the worst-case pair with probability ``recall``.

        That pair has similarity exactly at the threshold, and its nodes stay large down to the maximum depth.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        match_counts = np.arange(SIGNATURE_TOKENS + 1)
        match_probs = _binomial_pmf(SIGNATURE_TOKENS, threshold)
        # False negative probability allowed for each of the signature and sketch filters.
        error_budget = (1 - recall) / 1000
        min_matching_tokens = int(np.searchsorted(np.cumsum(match_probs), error_budget))
        min_matching_bits = int(
            np.searchsorted(
                np.cumsum(_binomial_pmf(SKETCH_BITS, (1 + threshold) / 2)), error_budget
            )
        )

        extra_branch_prob, base_fanout = math.modf(1 / threshold)
        miss_probs = np.zeros(len(match_counts))
        for _ in range(sum(_STRIDES)):
            branch_miss_probs = 1 - match_counts / SIGNATURE_TOKENS * (1 - miss_probs)
            miss_probs = branch_miss_probs**base_fanout * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_probs
            )
        num_trees = 1
        while (match_probs * (1 - miss_probs**num_trees))[
            min_matching_tokens:
        ].sum() < recall + error_budget:
            num_trees += 1
        return cls(
            threshold, num_trees, min_matching_tokens, SKETCH_BITS - min_matching_bits
        )

    def branch(
        self,
        levels: int,
        set_ids: pa.Array,
        signatures: pa.Array,
        sketches: pa.Array,
        nodes: pa.Array,
    ) -> list:
        """Route sets ``levels`` levels down. Sampling is seeded by the node hash, so a node's sets use the same positions."""
        extra_branch_prob, base_fanout = math.modf(1 / self.threshold)
        tokens, (node_ids, bounds) = binary_to_matrix(
            signatures, TOKEN_TYPE
        ), list_parts(nodes)
        rows = bounds_to_row_indices(bounds)
        node_ids = mix64(node_ids.view(np.uint64))
        for _ in range(levels):
            fanouts = int(base_fanout) + (
                node_ids >> 32 < math.ceil(extra_branch_prob * 2**32)
            )
            rows = np.repeat(rows, fanouts)
            branch_hashes = mix64(
                np.repeat(node_ids, fanouts) + concat_ranges(1, fanouts).view(np.uint64)
            )
            node_ids = mix64(
                branch_hashes
                + tokens[rows, (branch_hashes % SIGNATURE_TOKENS).view(np.int64)]
            )
        return [set_ids.take(rows), sketches.take(rows), node_ids.view(np.int64)]


def candidate_links(
    sets_df: DataFrame, forest: ForestSettings, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return edges connecting all candidate pairs among rows of ``set_id``, ``signature`` and one-bit ``sketch``.

    Each node emits at most one edge per member. A large node with mostly similar sketches is a dense cluster of
    near-duplicates, which further branching would only replicate. All its members are linked without collecting
    them into one task. The same applies to nodes that are still large at the maximum depth.
    """
    signatures_df = sets_df.select("set_id", "signature", "sketch")
    frontier_df = signatures_df.selectExpr(
        "*", f"sequence(1L, {forest.trees}) AS nodes"
    )
    leaf_dfs = []
    cluster_dfs = []
    for levels in _STRIDES:
        assignments_df = map_slices(
            frontier_df,
            partial(forest.branch, levels),
            "set_id bigint, sketch bigint, node bigint",
        )
        node_stats_df = assignments_df.groupBy("node").agg(
            F.count("*").alias("size"),
            F.min("set_id").alias("first"),
            min_by("sketch", "set_id").alias("sample"),
        )
        collisions_df = checkpoint_and_release(
            assignments_df.join(
                checkpoint_and_release(node_stats_df.filter("size > 1")).frame, "node"
            )
        ).frame
        leaf_dfs.append(collisions_df.filter(col("size") <= leaf_size))
        oversized_df = collisions_df.filter(col("size") > leaf_size)
        similarity_df = oversized_df.groupBy("node").agg(
            expr(f"avg(int(bit_count(sketch ^ sample) <= {_CROWD_BITS})) AS share")
        )
        nodes_to_split = checkpoint_and_release(
            similarity_df.filter(col("share") < _CROWD_SHARE).select("node")
        )
        if not nodes_to_split.rows or levels == _STRIDES[-1]:
            cluster_dfs.append(oversized_df)
            break
        cluster_dfs.append(oversized_df.join(nodes_to_split.hinted(), "node", "anti"))
        remaining_by_set = oversized_df.join(
            nodes_to_split.hinted(), "node", "semi"
        ).groupBy("set_id")
        frontier_df = signatures_df.join(
            remaining_by_set.agg(collect_list("node").alias("nodes")), "set_id"
        )
    return _compare_leaves(union_all(leaf_dfs), signatures_df, forest).union(
        union_all(cluster_dfs).select("set_id", "first")
    )


def _binomial_pmf(trials: int, success_prob: float) -> np.ndarray:
    """Return the binomial probability of each success count from 0 to ``trials``."""
    counts = np.arange(trials + 1)
    coefficients = np.array([math.comb(trials, count) for count in counts], float)
    return coefficients * success_prob**counts * (1 - success_prob) ** counts[::-1]


def _compare_leaves(
    members_df: DataFrame, signatures_df: DataFrame, forest: ForestSettings
) -> DataFrame:
    def compare_signatures(leaves: pa.ListArray) -> list:
        set_ids, packed_signatures = leaves.flatten().flatten()
        tokens = binary_to_matrix(packed_signatures, TOKEN_TYPE)
        sizes = leaves.value_lengths().to_numpy()
        indices = np.arange(len(tokens))
        leaf_ends = np.repeat(sizes_to_bounds(sizes)[1:], sizes)
        labels = indices
        for offset in range(1, sizes.max()):
            left = indices[indices + offset < leaf_ends]
            left = left[labels[left] != labels[left + offset]]
            left = left[
                np.count_nonzero(tokens[left] == tokens[left + offset], axis=1)
                >= forest.agreeing_tokens
            ]
            labels = merge_labels(labels, left, left + offset)
        is_non_root = labels != indices
        return [set_ids.filter(is_non_root), set_ids.take(labels[is_non_root])]

    node_members_df = members_df.groupBy("node").agg(
        collect_list(struct("set_id", "sketch")).alias("members")
    )
    sketch_match_expr = f"one.set_id != other.set_id AND bit_count(one.sketch ^ other.sketch) <= {forest.differing_bits}"
    # Prefilter by sketch distance before joining signatures. Trees mostly yield the same id lists, so deduplicate them.
    candidate_ids_expr = f"array_sort(filter(members, one -> exists(members, other -> {sketch_match_expr})).set_id) AS ids"
    distinct_leaves_df = node_members_df.selectExpr(candidate_ids_expr).distinct()
    candidates_df = distinct_leaves_df.select(
        xxhash64("ids").alias("leaf"), explode("ids").alias("set_id")
    )
    with_signatures_df = candidates_df.join(signatures_df, "set_id")
    leaves_df = with_signatures_df.groupBy("leaf").agg(
        collect_list(struct("set_id", "signature")).alias("members")
    )
    return map_slices(
        leaves_df.select("members"),
        compare_signatures,
        "set_id bigint, first bigint",
        slice_bytes=4 << 20,
    )
