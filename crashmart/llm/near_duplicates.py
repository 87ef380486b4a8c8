"""Near-duplicate document detection using the Jaccard similarity of word shingles.

1. Compute a digest and a MinHash signature per document in one scan. Deduplicate identical sets, however frequent.
2. Generate candidate pairs with a chosen-path join, shuffling only ids and signatures.
3. Within each cluster of connected candidates, verify edges against the full sets, in tiles of bounded size.
4. Compute the connected components of the verified edges to get the duplicate groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from crashmart.llm.arrays import matrix_to_binary, run_bounds
from crashmart.llm.chosen_path import LEAF_SIZE, ForestSettings, candidate_links
from crashmart.llm.components import (
    component_leaders,
    connected_components,
    merge_labels,
)
from crashmart.llm.documents import (
    DOCUMENT_KEY,
    NULL_ID,
    join_results,
    select_keyed_texts,
    map_groups,
    map_slices,
    checkpoint_and_release,
    with_result_columns,
)
from crashmart.llm.shingles import ShingleSets, one_bit_sketches

# Fixed overhead added to each member's text size, so that a block is bounded in row count as well as bytes.
_MEMBER_BYTES = 4000
_BLOCK_FAN_OUT = 16


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``recall`` is the minimum probability of finding an edge. The sizes limit work per task, not the result."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = LEAF_SIZE
    block_bytes: int = 1 << 20


def mark_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``kept``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size forms a
    single shingle. Null, empty and blank texts have no shingles, never match and are always kept.
    The similarity threshold is inclusive, and long texts are not truncated.

    The first document of each group is kept: null ids sort last, and different texts with the same id are ordered
    by hash. Duplicate rows get the same result. Existing output columns are overwritten, and empty input produces
    empty output.
    """
    joined, result_col = join_results(docs, _assign_duplicate_groups(docs, settings))
    results = {
        name: F.col(result_col)[name] for name in ("n_shingles", "component_id", "kept")
    }
    return with_result_columns(joined, results).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the unmodified rows that :func:`mark_near_duplicates` keeps, deduplicated by id and text."""
    joined, result_col = join_results(
        docs,
        _assign_duplicate_groups(docs, settings)
        .filter("kept")
        .select(*DOCUMENT_KEY, "leader", "rows"),
    )
    unique_rows = joined.filter(F.col(result_col).rows == 1)
    duplicate_rows = joined.filter(F.col(result_col).rows > 1)
    return unique_rows.union(duplicate_rows.dropDuplicates([result_col])).drop(
        result_col
    )


def _assign_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    forest = ForestSettings.for_recall(settings.threshold, settings.recall)

    def compute_sketches(
        doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
    ) -> list:
        sets = ShingleSets.of(texts, settings.shingle_words)
        digests = matrix_to_binary(sets.digests())
        signatures = sets.signatures()
        return [
            doc_ids,
            text_hashes,
            sets.sizes,
            digests,
            matrix_to_binary(signatures),
            one_bit_sketches(signatures),
        ]

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, signature binary, sketch bigint"
    sketches = checkpoint_and_release(
        map_slices(select_keyed_texts(docs), compute_sketches, schema)
    ).frame
    doc_key = struct(*DOCUMENT_KEY)
    deduped = sketches.filter("n_shingles > 0").groupBy("digest")
    deduped = deduped.agg(
        F.min(doc_key).alias("owner"),
        *[first(col).alias(col) for col in ("signature", "sketch")],
    )
    sets = checkpoint_and_release(
        deduped.withColumn("set_id", monotonically_increasing_id())
    ).frame

    clusters = connected_components(
        candidate_links(sets, forest, settings.leaf_size)
    ).toDF("set_id", "cluster")
    members = clusters.join(sets.select("set_id", "owner.*"), "set_id").join(
        select_keyed_texts(docs), DOCUMENT_KEY
    )
    components = _verify_components(
        members.select("cluster", "set_id", "text").distinct(), settings
    )
    leaders = component_leaders(
        components, sets.select("set_id", "owner")
    ).withColumnRenamed("node", "set_id")

    set_leaders = sets.join(leaders, "set_id", "left").select(
        "digest", coalesce("leader", "owner").alias("leader")
    )
    doc_counts = sketches.groupBy(*DOCUMENT_KEY, "n_shingles", "digest").agg(
        count("*").alias("rows")
    )
    grouped = (
        doc_counts.join(set_leaders, "digest", "left")
        .drop("digest")
        .withColumn("leader", coalesce("leader", doc_key))
    )
    return grouped.withColumns(
        {
            "component_id": nullif(F.col("leader.doc_id"), lit(NULL_ID)),
            "kept": F.col("leader") == doc_key,
        }
    )


def _verify_components(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute the exact connected components within each cluster without an all-pairs comparison.

    Each cluster is split into blocks arranged in a tree. The first pass compares each block only with itself and
    its parent, which takes linear time and connects nearly all of a large group of near duplicates. The second
    pass compares only the unmatched members, those outside their cluster's largest component, with every block.
    """
    weighted = checkpoint_and_release(
        members.withColumn(
            "weight", octet_length("text").cast("bigint") + _MEMBER_BYTES
        )
    ).frame
    sizes = weighted.groupBy("cluster").agg(F.sum("weight").alias("total"))
    sizes = checkpoint_and_release(
        sizes.withColumn("blocks", _num_blocks(F.col("total"), settings)),
        work=F.sum("total"),
        unfinished=count_if(F.col("blocks") > 2),
    )
    blocked = weighted.join(sizes.frame, "cluster").withColumn(
        "block", pmod(xxhash64("set_id"), "blocks")
    )
    children = sequence(
        F.col("block") * _BLOCK_FAN_OUT, (F.col("block") + 1) * _BLOCK_FAN_OUT - 1
    )
    tiles = blocked.withColumn(
        "tile", explode(array_union(array("block"), children))
    ).filter("tile < blocks")
    components = connected_components(
        _verify_tiles(tiles, sizes.observed["work"], settings)
    )
    if not sizes.observed["unfinished"]:
        return components

    labelled = weighted.join(
        sizes.frame.filter("blocks > 2").select("cluster"), "cluster"
    )
    labelled = labelled.join(components.toDF("set_id", "component"), "set_id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "set_id"))
    weights = (
        labelled.groupBy("cluster", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cluster")
    )
    unmatched_blocks = _num_blocks(F.sum("weight") - F.max("weight"), settings)
    block_counts = weights.agg(
        max_by("component", "weight").alias("largest"),
        unmatched_blocks.alias("strays"),
        (unmatched_blocks + _num_blocks(F.max("weight"), settings)).alias("blocks"),
    )
    block_counts = checkpoint_and_release(
        block_counts.filter("strays > 0"),
        work=F.sum(F.col("strays") * F.col("blocks")) * settings.block_bytes,
    )
    if not block_counts.rows:
        return components
    edges = _verify_tiles(
        _unmatched_tiles(labelled.join(block_counts.frame, "cluster")),
        block_counts.observed["work"],
        settings,
    )
    return connected_components(components.union(edges))


def _num_blocks(size_bytes: Column, settings: NearDuplicateSettings) -> Column:
    return ceil(size_bytes / settings.block_bytes)


def _unmatched_tiles(members: DataFrame) -> DataFrame:
    """Assign unmatched members to their cluster's first blocks, and build a tile pairing each with every block."""
    is_unmatched = F.col("component") != F.col("largest")
    set_hash = xxhash64("set_id")
    unmatched_blocks = F.col("strays")
    total_blocks = F.col("blocks")
    block = when(is_unmatched, pmod(set_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(set_hash, total_blocks - unmatched_blocks)
    )
    num_pairs = when(is_unmatched, total_blocks).otherwise(unmatched_blocks)
    paired = members.withColumn("other", explode(sequence(lit(0), num_pairs - 1)))
    return paired.withColumn(
        "tile", least(block, "other") * total_blocks + greatest(block, "other")
    )


def _verify_tiles(
    tiles: DataFrame, total_bytes: int | None, settings: NearDuplicateSettings
) -> DataFrame:
    """Return edges that connect all similar sets within each tile, with at most one edge per member."""
    threshold = Fraction(settings.threshold).limit_denominator(1_000_000)

    def verify_bucket(tile_ids: pa.Array, set_ids: pa.Array, texts: pa.Array) -> list:
        order = np.lexsort([set_ids.to_numpy(), tile_ids.to_numpy()])
        sets = ShingleSets.of(texts.take(order), settings.shingle_words)
        ids = set_ids.to_numpy()[order]
        root_ids = ids.copy()
        for start, stop in pairwise(run_bounds(tile_ids.to_numpy()[order]).tolist()):
            tile = sets.part(start, stop)
            intersection = tile.overlaps()
            union = tile.sizes[:, None] + tile.sizes - intersection
            similar = np.triu(
                threshold.denominator * intersection >= threshold.numerator * union, 1
            )
            root_ids[start:stop] = ids[
                start + merge_labels(np.arange(stop - start), *np.nonzero(similar))
            ]
        return [ids[ids != root_ids], root_ids[ids != root_ids]]

    # Most tiles hold only two documents, so batch them into buckets of roughly one block per call.
    tile = xxhash64("cluster", "tile")
    bucket = pmod(tile, lit((total_bytes or 0) // settings.block_bytes + 1))
    bucketed = tiles.select(bucket.alias("lot"), tile.alias("tile"), "set_id", "text")
    return map_groups(bucketed, ["lot"], verify_bucket, "set_id bigint, first bigint")
