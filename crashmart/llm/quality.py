"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Labels exist only at the document level, so each training line inherits its document's label. With one sequence
per document there would be no label transitions, and the model would learn that lines cannot differ. The sampled
documents are therefore concatenated in random order and split into new sequences that mix good and bad spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32, xxhash64

from crashmart.llm.arrays import (
    binary_parts,
    list_array,
    matrix_to_binary,
    concat_ranges,
    bounds_to_row_indices,
)
from crashmart.llm.crf import LinearChainCRF
from crashmart.llm.documents import (
    document_text,
    map_slices,
    temp_column_name,
    checkpoint_and_release,
    with_computed_columns,
)
from crashmart.llm.line_features import (
    FEATURE_COUNT,
    BIN_EDGES,
    LineFeatures,
    chain_features,
)

MIN_QUALITY_SCORE = 0.7

_CHAIN_LINES = 32


@dataclass(frozen=True)
class TrainingSettings:
    """The model is fitted on a hash-based sample capped at ``max_documents`` and ``max_lines``."""

    max_documents: int = 6_000
    max_lines: int = 60_000
    penalty: float = 1.0


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout of ids. Exclude their labels from training to use them for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LinearChainCRF:
    """Fit the model to ``labels``, which has the columns ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Features come from the text only. Labels with a null id, an invalid value or no matching document are ignored.
    Multiple labels for an id are resolved by majority vote, and ties are dropped. Duplicate documents count once.
    If there are no usable labels, the model accepts everything.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        col("doc_id").cast("bigint"), "quality"
    )
    votes = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("vote"))
        .filter("vote != 0.5")
    )
    texts = docs.select(col("doc_id").cast("bigint"), document_text().alias("text"))
    matched_votes = votes.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_votes = checkpoint_and_release(
        matched_votes.orderBy(xxhash64("doc_id"), "doc_id").limit(
            settings.max_documents
        )
    )
    sample = texts.join(sampled_votes.hinted(), "doc_id")

    def extract_features(
        sort_keys: pa.Array, is_good: pa.Array, batch: pa.Array
    ) -> list:
        lines = LineFeatures.of(batch)
        rows = bounds_to_row_indices(lines.bounds)
        return [
            sort_keys.take(rows),
            concat_ranges(0, np.diff(lines.bounds)),
            is_good.take(rows),
            matrix_to_binary(lines.levels),
        ]

    keyed_sample = sample.select(
        xxhash64("text", "doc_id").alias("draw"),
        (col("vote") > 0.5).alias("good"),
        "text",
    )
    lines = map_slices(
        keyed_sample,
        extract_features,
        "draw bigint, line bigint, good boolean, levels binary",
    ).distinct()
    table = (
        lines.orderBy("draw", "line")
        .limit(settings.max_lines)
        .select("good", "levels")
        .toArrow()
    )
    if not len(table):
        return LinearChainCRF(np.ones(FEATURE_COUNT), np.zeros((2, 2)))

    levels = binary_parts(table["levels"].combine_chunks())[0].reshape(
        -1, len(BIN_EDGES)
    )
    bounds = np.append(np.arange(0, len(table), _CHAIN_LINES), len(table))
    line_labels = table["good"].to_numpy().astype(np.int64)
    return LinearChainCRF.fit(
        chain_features(levels, bounds),
        line_labels,
        bounds,
        FEATURE_COUNT,
        settings.penalty,
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``line_scores``, each line's probability of being good, and ``score``, their length-weighted mean.

    A line's weight is its code point count plus one, so a null or empty text is scored as one empty line. Long
    texts are not truncated. There is no shuffle: a score depends only on the text, regardless of id or duplicate
    rows. Existing output columns are overwritten, and empty input produces empty output.
    """
    schema = "score double, line_scores array<double>"
    return with_computed_columns(
        docs, lambda texts: _score_texts(texts, model), schema, document_text()
    )


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the unmodified rows whose :func:`score_quality` score is at least ``min_score``."""
    score_col = temp_column_name()
    scored = with_computed_columns(
        docs,
        lambda texts: _score_texts(texts, model)[:1],
        f"{score_col} double",
        document_text(),
    )
    return scored.filter(col(score_col) >= min_score).drop(score_col)


def _score_texts(texts: pa.Array, model: LinearChainCRF) -> list:
    lines = LineFeatures.of(texts)
    line_scores = model.marginals(
        chain_features(lines.levels, lines.bounds), lines.bounds
    )
    weights = lines.lengths + 1.0
    starts = lines.bounds[:-1]
    return [
        np.add.reduceat(line_scores * weights, starts)
        / np.add.reduceat(weights, starts),
        list_array(line_scores, lines.bounds),
    ]
