"""Test the linear-chain CRF against brute-force enumeration and the quality classifier on held-out documents."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest

from crashmart.llm import queries
from crashmart.llm.crf import LinearChainCRF
from crashmart.llm.quality import TrainingSettings, score_quality, train_quality_model
from crashmart.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    frame,
    read_input_rows,
    make_numbered_docs,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
# Templates for synthetic prose and spam lines.
GOOD, BAD = (
    "The river bends past the old mill near town {}.",
    "$$$ BUY!! BUY!! BUY!! ### 0000{}",
)


def make_lines(template: str, count: int) -> str:
    return "\n".join(template.format("abcdefgh"[i]) for i in range(count))


def test_crf_marginals_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=9)
    features = rng.integers(5, size=(7, 2))
    bounds = np.array([0, 4, 5, 7])
    labels = np.array([1, 1, 0, 1, 0, 0, 1])
    labellings = np.array(list(product([0, 1], repeat=7)))
    edge_starts = np.array([0, 1, 2, 5])

    def compute_probabilities(params: np.ndarray) -> np.ndarray:
        transition_scores = (
            params[5:]
            .reshape(2, 2)[labellings[:, edge_starts], labellings[:, edge_starts + 1]]
            .sum(axis=1)
        )
        weights = np.exp(labellings @ params[features].sum(axis=1) + transition_scores)
        return weights / weights.sum()

    def compute_loss(params: np.ndarray) -> float:
        return -np.log(
            compute_probabilities(params)[(labellings == labels).all(axis=1)][0]
        )

    model = LinearChainCRF(parameters[:5], parameters[5:].reshape(2, 2))
    loss, gradient = model.negative_log_likelihood(features, labels, bounds)
    assert model.marginals(features, bounds) == pytest.approx(
        compute_probabilities(parameters) @ labellings
    )
    assert loss == pytest.approx(compute_loss(parameters))
    assert gradient == pytest.approx(
        [(compute_loss(parameters + step) - loss) / 1e-7 for step in 1e-7 * np.eye(9)],
        abs=1e-5,
    )


def test_held_out_recall_meets_per_class_thresholds(spark, small_data):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, small_data).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    labels = read_input_rows(small_data, "labels", "doc_id", "quality")
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        correct = [
            rows[doc_id].predicted == label
            for doc_id, quality in labels
            if quality == label and rows[doc_id].held_out
        ]
        assert np.mean(correct) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, tiny_data, tmp_path):
    read_table(spark, tiny_data, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flip_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    read_table(spark, tiny_data, "labels").selectExpr(
        "doc_id", flip_expr
    ).write.parquet(str(tmp_path / "labels.parquet"))
    baseline, flipped = (
        sorted(queries.quality_scores(spark, folder).collect())
        for folder in (tiny_data, str(tmp_path))
    )
    assert baseline == flipped


def test_mixed_document_is_scored_per_line(spark):
    texts = [make_lines(BAD if i % 3 else GOOD, 2 + i % 6) for i in range(60)]
    labels = [(i, int(i % 3 == 0)) for i in range(60)] + [
        (0, 0),
        (3, 1),
        (None, 1),
        (5, None),
        (6, 9),
        (999, 0),
    ]
    model = train_quality_model(
        make_numbered_docs(spark, texts),
        frame(spark, labels, LABELS_SCHEMA),
        TrainingSettings(40, 150),
    )
    mixed_text = f"{make_lines(GOOD, 4)}\n{make_lines(BAD, 4)}"
    mixed_row, *other_rows = sorted(
        score_quality(
            make_numbered_docs(spark, [mixed_text, *EDGE_CASE_TEXTS, "a\n" * 20_000]),
            model,
        ).collect()
    )
    assert np.round(mixed_row.line_scores).tolist() == [1] * 4 + [0] * 4
    lengths = [len(line) + 1 for line in mixed_text.split("\n")]
    assert mixed_row.score == pytest.approx(
        np.average(mixed_row.line_scores, weights=lengths)
    )
    assert all(
        0 <= row.score <= 1 and len(row.line_scores) == (row.text or "").count("\n") + 1
        for row in other_rows
    )


def test_model_without_usable_labels_accepts_all_documents(spark):
    docs_df = make_numbered_docs(spark, [BAD, None])
    model = train_quality_model(
        docs_df, frame(spark, [(0, 0), (0, 1), (7, 0)], LABELS_SCHEMA)
    )
    assert min(column(score_quality(docs_df, model), "score")) > 0.99
