"""Contract tests for all operators and pipeline stages: empty tables, null IDs, duplicates and column name conflicts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import array, col, length, lit

import corpus_pipeline
from crashmart.llm.bpe import encode_documents
from crashmart.llm.decontamination import mark_contaminated
from crashmart.llm.embeddings import mark_similar_vectors
from crashmart.llm.licenses import scan_licenses
from crashmart.llm.lines import remove_shared_lines
from crashmart.llm.near_duplicates import mark_near_duplicates
from crashmart.llm.quality import score_quality, train_quality_model
from crashmart.llm.substrings import remove_repeated_substrings
from crashmart.llm.tables import BYTE_VOCABULARY, PIECE_MODEL, tokenizer_path
from crashmart.llm.token_counts import count_tokens
from crashmart.session import map_concurrently
from tests.llm.corpus import frame, generate_text

TEXT = f"{generate_text(1, 30)}\nAll rights reserved."
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (None, TEXT),
    (None, None),
    (2, None),
    (3, ""),
    (4, TEXT),
    (4, generate_text(2, 25_000)),
]
CONFLICTING_COLUMNS = """
    text_hash n_tokens n_bytes token_ids n_shingles component_id kept n_words n_removed kept_text n_lines n_dropped
    score line_scores contaminated matches licenses license_matches n_links start end count shard spans line_numbers
    rows leader owner digest vector point quality item_id license Score a.b
""".split()


def with_model(docs):
    labels = frame(docs.sparkSession, [(1, 1), (3, 0)], "doc_id bigint, quality int")
    return score_quality(docs, train_quality_model(docs, labels))


def with_vectors(docs):
    vectors = docs.withColumns(
        {"vec_id": col("doc_id"), "embedding": array(length("text") / 99, lit(9.0))}
    )
    return mark_similar_vectors(vectors)


OPERATORS = {
    "near duplicates": mark_near_duplicates,
    "token counts": lambda docs: count_tokens(docs, tokenizer_path(PIECE_MODEL)),
    "substrings": remove_repeated_substrings,
    "contamination": lambda docs: mark_contaminated(
        docs, frame(docs.sparkSession, ROWS, "item_id long, text string")
    ),
    "encoding": lambda docs: encode_documents(docs, tokenizer_path(BYTE_VOCABULARY)),
    "embeddings": with_vectors,
    "quality": with_model,
    "licenses": scan_licenses,
    "lines": remove_shared_lines,
}


def add_conflicting_columns(docs):
    return docs.select("*", *[lit("own").alias(name) for name in CONFLICTING_COLUMNS])


def run_on_table_variants(spark, operator) -> list[tuple[list, list]]:
    """Return the operator's output (columns, rows) for the baseline, conflicting-column and empty inputs."""

    def run(docs) -> tuple[list, list]:
        result = operator(docs)
        return result.columns, result.collect()

    return map_concurrently(
        spark,
        run,
        [
            frame(spark, ROWS),
            add_conflicting_columns(frame(spark, ROWS)),
            frame(spark, []),
        ],
    )


def values(rows: list, columns: list[str]) -> Counter:
    return Counter(repr([row[name] for name in columns]) for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_result_per_row_on_edge_case_tables(spark, name):
    (columns, baseline), (conflict_columns, conflict_rows), empty = (
        run_on_table_variants(spark, OPERATORS[name])
    )
    assert empty == (columns, [])
    assert (
        Counter(row[:2] for row in baseline) == Counter(ROWS)
        and max(values(baseline, columns).values()) == 2
    )
    assert values(conflict_rows, columns) == values(baseline, columns)
    passthrough = [name for name in CONFLICTING_COLUMNS if name.lower() not in columns]
    assert (
        conflict_columns == [*columns[:2], *passthrough, *columns[2:]]
        and len(values(conflict_rows, passthrough)) == 1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_output_is_unaffected_by_conflicting_columns(
    spark, tiny_data, name, stage
):
    (columns, baseline), (_, conflict_rows), empty = run_on_table_variants(
        spark, lambda docs: stage(spark, docs, tiny_data)
    )
    assert empty == (columns, []) and values(conflict_rows, columns) == values(
        baseline, columns
    )
    if name == "near_dedup":
        assert Counter(baseline) == Counter([ROWS[0], *ROWS[3:6], ROWS[7]])
    if name == "line_dedup":
        assert Counter(row[:2] for row in baseline) == Counter(
            [*ROWS[:2], (None, ""), *ROWS[3:6], (4, ""), ROWS[7]]
        )
