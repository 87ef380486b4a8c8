"""Test each pipeline stage against a reference implementation run on that stage's input."""

from __future__ import annotations

import corpus_pipeline
from crashmart.llm.tables import read_table
from tests.llm.corpus import read_input_rows
from tests.llm.test_lines import reference_line_dedup
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_tokens import reference_token_ids


def test_each_stage_processes_previous_stage_output(spark, tiny_data, tmp_path):
    encoded = corpus_pipeline.run_pipeline(spark, tiny_data, str(tmp_path))
    tables = [read_table(spark, tiny_data, "documents")]
    tables += [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    raw, quality_filtered, line_deduped, near_deduped, decontaminated = (
        sorted(table.collect()) for table in tables
    )

    accepted_ids = {row.doc_id for row in quality_filtered}
    labels = read_input_rows(tiny_data, "labels", "doc_id", "quality")
    assert (
        set(quality_filtered) < set(raw)
        and sum((doc_id in accepted_ids) != quality for doc_id, quality in labels) <= 2
    )

    deduped_texts = [
        result[-1]
        for result in reference_line_dedup([row[:2] for row in quality_filtered])
    ]
    assert line_deduped == [
        (row.doc_id, text, row.lang, row.source, len(text))
        for row, text in zip(quality_filtered, deduped_texts)
    ]
    assert near_deduped == [
        row
        for row, result in zip(
            line_deduped, brute_force_near_duplicates(deduped_texts, 80)
        )
        if result[-1]
    ]

    items = [text for (text,) in read_input_rows(tiny_data, "benchmark", "text")]
    full_matches = {
        row for row in near_deduped if any(item in row.text for item in items)
    }
    line_matches = {
        row
        for row in near_deduped
        if any(line in row.text for item in items for line in item.split("\n"))
    }
    assert (
        full_matches
        and full_matches <= set(near_deduped) - set(decontaminated) <= line_matches
    )

    assert sorted(encoded.collect()) == [
        (row.doc_id, len(ids := reference_token_ids(row.text)), ids)
        for row in decontaminated
    ]
