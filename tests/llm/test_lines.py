"""Test line deduplication against a dict-based reference, including after document inserts and deletes."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crashmart.llm.cuckoo import CuckooFilter
from crashmart.llm.documents import SLICE_BYTES, map_slices
from crashmart.llm.lines import LineIndex, remove_shared_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, frame


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    owners, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(" \t\n\x0b\x0c\r")) for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or owners.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def collect_sorted_results(df) -> list[tuple]:
    return sorted(df.drop("text").collect(), key=lambda row: (row[0] is None, row[0]))


def test_cuckoo_filter_removes_only_deleted_keys():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 150_000)
    cuckoo = CuckooFilter.of(keys[:35_000])
    assert cuckoo.insert(keys[35_000:58_000])
    cuckoo.delete(keys[:20_000])
    present = CuckooFilter(cuckoo.to_bytes()).contains(keys)
    assert (
        present[20_000:58_000].all()
        and present[:20_000].mean() < 1e-3
        and present[58_000:].mean() < 1e-3
    )
    with pytest.raises(KeyError):
        cuckoo.delete(keys[~present][:5])
    assert not CuckooFilter.of(keys[:10]).insert(keys[10:100])


def test_dedup_keys_ignore_only_surrounding_whitespace_and_ascii_case(spark):
    texts = [
        "Shared line one\nshared line one\nnine char\nÉtéétéété!\néééééééé",
        "\x0b SHARED LINE ONE\r\nnine char",
    ]
    texts += [
        "étéétéété!\néééééééé\n\nShared  line one\n shared line one\nÉtéétéété!\n",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(enumerate(texts))
    result = collect_sorted_results(remove_shared_lines(frame(spark, rows)))
    assert result == reference_line_dedup(rows) and [row[2] for row in result[:3]] == [
        0,
        1,
        1,
    ]


def test_null_ids_rank_last_and_duplicate_ids_share_line_ownership(spark):
    line = "a line worth keeping"
    rows = [
        (None, line),
        (3, line),
        (3, line),
        (6, f"{line}\nx\n{line}"),
        (6, f"{line}\nx\n{line}"),
    ]
    expected = [
        (3, 1, 0, line),
        (3, 1, 0, line),
        (6, 3, 2, "x"),
        (6, 3, 2, "x"),
        (None, 1, 1, ""),
    ]
    assert collect_sorted_results(remove_shared_lines(frame(spark, rows))) == expected


def test_texts_are_hashed_once_in_small_batches(spark, monkeypatch):
    batch_sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))

    def map_whole_batches(df, batch_fn, schema):
        def record_batch_size(*columns):
            batch_sizes.add((len(columns[0]),))
            return batch_fn(*columns)

        return map_slices(df, record_batch_size, schema, slice_bytes=1 << 30)

    monkeypatch.setattr("crashmart.llm.lines.map_slices", map_whole_batches)
    docs = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('x', 50000) AS text"
    )
    assert remove_shared_lines(docs).agg(F.sum("n_dropped")).first()[0] == 199
    assert max(batch_sizes.value) * 50_000 < 2 * SLICE_BYTES
    assert sum(batch_sizes.value) == 200


def test_line_removal_plan_has_no_python_udfs(spark, capsys):
    docs = frame(
        spark,
        [
            (1, "a line worth keeping"),
            (2, "\na line worth keeping\n\nend\n"),
            (3, None),
        ],
    )
    index = LineIndex.build(docs)
    assert sorted(index.rewrite(docs).collect()) == [
        (1, "a line worth keeping"),
        (2, "\n\nend\n"),
        (3, None),
    ]
    for result in (index.deduplicate(docs), index.rewrite(docs)):
        result.explain()
        plan = capsys.readouterr().out
        assert "Join" in plan and "Python" not in plan and "Arrow" not in plan


def test_deduplicates_document_with_many_lines(spark):
    lines = [f"line number {i}" for i in range(200_000)]
    rows = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    assert collect_sorted_results(
        remove_shared_lines(frame(spark, rows))
    ) == reference_line_dedup(rows)


def test_retained_lines_preserve_invalid_utf8_bytes(spark):
    # The invalid UTF-8 is deliberate, synthetic test data.
    rows = [
        (1, b"a line worth keeping"),
        (2, b"\xff\xe2\na line worth keeping\n\xc3\xa9\x85"),
    ]
    docs = frame(spark, rows, "doc_id bigint, text binary").withColumn(
        "text", col("text").cast("string")
    )
    result = remove_shared_lines(docs).withColumn(
        "kept_text", col("kept_text").cast("binary")
    )
    assert collect_sorted_results(result) == [
        (1, 1, 0, rows[0][1]),
        (2, 3, 1, b"\xff\xe2\n\xc3\xa9\x85"),
    ]


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(4)
    lines = [
        ["in every document", *[f"line number {rng.randrange(500)}" for _ in range(8)]]
        for _ in range(130)
    ]
    rows = list(zip(rng.sample(range(130), 130), map("\n".join, lines)))
    initial_batch = rows[:10]
    large_batch = rows[10:125]
    small_batch = rows[125:]

    initial_index = LineIndex.build(frame(spark, initial_batch), shards=3)
    initial_index.insert(frame(spark, large_batch)).insert(
        frame(spark, small_batch)
    ).save(str(tmp_path))
    full_index = LineIndex.load(spark, str(tmp_path))
    assert collect_sorted_results(
        full_index.deduplicate(frame(spark, rows), probe_lines=50)
    ) == reference_line_dedup(rows)

    remaining = [row for row in rows if row[0] >= 40]
    pruned_index = full_index.delete(
        frame(spark, [(doc_id,) for doc_id in [*range(40), 3, 999]], "doc_id bigint")
    )
    assert collect_sorted_results(
        pruned_index.deduplicate(frame(spark, remaining))
    ) == reference_line_dedup(remaining)

    reverted_index = full_index.delete(frame(spark, large_batch + small_batch))
    assert sorted(reverted_index.counts.collect()) == sorted(
        initial_index.counts.collect()
    )
    num_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row["filter"], "<u2"))
        for row in reverted_index.filters.collect()
    )
    assert num_fingerprints == initial_index.counts.filter("holders > 1").count()
