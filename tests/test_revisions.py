from __future__ import annotations

import pytest

from crashmart.plans.revisions import restate_monthly_deaths, upsert_crash_revisions
from crashmart.sources.store import Store
from crashmart.warehouse import revisions, summary
from tests.builders import make_record, make_revision, write_inputs
from tests.failures import inject_write_failure

CRASHES = [
    make_record(1, month=1),
    make_record(2, month=2),
    make_record(3, month=3),
    make_record(4, month=3, state="Vic"),
]
REVISIONS = [
    make_revision(10, crash_id=1, day=2, month=3, number_fatalities=2),
    make_revision(11, crash_id=1, day=1, withdrawn=True),
    make_revision(12, crash_id=2, day=1, speed_limit="-9"),
    make_revision(13, crash_id=9, day=1, month=4),
]


@pytest.fixture
def folders(tmp_path):
    unrevised_dir = write_inputs(tmp_path / "unrevised", crash_records=CRASHES)
    return unrevised_dir, write_inputs(
        tmp_path / "revised", crash_records=CRASHES, crash_revisions=REVISIONS * 2
    )


def test_upsert_is_idempotent(spark, folders, tmp_path):
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        merged_df = upsert_crash_revisions(spark, folders[1], output_dir).select(
            "crash_id", "revision_id", "month"
        )
        assert sorted(merged_df.collect()) == [
            (1, 10, 3),
            (2, None, 2),
            (3, None, 3),
            (4, None, 3),
            (9, 13, 4),
        ]
    rejected_df = revisions.rejected_revisions(Store(spark, output_dir))
    assert rejected_df.select(
        "revision_id", "failed_column", "raw_value"
    ).collect() == [(12, "speed_limit", "-9")]


def test_small_batch_does_not_rewrite_base_table(spark, tmp_path):
    crashes = [make_record(row) for row in range(20)]
    raw_dir = write_inputs(
        tmp_path / "raw", crash_records=crashes, crash_revisions=REVISIONS[:1]
    )
    assert (
        upsert_crash_revisions(spark, raw_dir, str(tmp_path / "out"))
        .filter("revision_id = 10")
        .count()
        == 1
    )
    store = Store(spark, tmp_path / "out")
    assert not store.paths(revisions.BASE_TABLE)[0].startswith(store.folder)


def test_failed_upsert_leaves_previous_table_readable(
    spark, folders, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    rows_before = sorted(
        upsert_crash_revisions(spark, folders[0], output_dir).collect()
    )
    inject_write_failure(monkeypatch, revisions.BASE_TABLE)
    with pytest.raises(OSError, match="made-up"):
        upsert_crash_revisions(spark, folders[1], output_dir)
    assert (
        sorted(revisions.current_crashes(Store(spark, output_dir)).collect())
        == rows_before
    )


def test_only_changed_months_are_restated(spark, folders, tmp_path):
    output_dir = str(tmp_path / "out")
    assert restate_monthly_deaths(spark, folders[1], output_dir).count() == 3
    assert restate_monthly_deaths(spark, folders[1], output_dir).isEmpty()
    store = Store(spark, output_dir)
    assert {
        row.month
        for row in store.read(summary.MONTHLY_SUMMARY).filter("edition > 1").collect()
    } == {1, 3, 4}
    assert sorted(summary.current_summary(store).collect()) == [
        (2024, 2, "NSW", 1, 1),
        (2024, 3, "NSW", 2, 3),
        (2024, 3, "Vic", 1, 1),
        (2024, 4, "NSW", 1, 1),
    ]


def test_restatement_includes_upserts_since_previous_run(spark, folders, tmp_path):
    output_dir = str(tmp_path / "out")
    restate_monthly_deaths(spark, folders[0], output_dir)
    upsert_crash_revisions(spark, folders[1], output_dir)
    assert restate_monthly_deaths(spark, folders[0], output_dir).count() == 3


def test_restated_summary_matches_full_recompute(spark, awkward_data, tmp_path):
    restate_monthly_deaths(spark, awkward_data, str(tmp_path))
    store = Store(spark, tmp_path)
    recomputed_df = summary.monthly_totals(revisions.current_crashes(store))
    assert sorted(summary.current_summary(store).collect(), key=repr) == sorted(
        recomputed_df.collect(), key=repr
    )
