"""Streaming jobs must match batch results when fed shuffled edge-case records in four files, with restarts and replay."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crashmart.operators.frames import literal_frame
from crashmart.plans import records, star
from crashmart.plans.revisions import upsert_crash_revisions
from crashmart.sources.filesystem import FileSystem
from crashmart.sources.inputs import CRASH_VALUE_COLUMNS, input_path, read_input
from crashmart.sources.store import Store
from crashmart.streaming import history, jobs, matching
from crashmart.streaming.feeds import Feed
from crashmart.warehouse.cleaning import clean_records
from crashmart.warehouse.model import CRASHES, PEOPLE, REVISIONS
from crashmart.warehouse.revisions import current_crashes
from tests.builders import make_record, write_table


@pytest.fixture
def replay(spark, awkward_data, tmp_path, monkeypatch):
    def run(start_query, *input_names: str) -> Store:
        output = str(tmp_path / "output")
        rng = random.Random(6)
        feeds = [Feed(str(tmp_path / name), files_per_batch=1) for name in input_names]
        rows = {
            name: pq.read_table(input_path(awkward_data, name)).to_pylist()
            for name in input_names
        }
        for table in rows.values():
            rng.shuffle(table)

        def write_input_files(*parts: int) -> None:
            for name in input_names:
                for part in parts:
                    write_table(
                        tmp_path / name / f"{part}.parquet", name, rows[name][part::4]
                    )

        write_input_files(0, 1)
        start_query(output, *feeds).awaitTermination()
        write_input_files(2, 3)
        create_text = FileSystem.create_text

        def commit_and_fail(*args):
            create_text(*args)
            raise OSError("made-up failure between the commit and Spark's note of it")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up"
        ):
            patch.setattr(FileSystem, "create_text", commit_and_fail)
            start_query(output, *feeds).awaitTermination()
        start_query(output, *feeds).awaitTermination()
        store = Store(spark, output)
        assert store.marks["batch_id"] == 3
        return store

    return run


def collect_cleaned_records(spark, data_dir: str, input_name: str) -> list:
    return clean_records(read_input(spark, data_dir, input_name)).collect()


def test_streamed_fatalities_match_person_fact_keys(spark, awkward_data, replay):
    store = replay(
        lambda output, feed: jobs.load_fatalities(spark, feed, awkward_data, output),
        PEOPLE,
    )
    loaded_df = store.read(jobs.FATALITIES).orderBy("src_row")
    fact_df = star.fact_person_fatality(spark, awkward_data).orderBy(
        "fact_person_fatality_id"
    )
    people_df = records.clean_fatalities(spark, awkward_data).orderBy("src_row")
    for expected_df in (fact_df, people_df):
        common_columns = [
            name for name in loaded_df.columns if name in expected_df.columns
        ]
        assert (
            loaded_df.select(common_columns).collect()
            == expected_df.select(common_columns).collect()
        )
    counts = (
        store.read(jobs.BATCH_COUNTS)
        .selectExpr("count(*)", "sum(kept)", "sum(kept + dropped)")
        .first()
    )
    assert counts == (
        4,
        people_df.count(),
        read_input(spark, awkward_data, PEOPLE).count(),
    )


def test_monthly_deaths_counts_each_record_exactly_once(spark, awkward_data, replay):
    store = replay(
        lambda output, feed: jobs.monthly_deaths(spark, feed, output), PEOPLE
    )
    groups = {}
    for person in collect_cleaned_records(spark, awkward_data, PEOPLE):
        groups.setdefault((person.year, person.month, person.state), []).append(person)
    expected = [
        (
            *key,
            len(people),
            sum(person.time_of_day == "Night" for person in people),
            max(
                (person.reported_at for person in people if person.reported_at),
                default=None,
            ),
        )
        for key, people in groups.items()
    ]
    assert Counter(store.read(jobs.MONTHLY_DEATHS).collect()) == Counter(expected)


def test_polling_job_processes_new_files_and_preserves_session_config(spark, tmp_path):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    write_table(tmp_path / "feed" / "first.parquet", PEOPLE, [make_record(1)])
    query = jobs.monthly_deaths(
        spark, Feed(str(tmp_path / "feed")), str(tmp_path / "out"), "1 second"
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
        query.processAllAvailable()
        write_table(
            tmp_path / "late.parquet",
            PEOPLE,
            [make_record(2, reported_at=datetime(2026, 1, 1))],
        )
        (tmp_path / "late.parquet").rename(tmp_path / "feed" / "late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    monthly_deaths_df = Store(spark, tmp_path / "out").read(jobs.MONTHLY_DEATHS)
    assert monthly_deaths_df.collect() == [(2024, 3, "NSW", 2, 0, datetime(2026, 1, 1))]


def test_each_distinct_report_is_stored_once(spark, awkward_data, replay):
    store = replay(
        lambda output, feed: jobs.distinct_crashes(spark, feed, output), CRASHES
    )
    columns = ("crash_id", "reported_at", *CRASH_VALUE_COLUMNS)
    crashes_with_id = [
        crash
        for crash in collect_cleaned_records(spark, awkward_data, CRASHES)
        if crash.crash_id is not None
    ]
    expected = {tuple(crash[name] for name in columns) for crash in crashes_with_id}
    assert Counter(
        history.read_full_history(store, jobs.DISTINCT_CRASHES).collect()
    ) == Counter(expected)


def test_reports_are_deduplicated_across_restarts(spark, tmp_path):
    batches = [
        [make_record(1, state=None), make_record(2, crash_id=1, state=None)],
        [
            make_record(
                3, crash_id=1, state="nan", speed_limit="60.0", notes="Sent again"
            ),
            make_record(4, crash_id=1),
        ],
        [make_record(5, crash_id=1), make_record(6, crash_id=None)],
    ]
    for batch_index, rows in enumerate(batches):
        write_table(tmp_path / "feed" / f"{batch_index}.parquet", CRASHES, rows)
        jobs.distinct_crashes(
            spark, Feed(str(tmp_path / "feed")), str(tmp_path / "out")
        ).awaitTermination()
    stored_df = Store(spark, tmp_path / "out").read(jobs.DISTINCT_CRASHES)
    assert Counter(stored_df.select("crash_id", "state").collect()) == {
        (1, None): 1,
        (1, "NSW"): 1,
    }


def test_history_files_are_pruned_by_batch_time_range(spark, tmp_path):
    def make_reports_df(*timestamps):
        return literal_frame(
            spark,
            [[timestamp] for timestamp in timestamps],
            "reported_at timestamp_ntz",
        )

    store = Store(spark, tmp_path)
    report_times = [datetime(year, 1, 1) for year in range(2014, 2024)]
    for timestamp in report_times:
        with store.change() as txn:
            history.append_history(txn, "reports", make_reports_df(timestamp, None))
    # The first eight of the ten batches have been compacted.
    for timestamp, row_count, file_count in [
        (report_times[2], 1, 1),
        (report_times[9], 1, 1),
        (None, 10, 3),
        (datetime(1999, 1, 1), 0, 0),
    ]:
        batch, time_ranges = history.materialize_batch(make_reports_df(timestamp))
        history_df = history.recall(
            Store(spark, tmp_path), "reports", time_ranges, like=batch.frame
        )
        assert (history_df.collect(), len(history_df.inputFiles())) == (
            [(timestamp,)] * row_count,
            file_count,
        )


def test_skewed_join_key_is_split_across_tasks(spark, tmp_path):
    for name in (PEOPLE, CRASHES):
        write_table(
            tmp_path / name / "0.parquet",
            name,
            [make_record(row, crash_id=1) for row in range(2200)],
        )
    feeds = [Feed(str(tmp_path / name)) for name in (PEOPLE, CRASHES)]
    matching.match_people_to_crashes(
        spark, *feeds, str(tmp_path / "out")
    ).awaitTermination()
    files = Path(Store(spark, tmp_path / "out").paths(matching.PAIRS)[0]).glob(
        "*.parquet"
    )
    pairs_per_task = [pq.read_metadata(file).num_rows for file in files]
    assert sum(pairs_per_task) == 2200**2 and max(pairs_per_task) < 0.6 * 2200**2


def test_out_of_order_revisions_match_batch_upsert(spark, awkward_data, replay):
    store = replay(
        lambda output, feed: jobs.apply_revisions(spark, feed, awkward_data, output),
        REVISIONS,
    )
    assert sorted(current_crashes(store).collect()) == sorted(
        upsert_crash_revisions(spark, awkward_data).collect()
    )


def test_people_join_to_crashes_regardless_of_arrival_order(
    any_spark, awkward_data, replay
):
    store = replay(
        lambda output, *feeds: matching.match_people_to_crashes(
            any_spark, *feeds, output
        ),
        PEOPLE,
        CRASHES,
    )
    people, crashes = (
        collect_cleaned_records(any_spark, awkward_data, name)
        for name in (PEOPLE, CRASHES)
    )
    expected = [
        (
            p.src_row,
            c.src_row,
            c.crash_id,
            int(lag.total_seconds()),
            c.state,
            c.number_fatalities,
            p.age,
            p.road_user,
        )
        for p in people
        for c in crashes
        if p.crash_id is not None
        and p.crash_id == c.crash_id
        and p.reported_at
        and c.reported_at
        if timedelta(days=-1)
        <= (lag := p.reported_at - c.reported_at)
        <= timedelta(days=30)
    ]
    assert expected and sorted(store.read(matching.PAIRS).collect()) == sorted(expected)
