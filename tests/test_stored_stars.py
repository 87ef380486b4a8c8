"""Test incremental loads and revisions of stored star schemas, and jobs run with only their required inputs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from crashmart.plans import dashboard, reports, star, user_sql
from crashmart.plans.revisions import apply_revisions_to_star
from crashmart.sources.inputs import input_path
from crashmart.sources.store import Store
from crashmart.warehouse import model
from crashmart.warehouse.revisions import rejected_revisions
from crashmart.warehouse.star import store_key_tables
from tests.builders import (
    make_population_sheet,
    make_record,
    make_revision,
    write_inputs,
    write_table,
)

POPULATION = make_population_sheet(
    "Table 1", [("Ashvale", "50000"), ("Brook", "150000")]
)
FIRST, SECOND = ({"reported_at": datetime(year, 6, 1)} for year in (2022, 2023))


def test_all_reports_run_on_incrementally_loaded_star(spark, tmp_path):
    records = [
        make_record(1, easter_period="Yes"),
        make_record(2, **SECOND, year=2023, national_lga_name_2021="Brook"),
    ]
    raw_dir = write_inputs(
        tmp_path / "raw",
        crash_records=records,
        fatality_records=records,
        population_sheets=POPULATION,
    )
    output_dir = str(tmp_path / "star")
    loaded_df = star.incremental_person_load(spark, raw_dir, output_dir)
    assert sorted(loaded_df.collect()) == [
        (1, 3, 2, 1, 2, 2, 1, 2, *[1] * 5),
        (2, 2, 1, 2, *[1] * 9),
    ]
    assert (
        reports.run_business_reports(spark, output_dir)
        .select("report")
        .distinct()
        .count()
        == 6
    )
    assert reports.report_state_rate(spark, output_dir).collect() == [
        ("NSW", 1, 200_000, Decimal("0.50"))
    ]
    with pytest.raises(FileNotFoundError, match="boundary"):
        dashboard.publish_dashboard_datasets(spark, output_dir)


def test_crash_only_jobs_require_no_other_inputs(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    output_dir = str(tmp_path / "star")
    crash = make_record(
        1,
        year=2023,
        speed_limit="100",
        articulated_truck_involvement="Yes",
        number_fatalities=2,
    )
    write_table(input_path(raw_dir, model.CRASHES), model.CRASHES, [crash])
    star.incremental_star_load(spark, raw_dir, output_dir)
    for source_dir in (raw_dir, output_dir):
        assert user_sql.warehouse_query_slice(spark, source_dir).collect() == [
            ("NSW", 2023, "Local Road", 1, 2, 2)
        ]
    assert reports.report_state_rate(spark, output_dir).collect() == [
        ("NSW", 2, None, None)
    ]
    key_tables = store_key_tables(spark, raw_dir, model.CRASH_DIMENSIONS).key_tables(
        model.CRASH_DIMENSIONS
    )
    assert key_tables[model.DIM_LOCATION].frame.collect() == [
        ("NSW", "Ashvale", "Ash Region", "City", 1)
    ]


def test_null_foreign_keys_are_backfilled_from_late_arriving_dimensions(
    any_spark, tmp_path
):
    night = {"time_of_day": "Night", "crash_type": None}
    high_speed = {"speed_limit": "100"}
    crashes = [
        make_record(1, **FIRST),
        make_record(2, **SECOND, **night),
        make_record(3, **high_speed),
    ]
    fatalities = [
        make_record(1),
        make_record(2, **night),
        make_record(3, **night, **high_speed),
        make_record(4, speed_limit="5"),
    ]
    raw_dir = write_inputs(
        tmp_path / "raw", crash_records=crashes, fatality_records=fatalities
    )
    output_dir = str(tmp_path / "star")
    for _ in range(2):
        fact_df = star.rekey_unmatched_deaths(any_spark, raw_dir, output_dir)
        keys_df = fact_df.select(
            model.FACT_PERSON.key,
            "road_id",
            "time_of_day_id",
            "keys_filled",
            "last_filled_in",
        )
        assert sorted(keys_df.collect()) == [
            (1, 1, 1, 0, None),
            (2, 1, 2, 2, 2),
            (3, 2, 2, 3, 3),
            (4, None, 1, 0, None),
        ]
    key_counts = Store(any_spark, output_dir).marks["key_counts"]
    assert [
        (entry["keys_filled"], entry["keys_still_null"]) for entry in key_counts
    ] == [(0, 6), (4, 2), (1, 1)]
    assert reports.report_month_time(any_spark, output_dir).first() == (
        3,
        "All Times",
        4,
    )


def test_revisions_propagate_to_facts_dimensions_and_reports(any_spark, tmp_path):
    records = [
        make_record(row, crash_id=crash_id)
        for row, crash_id in enumerate([1, 1, 2, 3, 3, None], start=1)
    ]
    revisions = [
        make_revision(
            21,
            crash_id=1,
            day=2,
            year=2023,
            national_lga_name_2021="Brook",
            number_fatalities=2,
        ),
        make_revision(22, crash_id=1, day=1, withdrawn=True),
        make_revision(23, crash_id=2, day=1, withdrawn=True),
        make_revision(24, crash_id=3, day=1, speed_limit="-9"),
        make_revision(20, crash_id=9, day=1, month=9),
    ]
    tables = {
        "crash_records": records,
        "fatality_records": records,
        "crash_revisions": revisions * 2,
    }
    raw_dir = write_inputs(tmp_path / "raw", **tables, population_sheets=POPULATION)
    output_dir = str(tmp_path / "star")
    expected_crashes = [
        (1, 21, 3, 2, 2),
        (9, 20, 2, 1, 1),
        (3, None, 1, 1, 1),
        (3, None, 1, 1, 1),
        (None, None, 1, 1, 1),
    ]
    expected_fatalities = [
        (1, 21, 3, 2, 1),
        (2, 21, 3, 2, 1),
        (4, None, 1, 1, 1),
        (5, None, 1, 1, 1),
        (6, None, 1, 1, 1),
    ]
    for _ in range(2):
        facts_df = apply_revisions_to_star(any_spark, raw_dir, output_dir)
        actual = facts_df.select(
            "table_name", "fact_id", "revision_id", "date_id", "location_id", "deaths"
        ).collect()
        assert Counter(actual) == Counter(
            (fact.name, *row)
            for fact, rows in zip(model.FACTS, (expected_crashes, expected_fatalities))
            for row in rows
        )
    assert [
        row.revision_id
        for row in rejected_revisions(Store(any_spark, output_dir)).collect()
    ] == [24]
    assert reports.report_state_rate(any_spark, output_dir).collect() == [
        ("NSW", 2, 200_000, Decimal("1.00"))
    ]
