"""Test the warehouse's external interfaces: CSV at fixed paths, third-party CSV exports and a database with keys."""

from __future__ import annotations

import csv
from datetime import datetime

import pytest

from crashmart.plans import delivery, mining, reports
from crashmart.sources.store import Store
from tests.builders import make_record, write_inputs

# Synthetic third-party export with reordered columns, integers formatted as decimals and three invalid records.
EXTERNAL_STAR_FILES = {
    "dim_location.csv": "state,location_id\nNSW,1\n",
    "dim_crash_type.csv": "crash_type_id,crash_type\n1,Single\n",
    "dim_date.csv": "date_id,year,month\n1,2024.0,3\n",
    "dim_holiday.csv": "holiday_id,easter_period\n1,TRUE\n",
    "dim_person.csv": "person_id,road_user,age\n1,Cyclist,old\n1,Pedestrian,70\n2,Passenger,\n",
    "dim_time.a.csv": "time_of_day_id,time_of_day\r\n1,Night\r\n",
    "dim_time.b.csv": "time_of_day,time_of_day_id\nDusk,1\nDay,2\n",
    "dim_vehicle.csv": "vehicle_id\n1\n",
    "dim_road.csv": 'speed_limit,road_id,road_type\n100.0,1,"Road, sealed"\n',
    "fact_person_fatality.csv": (
        "person_id,time_of_day_id,date_id,holiday_id,location_id,road_id,vehicle_id,crash_type_id,fatality_count\n"
        "1,1,1,1,1,1.0,1,1,1\n2,2,1,1,1,1,1,1,1\n2,2,1,1,1,,1,1,1\n2,x,1,1,1,1,1,1,1\n"
    ),
}


@pytest.fixture
def resent(tmp_path):
    earlier_report = {"reported_at": datetime(2023, 1, 1)}
    crashes = [
        make_record(1, **earlier_report, number_fatalities=5),
        make_record(2, crash_id=1, number_fatalities=2, sa4_name_2021="long " * 10_000),
        make_record(3, crash_id=None, state='Line\n"break"'),
        make_record(4, reported_at=None),
    ]
    fatalities = [make_record(1, **earlier_report), make_record(2, speed_limit="20")]
    return write_inputs(
        tmp_path / "raw", crash_records=crashes, fatality_records=fatalities
    )


def test_external_csv_star_supports_loading_reporting_and_mining(spark, tmp_path):
    (star_dir := tmp_path / "star").mkdir()
    for name, content in EXTERNAL_STAR_FILES.items():
        (star_dir / name).write_bytes(content.encode())
    deaths = sorted(
        delivery.open_csv_star(spark, str(star_dir), str(tmp_path / "out")).collect()
    )
    actual = [
        (row.line_no, row.year, row.road_user, row.time_of_day, row.road_type)
        for row in deaths
    ]
    assert actual == [
        (2, 2024, "Pedestrian", "Night", "Road, sealed"),
        (3, 2024, "Passenger", "Day", "Road, sealed"),
    ]
    assert {"speed_limit=100", "easter_period=True"} < set(deaths[0]["items"])
    assert (
        spark.table("fact_person_fatality").count() == 3
        and spark.table("fact_fatal_crash").isEmpty()
    )
    excluded_df = (
        Store(spark, tmp_path / "out")
        .read(delivery.EXCLUDED_RECORDS)
        .select("file_name", "line_no", "problem")
    )
    assert sorted(excluded_df.collect()) == [
        ("dim_person.csv", 2, "bad_type"),
        ("dim_time.b.csv", 2, "repeated_key"),
        ("fact_person_fatality.csv", 5, "bad_type"),
    ]
    assert reports.report_month_time(spark, str(star_dir)).first() == (
        3,
        "All Times",
        3,
    )
    assert mining.target_rules(spark, str(star_dir)).first().lift == 2
