"""Tests on small inputs with hand-computed expected results, independent of any reference implementation."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from crashmart.plans import (
    analysis,
    dashboard,
    delivery,
    estimates,
    ingest,
    mining,
    quality,
    records,
    reports,
)
from crashmart.plans.revisions import monthly_deaths_as_of
from crashmart.warehouse.star import open_star, open_stored_star
from tests.builders import (
    make_csv_lines,
    make_dwelling_lines,
    make_population_sheet,
    make_record,
    make_revision,
    write_inputs,
)


def rows(df, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def expected_counts(*expected: tuple) -> Counter:
    return Counter(expected)


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    crashes = [
        make_record(
            1,
            speed_limit="<40",
            state="nan",
            bus_involvement="Yes",
            national_lga_name_2021=None,
            dayweek="Sunday",
        ),
        make_record(
            2,
            speed_limit=" 80.9 ",
            month=-9,
            bus_involvement="yes",
            easter_period="Yes",
            dayweek="Fri",
            year=-9,
        ),
        make_record(3, speed_limit="Unposted", time_of_day=None),
        make_record(4, time_of_day="Unknown"),
        make_record(
            5,
            crash_id=-9,
            state="",
            month=13,
            bus_involvement="-9",
            easter_period="maybe",
            year=None,
        ),
    ]
    people = [make_record(1, road_user="Other/-9"), make_record(2, age=-9)]
    return write_inputs(
        tmp_path_factory.mktemp("dirty"), crash_records=crashes, fatality_records=people
    )


def test_clean_crashes_applies_each_rule(spark, dirty):
    columns = "src_row crash_id state month day_of_week speed_limit bus_involvement easter_period".split()
    assert rows(
        records.clean_crashes(spark, dirty), *columns, "national_lga_name_2021"
    ) == expected_counts(
        (1, 1, None, 3, "Weekend", 40, "True", False, "Unknown"),
        (2, 2, "NSW", None, None, 80, None, True, "Ashvale"),
        (5, None, "", 13, "Weekday", 60, "Unknown", None, "Ashvale"),
    )


def test_cleaning_audit_counts_affected_rows_per_step(spark, dirty):
    sentinel_columns = [
        "state",
        "month",
        "year",
        "time_of_day",
        "crash_id",
        "bus_involvement",
    ]
    assert rows(records.cleaning_audit(spark, dirty)) == expected_counts(
        *[("crash_records", "sentinel", name, 1) for name in sentinel_columns],
        ("crash_records", "repaired", "speed_limit", 1),
        ("crash_records", "dropped", "speed_limit", 1),
        ("crash_records", "dropped", "time_of_day", 1),
        ("crash_records", "filled", "national_lga_name_2021", 1),
        ("crash_records", "reassigned", "day_of_week", 2),
        ("fatality_records", "special_missing", "road_user", 1),
        ("fatality_records", "filled", "road_user", 1),
        ("fatality_records", "sentinel", "age", 1),
        ("fatality_records", "dropped", "age", 1),
    )


def test_nulls_and_sentinels_are_counted_separately(spark, dirty):
    profile_df = (
        records.missing_values_by_year(spark, dirty)
        .filter("source = 'crash_records'")
        .drop("source")
    )
    assert rows(
        profile_df.filter("column_name IN ('time_of_day', 'state', 'notes')")
    ) == expected_counts(
        (2024, "time_of_day", 3, 1, 1, False),
        (None, "time_of_day", 2, 0, 0, False),
        (2024, "state", 3, 0, 1, False),
        (None, "state", 2, 0, 0, False),
        (2024, "notes", 3, 3, 0, True),
        (None, "notes", 2, 2, 0, True),
    )


def test_lookup_tables_exclude_totals_and_footnotes(spark, tmp_path):
    lines = make_dwelling_lines(
        '"\t Ash, ""Vale"" ",12,',
        "Brook,0",
        '"Cliff",..,',
        '"Total",12,',
        "",
        ",5",
        "Note,1 of 2",
    )
    areas = [
        ("Ashvale", " 678.0 "),
        ("Subtotals", "9"),
        (None, "5"),
        ("Brook", "12,345"),
        ("Brook", "n.a."),
    ]
    data_dir = write_inputs(
        tmp_path,
        dwelling_report=lines,
        population_sheets=make_population_sheet("Table 1", areas),
    )
    assert rows(ingest.read_dwelling_counts(spark, data_dir)) == expected_counts(
        (55, "Ash, Vale", 12), (60, "Brook", 0)
    )
    assert rows(
        ingest.read_population_tables(spark, data_dir).drop("sheet_name")
    ) == expected_counts(
        (70, "area_en", "Ashvale", 678),
        (90, "area_en", None, 5),
        (100, "area_en", "Brook", None),
        (110, "area_en", "Brook", None),
    )


def test_primary_and_foreign_keys_are_checked_across_files(spark, tmp_path):
    dim_files = {
        "dim_time.a.csv": ["time_of_day_id", "1", "2", "x"],
        "dim_time.b.csv": ["time_of_day_id", "2.0"],
    }
    header = "fact_person_fatality_id,time_of_day_id"
    fact_files = {
        "fact_person_fatality.1.csv": [header, "1,7", "2,"],
        "fact_person_fatality.2.csv": [header, "3,7", "4,2"],
    }
    data_dir = write_inputs(
        tmp_path,
        dimension_csv_lines=make_csv_lines(dim_files),
        fact_csv_lines=make_csv_lines(fact_files),
    )
    assert rows(delivery.check_primary_keys(spark, data_dir)) == expected_counts(
        ("dim_time", 2, 2, 2), ("dim_time", None, 1, 1)
    )
    assert rows(delivery.check_foreign_keys(spark, data_dir)) == expected_counts(
        ("fact_person_fatality", "time_of_day_id", 7, 2, "fact_person_fatality.1.csv")
    )


def test_detects_duplicate_crash_ids_and_fatality_count_mismatches(spark, tmp_path):
    fatality_counts = [
        (1, 3),
        (1, 3),
        (1, 2),
        (2, 1),
        (2, 1),
        (3, None),
        (4, 1),
        (5, 1),
        (None, 1),
        (None, 1),
    ]
    crashes = [
        make_record(row, crash_id=crash_id, number_fatalities=count)
        for row, (crash_id, count) in enumerate(fatality_counts)
    ]
    people = [
        make_record(row, crash_id=crash_id)
        for row, crash_id in enumerate([1, 2, 2, 3, 5, 6])
    ]
    data_dir = write_inputs(tmp_path, crash_records=crashes, fatality_records=people)
    assert rows(quality.repeated_crash_ids(spark, data_dir)) == expected_counts(
        (1, 3, 2, 0, 2, 6), (2, 2, 1, 3, 4, 1)
    )
    assert rows(quality.reconcile_fatality_counts(spark, data_dir)) == expected_counts(
        (1, 2, 1, "too_few"),
        (2, 1, 2, "too_many"),
        (3, None, 1, "toll_missing"),
        (4, 1, 0, "no_people"),
        (6, None, 1, "no_crash"),
    )


@pytest.fixture(scope="module")
def toll(tmp_path_factory):
    """Write inputs with six fatalities in 2024 and three in 2023. The last fatality's road matches no crash record."""
    overrides = [
        *[{"time_of_day": "Night", "christmas_period": "Yes", "month": 12}] * 3,
        *[
            {
                "national_road_type": "Busway",
                "speed_limit": "110",
                "age": 70,
                "road_user": "Cyclist",
            }
        ]
        * 2,
        {
            "national_road_type": "Track",
            "easter_period": "Yes",
            "month": 13,
            "time_of_day": "Night",
            "age": 999,
        },
        {
            "year": 2023,
            "number_fatalities": 3,
            "national_lga_name_2021": "Brook",
            "road_user": "Cyclist",
        },
        {
            "year": 2023,
            "number_fatalities": None,
            "state": "Vic",
            "national_lga_name_2021": None,
        },
    ]
    crashes = [make_record(row, **fields) for row, fields in enumerate(overrides)]
    polygon = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    features = [
        ("New South Wales", polygon),
        ("New South Wales", None),
        ("Elsewhere", polygon),
    ]
    features = [
        {"properties": {"STE_NAME21": name}, "geometry": geometry}
        for name, geometry in features
    ]
    geojson = {"type": "FeatureCollection", "features": features}
    return write_inputs(
        tmp_path_factory.mktemp("toll"),
        crash_records=crashes,
        fatality_records=[
            *crashes,
            make_record(9, year=2023, speed_limit="20", age=50),
        ],
        population_sheets=make_population_sheet(
            "Table 1", [("Ashvale", "50000"), ("Brook", "30000")]
        )
        + make_population_sheet("Table 3", [("City", "800000")]),
        boundary_files=[
            {"file_name": "states.geojson", "content": json.dumps(geojson)}
        ],
    )


@pytest.fixture(scope="module")
def toll_star(spark, toll):
    return open_star(spark, toll)


def test_dashboard_views(spark, toll, toll_star):
    assert rows(dashboard.view_month_time(spark, toll_star)) == expected_counts(
        ("Dec", "Night", 3), ("Mar", "Day", 2), (None, "Night", 1)
    )
    assert rows(dashboard.view_holiday_matrix(spark, toll_star)) == expected_counts(
        ("Night", *[None] * 4, 3, *[None] * 4, 1)
    )
    assert rows(dashboard.view_yearly_trend(spark, toll_star)) == expected_counts(
        (2024, "Single", "Medium", 4),
        (2024, "Single", "Very High", 2),
        (2023, "Single", "Medium", 2),
    )
    assert rows(dashboard.view_time_captions(spark, toll)) == expected_counts(
        (2024, "Night", 4, "Night: 4"),
        (2024, "Day", 2, "Day: 2"),
        (2023, "Day", 3, "Day: 3"),
    )
    assert rows(
        dashboard.view_state_map(spark, toll_star, toll).drop("geometries")
    ) == expected_counts(
        ("New South Wales", "NSW", 3, 80_000, Decimal("3.75"), 2, 4),
        ("Elsewhere", None, None, None, None, 1, 4),
    )


def test_reports_and_ranked_views_are_sorted(spark, toll_star):
    def collect_totals(report) -> list[int]:
        return [row.total_fatalities for row in report(spark, toll_star).collect()]

    assert collect_totals(reports.report_age_user) == [4, 3, 3, 2, 2, 2, 1, 1]
    assert collect_totals(reports.report_month_time) == [3, 3, 2, 2, 1, 1]
    assert collect_totals(reports.report_holiday) == [4, *[3] * 6, *[1] * 6]
    ranked_rows = dashboard.view_road_time(spark, toll_star).collect()
    assert ranked_rows == [("Night", "Local Road", 3, 1, 1), ("Day", "Busway", 2, 2, 2)]


def test_death_rates_and_shares_by_geography(spark, toll_star):
    assert rows(analysis.remoteness_death_rates(spark, toll_star)) == expected_counts(
        ("City", "Cyclist", 1, 800_000, Decimal("0.13"), 1 / 3),
        ("City", "Passenger", 2, 800_000, Decimal("0.25"), 2 / 3),
    )
    assert rows(analysis.geography_subtotals(spark, toll_star)) == expected_counts(
        (0, None, None, None, 8, 9, None),
        (1, "NSW", None, None, 7, 9, 1.0),
        (1, "Vic", None, None, 1, 0, 0.0),
        (2, "NSW", "Ash Region", None, 7, 9, 1.0),
        (2, "Vic", "Ash Region", None, 1, 0, None),
        (3, "NSW", "Ash Region", "Ashvale", 6, 6, 6 / 9),
        (3, "NSW", "Ash Region", "Brook", 1, 3, 3 / 9),
        (3, "Vic", "Ash Region", "Unknown", 1, 0, None),
    )


def test_unmatched_fact_keys_age_quantiles_and_hot_spots(spark, toll):
    assert rows(quality.unmatched_fact_keys(spark, toll)) == expected_counts(
        (2023, "road_id", 1, 3, 1 / 3)
    )
    assert rows(
        estimates.approx_age_quantiles(spark, toll).filter("year = 2024")
    ) == expected_counts(
        ("Passenger", 2024, 3, 30, 30, 30), ("Cyclist", 2024, 2, 70, 70, 70)
    )
    assert rows(estimates.approx_hot_spots(spark, toll)) == expected_counts(
        ("NSW", "Ashvale", "Local Road", 60, 3),
        ("NSW", "Ashvale", "Local Road", 20, 1),
        ("NSW", "Ashvale", "Busway", 110, 2),
        ("NSW", "Ashvale", "Track", 60, 1),
        ("NSW", "Brook", "Local Road", 60, 1),
    )


def test_rolling_totals_span_months_without_crashes(spark, tmp_path):
    monthly_deaths = [(2021, 1, 4), (2022, 1, 1), (2022, 12, 5), (2022, 13, 9)]
    crashes = [
        make_record(0, year=year, month=month, number_fatalities=deaths)
        for year, month, deaths in monthly_deaths
    ]
    data_dir = write_inputs(
        tmp_path,
        crash_records=[{**crash, "src_row": row} for row, crash in enumerate(crashes)],
    )
    months = sorted(
        row[1:] for row in analysis.rolling_annual_deaths(spark, data_dir).collect()
    )
    assert len(months) == 24 and months[-1] == (2022, 12, 5, 6, 4, 0.5)
    assert months[10:13] == [
        (2021, 11, 0, None, None, None),
        (2021, 12, 0, 4, None, None),
        (2022, 1, 1, 1, None, None),
    ]


def test_point_in_time_summary_ignores_later_revisions(spark, tmp_path):
    revisions = [
        make_revision(1, 1, day=2, month=4, number_fatalities=2),
        make_revision(2, 2, day=3, withdrawn=True),
    ]
    data_dir = write_inputs(
        tmp_path,
        crash_records=[make_record(1), make_record(2)],
        crash_revisions=revisions,
    )
    as_of = str(datetime(2024, 5, 2))
    assert rows(monthly_deaths_as_of(spark, data_dir, as_of)) == expected_counts(
        (2024, 3, "NSW", 1, 1), (2024, 4, "NSW", 1, 2)
    )


# The four_deaths fixture has two cyclists at night, one passenger at night and one passenger during the day.
# Their only other items are these three shared ones, from columns that are never null after cleaning.
SHARED_ITEMS = ["bus_involvement=False", "gender=Male", "speed_limit=60"]
CYCLIST = "road_user=Cyclist"
PASSENGER = "road_user=Passenger"
DAY = "time_of_day=Day"
NIGHT = "time_of_day=Night"


@pytest.fixture(scope="module")
def four_deaths(spark, tmp_path_factory):
    null_fields = dict.fromkeys(
        [
            "national_road_type",
            "crash_type",
            "dayweek",
            "state",
            "easter_period",
            "christmas_period",
        ]
    )
    night_cases = [
        (2023, "Cyclist", "Night"),
        (2024, "Cyclist", "Night"),
        (2024, "Passenger", "Night"),
    ]
    deaths = [
        make_record(
            row,
            year=year,
            road_user=road_user,
            time_of_day=time_of_day,
            age=999,
            **null_fields,
        )
        for row, (year, road_user, time_of_day) in enumerate(
            [*night_cases, (2024, "Passenger", "Day")]
        )
    ]
    data_dir = write_inputs(
        tmp_path_factory.mktemp("four"), crash_records=deaths, fatality_records=deaths
    )
    return open_stored_star(spark, data_dir)


def format_itemset(*items: str) -> str:
    return "{" + ", ".join(sorted(items)) + "}"


def test_one_hot_encoding_and_maximal_itemsets(spark, four_deaths):
    one_hot_rows = sorted(mining.mining_one_hot(spark, four_deaths).collect())
    assert ["".join(str(int(flag)) for flag in row.flags) for row in one_hot_rows] == [
        "1110101"
    ] * 2 + ["1101101", "1101110"]
    assert rows(mining.maximal_itemsets(spark, four_deaths)) == expected_counts(
        (format_itemset(*SHARED_ITEMS, CYCLIST, NIGHT), 5, 2, 0.5),
        (format_itemset(*SHARED_ITEMS, PASSENGER, NIGHT), 5, 1, 0.25),
        (format_itemset(*SHARED_ITEMS, PASSENGER, DAY), 5, 1, 0.25),
    )


def test_association_rules_and_metrics(spark, four_deaths):
    metrics_by_rule = {
        row[:2]: row[2:]
        for row in mining.association_rules(spark, four_deaths).collect()
    }
    assert metrics_by_rule[
        format_itemset(NIGHT), format_itemset(CYCLIST)
    ] == pytest.approx((0.5, 2 / 3, 4 / 3))
    assert metrics_by_rule[
        format_itemset(CYCLIST), format_itemset(NIGHT, *SHARED_ITEMS)
    ] == pytest.approx((0.5, 1, 4 / 3))
    assert metrics_by_rule[format_itemset(*SHARED_ITEMS), format_itemset(DAY)] == (
        0.25,
        0.25,
        1.0,
    )
    assert (format_itemset(NIGHT), format_itemset(PASSENGER)) not in metrics_by_rule
    non_redundant_df = mining.non_redundant_rules(spark, four_deaths)
    assert rows(
        non_redundant_df, "antecedents", "consequents", "condition_count", "support"
    ) == expected_counts(
        (format_itemset(DAY), format_itemset(PASSENGER), 1, 0.25),
        (format_itemset(NIGHT), format_itemset(CYCLIST), 1, 0.5),
    )


def test_every_feature_set_ranks_the_same_sixteen_rules(spark, four_deaths):
    sweep_df = mining.rule_sweep(spark, four_deaths)
    expected_ranks = [
        (rank, format_itemset(PASSENGER if rank <= 8 else CYCLIST))
        for rank in range(1, 17)
    ]
    assert rows(sweep_df, "rule_rank", "consequents") == Counter(expected_ranks * 12)


def test_rule_drift_includes_years_without_antecedent_matches(spark, four_deaths):
    drift_df = mining.rule_drift_by_year(spark, four_deaths).filter(
        f"antecedents = '{format_itemset(DAY)}'"
    )
    assert rows(drift_df.drop("antecedents", "consequents")) == expected_counts(
        (2023, 1, 0, 0, 0.0, None, None), (2024, 3, 1, 1, 1 / 3, 1.0, 1.5)
    )
