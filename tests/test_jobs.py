"""Test batch job outputs, idempotency and failure recovery."""

from __future__ import annotations

from decimal import Decimal

import pytest

from crashmart.operators.frames import literal_frame
from crashmart.plans import (
    analysis,
    dashboard,
    delivery,
    mining,
    quality,
    rebuild,
    records,
    reports,
    star,
    user_sql,
)
from crashmart.plans.cross_checks import read_cross_check_sql
from crashmart.sources.inputs import read_input
from crashmart.sources.store import Store
from crashmart.warehouse import model
from crashmart.warehouse.catalog import CatalogWarehouse
from crashmart.warehouse.incremental import load_delivery
from crashmart.warehouse.star import open_star
from tests.builders import (
    make_csv_lines,
    make_population_sheet,
    make_record,
    write_inputs,
)
from tests.compare import assert_matches_sql
from tests.failures import inject_write_failure


@pytest.fixture(scope="module")
def built(spark, awkward_data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("star"))
    star.build_star_schema(spark, awkward_data, output_dir)
    return output_dir


@pytest.fixture
def few_records(tmp_path):
    crashes = [
        make_record(1, time_of_day="Night"),
        make_record(2, crash_id=1),
        make_record(3, speed_limit="Unposted", notes="No sign"),
    ]
    population = make_population_sheet("Table 1", [("Ashvale", "1600000")])
    return write_inputs(
        tmp_path / "raw",
        crash_records=crashes,
        fatality_records=crashes,
        population_sheets=population,
    )


@pytest.mark.parametrize("name", [*(table.name for table in model.TABLES), star.AUDIT])
def test_stored_tables_match_reference_sql(spark, built, awkward_data, name):
    assert_matches_sql(
        Store(spark, built).read(name), read_cross_check_sql(name), awkward_data
    )


@pytest.mark.parametrize(
    "query",
    [
        analysis.drill_across_facts,
        analysis.lga_rate_ranking,
        star.fatality_wide_table,
        user_sql.warehouse_query_slice,
    ],
)
def test_queries_on_stored_star_schema_match_reference_sql(
    spark, built, awkward_data, query
):
    assert_matches_sql(
        query(spark, built), read_cross_check_sql(query.__name__), awkward_data
    )


def test_rerun_overwrites_star_schema(spark, few_records, tmp_path):
    output_dir = str(tmp_path / "star")
    first_run, second_run = (
        sorted(star.build_star_schema(spark, few_records, output_dir).collect())
        for _ in range(2)
    )
    assert first_run == second_run
    assert sorted(star.dim_time(spark, output_dir).collect()) == [
        (1, "Night"),
        (2, "Day"),
    ]


def test_reads_external_csv_files_as_star_schema(spark, tmp_path):
    (tmp_path / "dim_holiday.csv").write_bytes(
        b"holiday_id,christmas_period,easter_period\r\n1,True,False\r\n"
    )
    (tmp_path / "dim_time.csv").write_bytes(
        b"time_of_day_id,time_of_day\r\n1,Night\r\n"
    )
    assert star.dim_holiday(spark, str(tmp_path)).collect() == [(1, True, False)]
    assert star.dim_time(spark, str(tmp_path)).collect() == [(1, "Night")]


def test_quarantine_preserves_full_raw_row(spark, few_records, tmp_path):
    records.rejected_records(spark, few_records, str(tmp_path / "out"))
    quarantine_df = (
        Store(spark, tmp_path / "out")
        .read("quarantine")
        .select("source", "raw_value", "notes", "age")
    )
    assert sorted(quarantine_df.collect()) == [
        ("crash_records", "Unposted", "No sign", None),
        ("fatality_records", "Unposted", "No sign", 30),
    ]


def test_reports_are_saved_sorted_and_failures_are_isolated(spark, built, tmp_path):
    source_store = Store(spark, built)
    with Store(spark, tmp_path / "star").change() as txn:
        txn.write_all(
            {
                name: source_store.read(name)
                for name in source_store.names
                if name != "dim_holiday"
            }
        )
    combined_df = reports.run_business_reports(
        spark, str(tmp_path / "star"), str(tmp_path / "reports")
    )

    report_store = Store(spark, tmp_path / "reports")
    assert list(report_store.marks["failed_reports"]) == ["report_holiday"]
    assert (
        len(report_store.names) == combined_df.select("report").distinct().count() == 5
    )
    totals = [
        row.total_fatalities for row in report_store.read("report_time_road").collect()
    ]
    assert totals == sorted(totals, reverse=True)
    trend = [
        (row.year is None, row.year, -row.total_fatalities)
        for row in report_store.read("report_yearly_trend").collect()
    ]
    assert trend == sorted(trend)


def test_state_rate_report_sorts_null_rates_first(spark, tmp_path):
    locations = [
        ("NSW", "Ashvale", "North"),
        ("NSW", "Ashvale", "South"),
        ("NSW", "Brook", "South"),
        ("Vic", "Brook", "West"),
    ]
    crashes = [
        make_record(
            i, year=2023, state=state, national_lga_name_2021=lga, sa4_name_2021=region
        )
        for i, (state, lga, region) in enumerate([*locations, ("NT", None, None)])
    ]
    population = make_population_sheet(
        "Table 1", [("Ashvale", "800000"), ("Brook", "800000")]
    )
    rates_df = reports.report_state_rate(
        spark,
        write_inputs(tmp_path, crash_records=crashes, population_sheets=population),
    )
    assert rates_df.collect() == [
        ("NT", 1, None, None),
        ("NSW", 3, 1_600_000, Decimal("0.19")),
        ("Vic", 1, 800_000, Decimal("0.13")),
    ]


def test_publishes_dashboard_from_stored_star_schema(
    spark, built, awkward_data, tmp_path
):
    summary_df = dashboard.publish_dashboard_datasets(
        spark, built, str(tmp_path), boundaries=awkward_data
    )
    store = Store(spark, tmp_path)
    for row in summary_df.collect():
        assert_matches_sql(
            store.read(row.dataset), read_cross_check_sql(row.dataset), awkward_data
        )
    assert store.paths(dashboard.STATE_RATES)[0].endswith(".csv")
    assert (
        store.read(dashboard.STATE_RATES)
        .filter("state = 'Vic'")
        .first()
        .state_full_name
        == "Victoria"
    )


def test_user_reports_continue_after_failed_statement(spark, built, tmp_path):
    scripts = {
        "a [draft].sql": "SELECT ';' AS x -- no end; here\n; SELEC typo; DROP VIEW dim_time; /* only; a comment */",
        "b.sql": "SELECT raise_error('no');\nWITH t AS (FROM DIM_TIME) SELECT *, time_of_day FROM t LIMIT 1",
        "notes.txt": "SELECT 1",
    }
    for name, script in scripts.items():
        (tmp_path / name).write_text(script)
    results = user_sql.run_user_reports(
        spark, built, str(tmp_path / "out"), str(tmp_path)
    ).collect()
    assert [(row.statement_no, row.status, row.row_count) for row in results] == [
        (1, "saved", 1),
        (2, "failed", None),
        (3, "failed", None),
        (1, "failed", None),
        (2, "saved", 1),
    ]
    assert all(row.error for row in results if row.status == "failed")
    assert Store(spark, tmp_path / "out").read(results[0].saved_as).collect() == [
        (";",)
    ]


def test_user_reports_support_double_quoted_identifiers(spark, few_records, tmp_path):
    (tmp_path / "quoted.sql").write_text(
        'SELECT "state", count(*) AS "Places" FROM "dim_location" GROUP BY "state"'
    )
    user_sql.run_user_reports(spark, few_records, str(tmp_path / "out"), str(tmp_path))
    assert Store(spark, tmp_path / "out").read("quoted-1").collect() == [("NSW", 1)]
    assert spark.sql('SELECT "text again"').first() == ("text again",)


def test_example_reports_succeed(spark, tiny_data):
    results = user_sql.run_user_reports(spark, tiny_data).collect()
    assert results and all(row.status == "saved" and row.row_count for row in results)


def test_parameter_binding_prevents_sql_injection(spark, built):
    # Simulated SQL injection attempts.
    assert user_sql.warehouse_query_slice(
        spark, built, states=["NSW') OR ('1'='1"]
    ).isEmpty()
    assert user_sql.warehouse_query_slice(
        spark, built, articulated_truck="x' OR true --"
    ).isEmpty()
    result_df = user_sql.query_warehouse(
        spark,
        built,
        "SELECT time_of_day FROM dim_time WHERE time_of_day = ?;",
        ["Day"],
        ["t"],
    )
    assert [row.t for row in result_df.collect()] == ["Day"]


def test_rebuild_resumes_after_failure_and_is_idempotent(
    spark, few_records, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        inject_write_failure(patch, "report_age_user")
        rebuild.rebuild_all(spark, few_records, str(output_dir))
    assert Store(spark, output_dir / "reports").names == []

    summary_rows = rebuild.rebuild_all(
        spark, "the raw inputs are no longer needed", str(output_dir)
    ).collect()
    assert {(row.stage, row.written_in_run) for row in summary_rows} == {
        ("star", 1),
        ("reports", 2),
        ("mining", 2),
    }
    violations = (
        Store(spark, output_dir / "star").read(rebuild.KEY_VIOLATIONS).collect()
    )
    assert violations == [("fact_fatal_crash", "fact_crash_id", 1, 2, "repeated_key")]

    files = sorted(output_dir.rglob("*"))
    assert (
        rebuild.rebuild_all(spark, few_records, str(output_dir)).collect()
        == summary_rows
    )
    assert sorted(output_dir.rglob("*")) == files


def test_detects_orphaned_foreign_key(spark, few_records, tmp_path):
    source = open_star(spark, few_records)
    source.prepare(model.TABLES)
    tables = {table.name: source.table(table) for table in model.TABLES}
    with Store(spark, tmp_path / "star").change() as txn:
        txn.write_all(
            {**tables, "dim_time": tables["dim_time"].filter("time_of_day_id = 1")}
        )
    violations_df = quality.check_star_keys(spark, str(tmp_path / "star")).filter(
        "problem = 'unknown_key'"
    )
    assert violations_df.collect() == [
        ("fact_person_fatality", "time_of_day_id", 2, 1, "unknown_key")
    ]


def test_refresh_loads_typed_tables_and_is_idempotent(spark, awkward_data, tmp_path):
    first_run, second_run = (
        set(
            delivery.warehouse_refresh(
                spark, awkward_data, str(tmp_path), "handed_over"
            ).collect()
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert sorted(spark.table("handed_over.dim_time").collect()) == [
        (1, "Day"),
        (2, 'Ni"g,ht'),
        (3, None),
    ]
    store = Store(spark, tmp_path)
    assert "dim_time" in store and "dim_person" not in store
    assert set(store.read("report_month_time").collect()) == {
        (1, 'Ni"g,ht', 1),
        (1, "All Times", 1),
    }
    errors_by_file = dict(
        store.read(delivery.LOAD_REPORT).select("file_name", "fault").collect()
    )
    assert errors_by_file["dim_vehicle.csv"] == "undeclared_column"
    assert errors_by_file["dim_road.faults.csv"] == "invalid_field"
    assert errors_by_file["dim_time.late.csv"] == "null_or_repeated_key"
    assert errors_by_file["fact_person_fatality.2.csv"] == "unknown_foreign_key"


def test_star_schema_loads_into_catalog_and_export_supports_rule_mining(
    spark, tmp_path
):
    people = [
        make_record(1),
        make_record(2),
        make_record(3, age=70, road_user="Pedestrian"),
    ]
    input_dir = write_inputs(
        tmp_path / "raw", crash_records=people, fatality_records=people
    )
    star.build_star_schema(spark, input_dir, str(tmp_path / "star"))
    load_report = delivery.warehouse_refresh(
        spark, str(tmp_path / "star"), str(tmp_path / "export"), "own_star"
    ).collect()
    assert {(row.table_name, row.status) for row in load_report} == {
        (table.name, "loaded") for table in model.TABLES
    }
    top_rule = mining.mine_top_rules(spark, str(tmp_path / "export")).first()
    assert top_rule.antecedents.startswith("{age_group=65+") and top_rule[2:] == (
        "{road_user=Pedestrian}",
        0.333,
        1.0,
        3.0,
    )


def test_refresh_matches_reference_sql_without_broadcasting_key_tables(
    large_spark, awkward_data
):
    load_report_df = delivery.warehouse_refresh(
        large_spark, awkward_data, database="large_delivery"
    )
    assert_matches_sql(
        load_report_df, read_cross_check_sql("warehouse_refresh"), awkward_data
    )


def test_catalog_tables_are_created_once_and_append_matches_columns_by_name(
    spark, tmp_path
):
    warehouse = CatalogWarehouse(spark, "by_name")
    warehouse.create_tables(str(tmp_path / "first"))
    warehouse.append(
        model.DIM_ROAD,
        literal_frame(
            spark, [(100.0, 1), (float("nan"), 2)], "speed_limit double, road_id int"
        ),
    )
    reopened = CatalogWarehouse(spark, "by_name")
    reopened.create_tables(str(tmp_path / "second"))
    assert sorted(reopened.read(model.DIM_ROAD).collect()) == [
        (1, None, 100, None),
        (2, None, None, None),
    ]
    assert (
        reopened.sized(model.DIM_ROAD).rows == warehouse.sized(model.DIM_ROAD).rows == 2
    )
    with pytest.raises(ValueError, match="colour"):
        reopened.append(model.DIM_ROAD, literal_frame(spark, [], "colour string"))


def test_fact_files_are_appended_once_across_overlapping_batches(spark, tmp_path):
    first_batch = {"fact_person_fatality.1.csv": ["crash_id,date_id", "1,12.0", "2,x"]}
    full_batch = {
        **first_batch,
        "fact_person_fatality.2.csv": ["date_id,crash_id", "3,4"],
    }
    for i, files in enumerate([first_batch, full_batch, full_batch]):
        input_dir = write_inputs(
            tmp_path / str(i), fact_csv_lines=make_csv_lines(files)
        )
        fact_df = delivery.append_fact_files(spark, input_dir, str(tmp_path / "out"))
    assert sorted(fact_df.select("crash_id", "date_id").collect()) == [(1, 12), (4, 3)]
    invalid_df = Store(spark, tmp_path / "out").read(delivery.INVALID_FIELDS)
    assert invalid_df.select("line_no", "raw_value").collect() == [(3, "x")]


def test_failed_incremental_load_does_not_consume_surrogate_keys(
    spark, few_records, tmp_path, monkeypatch
):
    raw_df = read_input(spark, few_records, model.CRASHES)
    store = Store(spark, tmp_path / "star")
    assert load_delivery(store, 1, raw_df)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        inject_write_failure(patch, model.FACT_CRASH.name)
        load_delivery(store, 2, raw_df.replace("Single", "Lost"))
    assert load_delivery(store, 2, raw_df.replace("Single", "Multiple"))
    assert not load_delivery(store, 2, raw_df)
    assert sorted(star.dim_crash_type(spark, store.root).collect()) == [
        (1, "Single"),
        (2, "Multiple"),
    ]
    assert dashboard.view_holiday_recent(spark, store.root).first().crashes == 4
