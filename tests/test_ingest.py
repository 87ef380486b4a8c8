from __future__ import annotations

import json
import random

import pytest

from crashmart.plans import delivery, ingest, landing, star
from crashmart.session import temporary_settings
from crashmart.sources import xlsx
from crashmart.sources.files import read_lines
from crashmart.sources.inputs import CRASH_COLUMNS, PERSON_COLUMNS, read_input
from crashmart.sources.store import Store
from crashmart.warehouse.dimensions import stage_records
from tests.builders import make_record, make_record_sheet, make_workbook, write_inputs


def write_files(folder, files: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def sheet_of(records: list, columns: list[str]) -> list:
    header = [name.replace("_", " \n").upper() + " #" for name in columns]
    return make_record_sheet(
        header, *[[row[name] for name in columns] for row in records]
    )


def test_read_sheets_decodes_all_cell_types():
    rows_xml = (
        '<row r="2"><c r="B2"><v>6.0E1</v></c><c><v>-9</v></c><c><v>30.9</v></c>'
        '<c t="str"><f>A1</f><v> x </v></c></row>'
        '<row><c r="AB3" t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is></c></row>'
        '<row r="9"><c r="A9" s="1"/><c r="B9" t="inlineStr"><is><t/></is></c></row>'
    )
    assert xlsx.read_sheets(
        make_workbook({"Other": [[1]], "S": rows_xml}), ["S", "Absent"]
    ) == {"S": [(2, [None, "60", "-9", "30.9", " x "]), (3, [None] * 27 + ["rich"])]}


def test_crash_ingest_maps_columns_by_header_and_reports_skipped_files(spark, tmp_path):
    header = ["State", "Remark", "CRASH ID #", None, "state"]
    sheet = make_record_sheet(
        header,
        [" NSW ", None, -9, "x", "ignored"],
        [],
        [None, "only this"],
        ["", None, 20_000_000_001],
    )
    valid_workbook = make_workbook({"Index": [["x"]], "Fatal_Crash": sheet})
    # cut.xlsx is deliberately truncated to simulate a corrupt file.
    files = {
        "a.xlsx": valid_workbook,
        "a copy+1%.xlsx": valid_workbook,
        "cut.xlsx": valid_workbook[:200],
        "other.xlsx": make_workbook({"Fatality": sheet}),
    }
    files["headless.xlsx"] = make_workbook(
        {"Fatal_Crash": make_record_sheet([], ["NSW"])}
    )
    staged_df = ingest.ingest_crash_workbooks(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )

    rows = [
        (6, "-9", " NSW ", None),
        (8, None, None, None),
        (9, "20000000001", None, None),
    ]
    expected = {(name, *row) for name in ("a.xlsx", "a copy+1%.xlsx") for row in rows}
    expected.add(("headless.xlsx", 6, None, None, None))
    assert (
        set(
            staged_df.select(
                "file_name", "row_no", "crash_id", "state", "year"
            ).collect()
        )
        == expected
    )
    skipped_df = (
        Store(spark, tmp_path / "out")
        .read(ingest.SKIPPED_FILES)
        .select("file_name", "problem")
    )
    assert dict(skipped_df.collect()) == {
        "cut.xlsx": "unreadable",
        "other.xlsx": "missing_sheet",
    }


def test_fatality_workbook_ingest_matches_staged_table(spark, tiny_data, tmp_path):
    raw_df = read_input(spark, tiny_data, "fatality_records")
    records, rng = raw_df.collect(), random.Random(5)
    files = [
        {
            "file_name": f"{part}.xlsx",
            "content": make_workbook(
                {
                    "Fatality": sheet_of(
                        records[part::3], rng.sample(list(PERSON_COLUMNS), 21)
                    )
                },
                part == 1,
            ),
        }
        for part in range(3)
    ]
    ingested_df = ingest.ingest_fatality_workbooks(
        spark, write_inputs(tmp_path, workbook_files=files)
    )
    # Worksheets do not distinguish empty strings from blank cells.
    expected = stage_records(raw_df.replace("", None), *PERSON_COLUMNS).collect()
    assert sorted(
        ingested_df.drop("file_name", "row_no").collect(), key=repr
    ) == sorted(expected, key=repr)


def test_cleaning_rules_skip_missing_and_empty_columns(spark, tmp_path):
    header = ["Age", "Gender", "Bus involvement", "Dayweek", "Year", "Day of week"]
    sheets = {
        "absent.xlsx": make_record_sheet(["Year", "Day of week"], [2**31, "Weekend"]),
        "empty.xlsx": make_record_sheet(header, [None, "", None, "Sunday", "2024"]),
        "tokens.xlsx": make_record_sheet(header, [-9, -9, -9]),
        "filled.xlsx": make_record_sheet(
            header, ["thirty", "Male", "Yes"], [30, None, None, None, -9]
        ),
    }
    files = {name: make_workbook({"Fatality": sheet}) for name, sheet in sheets.items()}
    cleaned_df = ingest.ingest_fatality_workbooks(spark, write_files(tmp_path, files))
    assert sorted(
        cleaned_df.select(
            "file_name", "age", "gender", "bus_involvement", "day_of_week", "year"
        ).collect()
    ) == [
        ("absent.xlsx", None, None, None, None, None),
        ("empty.xlsx", None, None, None, "Weekend", 2024),
        ("filled.xlsx", 30, "Unknown", "Unknown", None, None),
    ]


def test_column_profile_counts_sentinel_values_as_populated(spark, tmp_path):
    sheet = make_record_sheet(
        ["Âge (years)", None, " Notes\n", "Âge years"],
        [-9, "no header", ""],
        [4, None, None, 1],
    )
    files = {
        "a.xlsx": make_workbook({"Fatality": sheet, "Index": sheet}),
        "not a zip.xlsx": b"text",
    }
    assert sorted(
        ingest.workbook_column_profile(spark, write_files(tmp_path, files)).collect()
    ) == [
        ("a.xlsx", "Fatality", 1, "Âge (years)", "âge_years", 2, False),
        ("a.xlsx", "Fatality", 3, " Notes\n", "notes", 0, True),
        ("a.xlsx", "Fatality", 4, "Âge years", "âge_years", 1, False),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        name: ["" if i % 7 == 0 else f"{name} {i}" for i in range(900)]
        for name in ("a.csv", "b ü.csv")
    }
    input_dir = write_files(
        tmp_path,
        {name: "\r\n".join(lines).encode() for name, lines in lines_by_file.items()},
    )
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        rows = read_lines(spark, input_dir).collect()
    assert sorted(rows) == [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]


def test_infer_csv_schemas_registers_typed_views(spark, tmp_path):
    files = {
        "staff.1.csv": b'id,on leave,name\n1,TRUE,"Lee, A"\n',
        "staff.2.csv": b"hours,id\n1.5,2\n",
        "x.txt": b"a\n",
    }
    assert delivery.infer_csv_schemas(spark, write_files(tmp_path, files)).count() == 4
    rows = spark.sql(
        "SELECT id, `on leave`, name, hours FROM staff ORDER BY id"
    ).collect()
    assert rows == [(1, True, "Lee, A", None), (2, None, None, 1.5)]


def test_reads_state_boundaries_from_geojson_files(spark, tmp_path):
    geometry = {
        "type": "Polygon",
        "coordinates": [
            [[0.1234567890123456, -35], [1, 1], [2, 1e-7], [0.1234567890123456, -35]]
        ],
    }
    geojson = {
        "type": "FeatureCollection",
        "features": [{"properties": {"STE_CODE21": "01"}, "geometry": geometry}],
    }
    input_dir = write_files(
        tmp_path, {"states.geojson": json.dumps(geojson, indent=2).encode()}
    )
    (feature,) = ingest.read_state_boundaries(spark, input_dir).collect()
    assert (feature.ste_code21, feature.point_count, json.loads(feature.geometry)) == (
        "01",
        4,
        geometry,
    )


def test_builds_star_schema_directly_from_source_files(spark, tmp_path):
    def make_source_workbook(*records):
        sheets = {
            "Crashes": sheet_of(records, list(CRASH_COLUMNS)),
            "People": sheet_of(records, list(PERSON_COLUMNS)),
        }
        return make_workbook(sheets)

    input_dir = write_files(
        tmp_path / "returns",
        {
            "b.xlsx": make_source_workbook(
                make_record(1, national_lga_name_2021="Brook", number_fatalities=3)
            ),
            "a.xlsx": make_source_workbook(
                make_record(2, speed_limit=-9), make_record(3)
            ),
        },
    )
    population_sheet = [
        ["Title"],
        [],
        [],
        ["Edition"],
        [],
        [],
        ["Code", "Area", 2023],
        [1, "Ashvale", 900],
        [],
        ["Footnote"],
    ]
    lookups = {
        "people.xlsx": make_workbook({"Table 1": population_sheet}),
        "homes.csv": b"\n" * 11 + b'"Brook",40,\n"Total",40,\n',
    }
    lookup_paths = [
        f"{write_files(tmp_path / 'lookups', lookups)}/{name}" for name in lookups
    ]
    output_dir = str(tmp_path / "star")

    summary_df = landing.build_star_from_workbooks(
        spark, input_dir, output_dir, *lookup_paths, "Crashes", "People"
    )
    assert sorted(summary_df.dropna().collect()) == [
        ("fact_fatal_crash", 2, 0, 4),
        ("fact_person_fatality", 2, 0, 2),
    ]
    locations_df = star.dim_location(spark, output_dir).select(
        "location_id", "lga_name", "population_2023_lga", "dwelling_records"
    )
    assert sorted(locations_df.collect()) == [
        (1, "Ashvale", 900, None),
        (2, "Brook", None, 40),
    ]
    with pytest.raises(ValueError, match="unreadable"):
        landing.land_source_files(
            spark, input_dir, None, lookup_paths[1], lookup_paths[1]
        )


def test_keeps_fatalities_when_age_column_is_missing_and_reports_skipped_files(
    spark, tmp_path, caplog
):
    def make_source_workbook(missing_columns: set[str], *records):
        sheet_columns = {
            ingest.CRASH_SHEET: CRASH_COLUMNS,
            ingest.PERSON_SHEET: PERSON_COLUMNS,
        }
        return make_workbook(
            {
                name: sheet_of(records, sorted(set(columns) - missing_columns))
                for name, columns in sheet_columns.items()
            }
        )

    files = {
        "no ages.xlsx": make_source_workbook(
            {"age", "speed_limit"}, make_record(1), make_record(2)
        ),
        "complete.xlsx": make_source_workbook(
            set(), make_record(3), make_record(4, age=None)
        ),
        "cut off.xlsx": b"PK",
    }
    input_dir = write_inputs(
        tmp_path / "raw",
        workbook_files=[{"file_name": name, "content": files[name]} for name in files],
    )
    output_dir = str(tmp_path / "star")
    summary_df = landing.build_star_from_workbooks(spark, input_dir, output_dir)
    assert sorted(summary_df.dropna().collect()) == [
        ("fact_fatal_crash", 4, 0, 4),
        ("fact_person_fatality", 3, 0, 3),
    ]
    assert ingest.ingest_fatality_workbooks(spark, input_dir).count() == 3
    assert sorted(
        star.dim_person(spark, output_dir).select("person_id", "age").collect()
    ) == [(1, 30), (2, None)]
    assert {
        row.file_name
        for row in Store(spark, output_dir).read(ingest.SKIPPED_FILES).collect()
    } == {"cut off.xlsx"}
    assert caplog.text.count("Skipped") == 2
