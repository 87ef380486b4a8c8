"""Builders for small raw test inputs. All records, names and values are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from crashmart.sources.inputs import INPUT_COLUMNS, input_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

DEFAULT_RECORD = {
    "state": "NSW",
    "year": 2024,
    "month": 3,
    "dayweek": "Monday",
    "day_of_week": "Weekday",
    "time_of_day": "Day",
    "crash_type": "Single",
    "speed_limit": "60",
    "national_road_type": "Local Road",
    "bus_involvement": "No",
    "heavy_rigid_truck_involvement": "No",
    "articulated_truck_involvement": "No",
    "christmas_period": "No",
    "easter_period": "No",
    "national_lga_name_2021": "Ashvale",
    "sa4_name_2021": "Ash Region",
    "national_remoteness_areas": "City",
    "number_fatalities": 1,
    "age": 30,
    "gender": "Male",
    "road_user": "Passenger",
    "reported_at": datetime(2024, 3, 4, 12),
}


def make_record(src_row: int, **overrides) -> dict:
    """Build a crash or person record from the defaults and the given overrides."""
    return {**DEFAULT_RECORD, "src_row": src_row, "crash_id": src_row, **overrides}


def make_revision(revision_id: int, crash_id: int, day: int, **overrides) -> dict:
    revised_at = datetime(2024, 5, day)
    return {
        **DEFAULT_RECORD,
        "revision_id": revision_id,
        "crash_id": crash_id,
        "revised_at": revised_at,
        "withdrawn": False,
        **overrides,
    }


def make_population_sheet(
    name: str, populations: Sequence[tuple[str | None, str | None]]
) -> list[dict]:
    body = [["1", area, "0", population] for area, population in populations]
    rows = [
        *[["Preamble"]] * 6,
        ["Code", "Area (EN)", "2022", "2023"],
        *body,
        ["Footnote", "Rounded"],
        ["End"],
    ]
    return [
        {"sheet_name": name, "row_no": 10 * i, "cells": cells}
        for i, cells in enumerate(rows)
    ]


def make_dwelling_lines(*lines: str) -> list[dict]:
    report_lines = [*['"Edition",3,'] * 11, *lines]
    return [
        {"line_no": 5 * i, "line_text": text} for i, text in enumerate(report_lines)
    ]


def make_csv_lines(files: Mapping[str, Sequence[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_table(path: Path | str, input_name: str, rows: Sequence[dict]) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in INPUT_COLUMNS[input_name].items()
        ]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_inputs(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the given rows to a data directory in reverse order. All other inputs are written as empty tables."""
    for name in INPUT_COLUMNS:
        write_table(
            input_path(str(data_dir), name), name, list(tables.pop(name, []))[::-1]
        )
    assert not tables, f"There is no input {list(tables)}"
    return str(data_dir)


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], inline_strings: bool = False
) -> bytes:
    """Build an xlsx file. Each sheet is either rows of cell values (None for a blank cell) or raw row XML."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(address: str, value: str | int) -> str:
        if isinstance(value, int):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        letters = ["A" * (i // 26) + chr(65 + i % 26) for i in range(len(values))]
        cells = [
            render_cell(f"{letter}{row_no}", value)
            for letter, value in zip(letters, values)
            if value is not None
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>' if cells else ""

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        sheets_xml, rels_xml = (
            "",
            f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>',
        )
        for index, (name, rows) in enumerate(sheets.items()):
            data = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(*entry) for entry in enumerate(rows, start=1))
            )
            archive.writestr(
                f"xl/{index}.xml",
                f'<worksheet xmlns="{main_ns}"><sheetData>{data}</sheetData></worksheet>',
            )
            sheets_xml += f'<sheet name="{name}" r:id="r{index}"/>'
            rels_xml += f'<Relationship Id="r{index}" Type="{rels_ns}/worksheet" Target="{index}.xml"/>'
        workbook_xml = f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{rels_ns}">{rels_xml}</Relationships>',
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{main_ns}">{"".join(shared_strings)}</sst>',
        )
    return buffer.getvalue()


def make_record_sheet(header: Sequence, *rows: Sequence) -> list[Sequence]:
    return [["Regional return"], [], [], [None, "Provisional"], header, *rows]
