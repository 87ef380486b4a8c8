"""Extract cell text from xlsx files. Runs inside tasks, as Spark has no built-in reader for the format."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from functools import cache
from xml.etree import ElementTree

import pyarrow as pa

ROW_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("problem", pa.string()),
    ]
)

Row = tuple[int, list[str | None]]

_ROWS_PER_BATCH = 10_000
# Limits of the file format.
_MAX_COLUMNS = 16_384
_MAX_DIGITS = 309


def decode_files(
    batches: Iterable[pa.RecordBatch], sheets: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode batches of (file name, content) into batches of :data:`ROW_SCHEMA`.

    A missing or unreadable sheet produces one row with ``problem`` set and no cell data.
    """
    for batch in batches:
        for file_name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            try:
                rows_by_sheet, problem = (
                    read_sheets(content.as_py(), sheets),
                    "missing_sheet",
                )
            except MemoryError:
                raise
            except Exception:
                # Corrupt archives and XML raise many exception types, and none should block the other files.
                rows_by_sheet, problem = {}, "unreadable"
            rows = [
                (file_name, sheet, *row, None)
                for sheet in rows_by_sheet
                for row in rows_by_sheet[sheet]
            ]
            rows += [
                (file_name, sheet, None, None, problem)
                for sheet in sheets
                if sheet not in rows_by_sheet
            ]
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                yield pa.record_batch(
                    list(zip(*rows[start : start + _ROWS_PER_BATCH])), schema=ROW_SCHEMA
                )


def read_sheets(content: bytes, sheets: Sequence[str]) -> dict[str, list[Row]]:
    """Return the non-empty rows of each requested sheet that exists in the workbook. Empty cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part_paths, shared_strings = {}, []
        for rel in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part_path = posixpath.normpath(
                posixpath.join("/xl", rel.get("Target"))
            ).lstrip("/")
            part_paths[rel.get("Id")] = part_path
            if (
                rel.get("Type", "").endswith("/sharedStrings")
                and part_path in archive.namelist()
            ):
                shared_strings = [
                    _rich_text(item)
                    for item in _iter_elements(archive, part_path, "si")
                ]
        rows_by_sheet = {}
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
            if sheet.get("name") in sheets:
                rel_id = next(
                    value for name, value in sheet.items() if name.endswith("}id")
                )
                rows_by_sheet[sheet.get("name")] = list(
                    _rows(
                        _iter_elements(archive, part_paths[rel_id], "row"),
                        shared_strings,
                    )
                )
        return rows_by_sheet


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag from an XML part, clearing each after use to free memory."""
    tag_suffix = "}" + tag
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _rows(
    elements: Iterable[ElementTree.Element], shared_strings: Sequence[str]
) -> Iterator[Row]:
    row_no, column_index = 0, cache(_column_index)
    for row in elements:
        row_no = int(row.get("r", row_no + 1))
        value_tag = row.tag.removesuffix("row") + "v"
        cells, index = [], -1
        for cell in row:
            address = cell.get("r")
            index = column_index(address.rstrip("0123456789")) if address else index + 1
            if text := _cell_text(cell, cell.findtext(value_tag), shared_strings):
                cells.extend([None] * (index + 1 - len(cells)))
                cells[index] = text
        if cells:
            yield row_no, cells


def _cell_text(
    cell: ElementTree.Element, value: str | None, shared_strings: Sequence[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_rich_text, cell))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "n" and not value.isdigit():
        number = Decimal(value)
        is_integer = (
            number.is_finite()
            and number.adjusted() < _MAX_DIGITS
            and number == number.to_integral_value()
        )
        return str(int(number)) if is_integer else value
    return value


def _rich_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    return "".join(
        child.text or "" if child.tag.endswith("}t") else _rich_text(child)
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )


def _column_index(letters: str) -> int:
    index = (
        sum(
            26**power * (int(letter, 36) - 9)
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )
    if not 0 <= index < _MAX_COLUMNS:
        raise ValueError(f"A sheet has no column {letters}")
    return index
