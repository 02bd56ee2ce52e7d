"""Read many xlsx workbooks into one table. Spark distributes the files, and each is parsed with the standard library.

Sheets are streamed, stopping at the end of the requested range or at the row limit. Shared strings are loaded lazily,
and large workbooks are read directly from storage rather than loaded into memory.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import chain, islice
from typing import BinaryIO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, expr, get, when
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from statlens.sources.folders import Folder, RecordParser
from statlens.sources.ranges import ByteRanges
from statlens.sources.xml_files import stream_children

# Sheets decompress to many times their size, so only workbooks up to this size are loaded fully into memory.
SMALL_WORKBOOK_BYTES = 2**18

_PARSE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)
_ESCAPE_PATTERN = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_CHUNK_BYTES = 2**14
_DAYS_TO_YEAR_10000 = 2_958_466

Cells = dict[int, str | float]


def _column_number(letters: str) -> int:
    return reduce(lambda acc, letter: 26 * acc + ord(letter) - ord("A") + 1, letters, 0)


@dataclass(frozen=True)
class _CellRange:
    first_row: int = 1
    last_row: float = math.inf
    first_column: int = 1
    last_column: float = math.inf

    @classmethod
    def parse(cls, text: str | None) -> _CellRange:
        if text is None:
            return cls()
        match = re.fullmatch(r"([A-Z]+)([0-9]+):([A-Z]+)([0-9]+)", text.upper())
        if match is None:
            raise ValueError(f"{text!r} is not a cell range such as 'C1:F6'")
        return cls(
            int(match[2]),
            int(match[4]),
            _column_number(match[1]),
            _column_number(match[3]),
        )


def _read_string_item(holder: ElementTree.Element) -> str:
    """Return the text of a shared or inline string, joining rich text runs and ignoring phonetic hints."""
    namespace = holder.tag[:-2]
    parts = [
        part
        for run in [holder, *holder.findall(f"{namespace}r")]
        for part in run.findall(f"{namespace}t")
    ]
    text = "".join([part.text or "" for part in parts])
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


class _Workbook:
    """Streaming reader for one workbook. Sheets are listed in workbook order, which may differ from file name order."""

    def __init__(self, file: BinaryIO):
        self._archive = ZipFile(file)
        rels = {
            rel.attrib["Id"]: rel.attrib
            for rel in self._children("_rels/workbook.xml.rels")
        }
        elements = {
            element.tag.rpartition("}")[2]: element
            for element in self._children("workbook.xml")
        }
        self.sheets = []
        self.dates_from_1904 = elements.get("workbookPr", {}).get("date1904") in (
            "1",
            "true",
        )
        for sheet in elements.get("sheets", ()):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
            }
            self.sheets.append((attributes["name"], rels[attributes["id"]]["Target"]))
        string_tables = [
            self._children(rel["Target"])
            for rel in rels.values()
            if rel["Type"].endswith("/sharedStrings")
        ]
        self._strings = []
        self._unread_strings = map(_read_string_item, chain(*string_tables))

    def _children(
        self, target: str, parent: str = "*"
    ) -> Iterator[ElementTree.Element]:
        with self._archive.open(
            posixpath.normpath(posixpath.join("/xl", target))[1:]
        ) as part:
            yield from stream_children(
                iter(partial(part.read, _CHUNK_BYTES), b""), parent
            )

    def _value(self, cell: ElementTree.Element) -> str | float | None:
        cell_type = cell.get("t", "n")
        namespace = cell.tag[:-1]
        if cell_type == "inlineStr":
            return "".join(map(_read_string_item, cell.findall(f"{namespace}is")))
        if not (text := cell.findtext(f"{namespace}v")):
            return None
        if cell_type == "n":
            return float(text)
        if cell_type == "s":
            self._strings += islice(
                self._unread_strings, max(int(text) + 1 - len(self._strings), 0)
            )
            return self._strings[int(text)]
        return {"0": "FALSE", "1": "TRUE"}.get(text, text) if cell_type == "b" else text

    def rows(
        self, target: str, bounds: _CellRange, keep_empty: bool
    ) -> Iterator[tuple[int, Cells]]:
        """Yield the rows that have a value within ``bounds``. Unnumbered rows and cells follow the previous one."""
        row_no = 0
        empty_values = (None,) if keep_empty else (None, "")
        get_col_no = cache(_column_number)
        for row in self._children(target, "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            if row_no > bounds.last_row:
                return
            col_no = 0
            cells = {}
            for cell in row if bounds.first_row <= row_no else ():
                col_no = (
                    get_col_no(cell.get("r", "").rstrip("0123456789")) or col_no + 1
                )
                if (
                    bounds.first_column <= col_no <= bounds.last_column
                    and (value := self._value(cell)) not in empty_values
                ):
                    cells[col_no] = value
            if cells:
                yield row_no, cells


def open_workbooks(spark: SparkSession, folder: str, pattern: str = "*") -> Folder:
    """Open the workbooks under ``folder`` that match ``pattern``."""
    return Folder.open(spark, folder, pattern, SMALL_WORKBOOK_BYTES)


def _parse_files(
    files: Folder | DataFrame, parse: Callable[[_Workbook], Iterable[dict]], schema: str
) -> DataFrame:
    parser = RecordParser(StructType.fromDDL(schema), _PARSE_ERRORS)

    def parse_small_files(files_df: DataFrame) -> DataFrame:
        # Treat OSError as corruption only for in-memory files; otherwise it could be a transient storage error.
        in_memory_parser = replace(parser, faults=(*_PARSE_ERRORS, OSError))
        return in_memory_parser.of_files(
            files_df, lambda content: parse(_Workbook(io.BytesIO(content)))
        )

    def parse_large_files(ranges: ByteRanges) -> DataFrame:
        # Compressed sheets are not splittable, so read each workbook from its first range only.
        first_ranges = replace(ranges, df=ranges.df.where("start = 0"))
        return parser.settled(
            parser.staged(first_ranges, lambda file, _: parse(_Workbook(file)))
        )

    return Folder.of(files).rows(parse_small_files, parse_large_files).drop("record_no")


def list_sheets(files: Folder | DataFrame) -> DataFrame:
    """Return ``(sheet_no, sheet_name)`` for each workbook's sheets, or a ``problem`` row. No sheet data is read."""

    def get_sheet_records(workbook: _Workbook) -> list[dict]:
        return [
            {"sheet_no": sheet_no, "sheet_name": name}
            for sheet_no, (name, _) in enumerate(workbook.sheets, 1)
        ]

    return _parse_files(files, get_sheet_records, "sheet_no int, sheet_name string")


def parse_workbooks(
    files: Folder | DataFrame,
    sheet: int | str | None = None,
    cell_range: str | None = None,
    header: bool = True,
    max_rows: int | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per non-empty sheet row, with its ``cells`` as ``(col_no, header, text_value, number_value)``.

    ``sheet`` is a 1-based index or a name; by default all sheets are read. With ``header``, the first row of the range
    provides the column names and is not returned. ``max_rows`` limits the rows per sheet. Empty strings are treated as
    missing unless ``keep_empty`` is set. Dates are returned as serial numbers, and ``dates_from_1904`` indicates the
    workbook's date system. A parse error in the data being read produces a single ``problem`` row for that workbook.
    """
    bounds = _CellRange.parse(cell_range)

    def attach_headers(rows: Iterator[tuple[int, Cells]]) -> Iterator[dict]:
        headers = {}
        for row_no, values in rows:
            if header and row_no == bounds.first_row:
                headers = {
                    col_no: name
                    for col_no, name in values.items()
                    if isinstance(name, str)
                }
                continue
            cells = [
                (
                    col_no,
                    headers.get(col_no),
                    *((value, None) if isinstance(value, str) else (None, value)),
                )
                for col_no, value in values.items()
            ]
            yield {"row_no": row_no, "cells": cells}

    def read_sheet_rows(workbook: _Workbook) -> Iterator[dict]:
        selected_sheets = [
            (sheet_no, *entry)
            for sheet_no, entry in enumerate(workbook.sheets, 1)
            if sheet in (None, sheet_no, entry[0])
        ]
        if not selected_sheets:
            raise LookupError(f"no sheet {sheet!r}")
        for sheet_no, name, target in selected_sheets:
            for row in islice(
                attach_headers(workbook.rows(target, bounds, keep_empty)), max_rows
            ):
                yield {
                    "sheet_no": sheet_no,
                    "sheet_name": name,
                    "dates_from_1904": workbook.dates_from_1904,
                    **row,
                }

    cell_schema = (
        "struct<col_no: int, header: string, text_value: string, number_value: double>"
    )
    schema = f"sheet_no int, sheet_name string, row_no int, cells array<{cell_schema}>, dates_from_1904 boolean"
    return _parse_files(files, read_sheet_rows, schema)


def _serial_date_to_timestamp(serial_date: Column, from_1904: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp with millisecond precision, or null if it is invalid.

    In the default 1900 date system, day 1 is 1 January 1900 and day 60 is the nonexistent 29 February 1900. In the
    1904 date system, day 0 is 1 January 1904.
    """
    days = serial_date + when(from_1904, 1462).when(serial_date >= 61, 0).when(
        serial_date < 60, 1
    )
    milliseconds = when(
        (serial_date >= 0) & (days < _DAYS_TO_YEAR_10000),
        F.round(days * 86_400_000).cast("bigint"),
    )
    return (
        expr("TIMESTAMP_NTZ '1899-12-30'")
        + expr("INTERVAL '0.001' SECOND") * milliseconds
    )


def cells_to_columns(df: DataFrame, schema: str) -> DataFrame:
    """Map the ``cells`` from :func:`parse_workbooks` to ``schema`` columns by header. Type mismatches become null.

    Dates and timestamps are parsed from serial dates or ISO-formatted strings.
    """

    def extract_field(field: StructField) -> Column:
        cell = get("cells", array_position("cells.header", field.name).cast("int") - 1)
        raw_value = cell[
            "number_value" if isinstance(field.dataType, NumericType) else "text_value"
        ]
        if not isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
            return raw_value.try_cast(field.dataType)
        timestamp = _serial_date_to_timestamp(
            cell["number_value"], col("dates_from_1904")
        )
        return coalesce(
            timestamp.cast(field.dataType), raw_value.try_cast(field.dataType)
        )

    typed_cols = {
        field.name: extract_field(field) for field in StructType.fromDDL(schema)
    }
    return df.withColumns(typed_cols).drop("cells", "dates_from_1904")
