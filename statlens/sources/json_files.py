"""Parsers for JSON files that each contain a single top-level array.

Large files are split at the commas between elements and read in parallel. Elements are decoded incrementally, so each
task holds only its own part of the text. Values are never coerced to another type. For duplicate keys, the last value
is used.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructType,
)

from statlens.sources.folders import Folder, RecordParser
from statlens.sources.ranges import (
    CLOSING,
    OPENING,
    QUOTE,
    SEPARATOR,
    Framing,
    ByteRange,
    classify_bytes,
    count_repeats_before,
)

_PARSE_ERRORS = (ValueError, RecursionError)
_ARRAY_START_PATTERN = re.compile(r"[ \t\n\r]*\[[ \t\n\r]*(\][ \t\n\r]*\Z)?")
_ELEMENT_END_PATTERN = re.compile(r"[ \t\n\r]*(?:,[ \t\n\r]*|(\][ \t\n\r]*\Z))")
_STRUCTURAL_CHARS = {
    ",": SEPARATOR,
    '"': QUOTE,
    "[": OPENING,
    "{": OPENING,
    "]": CLOSING,
    "}": CLOSING,
}
_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_integer(digits: str) -> int | float:
    """Parse an integer, falling back to float for very long ones, which are valid JSON but can exceed Python's limit."""
    return int(digits) if len(digits) < 40 else float(digits)


def _iter_array_elements(content: bytes) -> Iterator[object]:
    """Yield the elements of a JSON array. Raises ``ValueError`` unless the entire content is one valid array."""
    text = content.decode()
    decoder = json.JSONDecoder(
        parse_int=_parse_integer, parse_constant=_reject_constant
    )
    position = 0
    delimiter_match = _ARRAY_START_PATTERN.match(text)
    while delimiter_match and not delimiter_match[1]:
        element, position = decoder.raw_decode(text, delimiter_match.end())
        yield element
        delimiter_match = _ELEMENT_END_PATTERN.match(text, position)
    if not delimiter_match:
        raise ValueError(
            f"not one JSON array: unexpected text after character {position}"
        )


def _classify_json_bytes(data: bytes, file: pa.NativeFile, start: int) -> np.ndarray:
    """Return the token type of each byte, ignoring quotes escaped by an odd number of backslashes."""
    pending_escape = b"\\" * (count_repeats_before(file, start, b"\\") % 2)
    return classify_bytes(
        (pending_escape + data).replace(b"\\\\", b"  ").replace(b'\\"', b"  "),
        _STRUCTURAL_CHARS,
    )[len(pending_escape) :]


def _parse_arrays(
    files: Folder | DataFrame, schema: str, to_row: Callable[[object], dict]
) -> DataFrame:
    """Parse each file's top-level array into one row per element."""
    parser = RecordParser(StructType.fromDDL(schema), _PARSE_ERRORS)
    framing = Framing(_classify_json_bytes, depth=1)

    def parse_range(file: pa.NativeFile, byte_range: ByteRange) -> Iterator[dict]:
        if not byte_range.balanced:
            raise ValueError("not one JSON array: its quotes or brackets do not close")
        content, boundaries, is_last = framing.records(file, byte_range)
        if len(boundaries) > 1:
            # Pad with zeros as placeholders for the elements in other ranges, so that every comma is validated.
            prefix = b"[0," if byte_range.start else b""
            suffix = b"" if is_last else b"0]"
            for index, element in enumerate(
                _iter_array_elements(prefix + content + suffix),
                start=0 if prefix else 1,
            ):
                if 0 < index < len(boundaries):
                    yield to_row(element)

    return Folder.of(files).rows(
        lambda small_df: parser.of_files(
            small_df, lambda content: map(to_row, _iter_array_elements(content))
        ),
        lambda ranges: parser.settled(
            parser.staged(framing.located(ranges), parse_range)
        ),
    )


def _build_converter(dtype: DataType) -> Callable[[object], object]:
    """Build a function that converts a JSON value to ``dtype``, returning ``None`` on a type mismatch."""
    if isinstance(dtype, StructType):
        field_converters = {
            field.name: _build_converter(field.dataType) for field in dtype
        }
        return lambda value: (
            {
                name: convert(value.get(name))
                for name, convert in field_converters.items()
            }
            if type(value) is dict
            else None
        )
    if isinstance(dtype, ArrayType):
        convert_element = _build_converter(dtype.elementType)

        def convert_array(value: object) -> list | None:
            items = list(map(convert_element, value)) if type(value) is list else None
            return (
                items
                if items is not None and items.count(None) == value.count(None)
                else None
            )

        return convert_array
    if isinstance(dtype, IntegralType):
        limit = 2 ** (_INTEGER_BITS[dtype] - 1)
        return lambda value: (
            value if type(value) is int and -limit <= value < limit else None
        )
    if isinstance(dtype, DecimalType):

        def convert_decimal(value: object) -> Decimal | None:
            rounded = (
                Decimal(f"{Decimal(str(value)):.{dtype.scale}f}")
                if type(value) in (int, float)
                else None
            )
            return (
                rounded
                if rounded is not None
                and abs(rounded) < 10 ** (dtype.precision - dtype.scale)
                else None
            )

        return convert_decimal
    if isinstance(dtype, NumericType):
        return lambda value: float(value) if type(value) in (int, float) else None
    if isinstance(dtype, BooleanType):
        return lambda value: value if type(value) is bool else None
    if isinstance(dtype, StringType):
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return lambda value: (
            value.encode(errors="replace").decode() if type(value) is str else None
        )
    raise ValueError(
        f"JSON has no values of type {dtype.simpleString()}; read them as text and convert them"
    )


def parse_json_records(files: Folder | DataFrame, schema: str) -> DataFrame:
    """Parse each file's array of objects into rows of the declared schema, with a 1-based ``record_no``.

    Missing fields and type mismatches become null. A malformed file produces a single row with ``problem`` set.
    """
    convert = _build_converter(StructType.fromDDL(schema))

    def to_row(element: object) -> dict:
        if (record := convert(element)) is None:
            raise ValueError("not an array of objects")
        return record

    return _parse_arrays(files, schema, to_row)


def parse_json_arrays(files: Folder | DataFrame, cell_type: str = "int") -> DataFrame:
    """Explode each file's ragged array of arrays into ``(row_no, col_no, cell)`` rows with 1-based indices.

    A file with any other structure produces a single row with ``problem`` set.
    """
    convert = _build_converter(ArrayType(DataType.fromDDL(cell_type)))

    def to_row(element: object) -> dict:
        if (cells := convert(element)) is None:
            raise ValueError(f"not an array of arrays of {cell_type}")
        return {"cells": cells}

    parsed_df = _parse_arrays(files, f"cells array<{cell_type}>", to_row).where(
        "problem IS NOT NULL OR size(cells) > 0"
    )
    cells_df = parsed_df.selectExpr(
        "path", "problem", "record_no", "posexplode_outer(cells)"
    )
    return cells_df.selectExpr(
        "path", "problem", "record_no AS row_no", "pos + 1 AS col_no", "col AS cell"
    )
