"""Read records from XML files with a streaming parser, so memory use does not grow with file size.

Spark's XML source keeps the records that precede a parse error. This reader accepts a file only if all of it is
well-formed, so a truncated file is never partially loaded.

Large files are split where the text looks like the start of a record, and each split is parsed between the file's own
prolog and a closing root tag. A split point inside a comment, a CDATA section or another element leaves the preceding
split malformed. That split is retried together with the following ones, up to the first split point directly under
the root. All later splits keep their rows, so the retry is as parallel as the first pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import replace
from itertools import chain
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, transform, when
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from statlens.functions.columns import column
from statlens.functions.parsing import parse_as
from statlens.operators.joins import lookup_join
from statlens.operators.sizing import checkpointed, materialize
from statlens.sources.folders import Folder, RecordParser
from statlens.sources.ranges import ByteRange, ByteRanges, read_chunks

_PARSE_ERRORS = (ElementTree.ParseError, expat.ExpatError, LookupError, ValueError)
_XSI_NIL = "{http://www.w3.org/2001/XMLSchema-instance}nil"
_MAX_NAME_LENGTH = 1024


def stream_children(
    chunks: Iterable[bytes], parent: str = "*", encoding: str | None = None
) -> Iterator[ElementTree.Element]:
    """Yield the children of the root, or of the element at path ``parent``, discarding them afterwards."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder, encoding=encoding)
    for chunk in chunks:
        parser.feed(chunk)
        if (parent_element := document.find(parent)) is not None:
            yield from parent_element[:-1]
            del parent_element[:-1]
    parser.close()
    yield from document.iterfind(f"{parent}/*")


def _find_first_tag_offsets(
    file: pa.NativeFile, encoding: str | None
) -> tuple[int, int]:
    """Return the byte offsets of the root and its first child, using the file size for any that is missing."""
    parser, offsets = expat.ParserCreate(encoding), []
    parser.StartElementHandler = lambda *_: offsets.append(parser.CurrentByteIndex)
    for chunk in read_chunks(file, 0, file.size()):
        parser.Parse(chunk)
        if len(offsets) > 1:
            break
    return (*offsets, file.size(), file.size())[:2]


def _find_match_offset(
    file: pa.NativeFile, pattern: re.Pattern, start: int, end: int
) -> int:
    """Return the byte offset of the first match that begins in ``[start, end)``, or ``end`` if there is none."""
    buffer = b""
    for chunk in read_chunks(file, start, min(end + _MAX_NAME_LENGTH, file.size())):
        buffer = buffer[-_MAX_NAME_LENGTH:] + chunk
        start += len(chunk)
        if match := pattern.search(buffer):
            return min(start - len(buffer) + match.start(), end)
    return end


class _XmlSplit:
    """An input split containing the records that appear to start within a byte range of a file."""

    def __init__(
        self, file: pa.NativeFile, byte_range: ByteRange, tag: str, encoding: str | None
    ) -> None:
        self._file = file
        self._range = byte_range
        self._encoding = encoding
        self._pattern = re.compile(
            rb"<(?:[\w.-]{1,64}:)?%s[\s/>]" % re.escape(tag.rpartition("}")[2].encode())
        )
        self._root, self._first_child = _find_first_tag_offsets(file, encoding)
        self._start = (
            self._cut(byte_range.start, byte_range.end) if byte_range.start else 0
        )
        self._prolog = min(self._start, self._first_child)

    def _cut(self, boundary: int, end: int) -> int:
        return _find_match_offset(
            self._file, self._pattern, max(boundary, self._first_child), end
        )

    def _up_to(self, end: int) -> Iterator[bytes]:
        return chain(
            read_chunks(self._file, 0, self._prolog),
            read_chunks(self._file, self._start, end),
        )

    def as_document(self) -> Iterable[bytes] | None:
        """Return the split as a standalone XML document, or ``None`` if no record starts in it."""
        if self._start == self._range.end:
            return None
        if (
            end := self._cut(self._range.end, self._range.length)
        ) == self._range.length:
            return self._up_to(end)
        root_tag = re.search(
            rb"<([^\s/>]*)", self._file.read_at(_MAX_NAME_LENGTH, self._root)
        )[1]
        return chain(self._up_to(end), [b"</%s>" % root_tag])

    def sound_end(self) -> int:
        """Return the first range boundary at or after this range's end whose split point starts a child of the root."""
        boundary = self._range.end
        file_size = self._range.length
        range_size = self._range.end - self._range.start
        split_point = self._cut(boundary, file_size)
        for stream_offset in _iter_child_offsets(
            self._up_to(file_size), self._encoding
        ):
            child_offset = stream_offset + self._start - self._prolog
            while split_point < child_offset:
                boundary = (split_point // range_size + 1) * range_size
                split_point = self._cut(boundary, file_size)
            if split_point in (child_offset, file_size):
                return boundary if split_point == child_offset else file_size
        return file_size


def _iter_child_offsets(chunks: Iterable[bytes], encoding: str | None) -> Iterator[int]:
    """Yield the byte offset of each child of the root."""
    parser, offsets, depth = expat.ParserCreate(encoding), [], 0

    def on_start_element(*_: object) -> None:
        nonlocal depth
        if (depth := depth + 1) == 2:
            offsets.append(parser.CurrentByteIndex)

    def on_end_element(_: str) -> None:
        nonlocal depth
        depth -= 1

    parser.StartElementHandler, parser.EndElementHandler = (
        on_start_element,
        on_end_element,
    )
    for chunk in chunks:
        parser.Parse(chunk)
        yield from offsets
        offsets.clear()


def _build_retry_ranges(
    failed_ranges: ByteRanges, tag: str, encoding: str | None
) -> DataFrame:
    """Return extended ranges to replace the failed ones, each with the original range size in ``step``."""

    def extend_range(
        file: pa.NativeFile, byte_range: ByteRange
    ) -> Iterator[pa.RecordBatch]:
        try:
            end = _XmlSplit(file, byte_range, tag, encoding).sound_end()
        except _PARSE_ERRORS:
            end = byte_range.length
        yield pa.RecordBatch.from_pylist(
            [vars(byte_range) | {"end": end, "step": byte_range.end - byte_range.start}]
        )

    def drop_overlapping_ranges(file_ranges: pa.Table) -> pa.Table:
        """Drop ranges that start inside an earlier retry range, since they began at an invalid split point."""
        disjoint_ranges = []
        for row in file_ranges.sort_by("start").to_pylist():
            if not disjoint_ranges or row["start"] >= disjoint_ranges[-1]["end"]:
                disjoint_ranges.append(row)
        return pa.Table.from_pylist(disjoint_ranges, file_ranges.schema)

    schema = "path string, length bigint, start bigint, end bigint, step bigint"
    return checkpointed(
        failed_ranges.read(extend_range, schema)
        .groupBy("path")
        .applyInArrow(drop_overlapping_ranges, schema)
    )


def _build_text_extractor(
    data_type: DataType, clean_text: Callable[[str], str | None]
) -> Callable[[ElementTree.Element | None], object]:
    """Build a function that extracts an element's text values into the nested structure of ``data_type``."""
    if isinstance(data_type, StructType):
        field_extractors = {
            field.name: _build_text_extractor(field.dataType, clean_text)
            for field in data_type
        }

        def extract(element: ElementTree.Element) -> dict:
            first_child_by_tag = {child.tag: child for child in reversed(element)}
            return {
                name: extract_field(first_child_by_tag.get(name))
                for name, extract_field in field_extractors.items()
            }

    elif isinstance(data_type, ArrayType):
        extract_item = _build_text_extractor(data_type.elementType, clean_text)

        def extract(element: ElementTree.Element) -> list:
            return list(map(extract_item, element))

    else:

        def extract(element: ElementTree.Element) -> str | None:
            return clean_text(
                "".join(element.itertext()) if len(element) else element.text or ""
            )

    return lambda element: (
        None
        if element is None or element.get(_XSI_NIL) in ("true", "1")
        else extract(element)
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_with_string_leaves(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else StringType()
    )


def _cast_strings(raw_col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_cols = [
            _cast_strings(raw_col[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(raw_col.isNotNull(), struct(*field_cols))
    if isinstance(data_type, ArrayType):
        return transform(
            raw_col, lambda item: _cast_strings(item, data_type.elementType)
        )
    return parse_as(raw_col, data_type)


def parse_xml_records(
    files: Folder | DataFrame,
    tag: str,
    schema: str,
    attributes: Mapping[str, str] | None = None,
    encoding: str | None = None,
    trim: bool = True,
) -> DataFrame:
    """Return one row per ``tag`` element directly under the root of each file, numbered from 1 in ``record_no``.

    Each column in ``schema`` is read from the first child with that name, or from the XML attribute it maps to in
    ``attributes``. Struct fields are likewise read from child elements, and arrays from all children of their element.
    Values that are missing, marked ``xsi:nil`` or cannot be cast become null. With ``trim``, surrounding whitespace is
    stripped and empty strings become null. ``encoding`` overrides the encoding declared in the files. A malformed file
    produces a single ``problem`` row.
    """
    record_schema, attributes = StructType.fromDDL(schema), attributes or {}

    def clean_text(text: str | None) -> str | None:
        return (text or "").strip(" \t\r\n") or None if trim else text

    extract = _build_text_extractor(record_schema, clean_text)
    parser = RecordParser(_with_string_leaves(record_schema), _PARSE_ERRORS)

    def parse_records(chunks: Iterable[bytes] | None) -> Iterator[dict]:
        for element in stream_children(chunks, encoding=encoding) if chunks else ():
            if element.tag == tag:
                yield (extract(element) or {}) | {
                    name: clean_text(element.get(attr))
                    for name, attr in attributes.items()
                }

    def parse_range(file: pa.NativeFile, byte_range: ByteRange) -> Iterator[dict]:
        return parse_records(_XmlSplit(file, byte_range, tag, encoding).as_document())

    def parse_small_files(files_df: DataFrame) -> DataFrame:
        return parser.of_files(
            files_df,
            lambda content: parse_records(
                read_chunks(pa.BufferReader(content), 0, len(content))
            ),
        )

    def parse_large_files(ranges: ByteRanges) -> DataFrame:
        staged_df = parser.staged(ranges, parse_range)
        failures = materialize(
            staged_df.where("problem IS NOT NULL").selectExpr("path", "_range AS start")
        )
        if failures.rows:
            retry_df = _build_retry_ranges(
                replace(ranges, df=lookup_join(ranges.df, failures, ["path", "start"])),
                tag,
                encoding,
            )
            superseded_df = retry_df.selectExpr(
                "path", "explode(sequence(start, end - 1, step)) AS _range"
            )
            staged_df = lookup_join(
                staged_df, superseded_df, ["path", "_range"], "left_anti"
            )
            staged_df = staged_df.union(
                parser.staged(replace(ranges, df=retry_df), parse_range)
            )
        return parser.settled(staged_df)

    typed_cols = [
        _cast_strings(column(field.name), field.dataType).alias(field.name)
        for field in record_schema
    ]
    return (
        Folder.of(files)
        .rows(parse_small_files, parse_large_files)
        .select("path", "problem", "record_no", *typed_cols)
    )
