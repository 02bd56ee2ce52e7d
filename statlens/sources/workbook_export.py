"""Export tables as xlsx workbooks. Spark numbers the rows and renders their XML; tasks stream it into zip archives."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import accumulate, groupby
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    isnull,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from statlens.functions.columns import (
    Names,
    column,
    columns,
    is_numeric,
    names,
    nan_to_null,
)
from statlens.functions.numeric import added
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import (
    OrderBy,
    with_window_measures,
    running_sum,
    with_row_number,
)
from statlens.operators.sizing import materialize
from statlens.session import get_shuffle_partitions
from statlens.sources.folders import new_file
from statlens.sources.ranges import resolve_file_system
from statlens.sources.versions import get_latest_version, make_folder, new_version
from statlens.sources.workbooks import cells_to_columns, open_workbooks, parse_workbooks

# Worksheet size limits, excluding the header row.
MOST_ROWS, MOST_COLUMNS = 1_048_575, 16_384

_BYTES_PER_TASK = 256 * 2**20
# A full sheet of rows of this size still fits a standard zip archive, which is more widely supported than ZIP64.
_PLAIN_ROW_BYTES = 1800
# Maximum sizes of a cell's markup (including any numeric value) and of one escaped byte of text.
_CELL_BYTES, _ESCAPE_BYTES = 80, len("_x0000_")

# Characters that are not allowed in XML.
_ILLEGAL_XML_CHARS = "".join(
    chr(code) for code in [*range(0x20), 0xFFFE, 0xFFFF] if chr(code) not in "\t\n\r"
)

# The parts of a minimal single-sheet package (ECMA-376).
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_RELATIONSHIPS_TEMPLATE = f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{{}}</Relationships>'
_RELATIONSHIP_TEMPLATE = (
    f'<Relationship Id="rId{{}}" Type="{_LINKS}/{{}}" Target="{{}}"/>'
)
_SHEET_PATH = "xl/worksheets/sheet1.xml"
# Indexes of the date and timestamp formats in the stylesheet's cellXfs.
_DATE_STYLE, _TIME_STYLE = 1, 2
# Widen the columns, because timestamps display as '###' at the default width.
_SHEET_FORMAT_XML = '<sheetFormatPr defaultColWidth="20" defaultRowHeight="15"/>'
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}.styles+xml"/>'
        f'<Override PartName="/{_SHEET_PATH}" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIPS_TEMPLATE.format(
        _RELATIONSHIP_TEMPLATE.format(1, "officeDocument", "xl/workbook.xml")
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIPS_TEMPLATE.format(
        _RELATIONSHIP_TEMPLATE.format(1, "worksheet", _SHEET_PATH.removeprefix("xl/"))
        + _RELATIONSHIP_TEMPLATE.format(2, "styles", "styles.xml")
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN}"><numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
        '<numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
        '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills><borders count="1"><border/></borders>'
        '<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3"><xf numFmtId="0" xfId="0"/>'
        '<xf numFmtId="164" xfId="0" applyNumberFormat="1"/><xf numFmtId="165" xfId="0" applyNumberFormat="1"/>'
        "</cellXfs></styleSheet>"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}


def _column_letters(number: int) -> str:
    return (
        _column_letters((number - 1) // 26) + chr(ord("A") + (number - 1) % 26)
        if number
        else ""
    )


def _render_text_cell(text: Column) -> Column:
    """Render an inline string, escaping illegal characters as ``_xHHHH_`` and any text that resembles that escape."""
    text = regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    for char, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")]:
        text = F.replace(text, lit(char), lit(entity))

    def escape_char(acc: Column, char: Column) -> Column:
        return F.replace(acc, char, format_string("_x%04X_", F.ascii(char)))

    escaped = aggregate(split(lit(_ILLEGAL_XML_CHARS), ""), text, escape_char)
    text = when(text.rlike(f"[{_ILLEGAL_XML_CHARS}]"), escaped).otherwise(text)
    return concat(
        lit(' t="inlineStr"><is><t xml:space="preserve">'), text, lit("</t></is>")
    )


def _render_datetime_cell(value: Column, style_index: int) -> Column:
    """Render a serial date, or text if the value cannot be represented as one.

    Serial dates have millisecond precision and are only consistent across applications from March 1900 onwards.
    """
    timestamp = value.cast("timestamp_ntz")
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1899-12-30'")).cast("decimal(20, 6)")
    in_range = (timestamp >= expr("TIMESTAMP_NTZ '1900-03-01'")) & (
        year(timestamp) <= 9999
    )
    serial_date = when(
        in_range, when(seconds * 1000 % 1 == 0, seconds.cast("double") / 86_400)
    )
    serial_xml = concat(
        lit(f' s="{style_index}"><v>'), serial_date.cast("string"), lit("</v>")
    )
    return coalesce(serial_xml, _render_text_cell(value.cast("string")))


def _render_cell(df: DataFrame, name: str) -> Column:
    """Render the XML between a cell's ``r`` attribute and its closing tag, or null for a missing value."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return _render_datetime_cell(
            column(name),
            _DATE_STYLE if isinstance(data_type, DateType) else _TIME_STYLE,
        )
    if isinstance(data_type, BooleanType):
        return concat(
            lit(' t="b"><v>'), column(name).cast("int").cast("string"), lit("</v>")
        )
    text = nan_to_null(df, name).cast("string")
    return (
        concat(lit("><v>"), text, lit("</v>"))
        if is_numeric(df, name)
        else _render_text_cell(text)
    )


def _row(row_no: Column, cells: list[Column]) -> Column:
    row_ref = concat(row_no.cast("string"), lit('"'))
    prefixes = [
        lit(f'<c r="{_column_letters(col_no)}') for col_no in range(1, len(cells) + 1)
    ]
    cell_elements = [
        concat(prefix, row_ref, cell, lit("</c>"))
        for prefix, cell in zip(prefixes, cells)
    ]
    return concat_ws(
        "", lit('<row r="'), row_ref, lit(">"), *cell_elements, lit("</row>")
    )


def _estimate_max_row_bytes(df: DataFrame, cells: list[str], xml: Column) -> Column:
    """Return an upper bound on the size of a row's XML. Only long rows are rendered and measured exactly."""
    text_sizes = [
        octet_length(column(name).cast("string"))
        for name in cells
        if not is_numeric(df, name)
    ]
    escaped_sizes = [
        coalesce(size.cast("bigint"), lit(0)) * _ESCAPE_BYTES for size in text_sizes
    ]
    upper_bound = added([lit(_CELL_BYTES * (len(cells) + 1)), *escaped_sizes])
    return when(upper_bound <= _PLAIN_ROW_BYTES, upper_bound).otherwise(
        octet_length(xml)
    )


def _build_file_name(by: list[str], book_no: Column) -> Column:
    """Build a file name from a slug of the group key and a hash that keeps it unique on case-insensitive storage."""
    if not by:
        return format_string("table-%d.xlsx", book_no)
    slug = regexp_replace(
        concat_ws("-", *[key.cast("string") for key in columns(by)]),
        "[^A-Za-z0-9]+",
        "-",
    )
    digest = md5(to_json(struct(*columns(by))))
    return format_string("group-%s-%s-%d.xlsx", substring(slug, 1, 40), digest, book_no)


def _write_workbook(stream: pa.NativeFile, rows: Iterable[str], size: int) -> None:
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for name, part in _STATIC_PARTS.items():
            archive.writestr(name, _XML_DECLARATION + part)
        with archive.open(
            _SHEET_PATH, "w", force_zip64=size > _PLAIN_ROW_BYTES * MOST_ROWS
        ) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN}">{_SHEET_FORMAT_XML}<sheetData>'.encode()
            )
            sheet.writelines(map(str.encode, rows))
            sheet.write(b"</sheetData></worksheet>")


def _render_sheet_rows(
    df: DataFrame,
    order_by: OrderBy,
    by: list[str],
    as_text: list[str],
    rows_per_book: int,
) -> DataFrame:
    """Render each row's XML in order. A workbook's first row includes the header and names its file in ``opening``."""
    numbered_df = with_row_number(materialize(df), order_by, by, "_position")
    numbered_df = numbered_df.withColumns(
        {name: column(name).cast("string") for name in as_text}
    )
    book_no = expr(f"(_position - 1) div {rows_per_book} + 1")
    row_no = expr(f"(_position - 1) % {rows_per_book} + 2")
    numbered_df = numbered_df.withColumn("_book", struct(*columns(by), book_no))
    header = when(
        row_no == 2, _row(lit(1), [_render_text_cell(lit(name)) for name in df.columns])
    )
    xml = concat_ws(
        "",
        header,
        _row(row_no, [_render_cell(numbered_df, name) for name in df.columns]),
    )

    # Assign workbooks to tasks by size, so a task exceeds its byte budget by at most one workbook.
    book_sizes = materialize(
        numbered_df.groupBy("_book").agg(
            F.sum(_estimate_max_row_bytes(numbered_df, df.columns, xml)).alias("_size")
        )
    )
    total_bytes = book_sizes.df.agg(F.sum("_size")).first()[0] or 1
    task_bytes = min(
        math.ceil(total_bytes / get_shuffle_partitions(df.sparkSession)),
        _BYTES_PER_TASK,
    )
    hashed_books = replace(
        book_sizes, df=book_sizes.df.withColumn("_turn", xxhash64("_book"))
    )
    assignments_df = with_window_measures(
        hashed_books, ["_turn"], _through=running_sum("_size")
    )
    assignments_df = assignments_df.selectExpr(
        "_book", "_size", f"int((_through - _size) div {task_bytes}) AS _task"
    )
    partitioned_df = lookup_join(
        numbered_df, book_sizes.reduced(assignments_df), "_book"
    ).repartitionById(math.ceil(total_bytes / task_bytes), "_task")
    # Sort the raw values and render the XML as they stream out, because the XML is several times larger.
    file_info = when(
        row_no == 2,
        struct(_build_file_name(by, book_no).alias("name"), col("_size").alias("size")),
    )
    return partitioned_df.sortWithinPartitions("_book", "_position").select(
        file_info.alias("opening"), xml.alias("_xml")
    )


def export_workbooks(
    df: DataFrame,
    folder: str,
    order_by: OrderBy,
    by: Names = None,
    as_text: Names = None,
    rows_per_book: int = MOST_ROWS,
) -> str:
    """Write single-sheet workbooks for each group as a new version of the export in ``folder``, and return its path.

    Each sheet has a header row and up to ``rows_per_book`` rows in the given order. Larger groups are split across
    several workbooks, written by different tasks; file names end in a 1-based sequence number. Numbers, booleans, dates
    and timestamps are written as typed cells, missing values are omitted, and everything else is written as text. Dates
    and timestamps that a spreadsheet would alter are also written as text: those before March 1900, after 9999 or with
    sub-millisecond precision. Spreadsheets round numbers to 15 digits, so list long ID columns in ``as_text``. An empty
    table produces no workbooks.
    """
    if not 1 <= rows_per_book <= MOST_ROWS or len(df.columns) > MOST_COLUMNS:
        raise ValueError(
            f"a sheet holds 1 to {MOST_ROWS} rows of at most {MOST_COLUMNS} columns"
        )
    spark = df.sparkSession
    sheet_rows_df = _render_sheet_rows(
        df, order_by, names(by), names(as_text), rows_per_book
    )
    with new_version(spark, folder) as path:
        uri = make_folder(spark, path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = resolve_file_system(uri)
            rows = (
                row
                for batch in batches
                for row in zip(*[values.to_pylist() for values in batch.columns])
            )
            forward_filled = accumulate(
                rows, lambda prev, row: (row[0] or prev[0], row[1])
            )
            for file_info, file_rows in groupby(forward_filled, key=lambda row: row[0]):
                with new_file(file_system, f"{root}/{file_info['name']}") as stream:
                    _write_workbook(
                        stream, (row_xml for _, row_xml in file_rows), file_info["size"]
                    )
            yield from ()

        sheet_rows_df.mapInArrow(write_partition, "name string").write.format(
            "noop"
        ).mode("append").save()
    return path


def read_workbook_export(
    spark: SparkSession, folder: str, schema: str, max_rows: int | None = None
) -> DataFrame:
    """Read the latest export in ``folder`` as ``path``, ``book_no``, ``row_no`` and the columns in ``schema``.

    ``max_rows`` limits the rows read from each workbook. Rows with no values are skipped, and a corrupt workbook
    raises an error.
    """
    workbooks = open_workbooks(spark, get_latest_version(spark, folder))
    parsed_df = cells_to_columns(
        parse_workbooks(workbooks, sheet=1, max_rows=max_rows, keep_empty=True), schema
    )
    validated_df = parsed_df.where(
        assert_true(isnull("problem"), concat_ws(": ", "path", "problem")).isNull()
    )
    book_no = regexp_extract("path", r"([0-9]+)\.xlsx$", 1).cast("int").alias("book_no")
    return validated_df.select(
        "path", book_no, "row_no", *columns(StructType.fromDDL(schema).names)
    )
