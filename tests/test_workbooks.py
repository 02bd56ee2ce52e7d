"""Tests for Excel workbook exports and partial workbook reads."""

import io
from datetime import datetime
from pathlib import Path
from xml.etree import ElementTree
from zipfile import ZipFile

import pytest

from statlens.operators.reshape import create_local_df
from statlens.plans import imports
from statlens.sources import workbook_export
from statlens.sources.folders import Folder
from statlens.sources.outputs import Outputs
from statlens.sources.workbook_export import export_workbooks, read_workbook_export
from statlens.sources.workbooks import cells_to_columns, parse_workbooks
from tests.support import assert_rows, read_pandas_table, physical_plan, collect_rows
from tests.workbook_maker import workbook

SCHEMA = "id bigint, `a <b>` string, flag boolean, x double"
TEXTS = [None, "", " ", "a", "A", "a ", "../a"]
TEXTS += ["x\r\ny\tz\r", "<&>\"'", "\x00\x1f\uffff", "_x0041_", "_x0041\x01", "ä😀"]
ROWS = [
    (
        2**62 + n,
        TEXTS[n % len(TEXTS)],
        [True, False, None][n % 3],
        [0.1, -1e300, None][n % 3],
    )
    for n in range(40)
]


def test_export_round_trips_values_and_partitions_workbooks_by_group(
    spark, tmp_path, either_size
):
    df = create_local_df(spark, ROWS, SCHEMA).repartition(3)
    export_workbooks(spark.range(5), str(tmp_path), ["id"])
    path = export_workbooks(
        df, str(tmp_path), ["id"], by="a <b>", as_text="id", rows_per_book=2
    )
    actual_df = read_workbook_export(
        spark, str(tmp_path), SCHEMA.replace("bigint", "string")
    )
    positions = [divmod(n // len(TEXTS), 2) for n in range(len(ROWS))]
    expected = [
        (book + 1, row + 2, str(key), *rest)
        for (book, row), (key, *rest) in zip(positions, ROWS)
    ]
    assert_rows(actual_df.drop("path"), expected, rel=0, absolute=0)
    assert len({file.name.lower() for file in Path(path).glob("*.xlsx")}) == 2 * len(
        TEXTS
    )


def test_export_writes_valid_xlsx_package_with_typed_cells(spark, tmp_path):
    df = create_local_df(
        spark, [(7, "t", True, 1.5), (8, None, None, float("nan"))], SCHEMA
    )
    (file,) = Path(export_workbooks(df, str(tmp_path), ["id"], as_text="id")).glob(
        "*.xlsx"
    )
    with ZipFile(file) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    assert {
        part.get("PartName")[1:]
        for part in parts["[Content_Types].xml"].findall("{*}Override")
    } <= set(parts)
    assert parts["_rels/.rels"][0].get("Target") in parts
    cells = parts["xl/worksheets/sheet1.xml"].findall(".//{*}c")
    assert [
        (cell.get("r"), cell.get("t"), "".join(cell.itertext())) for cell in cells
    ] == [
        *[
            (f"{letter}1", "inlineStr", name)
            for letter, name in zip("ABCD", df.columns)
        ],
        *[
            ("A2", "inlineStr", "7"),
            ("B2", "inlineStr", "t"),
            ("C2", "b", "1"),
            ("D2", None, "1.5"),
        ],
        ("A3", "inlineStr", "8"),
    ]
    file.write_bytes(file.read_bytes()[:-30])
    with pytest.raises(Exception, match="BadZipFile"):
        read_workbook_export(spark, str(tmp_path), SCHEMA).collect()


@pytest.mark.parametrize("split_bytes", [100, 2**30])
def test_parsing_stops_at_cell_range_or_row_limit(spark, tmp_path, split_bytes):
    # The ends of the sheet and of its shared strings are deliberately corrupted, so reading that far would fail.
    source_archive = ZipFile(
        io.BytesIO(workbook({"long": [[f"text {n}", n] for n in range(5000)]}))
    )
    with ZipFile(tmp_path / "book.xlsx", "w") as archive:
        for name in source_archive.namelist():
            content = source_archive.read(name)
            archive.writestr(
                name, content[:-2000] + b"<<" if len(content) > 50_000 else content
            )
    folder = Folder.open(spark, str(tmp_path), split_bytes=split_bytes)
    select_exprs = [
        "problem",
        "row_no",
        "cells[0].header",
        "cells[0].text_value",
        "cells[1].number_value",
    ]
    expected = [(None, n + 1, "text 0", f"text {n}", n) for n in range(1, 7)]
    assert_rows(parse_workbooks(folder, max_rows=6).selectExpr(*select_exprs), expected)
    assert_rows(
        parse_workbooks(folder, cell_range="A1:B7").selectExpr(*select_exprs), expected
    )
    assert collect_rows(
        parse_workbooks(folder).selectExpr("left(problem, 10)", "row_no")
    ) == [("ParseError", None)]


def test_parses_1900_and_1904_serial_dates_and_iso_strings(spark):
    dates_1900 = {
        45351.75: datetime(2024, 2, 29, 18),
        1: datetime(1900, 1, 1),
        59: datetime(1900, 2, 28),
        60: None,
    }
    dates_1900 |= {
        61: datetime(1900, 3, 1),
        2958465: datetime(9999, 12, 31),
        2958466: None,
        -1: None,
        1e300: None,
    }
    dates_1900 |= {
        25569.3333333333: datetime(1970, 1, 1, 8),
        "2024-03-31T02:30:00": datetime(2024, 3, 31, 2, 30),
        "x": None,
    }
    dates_1904 = {0: datetime(1904, 1, 1), 43889.5: datetime(2024, 2, 29, 12)}
    date_systems = {
        "": dates_1900,
        '<workbookPr date1904="0"/>': dates_1900,
        '<workbookPr date1904="1"/>': dates_1904,
    }
    workbooks = [
        workbook({"days": [("at", "day"), *zip(dates, dates)]}, properties=props)
        for props, dates in date_systems.items()
    ]
    files_df = create_local_df(
        spark, list(zip("abc", workbooks)), "path string, content binary"
    )
    actual_df = cells_to_columns(
        parse_workbooks(files_df), "at timestamp_ntz, day date"
    ).select("at", "day")
    assert_rows(
        actual_df,
        [
            (ts, ts and ts.date())
            for dates in date_systems.values()
            for ts in dates.values()
        ],
    )


def test_timestamps_are_exported_as_serial_dates_unless_lossy(spark, tmp_path):
    serial_timestamps = [
        datetime(2024, 2, 29, 18),
        datetime(1900, 3, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_000),
    ]
    text_timestamps = [
        datetime(1900, 2, 28, 12),
        datetime(1850, 1, 1),
        datetime(2024, 3, 31, 2, 30, 0, 1),
    ]
    rows = [
        (index, ts, ts and ts.date())
        for index, ts in enumerate([*serial_timestamps, *text_timestamps, None])
    ]
    schema = "id int, at timestamp_ntz, day date"
    (file,) = Path(
        export_workbooks(create_local_df(spark, rows, schema), str(tmp_path), ["id"])
    ).glob("*.xlsx")
    assert_rows(
        read_workbook_export(spark, str(tmp_path), schema).select("id", "at", "day"),
        rows,
    )
    with ZipFile(file) as archive:
        styles, sheet = (
            ElementTree.parse(archive.open(f"xl/{name}.xml"))
            for name in ("styles", "worksheets/sheet1")
        )
    format_codes = {
        fmt.get("numFmtId"): fmt.get("formatCode")
        for fmt in styles.findall(".//{*}numFmt")
    }
    style_formats = [
        format_codes.get(style.get("numFmtId")) for style in styles.find("{*}cellXfs")
    ]
    cells = {
        cell.get("r"): (style_formats[int(cell.get("s"))], float(cell[0].text))
        for cell in sheet.findall(".//{*}c[@s]")
    }
    assert set(cells) == {"B2", "B3", "B4", "C2", "C3", "C4", "C7"}
    assert (cells["B2"], cells["C3"]) == (
        ("yyyy-mm-dd hh:mm:ss", 45351.75),
        ("yyyy-mm-dd", 61),
    )


def test_large_brands_are_split_across_workbooks_with_previews(
    spark, sample_dir, tmp_path
):
    cars = read_pandas_table(sample_dir, "used_cars").sort_values("car_id")
    positions = [
        divmod(index, 50) for index in cars.groupby("brand", dropna=False).cumcount()
    ]
    expected = [
        (car_id, book + 1, row + 2)
        for car_id, (book, row) in zip(cars.car_id, positions)
    ]
    actual_df = imports.export_brand_workbooks(
        spark, sample_dir, str(tmp_path), rows_per_book=50
    )
    assert_rows(actual_df.select("car_id", "book_no", "row_no"), expected)
    preview_df = (
        Outputs(spark, str(tmp_path))
        .read_table("preview")
        .selectExpr("bigint(car_id)", "book_no", "row_no")
    )
    assert_rows(preview_df, [row for row in expected if row[2] <= 7])


def test_partitions_scale_with_export_size_and_sort_excludes_xml(spark, monkeypatch):
    monkeypatch.setattr(workbook_export, "_BYTES_PER_TASK", 10_000)
    df = spark.range(4000).selectExpr("id", "id % 4 = 0 AS rare")
    rendered_df = workbook_export._render_sheet_rows(df, ["id"], ["rare"], [], 100)
    rows_per_task = [
        count
        for _, count in collect_rows(
            rendered_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    ]
    assert sum(rows_per_task) == 4000 and max(rows_per_task) <= 200
    assert not any(
        "_xml" in node
        for node in physical_plan(rendered_df).split("\n\n")
        if ") Sort" in node
    )
