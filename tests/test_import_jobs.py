"""Test import jobs: sample files against Python's standard parsers, and malformed files against hand-computed rows."""

import csv
import json
import re
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from statlens.plans import imports
from statlens.sources.outputs import Outputs
from tests.support import assert_rows, records, collect_rows


def texts(data_dir, kind):
    return [
        (file["file_id"], file["file_text"] or "")
        for file in records(data_dir, "import_files")
        if file["file_kind"] == kind
    ]


def whole(text):
    return (
        int(text)
        if text and re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def read_csv_rows(data_dir, kind, separator):
    for file_id, text in texts(data_dir, kind):
        for fields in csv.reader(
            filter(None, text.splitlines()[1:]), delimiter=separator
        ):
            yield file_id, [None if field in ("NA", "") else field for field in fields]


def parse_valid_files(data_dir, kind, parse):
    for file_id, text in texts(data_dir, kind):
        try:
            yield file_id, parse(text)
        except (ValueError, ExpatError):
            continue


class FirstTableParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.tables = 0
        self.rows = []
        self.in_cell = False
        self.feed(page)

    def handle_starttag(self, tag, _):
        self.tables += tag == "table"
        if self.tables == 1 and tag == "tr":
            self.rows.append([])
        if self.tables == 1 and tag in ("td", "th"):
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag not in ("td", "th")

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a function that runs an import job on the malformed files.

    The function returns the job's result without ``file_id`` and a reader for its report tables.
    """
    return lambda job, **options: (
        job(spark, awkward_dir, str(tmp_path), **options).drop("file_id"),
        Outputs(spark, str(tmp_path)).read_table,
    )


def test_import_car_csv(spark, larger_sample_dir):
    expected = [
        (
            file_id,
            *[
                field if index in (0, 4) else whole(field)
                for index, field in enumerate(fields)
            ],
        )
        for file_id, fields in read_csv_rows(larger_sample_dir, "cars_csv", ",")
        if len(fields) == 6
        and all(
            fields[index] is None or whole(fields[index]) is not None
            for index in (1, 2, 3, 5)
        )
    ]
    assert_rows(imports.import_car_csv(spark, larger_sample_dir), expected)


def test_malformed_car_csv_lines_are_quarantined(run):
    df, read_report = run(imports.import_car_csv)
    valid_rows = [
        (" a ", 1, -2, 7, 'x, "y"', None),
        (None, None, 3, 4, None, 5),
        ("b\rc", 1, 2, 3, None, 4),
        ("#d\\", 1, 2, 3, '"', 4),
    ]
    assert_rows(df, valid_rows)
    assert_rows(
        read_report("rejected_lines").groupBy("problem").count(),
        [
            ("broken quoting", 2),
            ("wrong number of fields", 3),
            ("value does not fit its type", 4),
        ],
    )


def test_convert_semicolon_csv(spark, larger_sample_dir):
    expected = []
    for file_id, fields in read_csv_rows(larger_sample_dir, "cars_semicolon", ";"):
        brand, year, power, odometer, price, litres = [*fields, *[None] * 6][:6]
        litres = (
            float(litres.replace(",", "."))
            if re.fullmatch("[+-]?[0-9]+(,[0-9]+)?", litres or "")
            else None
        )
        expected.append(
            (file_id, brand, whole(year), whole(power), odometer, price, litres)
        )
    assert_rows(imports.convert_semicolon_csv(spark, larger_sample_dir), expected)


def test_csv_export_preserves_edge_case_values_and_is_idempotent(run):
    expected = [
        ('a; "b"', 2005, None, "1,000km", "$5", -5.7),
        (" ", None, None, None, None, None),
        ("short", 1, None, None, None, None),
        (" c, d ", 1, 2, "\\", "#", None),
        ("c\rr", None, None, "\t", None, None),
        (None,) * 6,
    ]
    for _ in range(2):
        df, read_report = run(imports.convert_semicolon_csv)
        assert_rows(df, expected)
    expected_errors = [
        (2, "horsepower"),
        (3, ""),
        (4, ""),
        (6, ""),
        (7, "litres"),
        (8, "litres"),
    ]
    assert_rows(
        read_report("line_problems").select("line_no", "misfits"), expected_errors
    )


def test_import_json_records(spark, larger_sample_dir):
    expected = [
        (
            file_id,
            record["student_no"],
            record.get("cohort"),
            record["birth_year"] if isinstance(record["birth_year"], int) else None,
            record.get("height_cm"),
            record.get("hobbies"),
            (record.get("home") or {}).get("distance_km"),
        )
        for file_id, parsed_records in parse_valid_files(
            larger_sample_dir, "json_records", json.loads
        )
        for record in parsed_records
    ]
    assert_rows(imports.import_json_records(spark, larger_sample_dir), expected)


def test_json_import_does_not_coerce_types_and_skips_malformed_files(run):
    df, read_report = run(imports.import_json_records)
    partial_rows = [
        (1, "Süd\n", None, 180.0, [], 2.0),
        (None, None, None, 1e-7, None, None),
        (*[None] * 4, ["b", "a", "b"], None),
    ]
    assert_rows(df, partial_rows + [(None,) * 6] * 3, absolute=0)
    assert read_report("unreadable_files").count() == 10


def test_import_json_arrays(spark, larger_sample_dir):
    expected = [
        (file_id, row_no, col_no, cell)
        for file_id, rows in parse_valid_files(
            larger_sample_dir, "json_array", json.loads
        )
        for row_no, row in enumerate(rows, start=1)
        for col_no, cell in enumerate(row, start=1)
    ]
    assert_rows(imports.import_json_arrays(spark, larger_sample_dir), expected)


def test_json_arrays_with_mismatched_schema_are_skipped(run):
    df, read_report = run(imports.import_json_arrays)
    assert_rows(df, [(1, 1, 1), (1, 2, None), (3, 1, -3)])
    assert read_report("unreadable_files").count() == 9


def test_import_xml_records(spark, larger_sample_dir):
    def get_child_text(film, tag):
        return (
            "".join(
                node.data
                for child in film.getElementsByTagName(tag)[:1]
                for node in child.childNodes
            ).strip()
            or None
        )

    expected = [
        (
            file_id,
            whole(film.getAttribute("no")),
            get_child_text(film, "title"),
            get_child_text(film, "director"),
            whole(get_child_text(film, "released")),
        )
        for file_id, document in parse_valid_files(
            larger_sample_dir, "films_xml", minidom.parseString
        )
        for film in document.getElementsByTagName("film")
    ]
    assert_rows(imports.import_xml_records(spark, larger_sample_dir), expected)


def test_malformed_xml_files_are_skipped(run):
    df, read_report = run(imports.import_xml_records)
    assert_rows(
        df,
        [
            (1, "Grün & <b>!", None, None),
            (None, None, None, -5),
            (None,) * 4,
            (None,) * 4,
        ],
    )
    assert read_report("unreadable_files").count() == 4


def test_workbook_sheets(spark, awkward_dir):
    actual = imports.workbook_sheets(spark, awkward_dir).selectExpr(
        "sheet_no", "sheet_name", "problem IS NULL"
    )
    assert_rows(
        actual,
        [(2, "notes & more", True)]
        + [(1, "results", True)] * 2
        + [(None, None, False)] * 3,
    )


def test_import_workbook_range(run):
    df, read_report = run(imports.import_workbook_range)
    results_cells = [
        (2, 3, "grid", None, 2.0),
        (2, 4, None, None, 7.0),
        (2, 5, "driver", " Kim & Co ", None),
        (2, 6, "team", "Red", None),
        (4, 6, "team", "red ", None),
        (6, 3, "grid", None, 1.0),
        (6, 4, None, None, 1.0),
        (6, 5, "driver", "d", None),
        (6, 6, "team", None, 5.0),
    ]
    notes_cells = [(2, 3, None, "c", None), (2, 4, None, None, 1.5)]
    assert_rows(
        df,
        2 * [(1, "results", *cell) for cell in results_cells]
        + [(2, "notes & more", *cell) for cell in notes_cells],
    )
    assert read_report("unreadable_files").count() == 3


def test_workbook_sheet_range_header_and_row_limit_are_configurable(run):
    df, _ = run(
        imports.import_workbook_range,
        sheet="results",
        cell_range="B1:B9",
        header=False,
        max_rows=2,
    )
    assert_rows(
        df.select("row_no", "header", "text_value"),
        [(1, None, "venue"), (2, None, "v")] * 2,
    )


def test_race_team_report(run):
    df, _ = run(imports.race_team_report)
    assert_rows(
        df,
        [
            ("Red", 2, 2, 50.0, 50.0, 50.0, 18.0, 18.0),
            ("red ", 2, 0, *[None] * 5),
            (None, 8, 0, None, None, None, 1.0, 1.0),
        ],
    )


def test_scrape_league_tables(spark, larger_sample_dir):
    expected = []
    for file_id, page in parse_valid_files(
        larger_sample_dir, "league_html", FirstTableParser
    ):
        for row_no, cells in enumerate(
            [row for row in page.rows[1:] if len(row) == 13], start=1
        ):
            named_cells = [
                (name, cell.strip() or None)
                for name, cell in zip(imports.LEAGUE_COLUMNS, cells)
                if name
            ]
            expected.append(
                (
                    file_id,
                    row_no,
                    *[
                        cell if name in ("club", "goals") else whole(cell)
                        for name, cell in named_cells
                    ],
                )
            )
    assert_rows(imports.scrape_league_tables(spark, larger_sample_dir), expected)


def test_league_pages_with_comments_entities_and_multiple_tables(run):
    df, read_report = run(imports.scrape_league_tables)
    assert_rows(
        df,
        [
            (row_no, 1, club, 3, None, None, 0, None, "4:5", -1)
            for row_no, club in [(1, "Grün <1>"), (2, None)]
        ],
    )
    assert read_report("pages_without_table").count() == 3
    df, _ = run(imports.scrape_league_tables, table_no=2)
    assert collect_rows(df.select("club")) == [("second table",)]


def test_table_bundle_roundtrip(spark, data_dir):
    expected = []
    for table_name in ("used_cars", "shoppers", "shop_orders"):
        rows = records(data_dir, table_name)
        for position, column in enumerate(rows[0], start=1):
            values = [row[column] for row in rows if row[column] is not None]
            counts = (
                (None, sum(map(len, values)))
                if column == "basket"
                else (len(set(map(repr, values))), None)
            )
            expected.append(
                (
                    table_name,
                    column,
                    position,
                    len(rows),
                    len(rows) - len(values),
                    *counts,
                )
            )
    assert_rows(imports.table_bundle_roundtrip(spark, data_dir), expected)
