"""Jobs that ingest CSV, text, JSON, XML, Excel and HTML files, and export tables as files or bundles.

Each import job reads the given landing ``folder`` and records each row's source file in ``path``; ``file_id`` is parsed
from a file name such as ``17.csv``. Without a folder, it first restores the files of the matching type from the archive
table ``import_files``. Records that cannot be loaded are written to ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, isnotnull, regexp_extract, struct, when

from statlens.functions.columns import columns, named_exprs
from statlens.functions.parsing import parse_integer
from statlens.operators.profile import profile_cardinality
from statlens.operators.sets import union_with_labels
from statlens.operators.sizing import checkpointed, spread
from statlens.session import new_scratch_path
from statlens.sources import delimited
from statlens.sources.bundles import load_bundle, save_bundle
from statlens.sources.csv_export import export_csv, read_export
from statlens.sources.folders import SPLIT_BYTES, Folder, read_lines, restore_files
from statlens.sources.html_tables import extract_nth_table, parse_table_rows
from statlens.sources.json_files import parse_json_arrays, parse_json_records
from statlens.sources.outputs import Outputs
from statlens.sources.tables import SCHEMAS, read_table
from statlens.sources.workbook_export import (
    MOST_ROWS,
    export_workbooks,
    read_workbook_export,
)
from statlens.sources.workbooks import (
    cells_to_columns,
    list_sheets,
    open_workbooks,
    parse_workbooks,
)
from statlens.sources.xml_files import parse_xml_records

CAR_SCHEMA = (
    "brand string, horsepower int, price int, age int, age_class string, km int"
)
ADVERT_SCHEMA = "brand string, reg_year int, horsepower int, odometer string, price string, litres double"
STUDENT_SCHEMA = """
    student_no int, cohort string, birth_year int, height_cm double, hobbies array<string>,
    home struct<distance_km: double>"""
FILM_SCHEMA = "film_no int, title string, director string, released int"
# League table column names by cell position; None marks cells that contain only crests and arrows.
LEAGUE_COLUMNS = [
    None,
    "standing",
    None,
    None,
    "club",
    None,
    "played",
    "points",
    "won",
    "drawn",
    "lost",
    "goals",
    "goal_diff",
]

_IDS_PER_SUBFOLDER = 10_000
_LINE_DETAIL_COLUMNS = ["line_no", "line", "misfits"]


def _read_archived_files(
    spark: SparkSession, data_dir: str, file_kind: str
) -> DataFrame:
    return read_table(spark, data_dir, "import_files").where(
        F.col("file_kind") == file_kind
    )


def _restore_archived_files(
    spark: SparkSession, data_dir: str, file_kind: str, extension: str
) -> str:
    folder = new_scratch_path(spark, file_kind)
    name_expr = f"concat(file_id div {_IDS_PER_SUBFOLDER}, '/', file_id, '.{extension}') AS name"
    content_expr = "file_bytes" if extension == "xlsx" else "binary(file_text)"
    restore_files(
        _read_archived_files(spark, data_dir, file_kind).selectExpr(
            name_expr, f"{content_expr} AS content"
        ),
        folder,
    )
    return folder


def _source_file_columns(folder: str | None) -> list[Column]:
    """Return the columns identifying a row's source file. Restored files omit ``path``, which is only a scratch path."""
    file_id = (
        regexp_extract("path", r"(?<=/)(-?[0-9]+)\.[^./]*$", 1)
        .try_cast("long")
        .alias("file_id")
    )
    return [file_id, F.col("path")] if folder else [file_id]


def _write_error_report(
    df: DataFrame,
    folder: str | None,
    outputs: Outputs,
    report_name: str,
    *detail_cols: str,
) -> DataFrame:
    """Write rows with a non-null ``problem`` to a report and return all rows. Checkpoints to read the files only once."""
    error_details = when(isnotnull("problem"), struct("path", *detail_cols)).alias(
        "_fault"
    )
    data_cols = columns(
        [name for name in df.columns if name not in ("path", *detail_cols)]
    )
    parsed_df = checkpointed(
        df.select(*_source_file_columns(folder), *data_cols, error_details)
    )
    outputs.write_table(
        report_name,
        parsed_df.where("problem IS NOT NULL").select("file_id", "problem", "_fault.*"),
    )
    return parsed_df.drop("_fault")


def _quarantine_invalid_rows(
    df: DataFrame,
    folder: str | None,
    output_dir: str | None,
    report_name: str,
    *detail_cols: str,
) -> DataFrame:
    """Write rows with a non-null ``problem`` to a report and return the valid rows."""
    parsed_df = _write_error_report(
        df, folder, Outputs(df.sparkSession, output_dir), report_name, *detail_cols
    )
    return parsed_df.where("problem IS NULL").drop("problem")


def import_car_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    schema: str | None = CAR_SCHEMA,
) -> DataFrame:
    """Load car CSV files into one typed table.

    With ``schema=None`` the schema is inferred. Malformed lines are written to ``rejected_lines`` with their source file.
    """
    df = delimited.read_delimited(
        spark,
        folder or _restore_archived_files(spark, data_dir, "cars_csv", "csv"),
        schema,
    )
    return _quarantine_invalid_rows(
        df, folder, output_dir, "rejected_lines", *_LINE_DETAIL_COLUMNS
    )


def convert_semicolon_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Convert semicolon-delimited files with decimal commas to standard CSV in ``export``, and return the exported data.

    The parseable fields of each line are kept; parse errors are written to ``line_problems``.
    """
    outputs = Outputs(spark, output_dir)
    source_dir = folder or _restore_archived_files(
        spark, data_dir, "cars_semicolon", "csv"
    )
    lines = delimited.read_delimited(
        spark, source_dir, ADVERT_SCHEMA, delimited.SEMICOLON_DIALECT
    )
    parsed_df = _write_error_report(
        lines, folder, outputs, "line_problems", *_LINE_DETAIL_COLUMNS
    )
    readable_df = parsed_df.where(
        ~F.col("problem").eqNullSafe(delimited.BROKEN_QUOTING)
    ).drop("problem")
    export_csv(readable_df, outputs.path("export"))
    return read_export(spark, outputs.path("export"))


def multiline_csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Export posts and archived files as CSV to ``export`` and read them back, preserving embedded line breaks.

    Files larger than ``split_bytes`` are split across tasks. 'NA' and empty strings are read back as null.
    """
    folder = Outputs(spark, output_dir).path("export")
    dfs_by_source = {
        "post": read_table(spark, data_dir, "posts").selectExpr(
            "post_id AS record_id", "body AS content"
        ),
        "file": read_table(spark, data_dir, "import_files").selectExpr(
            "file_id AS record_id", "file_text AS content"
        ),
    }
    combined_df = union_with_labels(dfs_by_source, "source")
    dialect = delimited.Dialect(multiline=True)
    reloaded_df = delimited.read_delimited(
        spark,
        export_csv(combined_df, folder),
        combined_df.schema,
        dialect,
        "*.csv",
        split_bytes,
    )
    return reloaded_df.select(
        *combined_df.columns,
        *named_exprs(n_breaks=r"regexp_count(content, r'\r\n|\n|\r')"),
    )


def import_text_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all text files as one row per line, with line numbers."""
    lines = read_lines(
        spark, folder or _restore_archived_files(spark, data_dir, "plain_text", "txt")
    )
    return lines.select(
        *_source_file_columns(folder), F.col("line_no").cast("int"), "line"
    )


def import_json_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load and flatten nested student records from JSON. Malformed files are reported in ``unreadable_files``."""
    files = Folder.open(
        spark,
        folder or _restore_archived_files(spark, data_dir, "json_records", "json"),
    )
    return (
        _quarantine_invalid_rows(
            parse_json_records(files, STUDENT_SCHEMA),
            folder,
            output_dir,
            "unreadable_files",
        )
        .select("*", "home.*")
        .drop("home", "record_no")
    )


def import_json_arrays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load ragged 2D JSON arrays as indices and values. Malformed files are reported in ``unreadable_files``."""
    files = Folder.open(
        spark, folder or _restore_archived_files(spark, data_dir, "json_array", "json")
    )
    cells = parse_json_arrays(files).withColumn("row_no", F.col("row_no").cast("int"))
    return _quarantine_invalid_rows(cells, folder, output_dir, "unreadable_files")


def import_xml_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load film records from XML into one typed table. Malformed files are reported in ``unreadable_files``."""
    files = Folder.open(
        spark, folder or _restore_archived_files(spark, data_dir, "films_xml", "xml")
    )
    # The archive stores decoded text, so restored files are UTF-8 regardless of their declared encoding.
    films = parse_xml_records(
        files,
        "film",
        FILM_SCHEMA,
        {"film_no": "no"},
        encoding=None if folder else "utf-8",
    )
    return _quarantine_invalid_rows(
        films.drop("record_no"), folder, output_dir, "unreadable_files"
    )


def workbook_sheets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the sheets of every workbook, including empty ones. Unreadable workbooks report their error in ``problem``."""
    files = open_workbooks(
        spark,
        folder or _restore_archived_files(spark, data_dir, "race_workbook", "xlsx"),
    )
    return list_sheets(files).select(
        *_source_file_columns(folder), "sheet_no", "sheet_name", "problem"
    )


def import_workbook_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    sheet: int | str | None = None,
    cell_range: str | None = "C1:F6",
    header: bool = True,
    max_rows: int | None = None,
) -> DataFrame:
    """Load the non-empty cells in a range of each workbook's sheets. Corrupt files are reported in ``unreadable_files``."""
    files = open_workbooks(
        spark,
        folder or _restore_archived_files(spark, data_dir, "race_workbook", "xlsx"),
    )
    df = parse_workbooks(files, sheet, cell_range, header, max_rows).drop(
        "dates_from_1904"
    )
    return (
        _quarantine_invalid_rows(df, folder, output_dir, "unreadable_files")
        .select("*", inline("cells"))
        .drop("cells")
    )


def race_team_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Aggregate ranking scores (100 / finishing position) and points per team across all race result workbooks."""
    files = open_workbooks(
        spark,
        folder or _restore_archived_files(spark, data_dir, "race_workbook", "xlsx"),
    )
    records = cells_to_columns(
        parse_workbooks(files, sheet=1), "team string, finish double, points double"
    )
    results = _quarantine_invalid_rows(
        records, folder, output_dir, "unreadable_files"
    ).withColumn("ranking", expr("try_divide(100, finish)"))
    return results.groupBy("team").agg(
        *named_exprs(
            n_results="count(1)",
            n_ranked="count(ranking)",
            ranking_mean="avg(ranking)",
            ranking_min="min(ranking)",
            ranking_max="max(ranking)",
            points_min="min(points)",
            points_max="max(points)",
        )
    )


def export_brand_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_book: int = MOST_ROWS,
) -> DataFrame:
    """Export each brand's listings as Excel files to ``workbooks``, and return the exported data.

    The first six listings of each workbook are written to ``preview``. IDs are written as text to avoid precision loss.
    """
    outputs = Outputs(spark, output_dir)
    cars = read_table(spark, data_dir, "used_cars")
    folder = outputs.path("workbooks")
    schema = SCHEMAS["used_cars"].replace("car_id bigint", "car_id string")
    export_workbooks(
        cars,
        folder,
        ["car_id"],
        by="brand",
        as_text="car_id",
        rows_per_book=rows_per_book,
    )
    outputs.write_table(
        "preview", read_workbook_export(spark, folder, schema, max_rows=6)
    )
    exported_df = read_workbook_export(spark, folder, schema)
    return exported_df.select(
        F.col("car_id").cast("bigint"), "book_no", "row_no", *cars.columns[1:]
    )


def scrape_league_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, table_no: int = 1
) -> DataFrame:
    """Parse league standings from archived HTML pages. Pages missing the table are reported in ``pages_without_table``."""
    pages = spread(
        _read_archived_files(spark, data_dir, "league_html").select(
            "file_id", "file_name", "file_text"
        )
    )
    html_table = extract_nth_table("file_text", table_no)
    Outputs(spark, output_dir).write_table(
        "pages_without_table", pages.where(html_table.isNull()).drop("file_text")
    )
    raw_cols = {
        name: F.col("cells")[index] for index, name in enumerate(LEAGUE_COLUMNS) if name
    }
    typed_cols = [
        (col if name in ("club", "goals") else parse_integer(col)).alias(name)
        for name, col in raw_cols.items()
    ]
    return parse_table_rows(
        pages, html_table, "file_id", width=len(LEAGUE_COLUMNS)
    ).select("file_id", "row_no", *typed_cols)


def table_bundle_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save listings, shoppers and orders as one ``bundle``, reload it, and profile the cardinality of each table."""
    folder = Outputs(spark, output_dir).path("bundle")
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("used_cars", "shoppers", "shop_orders")
    }
    save_bundle(spark, folder, tables)
    loaded_tables = load_bundle(spark, folder)
    return union_with_labels(
        {name: profile_cardinality(df) for name, df in loaded_tables.items()},
        "table_name",
    )
