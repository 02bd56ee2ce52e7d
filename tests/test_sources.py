"""Tests for folder readers, CSV exports and table bundles."""

from datetime import datetime
from itertools import product

import pytest

from statlens.operators.reshape import create_local_df
from statlens.plans import imports
from statlens.sources import versions
from statlens.sources.bundles import load_bundle, save_bundle
from statlens.sources.csv_export import export_csv, read_export
from statlens.sources.delimited import SEMICOLON_DIALECT, read_delimited
from statlens.sources.folders import Folder, read_files, read_lines, restore_files
from statlens.sources.json_files import parse_json_arrays, parse_json_records
from statlens.sources.workbooks import list_sheets
from tests.support import assert_rows, collect_rows
from tests.workbook_maker import workbook


@pytest.mark.parametrize("lone_cr", [True, False])
def test_split_read_preserves_line_numbers(spark, tmp_path, lone_cr):
    line_endings = ["\n", "\r\n", "\r"]
    (tmp_path / "sub folder").mkdir()
    (tmp_path / "sub folder" / "long.txt").write_bytes(
        "".join(f"Zeile {n} ä{line_endings[n % 3]}" for n in range(2999)).encode()
    )
    (tmp_path / "short.txt").write_text("only line")
    unsplit_rows = collect_rows(read_lines(spark, str(tmp_path), lone_cr=lone_cr))
    assert len(unsplit_rows) == (3000 if lone_cr else 2001)
    assert_rows(
        read_lines(spark, str(tmp_path), lone_cr=lone_cr, split_bytes=100), unsplit_rows
    )


@pytest.mark.parametrize("lone_cr", [True, False])
def test_split_and_unsplit_reads_agree_on_boms_and_trailing_newlines(
    spark, tmp_path, lone_cr
):
    endings = ["", "\n", "\r", "\r\n", "\r\r", "\n\r", "\r\r\n"]
    for index, parts in enumerate(
        product(["", "\ufeff", "\ufeff\ufeff", "\ufeff\n", "\r"], ["ab\r\nä"], endings)
    ):
        (tmp_path / f"{index}.txt").write_bytes("".join(parts).encode())
    unsplit_rows = collect_rows(read_lines(spark, str(tmp_path), lone_cr=lone_cr))
    assert {"\ufeffab", "ä" if lone_cr else "ä\r"} <= {
        line for *_, line in unsplit_rows
    }
    assert_rows(
        read_lines(spark, str(tmp_path), lone_cr=lone_cr, split_bytes=1), unsplit_rows
    )


def test_loads_all_records_from_140_mib_json_array(spark, tmp_path):
    with open(tmp_path / "large.json", "w") as file:
        file.writelines(
            f'{"," if n else "["}{{"no": {n}, "note": "{"x" * 1030}"}}'
            for n in range(140_000)
        )
        file.write("]")
    records_df = parse_json_records(Folder.open(spark, str(tmp_path)), "no int")
    assert_rows(
        records_df.selectExpr("count(DISTINCT no)", "count(problem)"), [(140_000, 0)]
    )


def test_json_parsing_accepts_duplicate_keys_and_rejects_trailing_text(spark):
    def create_files_df(*texts):
        rows = [(str(index), text.encode()) for index, text in enumerate(texts)]
        return create_local_df(spark, rows, "path string, content binary")

    valid_df = create_files_df(
        '[{"no": 1, "no": 2, "x": 1, "x": 2}] \n',
        f'[{{"no": {"9" * 5000}, "s": "\\ud800"}}]',
    )
    assert_rows(
        parse_json_records(valid_df, "no int, s string"),
        [("0", None, 1, 2, None), ("1", None, 1, None, "?")],
    )
    malformed_df = create_files_df(
        '[[1, 2]], "end of file"] junk', "[[1]] []", "[[1]],", "[] x", ""
    )
    assert_rows(
        parse_json_arrays(malformed_df).selectExpr("problem IS NULL", "cell"),
        [(False, None)] * 5,
    )


def test_import_from_custom_folder_includes_source_path(spark, tmp_path):
    (tmp_path / "march cars.csv").write_text("header\nvelmora,90,100,3,aged,50\n")
    (row,) = imports.import_car_csv(spark, "unused", folder=str(tmp_path)).collect()
    assert (
        row.path.endswith("/march%20cars.csv")
        and row.file_id is None
        and row.price == 100
    )


def test_read_delimited_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Größe;big;share.of;ok;name;none\n1;3000000000;1;TRUE;7;NA\nNA;2;0,5;false;x;\n",
        "utf-8",
    )
    df = read_delimited(spark, str(tmp_path), dialect=SEMICOLON_DIALECT).drop(
        "path", "line_no", "line", "misfits"
    )
    assert df.dtypes[1:] == [
        ("Größe", "int"),
        ("big", "bigint"),
        ("share.of", "double"),
        ("ok", "boolean"),
        ("name", "string"),
        ("none", "string"),
    ]
    assert_rows(
        df,
        [
            (None, 1, 3_000_000_000, 1.0, True, "7", None),
            (None, None, 2, 0.5, False, "x", None),
        ],
    )


def test_restore_files_round_trips_and_rejects_path_traversal(spark, tmp_path):
    folder = str(tmp_path / "in box")
    workbook_bytes = workbook({"b": [], "a": []})
    restore_files(
        create_local_df(
            spark,
            [("x y/book.xlsx", workbook_bytes), ("no content", None)],
            "name string, content binary",
        ),
        folder,
    )
    files_df = read_files(spark, folder)
    assert_rows(files_df.select("content"), [(workbook_bytes,), (b"",)])
    assert_rows(
        list_sheets(files_df).selectExpr("problem IS NULL", "sheet_no", "sheet_name"),
        [(True, 1, "b"), (True, 2, "a"), (False, None, None)],
    )
    with pytest.raises(Exception, match="outside the folder"):
        restore_files(
            create_local_df(
                spark, [("../escaped", b"x")], "name string, content binary"
            ),
            folder,
        )


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (' a,"b"\r\n', 1e-300, [0.1, None], datetime(2024, 3, 31, 2, 30, 0, 7)),
        ("", None, [], None),
        ("\\", -0.5, None, None),
    ]
    df = create_local_df(
        spark, rows, "`the text` string, x double, xs array<double>, at timestamp_ntz"
    )
    export_csv(spark.range(5), str(tmp_path))
    export_csv(df, str(tmp_path))
    assert read_export(spark, str(tmp_path)).dtypes == df.dtypes
    assert_rows(read_export(spark, str(tmp_path)), rows, absolute=0)


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('", \\\r\n\0\ufeff#a', repeat=length)
    ]
    rows = list(enumerate(texts))
    export_csv(create_local_df(spark, rows, "id int, text string"), str(tmp_path))
    assert_rows(read_export(spark, str(tmp_path)), rows)


def test_bundle_overwrite_is_atomic(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_bundle(spark, folder)
    save_bundle(spark, folder, {"old": spark.range(1), "kept": spark.range(2)})
    save_bundle(spark, folder, {"kept": spark.range(3), "new/ü": spark.range(0)})
    with pytest.raises(OSError), versions.new_version(spark, folder) as path:
        spark.range(9).write.parquet(f"{path}/table_1")
        raise OSError("the machine went away")
    assert {name: df.count() for name, df in load_bundle(spark, folder).items()} == {
        "kept": 3,
        "new/ü": 0,
    }
