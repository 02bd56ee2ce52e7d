"""Tests for exporting a DataFrame to single text files using a distributed sort."""

from pyspark.sql.functions import expr

from statlens.sources import text_export
from statlens.sources.text_export import TextFileLayout, write_text_files
from tests.support import measure_shuffle_metrics


def test_files_are_globally_sorted_with_bounded_rows_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_export, "_ROWS_PER_STRETCH", 250)
    df = spark.range(3000).selectExpr("id * 7 % 3000 AS key")
    text_exprs = {
        "all": expr("concat(key, 'ä\r')"),
        "even": expr("if(key % 2 = 0, concat(key, ' '), NULL)"),
    }
    layouts = {
        "all.txt": TextFileLayout("[", "all", "]"),
        "even.txt": TextFileLayout("", "even"),
    }
    _, rows_per_task = measure_shuffle_metrics(
        spark, lambda: write_text_files(df, str(tmp_path), ["key"], text_exprs, layouts)
    )
    assert (tmp_path / "all.txt").read_bytes().decode() == "[" + "".join(
        f"{key}ä\r" for key in range(3000)
    ) + "]"
    assert (tmp_path / "even.txt").read_text() == "".join(
        f"{key} " for key in range(0, 3000, 2)
    )
    assert rows_per_task <= 250
