"""Reader for data dumps that share a schema but arrive as JSON, XML or JSON Lines files of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from statlens.operators.sets import union_with_labels
from statlens.sources.folders import SPLIT_BYTES, Folder, read_lines
from statlens.sources.json_files import parse_json_records
from statlens.sources.xml_files import parse_xml_records


def parse_json_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each non-empty line of a ``(path, line_no, line)`` DataFrame with Spark's built-in JSON parser.

    ``record_no`` is the line number. ``problem`` is set for lines that are not objects matching the declared schema.
    """
    record = from_json(
        "line",
        f"{schema}, _unreadable string",
        {"columnNameOfCorruptRecord": "_unreadable"},
    )
    parsed_df = lines_df.where("line != ''").withColumn("record", record)
    error_expr = "if(record._unreadable IS NULL, NULL, 'not an object of the declared schema') AS problem"
    return parsed_df.selectExpr(
        "path", error_expr, "line_no AS record_no", "record.*"
    ).drop("_unreadable")


def read_dumps(
    spark: SparkSession,
    folder: str,
    schema: str,
    tag: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all dumps under a folder as (dump, path, problem, record_no) plus the declared, possibly nested, fields.

    ``dump`` is 'json' for ``*.json`` files with one array of objects, 'xml' for ``*.xml`` files with one ``tag``
    element per record, and 'lines' for ``*.jsonl`` files with one object per line. Strings are not trimmed. Files
    larger than ``split_bytes`` are read in byte ranges. A truncated array or document produces only a single row with
    ``problem`` set.
    """
    dfs_by_format = {
        "json": parse_json_records(
            Folder.open(spark, folder, "*.json", split_bytes), schema
        ),
        "xml": parse_xml_records(
            Folder.open(spark, folder, "*.xml", split_bytes), tag, schema, trim=False
        ),
        "lines": parse_json_lines(
            read_lines(spark, folder, "*.jsonl", split_bytes=split_bytes), schema
        ),
    }
    return union_with_labels(dfs_by_format, "dump")
