"""CSV exports that round-trip with their original schema."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from statlens.functions.columns import column
from statlens.sources.versions import (
    get_latest_version,
    new_version,
    read_text,
    write_text,
)

_CSV_OPTIONS = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]


def export_csv(df: DataFrame, folder: str) -> str:
    """Write a DataFrame as CSV, replacing the folder's previous export, and return the output path.

    Files use a header row, comma separators, decimal points and ``NA`` for null, so the literal string ``NA`` is read
    back as null. Nested columns are serialized as JSON.
    """
    flat_df = df.withColumns(
        {
            field.name: to_json(column(field.name))
            for field in _get_nested_fields(df.schema)
        }
    )
    with new_version(df.sparkSession, folder) as path:
        flat_df.write.options(**_CSV_OPTIONS).csv(path)
        write_text(df.sparkSession, f"{path}/_schema.json", df.schema.json())
    return path


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest export in a folder, restoring its original column types."""
    path = get_latest_version(spark, folder)
    schema = StructType.fromJson(json.loads(read_text(spark, f"{path}/_schema.json")))
    nested_fields = _get_nested_fields(schema)
    flat_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested_fields else field
            for field in schema
        ]
    )
    flat_df = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path, flat_schema
    )
    return flat_df.withColumns(
        {
            field.name: from_json(column(field.name), field.dataType)
            for field in nested_fields
        }
    )
