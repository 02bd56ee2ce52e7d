"""Reader for delimited text files with a header. Malformed records are flagged and do not fail the load."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    desc,
    get,
    length,
    lit,
    nullifzero,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from statlens.functions.columns import column, columns
from statlens.functions.parsing import parse_as
from statlens.sources.folders import SPLIT_BYTES, read_lines

BROKEN_QUOTING = "broken quoting"
WRONG_FIELD_COUNT = "wrong number of fields"
TYPE_MISMATCH = "value does not fit its type"

_CANDIDATE_TYPES = (BooleanType(), IntegerType(), LongType(), DoubleType())


@dataclass(frozen=True)
class Dialect:
    """Format options for delimited files. Fields may be double-quoted, with embedded quotes escaped by doubling.

    Quoted fields may span lines only when ``multiline`` is set. A quote inside an unquoted field, such as an inch
    mark, does not start a quoted section, so it invalidates only its own record.
    """

    separator: str = ","
    decimal: str = "."
    missing: tuple[str, ...] = ("NA", "")
    multiline: bool = False

    def split(self, line: Column) -> Column:
        """Split a line into raw fields, preserving quotes. Return null if the quoting is malformed."""
        separator = re.escape(self.separator)
        field_pattern = f'"(?:[^"]++|"")*+"|[^"{separator}]*+'
        terminated_line = concat(line, lit(self.separator))
        quoted_fields = when(
            terminated_line.rlike(rf"\A(?:(?:{field_pattern}){separator})*+\z"),
            regexp_extract_all(terminated_line, lit(f"({field_pattern}){separator}")),
        )
        return when(line.contains('"'), quoted_fields).otherwise(
            F.split(line, separator)
        )

    def text(self, field: Column) -> Column:
        """Return a field's unquoted value, or null if it is a missing-value marker."""
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        content = when(field.startswith('"'), unquoted).otherwise(field)
        return when(~content.isin(*self.missing), content)


COMMA_DIALECT = Dialect()
SEMICOLON_DIALECT = Dialect(separator=";", decimal=",")


def _extract_data_fields(
    lines_df: DataFrame, dialect: Dialect, num_fields: int
) -> DataFrame:
    data_df = lines_df.where("line_no > 1 AND line != ''").withColumn(
        "_fields", dialect.split(col("line"))
    )
    return data_df.withColumns(
        {
            f"_text_{index}": dialect.text(get("_fields", index))
            for index in range(num_fields)
        }
    )


def infer_schema(lines_df: DataFrame, dialect: Dialect = COMMA_DIALECT) -> StructType:
    """Infer a schema using the most common header for names and the narrowest type that fits each column's values."""
    headers_df = (
        lines_df.where("line_no = 1")
        .groupBy("line")
        .count()
        .orderBy(desc("count"), "line")
    )
    header_fields = transform(
        dialect.split(col("line")), lambda field: dialect.text(field)
    )
    header = headers_df.limit(1).select(header_fields).first()
    if header is None or header[0] is None:
        raise ValueError("no readable header to infer the columns from")
    names = [name or f"column_{index}" for index, name in enumerate(header[0], start=1)]

    def check_candidate_types(col_name: str) -> Column:
        non_null_count = nullifzero(count(col_name))
        return array(
            *[
                count(parse_as(col_name, dtype, dialect.decimal)) == non_null_count
                for dtype in _CANDIDATE_TYPES
            ]
        )

    data_df = _extract_data_fields(lines_df, dialect, len(names)).where(
        array_size("_fields") == len(names)
    )
    type_matches = data_df.agg(
        *[check_candidate_types(f"_text_{index}") for index in range(len(names))]
    ).first()
    dtypes = [
        next(compress(_CANDIDATE_TYPES, matches), StringType())
        for matches in type_matches
    ]
    return StructType([StructField(name, dtype) for name, dtype in zip(names, dtypes)])


def parse_delimited(
    lines_df: DataFrame,
    schema: StructType | str | None = None,
    dialect: Dialect = COMMA_DIALECT,
) -> DataFrame:
    """Parse a ``(path, line_no, line)`` DataFrame into typed columns using a declared or inferred schema.

    Each non-empty line after the header produces one row. Missing fields and unparseable values become null.
    ``problem`` holds the line's parse error, if any, and ``misfits`` lists the columns with type mismatches. Spark's
    CSV reader would silently repair or skip some of these errors.
    """
    schema = infer_schema(lines_df, dialect) if schema is None else schema
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_cols = {field.name: col(f"_text_{index}") for index, field in enumerate(schema)}
    typed_df = _extract_data_fields(lines_df, dialect, len(schema)).withColumns(
        {
            field.name: parse_as(raw_cols[field.name], field.dataType, dialect.decimal)
            for field in schema
        }
    )
    mismatched_names = concat_ws(
        ", ",
        *[
            when(raw_col.isNotNull() & column(name).isNull(), name)
            for name, raw_col in raw_cols.items()
        ],
    )
    parse_error = (
        when(col("_fields").isNull(), BROKEN_QUOTING)
        .when(size("_fields") != len(schema), WRONG_FIELD_COUNT)
        .when(col("misfits") != "", TYPE_MISMATCH)
    )
    return typed_df.withColumn("misfits", mismatched_names).select(
        "path",
        "line_no",
        "line",
        parse_error.alias("problem"),
        "misfits",
        *columns(schema.names),
    )


def read_delimited(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    dialect: Dialect = COMMA_DIALECT,
    pattern: str = "*",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all files under a folder with :func:`parse_delimited`. A multiline record counts once in ``line_no``.

    Files larger than ``split_bytes`` are read in byte ranges. Quoted fields that cross a range boundary stay intact.
    """
    separator = dialect.separator if dialect.multiline else None
    lines_df = read_lines(
        spark,
        folder,
        pattern,
        lone_cr=False,
        field_separator=separator,
        split_bytes=split_bytes,
    )
    return parse_delimited(lines_df, schema, dialect)
