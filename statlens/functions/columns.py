"""Helpers for column names, type checks and missing numeric values."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DoubleType, FloatType, NumericType

ColumnLike = Column | str
Names = str | Sequence[str] | None


class ColumnTypeError(TypeError):
    """Raised when an operator expects a numeric column but gets a categorical one, or vice versa."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Dots, spaces and backticks are treated as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnLike) -> Column:
    """Convert a literal column name to a Column. Column expressions are returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def names(value: Names) -> list[str]:
    """Normalize ``None``, a single name or a sequence of names to a list."""
    return [value] if isinstance(value, str) else list(value or ())


def columns(value: Names) -> list[Column]:
    """Convert literal column names to a list of Columns."""
    return [column(name) for name in names(value)]


def named_exprs(**exprs: str) -> list[Column]:
    """Build columns from SQL expressions, each aliased to its keyword."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def is_finite(*values: ColumnLike) -> Column:
    """Return true where none of the values is null, NaN or infinite. Spark orders NaN above infinity."""
    return all_of(F.abs(column(value).cast("double")) < math.inf for value in values)


def finite_or_null(value: ColumnLike) -> Column:
    """Cast a value to double, replacing NaN and infinities with null."""
    number = column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def is_numeric(df: DataFrame, name: str) -> bool:
    """Return whether a column has a numeric type. Booleans are treated as categorical."""
    return isinstance(df.schema[name].dataType, NumericType)


def is_floating(df: DataFrame, name: str) -> bool:
    """Return whether a column has a floating-point type and can therefore hold NaN."""
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN and infinities with null in a floating-point column. Other types are returned unchanged."""
    return (
        when(is_finite(name), column(name)) if is_floating(df, name) else column(name)
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return [name for name in df.columns if is_numeric(df, name)]


def require_numeric(df: DataFrame, *col_names: str) -> None:
    """Raise :class:`ColumnTypeError` unless all the given columns are numeric."""
    invalid_cols = [name for name in col_names if not is_numeric(df, name)]
    if invalid_cols:
        raise ColumnTypeError(f"not numeric: {', '.join(invalid_cols)}")


def require_categorical(df: DataFrame, *col_names: str) -> None:
    """Raise :class:`ColumnTypeError` if any of the given columns is numeric."""
    invalid_cols = [name for name in col_names if is_numeric(df, name)]
    if invalid_cols:
        raise ColumnTypeError(f"not categorical: {', '.join(invalid_cols)}")
