"""DataFrame reshaping: column selection, pivoting and unpivoting, and matrices in coordinate format."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from statlens.functions.columns import (
    ColumnLike,
    Names,
    column,
    columns,
    finite_or_null,
    names,
    numeric_columns,
    nan_to_null,
)
from statlens.functions.numeric import grid_point


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values. Arrow embeds the data in the plan, so no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def linspace_df(
    spark: SparkSession, start: float, stop: float, num_points: int, name: str = "x"
) -> DataFrame:
    """Generate evenly spaced values from ``start`` to ``stop`` inclusive, with a 0-based ``point_no``."""
    value = grid_point(
        lit(float(start)), lit(float(stop)), "point_no", max(num_points - 1, 1)
    )
    return spark.range(num_points).toDF("point_no").withColumn(name, value)


def stepped(
    spark: SparkSession, start: float, stop: float, step: float, name: str = "x"
) -> DataFrame:
    """Generate values from ``start`` to ``stop`` (exclusive) in increments of ``step``, with a 0-based ``point_no``."""
    num_points = max(math.ceil((stop - start) / step), 0)
    return (
        spark.range(num_points)
        .toDF("point_no")
        .withColumn(name, col("point_no") * step + start)
    )


def select_columns(
    df: DataFrame, *selectors: str | int | slice, drop: bool = False
) -> DataFrame:
    """Select or ``drop`` columns by name, 0-based index or slice."""
    matched_cols = [
        name
        for selector in selectors
        for name in names(
            selector if isinstance(selector, str) else df.columns[selector]
        )
    ]
    return df.select(
        *columns(
            [name for name in df.columns if name not in matched_cols]
            if drop
            else matched_cols
        )
    )


def map_columns(
    df: DataFrame, function: Callable[[Column], Column], among: Names = None
) -> DataFrame:
    """Apply ``function`` to the given columns, defaulting to all numeric columns."""
    return df.withColumns(
        {name: function(column(name)) for name in names(among) or numeric_columns(df)}
    )


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that explodes each input row into several. Values are expressions or literals."""
    return inline(
        array(
            *[
                struct(*[lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def unpivot_numeric(df: DataFrame, among: Names, id_cols: Names = None) -> DataFrame:
    """Unpivot numeric columns into ``(column_name, value)`` rows so that one aggregation covers them all."""
    return df.select(
        *columns(id_cols),
        stack_rows(
            {"column_name": name, "value": finite_or_null(name)}
            for name in names(among)
        ),
    )


def unpivot_as_strings(df: DataFrame, among: Names, id_cols: Names = None) -> DataFrame:
    """Unpivot columns of any type into ``(column_name, level)`` rows, casting each level to string."""
    rows = (
        {"column_name": name, "level": nan_to_null(df, name).cast("string")}
        for name in names(among)
    )
    return df.select(*columns(id_cols), stack_rows(rows))


def unpivot_levels(
    df: DataFrame, id_cols: Names, levels: Mapping[str, str], name: str, value: str
) -> DataFrame:
    """Unpivot wide to long. ``levels`` maps each level to its source column; its order sets the 1-based ``<name>_code``."""
    rows = (
        {name: level, f"{name}_code": code, value: column(source_col)}
        for code, (level, source_col) in enumerate(levels.items(), start=1)
    )
    return df.select(*columns(id_cols), stack_rows(rows))


def _pivot(
    df: DataFrame,
    by: Names,
    pivot_col: str,
    levels: Sequence,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    return df.groupBy(*columns(by)).agg(
        *[agg_func(column(pivot_col) == level).alias(str(level)) for level in levels]
    )


def pivot_mean(
    df: DataFrame, by: Names, pivot_col: str, levels: Sequence, value: str
) -> DataFrame:
    """Pivot to one column of means per level in a single aggregation. Empty cells are null."""
    return _pivot(
        df,
        by,
        pivot_col,
        levels,
        lambda is_level: avg(when(is_level, finite_or_null(value))),
    )


def pivot_sum(
    df: DataFrame, by: Names, pivot_col: str, levels: Sequence, value: str
) -> DataFrame:
    """Pivot to one column of sums per level. Empty cells are 0."""
    return _pivot(
        df,
        by,
        pivot_col,
        levels,
        lambda is_level: coalesce(
            F.sum(when(is_level, nan_to_null(df, value))), lit(0)
        ),
    )


def to_coordinates(
    df: DataFrame, key: Names, vector: ColumnLike, shape: Mapping[str, int]
) -> DataFrame:
    """Reshape each vector to ``shape`` and explode it into ``(*key, *axes, cell)`` rows with 1-based indexes.

    Elements are read in column-major order (the first axis varies fastest). Vectors whose length does not match
    the shape are dropped.
    """
    valid_df = df.where(array_size(column(vector)) == math.prod(shape.values()))
    exploded_df = valid_df.select(
        *columns(key), posexplode(column(vector)).alias("_index", "cell")
    )
    axes, stride = [], 1
    for axis, length in shape.items():
        axes.append(expr(f"int(_index div {stride} % {length} + 1)").alias(axis))
        stride *= length
    return exploded_df.select(*columns(key), *axes, "cell")


def slice_coordinates(cells: DataFrame, **indexes_by_axis: Sequence[int]) -> DataFrame:
    """Filter each named axis to the listed indexes and renumber them from 1 in the order given."""
    for axis, indexes in indexes_by_axis.items():
        new_index = array_position(lit(list(indexes)), column(axis)).cast("int")
        cells = cells.where(column(axis).isin(*indexes)).withColumn(axis, new_index)
    return cells


def transpose_coordinates(cells: DataFrame, axis1: str, axis2: str) -> DataFrame:
    """Swap two axes."""
    return cells.withColumns({axis1: column(axis2), axis2: column(axis1)})
