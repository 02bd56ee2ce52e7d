"""Data cleaning: dropping, nullifying and imputing values, and putting columns on a common scale."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, bround, coalesce, col, desc, when
from pyspark.sql.types import DataType, NumericType, StringType

from statlens.functions.arrays import lookup_by_position
from statlens.functions.columns import (
    Names,
    all_of,
    column,
    columns,
    finite_or_null,
    is_finite,
    is_floating,
    names,
    nan_to_null,
)
from statlens.functions.numeric import band_code
from statlens.functions.parsing import parse_number
from statlens.operators.distribution import Distribution
from statlens.operators.joins import lookup_join
from statlens.operators.sizing import with_totals


def is_complete(df: DataFrame, subset: Names = None) -> Column:
    """Return a condition that is true where no column in ``subset`` (default: all) is null, NaN or infinite."""
    subset = names(subset) or df.columns
    return all_of(
        is_finite(name) if is_floating(df, name) else column(name).isNotNull()
        for name in subset
    )


def drop_missing(df: DataFrame, subset: Names = None) -> DataFrame:
    """Drop rows with a missing value in any column of ``subset`` (default: all columns)."""
    return df.where(is_complete(df, subset))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Invalid values become null; casts to integer types truncate.

    A string is cast to a numeric type only if it is a finite decimal number, optionally surrounded by spaces.
    """

    def cast_column(name: str, data_type: DataType) -> Column:
        if not isinstance(df.schema[name].dataType, StringType) or not isinstance(
            data_type, NumericType
        ):
            return column(name).try_cast(data_type)
        # Try the direct cast first because it preserves precision that a double would lose.
        parsed = parse_number(name)
        return when(
            parsed.isNotNull(),
            coalesce(column(name).try_cast(data_type), parsed.try_cast(data_type)),
        )

    return df.withColumns(
        {name: cast_column(name, DataType.fromDDL(ddl)) for name, ddl in types.items()}
    )


def update_where(
    df: DataFrame, name: str, condition: Column, value: object
) -> DataFrame:
    """Set a column to ``value`` in the rows that match ``condition``."""
    return df.withColumn(name, when(condition, value).otherwise(column(name)))


def null_outside(df: DataFrame, name: str, low: object, high: object) -> DataFrame:
    """Replace values outside the inclusive range ``low`` to ``high`` with null."""
    return df.withColumn(name, when(column(name).between(low, high), column(name)))


def recode_bands(
    df: DataFrame,
    name: str,
    edges: Sequence[float],
    labels: Sequence[str],
    output_col: str,
    closed: str = "right",
) -> DataFrame:
    """Bin a numeric column, adding the bin label as ``output_col`` and its ordinal code as ``<output_col>_code``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("there must be one more label than edges")
    code = band_code(nan_to_null(df, name), edges, closed)
    return df.withColumns(
        {output_col: lookup_by_position(labels, code), f"{output_col}_code": code}
    )


def compute_fill_value(df: DataFrame, name: str, strategy: str) -> DataFrame:
    """Return the column's 'mean', 'rounded_mean', 'median' or 'mode' as a one-column DataFrame of at most one row."""
    if strategy == "mean":
        return df.agg(avg(finite_or_null(name)))
    if strategy == "rounded_mean":
        return df.agg(bround(avg(finite_or_null(name))).cast(df.schema[name].dataType))
    if strategy == "median":
        return Distribution.of(df, name).summary({"median": 0.5}).select("median")
    if strategy == "mode":
        counts = drop_missing(df, name).groupBy(column(name).alias("level")).count()
        return counts.orderBy(desc("count"), "level").limit(1).select("level")
    raise ValueError(f"unknown strategy {strategy!r}")


def impute(
    df: DataFrame, strategies: Mapping[str, str], learn_from: DataFrame | None = None
) -> DataFrame:
    """Impute missing values using a strategy per column (see :func:`compute_fill_value`).

    Fill values are computed from ``learn_from`` if given, otherwise from ``df``.
    """
    source_df = df if learn_from is None else learn_from
    fill_values = {
        name: compute_fill_value(source_df, name, strategy).scalar()
        for name, strategy in strategies.items()
    }
    return df.withColumns(
        {
            name: coalesce(nan_to_null(df, name), fill)
            for name, fill in fill_values.items()
        }
    )


def with_statistics(df: DataFrame, by: Names = None, **statistics: Column) -> DataFrame:
    """Add global or per-group aggregates to every row, without shuffling a whole group into one partition."""
    stats_df = df.groupBy(*columns(by)).agg(
        *[value.alias(name) for name, value in statistics.items()]
    )
    return lookup_join(df, stats_df, by) if names(by) else with_totals(df, stats_df)


def centre(df: DataFrame, name: str, output_col: str, by: Names = None) -> DataFrame:
    """Add a column's deviation from its global or per-group mean as ``output_col``."""
    with_mean_df = with_statistics(df, by, _mean=avg(finite_or_null(name)))
    return with_mean_df.withColumn(
        output_col, finite_or_null(name) - col("_mean")
    ).drop("_mean")
