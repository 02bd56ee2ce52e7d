"""Grouped aggregations over multiple columns, and sums of amounts stored as strings."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    when,
)

from statlens.functions.columns import (
    Names,
    column,
    columns,
    named_exprs,
    names,
    numeric_columns,
    nan_to_null,
)
from statlens.functions.numeric import snap_to_zero
from statlens.functions.parsing import parse_number
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import Descending, sort_key
from statlens.operators.sizing import materialize, with_totals

ColumnSelector = Callable[[DataFrame], list[str]]


def all_columns(df: DataFrame) -> list[str]:
    """Select every column for :func:`aggregate_across`."""
    return df.columns


def aggregate_across(
    df: DataFrame,
    agg_funcs: Mapping[str, Callable[[Column], Column]],
    cols: Names | ColumnSelector = numeric_columns,
    by: Names = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the row count ``n`` and each aggregate of each selected column, named ``<column>_<function>``.

    ``cols`` is a list of names, ``numeric_columns`` or ``all_columns``. Missing values are skipped.
    """
    selected_cols = [
        name
        for name in (cols(df) if callable(cols) else names(cols))
        if name not in names(by)
    ]
    return df.groupBy(*columns(by)).agg(
        count("*").alias("n"),
        *[
            func(nan_to_null(df, name)).alias(f"{name}_{suffix}")
            for name in selected_cols
            for suffix, func in agg_funcs.items()
        ],
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def label_of_extreme(
    df: DataFrame, label_col: str, value_col: str, *, greatest: bool
) -> Column:
    """Build an aggregate for the label of the row with the minimum or maximum value. Ties go to the smallest label."""
    key = sort_key(df, [Descending(value_col) if greatest else value_col, label_col])
    return min_by(column(label_col), when(nan_to_null(df, value_col).isNotNull(), key))


def missing_counts(df: DataFrame, cols: Names = None, by: Names = None) -> DataFrame:
    """Count missing values per column in a single aggregation, as ``(column_name, n, n_missing)`` rows."""
    cols = names(cols) or [name for name in df.columns if name not in names(by)]
    null_counts = [count_if(nan_to_null(df, name).isNull()) for name in cols]
    counts_df = df.groupBy(*columns(by)).agg(
        count("*").alias("n"), array(*null_counts).alias("n_missing")
    )
    unpivoted_df = counts_df.withColumn("column_name", lit(cols))
    unpivoted_df = unpivoted_df.select(
        *columns(by), "n", inline(arrays_zip("column_name", "n_missing"))
    )
    return unpivoted_df.select(*columns(by), "column_name", "n", "n_missing")


def sum_valid(df: DataFrame, text_col: str, by: Names = None) -> DataFrame:
    """Sum the parseable amounts in a string column and count the invalid ones per group, adding the overall total."""
    sums_df = (
        df.withColumn("_amount", parse_number(text_col))
        .groupBy(*columns(by))
        .agg(
            *named_exprs(
                n_valid="count(_amount)",
                n_invalid="count_if(_amount IS NULL)",
                total="coalesce(sum(_amount), 0)",
            )
        )
    )
    sums_df = materialize(sums_df).df
    return with_totals(sums_df, sums_df.agg(F.sum("total").alias("overall_total")))


def sum_until_invalid(
    df: DataFrame, text_col: str, order_col: str, by: Names = None
) -> DataFrame:
    """Sum each group's amounts in ``order_col`` order, stopping before the first one that fails to parse.

    The cutoff is computed as a minimum, which supports partial aggregation, so no group needs sorting. ``stopped_at``
    and ``stopped_text`` describe the first invalid row.
    """
    amounts_df = df.select(
        *columns(by),
        column(order_col).alias("_step"),
        column(text_col).alias("_text"),
        parse_number(text_col).alias("_amount"),
    )
    first_invalid_df = (
        amounts_df.where("_amount IS NULL")
        .groupBy(*columns(by))
        .agg(*named_exprs(stopped_at="min(_step)", stopped_text="min_by(_text, _step)"))
    )
    before_cutoff = "stopped_at IS NULL OR _step < stopped_at"
    grouped_amounts = lookup_join(
        amounts_df.drop("_text"), first_invalid_df, by, "left"
    ).groupBy(*columns(by), "stopped_at", "stopped_text")
    return grouped_amounts.agg(
        *named_exprs(
            n="count(1)",
            n_processed=f"count_if({before_cutoff})",
            total=f"sum(if({before_cutoff}, _amount, 0))",
        )
    ).withColumns(
        {"total": snap_to_zero("total"), "completed": col("stopped_at").isNull()}
    )
