"""Order-dependent operations: row slicing, running totals, positional joins and ordered string concatenation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from statlens.functions.columns import Names, column, columns
from statlens.operators.ordering import (
    OrderBy,
    SlicedTable,
    group_sum,
    with_window_measures,
    lag_value,
    row_number,
    running_sum,
    sort_key,
    with_row_number,
)

_BYTES_PER_CHUNK = 64 * 2**20


def running_total(
    df: DataFrame, value: str, order_by: OrderBy, by: Names = None
) -> DataFrame:
    """Add a 1-based ``step_no``, the ``running_total`` of ``value`` and its ``difference`` from the previous row."""
    measures = {
        "step_no": row_number(),
        "running_total": running_sum(value),
        "_before": lag_value(value),
    }
    windowed_df = with_window_measures(df, order_by, by, **measures)
    return windowed_df.withColumn("difference", column(value) - col("_before")).drop(
        "_before"
    )


def positions(first: int = 1, last: int = -1, step: int = 1) -> Column:
    """Build a predicate for every ``step``-th row from ``first`` to ``last`` inclusive (1-based; -1 is the last row)."""
    start, end = (
        lit(bound) if bound >= 0 else col("n_rows") + (bound + 1)
        for bound in (first, last)
    )
    return col("position").between(start, end) & ((col("position") - start) % step == 0)


def between_labels(
    df: DataFrame, order_by: OrderBy, label_col: str, label_a: object, label_b: object
) -> Column:
    """Build a predicate for the inclusive range of rows between two labels, which may be given in either order."""
    key = sort_key(df, order_by)
    bounds = (
        df.where(column(label_col).isin(label_a, label_b))
        .agg(array(F.min(key), F.max(key)))
        .scalar()
    )
    return key.between(bounds[0], bounds[1])


def select_rows(
    df: DataFrame, order_by: OrderBy, selections: Mapping[str, Column]
) -> DataFrame:
    """Return the rows matching each named predicate, with their ``position``. Row numbers are computed only once."""
    numbered_df = with_window_measures(
        df, order_by, position=row_number(), n_rows=group_sum(lit(1))
    )
    tagged_df = numbered_df.withColumn(
        "selection",
        array(*[when(predicate, name) for name, predicate in selections.items()]),
    )
    return (
        tagged_df.withColumn("selection", explode("selection"))
        .where("selection IS NOT NULL")
        .drop("n_rows")
    )


def bind_columns(
    left: DataFrame,
    left_order: OrderBy,
    right: DataFrame,
    right_order: OrderBy,
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames on row ``position``. 'inner' truncates to the shorter one; 'outer' pads it with nulls."""
    return with_row_number(left, left_order).join(
        with_row_number(right, right_order), "position", how
    )


def concat_history_chunks(
    df: DataFrame, text_col: str, order_by: OrderBy, by: Names, separator: str
) -> DataFrame:
    """Concatenate each group's strings in order as ``(piece, n, history)``, splitting large groups into chunks.

    A chunk holds at most one task's data, so this also supports groups whose history would not fit in one value.
    Rows are deduplicated on sort key and text, and null strings are skipped.
    """
    non_null_df = df.where(column(text_col).isNotNull())
    row_count, total_bytes = non_null_df.agg(
        count("*"), F.sum(octet_length(column(text_col)))
    ).first()
    sliced_df = SlicedTable.of(
        non_null_df,
        order_by,
        by,
        row_count,
        fewest=(total_bytes or 0) // _BYTES_PER_CHUNK,
    ).df
    entry = struct(sort_key(df, order_by), column(text_col).alias("text"))
    chunks_df = sliced_df.groupBy(*columns(by), col("_slice").alias("piece")).agg(
        sort_array(collect_set(entry)).alias("entries")
    )
    return chunks_df.select(
        *columns(by),
        "piece",
        size("entries").alias("n"),
        array_join("entries.text", separator).alias("history"),
    )


def concat_history(
    df: DataFrame, text_col: str, order_by: OrderBy, by: Names, separator: str
) -> DataFrame:
    """Concatenate each group's strings in order. Only :func:`concat_history_chunks` output is merged in one task."""
    sorted_chunks = sort_array(collect_list(struct("piece", "history")))["history"]
    grouped_chunks = concat_history_chunks(
        df, text_col, order_by, by, separator
    ).groupBy(*columns(by))
    return grouped_chunks.agg(
        F.sum("n").alias("n"), array_join(sorted_chunks, separator).alias("history")
    )
