"""Row numbers, running totals and lags over tables and groups of any size.

A plain window function sends a whole group to one task. :func:`with_window_measures` instead range-partitions the
table into slices of roughly equal size, evaluates the window within each slice, and combines the result with a small
carry value aggregated from the group's slices.

Throughout this module, missing values (null and NaN) sort last in both ascending and descending order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    lag,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from statlens.functions.columns import ColumnLike, Names, column, columns, names, quoted
from statlens.operators.joins import null_safe_join
from statlens.operators.sizing import SizedTable
from statlens.session import SMALL_TABLE_ROWS, get_setting, get_shuffle_partitions

_MAX_ROWS_PER_SLICE = 4_000_000
_SLICES_PER_SMALL_TABLE = 64
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 48

# Convert dates and timestamps to integers so they can be negated and serialized to JSON losslessly.
_TIME_TO_NUMERIC_SQL = {
    DateType(): "unix_date({})",
    TimestampType(): "unix_micros({})",
    TimestampNTZType(): "(({} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND)",
}


@dataclass(frozen=True)
class Descending:
    """Marks a column of an ``order_by`` list as descending."""

    name: str


OrderBy = Sequence[str | Descending]


def _ascending_sql(df: DataFrame, term: str | Descending) -> str:
    """Return a SQL expression that, sorted ascending, gives the order specified by ``term``."""
    name = term if isinstance(term, str) else term.name
    data_type = df.schema[name].dataType
    value_sql = quoted(name)
    if isinstance(data_type, (FloatType, DoubleType)):
        value_sql = f"nanvl({value_sql}, NULL)"
    if data_type in _TIME_TO_NUMERIC_SQL:
        data_type, value_sql = LongType(), _TIME_TO_NUMERIC_SQL[data_type].format(
            value_sql
        )
    if isinstance(term, str):
        return value_sql
    if isinstance(data_type, IntegralType):
        return f"~{value_sql}"
    if isinstance(data_type, NumericType):
        return f"-{value_sql}"
    if isinstance(data_type, BooleanType):
        return f"(NOT {value_sql})"
    if isinstance(data_type, (StringType, BinaryType)):
        # Complement the bytes and append a terminator so that a prefix sorts after every string that extends it.
        return f"concat(translate(hex({value_sql}), '0123456789ABCDEF', 'FEDCBA9876543210'), 'G')"
    raise TypeError(f"cannot order descending by {name}: {data_type.simpleString()}")


def sort_columns(df: DataFrame, order_by: OrderBy) -> list[Column]:
    """Convert ``order_by`` to sort expressions for ``orderBy``."""
    return [F.expr(_ascending_sql(df, term)).asc_nulls_last() for term in order_by]


def sort_key(df: DataFrame, order_by: OrderBy) -> Column:
    """Convert ``order_by`` to a single struct that can be compared, or passed to ``min`` and ``max``."""
    sort_exprs = [_ascending_sql(df, term) for term in order_by]
    fields = [
        f"({expr}) IS NULL AS missing_{i}, {expr} AS value_{i}"
        for i, expr in enumerate(sort_exprs)
    ]
    return F.expr(f"struct({', '.join(fields)})")


@dataclass(frozen=True)
class SlicedTable:
    """A table split by group and sort key into ranges of roughly equal size, numbered from 0 in ``_slice``.

    ``may_cross`` is true for every row of a group that spans multiple slices. It flags at most one group per slice
    boundary.
    """

    df: DataFrame
    count: int
    may_cross: Column

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: OrderBy,
        by: Names,
        row_count: int,
        fewest: int = 2,
    ) -> SlicedTable:
        """Assign rows to slices, using range boundaries computed from a bounded sample of the sort keys.

        Once the boundaries are fixed, a row's slice depends only on the row itself, so failed tasks are safe to
        retry. Poor boundaries can cause skew but never affect correctness.
        """
        target_slices = max(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(row_count / _MAX_ROWS_PER_SLICE),
        )
        max_useful_slices = row_count // max(
            get_setting(df.sparkSession, SMALL_TABLE_ROWS) // _SLICES_PER_SMALL_TABLE, 1
        )
        num_slices = min(
            max(min(target_slices, max_useful_slices), fewest, 2), _MAX_SLICES
        )
        key = sort_key(df, [*names(by), *order_by])
        group_hash = xxhash64(sort_key(df, names(by)))
        sample_df = df.select(key.alias("key"), group_hash.alias("group"))
        sample_df = sample_df.sample(
            min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
        )
        boundaries_sql = f"transform(sequence(1, {num_slices - 1}), i -> get(probes, int(bigint(i) * size(probes) div {num_slices})))"
        boundaries_json, boundary_groups = (
            sample_df.agg(
                F.expr("sort_array(collect_list(struct(key, group))) AS probes")
            )
            .selectExpr(f"array_compact({boundaries_sql}) AS borders")
            .selectExpr("to_json(borders.key)", "array_distinct(borders.group)")
            .first()
        )
        # Pass the boundaries as one JSON string so they are a single literal in the plan, however many there are.
        boundaries = from_json(
            lit(boundaries_json),
            ArrayType(sample_df.schema["key"].dataType),
            {"mode": "FAILFAST"},
        )

        # Binary search, unrolled into one projection per step so that it compiles to straight-line code.
        sliced_df = df.withColumns({"_key": key, "_slice": lit(0)})
        for stride in [
            1 << power for power in reversed(range((num_slices - 1).bit_length()))
        ]:
            is_past_boundary = try_element_at(
                boundaries, F.expr(f"_slice + {stride}")
            ) < col("_key")
            sliced_df = sliced_df.withColumn(
                "_slice", col("_slice") + when(is_past_boundary, stride).otherwise(0)
            )
        may_cross = (
            group_hash.isin(boundary_groups)
            if names(by) and boundary_groups
            else lit(not names(by))
        )
        return cls(sliced_df.drop("_key"), num_slices, may_cross)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into steps that can be evaluated slice by slice."""

    within: Callable[
        [WindowSpec], Column
    ]  # window expression over the rows of one slice
    summary: Callable[[Column], Column]  # aggregates a slice, given the sort key
    carry: Callable[
        [Column, WindowSpec], Column
    ]  # window expression over a group's slice summaries
    combine: Callable[
        [Column, Column], Column
    ]  # merges `within` with `carry`, which may be null


def _cumulative_frame(window: WindowSpec, end: int = 0) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return WindowMeasure(
        lambda window: F.row_number().over(window).cast("long"),
        lambda _: F.count("*"),
        lambda slice_counts, window: F.sum(slice_counts).over(
            _cumulative_frame(window, -1)
        ),
        _null_safe_add,
    )


def running_sum(value: ColumnLike) -> WindowMeasure:
    """Return a measure for the cumulative sum, including the current row."""
    sum_expr = F.sum(column(value))
    return WindowMeasure(
        lambda window: sum_expr.over(_cumulative_frame(window)),
        lambda _: sum_expr,
        lambda slice_sums, window: F.sum(slice_sums).over(
            _cumulative_frame(window, -1)
        ),
        _null_safe_add,
    )


def running_max(value: ColumnLike) -> WindowMeasure:
    """Return a measure for the cumulative maximum, including the current row."""
    max_expr = F.max(column(value))
    return WindowMeasure(
        lambda window: max_expr.over(_cumulative_frame(window)),
        lambda _: max_expr,
        lambda slice_maxima, window: F.max(slice_maxima).over(
            _cumulative_frame(window, -1)
        ),
        greatest,
    )


def group_sum(value: ColumnLike) -> WindowMeasure:
    """Return a measure for the sum over the row's entire group."""
    sum_expr = F.sum(column(value))
    return WindowMeasure(
        lambda window: sum_expr.over(_unbounded_frame(window)),
        lambda _: sum_expr,
        lambda slice_sums, window: F.sum(slice_sums).over(_unbounded_frame(window)),
        lambda own, carried: coalesce(carried, own),
    )


def lag_value(value: ColumnLike) -> WindowMeasure:
    """Return a measure for the previous row's value, which is null for the first row of a group."""
    value_struct = struct(column(value).alias("value"))
    return WindowMeasure(
        lambda window: lag(value_struct).over(window),
        lambda key: max_by(value_struct, key),
        lambda last_values, window: lag(last_values).over(window),
        lambda own, carried: coalesce(own, carried)["value"],
    )


def with_window_measures(
    table: DataFrame | SizedTable,
    order_by: OrderBy,
    by: Names = None,
    /,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each of ``measures``, partitioned by ``by`` and ordered by ``order_by``.

    ``order_by`` should uniquely identify a row within its group, because tied rows land in the same slice. The table
    is scanned more than once, so materialize it unless it is cheap to read and deterministic. A plain window is used
    only for a materialized table that has been measured as small.
    """
    df = table.df if isinstance(table, SizedTable) else table
    by = names(by)
    if conflicting_cols := set(measures) & set(df.columns):
        raise ValueError(
            f"the table already has columns called {', '.join(sorted(conflicting_cols))}"
        )
    sort_cols = sort_columns(df, order_by)
    if isinstance(table, SizedTable) and table.is_small:
        window = Window.partitionBy(*columns(by)).orderBy(*sort_cols)
        return df.withColumns(
            {
                name: m.combine(m.within(window), lit(None))
                for name, m in measures.items()
            }
        )

    slices = SlicedTable.of(
        df, order_by, by, table.rows if isinstance(table, SizedTable) else df.count()
    )
    carry_measures = {f"_carry_{name}": measure for name, measure in measures.items()}
    # Only groups that cross a slice boundary need a carry, so at most two rows per slice are broadcast.
    key = sort_key(df, order_by)
    carry_window = Window.partitionBy(*columns(by)).orderBy("_slice")
    slice_summaries = slices.df.where(slices.may_cross).groupBy("_slice", *columns(by))
    slice_summaries = slice_summaries.agg(
        *[m.summary(key).alias(name) for name, m in carry_measures.items()]
    )
    carry_df = slice_summaries.withColumns(
        {
            name: m.carry(column(name), carry_window)
            for name, m in carry_measures.items()
        }
    )

    window = Window.partitionBy("_slice", *columns(by)).orderBy(*sort_cols)
    partitioned_df = slices.df.repartitionById(slices.count, "_slice")
    partial_df = partitioned_df.withColumns(
        {name: m.within(window) for name, m in measures.items()}
    )
    combined_cols = {
        name: m.combine(column(name), column(f"_carry_{name}"))
        for name, m in measures.items()
    }
    return (
        null_safe_join(partial_df, broadcast(carry_df), ["_slice", *by], "left")
        .withColumns(combined_cols)
        .drop("_slice", *carry_measures)
    )


def with_row_number(
    table: DataFrame | SizedTable,
    order_by: OrderBy,
    by: Names = None,
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number over the whole table, or within each group."""
    return with_window_measures(table, order_by, by, **{name: row_number()})


def top_k(
    df: DataFrame, k: int, order_by: OrderBy, name: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task keeps only ``k`` rows, avoiding a global sort."""
    sort_cols = sort_columns(df, order_by)
    return (
        df.orderBy(*sort_cols)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*sort_cols)))
    )


def explode_ranges(
    df: DataFrame, start: ColumnLike, end: ColumnLike, name: str, chunk: int = 16_384
) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive. Long ranges are spread across tasks in chunks."""
    start = column(start).cast("long")
    end = column(end).cast("long")
    chunks_df = df.where(start <= end).withColumn(
        "_start", explode(sequence(start, end, lit(chunk).cast("long")))
    )
    chunk_values = sequence("_start", least(col("_start") + (chunk - 1), end))
    return (
        chunks_df.repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(name, explode(chunk_values))
        .drop("_start")
    )


def top_k_per_group(
    table: SizedTable,
    k: int | None,
    order_by: OrderBy,
    by: Names,
    name: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1, or all rows if ``k`` is ``None``."""
    df = table.df
    if k is None:
        return with_row_number(table, order_by, by, name)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(table, order_by, by, name).where(column(name) <= k)
    # Up to this threshold, Spark's window group limit keeps only k rows per group in each task before the shuffle.
    window = Window.partitionBy(*columns(by)).orderBy(*sort_columns(df, order_by))
    return df.withColumn(name, F.row_number().over(window)).where(column(name) <= k)
