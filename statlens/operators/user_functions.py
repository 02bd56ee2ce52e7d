"""Apply user-defined Python functions per value and per group.

A group function is called once per group, with all non-missing values in ascending order as a NumPy array: integers
as int64, other numbers as float64, timestamps as datetime64, and strings as objects in code point order. Spark first
aggregates the rows to distinct values and their counts, which limits the shuffle size for large groups.

A multi-column function receives one array per column, covering the rows with no missing value in any of them. Rows are
sorted by the first column, then the second, and so on. ``order_by``, such as a timestamp, takes precedence, nulls last.

A group that would exceed ``memory_bytes`` is never collected in memory. It is sorted in parallel and spilled to shared
storage, and the function receives a :class:`LazyArray`, a read-only array that loads data on demand and computes in
chunks. If partial results can be merged, use a :class:`Reducer`, which needs neither sorting nor spilling.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    sort_array,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from statlens.functions.columns import (
    ColumnLike,
    Names,
    column,
    columns,
    finite_or_null,
    named_exprs,
    names,
    nan_to_null,
)
from statlens.operators.grouping import grouped
from statlens.operators.joins import null_safe_join, lookup_join
from statlens.operators.sizing import SizedTable, materialize
from statlens.operators.stored_values import LazyArray, own_copy, open_group_arrays
from statlens.session import new_scratch_path, get_shuffle_partitions

DEFAULT_MEMORY_BYTES = 64 * 2**20

# Estimated bytes per array element, and per distinct value while the array is being built.
_VALUE_BYTES, _DISTINCT_BYTES = 8, 64


@dataclass(frozen=True)
class Reducer:
    """A mergeable aggregation. ``start`` builds a partial state from a batch of a group's rows (one array per column),
    ``merge`` combines two states, and ``finish`` returns the result, which must not depend on partitioning or order.
    """

    start: Callable[..., object]
    merge: Callable[[object, object], object]
    finish: Callable[[object], float] = float


def apply_pandas_udf(
    function: Callable[..., pd.Series],
    *input_cols: ColumnLike,
    returns: str = "double",
    **kwargs,
) -> Column:
    """Apply a function of pandas Series to batches of rows. ``kwargs`` override the function's defaults."""

    def apply_batch(*series: pd.Series) -> pd.Series:
        return function(*series, **kwargs)

    return pandas_udf(apply_batch, returns)(*map(column, input_cols))


@dataclass(frozen=True)
class _GroupedInput:
    """A DataFrame with its grouping ``keys``, its ``order`` columns, and the ``values`` columns passed to functions."""

    df: DataFrame
    keys: list[str]
    order: list[str]
    values: list[str]

    @classmethod
    def of(
        cls, df: DataFrame, value: Names, by: Names, order_by: Names
    ) -> _GroupedInput:
        def normalize_column(name: str) -> Column:
            if not isinstance(data_type := df.schema[name].dataType, NumericType):
                return column(name)
            return (
                column(name).cast("bigint")
                if isinstance(data_type, IntegralType)
                else finite_or_null(name)
            )

        if not names(value):
            raise ValueError("a group function needs at least one column")
        value_exprs = {
            f"_value_{index}": normalize_column(name)
            for index, name in enumerate(names(value))
        }
        order_exprs = {}
        for index, name in enumerate(names(order_by)):
            order_exprs |= {
                f"_last_{index}": nan_to_null(df, name).isNull(),
                f"_order_{index}": nan_to_null(df, name),
            }
        aliased_cols = [
            expr.alias(name) for name, expr in (order_exprs | value_exprs).items()
        ]
        input_df = df.select(
            *(columns(by) or [lit(0).alias("_all")]), *aliased_cols
        ).dropna(subset=list(value_exprs))
        return cls(
            input_df, names(by) or ["_all"], list(order_exprs), list(value_exprs)
        )

    @property
    def sorted_by(self) -> list[str]:
        """The columns that define the sort order within a group."""
        return self.order + self.values

    def width(self) -> str:
        """Return a SQL expression estimating the bytes a distinct row needs while the arrays are being built."""
        is_var_length = {
            field.name: isinstance(field.dataType, (StringType, BinaryType))
            for field in self.df.schema
        }
        length_exprs = [
            f"coalesce(octet_length({name}), 0)"
            for name in self.sorted_by
            if is_var_length[name]
        ]
        return " + ".join(
            [
                f"{_DISTINCT_BYTES + _VALUE_BYTES * (len(self.sorted_by) - 1)}L",
                *length_exprs,
            ]
        )


def _spill_large_groups(
    value_counts: _GroupedInput, large_groups: SizedTable, memory_bytes: int
) -> DataFrame:
    """Spill the large groups' value counts to sorted Parquet files, listed per group in ``_pages`` in ascending order."""
    spark = large_groups.df.sparkSession
    spill_dir = new_scratch_path(large_groups.df.sparkSession, "groups")
    rows_per_file = max(
        memory_bytes // (2 * large_groups.df.agg(F.max("_widest")).first()[0]), 1
    )
    sort_cols = ["_group", *value_counts.sorted_by]
    spill_df = lookup_join(value_counts.df, large_groups, value_counts.keys).selectExpr(
        *sort_cols, "_n AS n"
    )
    spill_df = spill_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    spill_df.write.option("maxRecordsPerFile", rows_per_file).parquet(spill_dir)
    pages = (
        spark.read.schema(spill_df.schema)
        .parquet(spill_dir)
        .groupBy("_group", col("_metadata.file_path").alias("path"))
    )
    pages = pages.agg(
        F.min(struct(*value_counts.sorted_by)).alias("least"), F.sum("n").alias("size")
    ).groupBy("_group")
    pages = pages.agg(
        *named_exprs(_pages="sort_array(collect_list(struct(least, path, size)))")
    )
    return pages.join(large_groups.df, "_group").repartition(
        min(large_groups.rows, get_shuffle_partitions(spark))
    )


def _apply_per_group(
    grouped_input: _GroupedInput,
    function: Callable,
    result: DataType,
    memory_bytes: int,
) -> DataFrame:
    """Call ``function`` on each group's list of column arrays, and return the group keys with its ``_result``."""
    arrow_type = to_arrow_type(result)
    chunk_size = max(memory_bytes // _DISTINCT_BYTES, 1)
    keys = grouped_input.keys
    value_cols = grouped_input.values
    sorted_by_value = not grouped_input.order

    def apply_in_memory(*fields: pa.Array) -> pa.Array:
        def expand_counts(
            counts: pa.ListScalar, *value_lists: pa.ListScalar
        ) -> list[np.ndarray]:
            return [
                np.repeat(
                    value_list.values.to_numpy(zero_copy_only=False), counts.values
                )
                for value_list in value_lists
            ]

        return pa.array(
            [function(expand_counts(*group)) for group in zip(*fields)],
            arrow_type,
            from_pandas=True,
        )

    def apply_spilled(*fields: pa.Array) -> pa.Array:
        groups = (
            open_group_arrays(*row, value_cols, chunk_size, sorted_by_value)
            for row in zip(*[field.to_pylist() for field in fields])
        )
        return pa.array(list(map(function, groups)), arrow_type, from_pandas=True)

    counts_df = materialize(
        grouped_input.df.groupBy(*keys, *grouped_input.sorted_by).agg(
            count("*").alias("_n")
        )
    ).df
    size_expr = f"sum({_VALUE_BYTES * len(value_cols)} * _n + {grouped_input.width()})"
    sizes_df = counts_df.groupBy(*keys).agg(
        *named_exprs(_bytes=size_expr, _widest=f"max({grouped_input.width()})")
    )
    large_groups = materialize(
        sizes_df.where(f"_bytes > {memory_bytes}").withColumn(
            "_group", monotonically_increasing_id()
        )
    )

    small_groups = (
        lookup_join(counts_df, large_groups, keys, "left_anti")
        if large_groups.rows
        else counts_df
    ).groupBy(*keys)
    small_groups = small_groups.agg(
        sort_array(collect_list(struct(*grouped_input.sorted_by, "_n"))).alias("_runs")
    )
    array_cols = [f"_runs.{name}" for name in ["_n", *value_cols]]
    results_df = small_groups.select(
        *keys, arrow_udf(apply_in_memory, result)(*array_cols).alias("_result")
    )
    if not large_groups.rows:
        return results_df
    spilled_df = _spill_large_groups(
        replace(grouped_input, df=counts_df), large_groups, memory_bytes
    )
    return results_df.union(
        spilled_df.select(
            *keys,
            arrow_udf(apply_spilled, result)("_group", "_pages.path", "_pages.size"),
        )
    )


def _reduce_by_group(
    grouped_input: _GroupedInput, reducers: Mapping[str, Reducer]
) -> DataFrame:
    """Apply reducers with map-side aggregation, so a group of any size shuffles at most one row per partition."""
    keys = grouped_input.keys
    value_cols = grouped_input.values
    key_fields = grouped_input.df.schema[: len(grouped_input.keys)]

    def aggregate_states(
        table: pa.Table, input_cols: list[str], state_fn: Callable[..., list]
    ) -> pa.Table:
        groups = table.group_by(keys, use_threads=False).aggregate(
            [(name, "list") for name in input_cols]
        )
        group_rows = zip(*[groups[f"{name}_list"] for name in input_cols])
        states = [
            pickle.dumps(state_fn(*[value_list.values for value_list in row]))
            for row in group_rows
        ]
        return groups.select(keys).append_column(
            "_states", pa.array(states, pa.binary())
        )

    def init_states(*fields: pa.Array) -> list:
        arrays = [field.to_numpy(zero_copy_only=False) for field in fields]
        return [reducer.start(*map(own_copy, arrays)) for reducer in reducers.values()]

    def merge_states(states: pa.Array) -> list:
        states_by_reducer = zip(*map(pickle.loads, states.to_pylist()))
        return [
            reduce(reducer.merge, partials)
            for reducer, partials in zip(reducers.values(), states_by_reducer)
        ]

    def partial_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partials := [
            aggregate_states(pa.table(batch), value_cols, init_states)
            for batch in batches
        ]:
            yield from aggregate_states(
                pa.concat_tables(partials), ["_states"], merge_states
            ).to_batches()

    def final_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partials := list(batches):
            table = aggregate_states(
                pa.Table.from_batches(partials), ["_states"], merge_states
            )
            states = list(map(pickle.loads, table["_states"].to_pylist()))
            for index, (name, reducer) in enumerate(reducers.items()):
                results = [
                    reducer.finish(group_states[index]) for group_states in states
                ]
                table = table.append_column(
                    name, pa.array(results, pa.float64(), from_pandas=True)
                )
            yield from table.drop_columns("_states").to_batches()

    partial_schema = StructType([*key_fields, StructField("_states", BinaryType())])
    final_schema = StructType(
        [*key_fields, *[StructField(name, DoubleType()) for name in reducers]]
    )
    partial_df = grouped_input.df.drop(*grouped_input.order).mapInArrow(
        partial_aggregate, partial_schema
    )
    return partial_df.repartition(*keys).mapInArrow(final_aggregate, final_schema)


def _to_python_scalar(result: object) -> object:
    if isinstance(result, LazyArray):
        return result[np.arange(len(result))]
    return result.item() if isinstance(result, np.generic) else result


@grouped
def reduce_groups(
    df: DataFrame,
    value: Names,
    by: Names,
    *,
    order_by: Names = None,
    returns: Mapping[str, str] | None = None,
    memory_bytes: int = DEFAULT_MEMORY_BYTES,
    **functions: Reducer | Callable,
) -> DataFrame:
    """Aggregate each non-empty group into one result column per function. ``None`` and NaN become null.

    Each function takes one array per column in ``value``. Results are doubles, unless ``returns`` maps the name of a
    plain (non-``Reducer``) function to another type, such as 'string'.
    """
    grouped_input = _GroupedInput.of(df, value, by, order_by)
    reducers = {
        name: function
        for name, function in functions.items()
        if isinstance(function, Reducer)
    }
    return_types = {
        name: (returns or {}).get(name, "double")
        for name in functions
        if name not in reducers
    }
    result_dfs = (
        [_reduce_by_group(grouped_input, reducers)]
        if reducers or not return_types
        else []
    )

    def call_function(name: str, arrays: list[np.ndarray | LazyArray]) -> object:
        output = functions[name](*map(own_copy, arrays))
        return (
            float(output)
            if return_types[name] == "double" and output is not None
            else _to_python_scalar(output)
        )

    if return_types:
        result_schema = StructType(
            [
                StructField(name, DataType.fromDDL(ddl))
                for name, ddl in return_types.items()
            ]
        )
        udf_df = _apply_per_group(
            grouped_input,
            lambda arrays: {n: call_function(n, arrays) for n in return_types},
            result_schema,
            memory_bytes,
        )
        result_dfs.append(udf_df.select(*grouped_input.keys, "_result.*"))
    joined_df = reduce(
        lambda left, right: null_safe_join(left, right, grouped_input.keys), result_dfs
    )
    return joined_df.select(*columns([*names(by), *functions]))


@grouped
def tabulate_groups(
    df: DataFrame,
    value: Names,
    by: Names,
    function: Callable[..., Iterable[Sequence]],
    schema: str,
    *,
    order_by: Names = None,
    memory_bytes: int = DEFAULT_MEMORY_BYTES,
) -> DataFrame:
    """Apply a table function to all values of each non-empty group. The rows it returns must match ``schema``."""
    grouped_input = _GroupedInput.of(df, value, by, order_by)

    def build_rows(arrays: list[np.ndarray | LazyArray]) -> list[tuple]:
        return [tuple(map(_to_python_scalar, row)) for row in function(*arrays)]

    results_df = _apply_per_group(
        grouped_input, build_rows, ArrayType(StructType.fromDDL(schema)), memory_bytes
    )
    return results_df.select(*columns(by), inline("_result"))
