"""Operations on the levels of categorical columns: ordinal and one-hot encoding, ranking and top-k filtering."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    when,
)

from statlens.functions.columns import (
    ColumnLike,
    Names,
    all_of,
    column,
    columns,
    names,
    nan_to_null,
)
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import (
    Descending,
    group_sum,
    with_window_measures,
    row_number,
    with_row_number,
)
from statlens.operators.reshape import stack_rows
from statlens.operators.sizing import SizedTable, materialize

# Maps each column name to its declared levels, in order.
Levels = Mapping[str, Sequence] | None


class LevelsTruncatedWarning(UserWarning):
    """Issued when a summary includes only some of a column's levels."""


def warn_levels_truncated(name: str, max_levels: int) -> None:
    """Warn that a summary was truncated to ``max_levels`` of a column's levels."""
    warnings.warn(
        f"{name} has more than {max_levels} levels; the summary is cut to {max_levels}",
        LevelsTruncatedWarning,
        stacklevel=3,
    )


def level_code(value: ColumnLike, levels: Sequence) -> Column:
    """Return the 1-based index of a value in ``levels``, or null if it is missing or undeclared."""
    value = column(value)
    codes = [when(value == level, code) for code, level in enumerate(levels, start=1)]
    return coalesce(*codes, lit(None).cast("int"))


def filter_declared_levels(df: DataFrame, cols: Names, levels: Levels) -> DataFrame:
    """Keep rows that have a declared level in each of ``cols``. Columns absent from ``levels`` are not checked."""
    declared_cols = [name for name in names(cols) if name in (levels or {})]
    return df.where(
        all_of(column(name).isin(list(levels[name])) for name in declared_cols)
    )


def with_level_positions(df: DataFrame, levels: Levels) -> DataFrame:
    """Add a ``<name>_position`` column for each column that has declared levels."""
    declared_cols = [name for name in df.columns if name in (levels or {})]
    return df.withColumns(
        {f"{name}_position": level_code(name, levels[name]) for name in declared_cols}
    )


def get_top_levels(df: DataFrame, name: str, k: int = 10) -> list:
    """Return the ``k`` most frequent levels, breaking ties by ascending value.

    Issues a :class:`LevelsTruncatedWarning` if the column has more than ``k`` levels.
    """
    counts = (
        df.groupBy(nan_to_null(df, name).alias("level"))
        .count()
        .where("level IS NOT NULL")
    )
    levels = [
        row["level"]
        for row in counts.orderBy(desc("count"), "level").limit(k + 1).collect()
    ]
    if len(levels) > k:
        warn_levels_truncated(name, k)
    return levels[:k]


def filter_top_levels(
    df: DataFrame, cols: Names, k: int = 10, *, one_after_another: bool = False
) -> DataFrame:
    """Keep rows whose values are among the ``k`` most frequent levels of each column.

    Frequencies are computed on the full DataFrame or, if ``one_after_another`` is set, on the rows that remain
    after filtering on the preceding columns.
    """
    filtered_df = df
    for name in names(cols):
        filtered_df = filtered_df.where(
            column(name).isin(
                get_top_levels(filtered_df if one_after_another else df, name, k)
            )
        )
    return filtered_df


def get_observed_levels(df: DataFrame, name: str, levels: Sequence) -> list:
    """Return the declared levels that occur in the data, in their declared order."""
    observed_levels = (
        df.where(column(name).isin(list(levels)))
        .agg(collect_set(column(name)))
        .first()[0]
    )
    return [level for level in levels if level in observed_levels]


def build_level_index(df: DataFrame, name: str) -> SizedTable:
    """Build a lookup table of distinct values with their ascending ``_code`` and the level count, ``_levels``."""
    levels = materialize(
        df.select(nan_to_null(df, name).alias(name))
        .where(column(name).isNotNull())
        .distinct()
    )
    return levels.reduced(
        with_window_measures(
            levels, [name], _code=row_number(), _levels=group_sum(lit(1))
        )
    )


def encode_levels(
    df: DataFrame,
    name: str,
    output: str,
    levels: Sequence | None = None,
    *,
    missing_as_level: bool = False,
) -> DataFrame:
    """Add a 1-based ordinal code, following ``levels`` if given and otherwise the observed values in ascending order.

    Missing and undeclared values are encoded as null, or as one extra final level if ``missing_as_level`` is set.
    """
    if levels is not None:
        encoded_df = df.withColumn("_code", level_code(name, levels))
        num_levels = len(levels)
    else:
        level_index = build_level_index(df, name)
        encoded_df = lookup_join(df, level_index, name, "left")
        num_levels = level_index.rows
    code = coalesce("_code", lit(num_levels + 1)) if missing_as_level else col("_code")
    return encoded_df.withColumn(output, code.cast("int")).drop("_code", "_levels")


def one_hot(df: DataFrame, name: str, output: str) -> DataFrame:
    """Add a one-hot array with one entry per observed level, in ascending order. Missing values yield null."""
    indicators = expr("transform(sequence(1, _levels), place -> int(place = _code))")
    return (
        lookup_join(df, build_level_index(df, name), name, "left")
        .withColumn(output, indicators)
        .drop("_code", "_levels")
    )


def order_levels(
    df: DataFrame,
    name: str,
    orders: Mapping[str, str | Descending],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Rank a column's levels from 1 under several orderings at once, breaking ties by ascending level.

    Each ordering sorts by the level itself, its row count ``n``, or one of the named ``aggregates``.
    """
    agg_exprs = [
        count("*").alias("n"),
        *[value.alias(label) for label, value in (aggregates or {}).items()],
    ]
    level_stats = (
        df.where(nan_to_null(df, name).isNotNull())
        .groupBy(column(name))
        .agg(*agg_exprs)
    )
    sort_terms = list(orders.values())
    sort_cols = [
        column(term if isinstance(term, str) else term.name) for term in sort_terms
    ]
    # Emit one row per level and ordering, with only that ordering's sort key set, so a single scan ranks them all.
    stacked_keys = stack_rows(
        {
            "_order": order_index,
            **{
                f"_key_{i}": sort_col if i == order_index else None
                for i, sort_col in enumerate(sort_cols)
            },
        }
        for order_index in range(len(sort_terms))
    )
    sort_keys = [
        f"_key_{i}" if isinstance(term, str) else Descending(f"_key_{i}")
        for i, term in enumerate(sort_terms)
    ]
    ranked_df = with_row_number(
        materialize(level_stats.select(column(name), "n", stacked_keys)),
        [*sort_keys, name],
        "_order",
    )
    rank_exprs = [
        expr(f"int(max(if(_order = {i}, position, NULL)))").alias(label)
        for i, label in enumerate(orders)
    ]
    return ranked_df.groupBy(*columns([name, "n"])).agg(*rank_exprs)
