"""Summary statistics for plot matrices of mixed-type columns and for numeric pair plots coloured by group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from statlens.functions.columns import (
    column,
    finite_or_null,
    named_exprs,
    is_finite,
    is_numeric,
    require_numeric,
)
from statlens.functions.numeric import equal_width_bin
from statlens.operators.cleaning import drop_missing
from statlens.operators.correlation import pair_moments
from statlens.operators.density import kernel_density
from statlens.operators.distribution import QUARTILES, Distribution
from statlens.operators.levels import filter_top_levels
from statlens.operators.reshape import create_local_df, stack_rows
from statlens.operators.sets import append
from statlens.operators.sizing import with_totals

MAX_COLUMNS = 8

_SCHEMA = "var_a string, var_b string, level_a string, level_b string, statistic string, value double"


def _text(name: str) -> Column:
    return column(name).cast("string")


def _compute_correlations(
    df: DataFrame, numeric_cols: list[str], hue_cols: list[str]
) -> DataFrame:
    pairs = list(combinations(numeric_cols, 2))
    row_specs = (
        {
            "var_a": a,
            "var_b": b,
            "level_b": level,
            "x": finite_or_null(a),
            "y": finite_or_null(b),
        }
        for a, b in pairs
        for level in [lit(None).cast("string"), *map(_text, hue_cols)]
    )
    keys = ["var_a", "var_b", "level_b"]
    # Add a placeholder row with null values so each pair gets an overall result even if the input is empty.
    points_df = append(
        [
            df.select(stack_rows(row_specs)),
            create_local_df(df.sparkSession, pairs, "var_a string, var_b string"),
        ]
    )
    return pair_moments(points_df, "x", "y", keys).selectExpr(
        *keys, "'r' AS statistic", "r AS value"
    )


def _compute_quartiles(
    df: DataFrame, numeric_cols: list[str], categorical_cols: list[str]
) -> DataFrame:
    row_specs = (
        {"var_a": a, "var_b": b, "level_b": _text(b), "value": finite_or_null(a)}
        for a in numeric_cols
        for b in categorical_cols
    )
    keys = ["var_a", "var_b", "level_b"]
    summary_df = Distribution.of(
        df.select(stack_rows(row_specs)), "value", keys
    ).summary()
    return summary_df.unpivot(keys, list(QUARTILES), "statistic", "value")


def _counts(
    df: DataFrame, numeric_cols: list[str], categorical_cols: list[str], bins: int
) -> DataFrame:
    row_specs = [
        {
            "var_a": a,
            "var_b": b,
            "level_a": _text(a),
            "level_b": None if a == b else _text(b),
        }
        for a, b in combinations_with_replacement(categorical_cols, 2)
    ]
    if numeric_cols:
        min_values = array(
            *[F.min(finite_or_null(name)) for name in numeric_cols]
        ).alias("_lows")
        max_values = array(
            *[F.max(finite_or_null(name)) for name in numeric_cols]
        ).alias("_highs")
        df = with_totals(df, df.agg(min_values, max_values))
    for index, name in enumerate(numeric_cols):
        bin_index = equal_width_bin(
            finite_or_null(name), col("_lows")[index], col("_highs")[index], bins
        )
        row_specs.append(
            {
                "var_a": name,
                "var_b": name,
                "level_a": bin_index.cast("string"),
                "level_b": None,
            }
        )
    groups = (
        df.select(stack_rows(row_specs))
        .where("level_a IS NOT NULL")
        .groupBy("var_a", "var_b", "level_a", "level_b")
    )
    return groups.agg(*named_exprs(statistic="'count'", value="double(count(1))"))


def pair_matrix(
    df: DataFrame, cols: Sequence[str], bins: int = 20, most_levels: int = 10
) -> DataFrame:
    """Summarise every pair of up to eight columns according to their types.

    Numeric pairs yield their correlation, overall and per level of the last categorical column; mixed pairs yield
    quartiles per level; categorical pairs yield counts. The diagonal holds level counts or a histogram. Rows are
    first filtered to the ``most_levels`` most frequent levels of each categorical column in turn.
    """
    if not 0 < len(cols) <= MAX_COLUMNS:
        raise ValueError(
            f"a pair matrix takes 1 to {MAX_COLUMNS} columns, not {len(cols)}"
        )
    numeric_cols = [name for name in cols if is_numeric(df, name)]
    categorical_cols = [name for name in cols if name not in numeric_cols]
    filtered_df = filter_top_levels(
        df, categorical_cols, most_levels, one_after_another=True
    )
    panels = [
        create_local_df(df.sparkSession, [], _SCHEMA),
        _counts(filtered_df, numeric_cols, categorical_cols, bins),
    ]
    if len(numeric_cols) > 1:
        panels.append(
            _compute_correlations(filtered_df, numeric_cols, categorical_cols[-1:])
        )
    if numeric_cols and categorical_cols:
        panels.append(_compute_quartiles(filtered_df, numeric_cols, categorical_cols))
    return append(panels)


def pair_plot(
    df: DataFrame, cols: Sequence[str], hue: str, bins: int = 20, num_points: int = 200
) -> DataFrame:
    """Compute pair plot data for two or more numeric columns, grouped by a ``hue`` column of any type.

    Returns rows of (var_a, var_b, ``hue``, i, j, n, x, value). Diagonal panels hold one density curve per hue, with
    ``value`` at grid point ``i``, scaled by that hue's share of the panel's rows. Off-diagonal panels pair each
    column with every later one and hold the count per hue for each non-empty 2D bin (``i``, ``j``). Each panel uses
    all rows that have values for its own variables and the hue; ``n`` is the number of those rows per hue.
    """
    require_numeric(df, *cols)
    valid_df = drop_missing(df, hue)
    pairs = list(combinations(cols, 2))

    def min_max(name: str, *required_cols: str) -> Column:
        value = when(is_finite(*required_cols), finite_or_null(name))
        return array(F.min(value), F.max(value))

    valid_counts, pair_bounds = valid_df.agg(
        array(*[F.count(finite_or_null(name)) for name in cols]),
        array(*[array(min_max(a, a, b), min_max(b, a, b)) for a, b in pairs]),
    ).first()

    def assign_bin(name: str, bounds: list[float | None]) -> Column:
        return equal_width_bin(
            finite_or_null(name), *[lit(bound).cast("double") for bound in bounds], bins
        )

    keys = ["var_a", "var_b", "_hue"]
    hue_expr = column(hue).alias("_hue")
    diagonal_specs = (
        {"var_a": a, "var_b": a, "_rows": count, "value": finite_or_null(a)}
        for a, count in zip(cols, valid_counts)
    )
    density_df = kernel_density(
        valid_df.select(hue_expr, stack_rows(diagonal_specs)),
        "value",
        [*keys, "_rows"],
        num_points,
        "scott",
        margin=3,
    )
    density_df = density_df.select(
        *keys,
        *named_exprs(i="point_no", j="0"),
        "n",
        "x",
        *named_exprs(value="density * n / _rows"),
    )

    bin_specs = (
        {
            "var_a": a,
            "var_b": b,
            "i": assign_bin(a, bounds[0]),
            "j": assign_bin(b, bounds[1]),
        }
        for (a, b), bounds in zip(pairs, pair_bounds)
    )
    bin_counts = (
        valid_df.select(hue_expr, stack_rows(bin_specs))
        .dropna(subset=["i", "j"])
        .groupBy(*keys, "i", "j")
        .count()
    )
    hue_total_sql = f"sum(count) OVER (PARTITION BY {', '.join(keys)})"
    histogram_df = bin_counts.select(
        *keys,
        "i",
        "j",
        *named_exprs(n=hue_total_sql, x="double(NULL)", value="double(count)"),
    )
    return density_df.union(histogram_df).withColumnRenamed("_hue", hue)
