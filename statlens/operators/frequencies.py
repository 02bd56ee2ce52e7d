"""Frequency tables, contingency tables and proportions for stacked bar charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_if, explode, lit

from statlens.functions.arrays import lookup_by_position
from statlens.functions.columns import (
    column,
    columns,
    finite_or_null,
    named_exprs,
    nan_to_null,
)
from statlens.operators.cleaning import drop_missing
from statlens.operators.joins import lookup_join
from statlens.operators.levels import level_code
from statlens.operators.ordering import (
    Descending,
    explode_ranges,
    group_sum,
    with_window_measures,
    row_number,
    running_sum,
    top_k,
    with_row_number,
)
from statlens.operators.reshape import create_local_df
from statlens.operators.sizing import SizedTable, materialize, with_totals


def frequency_table(
    df: DataFrame, name: str, levels: Sequence | None = None, missing: str = "if_any"
) -> DataFrame:
    """Compute counts, percentages and their cumulative sums, in ``levels`` order or ascending by value.

    If ``levels`` is given, each one appears even with a count of 0, and other values count as missing. ``missing`` is
    'exclude', 'if_any' or 'always'; the row for missing values comes last and has a null level.
    """
    if missing not in ("exclude", "if_any", "always"):
        raise ValueError("missing must be 'exclude', 'if_any' or 'always'")
    keyed_df = df.select(
        (nan_to_null(df, name) if levels is None else level_code(name, levels)).alias(
            "key"
        ),
        lit(1).alias("n"),
    )
    if missing == "exclude":
        keyed_df = keyed_df.where("key IS NOT NULL")
    required_keys = [
        *range(1, len(levels or ()) + 1),
        *([None] if missing == "always" else []),
    ]
    zero_counts = create_local_df(
        df.sparkSession, [(key, 0) for key in required_keys], "key int, n int"
    )
    if levels is None:
        zero_counts = zero_counts.withColumn("key", lit(None))
    counts = materialize(
        keyed_df.unionByName(zero_counts).groupBy("key").agg(F.sum("n").alias("n"))
    )
    cumulative_df = with_window_measures(
        counts,
        ["key"],
        position=row_number(),
        cum_n=running_sum("n"),
        total=group_sum("n"),
    )
    return cumulative_df.select(
        "position",
        (F.col("key") if levels is None else lookup_by_position(levels, "key")).alias(
            "level"
        ),
        "n",
        "cum_n",
        *named_exprs(
            percent="try_divide(100 * n, total)",
            cum_percent="try_divide(100 * cum_n, total)",
        ),
    )


def top_bottom_levels(df: DataFrame, name: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values, ranked by descending count, and the ``k`` least, by ascending count."""
    counts = materialize(
        drop_missing(df, name).groupBy(column(name)).agg(count("*").alias("n"))
    )
    top_df = top_k(counts.df, k, [Descending("n"), name]).withColumn("side", lit("top"))
    bottom_df = top_k(counts.df, k, ["n", name]).withColumn("side", lit("bottom"))
    n_levels = lit(counts.rows).cast("long").alias("n_levels")
    return top_df.unionByName(bottom_df).select(
        "side", "position", column(name), "n", n_levels
    )


def _fill_empty_cells(cells: SizedTable, row_var: str, col_var: str) -> DataFrame:
    """Add zero counts for the combinations missing from a table of ``(row_var, col_var, n)``."""
    col_levels = cells.reduced(cells.df.select(column(col_var)).distinct())
    row_levels = cells.df.select(column(row_var)).distinct()
    if col_levels.fits_broadcast:
        with_levels_df = with_totals(
            row_levels,
            col_levels.df.agg(collect_list(column(col_var)).alias("_levels")),
        )
        grid_df = with_levels_df.select(
            column(row_var), explode("_levels").alias(col_var)
        )
    else:
        indexed_df = explode_ranges(row_levels, lit(1), lit(col_levels.rows), "_place")
        grid_df = indexed_df.join(
            with_row_number(col_levels, [col_var], name="_place"), "_place"
        ).drop("_place")
    padded_df = cells.df.unionByName(grid_df.withColumn("n", lit(0)))
    return padded_df.groupBy(*columns([row_var, col_var])).agg(F.sum("n").alias("n"))


def crosstab(
    df: DataFrame, row_var: str, col_var: str, *, margins: bool = True
) -> DataFrame:
    """Build a long-format contingency table, including empty cells, with total, row and column percentages.

    ``cell_kind`` distinguishes cells from margins; a margin has null in the column it aggregates over.
    """
    group_cols = columns([row_var, col_var])
    cells = materialize(
        drop_missing(df, [row_var, col_var])
        .groupBy(*group_cols)
        .agg(count("*").alias("n"))
    )
    cell_kind_sql = (
        "array('cell', 'row_total', 'column_total', 'grand_total')[int(grouping_id())]"
    )
    table = (
        _fill_empty_cells(cells, row_var, col_var)
        .cube(*group_cols)
        .agg(*named_exprs(cell_kind=cell_kind_sql, n="sum(n)"))
    )
    if not margins:
        table = table.where("cell_kind = 'cell'")
    for name, total_col in ((row_var, "_row"), (col_var, "_column")):
        totals_df = cells.df.rollup(column(name)).agg(F.sum("n").alias(total_col))
        table = lookup_join(table, cells.reduced(totals_df), name)
    return with_totals(table, cells.df.agg(F.sum("n").alias("_all"))).select(
        "cell_kind",
        *group_cols,
        "n",
        *named_exprs(
            percent_total="100 * n / _all",
            percent_row="100 * n / _row",
            percent_column="100 * n / _column",
        ),
    )


def max_by_level(
    df: DataFrame, value_col: str, by: str, levels: Sequence | None = None
) -> DataFrame:
    """Return the maximum per level, in ``levels`` order or by ascending maximum. All given ``levels`` appear."""
    key = nan_to_null(df, by) if levels is None else level_code(by, levels)
    keyed_df = df.select(
        key.alias("key"), finite_or_null(value_col).alias("max")
    ).where("key IS NOT NULL")
    if levels is not None:
        keyed_df = keyed_df.union(
            df.sparkSession.range(1, len(levels) + 1).selectExpr(
                "int(id)", "double(NULL)"
            )
        )
    maxima = materialize(keyed_df.groupBy("key").agg(F.max("max").alias("max")))
    if levels is None:
        return with_row_number(maxima, ["max", "key"]).selectExpr(
            "position", "key AS level", "max"
        )
    return maxima.df.select(
        F.col("key").cast("long").alias("position"),
        lookup_by_position(levels, "key").alias("level"),
        "max",
    )


def stacked_shares(
    df: DataFrame,
    x: str,
    hue: str,
    value_col: str | None = None,
    levels: Sequence | None = None,
) -> DataFrame:
    """Compute stacked bar heights and offsets per (x, hue), as absolute values and as percentages of the bar.

    ``n`` is the row count, or the sum of ``value_col``. Every bar has one segment per hue in ascending order, or, if
    ``levels`` is given, one per level in that order.
    """
    height = count("*") if value_col is None else F.sum(nan_to_null(df, value_col))
    valid_df = drop_missing(df, [x, hue]).where(
        lit(True) if levels is None else column(hue).isin(list(levels))
    )
    cells = materialize(valid_df.groupBy(*columns([x, hue])).agg(height.alias("n")))
    if levels is None:
        grid_df = _fill_empty_cells(cells, x, hue).withColumn("_place", column(hue))
    else:
        zero_counts = cells.df.select(column(x), explode(lit(list(levels))), lit(0))
        grid_df = (
            cells.df.union(zero_counts)
            .groupBy(*columns([x, hue]))
            .agg(F.sum("n").alias("n"))
        )
        grid_df = grid_df.withColumn("_place", level_code(hue, levels))
    return with_window_measures(
        materialize(grid_df),
        ["_place"],
        x,
        n_upper=running_sum("n"),
        total=group_sum("n"),
    ).select(
        *columns([x, hue]),
        "n",
        *named_exprs(
            n_lower="n_upper - n",
            n_upper="n_upper",
            percent="try_divide(100 * n, total)",
            percent_lower="try_divide(100 * (n_upper - n), total)",
            percent_upper="try_divide(100 * n_upper, total)",
        ),
    )


def association_2x2(
    df: DataFrame,
    row_var: str,
    row_levels: Sequence,
    col_var: str,
    col_levels: Sequence,
    by: str | None = None,
) -> DataFrame:
    """Compute phi, the odds ratio and Yule's Q for a 2x2 table. ``a`` to ``d`` are the counts in row-major order.

    With ``by``, the result has one row per non-null group, plus an overall row with a null group.
    """
    if len(row_levels) != 2 or len(col_levels) != 2:
        raise ValueError("both columns need exactly two levels")
    valid_df = df.where(
        column(row_var).isin(list(row_levels)) & column(col_var).isin(list(col_levels))
    )
    conditions = [
        (column(row_var) == row) & (column(col_var) == col)
        for row in row_levels
        for col in col_levels
    ]
    cells = valid_df.groupBy(*columns(by)).agg(
        *[count_if(cond).alias(cell) for cell, cond in zip("abcd", conditions)]
    )
    if by is not None:
        per_group_df = materialize(cells).df
        overall_df = per_group_df.agg(
            *named_exprs(**{cell: f"coalesce(sum({cell}), 0)" for cell in "abcd"})
        )
        cells = per_group_df.where(column(by).isNotNull()).unionByName(
            overall_df, allowMissingColumns=True
        )
    # Use decimals: products of counts can overflow 64-bit integers, and their difference must stay exact.
    ad = "(CAST(a AS decimal(19)) * CAST(d AS decimal(18)))"
    bc = "(CAST(b AS decimal(19)) * CAST(c AS decimal(18)))"
    return cells.select(
        "*",
        *named_exprs(
            phi=f"try_divide(double({ad} - {bc}), sqrt(double(a + b) * (c + d) * (a + c) * (b + d)))",
            odds_ratio=f"try_divide(double({ad}), double({bc}))",
            yule_q=f"try_divide(double({ad} - {bc}), double({ad} + {bc}))",
        ),
    )
