"""Trend lines: series of means, least-squares regression with confidence bands, and local regression (LOESS)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, inline

from statlens.functions.columns import (
    Names,
    columns,
    finite_or_null,
    named_exprs,
    is_finite,
    names,
    require_numeric,
)
from statlens.functions.numeric import grid_point
from statlens.functions.probability import student_critical
from statlens.operators.cleaning import drop_missing
from statlens.operators.correlation import pair_moments
from statlens.operators.grouping import grouped
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import (
    group_sum,
    with_window_measures,
    running_max,
    running_sum,
    with_row_number,
)
from statlens.operators.sizing import SizedTable, materialize, spread


def _explode_point_indices(points: int) -> Column:
    if points < 2:
        raise ValueError("a curve needs at least two points")
    return expr(f"explode(sequence(0, {points - 1}))")


def line_series(df: DataFrame, x: str, y: str, by: Names = None) -> DataFrame:
    """Compute the ``mean`` of y for each x, numbering each group's points from 1 by ascending x."""
    require_numeric(df, y)
    keys = [*names(by), x]
    means_df = (
        drop_missing(df, [x, y])
        .groupBy(*columns(keys))
        .agg(count("*").alias("n"), avg(finite_or_null(y)).alias("mean"))
    )
    return with_row_number(materialize(means_df), [x], by, "point_no").select(
        *columns(keys), "point_no", "n", "mean"
    )


@grouped
def linear_trend(
    df: DataFrame,
    x: str,
    y: str,
    by: Names = None,
    points: int = 100,
    confidence: float = 0.95,
) -> DataFrame:
    """Evaluate the least-squares line of y on x on an evenly spaced grid, with a confidence band for the mean.

    Groups with fewer than three rows or only one distinct x are omitted.
    """
    require_numeric(df, x, y)
    fits_df = (
        pair_moments(df, x, y, by)
        .where("n >= 3 AND sxx > 0")
        .withColumn("freedom", expr("n - 2"))
    )
    residual_sd = expr("sqrt(greatest(syy - sxy * sxy / sxx, 0) / freedom)")
    t_critical = student_critical("freedom", confidence)
    fits_df = fits_df.withColumns(
        {"slope": expr("sxy / sxx"), "spread": t_critical * residual_sd}
    )
    grid_df = fits_df.withColumn("point_no", _explode_point_indices(points))
    grid_df = grid_df.withColumn(
        "_at", grid_point("min_x", "max_x", "point_no", points - 1)
    )
    fitted_sql = "mean_y + slope * (_at - mean_x)"
    margin_sql = "spread * sqrt(1 / n + pow(_at - mean_x, 2) / sxx)"
    return grid_df.select(
        *columns(by),
        "point_no",
        "n",
        "slope",
        expr("mean_y - slope * mean_x AS intercept"),
        col("_at").alias(x),
        *named_exprs(
            fitted=fitted_sql,
            band_low=f"{fitted_sql} - {margin_sql}",
            band_high=f"{fitted_sql} + {margin_sql}",
        ),
    )


def _neighbourhoods(stats_by_x: SizedTable, by: list[str], span: Fraction) -> DataFrame:
    """For each distinct ``x``, find the end ``far`` of the shortest window from it that covers ``span`` of the rows."""
    cumulative_df = with_window_measures(
        stats_by_x, ["x"], by, upto=running_sum("n"), rows=group_sum("n")
    )
    window_size_sql = (
        f"(rows * {span.numerator} + {span.denominator - 1}) div {span.denominator}"
    )
    # As-of lookup: each value emits a marker at its first rank and a query at its window's last rank. In rank
    # order, the running maximum of the marker values resolves every query.
    events_df = cumulative_df.select(
        *columns(by),
        "x",
        "rows",
        expr(
            f"stack(2, upto - n + 1, false, upto - n + {window_size_sql}, true) AS (rank, is_question)"
        ),
    )
    resolved_df = with_window_measures(
        materialize(events_df.where("rank <= rows")),
        ["rank", "is_question"],
        by,
        far=running_max(expr("if(is_question, NULL, x)")),
    )
    return resolved_df.where("is_question").select(*columns(by), "x", "far")


@grouped
def smooth_trend(
    df: DataFrame,
    x: str,
    y: str,
    by: Names = None,
    points: int = 80,
    span: float = 0.75,
) -> DataFrame:
    """Fit a tricube-weighted local linear regression over the nearest fraction ``span`` of rows, with standard errors.

    Rows with equal x are pre-aggregated to their count, mean and variance. A grid point's nearest neighbours always
    form a contiguous window of the sorted values, so the exact radius is a minimum over windows and needs no
    per-point sort.
    """
    require_numeric(df, x, y)
    if not 0 < span <= 1:
        raise ValueError("span must lie in (0, 1]")
    keys = columns(by)
    finite_df = df.where(is_finite(x, y)).select(
        *keys, finite_or_null(x).alias("x"), finite_or_null(y).alias("y")
    )
    stats_by_x = materialize(
        finite_df.groupBy(*keys, "x").agg(
            *named_exprs(n="count(1)", mean="avg(y)", variance="var_pop(y)")
        )
    )
    group_stats_df = stats_by_x.df.groupBy(*keys).agg(
        *named_exprs(low="min(x)", high="max(x)", level="sum(n * mean) / sum(n)")
    )

    windows_df = _neighbourhoods(
        stats_by_x, names(by), Fraction(span).limit_denominator(100_000)
    )
    grid_df = lookup_join(
        windows_df, stats_by_x.reduced(group_stats_df), by
    ).withColumn("point_no", _explode_point_indices(points))
    grid_df = grid_df.withColumn(
        "at", grid_point("low", "high", "point_no", points - 1)
    )
    radii_df = grid_df.groupBy(*keys, "level", "point_no", "at").agg(
        expr("min(greatest(abs(x - at), abs(far - at))) AS radius")
    )
    group_grids_df = radii_df.groupBy(*keys, "level").agg(
        expr("collect_list(struct(point_no, at, radius)) AS grid")
    )

    # Centre x on the grid point and y on the group mean to keep the sums well conditioned.
    weighted_df = (
        lookup_join(spread(stats_by_x.df), materialize(group_grids_df), by)
        .select("*", inline("grid"))
        .select(
            *keys,
            *"level point_no at n variance".split(),
            *named_exprs(
                d="x - at",
                e="mean - level",
                w="if(abs(x - at) < radius, pow(1 - pow(abs(x - at) / radius, 3), 3), 0)",
            ),
        )
    )
    sums_df = weighted_df.groupBy(*keys, "level", "point_no", "at").agg(
        *named_exprs(
            distinct="count_if(w > 0)",
            **{f"s{power}": f"sum(n * w * pow(d, {power}))" for power in range(3)},
            **{f"q{power}": f"sum(n * w * w * pow(d, {power}))" for power in range(3)},
            t0="sum(n * w * e)",
            t1="sum(n * w * e * d)",
            squares="sum(n * w * (e * e + variance))",
        )
    )
    fits_df = sums_df.withColumn(
        "det", expr("if(`distinct` > 1, nullif(s0 * s2 - s1 * s1, 0), NULL)")
    ).withColumns(
        {
            "height": expr("(s2 * t0 - s1 * t1) / det"),
            "slope": expr("(s0 * t1 - s1 * t0) / det"),
        }
    )
    leverage_sql = "(s2 * s2 * q0 - 2 * s1 * s2 * q1 + s1 * s1 * q2) / det / det"
    residual_variance_sql = "greatest(squares - height * t0 - slope * t1, 0) / s0"
    return fits_df.select(
        *keys,
        "point_no",
        col("at").alias(x),
        *named_exprs(
            fitted="level + height",
            std_error=f"if(det IS NULL, NULL, sqrt({leverage_sql} * {residual_variance_sql}))",
        ),
    )
