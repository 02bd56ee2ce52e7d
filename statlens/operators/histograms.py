"""Binned counts: equal-width and equal-frequency bins, facets, and two-dimensional histograms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from statlens.functions.columns import (
    Names,
    column,
    columns,
    finite_or_null,
    named_exprs,
    is_finite,
    names,
    quoted,
    require_categorical,
    require_numeric,
)
from statlens.functions.numeric import band_code, equal_width_bin, grid_point
from statlens.operators.cleaning import drop_missing
from statlens.operators.distribution import Distribution
from statlens.operators.grouping import grouped
from statlens.operators.levels import filter_top_levels
from statlens.operators.reshape import create_local_df

DEFAULT_MAX_BINS = 100


def histogram(
    df: DataFrame,
    name: str,
    bins: int | str | None = None,
    *,
    width: float | None = None,
    origin: float | None = None,
    closed: str = "left",
) -> DataFrame:
    """Compute counts and density for equal-width bins, including empty ones, with mean, median and mode markers.

    The bin count defaults to the number of distinct values, capped at 100; ``bins='distinct'`` removes the cap. Pass
    ``bins`` for an explicit count, or ``width`` for fixed-width bins aligned to ``origin`` (default: the minimum).
    A value on an edge belongs to the bin that is ``closed`` on that side.
    """
    return histogram_of(
        Distribution.of_present(df, name),
        bins,
        width=width,
        origin=origin,
        closed=closed,
    )


def histogram_of(
    values: Distribution,
    bins: int | str | None = None,
    *,
    width: float | None = None,
    origin: float | None = None,
    closed: str = "left",
) -> DataFrame:
    """Compute a :func:`histogram` from precomputed, ungrouped value counts."""
    if bins is not None and width is not None:
        raise ValueError("give a bin count or a bin width, not both")
    if (width is not None and width <= 0) or (
        bins not in (None, "distinct") and bins < 1
    ):
        raise ValueError("the bin count or width must be positive")
    if closed not in ("left", "right"):
        raise ValueError("closed must be 'left' or 'right'")
    markers = ["mean", "median", "mode"]
    stats = (
        values.summary({"median": 0.5})
        .select("n_valid", "n_distinct", "min", "max", *markers)
        .first()
    )
    low, high = (stats["min"], stats["max"]) if stats["n_valid"] else (0.0, 1.0)
    if width is None:
        auto_bins = {
            None: min(stats["n_distinct"], DEFAULT_MAX_BINS),
            "distinct": stats["n_distinct"],
        }
        n_bins = max(auto_bins.get(bins, bins), 1)
        low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
    else:
        origin = low if origin is None else origin
        offsets = [(bound - origin) / width for bound in (low, high)]
        first_bin, last_bin = [
            math.floor(offset) if closed == "left" else math.ceil(offset) - 1
            for offset in offsets
        ]
        n_bins = last_bin - first_bin + 1
        low = float(origin + first_bin * width)
        high = float(origin + (last_bin + 1) * width)
    if closed == "left":
        bin_index = equal_width_bin("value", lit(low), lit(high), n_bins)
    else:
        bin_index = (
            n_bins - 1 - equal_width_bin(-col("value"), lit(-high), lit(-low), n_bins)
        )

    binned_df = values.counts.df.where("value IS NOT NULL").select(
        bin_index.alias("bin"), "n"
    )
    zero_counts = binned_df.sparkSession.range(
        n_bins if stats["n_valid"] else 0
    ).selectExpr("int(id) AS bin", "0 AS n")
    return (
        binned_df.unionByName(zero_counts)
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
        .select(
            "bin",
            grid_point(lit(low), lit(high), "bin", n_bins).alias("bin_low"),
            grid_point(lit(low), lit(high), expr("bin + 1"), n_bins).alias("bin_high"),
            "n",
            try_divide("n", lit(stats["n_valid"] * (high - low) / n_bins)).alias(
                "density"
            ),
            *[lit(stats[marker]).cast("double").alias(marker) for marker in markers],
        )
    )


@grouped
def histogram_by(df: DataFrame, name: str, by: Names, bins: int = 20) -> DataFrame:
    """Compute a histogram per group using shared bin edges, including empty bins."""
    require_numeric(df, name)
    values = df.where(is_finite(name)).select(
        *columns(by), finite_or_null(name).alias("value")
    )
    low, high = (
        lit(bound).cast("double")
        for bound in values.agg(F.min("value"), F.max("value")).first()
    )
    counts = values.groupBy(
        *columns(by), equal_width_bin("value", low, high, bins).alias("bin")
    ).count()
    per_group_df = counts.groupBy(*columns(by)).agg(
        expr("map_from_entries(collect_list(struct(bin, count))) AS counts")
    )
    return per_group_df.withColumn(
        "bin", expr(f"explode(sequence(0, {bins - 1}))")
    ).select(
        *columns(by),
        "bin",
        grid_point(low, high, "bin", bins).alias("bin_low"),
        grid_point(low, high, expr("bin + 1"), bins).alias("bin_high"),
        expr("coalesce(try_element_at(counts, bin), 0) AS n"),
    )


def faceted_histogram(
    df: DataFrame, name: str, facets: Names, bins: int = 20, most_levels: int = 10
) -> DataFrame:
    """Compute histograms faceted by one or two categorical columns, limiting the first to its most frequent levels."""
    facets = names(facets)
    if len(facets) not in (1, 2):
        raise ValueError("give one or two facet columns")
    require_numeric(df, name)
    require_categorical(df, *facets)
    return histogram_by(
        drop_missing(filter_top_levels(df, facets[0], most_levels), facets),
        name,
        facets,
        bins,
    )


def _quantile_edges(values: Distribution, n_bins: int) -> list[float]:
    """Return the bin edges: the minimum, the distinct quantiles strictly inside the range, and the maximum."""
    quantiles = {f"edge_{j}": Fraction(j, n_bins) for j in range(1, n_bins)}
    low, high, *edges = (
        values.summary(quantiles).select("min", "max", *quantiles).first()
    )
    return (
        []
        if low is None
        else [low, *sorted({edge for edge in edges if low < edge < high}), high]
    )


def quantile_bins(df: DataFrame, name: str, n_bins: int = 10) -> DataFrame:
    """Compute right-closed bins of approximately equal frequency, keeping tied values in the same bin.

    If there are at most ``n_bins`` distinct values, each gets its own bin.
    """
    values = Distribution.of_present(df, name)
    if values.counts.rows <= n_bins:
        return values.counts.df.selectExpr(
            "row_number() OVER (ORDER BY value) AS bin",
            "value AS bin_low",
            "value AS bin_high",
            "n",
        )
    edges = _quantile_edges(values, n_bins)
    intervals = [
        (bin_index, low, high)
        for bin_index, (low, high) in enumerate(zip(edges, edges[1:]), start=1)
    ]
    counts = values.counts.df.groupBy(band_code("value", edges[1:-1]).alias("bin")).agg(
        F.sum("n").alias("n")
    )
    bins_df = create_local_df(
        df.sparkSession, intervals, "bin int, bin_low double, bin_high double"
    )
    return bins_df.join(counts, "bin", "left").fillna(0, ["n"])


def fit_quantile_bucketizer(
    df: DataFrame, input_cols: Sequence[str], output_cols: Sequence[str], bins: int
) -> Bucketizer:
    """Fit a ``Bucketizer`` with roughly equal-frequency bins per column, using approximate quantiles from one scan.

    A value that spans multiple quantiles gets its own bin.
    """

    def build_splits(quantiles: list[float] | None) -> list[float]:
        counts = Counter(quantiles or [0.0])
        tie_splits = {
            math.nextafter(value, math.inf)
            for value, count in counts.items()
            if count > 1
        }
        return sorted({-math.inf, *counts, *tie_splits, math.inf})

    probabilities = ", ".join(f"{step / bins!r}D" for step in range(1, bins))
    quantile_exprs = [
        expr(f"percentile_approx({quoted(name)}, array({probabilities}), {10 * bins})")
        for name in input_cols
    ]
    splits = [build_splits(quantiles) for quantiles in df.agg(*quantile_exprs).first()]
    return Bucketizer(
        splitsArray=splits,
        inputCols=list(input_cols),
        outputCols=list(output_cols),
        handleInvalid="keep",
    )


def binned_group_counts(
    df: DataFrame,
    name: str,
    first_col: str,
    second_col: str,
    n_bins: int = 10,
    most_levels: int = 10,
) -> DataFrame:
    """Count rows by a numeric column's quantile bin and two categorical columns, with the three two-way subtotals.

    Both categorical columns are limited to their most frequent levels. A subtotal has null in the column it omits.
    """
    require_numeric(df, name)
    require_categorical(df, first_col, second_col)
    filtered_df = filter_top_levels(df, [first_col, second_col], most_levels)
    values = Distribution.of_present(filtered_df, name, [first_col, second_col])
    binned_df = values.counts.df.withColumn(
        "bin", band_code("value", _quantile_edges(values.pooled(), n_bins)[1:-1])
    )
    bin_col, a, b = columns(["bin", first_col, second_col])
    return binned_df.groupingSets(
        [[bin_col, a, b], [bin_col, a], [bin_col, b], [a, b]], bin_col, a, b
    ).agg(F.sum("n").alias("n"))


def joint_distribution(
    df: DataFrame, x: str, y: str, bins: int = 30, *, shared_range: bool = False
) -> DataFrame:
    """Compute the non-empty bins of a 2D histogram (panel 'joint') and both marginal histograms ('x', 'y').

    With ``shared_range`` both axes use the same range, as needed for a predicted-versus-actual plot.
    """
    require_numeric(df, x, y)
    points = df.where(is_finite(x, y)).select(
        column(x).cast("double").alias("x"), column(y).cast("double").alias("y")
    )
    bound_exprs = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for bound in ("min", "max")
        for axis in "xy"
    }
    if shared_range:
        bound_exprs |= dict.fromkeys(["min_x", "min_y"], "min(least(x, y))")
        bound_exprs |= dict.fromkeys(["max_x", "max_y"], "max(greatest(x, y))")
    bounds = points.agg(*named_exprs(**bound_exprs)).first()
    ranges = {
        axis: [
            lit(bounds[f"{bound}_{axis}"]).cast("double") for bound in ("min", "max")
        ]
        for axis in "xy"
    }
    cells = points.groupBy(
        *[
            equal_width_bin(axis, *ranges[axis], bins).alias(f"{axis}_bin")
            for axis in "xy"
        ]
    ).count()
    panels = cells.groupingSets(
        [["x_bin", "y_bin"], ["x_bin"], ["y_bin"]], "x_bin", "y_bin"
    )
    return panels.agg(F.sum("count").alias("n")).select(
        expr(
            "CASE WHEN y_bin IS NULL THEN 'x' WHEN x_bin IS NULL THEN 'y' ELSE 'joint' END AS panel"
        ),
        "x_bin",
        "y_bin",
        *[
            grid_point(*ranges[axis], f"{axis}_bin", bins).alias(f"{axis}_low")
            for axis in "xy"
        ],
        "n",
    )
