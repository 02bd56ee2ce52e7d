"""A single entry point for computing the data for every chart kind. Rendering is left to the caller."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_and, bool_or, count

from statlens.functions.columns import (
    Names,
    column,
    columns,
    is_numeric,
    names,
    require_numeric,
)
from statlens.operators.boxes import box_by_group, box_stats
from statlens.operators.classification import confusion_matrix
from statlens.operators.cleaning import drop_missing
from statlens.operators.correlation import pearson_test, target_correlations
from statlens.operators.distribution import Distribution
from statlens.operators.frequencies import frequency_table, stacked_shares
from statlens.operators.histograms import histogram_of, joint_distribution
from statlens.operators.intervals import mean_interval
from statlens.operators.joins import lookup_join
from statlens.operators.levels import (
    Levels,
    filter_declared_levels,
    with_level_positions,
)
from statlens.operators.normality import normality_test_from_counts, qq_normal_of
from statlens.operators.pair_matrix import MAX_COLUMNS, pair_matrix, pair_plot
from statlens.operators.roc import roc_curve
from statlens.operators.sets import append, union_with_labels
from statlens.operators.sizing import checkpointed, materialize, with_totals
from statlens.operators.trends import line_series, linear_trend


@dataclass(frozen=True)
class _ChartContext:
    """The input rows for one chart, plus a result cache shared by all charts of the same table."""

    df: DataFrame
    levels: Mapping[str, Sequence]
    results: dict = field(default_factory=dict)
    locks: dict = field(default_factory=dict)

    def once(self, key: Hashable, compute: Callable[[], object]):
        """Return the cached result for ``key``, computing it on first use. Thread-safe."""
        with self.locks.setdefault(key, Lock()):
            if key not in self.results:
                self.results[key] = compute()
        return self.results[key]


def _with_shape_stats(
    rows: _ChartContext, x: str, build_chart: Callable[[Distribution], DataFrame]
) -> DataFrame:
    require_numeric(rows.df, x)
    distribution = rows.once(("values", x), lambda: Distribution.of(rows.df, x))
    normality_df = rows.once(
        ("normality", x), lambda: checkpointed(normality_test_from_counts(distribution))
    )
    shape_stats_df = normality_df.selectExpr(
        "p_value AS normality_p", "skewness", "excess_kurtosis"
    )
    return with_totals(
        rows.once((build_chart, x), lambda: build_chart(distribution)), shape_stats_df
    )


def _build_bar_chart(rows: _ChartContext, x: str) -> DataFrame:
    return frequency_table(rows.df, x, rows.levels.get(x))


def _build_histogram(rows: _ChartContext, x: str) -> DataFrame:
    return (
        _with_shape_stats(rows, x, histogram_of)
        if is_numeric(rows.df, x) and x not in rows.levels
        else _build_bar_chart(rows, x)
    )


def _build_box_plot(rows: _ChartContext, *among: str) -> DataFrame:
    *by, value = among
    return box_by_group(rows.df, value, by) if by else box_stats(rows.df, value)


def _build_stacked_bars(
    rows: _ChartContext, x: str, hue: str, value: str | None = None
) -> DataFrame:
    return rows.once(
        ("stacks", x, hue, value),
        lambda: stacked_shares(rows.df, x, hue, value, rows.levels.get(hue)),
    )


def _build_grouped_bars(
    rows: _ChartContext, x: str, hue: str, value: str | None = None
) -> DataFrame:
    if value is None:
        return rows.df.groupBy(*columns([x, hue])).agg(count("*").alias("n"))
    return mean_interval(rows.df, value, [x, hue])


def _build_scatter_plot(
    rows: _ChartContext, x: str, y: str, hue: str | None = None
) -> DataFrame:
    def build_layers() -> DataFrame:
        points_df = rows.df.select(
            *columns(hue), column(x).alias("x"), column(y).alias("y")
        )
        layers = {
            "correlation": pearson_test(rows.df, x, y, hue),
            "trend": linear_trend(points_df, "x", "y", hue),
            "points": joint_distribution(rows.df, x, y),
        }
        return checkpointed(union_with_labels(layers, "layer"))

    return rows.once(("scatter", x, y, hue), build_layers)


def _build_roc_curves(
    rows: _ChartContext, truth: str, score: str, by: str | None = None
) -> DataFrame:
    is_positive = column(truth) == 1
    accuracy = avg((is_positive == (column(score) > 0.5)).cast("double")).alias(
        "accuracy"
    )
    is_single_class = (bool_and(is_positive) == bool_or(is_positive)).alias(
        "_one_class"
    )
    group_stats = materialize(
        rows.df.groupBy(*columns(by)).agg(accuracy, is_single_class)
    )
    curves_df = lookup_join(
        roc_curve(rows.df, truth, score, by, with_area=True), group_stats, by
    )
    return append([curves_df, group_stats.df.where("_one_class")]).drop("_one_class")


@dataclass(frozen=True)
class _ChartSpec:
    fewest: int
    most: float
    build: Callable[..., DataFrame]


_CHART_SPECS = {
    "hist": _ChartSpec(1, 1, lambda rows, x: _build_histogram(rows, x).drop("density")),
    "hist_density": _ChartSpec(1, 1, _build_histogram),
    "qq": _ChartSpec(1, 1, lambda rows, x: _with_shape_stats(rows, x, qq_normal_of)),
    "box": _ChartSpec(1, 2, _build_box_plot),
    "bar": _ChartSpec(1, 1, _build_bar_chart),
    "stackcolumn": _ChartSpec(
        2,
        3,
        lambda *args: _build_stacked_bars(*args).drop(
            "percent", "percent_lower", "percent_upper"
        ),
    ),
    "stack100column": _ChartSpec(
        2, 3, lambda *args: _build_stacked_bars(*args).drop("n_lower", "n_upper")
    ),
    "dodgecolumn": _ChartSpec(2, 3, _build_grouped_bars),
    "line": _ChartSpec(3, 3, lambda rows, x, hue, y: line_series(rows.df, x, y, hue)),
    "scatter": _ChartSpec(
        2,
        3,
        lambda *args: _build_scatter_plot(*args).where(
            "layer != 'points' OR panel = 'joint'"
        ),
    ),
    "scatterjoint": _ChartSpec(2, 3, _build_scatter_plot),
    "pairplot": _ChartSpec(
        2, MAX_COLUMNS, lambda rows, *among: pair_matrix(rows.df, among)
    ),
    "cormatrix": _ChartSpec(
        2, float("inf"), lambda rows, *among: target_correlations(rows.df, among)
    ),
    "confmat": _ChartSpec(
        2,
        2,
        lambda rows, truth, predicted: confusion_matrix(
            rows.df, truth, predicted, [1, 0]
        ),
    ),
    "auc": _ChartSpec(2, 3, _build_roc_curves),
}

CHART_KINDS = tuple(_CHART_SPECS)


class ChartBuilder:
    """Builds data for multiple charts of one table, caching shared intermediate results."""

    def __init__(self, df: DataFrame, levels: Levels = None) -> None:
        self._rows = _ChartContext(df, levels or {})

    def data(self, among: Names, kind: str, hue: str | None = None) -> DataFrame:
        """See :func:`chart_data`."""
        among, levels = names(among), self._rows.levels
        if kind not in _CHART_SPECS:
            raise ValueError(
                f"unknown chart kind {kind!r}; choose from {', '.join(_CHART_SPECS)}"
            )
        if not _CHART_SPECS[kind].fewest <= len(among) <= _CHART_SPECS[kind].most:
            raise ValueError(
                f"a {kind} chart cannot be made from {len(among)} column(s)"
            )
        if hue is not None and kind != "pairplot":
            raise ValueError(
                "only a pairplot takes its hue by name; other kinds have it among their columns"
            )
        filtered_df = filter_declared_levels(
            self._rows.df, [*among, *names(hue)], levels
        )
        if hue is not None:
            return with_level_positions(pair_plot(filtered_df, among, hue), levels)
        context = replace(self._rows, df=drop_missing(filtered_df, among))
        return with_level_positions(_CHART_SPECS[kind].build(context, *among), levels)


def chart_data(
    df: DataFrame,
    among: Names,
    kind: str,
    *,
    hue: str | None = None,
    levels: Levels = None,
) -> DataFrame:
    """Compute the data for a chart, excluding rows with missing values in the chart's columns.

    ============================================  ==========================================================
    kind                                          columns
    ============================================  ==========================================================
    hist, hist_density, qq, bar                   x
    box                                           [group,] value
    stackcolumn, stack100column, dodgecolumn      x, hue[, value]; rows are counted if there is no value
    line                                          x, hue, value
    scatter, scatterjoint                         x, y[, hue]
    pairplot, cormatrix                           two or more; cormatrix takes the first as its target
    confmat                                       0/1 truth, predicted label
    auc                                           0/1 truth, probability[, group]; with area and accuracy
    ============================================  ==========================================================

    ``levels`` declares the category order per column. Undeclared values are filtered out, bar and stacked charts follow
    that order and include every level, and each such column gets a ``<name>_position`` column. A pairplot of numeric
    columns accepts a ``hue``, in which case the result comes from :func:`pair_plot`.
    """
    return ChartBuilder(df, levels).data(among, kind, hue)
