"""Summary views of a numeric column against one or two other columns, selected by column type."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from statlens.functions.columns import (
    Names,
    ColumnTypeError,
    column,
    names,
    require_categorical,
    require_numeric,
)
from statlens.operators.boxes import box_extreme_groups
from statlens.operators.frequencies import frequency_table, max_by_level
from statlens.operators.histograms import (
    binned_group_counts,
    faceted_histogram,
    quantile_bins,
)
from statlens.operators.levels import (
    Levels,
    filter_declared_levels,
    filter_top_levels,
    with_level_positions,
)
from statlens.operators.pair_matrix import pair_matrix
from statlens.operators.sets import union_with_labels
from statlens.operators.trends import line_series, smooth_trend
from statlens.session import run_concurrently


@dataclass(frozen=True)
class ViewResult:
    """A view's DataFrame, or the error message if the view does not support the column types."""

    table: DataFrame | None = None
    refusal: str | None = None


def _build_bar_view(df: DataFrame, levels: Mapping, x: str, *others: str) -> DataFrame:
    require_categorical(df, *others)
    if len(others) == 2:
        return binned_group_counts(df, x, *others)
    counts_df = frequency_table(df, others[0], levels.get(others[0]))
    return union_with_labels(
        {x: quantile_bins(df, x), others[0]: counts_df}, "variable"
    )


def _build_max_bar_view(
    df: DataFrame, levels: Mapping, x: str, *others: str
) -> DataFrame:
    def compute_level_maxima(by: str) -> DataFrame:
        return max_by_level(df, x, by, levels.get(by)).withColumn(
            "level", column("level").cast("string")
        )

    require_categorical(df, *others)
    return union_with_labels(
        {by: compute_level_maxima(by) for by in others}, "variable"
    )


def _build_box_view(df: DataFrame, levels: Mapping, x: str, *others: str) -> DataFrame:
    def compute_box_stats(by: str) -> DataFrame:
        boxes_df = box_extreme_groups(df, x, by, levels.get(by))
        return boxes_df.withColumn(by, column(by).cast("string")).withColumnRenamed(
            by, "level"
        )

    require_categorical(df, *others)
    return union_with_labels({by: compute_box_stats(by) for by in others}, "variable")


def _make_curve_builder(curve_fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def build_curve_view(
        df: DataFrame, _: Mapping, x: str, y: str, *hue: str
    ) -> DataFrame:
        require_numeric(df, y)
        require_categorical(df, *hue)
        return curve_fn(filter_top_levels(df, hue), x, y, hue)

    return build_curve_view


_VIEW_BUILDERS = {
    "hist": lambda df, _, x, *facets: faceted_histogram(df, x, facets),
    "bar": _build_bar_view,
    "max_bar": _build_max_bar_view,
    "box": _build_box_view,
    "line": _make_curve_builder(line_series),
    "scatter": _make_curve_builder(smooth_trend),
    "pairs": lambda df, _, *cols: pair_matrix(df, cols),
}


def summarise_against(
    df: DataFrame,
    x: str,
    others: Names,
    views: Sequence[str] = tuple(_VIEW_BUILDERS),
    levels: Levels = None,
) -> dict[str, ViewResult]:
    """Build summary views of the numeric column ``x`` against the one or two columns in ``others``.

    'hist', 'bar', 'max_bar' and 'box' require categorical columns; 'line' and 'scatter' require a numeric column,
    optionally followed by a categorical one; 'pairs' accepts any type. A view that does not support the column types
    reports the error in ``refusal`` without affecting the other views.

    ``levels`` declares the category order per column. Undeclared values are then filtered out, bars and boxes follow
    that order, and the other views report each level's position as ``<name>_position``.
    """
    others = names(others)
    require_numeric(df, x)
    if len(others) not in (1, 2) or set(views) - set(_VIEW_BUILDERS):
        raise ValueError(
            f"give one or two further variables, and views among {', '.join(_VIEW_BUILDERS)}"
        )

    def build_view(view_name: str) -> ViewResult:
        try:
            view_df = _VIEW_BUILDERS[view_name](
                filter_declared_levels(df, others, levels), levels or {}, x, *others
            )
            return ViewResult(table=with_level_positions(view_df, levels))
        except ColumnTypeError as error:
            return ViewResult(refusal=str(error))

    return dict(zip(views, run_concurrently(df.sparkSession, build_view, views)))
