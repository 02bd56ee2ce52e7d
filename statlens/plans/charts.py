"""Jobs that compute and write the data for multiple charts in one run."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from statlens.operators.charts import ChartBuilder, chart_data
from statlens.operators.cleaning import drop_missing, is_complete
from statlens.operators.reshape import create_local_df
from statlens.operators.sets import union_with_labels
from statlens.operators.views import ViewResult, summarise_against
from statlens.session import run_concurrently
from statlens.sources.outputs import Outputs
from statlens.sources.tables import LEADING_BRANDS, MOODS, read_table


class _ChartConfig(NamedTuple):
    kind: str
    table: str
    columns: list[str]
    headline: str


_MEASURES = ["price", "horsepower", "age", "km"]
_CHART_CONFIGS = [
    _ChartConfig("hist", "cars", ["age"], "max(mean)"),
    _ChartConfig("hist_density", "cars", ["age"], "max(mean)"),
    _ChartConfig("qq", "cars", ["age"], "max(skewness)"),
    _ChartConfig("box", "cars", ["price"], "max(median)"),
    _ChartConfig("bar", "cars", ["brand"], "max(n)"),
    _ChartConfig("stackcolumn", "cars", ["brand", "age_class"], "max(n)"),
    _ChartConfig("stack100column", "cars", ["brand", "age_class"], "max(n)"),
    _ChartConfig("dodgecolumn", "cars", ["brand", "age_class"], "max(n)"),
    _ChartConfig("line", "cars", ["age", "brand", "price"], "max(mean)"),
    _ChartConfig("scatter", "cars", ["km", "price"], "max(r)"),
    _ChartConfig("scatterjoint", "cars", ["km", "price"], "max(r)"),
    _ChartConfig(
        "pairplot",
        "cars",
        _MEASURES,
        "max(value) FILTER (WHERE var_a = 'price' AND var_b = 'horsepower')",
    ),
    _ChartConfig(
        "cormatrix",
        "cars",
        _MEASURES,
        "max(r) FILTER (WHERE col_var = 'price' AND row_var = 'horsepower')",
    ),
    _ChartConfig(
        "confmat",
        "cases",
        ["truth", "predicted"],
        "try_divide(coalesce(sum(n * int(row_no = col_no)), 0), {n_used})",
    ),
    _ChartConfig("auc", "cases", ["truth", "prob"], "max(auc)"),
]


def chart_data_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one table per chart kind from the leading brands' listings and the predictions; return headline metrics."""
    outputs = Outputs(spark, output_dir)
    source_dfs = {
        "cars": read_table(spark, data_dir, "used_cars").where(
            col("brand").isin(LEADING_BRANDS)
        ),
        "cases": read_table(spark, data_dir, "class_predictions").where(
            "truth IN (0, 1)"
        ),
    }
    builders, complete_counts = {
        name: ChartBuilder(df) for name, df in source_dfs.items()
    }, {}
    for name, df in source_dfs.items():
        count_exprs = [
            count_if(is_complete(df, config.columns)).alias(config.kind)
            for config in _CHART_CONFIGS
            if config.table == name
        ]
        complete_counts |= df.agg(*count_exprs).first().asDict()

    def write_chart(config: _ChartConfig) -> tuple:
        chart_df = outputs.write_table(
            config.kind, builders[config.table].data(config.columns, config.kind)
        )
        headline_expr = config.headline.format(n_used=complete_counts[config.kind])
        return (
            config.kind,
            complete_counts[config.kind],
            *chart_df.selectExpr(f"double({headline_expr})", "count(1)").first(),
        )

    rows = run_concurrently(spark, write_chart, _CHART_CONFIGS, threads=8)
    return create_local_df(
        spark, rows, "kind string, n_used bigint, headline double, n_stored bigint"
    )


def variable_views_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every supported view of two sets of car variables, and report the views skipped due to column types."""
    cars_df = read_table(spark, data_dir, "used_cars")
    outputs = Outputs(spark, output_dir)
    views = [
        ("_".join(variables), name, view)
        for variables in (
            ["price", "gearbox", "age_class"],
            ["age", "horsepower", "fuel"],
        )
        for name, view in summarise_against(
            cars_df, variables[0], variables[1:]
        ).items()
    ]

    def write_view(entry: tuple[str, str, ViewResult]) -> tuple:
        variables, name, view = entry
        row_count = (
            None
            if view.refusal
            else outputs.write_table(f"{variables}/{name}", view.table).count()
        )
        return variables, name, row_count, view.refusal

    rows = run_concurrently(spark, write_view, views, threads=8)
    return create_local_df(
        spark,
        rows,
        "variables string, view_name string, n_stored bigint, refusal string",
    )


def customer_chart_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard data: shopper counts and spend by stated mood and country, and ROC AUC and accuracy per model."""
    levels = {"mood": [mood for mood in MOODS if mood != "no opinion"]}
    shoppers_df = drop_missing(
        read_table(spark, data_dir, "shoppers"), ["country", "annual_spend"]
    )
    predictions_df = read_table(spark, data_dir, "class_predictions").where(
        "truth IN (0, 1)"
    )

    bar_df = chart_data(shoppers_df, "mood", "bar", levels=levels)
    stacked_df = chart_data(
        shoppers_df, ["country", "mood", "annual_spend"], "stackcolumn", levels=levels
    )
    max_bar_df = summarise_against(
        shoppers_df, "annual_spend", ["mood", "country"], ["max_bar"], levels
    )["max_bar"].table
    metrics_df = chart_data(
        predictions_df, ["truth", "prob", "model_name"], "auc"
    ).where("coalesce(point_no, 0) = 0")
    chart_dfs = {
        "bar": bar_df.selectExpr("'mood' AS panel", "level", "position", "n AS value"),
        "stackcolumn": stacked_df.selectExpr(
            "country AS panel",
            "mood AS level",
            "mood_position AS position",
            "n AS value",
            "n_lower AS base",
        ),
        "max_bar": max_bar_df.selectExpr(
            "variable AS panel", "level", "position", "max AS value"
        ),
        "auc": metrics_df.selectExpr(
            "model_name AS panel",
            "stack(2, 'area', 1, auc, 'accuracy', 2, accuracy) AS (level, position, value)",
        ),
    }
    return union_with_labels(chart_dfs, "chart").selectExpr(
        "chart",
        "panel",
        "level",
        "int(position) AS position",
        "double(value) AS value",
        "double(base) AS base",
    )


def pair_plot_by_hue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density and scatter plot data for shopper income, spend and first behaviour score, coloured by tier."""
    return chart_data(
        read_table(spark, data_dir, "shoppers"),
        ["income", "annual_spend", "x1"],
        "pairplot",
        hue="tier",
    )
