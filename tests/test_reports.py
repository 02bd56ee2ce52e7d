"""Tests for the chart data reports and the side outputs written by the cleaning jobs."""

import pytest

from statlens.operators.charts import CHART_KINDS, ChartBuilder, chart_data
from statlens.operators.distribution import Distribution
from statlens.operators.views import summarise_against
from statlens.plans import charts, cleaning
from statlens.sources.outputs import Outputs
from statlens.sources.tables import AGE_CLASSES, LEADING_BRANDS, read_table
from tests.support import assert_rows, read_pandas_table, pairwise_auc


def test_chart_data_report_summarises_every_chart_kind(spark, awkward_dir, tmp_path):
    cars = read_pandas_table(awkward_dir, "used_cars")
    cars = cars[cars.brand.isin(LEADING_BRANDS)]
    predictions = read_pandas_table(awkward_dir, "class_predictions").query(
        "truth in (0, 1)"
    )
    chart_specs = {
        "hist hist_density": (cars[["age"]], lambda pdf: pdf.age.mean()),
        "qq": (
            cars[["age"]],
            lambda pdf: (
                ((pdf.age - pdf.age.mean()) / pdf.age.std(ddof=0)) ** 3
            ).mean(),
        ),
        "box": (cars[["price"]], lambda pdf: pdf.price.median()),
        "bar": (cars[["brand"]], lambda pdf: pdf.value_counts().max()),
        "stackcolumn stack100column dodgecolumn": (
            cars[["brand", "age_class"]],
            lambda pdf: pdf.value_counts().max(),
        ),
        "line": (
            cars[["age", "brand", "price"]],
            lambda pdf: pdf.groupby(["age", "brand"]).price.mean().max(),
        ),
        "scatter scatterjoint": (
            cars[["km", "price"]],
            lambda pdf: pdf.km.corr(pdf.price),
        ),
        "pairplot cormatrix": (
            cars[["price", "horsepower", "age", "km"]],
            lambda pdf: pdf.price.corr(pdf.horsepower),
        ),
        "confmat": (
            predictions[["truth", "predicted"]],
            lambda pdf: (pdf.truth == pdf.predicted).mean(),
        ),
        "auc": (
            predictions[["truth", "prob"]],
            lambda pdf: pairwise_auc(pdf.truth, pdf.prob),
        ),
    }
    result_df = charts.chart_data_report(spark, awkward_dir, str(tmp_path))
    store = Outputs(spark, str(tmp_path))
    expected = [
        (
            kind,
            len(pdf.dropna()),
            metric_fn(pdf.dropna()),
            store.read_table(kind).count(),
        )
        for kinds, (pdf, metric_fn) in chart_specs.items()
        for kind in kinds.split()
    ]
    assert len(expected) == len(CHART_KINDS)
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    "kind, among, figure",
    [
        ("hist", ["fuel"], "percent"),
        ("box", ["fuel", "price"], "whisker_high"),
        ("dodgecolumn", ["fuel", "gearbox", "price"], "ci_high"),
        ("scatter", ["km", "price", "fuel"], "band_high"),
    ],
)
def test_charts_with_optional_columns(spark, awkward_dir, kind, among, figure):
    assert (
        chart_data(read_table(spark, awkward_dir, "used_cars"), among, kind)
        .where(f"{figure} > 0")
        .count()
        >= 3
    )


def test_rejects_unknown_chart_kind_and_wrong_column_count(spark):
    with pytest.raises(ValueError, match="unknown chart kind"):
        chart_data(spark.range(1), "id", "pie")
    with pytest.raises(ValueError, match="1 column"):
        chart_data(spark.range(1), "id", "scatter")


def test_cleaning_reports_reflect_job_parameters(spark, awkward_dir, tmp_path):
    raw_cars = read_pandas_table(awkward_dir, "raw_cars")
    store = Outputs(spark, str(tmp_path))
    cleaned_df = cleaning.clean_raw_cars(
        spark,
        awkward_dir,
        store.folder,
        euros_per_dollar=2,
        first_year=2000,
        last_year=2010,
    )
    assert_rows(
        cleaned_df.selectExpr("min(reg_year)", "max(reg_year)", "max(price_eur)"),
        [(2000, 2010, 14_500)],
    )
    invalid_years = raw_cars.reg_year[~raw_cars.reg_year.between(2000, 2010)]
    assert_rows(
        store.read_table("implausible_years"), invalid_years.value_counts().items()
    )
    missing_counts = (
        store.read_table("missing_counts")
        .where("column_name = 'reg_year'")
        .orderBy("stage")
        .collect()
    )
    assert [row["n_missing"] for row in missing_counts] == [
        *[raw_cars.reg_year.isna().sum()] * 2,
        len(invalid_years),
        0,
        0,
    ]


def test_skipped_orders_report_matches_invalid_counts(spark, awkward_dir, tmp_path):
    revenue_df = cleaning.branch_revenue_valid(spark, awkward_dir, str(tmp_path))
    skipped_counts_df = (
        Outputs(spark, str(tmp_path))
        .read_table("skipped_orders")
        .groupBy("branch")
        .count()
    )
    assert_rows(
        skipped_counts_df,
        revenue_df.where("n_invalid > 0").select("branch", "n_invalid").collect(),
    )


def test_available_views_depend_on_column_types(spark, awkward_dir, tmp_path):
    results = {
        row[:2]: row[2:]
        for row in charts.variable_views_report(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    expected_errors = {
        ("price_gearbox_age_class", view): "not numeric: gearbox"
        for view in ("line", "scatter")
    }
    categorical_views = ("hist", "bar", "max_bar", "box")
    expected_errors |= {
        ("age_horsepower_fuel", view): "not categorical: horsepower"
        for view in categorical_views
    }
    assert len(results) == 14
    for (variables, view), (store, error) in results.items():
        assert error == expected_errors.get((variables, view))
        assert (
            error
            or 0
            < store
            == Outputs(spark, str(tmp_path)).read_table(f"{variables}/{view}").count()
        )
    cars = read_pandas_table(awkward_dir, "used_cars", ["age", "horsepower", "fuel"])
    assert results["age_horsepower_fuel", "line"][0] == len(
        cars.groupby(["fuel", "age"])
    )
    store = Outputs(spark, str(tmp_path))
    means = cars.groupby(["fuel", "age"]).horsepower.mean()
    line_df = store.read_table("age_horsepower_fuel/line").select("fuel", "age", "mean")
    assert_rows(line_df, [(*key, mean) for key, mean in means.items()])
    prices_by_gearbox = (
        read_pandas_table(awkward_dir, "used_cars", ["price"]).groupby("gearbox").price
    )
    for view, statistic in (("box", "median"), ("max_bar", "max")):
        view_df = store.read_table(f"price_gearbox_age_class/{view}").where(
            "variable = 'gearbox'"
        )
        assert_rows(
            view_df.select("level", statistic).dropna(),
            prices_by_gearbox.agg(statistic).items(),
        )


def test_stacked_and_box_charts_use_declared_level_order(spark, sample_dir):
    cars_df = read_table(spark, sample_dir, "used_cars")
    levels = {"age_class": AGE_CLASSES}
    stacked_df = chart_data(
        cars_df, ["gearbox", "age_class"], "stack100column", levels=levels
    ).where("gearbox = 'automatic'")
    stacked_rows = stacked_df.orderBy("percent_lower", "age_class_position").collect()
    assert [row.age_class for row in stacked_rows] == AGE_CLASSES and stacked_rows[
        -1
    ].percent_upper == 100
    box_rows = (
        summarise_against(cars_df, "price", "age_class", ["box"], levels)["box"]
        .table.orderBy("position")
        .collect()
    )
    assert [row.level for row in box_rows] == AGE_CLASSES[: len(box_rows)]


def test_chart_builder_reuses_distribution_across_charts(
    spark, sample_dir, monkeypatch
):
    calls, original_of = [], Distribution.of
    monkeypatch.setattr(
        Distribution, "of", lambda *args: calls.append(args) or original_of(*args)
    )
    builder = ChartBuilder(read_table(spark, sample_dir, "used_cars"))
    assert (
        all(
            builder.data("age", kind).count() for kind in ("hist", "hist_density", "qq")
        )
        and len(calls) == 1
    )


def test_bar_view_counts_numeric_and_categorical_columns(spark, awkward_dir):
    (bar_view,) = summarise_against(
        read_table(spark, awkward_dir, "used_cars"), "price", "fuel", ["bar"]
    ).values()
    cars = read_pandas_table(awkward_dir, "used_cars")
    assert_rows(
        bar_view.table.groupBy("variable").sum("n"),
        [("price", cars.price.count()), ("fuel", len(cars))],
    )
