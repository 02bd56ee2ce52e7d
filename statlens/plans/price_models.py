"""Least-squares models of used-car prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from statlens.functions.numeric import added
from statlens.functions.parsing import parse_currency, parse_quantity
from statlens.models.base import NotEnoughData
from statlens.models.least_squares import (
    LinearModel,
    cross_validate,
    fit_linear,
    fit_polynomials,
)
from statlens.operators.cleaning import drop_missing
from statlens.operators.regression import evaluate_model, leaderboard
from statlens.operators.reshape import linspace_df
from statlens.operators.sampling import deal_in_turn
from statlens.operators.sets import append
from statlens.operators.sizing import checkpointed
from statlens.plans._learning import output_schema
from statlens.sources.outputs import Outputs
from statlens.sources.tables import read_table
from statlens.streaming.summaries import get_latest_records

NUMERIC_FEATURES = ["horsepower", "age", "km"]
SQUARED_FEATURES = {f"{name}_squared": f"{name} * {name}" for name in NUMERIC_FEATURES}
INDICATOR_FEATURES = {
    "is_automatic": "int(gearbox <=> 'automatic')",
    "is_diesel": "int(fuel <=> 'diesel')",
    "had_accident": "int(accident <=> true)",
}
WORKFLOW_FEATURES = {
    "age_only": ["age"],
    "linear": NUMERIC_FEATURES,
    "quadratic": [*NUMERIC_FEATURES, *SQUARED_FEATURES],
    "with_categories": [*NUMERIC_FEATURES, *INDICATOR_FEATURES],
}


@output_schema(
    "degree int, point_no int, age double, fitted double, rmse double, n bigint"
)
def polynomial_fit_comparison(
    spark: SparkSession,
    data_dir: str,
    degrees: Sequence[int] = (1, 4, 10),
    points: int = 300,
) -> DataFrame:
    """Fit price-by-age polynomials of several degrees; return curves and training RMSE to show under- and overfitting."""
    models = fit_polynomials(
        read_table(spark, data_dir, "used_cars"), "age", "price", degrees
    )
    if not models:
        raise NotEnoughData("there are too few distinct ages")
    curves = []
    for degree, model in models.items():
        grid = linspace_df(spark, model.low, model.high, points, "age")
        output_cols = {
            "degree": lit(degree),
            "fitted": col("prediction"),
            "rmse": lit(model.rmse),
            "n": lit(model.rows),
        }
        curves.append(model.transform(grid).withColumns(output_cols))
    return append(curves)


@output_schema("model string, dataset string, metric string, value double, n bigint")
def evaluate_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear price model, holding out every fourth listing, and evaluate it on the train and test sets."""
    cars = drop_missing(
        read_table(spark, data_dir, "used_cars").select(
            "car_id", "price", *NUMERIC_FEATURES
        )
    )
    split_df = checkpointed(deal_in_turn(cars, ["car_id"], 4)).withColumn(
        "dataset", expr("if(fold = 4, 'test', 'train')")
    )
    model = fit_linear(split_df.where("dataset = 'train'"), NUMERIC_FEATURES, "price")
    # Null placeholder rows ensure that each split appears in the report even if it is empty.
    placeholder_df = spark.range(1).selectExpr(
        "explode(array('train', 'test')) AS dataset"
    )
    return evaluate_model(
        model, append([split_df, placeholder_df]), "price", "dataset"
    ).withColumn("model", lit("linear"))


@output_schema(
    "workflow_id string, rmse double, rmse_rank int, rsq double, rsq_rank int"
)
def cross_validate_price_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 5
) -> DataFrame:
    """Cross-validate and rank four price workflows. Per-fold metrics are written to ``fold_metrics``."""
    cars = drop_missing(read_table(spark, data_dir, "used_cars"), "price")
    encoded_df = cars.select(
        "car_id",
        "price",
        *NUMERIC_FEATURES,
        *[expr(sql).alias(name) for name, sql in INDICATOR_FEATURES.items()],
    )
    fold_metrics = cross_validate(
        checkpointed(deal_in_turn(encoded_df, ["car_id"], folds)),
        "price",
        WORKFLOW_FEATURES,
        folds,
        impute=NUMERIC_FEATURES,
        derive=lambda imputed_df: imputed_df.withColumns(
            {name: expr(sql) for name, sql in SQUARED_FEATURES.items()}
        ),
    )
    return leaderboard(
        Outputs(spark, output_dir).write_table("fold_metrics", fold_metrics),
        "workflow_id",
    )


@output_schema(
    "ad_id bigint, crawl_id bigint, n_filled int, estimate double, asking_eur double"
)
def appraise_car_adverts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    euros_per_dollar: float = 0.89,
) -> DataFrame:
    """Predict each advert's price from its latest crawl, and write it with the asking price to ``appraisals``.

    The model and its imputation values are loaded from ``model_dir``, the ``output_dir`` of an earlier run. If it is
    omitted, they are first fitted on ``used_cars`` and saved as ``price_model``.
    """
    outputs = Outputs(spark, output_dir)
    if model_dir is None:
        fitted_model = fit_linear(
            read_table(spark, data_dir, "used_cars"),
            NUMERIC_FEATURES,
            "price",
            fill_gaps=True,
        )
        outputs.write_json("price_model", fitted_model.as_document())
    model = LinearModel.from_document(
        Outputs(spark, model_dir or outputs.folder).read_json("price_model")
    )

    crawls = read_table(spark, data_dir, "raw_cars").drop(
        "listed_text", "title", "brand"
    )
    adverts = get_latest_records(crawls, "ad_id", "crawled_at", "crawl_id")
    features = {
        "horsepower": expr("if(horsepower > 0, horsepower, NULL)"),
        "age": expr(
            "if(reg_year BETWEEN 1900 AND year(crawled_at), year(crawled_at) - reg_year, NULL)"
        ),
        "km": parse_quantity("odometer_text", "km") / 1000,
    }
    appraisals = adverts.withColumns(features).select(
        "ad_id",
        "crawl_id",
        added(col(name).isNull().cast("int") for name in NUMERIC_FEATURES).alias(
            "n_filled"
        ),
        model.prediction().alias("estimate"),
        parse_currency("price_text", rate=euros_per_dollar).alias("asking_eur"),
    )
    return outputs.write_table("appraisals", appraisals)
