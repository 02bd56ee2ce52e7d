"""Tests for the least-squares jobs against NumPy's solver."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from statlens.models.base import NotEnoughData
from statlens.models.least_squares import fit_linear, fit_polynomials
from statlens.models.logistic import fit_logistic
from statlens.operators.regression import evaluate_model
from statlens.plans import price_models
from statlens.sources.outputs import Outputs
from tests.support import assert_rows, read_pandas_table


def scores(train, test, features):
    coefficients = np.linalg.lstsq(
        train[features].assign(one=1).to_numpy(float), train.price, rcond=None
    )[0]
    predictions = test[features].assign(one=1).to_numpy(float) @ coefficients
    return (
        np.sqrt(np.mean((predictions - test.price) ** 2)),
        np.corrcoef(predictions, test.price)[0, 1] ** 2,
    )


def test_polynomial_fits_match_numpy(spark, data_dir):
    cars = read_pandas_table(data_dir, "used_cars", ["age", "price"])
    degrees = (1, 4, 10, 20)
    expected = []
    for degree in degrees:
        curve = np.polynomial.Legendre.fit(cars.age, cars.price, degree)
        rmse = np.sqrt(np.mean((curve(cars.age) - cars.price) ** 2))
        expected += [
            (degree, index, *point, rmse, len(cars))
            for index, point in enumerate(zip(*curve.linspace(300)))
        ]
    assert_rows(
        price_models.polynomial_fit_comparison(spark, data_dir, degrees),
        expected,
        rel=1e-6,
    )


def test_polynomial_degree_must_be_below_distinct_value_count(spark):
    df = spark.createDataFrame(
        [(x % 3, float(x)) for x in range(30)], "x int, y double"
    )
    assert list(fit_polynomials(df, "x", "y", [1, 2, 3])) == [1, 2]
    with pytest.raises(ValueError, match="degrees"):
        fit_polynomials(df, "x", "y", [21])


def test_price_model_metrics_on_train_and_test_splits(spark, data_dir):
    cars = (
        read_pandas_table(
            data_dir, "used_cars", ["price", *price_models.NUMERIC_FEATURES]
        )
        .sort_values("car_id")
        .reset_index()
    )
    splits = {"train": cars[cars.index % 4 != 3], "test": cars[cars.index % 4 == 3]}
    expected = [
        ("linear", name, metric, value, len(split))
        for name, split in splits.items()
        for metric, value in zip(
            ["rmse", "rsq"],
            scores(splits["train"], split, price_models.NUMERIC_FEATURES),
        )
    ]
    assert_rows(price_models.evaluate_price_model(spark, data_dir), expected)


def test_fit_linear_rejects_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "3 * id + 0.1D AS b", "7 AS flat", "id % 7 AS y"
    )
    for features in (["a", "b"], ["a", "flat"]):
        with pytest.raises(NotEnoughData):
            fit_linear(df, features, "y")


def test_evaluate_model_accepts_mllib_regressors_and_rejects_classifiers(spark):
    df = spark.range(40).selectExpr(
        "id AS x", "double(id + id % 3) AS y", "double(id % 3 = 0) AS flag"
    )
    assembler = VectorAssembler(inputCols=["x"], outputCol="features")
    regressor = Pipeline(
        stages=[assembler, LinearRegression(labelCol="y", predictionCol="guess")]
    ).fit(df)
    assert_rows(
        evaluate_model(regressor, df, "y"),
        evaluate_model(fit_linear(df, ["x"], "y"), df, "y").collect(),
    )
    for classifier in (
        Pipeline(
            stages=[assembler, LogisticRegression(labelCol="flag", maxIter=1)]
        ).fit(df),
        fit_logistic(df, ["x"], "flag"),
    ):
        with pytest.raises(TypeError, match="not a regression model"):
            evaluate_model(classifier, df, "flag")


def test_cross_validation_metrics_match_numpy(spark, data_dir, tmp_path):
    cars = (
        read_pandas_table(data_dir, "used_cars", ["price"])
        .sort_values("car_id")
        .reset_index()
    )
    cars = cars.assign(
        is_automatic=cars.gearbox == "automatic",
        is_diesel=cars.fuel == "diesel",
        had_accident=cars.accident.eq(True),
    )
    numeric_cols = price_models.NUMERIC_FEATURES
    fold_metrics = {}
    for fold in range(5):
        held_out = cars.index % 5 == fold
        imputed = cars.fillna(cars[~held_out][numeric_cols].mean())
        imputed[list(price_models.SQUARED_FEATURES)] = imputed[numeric_cols] ** 2
        for name, features in price_models.WORKFLOW_FEATURES.items():
            fold_metrics[name, fold + 1] = (
                held_out.sum(),
                *scores(imputed[~held_out], imputed[held_out], features),
            )
    mean_metrics = {
        name: np.mean([fold_metrics[name, fold][1:] for fold in range(1, 6)], axis=0)
        for name in price_models.WORKFLOW_FEATURES
    }
    expected = [
        (
            name,
            rmse,
            1 + sum(other[0] < rmse for other in mean_metrics.values()),
            rsq,
            1 + sum(other[1] > rsq for other in mean_metrics.values()),
        )
        for name, (rmse, rsq) in mean_metrics.items()
    ]
    assert_rows(
        price_models.cross_validate_price_models(spark, data_dir, str(tmp_path)),
        expected,
        rel=1e-6,
    )
    fold_metrics_df = Outputs(spark, str(tmp_path)).read_table("fold_metrics")
    assert_rows(
        fold_metrics_df,
        [(*key, *metrics) for key, metrics in fold_metrics.items()],
        rel=1e-6,
    )
