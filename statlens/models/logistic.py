"""Binary and multinomial L2-regularised logistic regression on standardised features.

Newton's method converges in a few passes, whereas MLlib's quasi-Newton solver needs many dozens. All candidates
and folds of a hyperparameter search share those passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from statlens.functions.columns import column
from statlens.functions.numeric import weighted_sum
from statlens.models.base import NotEnoughData
from statlens.models.labelled import (
    NO_FOLD,
    Classifier,
    Fit,
    Labelled,
    MatrixClassifier,
)
from statlens.models.newton import DesignSpec, TrustRegionProblem, minimise
from statlens.models.scaling import Scaler
from statlens.operators.joins import lookup_join
from statlens.operators.levels import build_level_index
from statlens.operators.reshape import create_local_df

# Above this many one-hot columns, a dense Hessian costs more than the passes it saves.
MOST_DENSE_LEVELS = 256

_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class LinearClassifier(MatrixClassifier):
    """A linear classifier on standardised features. The last column of ``weights`` holds the intercepts."""

    scaler: Scaler
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights[:, :-1] @ self.scaler.apply(features) + self.weights[:, -1:]

    def with_scores(self, df: DataFrame) -> DataFrame:
        scaled_cols = self.scaler.columns()
        return df.withColumn(
            "scores",
            array(
                *[weighted_sum(scaled_cols, row[:-1], row[-1]) for row in self.weights]
            ),
        )


def _binary_loss(weights: np.ndarray, design: np.ndarray, labels: np.ndarray) -> tuple:
    logits = weights[0] @ design
    exp_neg_abs = np.exp(-np.abs(logits))
    loss = (np.maximum(logits, 0) + np.log1p(exp_neg_abs)).sum() - labels @ logits
    probs = np.where(logits > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)
    return loss, design @ (probs - labels), (design * (probs * (1 - probs))) @ design.T


def _multinomial_loss(
    weights: np.ndarray, design: np.ndarray, labels: np.ndarray
) -> tuple:
    logits = weights @ design
    logits -= logits.max(axis=0)
    probs = np.exp(logits)
    exp_sums = probs.sum(axis=0)
    probs /= exp_sums
    one_hot = labels == np.arange(len(weights))[:, None]
    weighted_design = (probs[:, None] * design).reshape(weights.size, design.shape[1])
    block_diag_mask = np.kron(np.eye(len(weights)), np.ones((len(design), len(design))))
    hessian = (
        block_diag_mask * np.tile(weighted_design @ design.T, len(weights))
        - weighted_design @ weighted_design.T
    )
    return (
        np.log(exp_sums).sum() - (logits * one_hot).sum(),
        (probs - one_hot) @ design.T,
        hessian,
    )


def fit_logistic_models(data: Labelled, fits: Sequence[Fit]) -> list[LinearClassifier]:
    """Fit one model per entry in ``fits``.

    The setting ``c`` (default 1) is the inverse regularisation strength: it scales the summed log loss.
    """
    is_binary = len(data.classes) == 2
    initial_weights = np.zeros(
        (1 if is_binary else len(data.classes), len(data.features) + 1)
    )
    designs = [
        DesignSpec(fold, scaler.apply) for fold, scaler in enumerate(data.scalers)
    ]
    loss_fn = _binary_loss if is_binary else _multinomial_loss
    problems = [
        TrustRegionProblem(
            designs[fit.held_out],
            loss_fn,
            fit.settings.get("c", 1.0),
            initial_weights,
            _TOLERANCE,
        )
        for fit in fits
    ]
    minimise(data, problems)
    return [
        LinearClassifier(data.classes, data.scalers[fit.held_out], problem.weights)
        for fit, problem in zip(fits, problems)
    ]


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, c: float = 1.0
) -> LinearClassifier:
    """Fit a logistic regression on the complete rows. A binary model's score is the log odds of the larger label."""
    with Labelled.cached(df, features, label) as data:
        return fit_logistic_models(data, [Fit({"c": c})])[0]


@dataclass(frozen=True, eq=False)
class MixedClassifier(Classifier):
    """A linear classifier plus one weight per level of a categorical column. Null and unseen levels contribute 0."""

    numeric: LinearClassifier
    category: str
    level_weights: DataFrame

    def with_scores(self, df: DataFrame) -> DataFrame:
        scored_df = lookup_join(
            self.numeric.with_scores(df), self.level_weights, self.category, "left"
        )
        return scored_df.withColumn(
            "scores", expr("array(scores[0] + coalesce(_weight, 0))")
        ).drop("_weight")


def _fit_dense_weights(rows: DataFrame, levels: int, c: float) -> np.ndarray:
    def one_hot_encode(features: np.ndarray) -> np.ndarray:
        return np.vstack([features[:-1], features[-1] == np.arange(levels)[:, None]])

    initial_weights = np.zeros((1, len(rows.columns) - 2 + levels + 1))
    problem = TrustRegionProblem(
        DesignSpec(NO_FOLD, one_hot_encode),
        _binary_loss,
        c,
        initial_weights,
        _TOLERANCE,
    )
    with Labelled.cached(
        rows, [*rows.columns[2:], "_code"], "_label", classes=(0, 1)
    ) as data:
        minimise(data, [problem])
    return problem.weights[0]


def _fit_sparse_weights(rows: DataFrame, levels: int, c: float) -> np.ndarray:
    max_code_df = create_local_df(rows.sparkSession, [(levels,)], "_code bigint")
    encoded_df = (
        OneHotEncoder(inputCol="_code", outputCol="_indicators", dropLast=True)
        .fit(max_code_df)
        .transform(rows)
    )
    train_df = VectorAssembler(
        inputCols=encoded_df.columns[2:], outputCol="features"
    ).transform(encoded_df)
    reg_param = 1 / (c * rows.count())
    estimator = LogisticRegression(
        labelCol="_label",
        regParam=reg_param,
        standardization=False,
        maxIter=500,
        tol=1e-12,
    )
    model = estimator.fit(train_df)
    return np.append(model.coefficients.toArray(), model.intercept)


def fit_logistic_with_category(
    df: DataFrame,
    features: Sequence[str],
    category_col: str,
    label: str,
    c: float = 1.0,
) -> MixedClassifier:
    """Fit a classifier for a 0/1 label on mean-imputed numeric features and an unscaled, one-hot encoded category."""
    valid_df = df.where(column(label).isin(0, 1))
    if valid_df.select(column(label)).distinct().count() < 2:
        raise NotEnoughData("a classifier needs rows of both classes")
    scaler = Scaler.fit(valid_df, features, fill_gaps=True)
    level_index = build_level_index(valid_df, category_col)
    # Codes are zero-based here. Rows without a level get one extra trailing code, which has no one-hot column.
    train_df = lookup_join(valid_df, level_index, category_col, "left").select(
        column(label).alias("_label"),
        expr(f"coalesce(_code - 1, {level_index.rows}) AS _code"),
        *[
            scaled_col.alias(f"_score_{index}")
            for index, scaled_col in enumerate(scaler.columns())
        ],
    )
    weights = (
        _fit_dense_weights
        if level_index.rows <= MOST_DENSE_LEVELS
        else _fit_sparse_weights
    )(train_df, level_index.rows, c)
    numeric_model = LinearClassifier(
        (0, 1), scaler, np.append(weights[: len(features)], weights[-1])[None]
    )
    code_weights = enumerate(weights[len(features) : -1], start=1)
    level_weights_df = level_index.df.join(
        create_local_df(df.sparkSession, code_weights, "_code bigint, _weight double"),
        "_code",
    )
    return MixedClassifier(
        (0, 1),
        numeric_model,
        category_col,
        level_weights_df.select(column(category_col), "_weight"),
    )
