"""Ordinary least squares: linear regression, polynomial regression and cross-validated workflows.

All fits use the triangular factor R from a QR decomposition of the data matrix. Each task factorises its own rows and
the factors are merged by tree reduction, so one pass supports any subset of the columns. Unlike the normal equations,
this does not lose accuracy by squaring the condition number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, coalesce, col, explode, lit, when

from statlens.functions.arrays import lookup_by_position
from statlens.functions.columns import ColumnLike, column, finite_or_null, is_finite
from statlens.functions.numeric import weighted_sum
from statlens.models.base import NotEnoughData, Regressor
from statlens.operators.passes import NumericRows
from statlens.models.scaling import Scaler
from statlens.operators.regression import regression_scores
from statlens.operators.reshape import stack_rows

MAX_DEGREE = 20

_RANK_TOLERANCE = 1e-11


def _qr_factor(design: np.ndarray) -> np.ndarray:
    """Return the square R factor of a design matrix stored with one row per variable."""
    return np.linalg.qr(
        np.vstack([design.T, np.zeros((len(design), len(design)))]), mode="r"
    )


def _merge_qr_factors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.concatenate([left, right], axis=-2), mode="r")


def _add_intercept(values: np.ndarray) -> np.ndarray:
    return np.vstack([np.ones(values.shape[1]), values])


def _solve_least_squares(
    r_factor: np.ndarray, predictor_indices: Sequence[int]
) -> tuple[np.ndarray, bool]:
    """Regress the last column of R on the predictors. Return the coefficients and whether the solution is unique."""
    design = r_factor[:, predictor_indices]
    norms = np.linalg.norm(design, axis=0)
    norms[norms == 0] = 1
    coefficients, _, rank, _ = np.linalg.lstsq(
        design / norms, r_factor[:, -1], rcond=_RANK_TOLERANCE
    )
    return coefficients / norms, rank == len(predictor_indices)


@dataclass(frozen=True)
class LinearModel(Regressor):
    """A linear model with an intercept and one weight per feature. ``fills``, if set, imputes missing features."""

    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]
    fills: tuple[float, ...] = ()

    @classmethod
    def from_document(cls, document: Mapping) -> LinearModel:
        """Deserialise a model from the output of :meth:`as_document`."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in document.items()
            }
        )

    def as_document(self) -> dict:
        """Serialise the model to a dict that round-trips losslessly through JSON."""
        return asdict(self)

    def prediction(self) -> Column:
        """Return the prediction as a column expression."""
        return weighted_sum(
            _impute_features(self.features, self.fills), self.weights, self.intercept
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.prediction())


def _impute_features(
    features: Sequence[str], fill_values: Sequence[float]
) -> list[ColumnLike]:
    return [
        coalesce(finite_or_null(name), lit(fill))
        for name, fill in zip(features, fill_values)
    ] or list(features)


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, *, fill_gaps: bool = False
) -> LinearModel:
    """Fit a linear regression on the complete rows. Raises :class:`NotEnoughData` if the fit is not unique.

    With ``fill_gaps``, all rows with a target are used, and missing features are imputed with their mean over those rows.
    """
    fill_values = (
        Scaler.fit(df.where(is_finite(target)), features).centres if fill_gaps else ()
    )
    input_cols = [*_impute_features(features, fill_values), target]
    rows = NumericRows.of(df.where(is_finite(*input_cols)), input_cols)
    r_factor = rows.summarise(
        lambda block: _qr_factor(_add_intercept(block)), _merge_qr_factors
    )
    if r_factor is None:
        raise NotEnoughData("there are no complete rows")
    coefficients, is_full_rank = _solve_least_squares(
        r_factor, range(len(features) + 1)
    )
    if not is_full_rank:
        raise NotEnoughData("the features are linearly dependent on these rows")
    return LinearModel(
        tuple(features),
        float(coefficients[0]),
        tuple(coefficients[1:].tolist()),
        fill_values,
    )


@dataclass(frozen=True)
class PolynomialModel(Regressor):
    """A polynomial stored as a Chebyshev series over the feature's range, for numerical stability at high degrees."""

    feature: str
    low: float
    high: float
    coefficients: tuple[float, ...]
    rmse: float
    rows: int

    def transform(self, df: DataFrame) -> DataFrame:
        t = (finite_or_null(self.feature) - self.low) * (2 / (self.high - self.low)) - 1
        # Evaluate with Clenshaw's recurrence, starting from the highest-degree coefficient.
        prediction = aggregate(
            lit(list(self.coefficients[::-1])),
            lit([0.0, 0.0]),
            lambda acc, coefficient: array(
                coefficient + t * acc[0] * 2 - acc[1], acc[0]
            ),
            lambda acc: acc[0] - t * acc[1],
        )
        return df.withColumn("prediction", prediction)


def fit_polynomials(
    df: DataFrame, feature: str, target: str, degrees: Sequence[int]
) -> dict[int, PolynomialModel]:
    """Fit one polynomial per degree from a shared R factor, skipping degrees with too few distinct feature values."""
    if not all(0 <= degree <= MAX_DEGREE for degree in degrees):
        raise ValueError(f"degrees must lie from 0 to {MAX_DEGREE}")
    valid_df = df.where(is_finite(feature, target))
    max_degree = max(degrees)
    scaler = Scaler.fit(valid_df, [feature])
    low = scaler.lows[0]
    high = scaler.highs[0] if scaler.highs > scaler.lows else scaler.lows[0] + 1

    def summarise_block(block: np.ndarray) -> tuple:
        basis = chebyshev.chebvander(
            (block[0] - low) * (2 / (high - low)) - 1, max_degree
        ).T
        return (
            _qr_factor(np.vstack([basis, block[1]])),
            np.unique(block[0])[: max_degree + 1],
        )

    def merge_summaries(left: tuple, right: tuple) -> tuple:
        return (
            _merge_qr_factors(left[0], right[0]),
            np.union1d(left[1], right[1])[: max_degree + 1],
        )

    r_factor, distinct_values = NumericRows.of(valid_df, [feature, target]).summarise(
        summarise_block, merge_summaries
    ) or (None, [])
    models = {}
    for degree in (degree for degree in degrees if degree < len(distinct_values)):
        coefficients = np.linalg.solve(
            r_factor[: degree + 1, : degree + 1], r_factor[: degree + 1, -1]
        )
        rmse = float(np.linalg.norm(r_factor[degree + 1 :, -1])) / math.sqrt(
            scaler.rows
        )
        models[degree] = PolynomialModel(
            feature, low, high, tuple(coefficients.tolist()), rmse, scaler.rows
        )
    return models


def cross_validate(
    df: DataFrame,
    target: str,
    workflows: Mapping[str, Sequence[str]],
    num_folds: int,
    *,
    impute: Sequence[str] = (),
    derive: Callable[[DataFrame], DataFrame] = lambda imputed_df: imputed_df,
) -> DataFrame:
    """Cross-validate one linear model per feature list, returning ``rmse`` and ``rsq`` per ``workflow_id`` and ``fold``.

    ``df`` must have a 1-based ``fold`` column. For each held-out fold, missing values in the ``impute`` columns are
    filled with the training folds' mean, then ``derive`` adds derived features. All fits share a total of three scans.
    """
    valid_df = df.where(is_finite(target))
    fold_ids = range(1, num_folds + 1)
    scalers = (
        Scaler.fit_each(valid_df, impute, [f"fold != {fold}" for fold in fold_ids])
        if impute
        else []
    )
    features = list(
        dict.fromkeys(
            name
            for workflow_features in workflows.values()
            for name in workflow_features
        )
    )

    def prepare_features(input_df: DataFrame, held_out_col: str) -> DataFrame:
        fill_values = [
            lookup_by_position(fold_means, held_out_col)
            for fold_means in zip(*[scaler.centres for scaler in scalers])
        ]
        imputed_df = input_df.withColumns(
            {
                name: coalesce(finite_or_null(name), fill)
                for name, fill in zip(impute, fill_values)
            }
        )
        return derive(imputed_df).where(is_finite(*features))

    train_df = valid_df.withColumn("_held_out", explode(lit(list(fold_ids)))).where(
        "_held_out != fold"
    )
    r_factors = NumericRows.of(
        prepare_features(train_df, "_held_out"), ["_held_out", *features, target]
    ).summarise(
        lambda block: np.array(
            [
                _qr_factor(_add_intercept(block[1:, block[0] == fold]))
                for fold in fold_ids
            ]
        ),
        _merge_qr_factors,
    )
    if r_factors is None:
        raise NotEnoughData("there are no rows to train on")

    def predict_out_of_fold(workflow_features: Sequence[str]) -> Column:
        fold_coefs = [
            _solve_least_squares(
                r_factor, [0, *[1 + features.index(name) for name in workflow_features]]
            )[0]
            for r_factor in r_factors
        ]
        return coalesce(
            *[
                when(
                    col("fold") == fold,
                    weighted_sum(workflow_features, coefs[1:], coefs[0]),
                )
                for fold, coefs in zip(fold_ids, fold_coefs)
            ]
        )

    estimates = stack_rows(
        {"workflow_id": name, "estimate": predict_out_of_fold(workflow_features)}
        for name, workflow_features in workflows.items()
    )
    predictions_df = prepare_features(valid_df, "fold").select(
        "fold", column(target), estimates
    )
    return regression_scores(
        predictions_df, target, "estimate", ["workflow_id", "fold"]
    )
