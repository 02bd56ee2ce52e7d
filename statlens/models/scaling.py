"""Feature standardisation using the population stddev. MLlib's scaler uses the sample stddev and requires vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from statlens.functions.columns import finite_or_null


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each feature's mean, scale, minimum and maximum. Constant features get a scale of 1."""

    features: tuple[str, ...]
    rows: int
    centres: tuple[float, ...]
    scales: tuple[float, ...]
    lows: tuple[float, ...]
    highs: tuple[float, ...]
    fills_gaps: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], *, fill_gaps: bool = False
    ) -> Scaler:
        """Fit on each feature's finite values. With ``fill_gaps``, missing values are imputed with the mean."""
        return cls.fit_each(df, features, ["true"], fill_gaps=fill_gaps)[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        features: Sequence[str],
        conditions: Sequence[str],
        *,
        fill_gaps: bool = False,
    ) -> list[Scaler]:
        """Fit one scaler per SQL filter condition in a single scan."""
        feature_cols = {
            f"_feature_{index}": finite_or_null(name)
            for index, name in enumerate(features)
        }

        def build_stats_expr(condition: str) -> Column:
            template = (
                "array(count({0}), avg({0}), stddev_pop({0}), min({0}), max({0}))"
            )
            feature_exprs = ", ".join(
                template.format(f"if({condition}, {col_name}, NULL)")
                for col_name in feature_cols
            )
            return expr(f"struct(count_if({condition}), array({feature_exprs}))")

        def compute_params(
            n_rows: int,
            count: float,
            mean: float,
            stddev: float,
            low: float,
            high: float,
        ) -> tuple:
            if count == 0 or low == high:
                return low or 0.0, 1.0, low or 0.0, high or 0.0
            return (
                mean,
                stddev * (math.sqrt(count / n_rows) if fill_gaps else 1),
                low,
                high,
            )

        return [
            cls(
                tuple(features),
                n_rows,
                *zip(*[compute_params(n_rows, *stats) for stats in feature_stats]),
                fill_gaps,
            )
            for n_rows, feature_stats in df.withColumns(feature_cols)
            .agg(*map(build_stats_expr, conditions))
            .first()
        ]

    def columns(self) -> list[Column]:
        """Return a z-score column expression for each feature."""
        z_scores = [
            (finite_or_null(name) - centre) / scale
            for name, centre, scale in zip(self.features, self.centres, self.scales)
        ]
        return (
            [coalesce(z_score, lit(0.0)) for z_score in z_scores]
            if self.fills_gaps
            else z_scores
        )

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Standardise a matrix with one row per feature."""
        z_scores = (values - np.array(self.centres)[:, None]) / np.array(self.scales)[
            :, None
        ]
        return (
            np.where(np.isfinite(z_scores), z_scores, 0.0)
            if self.fills_gaps
            else z_scores
        )
