"""Soft-margin SVM classifiers with a linear, RBF or polynomial kernel.

An exact kernel solver needs all pairs of rows. Here the kernel is approximated from a few landmark rows (the Nystroem
method), which reduces training to a linear problem over all rows. That problem is solved with Newton's method on a
smoothed hinge loss, and the smoothing is reduced until the duality gap shows that the true objective is close to its
minimum. Multiclass problems are fitted one-vs-rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import iadd

import numpy as np
from pyspark.sql import DataFrame

from statlens.models.labelled import (
    FEATURES,
    FOLD,
    PILOT_ROWS,
    Fit,
    Labelled,
    MatrixClassifier,
)
from statlens.models.logistic import LinearClassifier
from statlens.models.newton import (
    DesignSpec,
    LossFunction,
    TrustRegionProblem,
    minimise,
)
from statlens.models.scaling import Scaler

# Whitening the aggregates instead of the rows amplifies rounding error by at most the square of this condition number.
_MILD_CONDITION = 1000


@dataclass(frozen=True)
class SvmSettings:
    """SVM hyperparameters.

    ``gamma`` is a number, 'scale' (based on the feature variance) or 'auto' (based on the feature count).
    ``gap`` is the relative duality gap tolerance. More ``landmarks`` approximate the kernel better but take longer.
    """

    kernel: str = "rbf"
    c: float = 1.0
    gamma: float | str = "scale"
    degree: int = 3
    landmarks: int = 64
    gap: float = 0.01

    def __post_init__(self):
        if self.kernel not in ("linear", "rbf", "poly"):
            raise ValueError("kernel must be 'linear', 'rbf' or 'poly'")
        if self.gamma not in ("scale", "auto") and (
            isinstance(self.gamma, str) or self.gamma <= 0
        ):
            raise ValueError("gamma must be 'scale', 'auto' or a positive number")


@dataclass(frozen=True)
class Kernel:
    """Kernel function: exp(-gamma * squared distance) for 'rbf', or (gamma * dot product) ** degree for 'poly'."""

    kind: str
    gamma: float
    degree: int

    @classmethod
    def of(cls, settings: SvmSettings, scaler: Scaler) -> Kernel:
        """Build a kernel with gamma resolved. Standardised features have variance 1, or 0 if they are constant."""
        n_non_constant = max(
            sum(low < high for low, high in zip(scaler.lows, scaler.highs)), 1
        )
        gamma = {"scale": 1 / n_non_constant, "auto": 1 / len(scaler.features)}.get(
            settings.gamma, settings.gamma
        )
        return cls(settings.kernel, gamma, settings.degree)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate the kernel on points with coordinates along the first axis; the other axes broadcast."""
        if self.kind == "rbf":
            exponents = reduce(
                iadd,
                (np.square(diff, out=diff) for diff in map(np.subtract, left, right)),
            )
            exponents *= -self.gamma
            return np.exp(exponents, out=exponents)
        return (self.gamma * sum(a * b for a, b in zip(left, right))) ** self.degree

    def table(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix of all column pairs with one matrix product.

        Results for identical points may differ by floating-point rounding.
        """
        if self.kind != "rbf":
            return (self.gamma * left.T @ right) ** self.degree
        left_augmented = np.vstack(
            [2 * left, -np.square(left).sum(axis=0), -np.ones(left.shape[1])]
        )
        right_augmented = np.vstack(
            [right, np.ones(right.shape[1]), np.square(right).sum(axis=0)]
        )
        exponents = self.gamma * left_augmented.T @ right_augmented
        return np.exp(exponents, out=exponents)


@dataclass(frozen=True, eq=False)
class _NystroemFeatureMap:
    """Feature map whose dot products equal the kernel between landmarks and approximate it elsewhere.

    A well-conditioned whitening matrix (``is_mild``) is deferred to the loss, which applies it to the aggregated
    gradient and Hessian. That is much cheaper than whitening every row.
    """

    scaler: Scaler
    kernel: Kernel
    landmarks: np.ndarray
    whitening: np.ndarray
    is_mild: bool

    @classmethod
    def choose(
        cls, scaler: Scaler, kernel: Kernel, candidates: np.ndarray, most: int
    ) -> _NystroemFeatureMap:
        """Select up to ``most`` landmarks by pivoted Cholesky, greedily taking the row with the largest residual."""
        points = scaler.apply(candidates)
        residual = kernel(points, points)
        factor = np.zeros((0, points.shape[1]))
        pivots = []
        tolerance = 1e-9 * residual.max(initial=0)
        while len(pivots) < most and residual.max(initial=0) > tolerance:
            pivot = residual.argmax()
            factor_row = (
                kernel(points[:, pivot, None], points) - factor[:, pivot] @ factor
            ) / np.sqrt(residual[pivot])
            residual = residual - factor_row**2
            factor = np.vstack([factor, factor_row])
            pivots = [*pivots, pivot]
        whitening = np.linalg.inv(factor[:, pivots].T)
        is_well_conditioned = (
            bool(pivots) and np.linalg.cond(whitening) <= _MILD_CONDITION
        )
        return cls(scaler, kernel, points[:, pivots], whitening, is_well_conditioned)

    def similarities(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the kernel values between the input rows and each landmark."""
        points = self.scaler.apply(features)
        return (self.kernel(landmark, points) for landmark in self.landmarks.T)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        kernel_matrix = self.kernel.table(self.landmarks, self.scaler.apply(features))
        return kernel_matrix if self.is_mild else self.whitening @ kernel_matrix


@dataclass(frozen=True, eq=False)
class KernelClassifier(MatrixClassifier):
    """Classifier that scores a row as a bias plus a weighted sum of its kernel values with the landmarks."""

    features: _NystroemFeatureMap
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        coefficients = self.weights[:, :-1] @ self.features.whitening
        # Accumulate one landmark at a time so identical points get identical scores at any position in a block.
        scores = np.repeat(self.weights[:, -1:], features.shape[1], axis=1)
        for landmark_coefs, kernel_values in zip(
            coefficients.T, self.features.similarities(features)
        ):
            scores += landmark_coefs[:, None] * kernel_values
        return scores

    def with_scores(self, df: DataFrame) -> DataFrame:
        return self.scored_in_batches(df, self.features.scaler.features)


def _smooth_hinge_loss(
    positive: int,
    softness: float,
    weights: np.ndarray,
    design: np.ndarray,
    labels: np.ndarray,
) -> tuple:
    """Return the hyperbolically smoothed hinge loss, its gradient and Hessian, and the duality gap due to smoothing.

    A hyperbola keeps some curvature far from the margin, which stops Newton steps from overshooting where the data
    is sparse.
    """
    signs = np.where(labels == positive, 1.0, -1.0)
    slack = 1 - signs * (weights[0] @ design)
    smooth_abs = np.sqrt(slack * slack + softness**2)
    dual_coefs = (1 + slack / smooth_abs) / 2
    hessian_factor = design * (softness / (smooth_abs * np.sqrt(2 * smooth_abs)))
    gap = (np.maximum(slack, 0) - dual_coefs * slack).sum()
    return (
        dual_coefs @ smooth_abs,
        design @ (-signs * dual_coefs),
        hessian_factor @ hessian_factor.T,
        gap,
    )


def _whitened_loss(
    whitening: np.ndarray,
    loss: LossFunction,
    weights: np.ndarray,
    design: np.ndarray,
    labels: np.ndarray,
) -> tuple:
    """Evaluate ``loss`` as if all design matrix rows except the intercept had been whitened."""
    transform = np.eye(len(design))
    transform[:-1, :-1] = whitening
    value, gradient, hessian, gap = loss(weights @ transform, design, labels)
    return value, transform @ gradient, transform @ hessian @ transform.T, gap


class _OneVsRestProblem(TrustRegionProblem):
    """One-vs-rest subproblem. Restarts with less smoothing whenever it converges with too large a duality gap."""

    def __init__(
        self, design: DesignSpec, width: int, positive: int, settings: SvmSettings
    ):
        self._positive = positive
        self._softness = 1.0
        self._gap = settings.gap
        super().__init__(
            design,
            self._loss_on(design),
            settings.c,
            np.zeros((1, width + 1)),
            settings.gap / 10,
        )

    def _loss_on(self, design: DesignSpec) -> LossFunction:
        loss = partial(_smooth_hinge_loss, self._positive, self._softness)
        feature_map = design.expand
        is_whitening_deferred = (
            isinstance(feature_map, _NystroemFeatureMap) and feature_map.is_mild
        )
        return (
            partial(_whitened_loss, feature_map.whitening, loss)
            if is_whitening_deferred
            else loss
        )

    def advance(
        self, loss: float, gradient: np.ndarray, hessian: np.ndarray, gap: float = 0.0
    ) -> None:
        super().advance(loss, gradient, hessian)
        if not self.done:
            return
        # The duality gap only holds for the evaluated weights, so discard any further step.
        self.weights = self.accepted
        if self.cost * gap > self._gap * self.objective and self._softness > 1e-6:
            self._softness /= 3
            self.loss = self._loss_on(self.design)
            self.restart()


def fit_svm_models(data: Labelled, fits: Sequence[Fit]) -> list[MatrixClassifier]:
    """Fit one model per entry of ``fits``, whose settings are passed to :class:`SvmSettings`."""

    @cache
    def get_design(
        held_out: int, kernel: Kernel | None, n_landmarks: int
    ) -> DesignSpec:
        scaler = data.scalers[held_out]
        candidates = data.pilot[FEATURES, data.pilot[FOLD] != held_out]
        return DesignSpec(
            held_out,
            (
                scaler.apply
                if kernel is None
                else _NystroemFeatureMap.choose(scaler, kernel, candidates, n_landmarks)
            ),
        )

    def build_problems(fit: Fit) -> list[TrustRegionProblem]:
        settings = SvmSettings(**fit.settings)
        kernel = (
            None
            if settings.kernel == "linear"
            else Kernel.of(settings, data.scalers[fit.held_out])
        )
        design = get_design(fit.held_out, kernel, settings.landmarks)
        width = len(data.features) if kernel is None else len(design.expand.whitening)
        positive_classes = [1] if len(data.classes) == 2 else range(len(data.classes))
        return [
            _OneVsRestProblem(design, width, positive, settings)
            for positive in positive_classes
        ]

    def build_model(fit: Fit, solved: list[TrustRegionProblem]) -> MatrixClassifier:
        weights = np.vstack([problem.weights for problem in solved])
        feature_map = solved[0].design.expand
        if isinstance(feature_map, _NystroemFeatureMap):
            return KernelClassifier(data.classes, feature_map, weights)
        return LinearClassifier(data.classes, data.scalers[fit.held_out], weights)

    problems_by_fit = [build_problems(fit) for fit in fits]
    minimise(data, [problem for group in problems_by_fit for problem in group])
    return [build_model(fit, solved) for fit, solved in zip(fits, problems_by_fit)]


def fit_svm(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str | None = None,
    landmark_sample_size: int = PILOT_ROWS,
    **settings: object,
) -> MatrixClassifier:
    """Fit one classifier on all complete rows. ``settings`` are passed to :class:`SvmSettings`.

    Kernel landmarks are selected from a random sample of ``landmark_sample_size`` rows.
    """
    with Labelled.cached(
        df, features, label, key=key, pilot_rows=landmark_sample_size
    ) as data:
        return fit_svm_models(data, [Fit(settings)])[0]
