"""Trust-region Newton solver that fits many regularised linear models at once, with one table pass per iteration."""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql.functions import col

from statlens.models.base import NotConverged
from statlens.models.labelled import DRAW, FEATURES, FOLD, LABEL, Labelled
from statlens.operators.passes import add

# Maximum ratio between the sample sizes of consecutive warm-up stages.
_SAMPLE_GROWTH_FACTOR = 32
_MAX_PASSES = 200
# Design matrices are built in chunks that fit in the CPU cache.
_NUMBERS_AT_ONCE = 2**17
_FEWEST_ROWS_AT_ONCE = 1024

# Maps (weights, design matrix, class codes) to the summed loss, gradient and Hessian, plus any additional sums.
LossFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple]


@dataclass(frozen=True, eq=False)
class DesignSpec:
    """The held-out fold and feature transform for a fit. Fits that share a spec reuse the same design matrix."""

    held_out: int
    expand: Callable[[np.ndarray], np.ndarray]

    def build(
        self, block: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the design matrix (intercept row last) and class codes in chunks of ``step`` training rows."""
        train_block = np.compress(block[FOLD] != self.held_out, block, axis=1)
        for offset in range(0, max(train_block.shape[1], 1), step):
            chunk = train_block[:, offset : offset + step]
            yield np.vstack(
                [self.expand(chunk[FEATURES]), np.ones(chunk.shape[1])]
            ), chunk[LABEL].astype(int)


@dataclass(frozen=True, eq=False)
class _QuadraticApproximation:
    """A local second-order approximation of the objective, expressed in the Hessian's eigenbasis."""

    axes: np.ndarray
    slopes: np.ndarray
    curvatures: np.ndarray

    @classmethod
    def of(cls, gradient: np.ndarray, hessian: np.ndarray) -> _QuadraticApproximation:
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        # Floor the eigenvalues to stabilise directions in which the loss is flat, such as a shift of all intercepts.
        return cls(
            eigenvectors,
            gradient @ eigenvectors,
            np.maximum(eigenvalues, 1e-12 * max(eigenvalues[-1], 1)),
        )

    @property
    def decrement(self) -> float:
        """The squared Newton decrement, which is twice the predicted reduction of an unconstrained step."""
        return self.slopes @ (self.slopes / self.curvatures)

    def step(self, radius: float) -> tuple[np.ndarray, float]:
        """Return a near-optimal step within the trust radius and its predicted reduction in the objective."""
        damping = 0.0
        while (
            np.linalg.norm(step := -self.slopes / (self.curvatures + damping)) > radius
        ):
            damping = 1.5 * damping + self.curvatures[0] / 2
        return self.axes @ step, -step @ (self.slopes + self.curvatures * step / 2)


class TrustRegionProblem:
    """Minimise ``cost`` times the summed loss plus half the squared weights. The last column is not penalised.

    Steps are restricted to a trust region. Unlike a backtracking line search, this damps only the directions
    in which few rows constrain the weights.
    """

    def __init__(
        self,
        design: DesignSpec,
        loss: LossFunction,
        cost: float,
        start: np.ndarray,
        tolerance: float,
    ):
        if cost <= 0:
            raise ValueError("the cost must be positive")
        self.design = design
        self.loss = loss
        self.cost = cost
        self.tolerance = tolerance
        self.weights = start
        self.accepted = start
        self.objective = np.inf
        self.done = False
        self._penalised = np.broadcast_to(
            np.arange(start.shape[1]) < start.shape[1] - 1, start.shape
        ).ravel()
        self._around_accepted = None
        self._radius = np.inf
        self._promised = 0.0

    def restart(self) -> None:
        """Reset the objective so the current weights are always accepted. Required when the loss or the data changes."""
        self.objective = np.inf
        self.done = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Propose the next ``weights``, given the loss and its derivatives at the current ones."""
        penalised_weights = self.weights.ravel() * self._penalised
        objective = self.cost * loss + penalised_weights @ penalised_weights / 2
        actual_reduction = self.objective - objective
        if not actual_reduction > self._promised / 4:
            self._radius = np.linalg.norm(self.weights - self.accepted) / 4
        elif actual_reduction > self._promised * 3 / 4:
            self._radius *= 2
        if actual_reduction > 0:
            self.accepted, self.objective = self.weights, objective
            self._around_accepted = _QuadraticApproximation.of(
                self.cost * gradient.ravel() + penalised_weights,
                self.cost * hessian + np.diag(self._penalised),
            )

        step, self._promised = self._around_accepted.step(self._radius)
        self.weights = self.accepted + step.reshape(self.accepted.shape)
        scale = max(self.objective, self.cost)
        at_precision_limit = (
            not actual_reduction > 0 and self._promised <= 1e-14 * scale
        )
        self.done = (
            self._around_accepted.decrement <= self.tolerance * scale
            or at_precision_limit
        )


def _evaluate_losses(trials: dict[DesignSpec, list], block: np.ndarray) -> list[tuple]:
    totals = {}
    for design, design_trials in trials.items():
        chunk_size = max(
            _NUMBERS_AT_ONCE // design_trials[0][2].shape[1], _FEWEST_ROWS_AT_ONCE
        )
        for matrix, labels in design.build(block, chunk_size):
            for index, loss_fn, weights in design_trials:
                chunk_terms = loss_fn(weights, matrix, labels)
                totals[index] = (
                    add(totals[index], chunk_terms) if index in totals else chunk_terms
                )
    return [totals[index] for index in sorted(totals)]


def _run_newton(
    summarise: Callable, problems: Sequence[TrustRegionProblem], sample_fraction: float
) -> None:
    """Iterate on a sample until all problems converge or the pass limit is hit, scaling sums up to the full table."""
    for problem in problems:
        problem.restart()
    for _ in range(_MAX_PASSES):
        active = [problem for problem in problems if not problem.done]
        trials = {}
        if not active:
            break
        for index, problem in enumerate(active):
            trials.setdefault(problem.design, []).append(
                (index, problem.loss, problem.weights)
            )
        for problem, terms in zip(active, summarise(partial(_evaluate_losses, trials))):
            problem.advance(*[term / sample_fraction for term in terms])


def minimise(data: Labelled, problems: Sequence[TrustRegionProblem]) -> None:
    """Solve all problems on the full dataset, updating their ``weights`` in place.

    Newton's method converges quickly only near the solution, so it is warm-started on the pilot sample and then on
    progressively larger random samples. This leaves only a few passes over the full table.
    """
    pilot_fraction = data.pilot[DRAW].max()
    _run_newton(
        lambda summarise_block: summarise_block(data.pilot), problems, pilot_fraction
    )
    num_stages = max(math.ceil(-math.log(pilot_fraction, _SAMPLE_GROWTH_FACTOR)), 1)
    for fraction in np.geomspace(pilot_fraction, 1, num_stages + 1)[1:-1]:
        _run_newton(
            data.rows.where(col(f"v{DRAW}") <= fraction).summarise, problems, fraction
        )
    _run_newton(data.rows.summarise, problems, 1.0)
    if not all(problem.done for problem in problems):
        warnings.warn(
            f"some fits had not converged after {_MAX_PASSES} passes",
            NotConverged,
            stacklevel=2,
        )
