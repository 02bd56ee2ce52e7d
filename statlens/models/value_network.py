"""A Q-network fitted offline in repeated passes over logged transitions.

Plain gradient descent would need thousands of passes. Instead, each pass sums both the temporal-difference (TD)
gradient and its Jacobian with respect to the weights, which allows one large damped Newton step. Only these sums,
whose size depends on the network alone, are collected to the driver.
"""

from __future__ import annotations

import math
import warnings
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, bool_or, col

from statlens.functions.arrays import argmax, lookup_by_position
from statlens.functions.columns import named_exprs
from statlens.models.action_values import TRANSITION_COLUMNS, aggregate_transitions
from statlens.models.base import NotConverged, NotEnoughData
from statlens.models.network import Network
from statlens.models.scaling import Scaler
from statlens.operators.joins import lookup_join
from statlens.operators.passes import NumericRows
from statlens.operators.sizing import checkpointed

# Each action is an output unit, and the size of the per-pass sums is quadratic in the number of weights.
MAX_ACTIONS = 100

_TRANSITIONS_PER_BATCH = 2048
_DAMPING_FACTORS = np.geomspace(1e-10, 1e3, 27)
_MAX_STEP_SIZE = 0.6
# Initial magnitude of the first-layer weights. The biases space the activations evenly over the state range.
_INIT_WEIGHT_SCALE = 4.0


@dataclass(frozen=True, eq=False)
class QNetwork:
    """A network that maps a standardised state to each action's Q-value, in multiples of ``unit``."""

    network: Network
    scaler: Scaler
    actions: np.ndarray
    unit: float
    discount: float

    def _layers_at(self, states: np.ndarray) -> list[np.ndarray]:
        return self.network.forward(self.scaler.apply(states[None]))

    def with_values(self, df: DataFrame, state_col: str) -> DataFrame:
        """Add ``values``, an array of every action's Q-value for ``state_col``, or null if the state is null."""

        def predict_batch(states: pa.Array) -> pa.Array:
            q_values = (
                self.unit * self._layers_at(states.to_numpy(zero_copy_only=False))[-1]
            )
            offsets = np.arange(0, q_values.size + 1, len(q_values))
            return pa.ListArray.from_arrays(
                offsets, q_values.T.ravel(), mask=states.is_null()
            )

        return df.withColumn(
            "values",
            arrow_udf(predict_batch, "array<double>")(col(state_col).cast("double")),
        )

    def step_sums(self, transitions: np.ndarray) -> np.ndarray:
        """Return the negated Jacobian of the TD gradient, with the gradient as the last column, summed over a block.

        The block has one row per transition field, followed by one row per action that flags whether the action was
        logged in the next state.
        """
        total, one_hot = 0.0, np.eye(len(self.actions))
        for start in range(0, transitions.shape[1], _TRANSITIONS_PER_BATCH):
            (state, action, next_state, n, rewards), action_mask = np.split(
                transitions[:, start:][:, :_TRANSITIONS_PER_BATCH],
                [len(TRANSITION_COLUMNS)],
            )
            pairs, pair_idx = np.unique(state + 1j * action, return_inverse=True)
            successors, first_idx, successor_idx = np.unique(
                next_state, return_index=True, return_inverse=True
            )
            discounted_counts = np.zeros((len(pairs), len(successors)))
            np.add.at(
                discounted_counts,
                (pair_idx, successor_idx),
                self.discount * n * action_mask.any(axis=0),
            )

            activations = self._layers_at(pairs.real)
            next_activations = self._layers_at(np.nan_to_num(successors))
            taken_actions = one_hot[:, np.searchsorted(self.actions, pairs.imag)]
            greedy_actions = one_hot[
                :,
                np.where(
                    action_mask[:, first_idx], next_activations[-1], -np.inf
                ).argmax(axis=0),
            ]
            q_jacobian = self.network.jacobian(activations, taken_actions)
            pair_counts = np.bincount(pair_idx, n)
            targets = np.bincount(pair_idx, rewards) / self.unit + discounted_counts @ (
                next_activations[-1] * greedy_actions
            ).sum(axis=0)
            td_errors = targets - pair_counts * (activations[-1] * taken_actions).sum(
                axis=0
            )
            neg_td_jacobian = pair_counts[
                :, None
            ] * q_jacobian - discounted_counts @ self.network.jacobian(
                next_activations, greedy_actions
            )
            total = total + q_jacobian.T @ np.column_stack([neg_td_jacobian, td_errors])
        return total

    def stepped(self, means: np.ndarray, max_step_size: float) -> QNetwork:
        """Return the network after the least damped Newton step whose norm is at most ``max_step_size``.

        ``means`` is the result of :meth:`step_sums` divided by the number of logged steps.
        """

        @cache
        def solve_step(damping: float) -> np.ndarray:
            return np.linalg.solve(
                means[:, :-1] + damping * np.eye(len(means)), means[:, -1]
            )

        damping_idx = bisect_left(
            _DAMPING_FACTORS[:-1],
            True,
            key=lambda damping: np.linalg.norm(solve_step(damping)) <= max_step_size,
        )
        return replace(
            self,
            network=self.network.with_parameters(
                self.network.parameters + solve_step(_DAMPING_FACTORS[damping_idx])
            ),
        )


def _init_network(sizes: tuple[int, ...], scaler: Scaler, seed: int) -> Network:
    """Initialise a network whose first-layer activations are centred at evenly spaced states.

    With zero biases, all units would be centred at the mean state and could not distinguish neighbouring states.
    """
    (weights, _), *remaining_layers = Network.random(
        sizes, "xavier", seed, output="linear"
    ).layers()
    min_state, max_state = scaler.apply(np.array([[*scaler.lows, *scaler.highs]]))[0]
    slopes = _INIT_WEIGHT_SCALE * np.sign(weights)
    centres = np.linspace(min_state - 0.1, max_state + 0.1, sizes[1])
    return Network.from_layers(
        [(slopes, -slopes[0] * centres), *remaining_layers], output="linear"
    )


def _train_until_converged(
    model: QNetwork,
    compute_means: Callable[[QNetwork], np.ndarray],
    tolerance: float,
    most_passes: int,
) -> QNetwork:
    """Take Newton steps until the residual (the norm of the mean gradient) is within ``tolerance``.

    The step size limit shrinks whenever the residual fails to decrease.
    """
    max_step_size = _MAX_STEP_SIZE
    residuals = [math.inf]
    best_model = model
    for _ in range(most_passes):
        means = compute_means(model)
        residual = np.linalg.norm(means[:, -1])
        if residual <= tolerance:
            return model
        best_model = model if residual < min(residuals) else best_model
        max_step_size = min(
            max_step_size * (1.2 if residual < residuals[-1] else 0.7), _MAX_STEP_SIZE
        )
        residuals.append(residual)
        model = model.stepped(means, max_step_size)
    message = f"the value network's residual is still {min(residuals):.1e} after {most_passes} passes"
    warnings.warn(message, NotConverged, stacklevel=3)
    return best_model


def fit_network_q_values(
    steps_df: DataFrame,
    discount: float,
    hidden: tuple[int, ...] = (24, 24),
    *,
    tolerance: float = 1e-7,
    most_passes: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Fit a Q-network on a numeric state and return the Q-value of every state-action pair.

    ``target`` is the reward plus the discounted value of the next state, averaged over the pair's ``n`` logged steps;
    ``n`` is 0 for unobserved pairs. The value of a next state is the maximum over the actions logged in that state, so
    estimates for unobserved actions do not feed back into the fit. The number of states is not limited.

    Training stops when the norm of the mean TD gradient is at most ``tolerance``. If that does not happen within
    ``most_passes``, a :class:`NotConverged` warning is issued and the network with the lowest residual is used.
    """
    transitions_df = aggregate_transitions(steps_df).df
    n_steps, mean_abs_reward = transitions_df.selectExpr(
        "sum(n)", "try_divide(sum(abs(rewards)), sum(n))"
    ).first()
    if not n_steps:
        raise NotEnoughData("the log has no usable steps")
    actions = sorted(
        action
        for (action,) in transitions_df.select("action_no")
        .distinct()
        .limit(MAX_ACTIONS + 1)
        .collect()
    )
    if len(actions) > MAX_ACTIONS:
        raise ValueError(
            f"a network with over {MAX_ACTIONS} outputs is too large for this fit; use action_values"
        )

    scaler = Scaler.fit(transitions_df, ["from_state"])
    network = _init_network((1, *hidden, len(actions)), scaler, seed)
    # Scale by the infinite-horizon discounted return of a typical reward to keep the network's outputs near 1.
    value_scale = (mean_abs_reward or 1.0) / (1 - discount)
    model = QNetwork(network, scaler, np.array(actions), value_scale, discount)
    action_mask = array(
        *[bool_or(col("action_no") == action) for action in actions]
    ).alias("tried")
    transitions_df = lookup_join(
        transitions_df,
        transitions_df.groupBy(col("from_state").alias("next_state")).agg(action_mask),
        "next_state",
        "left",
    )
    transitions_df = checkpointed(transitions_df)
    rows = NumericRows.of(
        transitions_df,
        [
            *TRANSITION_COLUMNS,
            *[col("tried")[index].eqNullSafe(True) for index in range(len(actions))],
        ],
    )
    rows = replace(rows, fan_in=8)
    model = _train_until_converged(
        model,
        lambda current: rows.summarise(current.step_sums) / n_steps,
        tolerance,
        most_passes,
    )

    max_next_q_sql = "array_max(filter(values, (value, place) -> tried[place]))"
    target_sql = (
        f"sum(rewards + {discount!r}D * n * coalesce({max_next_q_sql}, 0)) / sum(n)"
    )
    targets = model.with_values(transitions_df, "next_state").groupBy(
        "from_state", "action_no"
    )
    targets = targets.agg(*named_exprs(n="sum(n)", target=target_sql))
    states_df = model.with_values(
        transitions_df.select("from_state").distinct(), "from_state"
    )
    q_values_df = states_df.withColumn("best", argmax("values")).selectExpr(
        "*", "posexplode(values) AS (place, q_value)"
    )
    q_values_df = q_values_df.withColumn(
        "action_no", lookup_by_position(actions, col("place") + 1)
    )
    return q_values_df.join(targets, ["from_state", "action_no"], "left").selectExpr(
        "from_state",
        "action_no",
        "coalesce(n, 0) AS n",
        "q_value",
        "target",
        "place = best AS is_greedy",
    )
