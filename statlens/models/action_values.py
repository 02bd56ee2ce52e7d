"""Action values (Q-values) estimated from logged episodes by fitted Q iteration.

A log has the columns ``episode_id``, ``step_no``, ``from_state``, ``action_no``, ``reward``, ``next_state`` and
``is_done``. The output of :func:`get_valid_steps` is aggregated once into counts and reward sums per transition,
and all iterations run on that aggregate.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from statlens.functions.columns import Names, columns, named_exprs, is_finite, names
from statlens.operators.joins import lookup_join
from statlens.operators.passes import batch_to_matrix
from statlens.operators.sizing import SizedTable, materialize
from statlens.session import SMALL_TABLE_ROWS, get_setting

TRANSITION_COLUMNS = ["from_state", "action_no", "next_state", "n", "rewards"]

# Actions whose Q-values differ by less than this are treated as tied.
_TIE_TOLERANCE = 1e-6


def get_valid_steps(log_df: DataFrame, by: Names = None) -> DataFrame:
    """Return the deduplicated steps that have a finite reward."""
    step_columns = [
        "episode_id",
        "step_no",
        "from_state",
        "action_no",
        "reward",
        "next_state",
        "is_done",
    ]
    return (
        log_df.where(is_finite("reward")).select(*columns(by), *step_columns).distinct()
    )


def episode_rewards(steps_df: DataFrame, by: Names = None) -> DataFrame:
    """Return the step count and total reward of each episode."""
    return steps_df.groupBy(*columns(by), "episode_id").agg(
        *named_exprs(n_steps="count(1)", total_reward="sum(reward)")
    )


def aggregate_transitions(steps_df: DataFrame, by: Names = None) -> SizedTable:
    """Count steps and sum rewards per state, action and next state. The next state is null for terminal steps."""
    next_state = expr("if(is_done, NULL, next_state) AS next_state")
    grouped = steps_df.groupBy(*columns(by), "from_state", "action_no", next_state)
    return materialize(grouped.agg(*named_exprs(n="count(1)", rewards="sum(reward)")))


def _iterate_in_tasks(
    moves: DataFrame, by: list[str], discount: float, iterations: int
) -> DataFrame:
    """Run all iterations for a group in a single task. Suitable for groups with few distinct transitions."""

    def fit_group(group: pa.Table) -> pa.Table:
        state, action, next_state, n, rewards = batch_to_matrix(
            group.select(TRANSITION_COLUMNS)
        )
        # Encoding pairs as complex numbers sorts them by state, then action, so each state's actions are contiguous.
        pairs, first_idx, pair_idx = np.unique(
            state + 1j * action, return_index=True, return_inverse=True
        )
        states, state_offsets = np.unique(pairs.real, return_index=True)
        next_idx = np.minimum(np.searchsorted(states, next_state), len(states) - 1)
        discounted_counts = discount * n * (states[next_idx] == next_state)
        step_counts = np.bincount(pair_idx, n)
        reward_sums = np.bincount(pair_idx, rewards)
        q_values = np.zeros(len(pairs))
        for _ in range(iterations):
            q_values = (
                reward_sums
                + np.bincount(
                    pair_idx,
                    discounted_counts
                    * np.maximum.reduceat(q_values, state_offsets)[next_idx],
                )
            ) / step_counts
        keys = group.select([*by, "from_state", "action_no"]).take(first_idx)
        return keys.append_column(
            "n", pa.array(step_counts.astype(np.int64))
        ).append_column("q_value", pa.array(q_values))

    schema = moves.select(
        *columns(by), "from_state", "action_no", "n", col("rewards").alias("q_value")
    ).schema
    return moves.groupBy(*columns(by)).applyInArrow(fit_group, schema)


def _iterate_by_joins(
    moves: DataFrame, by: list[str], discount: float, iterations: int
) -> DataFrame:
    """Run each iteration as one join and one checkpoint. Scales to state spaces of any size."""
    bellman_aggs = named_exprs(
        n="sum(n)",
        q_value=f"sum(rewards + {discount!r}D * n * coalesce(worth, 0)) / sum(n)",
    )
    transitions_df = moves.withColumn("worth", lit(0.0))
    for iteration in range(1, iterations + 1):
        q_values_df = transitions_df.groupBy(
            *columns(by), "from_state", "action_no"
        ).agg(*bellman_aggs)
        if iteration < iterations:
            state_values_df = q_values_df.groupBy(
                *columns(by), col("from_state").alias("next_state")
            ).agg(F.max("q_value").alias("worth"))
            transitions_df = lookup_join(
                moves, state_values_df, [*by, "next_state"], "left"
            )
    return q_values_df


def action_values(
    steps_df: DataFrame,
    discount: float,
    by: Names = None,
    *,
    iterations: int | None = None,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Estimate ``q_value`` per group for each logged state-action pair. ``is_greedy`` flags each state's best action.

    Q-values are initialised to 0. If ``iterations`` is omitted, enough are run to reduce the error to ``tolerance``
    times its initial value.
    """
    if not 0 < discount < 1 or (iterations is not None and iterations < 1):
        raise ValueError(
            "the discount must lie between 0 and 1, and there must be at least one iteration"
        )
    by = names(by)
    iterations = iterations or math.ceil(math.log(tolerance) / math.log(discount))
    transitions = aggregate_transitions(steps_df, by)
    max_group_rows = get_setting(steps_df.sparkSession, SMALL_TABLE_ROWS)
    fits_in_task = (
        transitions.is_small
        or transitions.df.groupBy(*columns(by))
        .count()
        .where(col("count") > max_group_rows)
        .isEmpty()
    )
    q_values_df = (_iterate_in_tasks if fits_in_task else _iterate_by_joins)(
        transitions.df, by, discount, iterations
    )
    state_window = Window.partitionBy(*columns(by), "from_state")
    flagged_df = q_values_df.withColumn(
        "_best", col("q_value") >= F.max("q_value").over(state_window) - _TIE_TOLERANCE
    )
    return flagged_df.withColumn(
        "is_greedy",
        col("action_no")
        == F.min(expr("if(_best, action_no, NULL)")).over(state_window),
    ).drop("_best")
