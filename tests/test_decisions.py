"""Test Q-values against a reference value iteration over individual transitions."""

from collections import defaultdict
from itertools import product

import pandas as pd
import pytest

from statlens.models.base import NotConverged
from statlens.models.value_network import fit_network_q_values
from statlens.plans import decisions
from statlens.sources.outputs import Outputs
from tests.support import assert_rows, read_pandas_table


def load_transitions(data_dir, task):
    return (
        read_pandas_table(data_dir, "transitions", ["reward"])
        .drop_duplicates()
        .query("task == @task")
    )


def reference_value_iteration(transitions, discount, iterations):
    """Run value iteration and return (state, action, transition count, Q-value, is_greedy) tuples."""
    outcomes_by_pair, state_values = defaultdict(list), {}
    for step in transitions.itertuples():
        outcomes_by_pair[step.from_state, step.action_no].append(
            (step.reward, None if step.is_done else step.next_state)
        )
    for _ in range(iterations):
        q_values = {
            pair: sum(
                reward + discount * state_values.get(next_state, 0)
                for reward, next_state in outcomes
            )
            / len(outcomes)
            for pair, outcomes in outcomes_by_pair.items()
        }
        state_values = {
            state: max(value for pair, value in q_values.items() if pair[0] == state)
            for state, _ in q_values
        }
    greedy_actions = {
        state: min(
            action
            for (from_state, action), value in q_values.items()
            if from_state == state and value >= max_q - 1e-6
        )
        for state, max_q in state_values.items()
    }
    return [
        (
            state,
            action,
            len(outcomes_by_pair[state, action]),
            value,
            action == greedy_actions[state],
        )
        for (state, action), value in q_values.items()
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_retention_q_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows(
        decisions.retention_q_values(spark, data_dir),
        reference_value_iteration(load_transitions(data_dir, "retention"), 0.9, 400),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_q_values_per_store_and_episode_rewards(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    transitions = load_transitions(data_dir, "inventory")
    expected = [
        (store, *row)
        for store, group in transitions.groupby("store_id")
        for row in reference_value_iteration(group, 0.95, 50)
    ]
    assert_rows(
        decisions.inventory_q_by_store(spark, data_dir, str(tmp_path)), expected
    )
    episodes = [
        (*key, len(rewards), rewards.sum())
        for key, rewards in transitions.groupby(["store_id", "episode_id"]).reward
    ]
    assert_rows(Outputs(spark, str(tmp_path)).read_table("episode_rewards"), episodes)


def test_large_state_spaces_use_join_based_value_iteration(
    spark, awkward_dir, as_if_large
):
    expected = [
        (store, *row)
        for store, group in load_transitions(awkward_dir, "inventory").groupby(
            "store_id"
        )
        for row in reference_value_iteration(group, 0.95, 4)
    ]
    assert_rows(
        decisions.inventory_q_by_store(spark, awkward_dir, iterations=4), expected
    )


def test_network_approximates_exact_q_values_on_exhaustive_transitions(spark):
    # Each (stock, order, demand) combination appears once, so the exact Q-values have no sampling noise.
    cases = pd.DataFrame(
        list(product(range(11), range(4), range(6))),
        columns=["from_state", "action_no", "demand"],
    )
    net_stock = (cases.from_state + cases.action_no).clip(upper=10) - cases.demand
    transitions = cases.assign(
        episode_id=cases.index,
        step_no=0,
        next_state=net_stock.clip(lower=0),
        is_done=cases.demand == 0,
    )
    transitions["reward"] = 3.0 * net_stock.clip(upper=0) - 0.5 * transitions.next_state
    exact_q = {
        row[:2]: row[3] for row in reference_value_iteration(transitions, 0.95, 150)
    }
    actual = fit_network_q_values(spark.createDataFrame(transitions), 0.95).collect()
    assert sum(abs(row["q_value"] - exact_q[row[:2]]) for row in actual) < 0.02 * sum(
        map(abs, exact_q.values())
    )


@pytest.mark.filterwarnings("error::statlens.models.base.NotConverged")
def test_network_converges_to_value_iteration_with_negligible_regret(
    spark, larger_sample_dir
):
    transition_counts = (
        load_transitions(larger_sample_dir, "inventory")
        .groupby(["from_state", "action_no"])
        .size()
    )
    actual = (
        decisions.inventory_q_network(spark, larger_sample_dir)
        .toPandas()
        .set_index(["stock", "order_size"])
    )
    assert (
        actual.n.to_dict() == transition_counts.unstack(fill_value=0).stack().to_dict()
    )
    assert sorted(actual.index[actual.is_greedy]) == list(
        actual.groupby("stock").q_value.idxmax()
    )
    assert (
        abs((actual.n * (actual.q_value - actual.target)).sum() / actual.n.sum()) < 0.05
    )
    exact_q = pd.Series(
        {
            row[:2]: row[3]
            for row in reference_value_iteration(
                load_transitions(larger_sample_dir, "inventory"), 0.95, 150
            )
        }
    )
    exact_q = exact_q.rename_axis(actual.index.names)
    assert (actual.n * (actual.q_value - exact_q).abs()).sum() < 1e-4 * (
        actual.n * exact_q.abs()
    ).sum()
    # With a discount of 0.95, the policy's long-run regret is at most 20 times this per-step bound.
    assert (
        exact_q.groupby("stock").max()
        - exact_q[actual.is_greedy].droplevel("order_size")
    ).max() < 0.01


def test_network_warns_when_pass_limit_is_reached(spark, sample_dir):
    with pytest.warns(NotConverged, match="after 2 passes"):
        fit_network_q_values(
            spark.createDataFrame(load_transitions(sample_dir, "inventory")),
            0.95,
            most_passes=2,
        )
