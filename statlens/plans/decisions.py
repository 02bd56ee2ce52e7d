"""Offline reinforcement learning of marketing and inventory policies from logged transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statlens.models.action_values import (
    action_values,
    episode_rewards,
    get_valid_steps,
)
from statlens.models.value_network import fit_network_q_values
from statlens.operators.sizing import checkpointed
from statlens.plans._learning import output_schema
from statlens.sources.outputs import Outputs
from statlens.sources.tables import read_table


def _read_transitions(
    spark: SparkSession, data_dir: str, task: str, by: str | None = None
) -> DataFrame:
    return get_valid_steps(
        read_table(spark, data_dir, "transitions").where(col("task") == task), by
    )


def retention_q_values(
    spark: SparkSession, data_dir: str, discount: float = 0.9
) -> DataFrame:
    """Estimate the Q-value of each marketing action in each customer state, and identify the greedy action."""
    return action_values(_read_transitions(spark, data_dir, "retention"), discount)


def inventory_q_by_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discount: float = 0.95,
    iterations: int = 50,
) -> DataFrame:
    """Estimate Q-values per store, stock level and order size. Writes per-episode totals to ``episode_rewards``."""
    transitions = checkpointed(
        _read_transitions(spark, data_dir, "inventory", "store_id")
    )
    Outputs(spark, output_dir).write_table(
        "episode_rewards", episode_rewards(transitions, "store_id")
    )
    return action_values(transitions, discount, "store_id", iterations=iterations)


@output_schema(
    "stock int, order_size int, n bigint, q_value double, target double, is_greedy boolean"
)
def inventory_q_network(
    spark: SparkSession, data_dir: str, discount: float = 0.95
) -> DataFrame:
    """Fit a Q-network across all stores and return its Q-values by stock level and order size."""
    q_values = fit_network_q_values(
        _read_transitions(spark, data_dir, "inventory"), discount, hidden=(24, 24)
    )
    return q_values.withColumnsRenamed(
        {"from_state": "stock", "action_no": "order_size"}
    )
