"""Full-batch and mini-batch training of several neural networks at once, resumable from checkpoints."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod

from statlens.functions.arrays import argmax
from statlens.functions.random import random_bits
from statlens.models.base import Model, NotEnoughData
from statlens.models.network import Network
from statlens.operators.passes import NumericRows
from statlens.models.scaling import Scaler
from statlens.sources.versions import (
    find_latest_version,
    new_version,
    read_text,
    write_text,
)

# Rows are hashed into this many shards per mini-batch. Shards are randomly reassigned to batches every epoch.
_SHARDS_PER_BATCH = 8


@dataclass(frozen=True)
class Optimiser:
    """An 'sgd', 'momentum' or 'adam' optimiser.

    The learning rate is multiplied by ``decay`` every ``decay_every`` steps.
    """

    kind: str = "adam"
    rate: float = 0.05
    decay: float = 1.0
    decay_every: int = 1
    betas: tuple[float, float] = (0.9, 0.999)

    def __post_init__(self):
        if self.kind not in ("sgd", "momentum", "adam"):
            raise ValueError("the optimiser must be 'sgd', 'momentum' or 'adam'")

    def update(
        self, gradient: np.ndarray, moments: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parameter update for the 1-based ``step`` and the new first and second moment estimates."""
        betas = np.array(self.betas)[:, None]
        moments = betas * moments + (1 - betas) * [gradient, gradient**2]
        m_hat, v_hat = moments / (1 - betas**step)
        direction = {
            "sgd": gradient,
            "momentum": moments[0],
            "adam": m_hat / (np.sqrt(v_hat) + 1e-8),
        }[self.kind]
        return (
            -self.rate * self.decay ** ((step - 1) // self.decay_every) * direction,
            moments,
        )


@dataclass
class TrainingRun:
    """Training state of one network.

    ``history`` holds ``(step, loss, accuracy)``, evaluated on the next batch after each step.
    """

    network: Network
    optimiser: Optimiser
    averages: np.ndarray | float = 0.0
    history: list[tuple[int, float, float]] = field(default_factory=list)


@dataclass(frozen=True, eq=False)
class TrainedNetwork(Model):
    """A trained network and its input scaler. The last ``history`` entry is evaluated on all training rows."""

    scaler: Scaler
    network: Network
    history: list[tuple[int, float, float]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``outputs`` array column and the predicted class as ``prediction``."""
        traced_df = self.network.trace(df, self.scaler.columns())
        scored_df = traced_df.withColumnRenamed(traced_df.columns[-1], "outputs").drop(
            *traced_df.columns[len(df.columns) : -1]
        )
        is_single_output = self.network.sizes[-1] == 1
        return scored_df.withColumn(
            "prediction",
            expr("int(outputs[0] >= 0.5)") if is_single_output else argmax("outputs"),
        )


def compute_mean_gradients(
    df: DataFrame,
    inputs: Sequence[Column],
    configs: Mapping[str, tuple[Network, str, str]],
) -> dict[str, Network]:
    """Compute the gradient of the mean loss for each ``(network, loss, label column)`` in a single scan.

    Each gradient is returned as a network of the same shape.
    """
    for network, loss, _ in configs.values():
        network.check_loss(loss)
    config_list = list(configs.values())
    sums = NumericRows.of(
        df, [*[label for _, _, label in config_list], *inputs]
    ).summarise(
        lambda block: [
            network.measure(loss, block[len(config_list) :], labels)
            for (network, loss, _), labels in zip(config_list, block)
        ]
    )
    return {
        name: configs[name][0].with_parameters(gradient_sum / n_rows)
        for name, (n_rows, _, _, gradient_sum) in zip(configs, sums or [])
    }


def _save_checkpoint(
    spark: SparkSession, checkpoint_dir: str, step: int, runs: Mapping[str, TrainingRun]
) -> None:
    states = {
        name: {
            "parameters": run.network.parameters.tolist(),
            "averages": np.asarray(run.averages).tolist(),
            "history": run.history,
        }
        for name, run in runs.items()
    }
    with new_version(spark, checkpoint_dir) as path:
        write_text(
            spark, f"{path}/state.json", json.dumps({"step": step, "runs": states})
        )


def _restore_checkpoint(
    spark: SparkSession, checkpoint_dir: str | None, runs: Mapping[str, TrainingRun]
) -> int:
    """Load the latest checkpoint into ``runs`` in place and return the number of completed steps."""
    path = checkpoint_dir and find_latest_version(spark, checkpoint_dir)
    if not path:
        return 0
    checkpoint = json.loads(read_text(spark, f"{path}/state.json"))
    for name, run in runs.items():
        state = checkpoint["runs"].get(name)
        if state is None or len(state["parameters"]) != len(run.network.parameters):
            raise ValueError(f"the state in {checkpoint_dir} belongs to other networks")
        run.network = run.network.with_parameters(np.array(state["parameters"]))
        run.averages = np.array(state["averages"])
        run.history = [tuple(entry) for entry in state["history"]]
    return checkpoint["step"]


def train(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    configs: Mapping[str, tuple[Network, Optimiser]],
    *,
    loss: str,
    steps: int,
    batches: int = 1,
    key: str | None = None,
    seed: int = 0,
    state_folder: str | None = None,
    save_every: int = 10,
) -> dict[str, TrainedNetwork]:
    """Train named networks on standardised features. All networks share one pass over the batch at each step.

    If ``batches`` is above 1, each epoch splits the rows into that many shuffled mini-batches, by a hash of ``key``
    or, without a key, of the row values. If ``state_folder`` is set, the weights, optimiser state and step count are
    checkpointed periodically, and a later call resumes from the latest checkpoint until ``steps`` total steps are done.
    """
    runs = {name: TrainingRun(*config) for name, config in configs.items()}
    spark = df.sparkSession
    for run in runs.values():
        run.network.check_loss(loss)
    scaler = Scaler.fit(df, features)
    completed_steps = _restore_checkpoint(spark, state_folder, runs)
    if scaler.rows == 0:
        raise NotEnoughData("there are no rows to train on")
    n_shards = batches * _SHARDS_PER_BATCH
    shard_id = pmod(
        random_bits(seed, "mini-batches", *([key] if key else [*features, label])),
        lit(n_shards),
    )

    with NumericRows.cached(
        df, [shard_id, label, *scaler.columns()], clustered=batches > 1
    ) as rows:
        for step in range(completed_steps, steps + 1):
            batch = rows
            if batches > 1 and step < steps:
                shards_by_batch = (
                    np.random.default_rng([seed, step // batches])
                    .permutation(n_shards)
                    .reshape(batches, -1)
                )
                batch = rows.where(
                    f"v0 IN ({', '.join(f'{shard}D' for shard in shards_by_batch[step % batches])})"
                )
            networks = [run.network for run in runs.values()]
            batch_sums = batch.summarise(
                lambda block: [
                    network.measure(loss, block[2:], block[1]) for network in networks
                ]
            )
            for run, (n_rows, loss_sum, n_correct, gradient_sum) in zip(
                runs.values(), batch_sums or []
            ):
                if step > 0:
                    run.history.append((step, loss_sum / n_rows, n_correct / n_rows))
                if step < steps:
                    delta, run.averages = run.optimiser.update(
                        gradient_sum / n_rows, run.averages, step + 1
                    )
                    run.network = run.network.with_parameters(
                        run.network.parameters + delta
                    )
            if (
                state_folder
                and step < steps
                and ((step + 1) % save_every == 0 or step + 1 == steps)
            ):
                _save_checkpoint(spark, state_folder, step + 1, runs)
    return {
        name: TrainedNetwork(scaler, run.network, run.history)
        for name, run in runs.items()
    }
