"""Neural network jobs on shopper behaviour scores: forward pass, gradients and training."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from statlens.models.network import Network, apply_activation
from statlens.models.scaling import Scaler
from statlens.models.training import (
    Optimiser,
    TrainedNetwork,
    compute_mean_gradients,
    train,
)
from statlens.operators.classification import classifier_report
from statlens.operators.reshape import create_local_df
from statlens.operators.sets import union_with_labels
from statlens.plans._learning import (
    BEHAVIOUR_FEATURES,
    output_schema,
    read_scored_shoppers,
)
from statlens.sources.outputs import Outputs

_HISTORY_SCHEMA = "step int, loss double, accuracy double"
_FEATURE_NOS = np.arange(1, 3)
_HIDDEN_NOS = np.arange(1, 4)
# Deterministic, formula-based weights, so that every result can be verified by hand.
_HIDDEN_WEIGHTS = np.sin(2 * np.add.outer(_FEATURE_NOS, _HIDDEN_NOS))


def _build_example_network(
    hidden_activation: str, output_activation: str, n_outputs: int
) -> Network:
    output_weights = np.cos(np.add.outer(_HIDDEN_NOS, 3 * np.arange(1, n_outputs + 1)))
    return Network.from_layers(
        [(_HIDDEN_WEIGHTS, 0.1), (output_weights, 0.1)],
        hidden_activation,
        output_activation,
    )


def _export_model(outputs: Outputs, prefix: str, model: TrainedNetwork) -> DataFrame:
    history = create_local_df(outputs.spark, model.history, _HISTORY_SCHEMA)
    outputs.write_json(
        f"{prefix}weights",
        {**model.network.named_weights(), "scaling": asdict(model.scaler)},
    )
    outputs.write_csv(
        f"{prefix}loss_history", history.select("step", "loss").coalesce(1)
    )
    return history


def network_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each shopper's forward pass through a fixed network, layer by layer, for each hidden and output activation."""
    shoppers = read_scored_shoppers(spark, data_dir)
    scaled_df = shoppers.select(
        "shopper_id", *Scaler.fit(shoppers, BEHAVIOUR_FEATURES).columns()
    ).toDF("shopper_id", *BEHAVIOUR_FEATURES)
    traces = {
        name: _build_example_network(name, "linear", 2).trace(
            scaled_df, BEHAVIOUR_FEATURES
        )
        for name in ("relu", "leaky_relu", "sigmoid", "tanh")
    }
    traces_df = union_with_labels(traces, "activation").selectExpr(
        "shopper_id",
        "activation",
        "in_1 AS hidden_in",
        "out_1 AS hidden_out",
        "in_2 AS out_linear",
    )
    logits = [col("out_linear")[unit] for unit in range(2)]
    return traces_df.withColumns(
        {
            f"out_{name}": array(*apply_activation(name, logits))
            for name in ("sigmoid", "softmax")
        }
    )


def network_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean loss gradient for every parameter of a fixed network, in four activation and loss configurations."""
    shoppers = read_scored_shoppers(
        spark, data_dir, "renewed IN (0, 1) AND tier BETWEEN 0 AND 3"
    )
    configs = {
        "relu": (
            _build_example_network("relu", "sigmoid", 1),
            "binary_cross_entropy",
            "renewed",
        ),
        "tanh": (_build_example_network("tanh", "softmax", 4), "cross_entropy", "tier"),
        "leaky_relu": (
            _build_example_network("leaky_relu", "linear", 1),
            "squared_error",
            "renewed",
        ),
        "sigmoid": (
            _build_example_network("sigmoid", "sigmoid", 1),
            "squared_error",
            "renewed",
        ),
    }
    rows = []
    for config_name, gradient in compute_mean_gradients(
        shoppers, Scaler.fit(shoppers, BEHAVIOUR_FEATURES).columns(), configs
    ).items():
        for layer, (weights, biases) in enumerate(gradient.layers(), start=1):
            rows += [
                (config_name, f"w{layer}", from_unit + 1, to_unit + 1, value)
                for (from_unit, to_unit), value in np.ndenumerate(weights)
            ]
            rows += [
                (config_name, f"b{layer}", 0, to_unit, value)
                for to_unit, value in enumerate(biases, start=1)
            ]
    return create_local_df(
        spark,
        rows,
        "setup string, parameter string, from_unit int, to_unit int, gradient double",
    )


@output_schema(_HISTORY_SCHEMA)
def network_train_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, steps: int = 40
) -> DataFrame:
    """Train a small network to predict renewal, and return its loss and accuracy after each step.

    Training resumes from ``training_state`` if it exists in ``output_dir``. Also writes ``weights``,
    ``loss_history`` and a ``final_report`` with confusion matrix counts and ROC AUC.
    """
    shoppers = read_scored_shoppers(spark, data_dir, "renewed IN (0, 1)")
    outputs = Outputs(spark, output_dir)
    initial_network = Network.from_layers(
        [(_HIDDEN_WEIGHTS, 0.0), (np.full((3, 1), -0.5), 0.0)]
    )
    model = train(
        shoppers,
        BEHAVIOUR_FEATURES,
        "renewed",
        {"renewal": (initial_network, Optimiser("adam", 0.05))},
        loss="binary_cross_entropy",
        steps=steps,
        state_folder=outputs.path("training_state"),
    )["renewal"]
    # The network classifies a probability of exactly 0.5 as positive, so set the threshold just below it.
    report = classifier_report(
        model.transform(shoppers),
        "renewed",
        col("outputs")[0],
        threshold=np.nextafter(0.5, 0),
    )
    outputs.write_table("final_report", report)
    return _export_model(outputs, "", model)


@output_schema(
    "optimiser string, n bigint, w1 array<array<double>>, b1 array<double>, w2 array<array<double>>, "
    "b2 array<double>, loss double, accuracy double"
)
def network_train_multiclass(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str | None = None,
    steps: int = 32,
    decay: float = 0.5,
    decay_every: int = 12,
    seed: int = 7,
) -> DataFrame:
    """Train a four-class tier classifier with each optimiser.

    Each uses a different weight initialisation, unless ``start`` specifies one for all. Writes ``<optimiser>_weights``
    and ``<optimiser>_loss_history``.
    """
    shoppers = read_scored_shoppers(spark, data_dir, "tier BETWEEN 0 AND 3")
    outputs = Outputs(spark, output_dir)
    configs = {}
    for optimiser_name, default_init, learning_rate in (
        ("sgd", "shifted_normal", 2.0),
        ("momentum", "xavier", 2.0),
        ("adam", "he", 0.1),
    ):
        network = Network.random(
            (2, 16, 4), start or default_init, seed, output="softmax"
        )
        configs[optimiser_name] = network, Optimiser(
            optimiser_name, learning_rate, decay, decay_every
        )
    models = train(
        shoppers,
        BEHAVIOUR_FEATURES,
        "tier",
        configs,
        loss="cross_entropy",
        steps=steps,
        batches=4,
        key="shopper_id",
        seed=seed,
    )
    rows = []
    for optimiser_name, model in models.items():
        _export_model(outputs, f"{optimiser_name}_", model)
        rows.append(
            (
                optimiser_name,
                model.scaler.rows,
                *model.network.named_weights().values(),
                *model.history[-1][1:],
            )
        )
    weights_schema = "w1 array<array<double>>, b1 array<double>, w2 array<array<double>>, b2 array<double>"
    return create_local_df(
        spark,
        rows,
        f"optimiser string, n bigint, {weights_schema}, loss double, accuracy double",
    )
