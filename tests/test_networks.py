"""Tests for neural network gradients and training against a finite-difference reference implementation."""

import numpy as np
import pytest

from statlens.models.network import Network
from statlens.models.training import Optimiser, compute_mean_gradients, train
from statlens.plans import networks
from statlens.sources.csv_export import read_export
from statlens.sources.outputs import Outputs
from tests.support import assert_rows, read_pandas_table, collect_rows, standardised

ACTIVATION_FUNCTIONS = {
    "relu": lambda z: np.maximum(z, 0),
    "leaky_relu": lambda z: np.where(z > 0, z, z / 100),
    "sigmoid": lambda z: 1 / (1 + np.exp(-z)),
    "tanh": np.tanh,
    "linear": lambda z: z,
    "softmax": lambda z: np.exp(z) / np.exp(z).sum(axis=1, keepdims=True),
}
HIDDEN_WEIGHTS = [[np.sin(2 * i + 2 * j) for j in (1, 2, 3)] for i in (1, 2)]


def outputs(weights, features, hidden_activation, output_activation):
    return ACTIVATION_FUNCTIONS[output_activation](
        ACTIVATION_FUNCTIONS[hidden_activation](
            features @ weights["w1"] + weights["b1"]
        )
        @ weights["w2"]
        + weights["b2"]
    )


def binary_cross_entropy(found, labels):
    return -np.log(np.where(labels, found[:, 0], 1 - found[:, 0])).mean()


def cross_entropy(found, labels):
    return -np.log(np.maximum(found[np.arange(len(labels)), labels], 1e-12)).mean()


def squared_error(found, labels):
    return np.square(found[:, 0] - labels).mean()


def differences(loss_fn, weights):
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            perturbation = np.zeros_like(values)
            perturbation[index] = 1e-7
            gradients[name][index] = (
                loss_fn({**weights, name: values + perturbation})
                - loss_fn({**weights, name: values - perturbation})
            ) / 2e-7
    return gradients


def test_gradients_match_finite_differences(spark, data_dir):
    shoppers = read_pandas_table(data_dir, "shoppers", ["x1", "x2", "renewed", "tier"])
    features = standardised(shoppers[["x1", "x2"]])
    expected = []
    for hidden_activation, output_activation, num_outputs, loss_fn, label_col in [
        ("relu", "sigmoid", 1, binary_cross_entropy, "renewed"),
        ("tanh", "softmax", 4, cross_entropy, "tier"),
        ("leaky_relu", "linear", 1, squared_error, "renewed"),
        ("sigmoid", "sigmoid", 1, squared_error, "renewed"),
    ]:
        output_weights = [
            [np.cos(j + 3 * k) for k in range(1, num_outputs + 1)] for j in (1, 2, 3)
        ]
        weights = {
            "w1": np.array(HIDDEN_WEIGHTS),
            "b1": np.full((1, 3), 0.1),
            "w2": np.array(output_weights),
            "b2": np.full((1, num_outputs), 0.1),
        }
        gradients = differences(
            lambda params: loss_fn(
                outputs(params, features, hidden_activation, output_activation),
                shoppers[label_col].to_numpy(int),
            ),
            weights,
        )
        for name, values in gradients.items():
            expected += [
                (hidden_activation, name, i + name.startswith("w"), j + 1, gradient)
                for (i, j), gradient in np.ndenumerate(values)
            ]
    assert_rows(networks.network_gradients(spark, data_dir), expected, absolute=1e-7)


def test_rejects_loss_incompatible_with_output_activation(spark):
    with pytest.raises(ValueError, match="does not suit"):
        compute_mean_gradients(
            spark.range(3),
            ["id"],
            {
                "wrong": (
                    Network.random((1, 2, 1), "he", 0, output="linear"),
                    "cross_entropy",
                    "id",
                )
            },
        )


def test_resumed_training_matches_reference_adam(spark, awkward_dir, tmp_path):
    shoppers = read_pandas_table(awkward_dir, "shoppers", ["x1", "x2", "renewed"])
    features = standardised(shoppers[["x1", "x2"]])
    labels = shoppers.renewed.to_numpy(int)
    weights = {
        "w1": np.array(HIDDEN_WEIGHTS),
        "b1": np.zeros(3),
        "w2": np.full((3, 1), -0.5),
        "b2": np.zeros(1),
    }
    first_moment = dict.fromkeys(weights, 0)
    second_moment = dict.fromkeys(weights, 0)
    expected = []
    for step in range(1, 41):
        for name, gradient in differences(
            lambda params: binary_cross_entropy(
                outputs(params, features, "relu", "sigmoid"), labels
            ),
            weights,
        ).items():
            first_moment[name], second_moment[name] = (
                0.9 * first_moment[name] + 0.1 * gradient,
                0.999 * second_moment[name] + 0.001 * gradient**2,
            )
            weights[name] = weights[name] - 0.05 * first_moment[name] / (
                1 - 0.9**step
            ) / (np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8)
        probabilities = outputs(weights, features, "relu", "sigmoid")
        expected.append(
            (
                step,
                binary_cross_entropy(probabilities, labels),
                ((probabilities[:, 0] >= 0.5) == labels).mean(),
            )
        )

    store = Outputs(spark, str(tmp_path))
    assert_rows(
        networks.network_train_resume(spark, awkward_dir, store.folder, steps=13),
        expected[:13],
        rel=1e-5,
    )
    history = collect_rows(
        networks.network_train_resume(spark, awkward_dir, store.folder)
    )
    assert_rows(history, expected, rel=1e-5)
    assert_rows(
        networks.network_train_resume(spark, awkward_dir, store.folder), history
    )
    assert all(
        np.allclose(store.read_json("weights")[name], values, atol=1e-4)
        for name, values in weights.items()
    )
    assert np.allclose(
        store.read_json("weights")["scaling"]["centres"], shoppers[["x1", "x2"]].mean()
    )
    assert_rows(
        read_export(spark, store.path("loss_history")), [entry[:2] for entry in history]
    )
    assert store.read_table("final_report").first()["accuracy"] == expected[-1][2]


def test_every_optimiser_learns_to_classify_tiers(spark, data_dir, tmp_path):
    shoppers = read_pandas_table(data_dir, "shoppers", ["x1", "x2", "tier"])
    features = standardised(shoppers[["x1", "x2"]])
    labels = shoppers.tier.to_numpy(int)
    centroids = np.array([features[labels == tier].mean(axis=0) for tier in range(4)])
    baseline_accuracy = (
        np.square(features[:, None] - centroids).sum(axis=2).argmin(axis=1) == labels
    ).mean()
    runs = networks.network_train_multiclass(spark, data_dir, str(tmp_path)).collect()
    assert [run["optimiser"] for run in runs] == ["sgd", "momentum", "adam"]
    for run in runs:
        probabilities = outputs(run, features, "relu", "softmax")
        assert (run["n"], run["loss"], run["accuracy"]) == pytest.approx(
            (
                len(labels),
                cross_entropy(probabilities, labels),
                (probabilities.argmax(axis=1) == labels).mean(),
            )
        )
        assert run["accuracy"] >= baseline_accuracy - 0.025
        assert (
            Outputs(spark, str(tmp_path)).read_json(f"{run['optimiser']}_weights")["w2"]
            == run["w2"]
        )


def test_momentum_with_learning_rate_decay():
    optimiser = Optimiser("momentum", 2.0, decay=0.5, decay_every=2)
    moments = 0.0
    updates = []
    for step in (1, 2, 3):
        update, moments = optimiser.update(np.ones(1), moments, step)
        updates.append(update[0])
    assert updates == pytest.approx([-2 * 0.1, -2 * 0.19, -1 * 0.271])


def test_network_learns_xor(spark):
    df = spark.createDataFrame(
        [(a, b, a ^ b) for a in (0, 1) for b in (0, 1)], "a int, b int, y int"
    )
    run_config = Network.random((2, 6, 1), "xavier", 1, hidden="tanh"), Optimiser(
        "adam", 0.3
    )
    model = train(
        df, ["a", "b"], "y", {"only": run_config}, loss="binary_cross_entropy", steps=15
    )["only"]
    assert model.transform(df).where("prediction = y").count() == 4
