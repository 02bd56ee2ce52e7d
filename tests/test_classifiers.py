"""Test classifiers against their optimality conditions, an exact kernel SVM solver and a k-NN baseline."""

import numpy as np
import pandas as pd
import pytest

from statlens.models import logistic, newton, svm
from statlens.models.svm import fit_svm
from statlens.plans import classifiers
from statlens.sources.outputs import Outputs
from tests.support import assert_rows, read_pandas_table, pairwise_auc, standardised


def load_labelled_data(data_dir, label_column):
    shoppers = read_pandas_table(
        data_dir, "shoppers", ["x1", "x2", label_column]
    ).sort_values("shopper_id")
    return standardised(shoppers[["x1", "x2"]]), shoppers[label_column].to_numpy(int)


def fit_reference_logistic(features, labels):
    design = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    for _ in range(40):
        probs = 1 / (1 + np.exp(-design @ weights))
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design + penalty,
            design.T @ (probs - labels) + penalty @ weights,
        )
    return weights


def log_loss(labels, scores):
    probs = np.clip(1 / (1 + np.exp(-scores)), 1e-12, 1 - 1e-12)
    return -np.log(np.where(labels, probs, 1 - probs)).mean()


def fit_reference_svm(kernel, labels, c=1.0):
    """Solve the soft-margin SVM dual with SMO and return the decision scores and optimal objective value."""
    signs = 2.0 * labels - 1
    dual_coef = np.zeros(len(labels))
    low = np.minimum(0, c * signs)
    high = np.maximum(0, c * signs)
    gradient = signs.copy()
    while True:
        i = np.where(dual_coef < high, gradient, -np.inf).argmax()
        j = np.where(dual_coef > low, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return (
                kernel @ dual_coef + (gradient[i] + gradient[j]) / 2,
                dual_coef @ signs - dual_coef @ kernel @ dual_coef / 2,
            )
        step = min(
            high[i] - dual_coef[i],
            dual_coef[j] - low[j],
            (gradient[i] - gradient[j])
            / max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12),
        )
        dual_coef[i], dual_coef[j] = dual_coef[i] + step, dual_coef[j] - step
        gradient -= step * (kernel[i] - kernel[j])


def test_logistic_coefficients(spark, data_dir):
    features, labels = load_labelled_data(data_dir, "bought")
    raw = read_pandas_table(data_dir, "shoppers", ["x1", "x2", "bought"])
    weights = fit_reference_logistic(features, labels)
    fit_stats = log_loss(labels, features @ weights[:2] + weights[2]), len(labels)
    terms = [
        (name, weight, raw[name].mean(), raw[name].std(ddof=0), *fit_stats)
        for name, weight in zip(["x1", "x2"], weights)
    ]
    assert_rows(
        classifiers.logistic_regression(spark, data_dir),
        [*terms, ("intercept", weights[2], None, None, *fit_stats)],
    )


def test_late_arrival_classifier(spark, data_dir):
    flights = read_pandas_table(data_dir, "flights", ["arr_delay"])
    is_late = (flights.arr_delay > 0).to_numpy(int)
    train_mask = (flights.sched_dep.dt.month < 10).to_numpy()
    numeric = flights[["dep_delay", "plane_age", "origin_precip", "dest_visib"]]
    numeric = numeric.fillna(numeric[train_mask].mean())
    carrier_dummies = pd.get_dummies(flights.carrier)[
        flights.carrier[train_mask].dropna().unique()
    ]
    features = np.hstack(
        [
            (numeric - numeric[train_mask].mean()) / numeric[train_mask].std(ddof=0),
            carrier_dummies,
        ]
    )
    weights = fit_reference_logistic(features[train_mask], is_late[train_mask])
    scores = (features * weights[:-1]).sum(axis=1) + weights[-1]
    expected = [
        (
            split,
            mask.sum(),
            is_late[mask].sum(),
            log_loss(is_late[mask], scores[mask]),
            pairwise_auc(is_late[mask], scores[mask]),
        )
        for split, mask in (("train", train_mask), ("test", ~train_mask))
    ]
    assert_rows(classifiers.late_arrival_classifier(spark, data_dir), expected)


def test_high_cardinality_mllib_fallback_matches_dense_model(spark, monkeypatch):
    df = spark.range(600).selectExpr(
        "id",
        "nullif(id % 11, 3) AS x",
        "nullif(string(id % 6), '5') AS kind",
        "int((id * 7 % 10) < id % 6 + id % 11 / 3) AS y",
    )
    dense_scores = (
        logistic.fit_logistic_with_category(df, ["x"], "kind", "y")
        .with_scores(df)
        .collect()
    )
    monkeypatch.setattr(logistic, "MOST_DENSE_LEVELS", 2)
    assert_rows(
        logistic.fit_logistic_with_category(df, ["x"], "kind", "y").with_scores(df),
        dense_scores,
        absolute=1e-4,
    )


def test_linear_soft_margin_report(spark, data_dir, tmp_path):
    (report,) = classifiers.svm_linear_report(spark, data_dir, str(tmp_path)).collect()
    features, labels = load_labelled_data(data_dir, "bought")
    weights = np.array([report["w1"], report["w2"]])
    scores = (features * weights).sum(axis=1) + report["bias"]
    margins = (2 * labels - 1) * scores
    hinge = np.maximum(0, 1 - margins)
    confusion_counts = [
        ((labels == label) & ((scores > 0) == predicted)).sum()
        for label, predicted in ((1, 1), (0, 1), (1, 0), (0, 0))
    ]
    metrics = (
        (margins > 0).mean(),
        pairwise_auc(labels, scores),
        hinge.mean(),
        (margins <= 1.001).sum(),
    )
    assert report[4:] == pytest.approx(
        (weights @ weights / 2 + hinge.sum(), *confusion_counts, *metrics)
    )
    assert (
        report["objective"]
        <= 1.004 * fit_reference_svm(features @ features.T, labels)[1]
    )
    assert (
        Outputs(spark, str(tmp_path)).read_table("shopper_scores").count()
        == report["n"]
        == len(labels)
    )


def test_kernel_classifiers_match_exact_solver_accuracy(spark, data_dir, tmp_path):
    predictions = (
        classifiers.svm_kernel_classifiers(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("shopper_id")
    )
    features, labels = load_labelled_data(data_dir, "renewed")
    kernels = {
        "rbf": np.exp(-0.5 * np.square(features[:, None] - features).sum(axis=2)),
        "poly": (0.5 * features @ features.T) ** 3,
    }
    for name, kernel in kernels.items():
        kernel_rows = predictions[predictions.kernel == name]
        assert (kernel_rows.label == labels).all() and (
            kernel_rows.predicted == (kernel_rows.score > 0)
        ).all()
        assert np.allclose(
            kernel_rows.accuracy, (kernel_rows.predicted == labels).mean()
        )
        assert (
            kernel_rows.accuracy.iloc[0]
            >= ((fit_reference_svm(kernel, labels)[0] > 0) == labels).mean() - 0.02
        )
        assert (
            kernel_rows.groupby([features[:, 0], features[:, 1]]).score.nunique() == 1
        ).all()
    assert Outputs(spark, str(tmp_path)).read_table("kernel_report").count() == 2


def test_multiclass_svm(spark, awkward_dir):
    holdout_size = (
        len(read_pandas_table(awkward_dir, "shoppers", ["x1", "x2", "tier"])) // 4
    )
    for kernel in ("linear", "rbf"):
        confusion = classifiers.svm_tier_confusion(
            spark, awkward_dir, kernel=kernel
        ).toPandas()
        assert len(confusion) == 16 and confusion.n.sum() == holdout_size
        assert (
            confusion.query("actual_class == predicted_class").n.sum()
            > 0.85 * holdout_size
        )


@pytest.mark.parametrize("tables", ["larger_sample_dir", "awkward_dir"])
def test_random_forest_matches_knn_accuracy_on_holdout(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = (
        classifiers.random_forest(spark, data_dir).toPandas().sort_values("shopper_id")
    )
    features, labels = load_labelled_data(data_dir, "renewed")
    test_mask = (predictions.split == "test").to_numpy()
    assert (
        (predictions.label == labels).all()
        and (predictions.predicted == (predictions.prob > 0.5)).all()
        and predictions.prob.between(0, 1).all()
    )
    assert all(
        abs(test_mask[labels == label].sum() - (labels == label).sum() / 4) < 1
        for label in (0, 1)
    )
    neighbour_indices = (
        np.square(features[test_mask, None] - features[~test_mask])
        .sum(axis=2)
        .argsort(axis=1)[:, :15]
    )
    knn_accuracy = (
        (labels[~test_mask][neighbour_indices].mean(axis=1) > 0.5) == labels[test_mask]
    ).mean()
    assert (predictions.predicted == labels)[test_mask].mean() >= knn_accuracy - min(
        0.06, 0.02 + 2 / len(labels) ** 0.5
    )


def test_whitening_sums_of_small_batches_gives_same_kernel_classifier(
    spark, monkeypatch
):
    df = spark.range(4000).selectExpr(
        "id", *[f"hash(id, {seed}) / 2e9 AS x{seed}" for seed in (1, 2)]
    )
    df = df.selectExpr("*", "int(x1 * x2 + hash(id) / 1e10 > 0) AS label")
    monkeypatch.setattr(newton, "_NUMBERS_AT_ONCE", 0)
    fast_path_model = fit_svm(df, ["x1", "x2"], "label", "id", gamma=3.0)
    monkeypatch.setattr(newton, "_NUMBERS_AT_ONCE", 2**30)
    monkeypatch.setattr(svm, "_MILD_CONDITION", 0)
    baseline_model = fit_svm(df, ["x1", "x2"], "label", "id", gamma=3.0)
    assert fast_path_model.features.is_mild and not baseline_model.features.is_mild
    assert fast_path_model.weights == pytest.approx(baseline_model.weights, abs=1e-8)
