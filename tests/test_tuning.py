"""Test hyperparameter searches against per-fold fits, and tuning jobs against held-out accuracy."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from statlens.models.logistic import fit_logistic
from tests.support import read_pandas_table, pairwise_auc, standardised

FEATURES = ["x1", "x2"]


@pytest.fixture(scope="module")
def shoppers(awkward_dir):
    pdf = read_pandas_table(awkward_dir, "shoppers", [*FEATURES, "tier"])[
        [*FEATURES, "tier"]
    ]
    return pdf.assign(fold=np.arange(len(pdf)) % 3 + 1)


def assert_ranked(results):
    assert list(results["rank"]) == [
        1 + (results.cv_score > score).sum() for score in results.cv_score
    ]
    assert list(results.index[results.test_accuracy.notna()]) == [
        results["rank"].idxmin()
    ]


def load_labelled_data(data_dir, label_col):
    pdf = read_pandas_table(data_dir, "shoppers", [*FEATURES, label_col])
    return standardised(pdf[FEATURES]), pdf[label_col].to_numpy(int)


def reference_knn_metrics(features, labels):
    """Return the leave-one-out accuracy and mean ROC AUC of a k-NN classifier with k=15."""
    votes = labels[
        np.square(features[:, None] - features).sum(axis=2).argsort(axis=1)[:, 1:16]
    ]
    class_probs = np.array(
        [(votes == label).mean(axis=1) for label in range(labels.max() + 1)]
    )
    aucs = [
        pairwise_auc(labels == label, probs) for label, probs in enumerate(class_probs)
    ]
    return (class_probs.argmax(axis=0) == labels).mean(), np.mean(aucs)


def reference_logistic_accuracy(features, labels):
    """Return the training accuracy of logistic regression with C=1, fitted by batch gradient descent."""
    design = np.column_stack([features, np.ones(len(features))])
    targets = np.eye(labels.max() + 1)[labels]
    weights = np.zeros((3, targets.shape[1]))
    for _ in range(3000):
        odds = np.exp(design @ weights)
        weights -= (
            design.T @ (odds / odds.sum(axis=1)[:, None] - targets)
            + weights * [[1], [1], [0]]
        ) / len(design)
    return ((design @ weights).argmax(axis=1) == labels).mean()


def reference_kernel_svm_metrics(features, labels, c, gamma):
    """Return the accuracy and ROC AUC of an RBF SVM, holding out every fourth row for testing.

    The model is fitted by dual coordinate ascent on the full kernel matrix.
    """
    test_mask = np.arange(len(features)) % 4 == 0
    signs = 2 * labels - 1
    kernel = 1 + np.exp(-gamma * np.square(features[:, None] - features).sum(axis=2))
    alphas, scores = np.zeros((2, len(features)))
    for row in np.tile(np.flatnonzero(~test_mask), 100):
        delta = (
            np.clip(alphas[row] + (1 - signs[row] * scores[row]) / 2, 0, c)
            - alphas[row]
        )
        alphas[row] += delta
        scores += delta * signs[row] * kernel[row]
    return ((scores > 0) == labels)[test_mask].mean(), pairwise_auc(
        labels[test_mask], scores[test_mask]
    )


def test_multinomial_weights_match_mllib(spark, shoppers):
    df = spark.createDataFrame(shoppers).coalesce(1)
    model = fit_logistic(df, FEATURES, "tier", c=0.5)
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df.select(*model.scaler.columns(), "tier").toDF(*FEATURES, "label")
    )
    mllib_model = LogisticRegression(
        regParam=1 / (0.5 * len(shoppers)), standardization=False, tol=1e-12
    ).fit(assembled_df)
    assert np.allclose(
        model.weights[:, :-1], mllib_model.coefficientMatrix.toArray(), atol=1e-4
    )
    assert np.allclose(
        model.weights[:, -1] - model.weights[:, -1].mean(),
        mllib_model.interceptVector,
        atol=1e-4,
    )
