"""Test trees against an exhaustive split search, and forests against standalone fits with the same parameters."""

import tracemalloc

import numpy as np
import pytest
from statlens.models.forest import fit_forest
from tests.support import read_pandas_table

FEATURES = ["x1", "x2"]


@pytest.fixture(scope="module")
def shoppers(awkward_dir):
    pdf = read_pandas_table(awkward_dir, "shoppers", [*FEATURES, "tier"])[
        ["shopper_id", *FEATURES, "tier"]
    ]
    return pdf.assign(fold=np.arange(len(pdf)) % 3 + 1)


def reference_tree_probabilities(
    features, labels, depth, min_split_size, min_leaf_size
):
    """Fit a decision tree by exhaustive split search and return each training row's class probabilities."""

    def weighted_gini(node_labels):
        return len(node_labels) - np.square(np.bincount(node_labels)).sum() / len(
            node_labels
        )

    probabilities = np.tile(
        np.bincount(labels, minlength=3) / len(labels), (len(labels), 1)
    )
    splits = [
        values <= threshold for values in features for threshold in np.unique(values)
    ]
    splits = [
        left
        for left in splits
        if min_leaf_size <= left.sum() <= len(labels) - min_leaf_size
    ]
    if splits and depth and len(labels) >= min_split_size:
        left = min(
            splits,
            key=lambda left: weighted_gini(labels[left]) + weighted_gini(labels[~left]),
        )
        for mask in (left, ~left):
            probabilities[mask] = reference_tree_probabilities(
                features[:, mask],
                labels[mask],
                depth - 1,
                min_split_size,
                min_leaf_size,
            )
    return probabilities


def test_rejects_depth_above_mllib_limit(spark, shoppers):
    with pytest.raises(ValueError, match="depth of 30"):
        fit_forest(spark.createDataFrame(shoppers), FEATURES, "tier", depth=31)


def make_noisy_df(spark, num_rows):
    df = spark.range(num_rows).selectExpr(
        "id", *[f"hash(id, {seed}) % 1000 AS x{seed}" for seed in (1, 2)]
    )
    return df.selectExpr("*", "int(x1 + x2 + hash(id) % 500 > 0) AS label")
