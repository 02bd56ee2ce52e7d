"""Tests that a saved random forest scores like the trained model and matches its persisted node table."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from statlens.plans.classifiers import estimate_shopper_tiers
from tests.support import assert_rows, read_pandas_table

FEATURES = ["x1", "x2"]


def test_predictions_match_traversal_of_saved_trees(
    spark, sample_dir, awkward_dir, empty_dir, tmp_path
):
    train_predictions = estimate_shopper_tiers(
        spark, sample_dir, str(tmp_path), trees=7
    ).toPandas()
    assert (
        train_predictions.tier.isna().any()
        and train_predictions.dropna().eval("tier == estimated_tier").mean() > 0.85
    )
    nodes = (
        pq.read_table(tmp_path / "tier_forest" / "v000001" / "branches")
        .sort_by("place")
        .to_pylist()
    )

    def predict_proba(node, features):
        while node["jump"]:
            node = nodes[
                node["place"]
                + node["jump"]
                + (features[node["feature"]] > node["threshold"])
            ]
        return node["chances"]

    expected = []
    roots = [node for node in nodes if node["root"]]
    for shopper in read_pandas_table(awkward_dir, "shoppers", FEATURES).itertuples():
        probabilities = np.mean(
            [predict_proba(root, (shopper.x1, shopper.x2)) for root in roots], axis=0
        )
        expected.append(
            (shopper.shopper_id, probabilities.argmax(), probabilities.max())
        )
    assert len(roots) == 7
    assert_rows(
        estimate_shopper_tiers(spark, awkward_dir, model_dir=str(tmp_path)).drop(
            "tier"
        ),
        expected,
    )
    assert estimate_shopper_tiers(spark, empty_dir, model_dir=str(tmp_path)).isEmpty()
