"""Persist a random forest as two Parquet tables with one row per node, plus a small JSON metadata file.

``trunks`` holds the top levels of the trees, and ``branches`` holds the subtrees below them. Both contain only plain
values, so they can be queried with SQL, and loading a forest executes no stored code. Executors read and write the
tables; no tree data passes through the driver.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statlens.models.deep_forest import Bundle, Forests
from statlens.models.labelled import StoredClassifier
from statlens.models.trees import ForestSettings, node_type
from statlens.operators.sizing import checkpointed
from statlens.sources.versions import (
    get_latest_version,
    new_version,
    read_text,
    write_text,
)

_TRUNK_SCHEMA = (
    "bundle bigint, node bigint, depth int, state string, feature int, threshold double"
)
_BRANCH_SCHEMA = (
    "bundle bigint, tip bigint, place bigint, root boolean, feature int, jump int, threshold double, "
    "chances array<float>"
)
_SCALAR_FIELDS = ("root", "feature", "jump", "threshold")
_NODES_PER_BATCH = 2**16


def _unpack_branches(branches_df: DataFrame) -> DataFrame:
    """Explode serialised branches into one row per node. ``place`` is the node's index within its branch."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_id, tip_id, payload in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            branch = pickle.loads(payload.as_buffer())
            for offset in range(0, len(branch), _NODES_PER_BATCH):
                nodes = branch[offset : offset + _NODES_PER_BATCH]
                num_nodes, num_classes = nodes["chances"].shape
                probs = pa.ListArray.from_arrays(
                    np.arange(num_nodes + 1) * num_classes, nodes["chances"].ravel()
                )
                key_cols = {
                    "bundle": pa.repeat(bundle_id, num_nodes),
                    "tip": pa.repeat(tip_id, num_nodes),
                }
                scalar_cols = {name: nodes[name].copy() for name in _SCALAR_FIELDS}
                yield pa.record_batch(
                    {
                        **key_cols,
                        "place": offset + np.arange(num_nodes),
                        **scalar_cols,
                        "chances": probs,
                    }
                )

    return branches_df.select("bundle", "node", "payload").mapInArrow(
        unpack_batches, _BRANCH_SCHEMA
    )


def _pack_branches(nodes_df: DataFrame, num_classes: int) -> DataFrame:
    """Serialise node rows into one payload per branch for scoring.

    Each branch was trained in a single task, so it is known to fit in one task's memory.
    """

    def pack_branch(rows: pa.Table) -> pa.Table:
        rows, branch = rows.sort_by("place"), np.zeros(
            len(rows), node_type(num_classes)
        )
        for name in _SCALAR_FIELDS:
            branch[name] = rows[name].to_numpy()
        branch["chances"] = (
            rows["chances"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_classes)
        )
        return pa.table(
            {
                "bundle": rows["bundle"][:1],
                "node": rows["tip"][:1],
                "payload": [pickle.dumps(branch)],
            }
        )

    return nodes_df.groupBy("bundle", "tip").applyInArrow(
        pack_branch, "bundle bigint, node bigint, payload binary"
    )


def _read_forest_tables(spark: SparkSession, path: str) -> list[DataFrame]:
    schemas = {"trunks": _TRUNK_SCHEMA, "branches": _BRANCH_SCHEMA}
    return [
        spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in schemas.items()
    ]


def save_forest(model: StoredClassifier, base_path: str) -> str:
    """Save a forest as the latest version under ``base_path`` and return that version's path.

    ``model`` must come from ``fit_forest_models``, e.g. the best model of a hyperparameter search. Other forests
    trained alongside it are not saved. Class labels must be numbers, strings or booleans.
    """
    forests = model.table
    spark = model.table.trunks.sparkSession
    bundles = {
        bundle_id: bundle
        for bundle_id, bundle in forests.bundles.items()
        if bundle.model == model.number
    }
    model_filter = col("bundle").between(min(bundles), max(bundles))
    first_bundle = bundles[min(bundles)]
    metadata = {
        "features": forests.features,
        "classes": model.classes,
        "settings": asdict(first_bundle.settings),
        "held_out": first_bundle.held_out,
        "training_rows": forests.training_rows,
        "bundles": [
            (bundle_id, bundle.numbers.start, bundle.numbers.stop)
            for bundle_id, bundle in bundles.items()
        ],
    }
    with new_version(spark, base_path) as path:
        forests.trunks.where(model_filter).drop("leaf").write.parquet(f"{path}/trunks")
        _unpack_branches(forests.branches.where(model_filter)).write.parquet(
            f"{path}/branches"
        )
        metadata["nodes"] = [
            table.count() for table in _read_forest_tables(spark, path)
        ]
        write_text(
            spark, f"{path}/forest.json", json.dumps(metadata, default=np.generic.item)
        )
    return path


def load_forest(spark: SparkSession, base_path: str) -> StoredClassifier:
    """Load the latest forest saved under ``base_path``. It produces the same scores as the original.

    Raises ``ValueError`` if the node counts do not match the saved metadata.
    """
    path = get_latest_version(spark, base_path)
    metadata, (trunks_df, nodes_df) = json.loads(
        read_text(spark, f"{path}/forest.json")
    ), _read_forest_tables(spark, path)
    if [trunks_df.count(), nodes_df.count()] != metadata["nodes"]:
        raise ValueError(f"{path} no longer has the nodes that were saved")
    settings = ForestSettings(**metadata["settings"])
    classes = tuple(metadata["classes"])
    bundles = {
        bundle_id: Bundle(0, settings, metadata["held_out"], range(*tree_bounds))
        for bundle_id, *tree_bounds in metadata["bundles"]
    }
    branches_df = checkpointed(_pack_branches(nodes_df, len(classes)))
    forests = Forests(
        trunks_df,
        branches_df,
        bundles,
        tuple(metadata["features"]),
        len(classes),
        metadata["training_rows"],
    )
    return StoredClassifier(classes, forests, 0)
