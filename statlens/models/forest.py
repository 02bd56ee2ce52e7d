"""A single random forest trained with MLlib, which scans all rows once per tree level and splits on quantile bins.

For exact splits, unlimited depth or training many forests in a hyperparameter search, see
:mod:`statlens.models.deep_forest`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from statlens.models.labelled import Classifier, Labelled
from statlens.models.trees import ForestSettings

_MLLIB_MAX_DEPTH = 30


class _LazyTreesModel(RandomForestClassificationModel):
    """A forest model that loads ``trees`` lazily.

    PySpark otherwise wraps every tree in Python when listing the model's params, which can take longer than the fit.
    """

    trees = property(RandomForestClassificationModel.trees.func)


class _LazyTreesEstimator(RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _LazyTreesModel(java_model)


@dataclass(frozen=True, eq=False)
class BinnedForest(Classifier):
    """A random forest trained with MLlib. Scoring also adds a ``chances`` column with the class probabilities."""

    assembler: VectorAssembler
    trees: RandomForestClassificationModel

    def with_scores(self, df: DataFrame) -> DataFrame:
        predictions_df = self.trees.transform(self.assembler.transform(df)).withColumn(
            "chances", vector_to_array("_chances")
        )
        scored_df = predictions_df.withColumn(
            "scores",
            expr("array(chances[1] - 0.5D)" if len(self.classes) == 2 else "chances"),
        )
        return scored_df.drop(*scored_df.columns[len(df.columns) : -2])


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    bins: int = 32,
    **settings: object,
) -> BinnedForest:
    """Fit a random forest on all complete rows. ``settings`` are passed to :class:`ForestSettings`.

    MLlib has no minimum split size, so ``split_size`` is approximated by requiring half that many rows per leaf.
    """
    forest_settings = ForestSettings(**settings)
    if forest_settings.depth is None or forest_settings.depth > _MLLIB_MAX_DEPTH:
        raise ValueError(
            f"MLlib grows trees to a depth of {_MLLIB_MAX_DEPTH} at most; use fit_forest_models beyond it"
        )
    estimator = _LazyTreesEstimator(
        featuresCol="_features",
        labelCol="_class",
        probabilityCol="_chances",
        rawPredictionCol="_votes",
        predictionCol="_voted",
        numTrees=forest_settings.trees,
        maxDepth=forest_settings.depth,
        featureSubsetStrategy=str(forest_settings.features_tried(len(features))),
        bootstrap=forest_settings.bootstrap,
        maxBins=bins,
        seed=forest_settings.seed,
        minInstancesPerNode=max(
            forest_settings.leaf_size, math.ceil(forest_settings.split_size / 2)
        ),
    )
    assembler = VectorAssembler(
        inputCols=list(features), outputCol="_features", handleInvalid="keep"
    )
    with Labelled.cached(df, features, label) as data:
        # Providing the number of classes as column metadata saves MLlib a scan.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(data.classes)}}
        train_df = assembler.transform(data.df).withMetadata("_class", label_metadata)
        return BinnedForest(data.classes, assembler, estimator.fit(train_df))
