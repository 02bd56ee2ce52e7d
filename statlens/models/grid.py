"""Score a model on a regular grid to visualise its decision regions."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from statlens.functions.numeric import grid_point
from statlens.models.base import Model
from statlens.models.scaling import Scaler


def score_grid(
    spark: SparkSession,
    model: Model | Transformer,
    scaler: Scaler,
    num_points: int = 300,
    padding: float = 1.0,
) -> DataFrame:
    """Score a fitted two-feature model on a ``num_points`` by ``num_points`` grid over the padded feature ranges.

    ``scaler`` is fitted to the data and provides the ranges. Columns ``i`` and ``j`` are zero-based axis indices.
    """
    if len(scaler.features) != 2 or num_points < 2:
        raise ValueError(
            "a grid needs exactly two features and at least two points per axis"
        )
    grid_df = spark.range(num_points * num_points if scaler.rows else 0).selectExpr(
        f"int(id div {num_points}) AS i", f"int(id % {num_points}) AS j"
    )
    feature_cols = {
        name: grid_point(
            lit(low - padding), lit(high + padding), index_col, num_points - 1
        )
        for name, low, high, index_col in zip(
            scaler.features, scaler.lows, scaler.highs, "ij"
        )
    }
    return model.transform(grid_df.withColumns(feature_cols))
