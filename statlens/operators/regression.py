"""Regression model evaluation: RMSE, squared correlation and a leaderboard across resamples."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.regression import RegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from statlens.functions.columns import Names, columns, named_exprs, names
from statlens.models.base import Model, Regressor
from statlens.operators.correlation import pair_moments
from statlens.operators.grouping import grouped
from statlens.operators.ordering import Descending, with_row_number
from statlens.operators.sizing import materialize


@grouped
def regression_scores(
    df: DataFrame, truth: str, estimate: str, by: Names = None
) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``rsq`` per group. ``rsq`` is squared correlation, so a biased model can score 1."""
    moments = pair_moments(df, truth, estimate, by, rmse="sqrt(avg((x - y) * (x - y)))")
    return moments.select(*columns(by), "n", "rmse", expr("r * r AS rsq"))


def regression_metrics(
    df: DataFrame, truth: str, estimate: str, by: Names = None
) -> DataFrame:
    """Return :func:`regression_scores` in long format, as ``(metric, value, n)``."""
    scores = regression_scores(df, truth, estimate, by)
    return scores.unpivot(
        [*columns(by), "n"], ["rmse", "rsq"], "metric", "value"
    ).select(*columns(by), "metric", "value", "n")


def evaluate_model(
    model: Model | Transformer, df: DataFrame, target: str, by: Names = None
) -> DataFrame:
    """Apply a fitted statlens or MLlib regressor to ``df`` and evaluate its predictions against ``target``."""
    final_stage = model.stages[-1] if isinstance(model, PipelineModel) else model
    if not isinstance(final_stage, (Regressor, RegressionModel)):
        raise TypeError(f"{type(final_stage).__name__} is not a regression model")
    prediction_col = (
        final_stage.getPredictionCol()
        if isinstance(final_stage, RegressionModel)
        else "prediction"
    )
    return regression_metrics(model.transform(df), target, prediction_col, by)


def leaderboard(fold_scores: DataFrame, by: Names) -> DataFrame:
    """Average per-fold :func:`regression_scores` for each candidate in ``by`` and rank by each metric (1 is best)."""
    mean_scores = fold_scores.groupBy(*columns(by)).agg(
        *named_exprs(n_folds="int(count(rmse))", rmse="avg(rmse)", rsq="avg(rsq)")
    )
    # Round the sort keys so that scores differing only by floating-point summation order tie. Ties break by name.
    sort_keys = {
        f"_{name}": expr(f"try_cast(format_string('%.11e', {name}) AS double)")
        for name in ("rmse", "rsq")
    }
    candidates = materialize(mean_scores.withColumns(sort_keys))
    ranked_by_rmse = candidates.reduced(
        with_row_number(candidates, ["_rmse", *names(by)], name="rmse_rank")
    )
    return with_row_number(
        ranked_by_rmse, [Descending("_rsq"), *names(by)], name="rsq_rank"
    ).select(
        *columns(by),
        "n_folds",
        "rmse",
        col("rmse_rank").cast("int"),
        "rsq",
        col("rsq_rank").cast("int"),
    )
