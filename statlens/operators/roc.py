"""ROC curves and AUC, computed from class counts per distinct score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, transform

from statlens.functions.arrays import count_below, cumulative_sums
from statlens.functions.columns import (
    ColumnLike,
    Names,
    column,
    columns,
    named_exprs,
    is_finite,
)
from statlens.operators.grouping import grouped
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import (
    Descending,
    group_sum,
    with_window_measures,
    row_number,
    running_sum,
)
from statlens.operators.sizing import materialize

# Aggregates the output of `counts_by_threshold`: for each negative, count the positives with a higher score plus
# half of those with the same score.
AUC_SQL = "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives))"


def _prepare_scored_rows(
    df: DataFrame, truth: ColumnLike, score: ColumnLike, positive: object
) -> DataFrame:
    valid_df = df.where(column(truth).isNotNull() & is_finite(score))
    return valid_df.withColumns(
        {"_score": column(score).cast("double"), "_positive": column(truth) == positive}
    )


def counts_by_threshold(
    df: DataFrame,
    truth: ColumnLike,
    score: ColumnLike,
    by: Names = None,
    positive: object = 1,
    **extra_aggs: Column,
) -> DataFrame:
    """Return class counts per group and distinct score (``threshold``), numbered from 1 in descending score order.

    ``positives`` and ``negatives`` count the rows at the threshold, ``tp`` and ``fp`` those at or above it, and
    ``all_positives`` and ``all_negatives`` are group totals. Rows with a null label or no finite score are skipped.
    """
    counts = (
        _prepare_scored_rows(df, truth, score, positive)
        .groupBy(*columns(by), col("_score").alias("threshold"))
        .agg(
            *named_exprs(
                positives="count_if(_positive)", negatives="count_if(NOT _positive)"
            ),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
    )
    return with_window_measures(
        materialize(counts),
        [Descending("threshold")],
        by,
        point_no=row_number(),
        tp=running_sum("positives"),
        fp=running_sum("negatives"),
        all_positives=group_sum("positives"),
        all_negatives=group_sum("negatives"),
    )


@grouped
def roc_auc(
    df: DataFrame,
    truth: ColumnLike,
    score: ColumnLike,
    by: Names = None,
    positive: object = 1,
) -> DataFrame:
    """Compute the exact ROC AUC, counting tied scores as one half. The AUC is null if either class is absent."""
    return (
        counts_by_threshold(df, truth, score, by, positive)
        .groupBy(*columns(by))
        .agg(*named_exprs(auc=AUC_SQL))
    )


@grouped
def roc_curve(
    df: DataFrame,
    truth: ColumnLike,
    score: ColumnLike,
    by: Names = None,
    positive: object = 1,
    with_area: bool = False,
) -> DataFrame:
    """Compute the full ROC curve for each group with both classes: the origin plus one point per distinct score."""
    counts = counts_by_threshold(df, truth, score, by, positive).where(
        "all_positives > 0 AND all_negatives > 0"
    )
    point_sql = "struct(point_no, threshold, tp, fp)"
    origin_sql = "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    with_origin = expr(
        f"inline(if(point_no = 1, array({origin_sql}, {point_sql}), array({point_sql})))"
    )
    points = counts.select(*columns(by), with_origin, "all_positives", "all_negatives")
    rates = {"tpr": expr("tp / all_positives"), "fpr": expr("fp / all_negatives")}
    curve = points.withColumns(rates).drop("all_positives", "all_negatives")
    return (
        lookup_join(
            curve, counts.groupBy(*columns(by)).agg(*named_exprs(auc=AUC_SQL)), by
        )
        if with_area
        else curve
    )


@grouped
def approximate_roc_curve(
    df: DataFrame,
    truth: ColumnLike,
    score: ColumnLike,
    by: Names = None,
    positive: object = 1,
    points: int = 200,
) -> DataFrame:
    """Approximate each group's ROC curve and AUC with at most ``points`` thresholds, returning the curve as arrays.

    Thresholds come from approximate quantiles of both classes, so resolution is high wherever either class is
    concentrated, and frequent scores get their own bin. The rates at each threshold are exact. Shuffle size does
    not grow with the row count.
    """
    scored_df = _prepare_scored_rows(df, truth, score, positive).select(
        *columns(by), "_score", "_positive"
    )
    cuts_per_class = (points - 1) // 2
    probabilities = ", ".join(
        f"{index / (cuts_per_class + 1)!r}D" for index in range(1, cuts_per_class + 1)
    )
    sketches = [
        f"percentile_approx(if({class_filter}, _score, NULL), array({probabilities}), {50 * cuts_per_class})"
        for class_filter in ("_positive", "NOT _positive")
    ]
    quantiles = scored_df.groupBy(*columns(by)).agg(
        expr(f"sort_array(concat({', '.join(sketches)})) AS _cuts")
    )
    joined_df = lookup_join(scored_df, quantiles, by).where("_cuts IS NOT NULL")
    binned_df = joined_df.withColumn(
        "_below", count_below(col("_cuts"), col("_score"), 2 * cuts_per_class)
    )
    # A score equal to two consecutive cut points goes into the second one's bin, which would otherwise be empty.
    bin_index = expr("_below + int(get(_cuts, _below + 1) <=> _score)")
    bin_counts = binned_df.groupBy(*columns(by), bin_index).agg(
        *named_exprs(
            threshold="min(_score)",
            positives="count_if(_positive)",
            negatives="count_if(NOT _positive)",
        )
    )
    curves = bin_counts.groupBy(*columns(by)).agg(
        *named_exprs(
            n_positive="sum(positives)",
            n_negative="sum(negatives)",
            steps="sort_array(collect_list(struct(threshold, positives, negatives)), false)",
        )
    )
    rates = {
        "tpr": transform(
            cumulative_sums(col("steps.positives")),
            lambda count: count / col("n_positive"),
        ),
        "fpr": transform(
            cumulative_sums(col("steps.negatives")),
            lambda count: count / col("n_negative"),
        ),
    }
    trapezoid_sql = (
        "step.negatives / n_negative * (rate - step.positives / n_positive / 2)"
    )
    areas_sql = f"zip_with(steps, tpr, (step, rate) -> {trapezoid_sql})"
    return (
        curves.where("n_positive > 0")
        .withColumns(rates)
        .select(
            *columns(by),
            "n_positive",
            "n_negative",
            col("steps.threshold").alias("thresholds"),
            "tpr",
            "fpr",
            expr(f"aggregate({areas_sql}, 0D, (area, strip) -> area + strip) AS auc"),
        )
    )
