"""Jobs that train and evaluate classifiers: logistic regression, soft-margin SVMs and random forests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from statlens.functions.columns import named_exprs
from statlens.functions.losses import binary_log_loss, hinge_loss, signed_margin
from statlens.functions.numeric import logistic
from statlens.models.deep_forest import ROWS_PER_TASK, fit_forest_models
from statlens.models.forest import fit_forest
from statlens.models.grid import score_grid
from statlens.models.labelled import PILOT_ROWS, Fit, Labelled
from statlens.models.logistic import (
    LinearClassifier,
    fit_logistic,
    fit_logistic_with_category,
)
from statlens.models.saved_forest import load_forest, save_forest
from statlens.models.scaling import Scaler
from statlens.models.svm import fit_svm, fit_svm_models
from statlens.operators.classification import classifier_report, confusion_matrix
from statlens.operators.cleaning import drop_missing
from statlens.operators.joins import lookup_join
from statlens.operators.reshape import create_local_df
from statlens.operators.roc import AUC_SQL, counts_by_threshold
from statlens.operators.sampling import stratified_split
from statlens.operators.sets import union_with_labels
from statlens.operators.sizing import checkpointed, with_totals
from statlens.plans._learning import (
    BEHAVIOUR_FEATURES,
    output_schema,
    read_scored_shoppers,
)
from statlens.sources.outputs import Outputs
from statlens.sources.tables import read_table

# Rows within this margin count as support vectors. It is slightly above 1 to allow for solver tolerance.
SUPPORT_MARGIN = 1.001


@output_schema(
    "term string, coefficient double, centre double, scale double, log_loss double, n bigint"
)
def logistic_regression(
    spark: SparkSession, data_dir: str, c: float = 1.0
) -> DataFrame:
    """Fit a logistic regression that predicts purchases, and return its coefficients on the standardised scale."""
    shoppers_df = read_scored_shoppers(spark, data_dir, "bought IN (0, 1)")
    model = fit_logistic(shoppers_df, BEHAVIOUR_FEATURES, "bought", c)
    *weights, intercept = model.weights[0]
    terms = [
        ("intercept", intercept, None, None),
        *zip(BEHAVIOUR_FEATURES, weights, model.scaler.centres, model.scaler.scales),
    ]
    loss = binary_log_loss("bought", logistic(col("scores")[0]))
    metrics_df = model.with_scores(shoppers_df).agg(
        avg(loss).alias("log_loss"), count("*").alias("n")
    )
    return with_totals(
        create_local_df(
            spark, terms, "term string, coefficient double, centre double, scale double"
        ),
        metrics_df,
    )


@output_schema("dataset string, n bigint, n_late bigint, log_loss double, auc double")
def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a late-arrival classifier on Q1-Q3, and evaluate it on both the training set and the Q4 test set."""
    flights_df = drop_missing(
        read_table(spark, data_dir, "flights"), "arr_delay"
    ).select(
        "*",
        *named_exprs(
            late="int(arr_delay > 0)",
            dataset="if(month(sched_dep) >= 10, 'test', 'train')",
        ),
    )
    features = ["dep_delay", "plane_age", "origin_precip", "dest_visib"]
    model = fit_logistic_with_category(
        flights_df.where("dataset = 'train'"), features, "carrier", "late"
    )
    score = col("scores")[0]
    threshold_counts_df = counts_by_threshold(
        model.with_scores(flights_df),
        "late",
        score,
        "dataset",
        loss=F.sum(binary_log_loss("late", logistic(score))),
    )
    return threshold_counts_df.groupBy("dataset").agg(
        *named_exprs(
            n="sum(positives + negatives)",
            n_late="sum(positives)",
            log_loss="sum(loss) / sum(positives + negatives)",
            auc=AUC_SQL,
        )
    )


@output_schema(
    "n bigint, w1 double, w2 double, bias double, objective double, tp bigint, fp bigint, fn bigint, "
    "tn bigint, accuracy double, auc double, mean_hinge double, n_support bigint"
)
def svm_linear_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, c: float = 1.0
) -> DataFrame:
    """Fit a linear SVM that predicts purchases, and report weights, confusion counts, ROC AUC and support vector count.

    Each shopper's score, hinge loss and support vector flag are written to ``shopper_scores``. See
    :func:`svm_tier_confusion` for the multiclass case.
    """
    shoppers_df = read_scored_shoppers(spark, data_dir, "bought IN (0, 1)")
    model = fit_svm(
        shoppers_df,
        BEHAVIOUR_FEATURES,
        "bought",
        "shopper_id",
        kernel="linear",
        c=c,
        gap=0.003,
    )
    scored_df = (
        model.with_scores(shoppers_df)
        .selectExpr("shopper_id", "bought", "scores[0] AS score")
        .withColumns(
            {
                "hinge": hinge_loss("bought", "score"),
                "is_support": signed_margin("bought", "score") <= SUPPORT_MARGIN,
            }
        )
    )
    scored_df = Outputs(spark, output_dir).write_table("shopper_scores", scored_df)
    w1, w2, bias = model.weights[0].tolist()
    margin_stats_df = scored_df.agg(
        (F.sum("hinge") * c + (w1 * w1 + w2 * w2) / 2).alias("objective"),
        *named_exprs(mean_hinge="avg(hinge)", n_support="count_if(is_support)"),
    )
    report_df = with_totals(
        classifier_report(scored_df, "bought", "score", threshold=0), margin_stats_df
    )
    return report_df.withColumns({"w1": lit(w1), "w2": lit(w2), "bias": lit(bias)})


@output_schema(
    "kernel string, shopper_id bigint, label int, score double, predicted int, accuracy double"
)
def svm_kernel_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c: float = 1.0,
    gamma: float | str = 0.5,
    degree: int = 3,
    landmark_pool: int = PILOT_ROWS,
) -> DataFrame:
    """Predict renewals with RBF and polynomial kernel SVMs, writing confusion counts and ROC AUC to ``kernel_report``.

    Kernel landmarks are selected from a random sample of ``landmark_pool`` shoppers.
    """
    shoppers_df = read_scored_shoppers(spark, data_dir, "renewed IN (0, 1)")
    kernels = ["rbf", "poly"]
    with Labelled.cached(
        shoppers_df,
        BEHAVIOUR_FEATURES,
        "renewed",
        key="shopper_id",
        pilot_rows=landmark_pool,
    ) as train_data:
        models = fit_svm_models(
            train_data,
            [
                Fit({"kernel": kernel, "c": c, "gamma": gamma, "degree": degree})
                for kernel in kernels
            ],
        )
    scored_df = union_with_labels(
        {
            kernel: model.transform(shoppers_df)
            for kernel, model in zip(kernels, models)
        },
        "kernel",
    )
    scored_df = checkpointed(
        scored_df.selectExpr(
            "kernel",
            "shopper_id",
            "renewed AS label",
            "scores[0] AS score",
            "prediction AS predicted",
        )
    )
    report_df = Outputs(spark, output_dir).write_table(
        "kernel_report",
        classifier_report(scored_df, "label", "score", "kernel", threshold=0),
    )
    return lookup_join(scored_df, report_df.select("kernel", "accuracy"), "kernel")


@output_schema(
    "actual_class int, predicted_class int, row_no int, col_no int, n bigint"
)
def svm_tier_confusion(
    spark: SparkSession, data_dir: str, **settings: object
) -> DataFrame:
    """Return the confusion matrix of an SVM tier classifier on held-out shoppers; see ``fit_svm`` for options."""
    shoppers_df = read_scored_shoppers(spark, data_dir, "tier IS NOT NULL").select(
        "shopper_id", "tier", *BEHAVIOUR_FEATURES
    )
    split_df = checkpointed(stratified_split(shoppers_df, "shopper_id", "tier"))
    model = fit_svm(
        split_df.where("split = 'train'"),
        BEHAVIOUR_FEATURES,
        "tier",
        "shopper_id",
        **settings,
    )
    return confusion_matrix(
        model.transform(split_df.where("split = 'test'")),
        "tier",
        "prediction",
        model.classes,
    )


@output_schema("shopper_id bigint, tier int, estimated_tier int, confidence double")
def estimate_shopper_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    trees: int = 100,
    leaf_size: int = 5,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Predict the tier of every scored shopper, to impute missing tiers and identify likely mislabelled ones.

    ``confidence`` is the probability of the predicted tier. The forest is loaded from ``model_dir``, the ``output_dir``
    of an earlier run. If omitted, one is first trained on all known tiers with no depth limit and saved as ``tier_forest``.
    """
    shoppers_df = read_scored_shoppers(spark, data_dir).select(
        "shopper_id", "tier", *BEHAVIOUR_FEATURES
    )
    model_path = Outputs(spark, model_dir or output_dir).path("tier_forest")
    if model_dir is None:
        fit_config = Fit({"trees": trees, "depth": None, "leaf_size": leaf_size})
        with Labelled.cached(
            shoppers_df, BEHAVIOUR_FEATURES, "tier", key="shopper_id"
        ) as train_data:
            save_forest(
                *fit_forest_models(train_data, [fit_config], rows_per_task), model_path
            )
    forest = load_forest(spark, model_path)
    confidence_expr = (
        "abs(scores[0]) + 0.5D" if len(forest.classes) == 2 else "array_max(scores)"
    )
    prediction_cols = named_exprs(
        estimated_tier="prediction", confidence=confidence_expr
    )
    return forest.transform(shoppers_df).select("shopper_id", "tier", *prediction_cols)


@output_schema("shopper_id bigint, label int, split string, prob double, predicted int")
def random_forest(spark: SparkSession, data_dir: str, **settings: object) -> DataFrame:
    """Predict renewals with a random forest trained on 75% of the shoppers; see ``ForestSettings`` for options."""
    shoppers_df = read_scored_shoppers(spark, data_dir, "renewed IN (0, 1)").selectExpr(
        "shopper_id", "renewed AS label", *BEHAVIOUR_FEATURES
    )
    split_df = checkpointed(stratified_split(shoppers_df, "shopper_id", "label"))
    forest = fit_forest(
        split_df.where("split = 'train'"), BEHAVIOUR_FEATURES, "label", **settings
    )
    return forest.transform(split_df).selectExpr(
        "*", "chances[1] AS prob", "prediction AS predicted"
    )


def prediction_grid(
    spark: SparkSession, data_dir: str, weights: tuple[float, float] = (1.5, -2.0)
) -> DataFrame:
    """Compute a given linear model's decision regions and margin on a grid spanning the behaviour scores."""
    scaler = Scaler.fit(read_scored_shoppers(spark, data_dir), BEHAVIOUR_FEATURES)
    grid_df = score_grid(
        spark, LinearClassifier((0, 1), scaler, np.array([[*weights, 0.0]])), scaler
    )
    return grid_df.selectExpr(
        "i",
        "j",
        *BEHAVIOUR_FEATURES,
        "scores[0] AS score",
        "prediction AS predicted",
        "abs(scores[0]) < 1 AS in_margin",
    )
