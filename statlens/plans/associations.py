"""Jobs that measure association between variables: correlations, significance tests, trend lines and pair plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statlens.operators import correlation, frequencies, rank_correlation, trends
from statlens.operators import pair_matrix as pairs
from statlens.operators.cleaning import drop_missing
from statlens.operators.levels import level_code
from statlens.operators.sets import append
from statlens.sources.tables import AGE_CLASSES, read_table

FLIGHT_MEASURES = [
    "dep_delay",
    "arr_delay",
    "air_time",
    "plane_age",
    "seats",
    "origin_precip",
    "origin_visib",
    "dest_precip",
    "dest_visib",
]
_AGE_CLASS_PAIRS = [
    ("horsepower", "age_class"),
    ("price", "age_class"),
    ("age", "age_class"),
]


def _read_cars_with_encoded_age_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "used_cars").withColumn(
        "age_class", level_code("age_class", AGE_CLASSES)
    )


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate horsepower and price per brand, with significance, confidence interval and effect size."""
    return correlation.pearson_test(
        read_table(spark, data_dir, "used_cars"), "horsepower", "price", "brand"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations and covariances of all flight measures, with both pairwise and listwise deletion."""
    flights_df = read_table(spark, data_dir, "flights")
    return correlation.correlation_matrix(
        flights_df, FLIGHT_MEASURES, deletion=["pairwise", "listwise"]
    )


def correlation_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the flight measures, clustered so that related measures are adjacent."""
    return correlation.clustered_correlations(
        read_table(spark, data_dir, "flights"), FLIGHT_MEASURES
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank car measures by their correlation with price, with significance stars."""
    return correlation.target_correlations(
        read_table(spark, data_dir, "used_cars"), ["price", "horsepower", "age", "km"]
    )


def spearman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations of car measures with the ordinal age class, and of horsepower with price."""
    return rank_correlation.spearman_test(
        _read_cars_with_encoded_age_class(spark, data_dir),
        [*_AGE_CLASS_PAIRS, ("horsepower", "price")],
    )


def kendall_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b of car measures with the ordinal age class, with one- and two-sided p-values."""
    kendall_df = rank_correlation.kendall_test(
        _read_cars_with_encoded_age_class(spark, data_dir), _AGE_CLASS_PAIRS
    )
    return kendall_df.withColumnRenamed("var_a", "variable").drop("var_b")


def approx_kendall_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate Kendall's tau-b of income with spend, and of the two behaviour scores, to within 0.01."""
    shoppers_df = read_table(spark, data_dir, "shoppers")
    return rank_correlation.approximate_kendall(
        shoppers_df, [("income", "annual_spend"), ("x1", "x2")]
    )


def income_spend_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall's tau-b of income with spend and its significance, when an estimate is insufficient."""
    return rank_correlation.kendall_test(
        read_table(spark, data_dir, "shoppers"), [("income", "annual_spend")]
    )


def association_2x2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between fuel (petrol/diesel) and gearbox (manual/automatic), overall and per brand."""
    cars_df = read_table(spark, data_dir, "used_cars")
    return frequencies.association_2x2(
        cars_df,
        "fuel",
        ["petrol", "diesel"],
        "gearbox",
        ["manual", "automatic"],
        "brand",
    )


def line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time series of mean departure delay for each carrier."""
    flights_df = drop_missing(
        read_table(spark, data_dir, "flights"), "carrier"
    ).withColumn("dep_date", col("sched_dep").cast("date"))
    series_df = trends.line_series(flights_df, "dep_date", "dep_delay", "carrier")
    return series_df.withColumn(
        "point_no", col("point_no").cast("int")
    ).withColumnRenamed("mean", "mean_delay")


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of price against mileage with a 95% confidence band, per fuel and overall (null fuel)."""
    cars_df = read_table(spark, data_dir, "used_cars")
    return append(
        [
            trends.linear_trend(drop_missing(cars_df, "fuel"), "km", "price", "fuel"),
            trends.linear_trend(cars_df, "km", "price"),
        ]
    )


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local regression curve of price against age per gearbox."""
    return trends.smooth_trend(
        drop_missing(read_table(spark, data_dir, "used_cars"), "gearbox"),
        "age",
        "price",
        "gearbox",
    )


def pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair plot data for price, mileage, body type and brand."""
    return pairs.pair_matrix(
        read_table(spark, data_dir, "used_cars"), ["price", "km", "body_type", "brand"]
    )
