"""Data profiling jobs: single-column, whole-table and cross-column summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from statlens.operators import profile, rowwise
from statlens.operators.aggregates import (
    aggregate_across,
    label_of_extreme,
    missing_counts,
)
from statlens.operators.distribution import QUARTILES
from statlens.sources.tables import (
    CAR_NUMERIC_COLUMNS,
    DRINK_SERVING_COLUMNS,
    read_table,
)


def flight_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the central tendency, dispersion, outlier fences and shape of departure delays, overall and per carrier."""
    summary = profile.profile(
        read_table(spark, data_dir, "flights"), "dep_delay", by="carrier", overall=True
    )
    return summary.selectExpr(
        "if(is_overall, 'all', 'carrier') AS scope", "* EXCEPT (is_overall)"
    )


def flight_category_summary(
    spark: SparkSession, data_dir: str, top_n: int | None = 3, percent: bool = True
) -> DataFrame:
    """Return the most frequent carriers, destinations and planes, with valid, missing and distinct counts."""
    flights = read_table(spark, data_dir, "flights")
    summary = profile.profile_categorical(
        flights, ["carrier", "dest", "tailnum"], top_n=top_n, percent=percent
    )
    return summary.withColumn("position", col("position").cast("int"))


def flight_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing tail numbers, delays and air times per carrier."""
    checked_cols = ["tailnum", "dep_delay", "arr_delay", "air_time"]
    return missing_counts(
        read_table(spark, data_dir, "flights"), checked_cols, "carrier"
    )


def approx_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per destination, with approximate quantiles and approximate distinct plane counts."""
    flights = read_table(spark, data_dir, "flights")
    return profile.approximate_profile(
        flights,
        "arr_delay",
        "dest",
        quantiles={**QUARTILES, "p99": 0.99},
        distinct={"n_planes": "tailnum"},
    )


def shape_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skewness and kurtosis of arrival delays per destination, using each of the three common definitions."""
    return profile.shape_statistics(
        read_table(spark, data_dir, "flights"), "arr_delay", "dest"
    )


def profile_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing counts and type-specific statistics for every used-car listing column except the ID."""
    return profile.profile_columns(
        read_table(spark, data_dir, "used_cars").drop("car_id")
    )


def profile_numeric_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile prices per brand, with statistics rounded for reporting."""
    return profile.profile_rounded(
        read_table(spark, data_dir, "used_cars"), "price", "brand"
    )


def all_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's most frequent prices, models and accident flags, including ties."""
    return profile.all_modes(
        read_table(spark, data_dir, "used_cars"),
        ["price", "model_name", "accident"],
        "brand",
    )


def describe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of the listings per fuel type."""
    return profile.describe(
        read_table(spark, data_dir, "used_cars"),
        [*CAR_NUMERIC_COLUMNS, "gearbox", "age_class"],
        "fuel",
    )


def brand_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's min and max age, horsepower and price, and its cheapest and most expensive listing."""
    cars = read_table(spark, data_dir, "used_cars")
    return aggregate_across(
        cars,
        {"min": F.min, "max": F.max},
        ["age", "horsepower", "price"],
        by="brand",
        cheapest_car_id=label_of_extreme(cars, "car_id", "price", greatest=False),
        dearest_car_id=label_of_extreme(cars, "car_id", "price", greatest=True),
    )


def pooled_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of servings pooled across all drinks, with and without skipping missing values."""
    quantiles = {"p03": 0.03, "p25": 0.25, "median": 0.5, "p75": 0.75}
    return profile.pooled_summary(
        read_table(spark, data_dir, "shoppers"), DRINK_SERVING_COLUMNS, quantiles
    )


def rowwise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise statistics across each shopper's four drink serving columns."""
    return rowwise.rowwise_stats(
        read_table(spark, data_dir, "shoppers"), DRINK_SERVING_COLUMNS, "shopper_id"
    )
