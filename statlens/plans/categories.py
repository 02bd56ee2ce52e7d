"""Jobs for categorical variables: frequency and contingency tables, pivots, encoding and level ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, inline

from statlens.functions.columns import finite_or_null
from statlens.operators import frequencies, levels, reshape
from statlens.operators.cleaning import drop_missing
from statlens.operators.ordering import Descending
from statlens.operators.sets import union_with_labels
from statlens.sources.tables import (
    AGE_CLASSES,
    DEPARTMENTS,
    LEADING_BRANDS,
    MOODS,
    read_table,
)


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute, relative and cumulative frequencies of shopper mood and income."""
    shoppers_df = read_table(spark, data_dir, "shoppers")
    mood_freq_df = frequencies.frequency_table(
        shoppers_df, "mood", MOODS, missing="always"
    )
    income_freq_df = frequencies.frequency_table(shoppers_df, "income").withColumn(
        "level", col("level").cast("string")
    )
    return union_with_labels(
        {"mood": mood_freq_df, "income": income_freq_df}, "column_name"
    )


def top_bottom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent and the 20 least frequent car models."""
    return frequencies.top_bottom_levels(
        read_table(spark, data_dir, "used_cars"), "model_name", 20
    )


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate car listings by brand and age class, with marginal totals and percentages."""
    return frequencies.crosstab(
        read_table(spark, data_dir, "used_cars"), "brand", "age_class"
    )


def brand_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the leading brands' listings by age class, for stacked and 100% stacked column charts."""
    cars_df = read_table(spark, data_dir, "used_cars").where(
        col("brand").isin(LEADING_BRANDS)
    )
    return frequencies.stacked_shares(cars_df, "brand", "age_class")


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean horsepower into one row per brand and one column per age class."""
    cars_df = drop_missing(read_table(spark, data_dir, "used_cars"), "brand")
    return reshape.pivot_mean(cars_df, "brand", "age_class", AGE_CLASSES, "horsepower")


def department_revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot basket revenue into one row per branch and one column per department, with 0 where there were no sales."""
    line_items_df = read_table(spark, data_dir, "shop_orders").select(
        "branch", inline("basket")
    )
    revenue_df = line_items_df.withColumn("revenue", expr("unit_price * quantity"))
    return reshape.pivot_sum(revenue_df, "branch", "department", DEPARTMENTS, "revenue")


def encode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each shopper's mood (declared order) and country (alphabetical order), and one-hot encode tier."""
    shoppers_df = read_table(spark, data_dir, "shoppers")
    encoded_df = (
        shoppers_df.transform(levels.encode_levels, "mood", "mood_code", MOODS)
        .transform(
            levels.encode_levels, "mood", "mood_code_na", MOODS, missing_as_level=True
        )
        .transform(
            levels.encode_levels,
            "mood",
            "mood_code_used",
            levels.get_observed_levels(shoppers_df, "mood", MOODS),
        )
        .transform(levels.encode_levels, "country", "country_code")
        .transform(levels.one_hot, "tier", "tier_one_hot")
    )
    return encoded_df.select(
        "shopper_id",
        "mood_code",
        "mood_code_na",
        "mood_code_used",
        "country_code",
        "tier_one_hot",
    )


def order_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flight numbers by first appearance, frequency, value, and mean and maximum arrival delay."""
    sort_keys = {
        "by_appearance": "first_id",
        "by_frequency": Descending("n"),
        "by_value": "flight_no",
        "by_mean": "mean",
        "by_max": "max",
    }
    aggregates = {
        "first_id": F.min("flight_id"),
        "mean": avg(finite_or_null("arr_delay")),
        "max": F.max(finite_or_null("arr_delay")),
    }
    return levels.order_levels(
        read_table(spark, data_dir, "flights"), "flight_no", sort_keys, aggregates
    )
