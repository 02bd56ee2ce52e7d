"""Distribution plans: histograms, density estimates, box plots, normality tests and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from statlens.functions.parsing import parse_currency
from statlens.operators import boxes, density, histograms, intervals, normality
from statlens.operators.cleaning import drop_missing, recode_bands
from statlens.sources.tables import AGE_CLASSES, read_table

_BOX_WHISKER_COLUMNS = ["q1", "median", "q3", "whisker_low", "whisker_high"]


def delay_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int | None = None,
    width: float | None = None,
) -> DataFrame:
    """Compute a histogram of departure delays with their mean, median and mode."""
    return histograms.histogram(
        read_table(spark, data_dir, "flights"), "dep_delay", bins, width=width
    )


def histogram_faceted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute horsepower histograms with shared bins for the ten most frequent brands, by gearbox."""
    return histograms.faceted_histogram(
        read_table(spark, data_dir, "used_cars"), "horsepower", ["brand", "gearbox"]
    )


def car_age_band_histograms(
    spark: SparkSession, data_dir: str, euros_per_dollar: float = 0.83, year: int = 2019
) -> DataFrame:
    """Compute horsepower histograms by age band for mid-range cars in ``raw_cars``."""
    adverts = read_table(spark, data_dir, "raw_cars").withColumns(
        {
            "euros": parse_currency("price_text", rate=euros_per_dollar),
            "age": year - col("reg_year").cast("long"),
        }
    )
    mid_range = adverts.where(
        "horsepower > 50 AND horsepower < 150 AND age IS NOT NULL AND euros > 500 AND euros < 10000"
    )
    banded = recode_bands(mid_range, "age", [2, 10, 15], AGE_CLASSES, "band")
    return histograms.histogram_by(
        banded, "horsepower", ["band", "band_code"], bins=10
    ).drop("bin_high")


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars in ten price bins of approximately equal frequency."""
    return histograms.quantile_bins(read_table(spark, data_dir, "used_cars"), "price")


def binned_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars by price decile, brand and body type, and by each pair of those dimensions."""
    counts = histograms.binned_group_counts(
        read_table(spark, data_dir, "used_cars"), "price", "brand", "body_type"
    )
    view_name_parts = [
        when(col(column).isNotNull(), label)
        for column, label in (("bin", "bin"), ("brand", "brand"), ("body_type", "body"))
    ]
    return counts.select(concat_ws("_", *view_name_parts).alias("view_name"), "*")


def joint_distribution(
    spark: SparkSession, data_dir: str, shared_range: bool = False
) -> DataFrame:
    """Compute a 2D histogram of income and annual spend with both marginal histograms."""
    shoppers = read_table(spark, data_dir, "shoppers")
    return histograms.joint_distribution(
        shoppers, "income", "annual_spend", shared_range=shared_range
    )


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of behaviour score ``x1`` per tier, e.g. for violin plots."""
    return density.kernel_density(
        drop_missing(read_table(spark, data_dir, "shoppers"), "tier"), "x1", "tier"
    )


def qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for shopper income."""
    return normality.qq_normal(read_table(spark, data_dir, "shoppers"), "income")


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test behaviour score ``x2`` for normality within each tier."""
    return normality.normality_test(
        read_table(spark, data_dir, "shoppers"), "x2", "tier"
    )


def box_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of arrival delay per destination, ordered by median, and for all flights."""
    box_stats = boxes.box_by_group(
        read_table(spark, data_dir, "flights"), "arr_delay", "dest"
    )
    return box_stats.select(
        "dest", "position", "n", *_BOX_WHISKER_COLUMNS, "n_outliers"
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars whose price is outside the box plot fences for their brand."""
    return boxes.box_outliers(
        read_table(spark, data_dir, "used_cars").select("car_id", "brand", "price"),
        "price",
        "brand",
    )


def box_extreme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the five cheapest and five most expensive brands, with the overall mean price."""
    box_stats = boxes.box_extreme_groups(
        read_table(spark, data_dir, "used_cars"), "price", "brand"
    )
    return box_stats.select(
        "brand",
        "position",
        "n_groups",
        "n",
        "mean",
        *_BOX_WHISKER_COLUMNS,
        "overall_mean",
    )


def group_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and its 95% confidence interval per brand and age class."""
    group_keys = ["brand", "age_class"]
    return intervals.mean_interval(
        drop_missing(read_table(spark, data_dir, "used_cars"), group_keys),
        "price",
        group_keys,
    )


def bootstrap_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for mean departure delay per origin, bootstrapped as delays are long-tailed."""
    return intervals.bootstrap_mean_interval(
        read_table(spark, data_dir, "flights"), "dep_delay", "origin"
    )
