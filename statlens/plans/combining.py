"""Plans that combine tables: joins, lookups, unions, set operations and column-wise concatenation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    quarter,
    try_divide,
    year,
)

from statlens.functions.columns import finite_or_null
from statlens.operators import sequences
from statlens.operators.joins import lookup_with_default, merge
from statlens.operators.sets import union_with_labels, set_membership
from statlens.sources.tables import DEPARTMENTS, read_table


def join_airlines_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join airlines to flights. An airline without flights appears once, with ``matched`` set to false."""
    flights = read_table(spark, data_dir, "flights").select(
        "carrier", "flight_id", "flight_no", "dest"
    )
    joined = merge(
        read_table(spark, data_dir, "airlines"),
        flights,
        "carrier",
        keep_unmatched=True,
        larger="right",
    )
    return joined.selectExpr(
        "airline_id",
        "airline_name",
        "carrier",
        "flight_id",
        "flight_no",
        "dest",
        "flight_id IS NOT NULL AS matched",
    )


def airline_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight counts and mean delays per airline and quarter, aggregating before the airline name lookup."""
    delay_columns = ("dep_delay", "arr_delay")
    quarter_keys = [
        year("sched_dep").alias("dep_year"),
        quarter("sched_dep").alias("dep_quarter"),
    ]
    totals = (
        read_table(spark, data_dir, "flights")
        .groupBy("carrier", *quarter_keys)
        .agg(
            count("*").alias("n"),
            *[
                F.sum(finite_or_null(delay)).alias(f"sum_{delay}")
                for delay in delay_columns
            ],
            *[
                count(finite_or_null(delay)).alias(f"n_{delay}")
                for delay in delay_columns
            ],
        )
    )
    totals_with_names = lookup_with_default(
        totals,
        read_table(spark, data_dir, "airlines"),
        "carrier",
        "airline_name",
        "unknown",
        "airline_id",
    )
    return totals_with_names.groupBy(
        col("airline_name").alias("airline"), "dep_year", "dep_quarter"
    ).agg(
        F.sum("n").alias("n_flights"),
        *[
            try_divide(F.sum(f"sum_{delay}"), F.sum(f"n_{delay}")).alias(
                f"mean_{delay}"
            )
            for delay in delay_columns
        ],
    )


def append_car_sources(
    spark: SparkSession, data_dir: str, crawl_year: int = 2021
) -> DataFrame:
    """Union ``used_cars`` and ``raw_cars`` under a common schema, labelling each row with its source."""
    used_cars = read_table(spark, data_dir, "used_cars").selectExpr(
        "car_id AS source_id", "brand", "horsepower", "bigint(age) AS age"
    )
    raw_cars = read_table(spark, data_dir, "raw_cars").selectExpr(
        "crawl_id AS source_id",
        "brand",
        "horsepower",
        f"{crawl_year:d} - bigint(reg_year) AS age",
    )
    return union_with_labels({"used": used_cars, "raw": raw_cars}, "source")


def department_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product overlap between the bakery, dairy and grocery departments."""
    line_items = read_table(spark, data_dir, "shop_orders").select(
        inline(arrays_zip("basket.product", "basket.department"))
    )
    return set_membership(line_items, "product", "department", DEPARTMENTS).selectExpr(
        "product",
        "n_sets AS n_departments",
        "n_sets = 3 AS in_all",
        "n_sets >= 2 AS in_at_least_two",
        "in_bakery AND n_sets = 1 AS only_bakery",
    )


def bind_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort petrol and diesel cars by price and concatenate them column-wise by row position."""
    cars = read_table(spark, data_dir, "used_cars").where("price IS NOT NULL")

    def get_prices_and_sort_keys(fuel: str) -> tuple[DataFrame, list[str]]:
        prices = cars.where(col("fuel") == fuel).selectExpr(
            f"car_id AS {fuel}_car_id", f"price AS {fuel}_price"
        )
        return prices, [f"{fuel}_price", f"{fuel}_car_id"]

    return sequences.bind_columns(
        *get_prices_and_sort_keys("petrol"), *get_prices_and_sort_keys("diesel")
    )
