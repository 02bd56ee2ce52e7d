"""Data cleaning plans: parsing, validation, imputation, filtering, scaling and reshaping of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    expr,
    isnotnull,
    isnull,
    lower,
    month,
    trim,
    when,
)

from statlens.functions.columns import finite_or_null, named_exprs
from statlens.functions.numeric import added
from statlens.functions.parsing import parse_currency, parse_number, parse_quantity
from statlens.models.scaling import Scaler
from statlens.operators.aggregates import missing_counts, sum_until_invalid, sum_valid
from statlens.operators.cleaning import (
    cast_columns,
    centre,
    drop_missing,
    impute,
    is_complete,
    null_outside,
    update_where,
    with_statistics,
)
from statlens.operators.ordering import Descending, top_k
from statlens.operators.reshape import (
    map_columns,
    select_columns,
    stack_rows,
    unpivot_levels,
)
from statlens.operators.sizing import with_totals
from statlens.sources.outputs import Outputs
from statlens.sources.tables import AGE_CLASSES, CAR_NUMERIC_COLUMNS, read_table


def _count_missing_by_stage(adverts: DataFrame) -> DataFrame:
    """Count missing years, odometer readings and prices at each cleaning stage in a single scan."""
    fields = ["reg_year", "odometer_km", "price_eur"]
    stage_columns = {
        "0 raw": ["stated_year", "odometer_text", "price_text"],
        "1 parsed": ["stated_year", "odometer_km", "price_eur"],
        "2 years checked": ["checked_year", "odometer_km", "price_eur"],
        "3 years filled": fields,
        "4 unpriced dropped": fields,
    }
    not_null_flags = stack_rows(
        {
            "stage": stage,
            **{
                field: when(isnotnull(source), True)
                for field, source in zip(fields, sources)
            },
        }
        for stage, sources in stage_columns.items()
    )
    stage_rows = adverts.select("price_text", not_null_flags).where(
        "stage != '4 unpriced dropped' OR price_text IS NOT NULL"
    )
    return missing_counts(stage_rows, fields, "stage")


def clean_raw_cars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    euros_per_dollar: float = 0.89,
    first_year: int = 1900,
    last_year: int = 2021,
) -> DataFrame:
    """Parse crawled adverts, convert prices to euros, impute out-of-range years and drop rows without a price.

    Writes the ``cleaned_cars``, ``missing_counts`` (per cleaning stage) and ``implausible_years`` tables.
    """
    outputs = Outputs(spark, output_dir)
    raw = read_table(spark, data_dir, "raw_cars")
    adverts = (
        raw.withColumn("odometer_km", parse_quantity("odometer_text", "km"))
        .withColumn("price_eur", parse_currency("price_text", rate=euros_per_dollar))
        .withColumn("stated_year", col("reg_year"))
        .transform(null_outside, "reg_year", first_year, last_year)
        .withColumns(
            {"checked_year": col("reg_year"), "year_imputed": isnull("reg_year")}
        )
        .transform(impute, {"reg_year": "rounded_mean"})
    )
    outputs.write_table("missing_counts", _count_missing_by_stage(adverts))
    out_of_range = raw.where(~col("reg_year").between(first_year, last_year))
    outputs.write_table("implausible_years", out_of_range.groupBy("reg_year").count())
    output_columns = [
        "crawl_id",
        "brand",
        "horsepower",
        "reg_year",
        "year_imputed",
        "odometer_km",
        "price_eur",
    ]
    return outputs.write_table(
        "cleaned_cars", drop_missing(adverts, "price_text").select(*output_columns)
    )


def repair_used_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase brand and age class, and set invalid age classes and out-of-range values to null."""
    cars = select_columns(
        read_table(spark, data_dir, "used_cars"),
        "car_id",
        "brand",
        "age_class",
        *CAR_NUMERIC_COLUMNS,
    )
    return (
        cars.transform(
            map_columns, lambda text: lower(trim(text)), ["brand", "age_class"]
        )
        .transform(update_where, "age_class", ~col("age_class").isin(AGE_CLASSES), None)
        .transform(null_outside, "horsepower", 20, 800)
        .transform(null_outside, "price", 100, 150_000)
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing horsepower with the rounded mean, price with the median and gearbox with the mode."""
    cars = read_table(spark, data_dir, "used_cars")
    strategies = {"horsepower": "rounded_mean", "price": "median", "gearbox": "mode"}
    flagged = cars.withColumns(
        {
            "n_missing": added(isnull(name).cast("int") for name in strategies),
            "is_complete": is_complete(cars),
        }
    )
    return impute(flagged, strategies).select(
        "car_id", *strategies, "n_missing", "is_complete"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert shopper features to z-scores, and centre income on the overall and per-country means."""
    shoppers = read_table(spark, data_dir, "shoppers")
    scaler = Scaler.fit(shoppers, ["income", "annual_spend", "x1"])
    return centre(shoppers, "income", "income_vs_country", by="country").select(
        "shopper_id",
        *[
            score.alias(name)
            for name, score in zip(["z_income", "z_spend", "z_x1"], scaler.columns())
        ],
        (col("income") - scaler.centres[0]).alias("income_centred"),
        "income_vs_country",
    )


def cars_below_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars with below-average price and above-average horsepower."""
    cars = read_table(spark, data_dir, "used_cars").select(
        "car_id", "price", "horsepower"
    )
    cars_with_means = with_statistics(
        cars, mean_price=avg("price"), mean_horsepower=avg("horsepower")
    )
    return cars_with_means.where("price < mean_price AND horsepower > mean_horsepower")


def february_delay_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five February flights by departure minus arrival delay, with the month's null counts."""
    february = (
        read_table(spark, data_dir, "flights")
        .where(month("sched_dep") == 2)
        .select(
            "flight_id",
            col("dest").alias("destination"),
            col("carrier").alias("airline"),
            finite_or_null("dep_delay").alias("departure_delay"),
            finite_or_null("arr_delay").alias("arrival_delay"),
        )
    )
    flights = february.withColumn("delay_gap", expr("departure_delay - arrival_delay"))
    null_count_exprs = named_exprs(
        n_missing_departure="count_if(departure_delay IS NULL)",
        n_missing_arrival="count_if(arrival_delay IS NULL)",
        n_missing_gap="count_if(delay_gap IS NULL)",
    )
    top_flights = top_k(flights, 5, [Descending("delay_gap"), "flight_id"])
    return with_totals(
        top_flights.select("position", *flights.columns), flights.agg(*null_count_exprs)
    )


def tidy_drink_servings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot drink servings for four countries to one row per shopper and drink."""
    shoppers = read_table(spark, data_dir, "shoppers").where(
        col("country").isin("Arvenia", "Belmark", "Dunmere", "Fjördal")
    )
    drink_columns = {drink: f"{drink}_servings" for drink in ("beer", "wine", "spirit")}
    return unpivot_levels(
        shoppers, ["shopper_id", "country"], drink_columns, "drink", "servings"
    )


def branch_revenue_valid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum revenue per branch from text amounts, writing orders that fail to parse to ``skipped_orders``."""
    orders = read_table(spark, data_dir, "shop_orders").select(
        "order_id", "branch", "amount_text"
    )
    Outputs(spark, output_dir).write_table(
        "skipped_orders", orders.where(parse_number("amount_text").isNull())
    )
    return sum_valid(orders, "amount_text", "branch").withColumnsRenamed(
        {"total": "revenue", "overall_total": "overall_revenue"}
    )


def orders_until_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each shopper's amounts in ``order_id`` order, stopping at the first one that fails to parse."""
    progress = sum_until_invalid(
        read_table(spark, data_dir, "shop_orders"),
        "amount_text",
        "order_id",
        "shopper_id",
    )
    return progress.selectExpr(
        "shopper_id",
        "n AS n_orders",
        "n_processed",
        "total",
        "stopped_at AS stopped_order_id",
        "stopped_text",
        "completed",
    )


def cast_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast order fields between string, double, integer, boolean and date types. Failed casts return null."""
    orders = read_table(spark, data_dir, "shop_orders").withColumn(
        "has_items", array_size("basket")
    )
    df = orders.select(
        "*",
        *named_exprs(
            amount="amount_text", shopper_text="shopper_id", ordered_on="ordered_at"
        ),
    )
    target_types = {
        "amount": "double",
        "has_items": "boolean",
        "shopper_text": "string",
        "ordered_on": "date",
    }
    df = cast_columns(df, target_types).select(
        "*", *named_exprs(whole_euros="amount", has_items_no="has_items")
    )
    df = cast_columns(df, {"whole_euros": "int", "has_items_no": "int"})
    return cast_columns(
        df.withColumn("euros_text", col("whole_euros")), {"euros_text": "string"}
    ).select(
        "order_id",
        "amount",
        "whole_euros",
        "has_items",
        "has_items_no",
        "euros_text",
        "shopper_text",
        "ordered_on",
    )
