"""Jobs that depend on row order: sorting, slicing, sampling, splitting and cumulative aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlens.functions.columns import finite_or_null
from statlens.operators import sampling
from statlens.operators.cleaning import drop_missing
from statlens.operators.ordering import Descending, with_row_number
from statlens.operators.sequences import (
    between_labels,
    concat_history_chunks,
    concat_history,
    positions,
    running_total,
    select_rows,
)
from statlens.operators.sets import union_with_labels
from statlens.sources.tables import read_table


def sort_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global row number to all flights, ordered by destination and then by descending departure delay."""
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id", "dest", finite_or_null("dep_delay").alias("dep_delay")
    )
    return with_row_number(
        flights, ["dest", Descending("dep_delay"), "flight_id"]
    ).select("position", *flights.columns)


def running_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each destination's cumulative arrival delay in time order, and the change from the previous flight."""
    flights = drop_missing(read_table(spark, data_dir, "flights"), "arr_delay").select(
        "flight_id", "dest", "sched_dep", "arr_delay"
    )
    return running_total(flights, "arr_delay", ["sched_dep", "flight_id"], "dest").drop(
        "sched_dep", "arr_delay"
    )


def slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the listings, ordered by descending price: head, tail, every tenth row, an exclusion and a label range."""
    cars = read_table(spark, data_dir, "used_cars").select("car_id", "price")
    order_by = [Descending("price"), "car_id"]
    selections = {
        "head": positions(last=6),
        "tail": positions(first=-6),
        "stepped": positions(first=2, step=10),
        "without": ~positions(2, -101),
        "labels": between_labels(
            cars,
            order_by,
            "car_id",
            *cars.agg(F.min("car_id"), F.max("car_id")).first(),
        ),
    }
    return select_rows(cars, order_by, selections).select(
        "selection", "position", "car_id", "price"
    )


def sample_rows(
    spark: SparkSession, data_dir: str, draws: int = 1000, seed: int = 12345
) -> DataFrame:
    """Return seeded samples of the listings with and without replacement, and a random permutation of all listings."""
    cars = read_table(spark, data_dir, "used_cars").select("car_id", "price")
    samples = {
        "without": sampling.sample_without_replacement(cars, "car_id", draws, seed),
        "with": sampling.sample_with_replacement(cars, "car_id", draws, seed),
        "shuffle": sampling.shuffle(cars, "car_id", seed),
    }
    return union_with_labels(samples, "draw_kind").select(
        "draw_kind", "draw_no", "car_id", "price"
    )


def stratified_split_folds(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Split the shoppers into a 25% test set and five training folds, stratified by tier."""
    shoppers = drop_missing(read_table(spark, data_dir, "shoppers"), "tier").select(
        "shopper_id", "tier"
    )
    return sampling.stratified_split(shoppers, "shopper_id", "tier", seed=seed)


def shopper_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each shopper's posts into one contact history, in time order."""
    posts = drop_missing(read_table(spark, data_dir, "posts"), "shopper_id")
    return concat_history(
        posts, "body", ["posted_at", "post_id"], "shopper_id", " | "
    ).withColumnRenamed("n", "n_posts")


def shopper_history_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact histories as size-bounded chunks, to be concatenated in ``piece`` order.

    Unlike :func:`shopper_post_history`, this handles shoppers whose posts are too large for a single task or value.
    """
    posts = drop_missing(read_table(spark, data_dir, "posts"), "shopper_id")
    chunks = concat_history_chunks(
        posts, "body", ["posted_at", "post_id"], "shopper_id", " | "
    )
    return chunks.withColumnRenamed("n", "n_posts")
