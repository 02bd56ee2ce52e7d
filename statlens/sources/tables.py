"""Schemas and reader for the Parquet tables used by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "airlines": "airline_id bigint, carrier string, airline_name string",
    "class_predictions": """
        prediction_id bigint, model_name string, scored_at timestamp_ntz, truth int, predicted int, prob double,
        margin double, true_class int, class_probs array<double>""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "flights": """
        flight_id bigint, sched_dep timestamp_ntz, carrier string, flight_no int, tailnum string, origin string,
        dest string, dep_delay double, arr_delay double, air_time double, plane_age int, seats int,
        origin_precip double, origin_visib double, dest_precip double, dest_visib double""",
    "import_files": "file_id bigint, file_name string, file_kind string, file_text string, file_bytes binary",
    "posts": "post_id bigint, shopper_id bigint, posted_at timestamp_ntz, lang string, body string",
    "price_predictions": "car_id bigint, workflow_id string, config_id string, fold int, truth double, estimate double",
    "raw_cars": """
        crawl_id bigint, ad_id bigint, crawled_at timestamp_ntz, listed_text string, title string, brand string,
        reg_year int, horsepower int, odometer_text string, price_text string""",
    "shop_orders": """
        order_id bigint, shopper_id bigint, ordered_at timestamp_ntz, branch string, amount_text string,
        basket array<struct<product: string, department: string, unit_price: double, quantity: int>>""",
    "shoppers": """
        shopper_id bigint, country string, income int, annual_spend int, mood string, beer_servings int,
        wine_servings int, spirit_servings int, cider_servings int, x1 double, x2 double, bought int, renewed int,
        tier int""",
    "transitions": """
        episode_id bigint, step_no int, task string, store_id bigint, from_state int, action_no int, reward double,
        next_state int, is_done boolean""",
    "used_cars": """
        car_id bigint, brand string, model_name string, body_type string, gearbox string, fuel string,
        accident boolean, horsepower int, price int, age int, age_class string, km int""",
    "word_lists": "list_name string, term string, replacement string, weight double",
}

# Category order for the ordinal columns in these tables.
AGE_CLASSES = ["like_new", "mid_age", "aged", "vintage"]
MOODS = ["no opinion", "very good", "good", "neutral", "bad", "very bad"]

LEADING_BRANDS = ["velmora", "korvath", "ostrel"]
DEPARTMENTS = ["bakery", "dairy", "grocery"]
CAR_NUMERIC_COLUMNS = ["horsepower", "price", "age", "km"]
DRINK_SERVING_COLUMNS = [
    "beer_servings",
    "wine_servings",
    "spirit_servings",
    "cider_servings",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``. A declared schema avoids inferring one from the footers."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
