"""Plans that derive columns from numbers, strings, timestamps, arrays and vectors."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    col,
    concat,
    exp,
    expr,
    inline,
    lit,
    map_keys,
    nullifzero,
    reverse,
    size,
    transform,
    trim,
    zip_with,
)

from statlens.functions import arrays, dates, maps, random, strings
from statlens.functions.columns import finite_or_null, named_exprs
from statlens.functions.formatting import (
    align,
    fill_template,
    format_number,
    format_percent,
)
from statlens.functions.numeric import clip
from statlens.functions.probability import normal_quantile
from statlens.operators import reshape
from statlens.operators.rowwise import with_vector_stats
from statlens.operators.sets import union_with_labels
from statlens.operators.sizing import checkpointed, spread
from statlens.operators.user_functions import (
    DEFAULT_MEMORY_BYTES,
    Reducer,
    apply_pandas_udf,
    reduce_groups,
    tabulate_groups,
)
from statlens.session import run_concurrently
from statlens.sources.tables import CAR_NUMERIC_COLUMNS, read_table

# Timestamp formats used for the listing time in crawled adverts.
LISTING_TIME_PATTERNS = [
    "%Y-%m-%d %H:%M:%S",
    "%d.%m.%Y, %H:%M:%S",
    "%d.%m.%Y",
    "%B %d, %Y %H:%M",
]


def car_math_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ratios, powers, logarithms, remainders and clipped values for each car. Undefined results are null."""
    numeric_columns = [col(name).cast("long") for name in CAR_NUMERIC_COLUMNS]
    return read_table(spark, data_dir, "used_cars").select(
        "car_id",
        *named_exprs(
            price_per_hp="try_divide(price, horsepower)",
            hp_squared="bigint(horsepower) * horsepower",
            hp_root="if(horsepower >= 0, sqrt(horsepower), NULL)",
            log_price="ln(price)",
            age_gap="abs(age - 10L)",
            decay="exp(-abs(age - 10L) / 10)",
            age_mod="int(pmod(age - 10L, 3))",
            price_thousands="int(rint(price / 1000))",
        ),
        clip("price", 500, 10_000).alias("price_clipped"),
        array(*[column + 8 for column in numeric_columns]).alias("plus_eight"),
        array(*[column > 50 for column in numeric_columns]).alias("over_fifty"),
    )


def title_string_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply case conversion, length, split, search, replace and substring operations to advert titles."""
    adverts = spread(
        read_table(spark, data_dir, "raw_cars").select("crawl_id", "title")
    )
    return adverts.withColumn("words", strings.split_words("title")).select(
        "crawl_id",
        *named_exprs(
            upper_title="upper(title)",
            lower_title="lower(title)",
            n_chars="length(title)",
            first_word="get(words, 0)",
            hyphenated="array_join(words, '-')",
        ),
        strings.find("title", "Turbo").alias("turbo_at"),
        *named_exprs(
            has_turbo="contains(title, 'Turbo')",
            replaced="replace(title, 'TOP!', 'good')",
        ),
        strings.is_digits("title").alias("digits_only"),
        strings.substring("title", 2, 7).alias("middle"),
        strings.substring("title", -3).alias("last_three"),
        strings.substring("title", step=2).alias("every_second"),
        reverse("title").alias("reversed"),
    )


def format_report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format used car fields as display strings for a report."""
    formatted_price = format_number("price", grouped=True)
    return spread(read_table(spark, data_dir, "used_cars")).select(
        "car_id",
        fill_template(
            "Euro {amount}", amount=align(format_number("price", 2), 9, "right")
        ).alias("price_label"),
        formatted_price.alias("price_grouped"),
        format_number(col("horsepower") - 100.0, 1, signed=True).alias("hp_signed"),
        format_percent(col("km") / 150).alias("km_percent"),
        align("brand", 25).alias("brand_left"),
        align("brand", 25, "right").alias("brand_right"),
        align("brand", 25, "centre", "+").alias("brand_centred"),
        fill_template("{brand} costs {price} euros", price=formatted_price).alias(
            "sentence"
        ),
    )


def parse_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse listing timestamps in any of four formats and compute the time elapsed between listing and crawl."""
    listed_at = dates.parse_time(trim("listed_text"), LISTING_TIME_PATTERNS, "de")
    durations = [
        dates.time_between("listed_at", "crawled_at", unit).alias(f"online_{unit}")
        for unit in ("seconds", "hours", "days", "weeks")
    ]
    adverts = read_table(spark, data_dir, "raw_cars").withColumn("listed_at", listed_at)
    return adverts.select(
        "crawl_id",
        "listed_at",
        *durations,
        expr("date_add(date(listed_at), 2) AS follow_up"),
    )


def order_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields, German-locale strings and days until Christmas Eve from order timestamps."""
    return read_table(spark, data_dir, "shop_orders").select(
        "order_id",
        col("ordered_at").cast("date").alias("order_date"),
        *[
            field.alias(name)
            for name, field in dates.calendar_fields("ordered_at").items()
        ],
        dates.weekday_name("ordered_at", "de").alias("weekday_name"),
        dates.month_name("ordered_at", "de").alias("month_name"),
        dates.format_time("ordered_at", "%d.%m.%Y, %H:%M:%S").alias("stamp_text"),
        dates.days_until("ordered_at", month=12, day=24).alias("days_to_christmas_eve"),
    )


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "shop_orders")
        .select("order_id", "basket")
        .where("basket IS NOT NULL")
    )


def basket_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, slice, search, filter and edit each order's product array, and sort it by price."""
    orders = _read_baskets(spark, data_dir).withColumn(
        "entries", expr("filter(basket, entry -> entry.product IS NOT NULL)")
    )
    product_lists = orders.withColumn("products", col("entries.product")).withColumn(
        "last_product", arrays.item("products", -1)
    )
    last_product = col("last_product")
    with_flyer = arrays.insert_at(
        arrays.slice_array("products", stop=-1), 1, lit("flyer")
    )
    return product_lists.select(
        "order_id",
        size("products").alias("n_products"),
        arrays.item("products", 0).alias("first_product"),
        last_product,
        nullifzero(arrays.count_occurrences("products", last_product)).alias(
            "last_count"
        ),
        arrays.index_of("products", last_product).alias("last_first_at"),
        arrays.slice_array("products", 1, 3).alias("middle"),
        arrays.slice_array("products", step=2).alias("every_second"),
        expr("filter(entries, entry -> entry.quantity > 1).product AS multiples"),
        arrays.remove_first("products", last_product).alias("removed"),
        concat(with_flyer, lit(["bag", "receipt"])).alias("edited"),
        arrays.sorted_by(
            "products",
            expr("transform(entries, entry -> nanvl(entry.unit_price, NULL))"),
        ).alias("by_price"),
    )


def basket_quantity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each basket to a product-to-quantity map and replace the entry with the smallest key with a voucher."""
    orders = _read_baskets(spark, data_dir).withColumn(
        "bought", maps.to_map("basket", "product", "quantity")
    )
    orders = orders.withColumn("first_key", array_min(map_keys("bought")))
    updated_map = maps.put_entry(
        maps.remove_key("bought", col("first_key")), lit("voucher"), lit(1)
    )
    return orders.withColumn("items", maps.items_by_value(updated_map)).select(
        "order_id",
        size("bought").alias("n_keys"),
        "first_key",
        maps.get_or_default("bought", col("first_key"), 0).alias("first_quantity"),
        *named_exprs(products="items.key", quantities="items.value"),
    )


def vector_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply element-wise arithmetic to each embedding and compute its summary statistics."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", transform("embedding", lambda x: finite_or_null(x))
    )
    return with_vector_stats(vectors, "vector").select(
        "vec_id",
        arrays.zip_with_recycling(
            "vector", lit([1, 2, 3]), lambda x, weight: x * weight
        ).alias("weighted"),
        zip_with("vector", reverse("vector"), lambda x, y: x + y).alias("mirrored"),
        arrays.differences("vector").alias("differences"),
        *["mean", "min", "max", "sd"],
    )


def matrix_slice_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each embedding to an 8x8 matrix, select three rows and two columns, and transpose the result."""
    cells = reshape.to_coordinates(
        read_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        {"row_no": 8, "col_no": 8},
    )
    return reshape.transpose_coordinates(
        reshape.slice_coordinates(cells, row_no=[2, 3, 4], col_no=[1, 5]),
        "row_no",
        "col_no",
    )


def random_columns(spark: SparkSession, data_dir: str, seed: int = 12345) -> DataFrame:
    """Generate five independent, reproducible draws per shopper, with densities for the normal and lognormal draws."""
    streams = ["uniform", "integer", "choice", "normal", "lognormal"]
    shoppers = read_table(spark, data_dir, "shoppers").withColumns(
        {name: random.uniform(seed, name, "shopper_id") for name in streams}
    )
    choice_weights = {1: 0.15, 2: 0.2, 3: 0.2, 4: 0.15, 5: 0.1, 10: 0.1, 12: 0.1}
    samples = shoppers.select(
        "shopper_id",
        col("uniform").alias("uniform_draw"),
        random.integer_between(col("integer"), 0, 9).cast("int").alias("integer_draw"),
        random.weighted_choice(
            col("choice"), list(choice_weights), list(choice_weights.values())
        ).alias("choice_draw"),
        (normal_quantile("normal") + 3).alias("normal_draw"),
        exp(normal_quantile("lognormal") + 3).alias("lognormal_draw"),
    )
    return samples.withColumns(
        {
            "normal_density": random.normal_density("normal_draw", 3),
            "lognormal_density": random.lognormal_density("lognormal_draw", 3),
        }
    )


def _compute_revenue(
    unit_price: pd.Series, quantity: pd.Series, default_quantity: int = 1
) -> pd.Series:
    return unit_price * quantity.fillna(default_quantity)


def _summarise_revenue(values: np.ndarray) -> list[tuple[str, float]]:
    return [("mean", values.mean()), ("max", values.max()), ("min", values.min())]


def user_function_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue statistics per branch using scalar, grouped aggregate and table-valued Python UDFs."""
    line_items = read_table(spark, data_dir, "shop_orders").select(
        "branch", inline(arrays_zip("basket.unit_price", "basket.quantity"))
    )
    revenue = apply_pandas_udf(_compute_revenue, "unit_price", "quantity").alias(
        "revenue"
    )
    revenues = checkpointed(line_items.select("branch", revenue))
    totals = reduce_groups(
        revenues, "revenue", "branch", total=Reducer(np.sum, merge=operator.add)
    )
    summary = tabulate_groups(
        revenues,
        "revenue",
        "branch",
        _summarise_revenue,
        "statistic string, value double",
    )
    return totals.unpivot("branch", "total", "statistic", "value").union(summary)


def _compute_summary_stats(values: np.ndarray) -> list[tuple[str, float]]:
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    stats = {
        "min": values.min(),
        "q1": q1,
        "median": median,
        "mean": values.mean(),
        "q3": q3,
        "max": values.max(),
    }
    return list(stats.items())


def user_function_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices by gearbox and accident status using NumPy functions that each receive a whole group."""
    cars = read_table(spark, data_dir, "used_cars")
    group_keys = ["gearbox", "accident"]
    reducers = {
        "count": len,
        "mean": np.mean,
        "sd": lambda values: np.std(values, ddof=1),
        "median": np.median,
    }
    results_by_kind = {
        "single": reduce_groups(cars, "price", group_keys, **reducers).unpivot(
            group_keys, list(reducers), "statistic", "value"
        ),
        "summary": tabulate_groups(
            cars,
            "price",
            group_keys,
            _compute_summary_stats,
            "statistic string, value double",
        ),
    }
    return union_with_labels(results_by_kind, "kind").select(
        *group_keys, "kind", "statistic", "value"
    )


def _trimmed_mean(values: np.ndarray) -> float:
    trim_count = len(values) // 10
    return values[trim_count : len(values) - trim_count].mean()


def _decile_means(values: np.ndarray) -> Iterator[tuple[int, int, float]]:
    boundaries = [(decile * len(values) + 9) // 10 for decile in range(11)]
    for position, (start, end) in enumerate(pairwise(boundaries), start=1):
        if start < end:
            yield position, len(values), values[start:end].mean()


def _max_gap_seconds(times: np.ndarray) -> float | None:
    return np.diff(times).max() / np.timedelta64(1, "s") if len(times) > 1 else None


def _middle_element(texts: np.ndarray) -> str:
    return texts[(len(texts) - 1) // 2]


def user_function_airport_report(
    spark: SparkSession, data_dir: str, memory_bytes: int = DEFAULT_MEMORY_BYTES
) -> DataFrame:
    """Compute trimmed mean delay, decile means, longest departure gap and median tail number per airport with UDFs.

    Groups larger than ``memory_bytes`` are sorted and spilled to storage, where the same Python functions read them.
    """
    flights = read_table(spark, data_dir, "flights")
    options = {"by": "origin", "memory_bytes": memory_bytes}
    reduce_by_origin = partial(
        reduce_groups,
        flights,
        **options,
        returns={"n": "bigint", "text_value": "string"},
        n=len,
    )
    tabulate_by_origin = partial(
        tabulate_groups,
        flights,
        **options,
        schema="position int, n bigint, number_value double",
    )
    tasks = {
        "trimmed_mean": partial(
            reduce_by_origin, "arr_delay", number_value=_trimmed_mean
        ),
        "tenth_mean": partial(tabulate_by_origin, "arr_delay", function=_decile_means),
        "longest_gap": partial(
            reduce_by_origin, "sched_dep", number_value=_max_gap_seconds
        ),
        "middle_plane": partial(
            reduce_by_origin, "tailnum", text_value=_middle_element
        ),
    }
    results = run_concurrently(spark, lambda task: task(), tasks.values())
    report = union_with_labels(dict(zip(tasks, results)), "statistic")
    return report.fillna({"position": 1}).select(
        "origin", "statistic", "position", "n", "number_value", "text_value"
    )


def _remove_iqr_outliers(values: np.ndarray) -> np.ndarray:
    q1, q3 = np.percentile(values, [25, 75])
    return values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]


def robust_delay_spread(
    spark: SparkSession, data_dir: str, memory_bytes: int = DEFAULT_MEMORY_BYTES
) -> DataFrame:
    """Compute outlier-robust arrival delay statistics per carrier.

    Returns the median absolute deviation, the mean winsorised at the 5th and 95th percentiles, and the fraction and
    mean of delays within the 1.5 * IQR fences. Each is a plain NumPy expression that runs in bounded memory, even
    for groups larger than ``memory_bytes``.
    """
    return reduce_groups(
        read_table(spark, data_dir, "flights"),
        "arr_delay",
        by="carrier",
        returns={"n": "bigint"},
        memory_bytes=memory_bytes,
        n=len,
        median_deviation=lambda delays: np.median(np.abs(delays - np.median(delays))),
        winsorised_mean=lambda delays: np.clip(
            delays, *np.percentile(delays, [5, 95])
        ).mean(),
        usual_share=lambda delays: len(_remove_iqr_outliers(delays)) / len(delays),
        usual_mean=lambda delays: _remove_iqr_outliers(delays).mean(),
    )


def _longest_run(flags: np.ndarray) -> int:
    running_count = np.cumsum(flags)
    return (
        running_count - np.maximum.accumulate(np.where(flags, 0, running_count))
    ).max()


def _max_subarray_sum(delays: np.ndarray) -> float:
    """Return the maximum sum of consecutive delays, or 0 if no delay is positive."""
    prefix_sums = np.cumsum(delays)
    return (prefix_sums - np.minimum(np.minimum.accumulate(prefix_sums), 0)).max()


def _consecutive_flag_rate(flags: np.ndarray) -> float | None:
    next_flags = flags[1:][flags[:-1]]
    return next_flags.mean() if len(next_flags) else None


def airport_delay_spells(
    spark: SparkSession,
    data_dir: str,
    late_after: float = 15,
    memory_bytes: int = DEFAULT_MEMORY_BYTES,
) -> DataFrame:
    """Compute late-departure streak statistics per airport, using UDFs over flights ordered by scheduled departure.

    For flights with a known delay and a positive seat count, returns the seat-weighted mean delay, the longest run of
    departures more than ``late_after`` minutes late, the fraction of late departures followed by another, and the
    maximum total delay over consecutive departures. Groups larger than ``memory_bytes`` are read from storage in
    bounded memory.
    """
    return reduce_groups(
        read_table(spark, data_dir, "flights").where("seats > 0"),
        ["dep_delay", "seats"],
        by="origin",
        order_by=["sched_dep", "flight_id"],
        returns={"n": "bigint", "longest_late_run": "bigint"},
        memory_bytes=memory_bytes,
        n=lambda delays, _: len(delays),
        delay_per_seat=lambda delays, seats: np.average(delays, weights=seats),
        longest_late_run=lambda delays, _: _longest_run(delays > late_after),
        follow_on_share=lambda delays, _: _consecutive_flag_rate(delays > late_after),
        worst_spell=lambda delays, _: _max_subarray_sum(delays),
    )
