"""Test jobs on small inputs against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from statlens.operators.reshape import create_local_df
from statlens.plans import (
    associations,
    categories,
    charts,
    cleaning,
    combining,
    distributions,
    fields,
    imports,
    profiles,
    text,
)
from statlens.sources.tables import SCHEMAS
from tests.support import assert_rows


@pytest.fixture
def store(spark, tmp_path):
    """Return a function that writes a subset of a table's columns to Parquet and returns the data directory.

    Omitted columns are read as null.
    """

    def write_table(table, columns, rows):
        dtypes = dict(create_local_df(spark, [], SCHEMAS[table]).dtypes)
        schema = ", ".join(f"{name} {dtypes[name]}" for name in columns.split())
        create_local_df(spark, rows, schema).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
        return str(tmp_path)

    return write_table


def test_cast_order_fields(spark, store):
    rows = [
        (1, " -2.9 ", [], 2**62 + 1, datetime(2024, 3, 31, 23, 59)),
        (2, "3e9", [None], -7, None),
    ]
    rows += [
        (3, "8d", None, None, None),
        (4, "NaN", None, None, None),
        (5, "+.5", None, None, None),
    ]
    data_dir = store(
        "shop_orders", "order_id amount_text basket shopper_id ordered_at", rows
    )
    expected = [
        (1, -2.9, -2, False, 0, "-2", "4611686018427387905", date(2024, 3, 31)),
        (2, 3e9, None, True, 1, None, "-7", None),
        (3, *[None] * 7),
        (4, *[None] * 7),
        (5, 0.5, 0, None, None, "0", None, None),
    ]
    assert_rows(cleaning.cast_order_fields(spark, data_dir), expected)


def test_user_function_group_summary(spark, store):
    rows = [("manual", None, price) for price in (10, 1, None, 4, 1)] + [
        (None, True, 7),
        ("none", True, None),
    ]
    actual = fields.user_function_group_summary(
        spark, store("used_cars", "gearbox accident price", rows)
    )
    stats_by_kind = {
        "single": {
            "count": (4, 1),
            "mean": (4, 7),
            "sd": (18**0.5, None),
            "median": (2.5, 7),
        },
        "summary": {
            "min": (1, 7),
            "q1": (1, 7),
            "median": (2.5, 7),
            "mean": (4, 7),
            "q3": (5.5, 7),
            "max": (10, 7),
        },
    }
    expected = [
        (*group, kind, name, value)
        for kind, stats in stats_by_kind.items()
        for name, values in stats.items()
        for group, value in zip([("manual", None), (None, True)], values)
    ]
    assert_rows(actual, expected)


def test_flight_category_summary(spark, store):
    carriers = ["b"] * 27 + ["a"] * 3 + ["", "A", None]
    actual = profiles.flight_category_summary(
        spark,
        store("flights", "carrier dest", [(carrier, "X") for carrier in carriers]),
    )
    # Percentages are rounded half to even: 3 of 32 flights is 9.375% and 1 of 32 is 3.125%.
    levels = [(1, "b", 27, 84.38), (2, "a", 3, 9.38), (3, "", 1, 3.12)]
    expected = [("carrier", *level, 33, 32, 1, 4) for level in levels]
    assert_rows(actual, [*expected, ("dest", 1, "X", 33, 100.0, 33, 33, 0, 1)])


def test_crosstab_margins(spark, store):
    rows = [("a", "new")] * 3 + [("a", "old"), ("b", "old"), ("b", None), (None, "new")]
    expected = [
        ("cell", "a", "new", 3, 60, 75, 100),
        ("cell", "a", "old", 1, 20, 25, 50),
        ("cell", "b", "new", 0, 0, 0, 0),
        ("cell", "b", "old", 1, 20, 100, 50),
        ("row_total", "a", None, 4, 80, 100, 80),
        ("row_total", "b", None, 1, 20, 100, 20),
        ("column_total", None, "new", 3, 60, 60, 100),
        ("column_total", None, "old", 2, 40, 40, 100),
        ("grand_total", None, None, 5, 100, 100, 100),
    ]
    assert_rows(
        categories.crosstab_margins(spark, store("used_cars", "brand age_class", rows)),
        expected,
    )


def test_customer_chart_figures(spark, store):
    shoppers = [
        ("x", 5, "good"),
        ("x", 9, "good"),
        ("x", 2, "bad"),
        ("y", 3, "very good"),
        ("y", 99, "Good"),
    ]
    store("shoppers", "country annual_spend mood", shoppers)
    predictions = [
        ("m", 1, 0.9),
        ("m", 1, 0.5),
        ("m", 0, 0.5),
        ("m", 0, 0.1),
        ("m", -1, 0.9),
    ]
    actual = charts.customer_chart_figures(
        spark, store("class_predictions", "model_name truth prob", predictions)
    )
    moods = ["very good", "good", "neutral", "bad", "very bad"]
    null_baselines = [None] * 5
    panels = {
        ("bar", "mood"): (moods, [1, 2, 0, 1, 0], null_baselines),
        ("stackcolumn", "x"): (moods, [0, 14, 0, 2, 0], [0, 0, 14, 14, 16]),
        ("stackcolumn", "y"): (moods, [3, 0, 0, 0, 0], [0, 3, 3, 3, 3]),
        ("max_bar", "mood"): (moods, [3, 9, None, 2, None], null_baselines),
        ("max_bar", "country"): (["y", "x"], [3, 9], null_baselines),
        ("auc", "m"): (["area", "accuracy"], [0.875, 0.75], null_baselines),
    }
    expected = [
        (*panel, *row)
        for panel, (levels, *rest) in panels.items()
        for row in zip(levels, range(1, 6), *rest)
    ]
    assert_rows(actual, expected)


@pytest.mark.parametrize("split_bytes", [5, 2**20])
def test_multiline_csv_roundtrip(spark, store, split_bytes):
    line_break_counts = {
        "a\r": 1,
        "\r\n\n\r": 3,
        ' \\"x", ': 0,
        "#\ufeff\0": 0,
        "\nsource,record_id,content\npost,1,": 2,
        "na": 0,
    }
    store("posts", "post_id body", [(1, body) for body in [*line_break_counts, "na"]])
    data_dir = store(
        "import_files", "file_id file_text", [(2, None), (2, ""), (2, "NA")]
    )
    expected = [
        ("post", 1, body, line_break_counts[body])
        for body in [*line_break_counts, "na"]
    ] + [("file", 2, None, None)] * 3
    assert_rows(
        imports.multiline_csv_roundtrip(spark, data_dir, split_bytes=split_bytes),
        expected,
    )


def test_all_modes(spark, store):
    rows = [
        ("a", 5, "x", True),
        ("a", 5, "X", False),
        ("a", 7, None, False),
        (None, 1, None, None),
    ]
    expected = [
        ("a", "price", "5", 2, 1),
        ("a", "accident", "false", 2, 1),
        (None, "price", "1", 1, 1),
    ]
    expected += [("a", "model_name", "x", 1, 2), ("a", "model_name", "X", 1, 2)]
    assert_rows(
        profiles.all_modes(
            spark, store("used_cars", "brand price model_name accident", rows)
        ),
        expected,
    )


def test_association_2x2(spark, store):
    rows = [("a", "petrol", "manual")] * 3 + [
        ("a", "petrol", "automatic"),
        ("a", "lpg", "manual"),
    ]
    rows += [("a", "diesel", "automatic")] * 2 + [(None, "diesel", "manual")] * 2
    expected = [
        ("a", 3, 1, 0, 2, 6 / 72**0.5, None, 1.0),
        (None, 3, 1, 2, 2, 4 / 240**0.5, 3.0, 0.5),
    ]
    assert_rows(
        associations.association_2x2(
            spark, store("used_cars", "brand fuel gearbox", rows)
        ),
        expected,
    )


def test_price_equal_to_iqr_fence_is_not_an_outlier(spark, store):
    prices_by_brand = {
        "a": [3, 10, 12, 14, 20],
        None: [4, 10, 12, 14, 21],
        "b": [7, 7, None],
    }
    offers = [
        (brand, price) for brand, prices in prices_by_brand.items() for price in prices
    ]
    data_dir = store(
        "used_cars",
        "car_id brand price",
        [(car_id, *offer) for car_id, offer in enumerate(offers)],
    )
    expected = [(0, "a", 3, 4.0, 20.0, "low"), (9, None, 21, 4.0, 20.0, "high")]
    assert_rows(distributions.box_outliers(spark, data_dir), expected)


def test_delay_histogram(spark, store):
    data_dir = store(
        "flights",
        "dep_delay",
        [(delay,) for delay in (0.0, 0.0, 2.0, 3.0, 8.0, 8.0, None, math.inf)],
    )
    expected = [
        (bin_no, 2 * bin_no, 2 * bin_no + 2, n, n / 12, 3.5, 2.5, 0)
        for bin_no, n in enumerate([2, 2, 0, 2])
    ]
    assert_rows(distributions.delay_histogram(spark, data_dir), expected)


def test_quantile_bins_keep_tied_prices_in_one_bin(spark, store):
    data_dir = store(
        "used_cars",
        "price",
        [(price,) for price in [1, 2, 3, 4, *[5] * 11, 6, 7, 8, 9, 10, 11]],
    )
    expected = [(1, 1, 3, 3), (2, 3, 5, 12), (3, 5, 7, 2), (4, 7, 9, 2), (5, 9, 11, 2)]
    assert_rows(distributions.quantile_bins(spark, data_dir), expected)


def test_impute_missing(spark, store):
    rows = [
        (1, 2, 10, "manual"),
        (2, 3, None, "automatic"),
        (3, None, 15, None),
        (4, None, None, None),
    ]
    actual = cleaning.impute_missing(
        spark, store("used_cars", "car_id horsepower price gearbox", rows)
    )
    expected = [
        (1, 2, 10, "manual", 0),
        (2, 3, 12.5, "automatic", 1),
        (3, 2, 15, "automatic", 2),
    ]
    assert_rows(
        actual, [(*row, False) for row in [*expected, (4, 2, 12.5, "automatic", 3)]]
    )


def test_orders_until_invalid(spark, store):
    rows = [
        (4, 1, "9"),
        (1, 1, " 1e1 "),
        (3, 1, " 12,50"),
        (2, 1, "-.5"),
        (5, None, "2"),
        (6, 2, None),
        (7, 2, "3"),
    ]
    actual = cleaning.orders_until_invalid(
        spark, store("shop_orders", "order_id shopper_id amount_text", rows)
    )
    expected = [
        (1, 4, 2, 9.5, 3, " 12,50", False),
        (None, 1, 1, 2, None, None, True),
        (2, 2, 0, 0, 6, None, False),
    ]
    assert_rows(actual, expected)


def test_standardize_features(spark, store):
    rows = [
        (1, "a", 1, 5, 2.0),
        (2, "a", 7, 5, math.nan),
        (3, None, 7, 5, 4.0),
        (4, None, 9, None, math.inf),
    ]
    actual = cleaning.standardize_features(
        spark, store("shoppers", "shopper_id country income annual_spend x1", rows)
    )
    expected = [
        (1, -5 / 3, 0, -1, -5, -3),
        (2, 1 / 3, 0, None, 1, 3),
        (3, 1 / 3, 0, 1, 1, -1),
    ]
    assert_rows(actual, [*expected, (4, 1, None, None, 3, 1)])


def test_rowwise_stats_and_pooled_percentiles(spark, store):
    rows = [(1, 0, 0, 0, 4), (2, None, 8, None, None), (3, None, None, None, None)]
    data_dir = store(
        "shoppers",
        "shopper_id beer_servings wine_servings spirit_servings cider_servings",
        rows,
    )
    expected = [
        (1, 4, 4, 0, 4, 1, 0, 0, 1, 2, 2, 4),
        (2, 1, *[8] * 7, None, None, None),
        (3, 0, 0, *[None] * 9),
    ]
    assert_rows(profiles.rowwise_stats(spark, data_dir), expected)
    expected = [(True, 12, 7, 0, 8, 2.4, 3.2, 0, 0, 0, 4), (False, 12, 7, *[None] * 8)]
    assert_rows(profiles.pooled_percentiles(spark, data_dir), expected)


def test_shape_statistics(spark, store):
    rows = [("A", delay) for delay in (0.0, 0.0, 2.0, 6.0)] + [
        ("B", 5.0),
        ("B", 5.0),
        ("C", math.nan),
    ]
    # The deviations from the mean are -2, -2, 0 and 4, so the central moments are 6, 12 and 72.
    skew = 12 / 6**1.5
    expected = [
        ("A", 4, skew, -1, skew * 3**0.5, 1.5, skew * 0.75**1.5, -1.875, "right")
    ]
    actual = profiles.shape_statistics(spark, store("flights", "dest arr_delay", rows))
    assert_rows(actual, [*expected, ("B", 2, *[None] * 6, "none")])


def test_join_airlines_flights(spark, store):
    store(
        "airlines", "airline_id carrier", [(1, "AA"), (2, "AA"), (3, None), (4, "aa")]
    )
    data_dir = store(
        "flights", "flight_id carrier", [(10, "AA"), (11, None), (12, "ZZ")]
    )
    actual = combining.join_airlines_flights(spark, data_dir).select(
        "airline_id", "flight_id", "matched"
    )
    assert_rows(actual, [(1, 10, True), (2, 10, True), (3, 11, True), (4, None, False)])


def test_word_and_hashtag_counts(spark, store):
    store(
        "documents",
        "text",
        [("Straßen, straßen-Straßen sechs6",), ("snake_1 sechs6",), (None,)],
    )
    # These posts are synthetic test data.
    data_dir = store(
        "posts",
        "post_id body",
        [(1, "#süß_x a#süß # #Süß")] * 2 + [(2, "x.example/#süß!"), (3, None)],
    )
    expected = [
        (1, "Straßen", 2, 6, 4),
        (2, "snake_1", 1, 6, 4),
        (3, "straßen", 1, 6, 4),
    ]
    assert_rows(text.word_frequencies(spark, data_dir), expected)
    assert_rows(text.hashtag_counts(spark, data_dir), [("#süß", 5, 2), ("#Süß", 2, 1)])
