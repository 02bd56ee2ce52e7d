"""Tests for operator options and validation errors that the built-in jobs do not exercise."""

import math
import operator

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from statlens.operators import (
    aggregates,
    boxes,
    cleaning,
    frequencies,
    histograms,
    levels,
    profile,
    reshape,
)
from statlens.operators.pair_matrix import pair_matrix
from statlens.operators.reshape import create_local_df
from statlens.operators.user_functions import Reducer, apply_pandas_udf, reduce_groups
from tests.support import assert_rows, collect_rows


@pytest.fixture
def table(spark):
    values = [1, 2, 2, 3, 3, 4, 6, 7, 9, 30, None, math.nan]
    return create_local_df(
        spark, zip(values, [*"aaaabbbccc", None, "a"]), "`x.y z` double, kind string"
    )


def test_profile_dispatches_on_column_type(table):
    numeric_df = profile.profile(table, "x.y z")
    assert_rows(
        numeric_df,
        [
            (
                12,
                10,
                2,
                2,
                6.7,
                1,
                30,
                8.564137,
                2.25,
                3.5,
                6.75,
                4.5,
                -4.5,
                13.5,
                2.264995,
                6.821103,
                "right",
                "peaked",
            )
        ],
        rel=1e-6,
    )
    categorical_df = profile.profile(table, "kind", percent=False)
    assert_rows(
        categorical_df,
        [
            ("kind", *level, 12, 11, 1, 3)
            for level in [(1, "a", 5), (2, "b", 3), (3, "c", 3)]
        ],
    )


def test_rounded_profile_computes_fences_from_rounded_quartiles(table):
    assert_rows(
        profile.profile_rounded(table, "x.y z").select(
            "q1", "q3", "fence_low", "fence_high"
        ),
        [(2.2, 6.8, -4.7, 13.7)],
    )


def test_histogram_by_bin_count_or_bin_width(table):
    assert [
        row[3] for row in sorted(collect_rows(histograms.histogram(table, "x.y z", 8)))
    ] == [6, 2, 1, 0, 0, 0, 0, 1]
    by_width_df = histograms.histogram(table, "x.y z", width=15, origin=0).select(
        "bin_low", "bin_high", "n", "density"
    )
    assert_rows(by_width_df, [(0, 15, 9, 0.06), (15, 30, 0, 0), (30, 45, 1, 1 / 150)])
    right_closed_df = histograms.histogram(
        table, "x.y z", width=3, origin=0, closed="right"
    ).where("n > 0")
    assert_rows(
        right_closed_df.select("bin_high", "n"), [(3, 5), (6, 2), (9, 2), (30, 1)]
    )
    assert_rows(
        histograms.histogram(table.limit(1), "x.y z"), [(0, 0.5, 1.5, 1, 1, 1, 1, 1)]
    )
    with pytest.raises(ValueError, match="not both"):
        histograms.histogram(table, "x.y z", 3, width=1)


@pytest.mark.parametrize(
    "missing, rows, last",
    [
        ("exclude", "true", ("c", 3)),
        ("if_any", "kind = 'c'", ("c", 3)),
        ("always", "kind = 'c'", (None, 0)),
    ],
)
def test_frequency_table_missing_value_modes(table, missing, rows, last):
    last_row = max(
        collect_rows(
            frequencies.frequency_table(table.where(rows), "kind", missing=missing)
        )
    )
    assert (*last_row[1:3], last_row[-1]) == (*last, 100)


def test_pivot_and_stacked_shares_sum_value_column(spark):
    df = create_local_df(
        spark,
        [("p", "a", 3), ("p", "a", 1), ("p", "b", 4), ("q", "b", None)],
        "x string, hue string, v int",
    )
    assert_rows(
        reshape.pivot_sum(df, "x", "hue", ["a", "b"], "v"), [("p", 4, 4), ("q", 0, 0)]
    )
    stacked_df = frequencies.stacked_shares(df, "x", "hue", "v").select(
        "x", "hue", "n_upper", "percent"
    )
    assert_rows(
        stacked_df,
        [
            ("p", "a", 4, 50),
            ("p", "b", 8, 50),
            ("q", "a", 0, None),
            ("q", "b", 0, None),
        ],
    )


def test_rejects_invalid_columns_and_warns_on_truncated_levels(table):
    with pytest.raises(TypeError, match="not categorical: x.y z"):
        histograms.faceted_histogram(table, "x.y z", "x.y z")
    with pytest.raises(TypeError, match="not numeric: kind"):
        boxes.box_extreme_groups(table, "kind", "kind")
    with pytest.raises(ValueError, match="1 to 8"):
        pair_matrix(table, ["kind"] * 9)
    with pytest.warns(levels.LevelsTruncatedWarning, match="kind"):
        truncated_df = histograms.faceted_histogram(
            table, "x.y z", "kind", bins=1, most_levels=2
        )
    assert_rows(truncated_df.select("kind", "n"), [("a", 4), ("b", 3)])


def test_ordered_categorical_preserves_level_order(table):
    with pytest.warns(levels.LevelsTruncatedWarning):
        result_df = boxes.box_extreme_groups(
            table, "x.y z", "kind", ["c", "a", "unused", "b"], each_end=1
        )
    assert_rows(
        result_df.select("kind", "position", "n_groups"), [("c", 1, 3), ("b", 3, 3)]
    )


def test_aggregates_across_numeric_or_selected_columns(table):
    assert_rows(aggregates.aggregate_across(table, {"max": F.max}), [(12, 30)])
    assert_rows(
        aggregates.aggregate_across(table, {"max": F.max}, aggregates.all_columns),
        [(12, 30, "c")],
    )
    assert_rows(aggregates.missing_counts(table), [("x.y z", 12, 2), ("kind", 12, 1)])


def test_select_map_and_update_columns(spark):
    df = create_local_df(spark, [(1, "x", 3, 4)], "a int, b string, c int, d int")
    assert reshape.select_columns(df, "d", 0, slice(1, 3)).columns == [
        "d",
        "a",
        "b",
        "c",
    ]
    assert reshape.select_columns(df, -1, "a", drop=True).columns == ["b", "c"]
    assert_rows(
        reshape.map_columns(df, lambda value: value > 2), [(False, "x", True, True)]
    )
    assert_rows(cleaning.update_where(df, "b", col("a") == 1, "y"), [(1, "y", 3, 4)])


def test_cast_truncates_fractions_and_returns_null_for_invalid_values(spark):
    df = create_local_df(
        spark, [("-3.9", 2.7, 0), ("many", math.nan, 5)], "a string, b double, c int"
    )
    cast_df = cleaning.cast_columns(df, {"a": "int", "b": "int", "c": "boolean"})
    assert_rows(cast_df, [(-3, 2, False), (None, None, True)])


def test_generates_numeric_sequences(spark):
    assert_rows(reshape.linspace_df(spark, 1, 2, 3), [(0, 1.0), (1, 1.5), (2, 2.0)])
    assert_rows(reshape.stepped(spark, 1, 0, -0.5), [(0, 1.0), (1, 0.5)])


def test_pandas_udf_with_kwargs_and_ungrouped_reduce(spark):
    def scale(values, factor=2):
        return values * factor

    df = spark.range(0, 100, numPartitions=5).select(
        apply_pandas_udf(scale, "id", factor=3).alias("x")
    )
    reducers = {"total": Reducer(sum, operator.add), "n": Reducer(len, operator.add)}
    assert_rows(reduce_groups(df, "x", None, **reducers), [(14850, 100)])
