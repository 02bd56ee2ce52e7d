"""Tests for the partitioned scan against Spark window functions, and for exact quantiles against NumPy."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, row_number, spark_partition_id

from statlens.operators import ordering
from statlens.operators.distribution import Distribution
from statlens.operators.ordering import Descending
from statlens.operators.reshape import create_local_df
from tests.support import assert_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows share one group and a third share one time value."""
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 41, 7)) AS `the.group`",
        "if(id % 3 = 0, 5, id * 37 % 101) AS time",
        "nullif(id * 13 % 17, 4) AS x",
    )


@pytest.mark.parametrize("by", [None, "the.group"])
def test_window_measures_match_spark_window_functions(spark, skewed, either_size, by):
    result_df = ordering.with_window_measures(
        skewed,
        [Descending("time"), "id"],
        by,
        number=ordering.row_number(),
        so_far=ordering.running_sum("x"),
        highest=ordering.running_max("id"),
        whole=ordering.group_sum("x"),
        before=ordering.lag_value("x"),
    )
    group_window = Window.partitionBy(*([f"`{by}`"] if by else []))
    ordered_window = group_window.orderBy(desc("time"), "id")
    expected_cols = [
        row_number().over(ordered_window),
        F.sum("x").over(ordered_window),
        F.max("id").over(ordered_window),
        F.sum("x").over(group_window),
        lag("x").over(ordered_window),
    ]
    assert_rows(result_df, collect_rows(skewed.select("*", *expected_cols)))


def test_skewed_group_is_spread_evenly_across_partitions(skewed, as_if_large):
    numbered_df = ordering.with_row_number(skewed, ["time", "id"], "the.group")
    partition_ids = [
        row["task"]
        for row in numbered_df.select(
            "position", spark_partition_id().alias("task")
        ).collect()
    ]
    assert np.bincount(partition_ids).max() < 0.2 * len(partition_ids)


@pytest.mark.parametrize(
    "kind, descending",
    [
        ("int", [2**31 - 1, 0, -(2**31), None]),
        ("double", [math.inf, 0.5, -math.inf, math.nan, None]),
        ("string", ["😀", "￿", "ab", "a", "", None]),
        ("boolean", [True, False, None]),
        ("date", [date(2024, 1, 1), date(1960, 1, 1), None]),
        (
            "timestamp_ntz",
            [
                datetime(2024, 1, 1, 0, 0, 0, 2),
                datetime(2024, 1, 1, 0, 0, 0, 1),
                datetime(1960, 1, 1),
                None,
            ],
        ),
    ],
)
def test_descending_order_puts_missing_values_last(
    spark, as_if_large, kind, descending
):
    df = create_local_df(
        spark, reversed(list(enumerate(descending, start=1))), f"wanted int, x {kind}"
    )
    assert ordering.with_row_number(df, [Descending("x"), "wanted"]).where(
        "position = wanted"
    ).count() == len(descending)


def test_explode_ranges_spreads_long_ranges_across_partitions(spark):
    ranges_df = spark.createDataFrame([(1, 1000), (5, 4), (7, 7)], "low int, high int")
    rows = (
        ordering.explode_ranges(ranges_df, "low", "high", "number", chunk=50)
        .select("number", spark_partition_id())
        .collect()
    )
    assert sorted(number for number, _ in rows) == sorted([*range(1, 1001), 7])
    assert len({partition_id for _, partition_id in rows}) == 8


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.one_of(st.integers(-3, 3).map(float), st.floats(-1e6, 1e6)),
        min_size=1,
        max_size=60,
    )
)
def test_quantiles_match_numpy(spark, as_if_large, values):
    probabilities = {
        f"p{index}": probability
        for index, probability in enumerate([0, 0.03, 1 / 3, 0.5, 0.99, 1])
    }
    summary_df = Distribution.of(
        create_local_df(spark, zip([*values, None, math.nan]), "x double"), "x"
    ).summary(probabilities)
    assert_rows(
        summary_df.select("n_missing", *probabilities),
        [(2, *np.quantile(values, list(probabilities.values())))],
    )
