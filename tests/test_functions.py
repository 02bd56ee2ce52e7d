"""Test column functions against their Python equivalents."""

import math
from datetime import datetime
from itertools import accumulate, product
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, struct

from statlens.functions import arrays, dates, probability, strings
from statlens.functions.formatting import align, format_number
from statlens.operators.reshape import create_local_df
from statlens.session import overridden
from tests.support import assert_rows, t_critical_value, t_two_sided_p_value


def test_slicing_matches_python(spark):
    slice_args = list(product([None, -9, -2, 1], [None, -1, 0, 3, 9], [1, 3]))
    df = create_local_df(
        spark,
        [(text, list(text)) for text in ["", "😀", "a😀\ncdef"]],
        "text string, letters array<string>",
    )
    for row in df.select(
        "text",
        *[
            struct(
                strings.substring("text", *args), arrays.slice_array("letters", *args)
            )
            for args in slice_args
        ],
    ).collect():
        assert [tuple(actual) for actual in row[1:]] == [
            (row[0][slice(*args)], list(row[0][slice(*args)])) for args in slice_args
        ]


def test_cumulative_sums(spark):
    lists = [list(range(3, 3 + length)) for length in (0, 1, 2, 7, 8, 9, 100)]
    actual = create_local_df(spark, zip(lists), "xs array<int>").select(
        arrays.cumulative_sums("xs")
    )
    assert_rows(actual, [(list(accumulate(values)),) for values in lists])


def test_normal_quantile_and_tail(spark):
    probabilities = [1e-300, 1e-12, 0.01, 0.074, 0.3, 0.5, 0.9, 1 - 1e-9]
    z_scores_df = create_local_df(spark, zip(probabilities), "p double").withColumn(
        "z", probability.normal_quantile("p")
    )
    actual = z_scores_df.withColumn("back", probability.normal_tail("z", upper=False))
    assert_rows(
        actual,
        [(p, NormalDist().inv_cdf(p), p) for p in probabilities],
        rel=1e-11,
        absolute=0,
    )


def test_student_t_p_values_and_critical_values(spark):
    cases = list(product([0.0, -0.4, 2.5, 9.0], [1, 2, 5, 40, 3000]))
    df = create_local_df(spark, cases, "t double, freedom bigint")
    actual = df.select(
        "*",
        probability.student_two_sided("t", "freedom"),
        probability.student_critical("freedom", 0.99),
    )
    assert_rows(
        actual,
        [
            (t, dof, t_two_sided_p_value(t, dof), t_critical_value(dof, 0.99))
            for t, dof in cases
        ],
        absolute=0,
    )


def test_student_t_converges_to_normal_and_is_null_for_invalid_dof(spark):
    df = create_local_df(
        spark, [(2.0, 10**12), (2.0, 0), (None, None)], "t double, freedom bigint"
    )
    actual = df.select(
        probability.student_two_sided("t", "freedom"),
        probability.student_critical("freedom"),
    )
    assert_rows(
        actual,
        [(math.erfc(2**0.5), NormalDist().inv_cdf(0.975)), (None, None), (None, None)],
    )


def test_formatting_matches_python(spark):
    df = create_local_df(
        spark, [(-1234567.125, "äb"), (2.5, "too long")], "x double, text string"
    )
    actual = df.select(
        format_number("x", 2, grouped=True, signed=True),
        format_number("x"),
        align("text", 5, "centre", "*"),
    )
    assert_rows(
        actual, [(f"{x:+,.2f}", f"{x:.0f}", f"{text:*^5}") for x, text in df.collect()]
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamp = datetime(2024, 3, 31, 2, 30, 7)
    pattern = "%a %A %d %b %B %y %j %w %I%p %H:%M:%S %%"
    with overridden(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        parsed_df = create_local_df(
            spark, [("31 Mar 24 (02.30.07)",)], "text string"
        ).select(dates.parse_time("text", ["%d %b %y (%H.%M.%S)"]).alias("at"))
        seconds_since_midnight = dates.time_between(col("at").cast("date"), "at")
        actual = parsed_df.select(
            "at",
            dates.format_time("at", pattern),
            seconds_since_midnight,
            dates.calendar_fields("at")["epoch_seconds"],
        )
        assert_rows(
            actual,
            [
                (
                    timestamp,
                    timestamp.strftime(pattern),
                    9007.0,
                    (timestamp - datetime(1970, 1, 1)).total_seconds(),
                )
            ],
        )


def test_rejects_unsupported_datetime_formats(spark):
    with pytest.raises(ValueError, match="cannot parse"):
        dates.parse_time("text", ["%d.%m."])
    with pytest.raises(ValueError, match="cannot format"):
        dates.format_time("at", "%Q")
