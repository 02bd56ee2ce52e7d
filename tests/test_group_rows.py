"""Test that multi-column and ordered group functions receive the same rows in memory and when spilled to storage."""

import operator
from itertools import groupby, pairwise

import numpy as np
import pytest

from statlens.operators.reshape import create_local_df
from statlens.operators.user_functions import (
    DEFAULT_MEMORY_BYTES,
    Reducer,
    reduce_groups,
    tabulate_groups,
)
from statlens.plans import fields
from tests.support import assert_rows, read_pandas_table

SCHEMA = "g string, at double, x int, `a.b` string, n double"
ROWS = [
    ("most", n * 37 % 101 // 2 * 1.0, n * n % 13, "zäA"[n % 3], n % 4 + 0.5)
    for n in range(150)
]
ROWS += [
    ("most", None, 0, "late", 1.0),
    ("most", float("nan"), 1, "late", 1.0),
    *ROWS[:5],
]
ROWS += [
    ("most", 1.0, None, "a", 1.0),
    ("most", 1.0, 1, None, 1.0),
    ("most", 1.0, 1, "a", float("inf")),
]
ROWS += [
    (None, 2.0, 5, "b", 1.0),
    (None, 1.0, 7, "", 3.0),
    ("incomplete", 1.0, None, None, None),
]
VALUE_COLUMNS = ["x", "a.b", "n"]

parametrize_memory_limit = pytest.mark.parametrize(
    "memory_bytes", [DEFAULT_MEMORY_BYTES, 3000]
)


def expected_complete_groups(timed):
    def sort_key(row):
        is_missing = row[1] is None or row[1] != row[1]
        return (is_missing, 0 if is_missing else row[1]) if timed else (), row[2:]

    rows = sorted(
        (row for row in ROWS if None not in row[2:] and np.isfinite(row[4])),
        key=sort_key,
    )
    return {
        group: [row[2:] for row in rows if row[0] == group] for group in ("most", None)
    }


@parametrize_memory_limit
@pytest.mark.parametrize("order_by", [None, "at"])
def test_group_function_receives_complete_rows_aligned_and_sorted(
    spark, memory_bytes, order_by
):
    def enumerate_rows(*arrays):
        return ((index, *row) for index, row in enumerate(zip(*arrays)))

    df = create_local_df(spark, ROWS, SCHEMA).repartition(3)
    schema = "place int, x int, t string, n double"
    actual = tabulate_groups(
        df,
        VALUE_COLUMNS,
        "g",
        enumerate_rows,
        schema,
        order_by=order_by,
        memory_bytes=memory_bytes,
    )
    groups = expected_complete_groups(order_by)
    assert_rows(
        actual,
        [
            (group, index, *row)
            for group, rows in groups.items()
            for index, row in enumerate(rows)
        ],
    )


@parametrize_memory_limit
def test_input_mutation_does_not_leak_between_group_functions(spark, memory_bytes):
    def mutate_inputs_and_get_min(x, texts, weights):
        x.sort()
        texts[0], weights[:] = "changed", 0
        return x[0]

    actual = reduce_groups(
        create_local_df(spark, ROWS, SCHEMA).repartition(3),
        VALUE_COLUMNS,
        "g",
        order_by="at",
        returns={"first": "string"},
        memory_bytes=memory_bytes,
        least=mutate_inputs_and_get_min,
        first=lambda x, texts, weights: f"{x[0]}{texts[0]}",
        whole=lambda x, texts, weights: np.dot(x, weights),
        merged=Reducer(lambda x, texts, weights: x @ weights, operator.add),
    )
    expected = [
        (
            group,
            min(rows)[0],
            "{}{}".format(*rows[0]),
            *[sum(x * weight for x, _, weight in rows)] * 2,
        )
        for group, rows in expected_complete_groups(timed=True).items()
    ]
    assert_rows(actual, expected)


def test_reduce_groups_requires_at_least_one_column(spark):
    with pytest.raises(ValueError, match="at least one column"):
        reduce_groups(spark.range(3), [], None, n=len)


@pytest.mark.parametrize("memory_bytes", [DEFAULT_MEMORY_BYTES, 20_000])
def test_airport_delay_spells_match_sequential_reference(
    spark, sample_dir, memory_bytes
):
    flights = (
        read_pandas_table(sample_dir, "flights", ["dep_delay"])
        .query("seats > 0")
        .sort_values(["sched_dep", "flight_id"])
    )
    expected = []
    for origin, group in flights.groupby("origin"):
        is_late, running_delay, max_running_delay = list(group.dep_delay > 15), 0, 0
        for delay in group.dep_delay:
            running_delay = max(running_delay + delay, 0)
            max_running_delay = max(max_running_delay, running_delay)
        longest_streak = max(sum(run) for _, run in groupby(is_late))
        late_after_late_rate = np.mean(
            [current for previous, current in pairwise(is_late) if previous]
        )
        expected.append(
            (
                origin,
                len(group),
                sum(group.dep_delay * group.seats) / sum(group.seats),
                longest_streak,
                late_after_late_rate,
                max_running_delay,
            )
        )
    assert_rows(
        fields.airport_delay_spells(spark, sample_dir, memory_bytes=memory_bytes),
        expected,
    )
