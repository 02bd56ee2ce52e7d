"""Test that user-defined group functions match NumPy on the full group, regardless of group size or partitioning."""

import operator
import statistics
import tracemalloc
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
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

IDS = np.arange(400)
GROUPS = {
    "most": np.sort(IDS[IDS % 40 > 0] ** 3 % 977),
    None: np.sort(IDS[IDS % 40 == 0] ** 3 % 977),
}
# Only the small group fits within this memory limit.
LOW_MEMORY_BYTES = 3000


def table(spark, num_partitions):
    ids_df = spark.range(0, 400, 1, num_partitions)
    return ids_df.selectExpr(
        "if(id % 40 > 0, 'most', NULL) AS g", "id * id * id % 977 AS x"
    )


def six_figures(values):
    return zip(
        "abcdef",
        [
            values.min(),
            *np.percentile(values, [10, 50, 99.5]),
            np.mean(values),
            np.max(values),
        ],
    )


def second_largest_or_zero(values):
    try:
        return np.sort(values)[-2]
    except Exception:
        return 0.0


def sorted_in_place(values):
    values.sort()
    return values[1]


FUNCTIONS = {
    "count": len,
    "sd": lambda v: v.std(ddof=1),
    "median": np.median,
    "trimmed": lambda v: np.sort(v)[3:-3].mean(),
    "guarded": second_largest_or_zero,
    "by_count": lambda v: np.mean(v) if len(v) >= 30 else v[-1],
    "tail": lambda v: np.quantile(v, 1 - 1 / len(v)),
    "lower": lambda v: np.quantile(v, 0.37, method="lower"),
    "builtins": lambda v: max(v) + sum(reversed(v)) + len(set(v)) + (v[4] in v),
    "ties": lambda v: np.sum(v == v.min()),
    "masked": lambda v: v[v > v.mean()].var() + v[[0, -1]].sum(),
    "strided": lambda v: np.median(v[::-3])
    + v[::-1].min()
    + v[5::2][::-1][1]
    + len(v[7:2]),
    "joined": lambda v: np.concatenate([v, 2 * v, np.sqrt(v)]).sum(),
    "methods": lambda v: v.astype(float).cumsum().tolist()[-2]
    + v.argmax()
    + v.shape[0]
    + v.dtype.itemsize,
    "libraries": lambda v: pd.Series(v).skew() + statistics.median_low(v),
    "in_place": sorted_in_place,
    "nothing": lambda v: None,
}


@pytest.mark.parametrize(
    ("partitions", "memory_bytes"), [(1, DEFAULT_MEMORY_BYTES), (50, LOW_MEMORY_BYTES)]
)
def test_user_functions_receive_all_group_values(
    spark, either_size, partitions, memory_bytes
):
    mean_reducer = Reducer(
        lambda chunk: np.array([chunk.sum(), len(chunk)]),
        operator.add,
        lambda state: np.divide(*state),
    )
    df = table(spark, partitions)
    actual_df = reduce_groups(
        df, "x", "g", memory_bytes=memory_bytes, merged=mean_reducer, **FUNCTIONS
    )
    assert_rows(
        actual_df,
        [
            (g, values.mean(), *[f(values) for f in FUNCTIONS.values()])
            for g, values in GROUPS.items()
        ],
    )
    actual_df = tabulate_groups(
        df, "x", "g", six_figures, "k string, v double", memory_bytes=memory_bytes
    )
    assert_rows(
        actual_df,
        [(g, *row) for g, values in GROUPS.items() for row in six_figures(values)],
    )


@pytest.mark.parametrize("memory_bytes", [DEFAULT_MEMORY_BYTES, 1000])
@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "string",
            [
                f"{prefix}{n % 9}"
                for n in range(20)
                for prefix in ["", " ", "Z", "a", "\uffee", "😀"]
            ],
        ),
        (
            "timestamp_ntz",
            [
                datetime(1400, 3, 31, 2) + n**3 * timedelta(days=1, microseconds=1)
                for n in range(99)
            ],
        ),
        ("date", [date(2024, 2, 29) + timedelta(n // 2) for n in range(99)]),
        ("bigint", [2**62 + n for n in range(99)]),
    ],
)
def test_strings_datetimes_and_bigints_are_passed_unchanged_and_sorted(
    spark, memory_bytes, kind, values
):
    df = create_local_df(
        spark, [(value,) for value in [*reversed(values), None]], f"x {kind}"
    )
    actual_df = tabulate_groups(
        df, "x", None, enumerate, f"place int, x {kind}", memory_bytes=memory_bytes
    )
    assert_rows(actual_df, enumerate(sorted(values)))


def test_oversized_group_is_read_in_bounded_memory(spark):
    def profile_stats(values):
        values[0]
        tracemalloc.start()
        stats = [
            fields._trimmed_mean(values),
            np.std(values),
            *[mean for *_, mean in fields._decile_means(values)],
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return [(stats, peak_bytes)]

    df = spark.range(4_000_000).selectExpr("sqrt(id % 300007) AS x")
    actual = tabulate_groups(
        df,
        "x",
        None,
        profile_stats,
        "figures array<double>, peak bigint",
        memory_bytes=2**21,
    ).first()
    values = np.sort(np.sqrt(np.arange(4_000_000) % 300_007))
    decile_means = values.reshape(10, -1).mean(axis=1)
    assert actual.figures == pytest.approx(
        [values[400_000:-400_000].mean(), values.std(), *decile_means]
    )
    assert actual.peak < 2 * 2**21 < values.nbytes / 7


def test_mutation_is_isolated_per_function_and_raises_for_oversized_groups(spark):
    def zero_first_two(values):
        values[:2][:] = 0
        return values[1]

    actual_df = reduce_groups(
        table(spark, 3),
        "x",
        None,
        zeroed=zero_first_two,
        second=lambda values: values[1],
    )
    assert_rows(actual_df, [(0, 1)])
    with pytest.raises(Exception, match="read-only"):
        reduce_groups(
            table(spark, 3),
            "x",
            None,
            memory_bytes=LOW_MEMORY_BYTES,
            zeroed=zero_first_two,
        ).collect()


def test_airport_report_handles_oversized_groups(spark, sample_dir):
    expected = []
    for origin, group in read_pandas_table(sample_dir, "flights").groupby("origin"):
        delays = group.arr_delay.dropna().sort_values(ignore_index=True)
        tail_numbers = sorted(group.tailnum.dropna())
        n, max_gap = (
            len(delays),
            group.sched_dep.sort_values().diff().max().total_seconds(),
        )
        decile_means = delays.groupby(10 * delays.index // n + 1).mean()
        expected += [
            (origin, "tenth_mean", decile, n, mean, None)
            for decile, mean in decile_means.items()
        ]
        expected.append(
            (origin, "trimmed_mean", 1, n, delays[n // 10 : n - n // 10].mean(), None)
        )
        expected.append((origin, "longest_gap", 1, len(group), max_gap, None))
        expected.append(
            (
                origin,
                "middle_plane",
                1,
                len(tail_numbers),
                None,
                statistics.median_low(tail_numbers),
            )
        )
    assert_rows(
        fields.user_function_airport_report(spark, sample_dir, memory_bytes=8000),
        expected,
    )


def test_arithmetic_and_boolean_masks_work_on_oversized_groups(spark, sample_dir):
    expected = []
    for carrier, group in (
        read_pandas_table(sample_dir, "flights")
        .dropna(subset="arr_delay")
        .groupby("carrier", dropna=False)
    ):
        delays = group.arr_delay
        p05, q1, median, q3, p95 = delays.quantile([0.05, 0.25, 0.5, 0.75, 0.95])
        is_inlier = delays.between(2.5 * q1 - 1.5 * q3, 2.5 * q3 - 1.5 * q1)
        stats = [
            (delays - median).abs().median(),
            delays.clip(p05, p95).mean(),
            is_inlier.mean(),
            delays[is_inlier].mean(),
        ]
        expected.append((None if pd.isna(carrier) else carrier, len(delays), *stats))
    assert_rows(
        fields.robust_delay_spread(spark, sample_dir, memory_bytes=3000), expected
    )


def test_reducer_requires_merge_function():
    with pytest.raises(TypeError):
        Reducer(np.mean)
