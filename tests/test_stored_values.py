"""Test that storage-backed group arrays match NumPy and that common operations run in bounded memory."""

import copy
import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from statlens.operators.stored_values import open_group_arrays


def make_stored_values(folder, values, page_rows, chunk_size):
    distinct, counts = np.unique(values, return_counts=True)
    pages = pa.table(
        {"_group": np.full(len(counts), 7), "value": distinct, "n": counts}
    ).to_batches(page_rows)
    for index, page in enumerate(pages):
        pq.write_table(pa.table(page), folder / f"{index}.parquet")
    paths = [(folder / f"{index}.parquet").as_uri() for index in range(len(pages))]
    return open_group_arrays(
        7, paths, [sum(page["n"].to_pylist()) for page in pages], ["value"], chunk_size
    )[0]


def huber_location(values):
    centre = np.median(values)
    for _ in range(3):
        weights = np.minimum(1, 5 / np.maximum(np.abs(values - centre), 1e-9))
        centre = (weights * values).sum() / weights.sum()
    return centre


def inside_fences(values):
    low, high = np.percentile(values, [40, 60])
    inliers = values[(values >= 2 * low - high) & (values <= 2 * high - low)]
    return [
        len(inliers),
        inliers.min(),
        inliers.max(),
        np.median(inliers[::-1]),
        inliers.std(ddof=1),
        np.sort(inliers)[3],
    ]


BOUNDED_MEMORY_FUNCTIONS = {
    "median deviation": lambda v: np.median(np.abs(v - np.median(v))),
    "quantiles of a wave": lambda v: np.quantile(np.sin(v), [0, 0.37, 1]),
    "skewness": lambda v: (((v - v.mean()) / v.std()) ** 3).mean(),
    "geometric mean": lambda v: np.exp(np.log(v[v > 0]).mean()),
    "winsorised": lambda v: [
        np.clip(v, *np.percentile(v, [5, 95])).mean(),
        v.clip(0).sum(),
        v.clip(max=3).min(),
    ],
    "shares": lambda v: [
        (v > 15).mean(),
        np.count_nonzero(v < 0),
        (v > 0).any(),
        (v > 0).all(),
        (~(v > 0)).sum(),
    ],
    "gaps": lambda v: [
        np.diff(v).max(),
        np.diff(v).argmax(),
        np.diff(v[::-1]).argmin(),
        np.ptp(np.diff(v)),
    ],
    "choices": lambda v: np.where(v > 0, v, -2 * v).astype(float).round(1).var(),
    "positions": lambda v: v[[5, -1, 0, 5]]
    + (v * 2)[np.array([3, 2, 1, -4])]
    + v[v > 0][[0, 1, 2, -1]],
    "ranks": lambda v: [
        np.searchsorted(v, 3),
        v.searchsorted(v[50], side="right"),
        v.argmax(),
        v.argmin(),
    ],
    "mirrored": lambda v: (v + v[::-1])[3::2].max(),
    "filtered twice": lambda v: (lambda subset: subset[subset % 3 < 2][::-2].mean())(
        v[v % 2 < 1] + 1
    ),
    "histogram": lambda v: np.concatenate(
        [*np.histogram(v, 7), *np.histogram(-v, bins=[-9, 0, 4])]
    ),
    "tally": lambda v: np.unique(np.floor(v) % 5, return_counts=True),
    "gini": lambda v: 1
    - 2 * np.cumsum(v[v > 0]).mean() / v[v > 0].sum()
    + (v > 0).cumsum()[-7],
    "gaps skipped": lambda v: [
        np.nanmedian(np.where(v > 3, v, np.nan)),
        np.nanstd(v, ddof=1),
        np.nanpercentile(v, 3),
    ],
    "weighted": lambda v: [
        np.average(v),
        np.average(v, weights=np.abs(v)),
        np.dot(v, v[::-1]),
        (v > 0).dot(v),
    ],
    "paired": lambda v: [
        np.cov(v, np.abs(v)),
        np.cov(v, y=v % 3, ddof=0),
        np.corrcoef(v[1:], np.abs(v[:-1])),
    ],
    "records": lambda v: [
        np.maximum.accumulate(np.sin(v)).sum(),
        np.minimum.accumulate(v[::-1] % 7).mean(),
    ],
    "runs": lambda v: [
        np.diff(np.flatnonzero(np.floor(v) % 3)).max(),
        np.add.accumulate(v > 0)[-2],
    ],
    "nothing kept": lambda v: v[v > v.max()],
    "huber": huber_location,
    "fences": inside_fences,
}


def changed_after_use(values):
    centred = values - 3
    view = centred[2::3]
    doubled = centred * 2
    positive = centred[centred > 0]
    copied = copy.copy(centred)
    centred[centred < 0] = 0
    view *= 2
    return [
        centred.sum(),
        view.min(),
        doubled.sum(),
        positive.sum(),
        copied.sum(),
        (centred + 1).max(),
        np.median(centred),
    ]


def changed_out_of_order(values):
    filtered = values[values > -5]
    sorted_copy = np.sort(filtered)
    filtered[0] = 999
    stats = [filtered.max(), sorted_copy.max(), np.median(filtered)]
    filtered.sort()
    return [*stats, filtered[-1]]


def changed_while_read(values):
    totals = values + 0
    for index, total in enumerate(totals[:-1]):
        totals[index + 1] += total
    return totals


def long_chain(values):
    for _ in range(300):
        values = values / 4 + values / 2
    return values.sum() * 1e37


def guarded_logarithm(values):
    try:
        with np.errstate(invalid="raise", divide="raise"):
            logarithms = np.log(values[::-1])
    except FloatingPointError:
        return -1
    return logarithms.sum()


def with_undefined_values(values):
    with np.errstate(invalid="ignore"):
        roots = np.sqrt(values[::-1])
    return [
        np.median(roots),
        np.quantile(roots, 0.1),
        roots.max(),
        roots.argmin(),
        roots.sum(),
        np.nanmean(roots),
    ]


OTHER_FUNCTIONS = {
    "other forms": lambda v: [
        np.diff(v, 2).sum(),
        np.var(v, 0),
        (v * 2).sum(axis=0),
        np.unique(v, True)[1].sum(),
    ],
    "other operands": lambda v: [
        (v * np.arange(len(v))).sum(),
        v @ v,
        np.divmod(v, 3)[1].sum(),
        (v + v[:1]).sum(),
    ],
    "places": lambda v: np.concatenate(
        [np.where(v > 9)[0], np.searchsorted(v, [1, 2]), np.argsort(-v, stable=True)]
    ),
    "loaded partners": lambda v: [
        np.average(v, weights=np.arange(len(v))),
        np.cov(v),
        np.dot(v, 2).sum(),
    ],
    "sorted again": lambda v: np.sort(np.abs(v))[::-1],
    "reversed mask": lambda v: np.sort(v[::-1][v > 0]),
    "pandas": lambda v: pd.Series(v * 2).skew(),
    "truth": lambda v: [bool((v > 0)[:1]), bool((v > 0)[-1:]), sum(reversed(v * 2))],
    **{
        func.__name__: func
        for func in (changed_after_use, changed_out_of_order, changed_while_read)
    },
    **{
        func.__name__: func
        for func in (long_chain, guarded_logarithm, with_undefined_values)
    },
}


@pytest.mark.parametrize("name", [*BOUNDED_MEMORY_FUNCTIONS, *OTHER_FUNCTIONS])
@pytest.mark.parametrize(
    ("kind", "size", "at_once"), [(np.int64, 301, 16), (np.float64, 120, 5)]
)
def test_matches_numpy(tmp_path, name, kind, size, at_once):
    values = np.sort(
        np.random.default_rng(size).normal(5, 20, size).round(1).astype(kind)
    )
    func = (BOUNDED_MEMORY_FUNCTIONS | OTHER_FUNCTIONS)[name]
    actual = np.asarray(func(make_stored_values(tmp_path, values, 40, at_once)))
    expected = np.asarray(func(values))
    np.testing.assert_allclose(actual, expected, rtol=1e-10, strict=True)


@pytest.mark.parametrize("name", BOUNDED_MEMORY_FUNCTIONS)
def test_peak_memory_is_a_fraction_of_group_size(tmp_path, name):
    values = np.sort(np.random.default_rng(0).normal(5, 20, 600_000).round(1))
    stored_values = make_stored_values(tmp_path, values, 1000, 4096)
    expected = BOUNDED_MEMORY_FUNCTIONS[name](values)
    tracemalloc.start()
    try:
        actual = BOUNDED_MEMORY_FUNCTIONS[name](stored_values)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(actual, expected, rtol=1e-8)
    assert peak_bytes < values.nbytes / 4


TRANSFORMS = [
    *[np.abs, np.negative, np.sqrt, np.cumsum, np.diff, np.sort, copy.copy],
    *[
        lambda v: v[::-1],
        lambda v: v[2:-1],
        lambda v: v[-2::-2],
        lambda v: v * 3 % 7,
        lambda v: v - v[::-1],
    ],
    *[
        lambda v: v[v != v[3]],
        lambda v: v[~(v > 9)],
        lambda v: np.where(v > 2, v, 0),
        lambda v: v.clip(-4, 30),
    ],
]
REDUCTIONS = [
    np.min,
    np.max,
    np.argmin,
    np.argmax,
    np.sum,
    np.std,
    np.median,
    np.nanmedian,
    np.nanmax,
    np.unique,
    list,
]


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_random_transform_chains_match_numpy(tmp_path):
    rng = random.Random(0)
    values = np.sort(np.random.default_rng(0).integers(-20, 40, 70))
    stored_values = make_stored_values(tmp_path, values, 30, 9)
    for _ in range(400):
        actual, expected = stored_values, values
        for transform in rng.choices(TRANSFORMS, k=rng.randrange(5)):
            if len(expected) > 3 and len(transform(expected)):
                actual = transform(actual)
                expected = transform(expected)
        reduction = rng.choice(REDUCTIONS)
        np.testing.assert_allclose(
            reduction(actual), reduction(expected), atol=1e-9, strict=True
        )


def test_timestamp_differences_match_numpy(tmp_path):
    timestamps = np.datetime64("2024-02-29", "us") + np.sort(
        np.arange(200) ** 3 % 9973
    ) * np.timedelta64(1, "s")

    def compute_stats(values):
        gaps = np.diff(values)
        hours = np.unique(values.astype("datetime64[h]"))
        return [
            gaps.max(),
            gaps.mean(),
            np.median(gaps),
            (gaps / np.timedelta64(1, "s")).sum(),
            *hours,
        ]

    assert compute_stats(
        make_stored_values(tmp_path, timestamps, 30, 8)
    ) == compute_stats(timestamps)


def test_strings_are_filtered_lazily_but_cast_eagerly(tmp_path):
    strings = np.array(sorted([*map(str, range(90)), "n/a", "n/a"]), object)
    stored = make_stored_values(tmp_path, strings, 30, 8)
    assert list(stored[stored != "n/a"]) == list(strings[:-2])
    assert (
        stored[stored < "5"].max(),
        (stored + "!")[-1],
        (stored == "n/a").sum(),
    ) == ("49", "n/a!", 2)
    with pytest.raises(ValueError, match="n/a"):
        stored.astype(float)


def test_invalid_operations_raise_same_errors_as_numpy(tmp_path):
    stored_values = make_stored_values(tmp_path, np.arange(50), 30, 8)
    with pytest.raises(IndexError):
        stored_values[[0, 50]]
    with pytest.raises(ValueError, match="ambiguous"):
        bool(stored_values > 0)
    with pytest.raises(ValueError, match="broadcast"):
        np.add(stored_values, stored_values[1:])
    with pytest.raises(ValueError, match="read-only"):
        stored_values[stored_values > 3] = 0
