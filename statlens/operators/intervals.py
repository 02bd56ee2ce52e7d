"""Confidence intervals for group means: Student's t, and the bootstrap for skewed data."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile

from statlens.functions.columns import (
    Names,
    columns,
    finite_or_null,
    named_exprs,
    is_finite,
    require_numeric,
)
from statlens.functions.hashing import random_streams
from statlens.functions.probability import student_critical
from statlens.functions.random import random_bits
from statlens.operators.distribution import Distribution
from statlens.operators.grouping import grouped
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import with_row_number
from statlens.operators.sizing import materialize, spread

_VALUES_PER_CHUNK = 128


@grouped
def mean_interval(
    df: DataFrame, name: str, by: Names = None, confidence: float = 0.95
) -> DataFrame:
    """Compute each group's mean with its standard error and t interval; the last two are null for a single value."""
    require_numeric(df, name)
    groups = (
        df.where(is_finite(name))
        .withColumn("_value", finite_or_null(name))
        .groupBy(*columns(by))
    )
    std_error_sql = "CASE WHEN min(_value) < max(_value) THEN stddev(_value) / sqrt(count(1)) WHEN count(1) > 1 THEN 0 END"
    means = groups.agg(
        *named_exprs(
            n="count(1)",
            mean="avg(_value)",
            std_error=std_error_sql,
            freedom="count(1) - 1",
        )
    )
    return means.withColumn("t", student_critical("freedom", confidence)).select(
        *columns(by),
        "n",
        "mean",
        "std_error",
        *named_exprs(ci_low="mean - t * std_error", ci_high="mean + t * std_error"),
    )


def _poisson_lookup_table(mean: int) -> np.ndarray:
    """Build an inverse-CDF lookup table that maps a uniform 16-bit integer to a Poisson sample."""
    half_width = 10 + int(6 * math.sqrt(mean))
    outcomes = np.arange(max(mean - half_width, 0), mean + half_width, dtype=float)
    log_weights = np.cumsum(np.log(mean / np.maximum(outcomes, 1)))
    cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return np.repeat(
        outcomes,
        np.diff(np.rint(cum_weights / cum_weights[-1] * 2**16).astype(int), prepend=0),
    )


def _resample_sums(batch: pa.RecordBatch, resamples: int) -> Iterator[pa.RecordBatch]:
    """Yield the partial size and sum of every resample for each group in a batch of value counts.

    The batch is sorted by group and count, so values with the same count are sampled together in chunks.
    """
    group_ids, deviations, counts, seeds = (field.to_numpy() for field in batch.columns)
    get_poisson_table = lru_cache(64)(_poisson_lookup_table)
    for rows in np.split(
        np.arange(len(group_ids)), np.flatnonzero(np.diff(group_ids)) + 1
    ):
        sizes, sums = totals = np.zeros((2, resamples))
        split_points = (
            np.flatnonzero(
                (np.diff(counts[rows]) != 0) | (rows[1:] % _VALUES_PER_CHUNK == 0)
            )
            + 1
        )
        for chunk in np.split(rows, split_points):
            table_indices = random_streams(
                seeds[chunk].view(np.uint64), math.ceil(resamples / 4)
            ).view(np.uint16)
            weights = get_poisson_table(counts[chunk[0]]).take(
                table_indices[:, :resamples]
            )
            totals += np.stack([np.ones(len(chunk)), deviations[chunk]]) @ weights
        yield pa.record_batch(
            {
                "_group": np.full(resamples, group_ids[rows[0]]),
                "resample": np.arange(resamples),
                "size": sizes,
                "sum": sums,
            }
        )


@grouped
def bootstrap_mean_interval(
    df: DataFrame,
    name: str,
    by: Names = None,
    *,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute the percentile bootstrap confidence interval of each group's mean.

    The Poisson bootstrap gives every row a Poisson(1) weight in each resample, so the ``n`` copies of a value have a
    combined Poisson(n) weight. Weights are therefore drawn per distinct value and seeded by that value, which makes
    the result independent of partitioning.
    """
    distribution = Distribution.of_present(df, name, by)
    means = distribution.counts.df.groupBy(*columns(by)).agg(
        *named_exprs(
            n_valid="sum(n)",
            mean="if(count(1) = 1, min(value), sum(n * value) / sum(n))",
        )
    )
    groups = materialize(
        with_row_number(
            distribution.counts.reduced(means),
            [*distribution.by, "n_valid"],
            name="_group",
        )
    )
    deviations_df = lookup_join(spread(distribution.counts.df), groups, by).select(
        "_group",
        expr("value - mean"),
        "n",
        random_bits(seed, "bootstrap", *distribution.by, "value"),
    )
    partial_sums = (
        deviations_df.toDF("_group", "deviation", "n", "bits")
        .sortWithinPartitions("_group", "n")
        .mapInArrow(
            lambda batches: (
                sums for batch in batches for sums in _resample_sums(batch, resamples)
            ),
            "_group bigint, resample bigint, size double, sum double",
        )
    )
    mean_shifts = partial_sums.groupBy("_group", "resample").agg(
        expr("try_divide(sum(sum), sum(size)) AS shift")
    )
    bounds_df = mean_shifts.groupBy("_group").agg(
        percentile("shift", [(1 - confidence) / 2, (1 + confidence) / 2]).alias("ends")
    )
    return groups.df.join(bounds_df, "_group").select(
        *columns(by),
        *named_exprs(
            n="n_valid", mean="mean", ci_low="mean + ends[0]", ci_high="mean + ends[1]"
        ),
    )
