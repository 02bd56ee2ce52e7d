"""Aggregation passes over a cached numeric table, the building block of every iterative model fit.

In each pass, every task reduces its partition to a small summary with NumPy, and the summaries are merged by tree
aggregation. One pass can serve many models at once, so a model search needs only as many scans as its slowest fit,
rather than the total across all fits.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from statlens.functions.columns import ColumnLike, column
from statlens.operators.sizing import spread

Summary = TypeVar("Summary")


def add(left, right):
    """Add two summaries element-wise. They may be numbers, arrays, or nested lists and tuples of them."""
    return (
        [add(a, b) for a, b in zip(left, right, strict=True)]
        if isinstance(left, (list, tuple))
        else left + right
    )


def batch_to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert Arrow data to a matrix with one row per column, so that each variable is contiguous in memory."""
    return np.array(
        [values.to_numpy(zero_copy_only=False) for values in batch.columns], dtype=float
    )


def _select_as_doubles(df: DataFrame, cols: Sequence[ColumnLike]) -> DataFrame:
    return df.select(
        *[
            column(col).cast("double").alias(f"v{index}")
            for index, col in enumerate(cols)
        ]
    )


def _merge_partition_summaries(
    summaries: Iterator, merge_fn: Callable
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's summaries into a single pickled row. Yields nothing for an empty partition."""
    if (first := next(summaries, None)) is not None:
        yield pa.record_batch(
            {"summary": [pickle.dumps(reduce(merge_fn, summaries, first))]}
        )


@dataclass(frozen=True)
class NumericRows:
    """A DataFrame of double columns that is aggregated in one or more passes."""

    df: DataFrame
    partitions: int
    fan_in: int = 64  # number of summaries merged by one task, or by the driver

    @classmethod
    def of(cls, df: DataFrame, cols: Sequence[ColumnLike]) -> NumericRows:
        """Select the given columns without caching, for a single pass."""
        return cls(_select_as_doubles(df, cols), df.rdd.getNumPartitions())

    @classmethod
    @contextmanager
    def cached(
        cls, df: DataFrame, cols: Sequence[ColumnLike], clustered: bool = False
    ) -> Iterator[NumericRows]:
        """Cache the given columns on the executors for the duration of a ``with`` block.

        Lost partitions are recomputed. If ``clustered`` is set, each partition is sorted by the first column, so
        passes that filter on it can skip non-matching cached batches.
        """
        cached_df = _select_as_doubles(spread(df), cols)
        cached_df = (
            cached_df.sortWithinPartitions("v0") if clustered else cached_df
        ).persist()
        try:
            yield cls(
                cached_df,
                max(
                    df.rdd.getNumPartitions(),
                    df.sparkSession.sparkContext.defaultParallelism,
                ),
            )
        finally:
            cached_df.unpersist()

    def where(self, condition: Column | str) -> NumericRows:
        """Filter rows by ``condition``. The columns are named ``v0``, ``v1`` and so on."""
        return replace(self, df=self.df.where(condition))

    def summarise(
        self,
        summary_fn: Callable[[np.ndarray], Summary],
        merge_fn: Callable[[Summary, Summary], Summary] = add,
    ) -> Summary | None:
        """Apply ``summary_fn`` to each batch and merge the results. Returns ``None`` if there are no rows.

        Each batch is passed as a matrix with one row per column. Summaries must consist of numbers, arrays, lists
        and tuples.
        """
        partial_df = self.df.mapInArrow(
            lambda batches: _merge_partition_summaries(
                (summary_fn(batch_to_matrix(batch)) for batch in batches), merge_fn
            ),
            "summary binary",
        )
        num_partitions = self.partitions
        while num_partitions > self.fan_in:
            num_partitions = math.ceil(num_partitions / self.fan_in)
            partial_df = partial_df.repartition(num_partitions).mapInArrow(
                lambda batches: _merge_partition_summaries(
                    (pickle.loads(v.as_py()) for batch in batches for v in batch[0]),
                    merge_fn,
                ),
                "summary binary",
            )
        summaries = [pickle.loads(row["summary"]) for row in partial_df.collect()]
        return reduce(merge_fn, summaries) if summaries else None
