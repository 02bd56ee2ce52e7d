"""Aggregations that give the same result in streaming and batch mode, even with late or duplicate rows.

None uses a watermark, because a watermark drops rows that arrive after its threshold. State is limited to sums,
min/max values and seen keys, and each batch is pre-aggregated so that a hot key does not overload one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, explode, struct

from statlens.functions.columns import (
    Names,
    column,
    columns,
    finite_or_null,
    named_exprs,
    names,
)
from statlens.functions.losses import binary_log_loss
from statlens.functions.patterns import find_all


def _deduplicate_by_key(events: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to one task. Deduplicating within each task
    first prevents heavily duplicated keys from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(key_codes, return_index=True)[1])

    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates([key])


def running_profile(events: DataFrame, value: str, by: Names) -> DataFrame:
    """Compute the row count, missing count, mean, min, max and sample standard deviation of a column per group."""
    return (
        events.withColumn("_value", finite_or_null(value))
        .groupBy(*columns(by))
        .agg(
            *named_exprs(
                n="count(1)",
                n_missing="count_if(_value IS NULL)",
                mean="avg(_value)",
                min="min(_value)",
                max="max(_value)",
                sd="stddev(_value) * int(min(_value) < max(_value))",
            )
        )
    )


def classifier_monitor(
    predictions: DataFrame,
    key: str,
    truth: str,
    probability: str,
    by: Names,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute confusion matrix counts, accuracy and log loss per group, after deduplicating by ``key``.

    Rows without a 0/1 label or a finite probability are counted as skipped.
    """
    scored_df = predictions.select(
        *columns([key, *names(by)]),
        binary_log_loss(truth, probability).alias("_loss"),
        column(truth).alias("_truth"),
        (finite_or_null(probability) > threshold).alias("_called"),
    )
    return (
        _deduplicate_by_key(scored_df, key)
        .groupBy(*columns(by))
        .agg(
            *named_exprs(
                n="count(1)",
                n_skipped="count_if(_loss IS NULL)",
                tp="count_if(_truth = 1 AND _called)",
                fp="count_if(_truth = 0 AND _called)",
                fn="count_if(_truth = 1 AND NOT _called)",
                tn="count_if(_truth = 0 AND NOT _called)",
                accuracy="try_divide(count_if(_truth = int(_called)), count(_loss))",
                log_loss="avg(_loss)",
            )
        )
    )


def running_match_counts(
    messages: DataFrame, key: str, text: str, pattern: str, by: Names, output: str
) -> DataFrame:
    """Count the occurrences of each pattern match per group, after deduplicating by ``key``.

    Messages without a match are filtered out first, so their keys never enter the state store.
    """
    matches_df = messages.select(
        *columns([key, *names(by)]), find_all(text, pattern).alias("_matches")
    )
    deduplicated_df = _deduplicate_by_key(
        matches_df.where(array_size("_matches") > 0), key
    )
    return (
        deduplicated_df.withColumn(output, explode("_matches"))
        .groupBy(*columns([*names(by), output]))
        .agg(count("*").alias("n"))
    )


def get_latest_records(
    events: DataFrame, key: str, time: str, tie_breaker: str
) -> DataFrame:
    """Return the latest record for each key, with the key's earliest timestamp in ``first_<time>``."""
    order_cols = [time, tie_breaker]
    row_struct = struct(
        *columns(
            [
                *order_cols,
                *[name for name in events.columns if name not in (key, *order_cols)],
            ]
        )
    )
    latest_df = events.groupBy(column(key)).agg(
        F.max(row_struct).alias("_row"), F.min(column(time)).alias(f"first_{time}")
    )
    return latest_df.select(column(key), "_row.*", column(f"first_{time}"))
