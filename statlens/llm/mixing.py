"""Upsample and downsample sources to reach their target shares of the total word count."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    when,
    xxhash64,
)

from statlens.functions.columns import column
from statlens.functions.random import uniform
from statlens.llm.tables import nest_input_columns
from statlens.llm.words import word_count
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import with_row_number
from statlens.operators.reshape import create_local_df
from statlens.operators.sizing import SizedTable, materialize

Weights = Mapping[str | None, float] | Sequence[float]


def _with_weights(sources: SizedTable, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_df(
            sources.df.sparkSession, weight_rows, "source string, weight double"
        )
        return lookup_join(sources.df, weights_df, "source", "left").fillna(
            {"weight": 0.0}
        )
    weight_array = lit([float(weight) for weight in weights])
    numbered_df = with_row_number(sources, ["source"])
    return numbered_df.withColumn(
        "weight", weight_array[((col("position") - 1) % len(weights)).cast("int")]
    ).drop("position")


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add word targets by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    weight = col("weight")
    cap = when(col("source_size") > 0, col("source_size") * max_repeats).otherwise(0)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _with_copies(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: float,
    key: str,
    text: str,
    source: str,
    seed: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not all(0 <= value < math.inf for value in [*weight_values, budget])
        or not max_repeats >= 0
    ):
        raise ValueError(
            "give at least one weight; weights and budget must be finite, and nothing may be negative"
        )
    draw = uniform(seed, "mix", key, text)
    nested_df = nest_input_columns(
        docs, source=column(source).cast("string"), size=word_count(text), draw=draw
    )
    sources = materialize(
        nested_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(_with_weights(sources, weights))
    targets = sources.reduced(
        _with_targets(sources.df, float(budget), float(max_repeats))
    )
    rates_df = lookup_join(nested_df, targets, "source").withColumn(
        "rate", expr("nvl(try_divide(target, source_size), 0)")
    )
    return rates_df.withColumn(
        "copies", expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = math.inf,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return the per-row sampling plan of :func:`mix_sources`: ``key``, size, source_size, target, rate and copies.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is capped at
    ``max_repeats`` times the source's size; the excess is redistributed by weight, and is left unused once all sources
    are capped. ``weights`` is either a mapping from source to weight, with 0 for unlisted sources, or a list that is
    cycled over the sources in code point order, nulls last.

    A source's sampling rate is its target divided by its size. Each document is emitted floor(rate) times, plus once
    more with probability equal to the fractional part, based on a hash of seed, key and text. Targets are therefore met
    in expectation, results are deterministic, and duplicate rows get the same number of copies. Null is treated as a
    separate source. Null and empty texts have size 0 and use their source's rate, which is 0 if the source has no
    words. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    plan_df = _with_copies(docs, weights, budget, max_repeats, key, text, source, seed)
    return plan_df.select(
        col("row")[key].alias(key), "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = math.inf,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 0,
    shuffle: bool = False,
) -> DataFrame:
    """Emit each row, with its columns unchanged, the number of times given by :func:`plan_mix`.

    Copies of a row are adjacent, and documents are only repartitioned if there are too many sources to broadcast.
    With ``shuffle``, all copies are instead returned in a seeded random order, suitable for training.
    """
    plan_df = _with_copies(docs, weights, budget, max_repeats, key, text, source, seed)
    copies_df = plan_df.select(
        "row", "draw", posexplode(array_repeat(lit(0), "copies"))
    )
    if shuffle:
        copies_df = copies_df.select("row", xxhash64("draw", "pos").alias("place"))
        copies_df = copies_df.repartition("place").sortWithinPartitions("place")
    return copies_df.select("row.*")
