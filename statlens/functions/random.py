"""Deterministic random values derived from a seed and a row key.

Unlike ``rand()``, hashing the key gives each row the same value regardless of row order, partitioning or task
retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    floor,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from statlens.functions.columns import ColumnLike, column


def random_bits(seed: int, stream: str, *key_cols: ColumnLike) -> Column:
    """Return 64 pseudorandom bits per key. Different stream names give independent draws for the same seed."""
    return xxhash64(lit(f"{seed}/{stream}"), *map(column, key_cols))


def uniform(seed: int, stream: str, *key_cols: ColumnLike) -> Column:
    """Return a uniform draw from the open interval (0, 1)."""
    return (shiftrightunsigned(random_bits(seed, stream, *key_cols), 12) + 0.5) / float(
        2**52
    )


def integer_between(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer from ``low`` to ``high`` inclusive."""
    return floor(draw * (high - low + 1)) + low


def weighted_choice(draw: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """Map a uniform draw to one of ``values``, with probabilities proportional to ``weights``."""
    if len(values) != len(weights) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            "every value needs a non-negative weight, and not all may be 0"
        )
    cdf = [
        cumulative_weight / sum(weights) for cumulative_weight in accumulate(weights)
    ]
    return coalesce(
        *[when(draw < threshold, value) for value, threshold in zip(values[:-1], cdf)],
        lit(values[-1]),
    )


def normal_density(
    x: ColumnLike, mean: float | Column = 0.0, sd: float | Column = 1.0
) -> Column:
    """Return the normal probability density at ``x``."""
    z = (column(x) - mean) / sd
    return exp(z * z * -0.5) / (sd * math.sqrt(2 * math.pi))


def lognormal_density(x: ColumnLike, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Return the log-normal probability density at ``x``."""
    x = column(x)
    return when(x > 0, normal_density(log(x), mean, sd) / x).when(x <= 0, 0.0)
