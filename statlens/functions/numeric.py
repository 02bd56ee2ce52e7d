"""Numeric expressions whose semantics differ from Spark's built-ins: clipping, binning, skewness and kurtosis."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, least, lit, sqrt, when

from statlens.functions.columns import ColumnLike, column

# Sums and moments below this magnitude are treated as floating-point error around an exact 0.
ZERO_TOLERANCE = 1e-9


def added(terms: Iterable[Column]) -> Column:
    """Sum any number of expressions, using a balanced tree to limit expression depth."""
    terms = list(terms)
    if len(terms) <= 2:
        return reduce(operator.add, terms or [lit(0)])
    return added(terms[: len(terms) // 2]) + added(terms[len(terms) // 2 :])


def weighted_sum(
    values: Sequence[ColumnLike], weights: Sequence[float], bias: float = 0.0
) -> Column:
    """Return the dot product of ``values`` and ``weights``, plus ``bias``."""
    return added(
        column(value) * float(weight)
        for value, weight in zip(values, weights, strict=True)
    ) + float(bias)


def clip(value: ColumnLike, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Nulls are preserved, which ``least`` and ``greatest`` alone would not do."""
    value = column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: ColumnLike) -> Column:
    """Replace values whose magnitude is below ``ZERO_TOLERANCE`` with exactly 0."""
    value = column(value)
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def logistic(value: ColumnLike) -> Column:
    """Apply the logistic (sigmoid) function. Returns exactly 0 if the exponential overflows."""
    return 1.0 / (exp(-column(value)) + 1.0)


def sign_label(value: ColumnLike, positive: str, negative: str, zero: str) -> Column:
    """Return one of three labels based on the sign of a value. Nulls are preserved."""
    value = column(value)
    return when(value > 0, positive).when(value < 0, negative).when(value == 0, zero)


def band_code(
    value: ColumnLike, edges: Sequence[float], closed: str = "right"
) -> Column:
    """Return the 1-based bin index of a value. With ``closed='right'``, an edge belongs to the bin below it."""
    if closed not in ("left", "right"):
        raise ValueError("closed must be 'left' or 'right'")
    value = column(value)
    edge_indicators = [
        (value > edge if closed == "right" else value >= edge).cast("int")
        for edge in edges
    ]
    return when(value.isNotNull(), added(edge_indicators) + 1)


def equal_width_bin(
    value: ColumnLike, low: ColumnLike, high: ColumnLike, bins: int | Column
) -> Column:
    """Return the 0-based index of a value's left-closed bin. The last bin includes ``high``; an empty range gives 0."""
    value = column(value)
    low = column(low)
    high = column(high)
    bin_index = least(floor((value - low) * bins / (high - low)), lit(bins - 1))
    return when(value.isNotNull(), when(high > low, bin_index).otherwise(0)).cast("int")


def grid_point(
    low: ColumnLike, high: ColumnLike, index: ColumnLike, steps: int | Column
) -> Column:
    """Return point ``index`` of a range divided into equal steps, for use as a bin edge or grid point."""
    low = column(low)
    high = column(high)
    index = column(index)
    return when(index == steps, high).otherwise(low + index * (high - low) / steps)


def convert_skewness(convention: str, moment: ColumnLike, n: ColumnLike) -> Column:
    """Convert the moment skewness m3/m2^1.5 to 'moment' (unchanged), 'adjusted' (for bias) or 'sample' (sample sd)."""
    g, n = column(moment), column(n).cast("double")
    if convention == "moment":
        return g
    if convention == "adjusted":
        return when(n >= 3, g * sqrt(n * (n - 1)) / (n - 2))
    if convention == "sample":
        return when(n >= 1, g * F.pow((n - 1) / n, 1.5))
    raise ValueError(f"unknown convention {convention!r}")


def convert_excess_kurtosis(
    convention: str, moment: ColumnLike, n: ColumnLike
) -> Column:
    """Convert the moment kurtosis m4/m2^2 to excess kurtosis, using the conventions of :func:`convert_skewness`."""
    k, n = column(moment), column(n).cast("double")
    if convention == "moment":
        return k - 3
    if convention == "adjusted":
        return when(n >= 4, ((n + 1) * (k - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)))
    if convention == "sample":
        return when(n >= 1, k * F.pow((n - 1) / n, 2) - 3)
    raise ValueError(f"unknown convention {convention!r}")
