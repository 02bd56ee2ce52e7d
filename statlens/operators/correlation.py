"""Pearson correlation: significance tests for column pairs, and correlation matrices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, expr, when

from statlens.functions.columns import (
    ColumnLike,
    Names,
    columns,
    finite_or_null,
    named_exprs,
    is_finite,
    names,
    require_numeric,
)
from statlens.functions.probability import zero_small_probability, student_two_sided
from statlens.operators.grouping import grouped
from statlens.operators.passes import NumericRows
from statlens.operators.reshape import create_local_df

# Treat a correlation this close to 1 or -1 as perfect; its t-statistic would only reflect rounding error.
_PERFECT_CORRELATION_SQL = "abs(r) >= 1 - 1e-12"


def correlation_from_sums(sxy: str, sxx: str, syy: str) -> Column:
    """Compute the correlation from centred sums of squares and cross-products; null if either variable is constant."""
    ratio_sql = f"{sxy} / (sqrt({sxx}) * sqrt({syy}))"
    return expr(
        f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN greatest(least({ratio_sql}, 1), -1) END"
    )


@grouped
def pair_moments(
    df: DataFrame, x: ColumnLike, y: ColumnLike, by: Names = None, **further: str
) -> DataFrame:
    """Compute the count, means, sums of squared deviations and ``r`` over rows where both values are present.

    The sums are exactly 0 for a constant variable, with no rounding error. ``further`` holds additional SQL
    aggregates over ``x`` and ``y``.
    """
    both_finite = is_finite(x, y)
    points = df.select(
        *columns(by),
        when(both_finite, finite_or_null(x)).alias("x"),
        when(both_finite, finite_or_null(y)).alias("y"),
    )
    moments = points.groupBy(*columns(by)).agg(
        *named_exprs(
            n="count(x)",
            min_x="min(x)",
            max_x="max(x)",
            mean_x="avg(x)",
            mean_y="avg(y)",
            sxx="if(min(x) < max(x), var_pop(x) * count(x), 0)",
            syy="if(min(y) < max(y), var_pop(y) * count(x), 0)",
            sxy="if(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y) * count(x), 0)",
            **further,
        )
    )
    return moments.withColumn("r", correlation_from_sums("sxy", "sxx", "syy"))


def with_significance(df: DataFrame) -> DataFrame:
    """Add the ``t`` statistic and two-sided ``p_value``, given correlation ``r`` and sample size ``n`` columns."""
    t = expr(
        f"CASE WHEN n >= 3 AND NOT {_PERFECT_CORRELATION_SQL} THEN r * sqrt((n - 2) / (1 - r * r)) END"
    )
    p_value = when(expr(f"n >= 3 AND {_PERFECT_CORRELATION_SQL}"), 0.0).otherwise(
        student_two_sided("t", "_freedom")
    )
    result_df = df.withColumns({"t": t, "_freedom": expr("n - 2")}).withColumn(
        "p_value", p_value
    )
    return result_df.withColumn(
        "p_value", zero_small_probability(F.col("p_value"))
    ).drop("_freedom")


@grouped
def pearson_test(
    df: DataFrame, x: str, y: str, by: Names = None, confidence: float = 0.95
) -> DataFrame:
    """Compute the Pearson correlation with its t-test, Fisher confidence interval and Cohen's effect size label."""
    require_numeric(df, x, y)
    half_width = f"{NormalDist().inv_cdf((1 + confidence) / 2)!r}D / sqrt(n - 3)"
    return with_significance(pair_moments(df.where(is_finite(x, y)), x, y, by)).select(
        *columns(by),
        "n",
        "r",
        "t",
        "p_value",
        *named_exprs(
            ci_low=f"CASE WHEN n >= 4 AND NOT {_PERFECT_CORRELATION_SQL} THEN tanh(atanh(r) - {half_width}) END",
            ci_high=f"CASE WHEN n >= 4 AND NOT {_PERFECT_CORRELATION_SQL} THEN tanh(atanh(r) + {half_width}) END",
            effect="""CASE WHEN round(abs(r), 12) >= 0.5 THEN 'strong' WHEN round(abs(r), 12) >= 0.3 THEN 'medium'
                           WHEN round(abs(r), 12) >= 0.1 THEN 'weak' WHEN r IS NOT NULL THEN 'none' END""",
        ),
    )


class _PairwiseMoments(NamedTuple):
    """Moment matrices where entry ``[i, j]`` describes variable i over the rows in which j is also present."""

    n: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> _PairwiseMoments:
        present = ~np.isnan(block)
        mask = present.astype(float)
        block_means = np.nansum(block, axis=1, keepdims=True) / np.maximum(
            mask.sum(axis=1, keepdims=True), 1
        )
        centred = np.where(present, block - block_means, 0)
        n, sums = mask @ mask.T, centred @ mask.T
        offsets = sums / np.maximum(n, 1)
        filtered_blocks = [
            block if var_mask.all() else np.compress(var_mask, block, axis=1)
            for var_mask in present
        ]
        lows = np.array(
            [np.fmin.reduce(rows, axis=1, initial=np.inf) for rows in filtered_blocks]
        ).T
        highs = np.array(
            [np.fmax.reduce(rows, axis=1, initial=-np.inf) for rows in filtered_blocks]
        ).T
        squares = np.square(centred) @ mask.T - sums * offsets
        products = centred @ centred.T - sums * offsets.T
        return cls(n, block_means + offsets, squares, products, lows, highs)

    def merged(self, other: _PairwiseMoments) -> _PairwiseMoments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        n = self.n + other.n
        delta = other.means - self.means
        weight = other.n / np.maximum(n, 1)
        return _PairwiseMoments(
            n,
            self.means + weight * delta,
            self.squares + other.squares + self.n * weight * delta * delta,
            self.products + other.products + self.n * weight * delta * delta.T,
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
        )

    def figures(self, i: int, j: int) -> tuple[int, float | None, float | None]:
        """Return the count, sample covariance and correlation of variables ``i`` and ``j``."""
        i, j, n = min(i, j), max(i, j), int(self.n[i, j])
        if self.lows[i, j] >= self.highs[i, j] or self.lows[j, i] >= self.highs[j, i]:
            return n, 0.0 if n > 1 else None, None
        r = (
            1.0
            if i == j
            else self.products[i, j]
            / np.sqrt(self.squares[i, j])
            / np.sqrt(self.squares[j, i])
        )
        return n, float(self.products[i, j]) / (n - 1), float(np.clip(r, -1, 1))


def _compute_pairwise_moments(
    df: DataFrame, cols: Sequence[str], deletions: Sequence[str]
) -> list[_PairwiseMoments]:
    """Compute the moments of all column pairs in one scan, for each deletion method.

    Uses NumPy because SQL aggregates for even a few dozen pairs exceed Spark's code generation limits.
    """
    if len(cols) < 2:
        raise ValueError("a correlation matrix needs at least two columns")
    if set(deletions) - {"pairwise", "listwise"}:
        raise ValueError("deletion must be 'pairwise' or 'listwise'")
    require_numeric(df, *cols)

    def summarise_block(block: np.ndarray) -> np.ndarray:
        blocks = {
            "pairwise": block,
            "listwise": np.compress(~np.isnan(block).any(axis=0), block, axis=1),
        }
        return np.array(
            [_PairwiseMoments.of(blocks[deletion]) for deletion in deletions]
        )

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.array(
            [
                _PairwiseMoments(*lhs).merged(_PairwiseMoments(*rhs))
                for lhs, rhs in zip(left, right)
            ]
        )

    result = NumericRows.of(df, [finite_or_null(name) for name in cols]).summarise(
        summarise_block, merge
    )
    return [
        _PairwiseMoments(*fields)
        for fields in (
            summarise_block(np.empty((len(cols), 0))) if result is None else result
        )
    ]


def correlation_matrix(
    df: DataFrame, cols: Sequence[str], deletion: Names = "pairwise"
) -> DataFrame:
    """Return the sample covariance and correlation of every ordered pair of columns, in long format.

    ``deletion`` is 'pairwise', 'listwise' or a list of both.
    """
    rows = [
        (method, cols[i], cols[j], *moments.figures(i, j))
        for method, moments in zip(
            names(deletion), _compute_pairwise_moments(df, cols, names(deletion))
        )
        for i, j in product(range(len(cols)), repeat=2)
    ]
    schema = "deletion string, var_a string, var_b string, n bigint, covariance double, r double"
    return create_local_df(df.sparkSession, rows, schema)


def _build_lower_triangle(
    df: DataFrame, cols: Sequence[str], moments: _PairwiseMoments, order: Sequence[int]
) -> DataFrame:
    rows = [
        (cols[row], cols[col], row_pos, col_pos, *moments.figures(row, col))
        for (col_pos, col), (row_pos, row) in combinations(enumerate(order, start=1), 2)
    ]
    schema = "row_var string, col_var string, row_pos int, col_pos int, n bigint, covariance double, r double"
    return create_local_df(df.sparkSession, rows, schema).drop("covariance")


def target_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the lower triangle of the correlation matrix over complete rows, with p-values and significance stars.

    The first column is the target; the others are sorted by descending signed correlation with it.
    """
    (moments,) = _compute_pairwise_moments(df, cols, ["listwise"])

    def sort_key(index: int) -> tuple:
        r = moments.figures(0, index)[2]
        return r is None, -(r or 0), cols[index]

    triangle = _build_lower_triangle(
        df, cols, moments, [0, *sorted(range(1, len(cols)), key=sort_key)]
    )
    stars_sql = "repeat('*', coalesce(int(p_value < 0.05) + int(p_value < 0.01) + int(p_value < 0.001), 0))"
    return with_significance(triangle).withColumn("stars", expr(stars_sql)).drop("t")


def clustered_correlations(
    df: DataFrame, cols: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Return the rounded lower triangle, ordered by the leading eigenvector so that related columns are adjacent.

    Only complete rows are used, and columns that are constant over those rows are excluded.
    """
    (moments,) = _compute_pairwise_moments(df, cols, ["listwise"])
    order = [
        index
        for index in range(len(cols))
        if moments.figures(index, index)[2] is not None
    ]
    if order:
        eigenvector = np.linalg.eigh(
            [[moments.figures(i, j)[2] for j in order] for i in order]
        ).eigenvectors[:, -1]
        loadings = dict(
            zip(order, np.round(eigenvector * np.sign(max(eigenvector, key=abs)), 12))
        )
        order.sort(key=lambda index: (-loadings[index], cols[index]))
    return (
        _build_lower_triangle(df, cols, moments, order)
        .withColumn("r", bround("r", decimals))
        .drop("n")
    )
