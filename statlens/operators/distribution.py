"""The exact distribution of a numeric column, stored as value counts.

Spark's exact ``percentile`` and ``mode`` hold all distinct values of a group in one buffer. Counting values first
reduces the shuffle to the distinct values, and an ordered scan over the counts then finds any quantile without
moving a whole group into one partition.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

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
from statlens.operators.ordering import group_sum, with_window_measures, running_sum
from statlens.operators.sizing import SizedTable, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _quantile_sql(probability: float | Fraction) -> str:
    """Build SQL for a quantile, linearly interpolated at position 1 + p(n - 1). The position uses integer arithmetic."""
    if not 0 <= probability <= 1:
        raise ValueError(f"{probability} is not a probability")
    numerator, denominator = (
        Fraction(probability).limit_denominator(100_000).as_integer_ratio()
    )
    position = f"(n_valid - 1) * {numerator}"
    lower = f"min(if(upto > {position} div {denominator}, value, NULL))"
    upper = f"min(if(upto > {position} div {denominator} + 1, value, NULL))"
    return f"{lower} + coalesce({upper} - {lower}, 0) * max({position} % {denominator}) / {denominator}"


def _moment_sql(power: int) -> str:
    return f"(sum(n * pow(value - total / n_valid, {power})) / max(n_valid))"


@dataclass(frozen=True)
class Distribution:
    """Value counts as rows of ``(*by, value, n)``. The row with a null value counts the group's missing values."""

    counts: SizedTable
    by: list[str]

    @classmethod
    def of(cls, df: DataFrame, value: ColumnLike, by: Names = None) -> Distribution:
        """Count the values of a column in one scan. Null, NaN and infinite values are treated as missing."""
        counts = df.groupBy(*columns(by), finite_or_null(value).alias("value")).agg(
            count("*").alias("n")
        )
        return cls(materialize(counts), names(by))

    @classmethod
    def of_present(cls, df: DataFrame, name: str, by: Names = None) -> Distribution:
        """Count only the finite values of a numeric column. Groups with no finite values are omitted."""
        require_numeric(df, name)
        return cls.of(df.where(is_finite(name)), name, by)

    def pooled(self) -> Distribution:
        """Merge all groups into one distribution without rescanning the source table."""
        return Distribution(
            self.counts.reduced(
                self.counts.df.groupBy("value").agg(F.sum("n").alias("n"))
            ),
            [],
        )

    def cumulative(self) -> DataFrame:
        """Return the counts with the inclusive cumulative count ``upto`` and the group's ``n_valid`` and ``total``."""
        valid_count = expr("if(value IS NULL, NULL, n)")
        measures = {
            "upto": running_sum(valid_count),
            "n_valid": group_sum(valid_count),
            "total": group_sum(expr("n * value")),
        }
        return with_window_measures(self.counts, ["value"], self.by, **measures)

    def summary(
        self, quantiles: Mapping[str, float | Fraction] = QUARTILES
    ) -> DataFrame:
        """Return one row per group with counts, location, spread, shape and the named quantiles.

        ``mode`` is the smallest of the most frequent values. ``skewness`` and ``kurtosis`` are the moment ratios
        m3/m2^1.5 and m4/m2^2, null for constant values. Spark prunes any aggregates the caller does not select.
        """
        non_constant = "min(value) < max(value)"
        variance = f"CASE WHEN {non_constant} THEN {_moment_sql(2)} WHEN count(value) > 0 THEN 0 END"
        agg_exprs = named_exprs(
            n="coalesce(sum(n), 0)",
            n_valid="coalesce(max(n_valid), 0)",
            n_missing="coalesce(sum(if(value IS NULL, n, 0)), 0)",
            n_distinct="count(value)",
            total="max(total)",
            mode="min(if(value IS NULL, NULL, struct(-n, value))).value",
            mean=f"if({non_constant}, max(total / n_valid), min(value))",
            min="min(value)",
            max="max(value)",
            sd=f"sqrt(try_divide({variance} * max(n_valid), max(n_valid) - 1))",
            sd_population=f"sqrt({variance})",
            skewness=f"if({non_constant}, try_divide({_moment_sql(3)}, pow({_moment_sql(2)}, 1.5)), NULL)",
            kurtosis=f"if({non_constant}, try_divide({_moment_sql(4)}, pow({_moment_sql(2)}, 2)), NULL)",
            **{
                name: _quantile_sql(probability)
                for name, probability in quantiles.items()
            },
        )
        return self.cumulative().groupBy(*columns(self.by)).agg(*agg_exprs)
