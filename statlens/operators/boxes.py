"""Box plot statistics. Fences lie 1.5 IQR outside the quartiles; whiskers end at observed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from statlens.functions.columns import (
    Names,
    column,
    columns,
    named_exprs,
    is_finite,
    require_categorical,
)
from statlens.operators.distribution import Distribution
from statlens.operators.grouping import grouped
from statlens.operators.joins import lookup_join
from statlens.operators.levels import level_code, warn_levels_truncated
from statlens.operators.ordering import with_row_number
from statlens.operators.profile import fences
from statlens.operators.sizing import materialize, with_totals

_BOX_STAT_COLUMNS = ["n_valid", "mean", "q1", "median", "q3", "fence_low", "fence_high"]


def _compute_box_stats(distribution: Distribution) -> DataFrame:
    quartiles_df = (
        distribution.summary()
        .withColumns(fences())
        .select(*columns(distribution.by), *_BOX_STAT_COLUMNS)
    )
    joined_df = lookup_join(
        distribution.counts.df,
        distribution.counts.reduced(quartiles_df),
        distribution.by,
    )
    stats_df = joined_df.groupBy(*columns(distribution.by), *_BOX_STAT_COLUMNS).agg(
        *named_exprs(
            whisker_low="min(if(value >= fence_low, value, NULL))",
            whisker_high="max(if(value <= fence_high, value, NULL))",
            n_outliers="sum(if(value < fence_low OR value > fence_high, n, 0))",
        )
    )
    return stats_df.withColumnRenamed("n_valid", "n")


@grouped
def box_stats(df: DataFrame, name: str, by: Names = None) -> DataFrame:
    """Return the count, mean, exact quartiles, fences, whiskers and outlier count for each group that has values."""
    return _compute_box_stats(Distribution.of_present(df, name, by))


def box_outliers(df: DataFrame, name: str, by: Names = None) -> DataFrame:
    """Return the rows strictly outside their group's fences, with both fences and a ``side`` column."""
    distribution = Distribution.of_present(df, name, by)
    fences_df = (
        distribution.summary()
        .withColumns(fences())
        .select(*columns(by), "fence_low", "fence_high")
    )
    side = when(column(name) < col("fence_low"), "low").when(
        column(name) > col("fence_high"), "high"
    )
    joined_df = lookup_join(
        df.where(is_finite(name)), distribution.counts.reduced(fences_df), by
    )
    return joined_df.withColumn("side", side).where("side IS NOT NULL")


@grouped
def box_by_group(df: DataFrame, name: str, by: Names) -> DataFrame:
    """Return box statistics per group, numbered from 1 by ascending median, plus an overall row at position 0."""
    distribution = Distribution.of_present(df, name, by)
    groups_df = with_row_number(
        distribution.counts.reduced(_compute_box_stats(distribution)),
        ["median", *distribution.by],
    )
    overall_df = _compute_box_stats(distribution.pooled()).withColumn(
        "position", lit(0)
    )
    return groups_df.unionByName(overall_df, allowMissingColumns=True).withColumn(
        "position", col("position").cast("int")
    )


def box_extreme_groups(
    df: DataFrame, name: str, by: str, levels: Sequence | None = None, each_end: int = 5
) -> DataFrame:
    """Return box statistics for the first and last ``each_end`` groups, ordered by ascending mean or by ``levels``.

    ``overall_mean`` covers all values, including those with a null group key and those in omitted groups.
    """
    require_categorical(df, by)
    distribution = Distribution.of_present(df, name, by)
    order_key = col("mean") if levels is None else level_code(by, levels)
    groups = materialize(
        _compute_box_stats(distribution)
        .withColumn("_place", order_key)
        .where(column(by).isNotNull() & order_key.isNotNull())
    )
    if groups.rows > 2 * each_end:
        warn_levels_truncated(by, 2 * each_end)
    extremes_df = with_row_number(groups, ["_place", by]).where(
        f"position <= {each_end} OR position > {groups.rows - each_end}"
    )
    extremes_df = extremes_df.withColumns(
        {"position": col("position").cast("int"), "n_groups": lit(groups.rows)}
    )
    return with_totals(
        extremes_df.drop("_place"),
        distribution.counts.df.selectExpr("sum(n * value) / sum(n) AS overall_mean"),
    )
