"""Gaussian kernel density estimation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from statlens.functions.columns import Names, columns, named_exprs
from statlens.functions.numeric import grid_point
from statlens.functions.random import normal_density
from statlens.operators.distribution import Distribution
from statlens.operators.grouping import grouped
from statlens.operators.joins import null_safe_join, lookup_join
from statlens.operators.sizing import materialize

_CELLS_PER_BANDWIDTH = 32
# Beyond this many bandwidths from its centre, a kernel is below 1e-14 of its peak.
_KERNEL_CUTOFF = 8
_BANDWIDTH_RULES = {
    "silverman": "0.9D * if(q3 > q1, least(sd, (q3 - q1) / 1.34D), sd) * pow(n, -0.2D)",
    "scott": "sd * pow(n, -0.2D)",
}


@grouped
def kernel_density(
    df: DataFrame,
    name: str,
    by: Names = None,
    points: int = 512,
    rule: str = "silverman",
    margin: float = 0.0,
) -> DataFrame:
    """Estimate each group's density on a uniform grid over its range, padded by ``margin`` bandwidths at each end.

    ``rule`` selects the bandwidth: 'silverman' or 'scott'.

    Values are first aggregated into bins much narrower than the bandwidth, and each bin contributes only to the grid
    points within the kernel cutoff. No values are sampled out, the error stays below 0.02% of the peak, and the work
    per group is bounded by the grid size rather than the row count. Groups with fewer than two distinct values are
    omitted.
    """
    if rule not in _BANDWIDTH_RULES:
        raise ValueError(f"rule must be one of {', '.join(_BANDWIDTH_RULES)}")
    distribution = Distribution.of_present(df, name, by)
    group_cols = columns(by)
    steps = points - 1
    stats_df = (
        distribution.summary()
        .where("n_distinct > 1")
        .withColumn("bandwidth", expr(_BANDWIDTH_RULES[rule]))
    )
    bounds = named_exprs(
        min=f"min - {margin!r}D * bandwidth", max=f"max + {margin!r}D * bandwidth"
    )
    kde_params = materialize(
        stats_df.select(*group_cols, "n_valid", *bounds, "bandwidth")
    )
    x = grid_point("min", "max", "point_no", steps)

    bin_index = expr(f"rint((value - min) / bandwidth * {_CELLS_PER_BANDWIDTH})")
    binned = lookup_join(distribution.counts.df, kde_params, by).groupBy(
        *columns(kde_params.df.columns), bin_index
    )
    binned = binned.agg(*named_exprs(mass="sum(n)", centre="sum(n * value) / sum(n)"))
    first_point = f"floor(greatest((centre - {_KERNEL_CUTOFF} * bandwidth - min) / (max - min), 0) * {steps})"
    last_point = f"ceil(least((centre + {_KERNEL_CUTOFF} * bandwidth - min) / (max - min), 1) * {steps})"
    exploded_df = binned.withColumn(
        "point_no", expr(f"explode(sequence(int({first_point}), int({last_point})))")
    )
    contribution = expr("mass / n_valid") * normal_density(
        x, col("centre"), col("bandwidth")
    )
    density_df = exploded_df.groupBy(*group_cols, "point_no").agg(
        F.sum(contribution).alias("density")
    )

    grid_df = kde_params.df.withColumn(
        "point_no", expr(f"explode(sequence(0, {steps}))")
    )
    return null_safe_join(
        grid_df, density_df, [*distribution.by, "point_no"], "left"
    ).select(
        *group_cols,
        "point_no",
        x.alias("x"),
        *named_exprs(
            n="n_valid", bandwidth="bandwidth", density="coalesce(density, 0)"
        ),
    )
