"""Normality checks: the normal Q-Q plot and the Shapiro-Wilk test, computed without sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from statlens.functions.columns import Names, columns, named_exprs
from statlens.functions.numeric import snap_to_zero
from statlens.functions.probability import (
    normal_quantile,
    normal_tail,
    zero_small_probability,
)
from statlens.operators.distribution import Distribution
from statlens.operators.grouping import grouped
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import explode_ranges

# Polynomial coefficients of Royston's (1995) approximation, lowest power first: corrections to the two outermost
# weights in 1/sqrt(n), then the parameters of W's transformed distribution in n (n <= 11) and in ln(n) (n > 11).
_LAST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
_SECOND_LAST_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_SD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_SD_COEFFS = (-0.4803, -0.082676, 0.0030302)
# The largest sample size for which the p-value approximation was fitted.
_MAX_RELIABLE_SAMPLE_SIZE = 5000


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    return (
        "("
        + " + ".join(
            f"{coeff!r}D * pow({x}, {power})"
            for power, coeff in enumerate(coefficients)
        )
        + ")"
    )


def _normal_scores(values: Distribution, plotting_position_sql: str) -> DataFrame:
    """Return each value with its sorted ``position``, its ``deviation`` from the mean and its normal ``score``.

    ``plotting_position_sql`` gives the lower-tail probability in terms of ``depth``, the position from the nearer
    end, which makes the scores exactly symmetric. Only distinct values are sorted; they are exploded back to one row
    per observation afterwards.
    """
    cumulative_df = values.counts.reduced(values.cumulative()).df.where(
        "value IS NOT NULL"
    )
    ranked_df = explode_ranges(cumulative_df, expr("upto - n + 1"), "upto", "position")
    ranked_df = ranked_df.withColumn(
        "depth", expr("least(position, n_valid + 1 - position)")
    )
    return ranked_df.withColumn("probability", expr(plotting_position_sql)).withColumns(
        {
            "score": expr("sign(2 * position - n_valid - 1)")
            * F.abs(normal_quantile("probability")),
            "deviation": expr("if(n = n_valid, 0, value - total / n_valid)"),
        }
    )


@grouped
def qq_normal(df: DataFrame, name: str, by: Names = None) -> DataFrame:
    """Compute normal Q-Q plot points, using Filliben's plotting positions, and their least-squares line."""
    return qq_normal_of(Distribution.of_present(df, name, by))


def qq_normal_of(values: Distribution) -> DataFrame:
    """Compute :func:`qq_normal` from precomputed value counts."""
    points_df = _normal_scores(
        values,
        "if(depth = 1, -expm1(ln(0.5D) / n_valid), (depth - 0.3175D) / (n_valid + 0.365D))",
    )
    fit_df = points_df.groupBy(*columns(values.by)).agg(
        *named_exprs(
            slope="try_divide(sum(score * deviation), sum(score * score))",
            intercept="if(count(1) > 1, max(total / n_valid), NULL)",
            r="try_divide(sum(score * deviation), sqrt(sum(score * score) * sum(deviation * deviation)))",
        )
    )
    return lookup_join(points_df, fit_df, values.by).select(
        *columns(values.by),
        "position",
        *named_exprs(observed="value", theoretical="score"),
        "slope",
        "intercept",
        "r",
    )


@grouped
def normality_test(df: DataFrame, name: str, by: Names = None) -> DataFrame:
    """Compute the Shapiro-Wilk statistic ``w``, its p-value, skewness and excess kurtosis for each group."""
    return normality_test_from_counts(Distribution.of_present(df, name, by))


def normality_test_from_counts(values: Distribution) -> DataFrame:
    """Compute :func:`normality_test` from precomputed value counts."""
    # Apart from the outermost one or two pairs, the weights are proportional to the normal scores,
    # so a single aggregation yields everything needed to compute W.
    is_inner_sql = "depth > if(n_valid > 5, 2, 1)"
    stats_df = (
        _normal_scores(values, "(depth - 0.375D) / (n_valid + 0.25D)")
        .groupBy(*columns(values.by))
        .agg(
            *named_exprs(
                n="count(1)",
                m2="nullif(avg(deviation * deviation), 0)",
                m3="avg(deviation * deviation * deviation)",
                m4="avg(deviation * deviation * deviation * deviation)",
                norm="nullif(sqrt(sum(score * score)), 0)",
                inner_squares=f"sum(if({is_inner_sql}, score * score, 0))",
                inner_products=f"sum(if({is_inner_sql}, score * deviation, 0))",
                **{
                    f"score_{depth}": f"max(if(depth = {depth}, score, 0))"
                    for depth in (1, 2)
                },
                **{
                    f"range_{depth}": f"sum(if(depth = {depth}, sign(score) * deviation, 0))"
                    for depth in (1, 2)
                },
            )
        )
    )
    inv_sqrt_n_sql = "pow(n, -0.5D)"
    weights_df = stats_df.where("n > 0").withColumns(
        {
            "a1": expr(
                f"if(n = 3, sqrt(0.5D), score_1 / norm + {_polynomial_sql(_LAST_WEIGHT_COEFFS, inv_sqrt_n_sql)})"
            ),
            "a2": expr(
                f"if(n > 5, score_2 / norm + {_polynomial_sql(_SECOND_LAST_WEIGHT_COEFFS, inv_sqrt_n_sql)}, 0)"
            ),
        }
    )
    inner_term_sql = "if(n > 3, inner_products * sqrt(try_divide(1 - 2 * a1 * a1 - 2 * a2 * a2, inner_squares)), 0)"
    w_sql = f"if(n >= 3 AND m2 > 0, least(pow(a1 * range_1 + a2 * range_2 + {inner_term_sql}, 2) / (n * m2), 1), NULL)"
    log_one_minus_w_sql = "ln(1 - w + 1e-300)"
    small_n_transform_sql = (
        f"-ln({_polynomial_sql(_SMALL_N_GAMMA_COEFFS, 'n')} - {log_one_minus_w_sql})"
    )
    z_sql = f"""if(n <= 11,
        try_divide({small_n_transform_sql} - {_polynomial_sql(_SMALL_N_MEAN_COEFFS, "n")}, exp({_polynomial_sql(_SMALL_N_LOG_SD_COEFFS, "n")})),
        ({log_one_minus_w_sql} - {_polynomial_sql(_LARGE_N_MEAN_COEFFS, "ln(n)")}) / exp({_polynomial_sql(_LARGE_N_LOG_SD_COEFFS, "ln(n)")}))"""
    exact_p_value = when(
        col("n") == 3, expr("6 / pi() * (asin(sqrt(w)) - asin(sqrt(0.75D)))")
    )
    test_stats_df = weights_df.withColumn("w", expr(w_sql)).withColumn("z", expr(z_sql))
    return test_stats_df.withColumn(
        "p_value", exact_p_value.otherwise(normal_tail("z"))
    ).select(
        *columns(values.by),
        "n",
        "w",
        zero_small_probability(col("p_value")).alias("p_value"),
        expr(f"p_value IS NOT NULL AND n <= {_MAX_RELIABLE_SAMPLE_SIZE} AS p_reliable"),
        snap_to_zero(expr("try_divide(m3, pow(m2, 1.5))")).alias("skewness"),
        expr("try_divide(m4, m2 * m2) - 3 AS excess_kurtosis"),
    )
