"""Row-wise statistics across columns or vector elements. These operations do not shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    expr,
    sqrt,
    try_divide,
    when,
)

from statlens.functions import arrays
from statlens.functions.columns import (
    Names,
    column,
    columns,
    finite_or_null,
    named_exprs,
    is_finite,
    names,
    require_numeric,
)
from statlens.functions.numeric import (
    snap_to_zero,
    convert_excess_kurtosis,
    convert_skewness,
)
from statlens.operators.distribution import QUARTILES


def rowwise_stats(df: DataFrame, value_cols: Names, id_cols: Names = None) -> DataFrame:
    """Compute count, sum, range, mean, quartiles, sample sd and bias-adjusted shape of each row's finite values."""
    require_numeric(df, *names(value_cols))
    temp_cols = [f"_cell_{index}" for index in range(len(names(value_cols)))]

    def quantile_sql(probability: float) -> str:
        # Nulls sort first, so the non-null values are the last n elements.
        position = f"({len(temp_cols)} - n + (n - 1) * {probability!r}D)"
        lower = f"get(sorted, int(floor({position})))"
        upper = f"get(sorted, int(ceil({position})))"
        return f"{lower} + ({upper} - {lower}) * ({position} % 1)"

    def moment_sql(power: int) -> str:
        terms = " + ".join(
            f"coalesce(pow({temp_col} - mean, {power}), 0)" for temp_col in temp_cols
        )
        return f"if(min < max, ({terms}) / n, 0)"

    base_exprs = named_exprs(
        n=" + ".join(f"int({temp_col} IS NOT NULL)" for temp_col in temp_cols),
        total=" + ".join(f"coalesce({temp_col}, 0)" for temp_col in temp_cols),
        sorted=f"sort_array(array({', '.join(temp_cols)}))",
    )
    moments_df = (
        df.withColumns(
            {
                temp_col: finite_or_null(name)
                for temp_col, name in zip(temp_cols, names(value_cols))
            }
        )
        .select(*columns(id_cols), *temp_cols, *base_exprs)
        .select(
            "*",
            *named_exprs(
                min="array_min(sorted)",
                max="array_max(sorted)",
                mean="try_divide(total, n)",
            ),
        )
        .select("*", *named_exprs(m2=moment_sql(2), m3=moment_sql(3), m4=moment_sql(4)))
    )
    skewness = convert_skewness("adjusted", expr("try_divide(m3, pow(m2, 1.5))"), "n")
    kurtosis = convert_excess_kurtosis("adjusted", expr("try_divide(m4, m2 * m2)"), "n")
    return moments_df.select(
        *columns(id_cols),
        *"n total min max mean".split(),
        *named_exprs(
            **{
                name: quantile_sql(probability)
                for name, probability in QUARTILES.items()
            }
        ),
        expr("if(n > 1, sqrt(m2 * n / (n - 1)), NULL) AS sd"),
        when(expr("n >= 3 AND min = max"), 0.0)
        .otherwise(snap_to_zero(skewness))
        .alias("skewness"),
        when(expr("n >= 4 AND min = max"), 0.0)
        .otherwise(snap_to_zero(kurtosis))
        .alias("kurtosis"),
    )


def with_vector_stats(df: DataFrame, vector: str) -> DataFrame:
    """Add ``mean``, ``min``, ``max`` and the population ``sd`` of each vector's finite elements."""
    finite_df = df.withColumn(
        "_values",
        F.filter(
            column(vector).cast("array<double>"), lambda element: is_finite(element)
        ),
    )
    size = array_size("_values")
    stats_df = finite_df.withColumns(
        {
            "mean": try_divide(arrays.total("_values"), size),
            "min": array_min("_values"),
            "max": array_max("_values"),
        }
    )
    sum_of_squares = arrays.total(
        "_values", lambda element: F.pow(element - col("mean"), 2)
    )
    return stats_df.withColumn("sd", sqrt(try_divide(sum_of_squares, size))).drop(
        "_values"
    )
