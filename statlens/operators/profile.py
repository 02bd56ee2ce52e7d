"""Column profiling: summary statistics for numeric columns and frequency counts for categorical columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DecimalType, IntegralType, LongType, MapType

from statlens.functions.columns import (
    Names,
    column,
    columns,
    finite_or_null,
    named_exprs,
    is_numeric,
    names,
    require_numeric,
)
from statlens.functions.numeric import (
    snap_to_zero,
    convert_excess_kurtosis,
    sign_label,
    convert_skewness,
)
from statlens.operators.distribution import QUARTILES, Distribution
from statlens.operators.grouping import grouped
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import Descending, top_k_per_group
from statlens.operators.reshape import (
    unpivot_as_strings,
    create_local_df,
    unpivot_numeric,
    stack_rows,
)
from statlens.operators.sizing import materialize


def fences() -> dict[str, Column]:
    """Return expressions for the IQR and Tukey's outlier fences, based on the ``q1`` and ``q3`` columns."""
    return {
        "iqr": expr("q3 - q1"),
        "fence_low": expr("q1 - 1.5D * (q3 - q1)"),
        "fence_high": expr("q3 + 1.5D * (q3 - q1)"),
    }


def _loses_precision_as_double(df: DataFrame, name: str) -> bool:
    """Return whether casting the column to double can map distinct values to the same value."""
    data_type = df.schema[name].dataType
    return isinstance(data_type, LongType) or (
        isinstance(data_type, DecimalType) and data_type.precision > 15
    )


def _exact_modes(df: DataFrame, name: str, by: Names = None) -> DataFrame:
    """Compute ``n_distinct`` and the smallest ``mode`` per group, using the column's original data type."""
    counts = df.groupBy(*columns(by), column(name).alias("value")).count()
    mode_sql = "min(if(value IS NULL, NULL, struct(-count, value))).value"
    return counts.groupBy(*columns(by)).agg(
        *named_exprs(n_distinct="count(value)", mode=mode_sql)
    )


def profile(
    df: DataFrame,
    name: str,
    by: Names = None,
    *,
    overall: bool = False,
    top_n: int | None = None,
    percent: bool = True,
) -> DataFrame:
    """Profile one column as numeric or categorical depending on its data type, optionally per group."""
    if is_numeric(df, name):
        return profile_numeric(df, name, by, overall=overall)
    return profile_categorical(df, name, by, top_n=top_n, percent=percent)


@grouped
def profile_numeric(
    df: DataFrame, name: str, by: Names = None, *, overall: bool = False
) -> DataFrame:
    """Compute exact counts, mode, mean, dispersion, quartiles, fences, skewness and kurtosis of a numeric column.

    If ``overall`` is set, add a row that aggregates all groups, flagged by ``is_overall``.
    """
    require_numeric(df, name)

    def summarize(dist: Distribution) -> DataFrame:
        if not _loses_precision_as_double(df, name):
            return dist.summary()
        return lookup_join(
            dist.summary().drop("n_distinct", "mode"),
            _exact_modes(df, name, dist.by),
            dist.by,
        )

    distribution = Distribution.of(df, name, by)
    summary = summarize(distribution)
    if overall:
        overall_df = summarize(distribution.pooled()).withColumn(
            "is_overall", lit(True)
        )
        summary = summary.withColumn("is_overall", lit(False)).unionByName(
            overall_df, allowMissingColumns=True
        )
    return summary.withColumns(
        {**fences(), "skewness": snap_to_zero("skewness")}
    ).select(
        *(["is_overall"] if overall else []),
        *columns(by),
        *"n n_valid n_missing mode mean min max sd q1 median q3 iqr fence_low fence_high skewness kurtosis".split(),
        sign_label("skewness", "right", "left", "symmetric").alias("skew_label"),
        sign_label(snap_to_zero(expr("kurtosis - 3")), "peaked", "flat", "flat").alias(
            "peak_label"
        ),
    )


@grouped
def profile_categorical(
    df: DataFrame,
    among: Names,
    by: Names = None,
    *,
    top_n: int | None = None,
    percent: bool = True,
) -> DataFrame:
    """Rank each column's levels by descending count, with column totals computed before the ``top_n`` limit."""
    keys = [*names(by), "column_name"]
    counts = materialize(
        unpivot_as_strings(df, among, by)
        .groupBy(*columns(keys), "level")
        .agg(count("*").alias("n_level"))
    )
    totals = counts.df.groupBy(*columns(keys)).agg(
        *named_exprs(
            n="sum(n_level)",
            n_valid="sum(if(level IS NULL, 0, n_level))",
            n_missing="sum(if(level IS NULL, n_level, 0))",
            n_distinct="count(level)",
        )
    )
    ranked = top_k_per_group(
        counts.where("level IS NOT NULL"), top_n, [Descending("n_level"), "level"], keys
    )
    percent_exprs = (
        named_exprs(percent="bround(100 * n_level / n_valid, 2)") if percent else []
    )
    return lookup_join(ranked, counts.reduced(totals), keys).select(
        *columns(keys),
        "position",
        "level",
        "n_level",
        *percent_exprs,
        "n",
        "n_valid",
        "n_missing",
        "n_distinct",
    )


def profile_columns(df: DataFrame, among: Names = None) -> DataFrame:
    """Return one row per column with missing and distinct counts, the mode and, if numeric, summary statistics."""
    among = names(among) or df.columns
    numeric_cols = [name for name in among if is_numeric(df, name)]
    categorical_cols = [name for name in among if name not in numeric_cols]
    stat_names = [
        "total",
        "mean",
        "min",
        "max",
        "sd_sample",
        "sd_population",
        *QUARTILES,
    ]
    schema = (
        "column_name string, n bigint, n_missing bigint, n_distinct bigint, mode string"
    )
    stats_df = create_local_df(
        df.sparkSession,
        [],
        ", ".join([schema, *[f"{name} double" for name in stat_names]]),
    )
    if numeric_cols:
        integer_cols = [
            name
            for name in numeric_cols
            if isinstance(df.schema[name].dataType, IntegralType)
        ]
        integer_mode = when(
            col("column_name").isin(integer_cols),
            expr("string(try_cast(mode AS bigint))"),
        )
        summary = Distribution.of(
            unpivot_numeric(df, numeric_cols), "value", "column_name"
        ).summary()
        summary = summary.withColumns(
            {
                "mode": integer_mode.otherwise(expr("string(mode)")),
                "sd_sample": col("sd"),
            }
        )
        for name in (
            name for name in numeric_cols if _loses_precision_as_double(df, name)
        ):
            exact_stats = (
                _exact_modes(df, name)
                .select(expr("struct(n_distinct, string(mode) AS mode)"))
                .scalar()
            )
            override = when(col("column_name") == name, exact_stats)
            summary = summary.withColumns(
                {
                    stat: coalesce(override[stat], stat)
                    for stat in ("n_distinct", "mode")
                }
            )
        stats_df = summary.select(*stats_df.columns)
    if categorical_cols:
        counts = (
            unpivot_as_strings(df, categorical_cols)
            .groupBy("column_name", "level")
            .count()
        )
        summary = counts.groupBy("column_name").agg(
            *named_exprs(
                n="sum(count)",
                n_missing="sum(if(level IS NULL, count, 0))",
                n_distinct="count(level)",
                mode="min(if(level IS NULL, NULL, struct(-count, level))).level",
            )
        )
        stats_df = stats_df.unionByName(summary, allowMissingColumns=True)
    column_kinds = [
        (name, "numeric" if name in numeric_cols else "categorical") for name in among
    ]
    columns_df = create_local_df(
        df.sparkSession, column_kinds, "column_name string, kind string"
    )
    return columns_df.join(stats_df, "column_name", "left").fillna(
        0, ["n", "n_missing", "n_distinct"]
    )


@grouped
def profile_rounded(df: DataFrame, name: str, by: Names = None) -> DataFrame:
    """Compute a numeric profile rounded for reporting.

    Fences are derived from the rounded quartiles, skewness and kurtosis use the sample standard deviation, and
    labels are based on the rounded statistics, so a reader can reproduce the results from the reported values.
    """
    require_numeric(df, name)
    rounded = (
        Distribution.of(df, name, by)
        .summary()
        .withColumns(
            {
                "q1": bround("q1", 1),
                "q3": bround("q3", 1),
                "mean": bround("mean", 2),
                "sd": bround("sd", 2),
                "skewness": bround(
                    convert_skewness("sample", "skewness", "n_valid"), 2
                ),
                "excess_kurtosis": bround(
                    convert_excess_kurtosis("sample", "kurtosis", "n_valid"), 2
                ),
            }
        )
    )
    return rounded.withColumns(fences()).select(
        *columns(by),
        *"n n_missing median min max q1 q3 iqr fence_low fence_high mean sd skewness excess_kurtosis".split(),
        sign_label("skewness", "right", "left", "normal").alias("skew_label"),
        sign_label("excess_kurtosis", "peaked", "flat", "normal").alias("peak_label"),
    )


@grouped
def all_modes(df: DataFrame, among: Names, by: Names = None) -> DataFrame:
    """Return every mode of each column as a string, with its frequency and the number of tied modes."""
    keys = [*names(by), "column_name"]
    long_df = unpivot_as_strings(df, among, by).where("level IS NOT NULL")
    counts = materialize(
        long_df.groupBy(*columns(keys), col("level").alias("mode")).agg(
            count("*").alias("n")
        )
    )
    tie_counts = counts.df.groupBy(*columns(keys), "n").agg(count("*").alias("n_modes"))
    max_counts = tie_counts.groupBy(*columns(keys)).agg(
        *named_exprs(highest="max(n)", n_modes="max_by(n_modes, n)")
    )
    return (
        lookup_join(counts.df, counts.reduced(max_counts), keys)
        .where("n = highest")
        .drop("highest")
    )


@grouped
def shape_statistics(df: DataFrame, name: str, by: Names = None) -> DataFrame:
    """Compute skewness and excess kurtosis in three conventions, and skew direction from mode, median and mean."""
    stat_exprs = []
    for convention in ("moment", "adjusted", "sample"):
        stat_exprs.append(
            snap_to_zero(convert_skewness(convention, "skewness", "n")).alias(
                f"skew_{convention}"
            )
        )
        stat_exprs.append(
            snap_to_zero(convert_excess_kurtosis(convention, "kurtosis", "n")).alias(
                f"kurt_{convention}"
            )
        )
    direction_sql = """CASE WHEN mode < median AND median < mean THEN 'right'
                        WHEN mode > median AND median > mean THEN 'left' ELSE 'none' END"""
    summary = Distribution.of_present(df, name, by).summary({"median": 0.5})
    return summary.select(
        *columns(by), "n", *stat_exprs, *named_exprs(direction=direction_sql)
    )


def describe(df: DataFrame, among: Names = None, by: Names = None) -> DataFrame:
    """Summarize columns in long format: six statistics if numeric, level counts otherwise, and missing counts."""
    among = names(among) or [name for name in df.columns if name not in names(by)]
    keys = [*names(by), "column_name"]
    summary_dfs = []
    if numeric_cols := [name for name in among if is_numeric(df, name)]:
        summary = Distribution.of(
            unpivot_numeric(df, numeric_cols, by), "value", keys
        ).summary()
        stat_names = ["min", "q1", "median", "mean", "q3", "max", "missing"]
        summary = summary.withColumnRenamed("n_missing", "missing")
        stats_df = summary.unpivot(columns(keys), stat_names, "statistic", "value")
        summary_dfs.append(stats_df.withColumn("level", lit(None).cast("string")))
    if categorical_cols := [name for name in among if not is_numeric(df, name)]:
        counts = (
            unpivot_as_strings(df, categorical_cols, by)
            .groupBy(*columns(keys), "level")
            .agg(count("*").alias("value"))
        )
        # Pad with a zero count so that columns without nulls still get a 'missing' row.
        padded = counts.select(
            *columns(keys),
            stack_rows(
                [
                    {"level": col("level"), "value": col("value")},
                    {"level": None, "value": 0},
                ]
            ),
        )
        counts = padded.groupBy(*columns(keys), "level").agg(
            F.sum("value").cast("double").alias("value")
        )
        summary_dfs.append(
            counts.withColumn(
                "statistic", expr("if(level IS NULL, 'missing', 'count')")
            )
        )
    result_df = (
        summary_dfs[0]
        if len(summary_dfs) == 1
        else summary_dfs[0].unionByName(summary_dfs[1])
    )
    return result_df.select(*columns(keys), "statistic", "level", "value")


def pooled_summary(
    df: DataFrame, among: Names, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Summarize the pooled values of several columns in two rows: one skips missing values, one propagates them."""
    require_numeric(df, *names(among))
    summary = Distribution.of(unpivot_numeric(df, among), "value").summary(quantiles)
    source_cols = {
        "min": "min",
        "max": "max",
        "mean": "mean",
        "sd": "sd_population",
        **{name: name for name in quantiles},
    }
    is_defined = expr("skip_missing OR n_missing = 0")
    return summary.withColumn("skip_missing", explode(lit([True, False]))).select(
        "skip_missing",
        col("n").alias("n_cells"),
        "n_missing",
        *[
            when(is_defined, column(source_col)).alias(name)
            for name, source_col in source_cols.items()
        ],
    )


def approximate_profile(
    df: DataFrame,
    name: str,
    by: Names = None,
    *,
    quantiles: Mapping[str, float] = QUARTILES,
    distinct: Mapping[str, str] | None = None,
    rank_error: float = 0.001,
) -> DataFrame:
    """Profile a column in one pass using mergeable sketches, so shuffle size does not grow with the row count.

    Counts and the mean are exact. Quantiles have a relative rank error of at most ``rank_error``. ``distinct`` maps
    output names to columns whose distinct counts are estimated, typically within 1%.
    """
    require_numeric(df, name)
    value = finite_or_null(name)
    distinct_estimates = []
    for output_col, source_col in (distinct or {}).items():
        # The HLL sketch ignores empty strings, so prefix every value.
        sketch = hll_sketch_agg(concat(lit("="), column(source_col).cast("string")), 14)
        distinct_estimates.append(hll_sketch_estimate(sketch).alias(output_col))
    summary = df.groupBy(*columns(by)).agg(
        count("*").alias("n"),
        count(value).alias("n_valid"),
        avg(value).alias("mean"),
        percentile_approx(value, list(quantiles.values()), round(1 / rank_error)).alias(
            "_quantiles"
        ),
        *distinct_estimates,
    )
    quantile_cols = [
        col("_quantiles")[index].alias(label) for index, label in enumerate(quantiles)
    ]
    return summary.select(
        *columns(by),
        "n",
        "n_valid",
        "mean",
        *quantile_cols,
        *columns(list(distinct or {})),
    )


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's position, exact null count and exact distinct count (entry count for arrays and maps).

    Values are counted as stored, so NaN is not treated as missing. Matching profiles are good evidence that a table
    was copied correctly.
    """
    agg_exprs = [count("*").alias("n_rows")]
    rows = []
    for position, field in enumerate(df.schema, start=1):
        values = column(field.name)
        is_collection = isinstance(field.dataType, (ArrayType, MapType))
        entry_count = coalesce(F.sum(when(values.isNotNull(), size(values))), lit(0))
        agg_exprs += [
            count(values).alias(f"filled_{position}"),
            (entry_count if is_collection else count_distinct(values)).alias(
                f"found_{position}"
            ),
        ]
        cardinality = col(f"found_{position}")
        rows.append(
            {
                "column_name": field.name,
                "position": position,
                "n_rows": col("n_rows"),
                "n_null": expr(f"n_rows - filled_{position}"),
                "n_distinct": when(lit(not is_collection), cardinality),
                "n_entries": when(lit(is_collection), cardinality),
            }
        )
    return df.agg(*agg_exprs).select(stack_rows(rows))
