"""Spearman's rho and Kendall's tau-b, computed from contingency tables rather than pairwise row comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from statlens.functions.columns import (
    finite_or_null,
    named_exprs,
    is_finite,
    require_numeric,
)
from statlens.functions.probability import normal_tail, zero_small_probability
from statlens.operators.correlation import correlation_from_sums, with_significance
from statlens.operators.histograms import fit_quantile_bucketizer
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import (
    group_sum,
    with_window_measures,
    row_number,
    running_sum,
)
from statlens.operators.reshape import create_local_df, stack_rows
from statlens.operators.sizing import SizedTable, materialize

ColumnPairs = Sequence[tuple[str, str]]

_DIGIT_BITS = 3


@dataclass(frozen=True)
class _ContingencyTables:
    """Sparse contingency tables for several pairs of variables."""

    cells: SizedTable  # pair, x, y, n
    margins: SizedTable  # pair, axis, value, ties, rows, rank (centred mid-rank), code (0-based dense rank), levels

    @classmethod
    def of(
        cls, df: DataFrame, pairs: Sequence[tuple[Column, Column]]
    ) -> _ContingencyTables:
        points = df.select(
            stack_rows(
                {"pair": index, "x": x, "y": y} for index, (x, y) in enumerate(pairs)
            )
        )
        cells = materialize(
            points.dropna().groupBy("pair", "x", "y").agg(count("*").alias("n"))
        )
        long_df = cells.df.unpivot(["pair", "n"], ["x", "y"], "axis", "value")
        counts = materialize(
            long_df.groupBy("pair", "axis", "value").agg(F.sum("n").alias("ties"))
        )
        windowed_df = with_window_measures(
            counts,
            ["value"],
            ["pair", "axis"],
            upto=running_sum("ties"),
            rows=group_sum("ties"),
            place=row_number(),
            levels=group_sum(lit(1)),
        )
        rank_exprs = {
            "rank": expr("upto - (ties + rows) / 2"),
            "code": expr("place - 1"),
        }
        return cls(
            cells,
            counts.reduced(windowed_df.withColumns(rank_exprs).drop("upto", "place")),
        )

    def attach(self, cells: DataFrame, axis: str, **margin_exprs: str) -> DataFrame:
        """Join the marginal statistics of one axis onto the cells."""
        margin = self.margins.df.where(col("axis") == axis).select(
            "pair", *named_exprs(**{axis: "value"}, **margin_exprs)
        )
        return lookup_join(cells, replace(self.margins, df=margin), ["pair", axis])


def _finite_column_pairs(
    df: DataFrame, pairs: ColumnPairs
) -> list[tuple[Column, Column]]:
    require_numeric(df, *[name for pair in pairs for name in pair])
    return [(finite_or_null(x), finite_or_null(y)) for x, y in pairs]


def _named(stats_df: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Label the statistics with column names, keeping every requested pair even if it has no complete rows."""
    rows = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = create_local_df(
        stats_df.sparkSession, rows, "pair int, var_a string, var_b string"
    )
    return pairs_df.join(stats_df, "pair", "left").fillna(0, ["n"]).drop("pair")


def spearman_test(df: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Compute the exact Spearman's rho and its t-test for each column pair, using mid-ranks for ties."""
    tables = _ContingencyTables.of(df, _finite_column_pairs(df, pairs))
    ranked = tables.attach(
        tables.attach(tables.cells.df, "x", rank_x="rank"), "y", rank_y="rank"
    )
    sums = ranked.groupBy("pair").agg(
        *named_exprs(
            n="sum(n)",
            **{
                f"s{a}{b}": f"sum(n * rank_{a} * rank_{b})"
                for a, b in ("xx", "yy", "xy")
            },
        )
    )
    result_df = with_significance(
        _named(sums, pairs).withColumn("r", correlation_from_sums("sxy", "sxx", "syy"))
    )
    return result_df.select(
        "var_a", "var_b", "n", col("r").alias("rho"), "t", "p_value"
    )


def _compute_concordance(tables: _ContingencyTables) -> DataFrame:
    """Compute ``s``, the number of concordant minus discordant row pairs, for each pair of variables.

    Two distinct y codes share a prefix up to their first differing digit. It is therefore enough to partition the
    cells by digit position and prefix, order them by x, and keep one running count per digit value. This replicates
    the cells once per digit position and avoids a self-join.
    """
    digits = range(1 << _DIGIT_BITS)
    max_position_sql = f"int(log2(greatest(levels - 1, 1)) + 1e-9) div {_DIGIT_BITS}"
    encoded_df = tables.attach(tables.cells.df, "y", code="code", last=max_position_sql)
    exploded_df = encoded_df.withColumn(
        "place", expr("explode(sequence(0, last))")
    ).selectExpr(
        "pair",
        "place",
        "x",
        "n",
        f"shiftright(code, int(place * {_DIGIT_BITS})) AS rest",
    )
    counts = exploded_df.groupBy(
        "pair", "place", expr(f"shiftright(rest, {_DIGIT_BITS}) AS leading"), "x"
    ).agg(
        *named_exprs(
            **{
                f"n_{d}": f"double(sum(if(rest % {len(digits)} = {d}, n, 0)))"
                for d in digits
            }
        )
    )
    running_counts = with_window_measures(
        materialize(counts),
        ["x"],
        ["pair", "place", "leading"],
        **{f"seen_{d}": running_sum(f"n_{d}") for d in digits},
    )
    # Rows tied on x cancel out in this antisymmetric sum.
    concordance_sql = " + ".join(
        f"(n_{high} * seen_{low} - n_{low} * seen_{high})"
        for high in digits
        for low in range(high)
    )
    return running_counts.groupBy("pair").agg(expr(f"sum({concordance_sql}) AS s"))


def _compute_kendall_tau(tables: _ContingencyTables, pairs: ColumnPairs) -> DataFrame:
    terms = {
        "untied": "double(ties) * (rows - ties) / 2",
        "triples": "double(ties) * (ties - 1) * (ties - 2)",
    }
    sums = {
        f"{name}_{axis}": f"sum(if(axis = '{axis}', {term}, 0))"
        for name, term in terms.items()
        for axis in "xy"
    }
    tie_stats = tables.margins.df.groupBy("pair").agg(
        *named_exprs(n="max(rows)", **sums)
    )
    stats_df = _named(tie_stats.join(_compute_concordance(tables), "pair"), pairs)
    return stats_df.withColumn(
        "tau_b", correlation_from_sums("s", "untied_x", "untied_y")
    )


def kendall_test(df: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Compute the exact tau-b for each column pair, with two-sided and one-sided tie-corrected z-tests.

    For best performance, put the lower-cardinality column second. Pairs with fewer than three rows yield nulls.
    """
    n_pairs_sql = "(double(n) * (n - 1))"
    n_triples_sql = "(double(n) * (n - 1) * (n - 2))"
    variance_sql = f"""({n_triples_sql} - triples_x) * ({n_triples_sql} - triples_y) / (9 * {n_triples_sql})
        + 2 * untied_x * untied_y / {n_pairs_sql}"""
    tables = _ContingencyTables.of(df, _finite_column_pairs(df, pairs))
    stats_df = _compute_kendall_tau(tables, pairs).withColumn(
        "tau_b", expr("if(n >= 3, tau_b, NULL)")
    )
    z_scores = stats_df.withColumn(
        "z", expr(f"CASE WHEN tau_b IS NOT NULL THEN s / sqrt({variance_sql}) END")
    )
    return z_scores.withColumns(
        {"greater": normal_tail("z"), "less": normal_tail("z", upper=False)}
    ).select(
        "var_a",
        "var_b",
        "n",
        "tau_b",
        "z",
        zero_small_probability(expr("2 * least(greater, less)")).alias("p_two_sided"),
        zero_small_probability(col("greater")).alias("p_greater"),
        zero_small_probability(col("less")).alias("p_less"),
    )


def approximate_kendall(
    df: DataFrame, pairs: ColumnPairs, bins: int = 500
) -> DataFrame:
    """Approximate tau-b for high-cardinality columns. The error is at most 4/``bins`` and usually much smaller.

    All rows are used, but values are bucketed into quantile bins, so shuffle size does not grow with the data.
    """
    require_numeric(df, *[name for pair in pairs for name in pair])
    values = [
        when(is_finite(*pair), finite_or_null(name) + 0.0)
        for pair in pairs
        for name in pair
    ]
    input_cols, output_cols = (
        [f"{prefix}_{index}" for index in range(len(values))]
        for prefix in ("value", "bin")
    )
    points = df.select(*values).toDF(*input_cols)
    bucketizer = fit_quantile_bucketizer(points, input_cols, output_cols, bins)
    bin_pairs = [(col(x), col(y)) for x, y in zip(output_cols[::2], output_cols[1::2])]
    return _compute_kendall_tau(
        _ContingencyTables.of(bucketizer.transform(points), bin_pairs), pairs
    ).select("var_a", "var_b", "n", "tau_b")
