"""DataFrame unions and membership comparisons across multiple sets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit

from statlens.functions.columns import column
from statlens.functions.numeric import added


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with :func:`append`, adding each one's name as the first column."""
    return append(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def set_membership(
    df: DataFrame, value_col: str, set_col: str, set_names: Sequence[str]
) -> DataFrame:
    """Return the union of the given sets, with an ``in_<set>`` flag per set and the membership count ``n_sets``.

    After this single aggregation, any intersection, difference or "in at least k sets" query is a filter on the flags.
    """
    members = df.where(
        column(value_col).isNotNull() & column(set_col).isin(list(set_names))
    )
    flags = members.groupBy(column(value_col)).agg(
        *[bool_or(column(set_col) == name).alias(f"in_{name}") for name in set_names]
    )
    return flags.withColumn(
        "n_sets", added(column(f"in_{name}").cast("int") for name in set_names)
    )
