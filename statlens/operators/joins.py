"""Skew-tolerant equi-joins, for data where one key accounts for a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from statlens.functions.columns import Names, all_of, column, columns, names
from statlens.operators.sizing import SizedTable, materialize, with_totals
from statlens.session import get_shuffle_partitions


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Names, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal. The result keeps the key columns of ``left``."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(names(on))}
    condition = all_of(
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Names, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across several partitions.

    A key is hot if it has more rows in ``df`` than the average shuffle partition. Hot keys cannot outnumber
    partitions, so they are safe to broadcast, and only their lookup rows are replicated. Finding them takes an extra
    scan of the join keys, so checkpoint ``df`` if its keys are expensive to compute.
    """
    keys = names(on)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(*columns(keys)).agg(count("*").alias("_rows"))
    counts_with_threshold = with_totals(
        key_counts, key_counts.agg((F.sum("_rows") / num_partitions).alias("_share"))
    )
    hot_keys = counts_with_threshold.where("_rows > _share").select(
        *columns(keys), expr("ceil(_rows / _share) AS _ways")
    )
    hot_keys = broadcast(materialize(hot_keys).df)
    num_salts = coalesce("_ways", lit(1))
    # Include the input partition ID in the salt so that exact duplicate rows are spread out too.
    row_hash = xxhash64(struct(*columns(df.columns)).cast("string"), col("_partition"))
    salted_df = null_safe_join(
        df.withColumn("_partition", spark_partition_id()), hot_keys, keys, "left"
    ).withColumn("_salt", when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0))
    replicated_df = null_safe_join(lookup_df, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted_df.drop("_ways", "_partition"),
        replicated_df.drop("_ways"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def lookup_join(
    df: DataFrame, lookup: DataFrame | SizedTable, on: Names, how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key. Null keys match each other.

    The lookup table is broadcast if its measured size allows; otherwise a salted shuffle join is used.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. With no join keys, ``lookup`` must be a single row, which
    is attached to every row of ``df``.
    """
    keys = names(on)
    if not keys:
        return with_totals(df, lookup.df if isinstance(lookup, SizedTable) else lookup)
    lookup = lookup if isinstance(lookup, SizedTable) else materialize(lookup)
    if lookup.fits_broadcast:
        return null_safe_join(df, broadcast(lookup.df), keys, how)
    return salted_join(df, lookup.df, keys, how)


def merge(
    left: DataFrame,
    right: DataFrame,
    left_on: Names,
    right_on: Names = None,
    *,
    keep_unmatched: bool = False,
    match_nulls: bool = True,
    larger: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Run an inner join, or a left join if ``keep_unmatched`` is set. Duplicate keys multiply rows.

    Join keys may be named differently on each side; the result uses the left names. Other overlapping column names
    get ``suffixes``. ``larger`` specifies the side that has many rows per key.
    """
    if larger not in ("left", "right"):
        raise ValueError("larger must be 'left' or 'right'")
    keys = names(left_on)
    right_keys = names(right_on or left_on)
    if not keys or len(keys) != len(right_keys):
        raise ValueError("both sides need the same number of key columns, at least one")
    overlapping_cols = set(left.columns) & (set(right.columns) - set(right_keys))
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping_cols - set(keys)}
    )
    right_renames = {name: name + suffixes[1] for name in overlapping_cols} | dict(
        zip(right_keys, keys)
    )
    right = right.toDF(*[right_renames.get(name, name) for name in right.columns])
    if not match_nulls:
        right = right.where(all_of(key.isNotNull() for key in columns(keys)))
    if larger == "left":
        return lookup_join(left, right, keys, "left" if keep_unmatched else "inner")

    # Spark cannot broadcast the preserved side of an outer join, so find the few unmatched rows with an anti join.
    lookup = materialize(left)
    joined_df = lookup_join(right, lookup, keys)
    if keep_unmatched:
        unmatched_df = null_safe_join(
            lookup.df, right.select(*columns(keys)).distinct(), keys, "left_anti"
        )
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df.select(
        *columns(left.columns + [name for name in right.columns if name not in keys])
    )


def lookup_with_default(
    df: DataFrame,
    lookup_df: DataFrame,
    key_col: str,
    value_col: str,
    default: object,
    latest_by: str,
) -> DataFrame:
    """Add ``value_col`` from ``lookup_df``, falling back to ``default``. The row count is unchanged.

    Lookup rows are deduplicated by key, keeping the one with the greatest ``latest_by``. Null keys never match.
    """
    grouped_lookup = lookup_df.where(column(key_col).isNotNull()).groupBy(
        column(key_col)
    )
    joined_df = lookup_join(
        df,
        grouped_lookup.agg(
            max_by(column(value_col), column(latest_by)).alias(value_col)
        ),
        key_col,
        "left",
    )
    return joined_df.withColumn(value_col, coalesce(column(value_col), lit(default)))
