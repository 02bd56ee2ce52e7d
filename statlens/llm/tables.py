"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from statlens.operators.joins import lookup_join
from statlens.operators.sizing import checkpointed, materialize
from statlens.session import overridden


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a job ends, without waiting for garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and delete its upstream shuffle files.

    This also discards Spark's size estimate. Every join multiplies those estimates, so along a chain of checkpoints
    they grow to millions of digits, and query planning takes minutes.
    """
    spark = df.sparkSession
    with eager_shuffle_cleanup(spark):
        jdf = checkpointed(df.select("*"))._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def nest_input_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_columns`` beside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in extra_columns.items()],
    )


def deduplicate_by_key(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Deduplicate a wide DataFrame by ``key`` without shuffling the rows whose key is unique.

    ``keys_df`` should be cheap to compute and contain each key as many times as ``df``; unique keys may be omitted.
    """
    duplicate_keys = materialize(
        keys_df.groupBy(key).count().where("count > 1").select(key)
    )
    if not duplicate_keys.rows:
        return df
    unique_df = lookup_join(df, duplicate_keys, key, "left_anti")
    return unique_df.unionByName(
        lookup_join(df, duplicate_keys, key, "left_semi").dropDuplicates([key])
    )
