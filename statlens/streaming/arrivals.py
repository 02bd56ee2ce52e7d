"""Streaming sources for Parquet files that arrive in a folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statlens.sources.versions import find_latest_version, new_version


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream with the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(df: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream of about ``num_batches`` micro-batches, to backfill a streaming job.

    The data is written to ``folder`` only once. A resumed replay reuses those files, so no row is delivered twice.
    """
    spark = df.sparkSession
    path = find_latest_version(spark, folder)
    if path is None:
        with new_version(spark, folder) as path:
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(path)
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_file_stream(
        spark, path, df.schema, max(math.ceil(num_files / num_batches), 1)
    )
