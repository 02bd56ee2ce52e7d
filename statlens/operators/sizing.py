"""Materialized intermediate tables with size statistics.

Operators use measured sizes, never assumptions about the data, to choose between single-task and parallel
execution, and between a broadcast and a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from statlens.functions.columns import named_exprs, quoted
from statlens.session import (
    BROADCAST_BYTES,
    SMALL_TABLE_ROWS,
    get_checkpoint_root,
    get_setting,
)

_SIZE_METRIC_NAME = "statlens_size"


@dataclass(frozen=True)
class SizedTable:
    """A table that is cheap to re-read, with upper bounds on its row count and size in bytes."""

    df: DataFrame
    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast size threshold."""
        return self.bytes <= get_setting(self.df.sparkSession, BROADCAST_BYTES)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to process in a single task."""
        return (
            self.rows <= get_setting(self.df.sparkSession, SMALL_TABLE_ROWS)
            and self.fits_broadcast
        )

    def where(self, condition: Column | str) -> SizedTable:
        """Filter the rows, keeping the existing size bounds, which remain valid."""
        return replace(self, df=self.df.where(condition))

    def reduced(self, df: DataFrame) -> SizedTable:
        """Wrap a DataFrame that is derived only from this table and has no more rows than it.

        If this table is small, its bounds are reused and no job runs. Otherwise ``df`` is materialized.
        """
        return replace(self, df=df) if self.is_small else materialize(df)


def _row_size_sql(schema: StructType) -> str:
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"coalesce(octet_length(string({quoted(field.name)})), 0)"
            )
    return " + ".join(size_exprs)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory, so it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> SizedTable:
    """Checkpoint a DataFrame and measure its size in the same pass.

    A small table is coalesced to one partition, so downstream aggregations, windows and joins need no shuffle.
    """
    observed_df = df.observe(
        _SIZE_METRIC_NAME,
        *named_exprs(
            rows="count(1)", bytes=f"coalesce(sum({_row_size_sql(df.schema)}), 0)"
        ),
    )
    checkpointed_df = checkpointed(observed_df)
    # Read the metrics from the query execution: once a session has used an Observation, its MLlib random forests
    # fail to serialize.
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(_SIZE_METRIC_NAME)
    )
    table = SizedTable(checkpointed_df, metrics.getLong(0), metrics.getLong(1))
    return replace(table, df=checkpointed_df.coalesce(1)) if table.is_small else table


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Append the columns of a single-row DataFrame to every row, using a scalar subquery."""
    return (
        df.withColumn("_totals", totals_df.select(struct("*")).scalar())
        .select("*", "_totals.*")
        .drop("_totals")
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer partitions. Otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
