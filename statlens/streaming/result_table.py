"""A persistent table that a streaming query keeps up to date through upserts."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, pmod, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from statlens.functions.columns import columns
from statlens.operators.joins import lookup_join
from statlens.operators.sizing import SizedTable, materialize
from statlens.session import overridden
from statlens.sources.versions import (
    exists,
    find_latest_version,
    new_version,
    read_text,
    write_text,
)


def _get_state_store_settings(spark: SparkSession) -> dict[str, object]:
    """Return default state store settings for a new stream, omitting any that the session already sets."""
    # The state never expires, so keep it on disk rather than on the executor heap.
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    settings = {
        "spark.sql.streaming.stateStore.providerClass": provider,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        # Streams cannot coalesce shuffle partitions, so one machine would open 200 state stores per operator and batch.
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


class _Snapshot(NamedTuple):
    """The table's manifest as of one batch, mapping each hash bucket to the version that last rewrote it."""

    batch_no: int
    buckets: dict[str, str]


class ResultTable:
    """A keyed, merge-on-read Parquet table, stored together with the checkpoint of the stream that writes it.

    Each micro-batch writes only its changed rows, partitioned by batch ID, and the row with the highest batch ID is the
    current one for its key. Writes are therefore idempotent, and their cost is proportional to the changes. Every
    ``compact_every`` batches the changes are compacted into a snapshot, rewriting only the affected hash buckets.
    Readers list only the batches after the snapshot. Do not change ``buckets`` for an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_every: int = 32,
        buckets: int = 256,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.compact_every = compact_every
        self.buckets = buckets

    def _snapshot(self) -> _Snapshot:
        version_path = find_latest_version(self.spark, f"{self.folder}/snapshots")
        return (
            _Snapshot(*json.loads(read_text(self.spark, f"{version_path}/_manifest")))
            if version_path
            else _Snapshot(-1, {})
        )

    def _changes_folder(self, snapshot: _Snapshot) -> str:
        return f"{self.folder}/changes/from_{snapshot.batch_no + 1}"

    def _changes(self, snapshot: _Snapshot) -> SizedTable:
        """Return the latest row for each key that has changed since the snapshot."""
        changes_df = self.spark.read.parquet(self._changes_folder(snapshot))
        row_struct = struct(
            *columns([name for name in changes_df.columns if name != "batch_no"])
        )
        latest_df = changes_df.groupBy(*columns(self.keys)).agg(
            max_by(row_struct, "batch_no").alias("_row")
        )
        return materialize(latest_df.select("_row.*"))

    def _current(
        self, snapshot: _Snapshot, buckets: Iterable[str], changes: SizedTable | None
    ) -> DataFrame:
        """Read the given buckets of the snapshot and merge in the changes."""
        paths = [
            f"{self.folder}/snapshots/{snapshot.buckets[n]}/_bucket={n}"
            for n in buckets
            if n in snapshot.buckets
        ]
        if not paths:
            return changes.df
        snapshot_df = self.spark.read.parquet(*paths)
        return (
            lookup_join(snapshot_df, changes, self.keys, "left_anti").unionByName(
                changes.df
            )
            if changes
            else snapshot_df
        )

    def _compact(self, snapshot: _Snapshot, batch_id: int) -> None:
        changes = self._changes(snapshot)
        bucket_col = pmod(xxhash64(*columns(self.keys)), self.buckets)
        if changed_buckets := [
            str(bucket_id)
            for (bucket_id,) in changes.df.select(bucket_col).distinct().collect()
        ]:
            merged_df = self._current(snapshot, changed_buckets, changes).withColumn(
                "_bucket", bucket_col
            )
            with new_version(self.spark, f"{self.folder}/snapshots") as path:
                merged_df.hint("rebalance", "_bucket").write.partitionBy(
                    "_bucket"
                ).parquet(path)
                bucket_versions = snapshot.buckets | dict.fromkeys(
                    changed_buckets, path.rpartition("/")[2]
                )
                write_text(
                    self.spark,
                    f"{path}/_manifest",
                    json.dumps(_Snapshot(batch_id, bucket_versions)),
                )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and update rows with existing keys."""
        snapshot = self._snapshot()
        if batch_id <= snapshot.batch_no:
            # The snapshot already has these rows, but the batch must be computed for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df.write.mode("append").parquet(
            f"{self._changes_folder(snapshot)}/batch_no={batch_id}"
        )
        if batch_id - snapshot.batch_no >= self.compact_every:
            self._compact(snapshot, batch_id)

    def read(self) -> DataFrame:
        """Return the current row per key. The snapshot is shuffled only if the changes are too large to broadcast."""
        snapshot = self._snapshot()
        is_compacted = snapshot.buckets and not exists(
            self.spark, self._changes_folder(snapshot)
        )
        return self._current(
            snapshot,
            snapshot.buckets,
            None if is_compacted else self._changes(snapshot),
        )

    def follow(self, updates_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume writing a streaming aggregation to the table. ``trigger`` is passed through to Spark."""
        writer = (
            updates_df.writeStream.outputMode("update")
            .foreachBatch(self.upsert)
            .trigger(**trigger)
        )
        with overridden(self.spark, _get_state_store_settings(self.spark)):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, updates_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.follow(updates_df, availableNow=True).awaitTermination()
        if not exists(self.spark, f"{self.folder}/changes"):
            return self.spark.createDataFrame([], updates_df.schema)
        return self.read()
