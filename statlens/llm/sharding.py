"""Change the number or sizes of a corpus's shards while moving as few bytes as possible.

A :class:`ShardLayout` lists the Parquet files of each shard. :func:`reshard` computes the shard sizes, solves a
minimum-cost flow problem, converts the flows into blocks of consecutive rows, and rewrites only the files that lose
rows. No text is shuffled, and no file is modified or deleted: the old layout stays readable, and the new one shares
files with it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import StructType

from statlens.functions.columns import ColumnLike, column
from statlens.llm.tables import nest_input_columns
from statlens.llm.transfers import Transfer, plan_min_cost_transfers
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import with_window_measures, running_sum
from statlens.operators.reshape import create_local_df
from statlens.operators.sizing import SizedTable, materialize
from statlens.session import new_scratch_path

ROW_OVERHEAD = 16


class ShardFile(NamedTuple):
    """A file whose rows occupy consecutive slots (row positions) in a shard."""

    shard: int
    first_slot: int
    rows: int
    path: str


class Block(NamedTuple):
    """The rows in slots [``first_slot``, ``end_slot``) of a source shard, and the target shard they are assigned to."""

    source: int
    first_slot: int
    end_slot: int
    target: int
    bytes: int


_FILES_SCHEMA = "shard int, first_slot bigint, rows bigint, path string"
_BLOCKS_SCHEMA = (
    "shard int, first_slot bigint, end_slot bigint, target int, bytes bigint"
)


def row_size(text: ColumnLike) -> Column:
    """Return a row's size in a shard: the UTF-8 byte length of its text (0 if null) plus a fixed overhead."""
    return coalesce(octet_length(column(text)), lit(0)).cast("bigint") + ROW_OVERHEAD


def _listed(spark: SparkSession, rows: Sequence[tuple], schema: str) -> SizedTable:
    """Convert local rows to a table with a size estimate, so that it is broadcast only if it is small enough."""
    estimated_bytes = sum(8 + len(str(value)) for row in rows for value in row)
    return SizedTable(create_local_df(spark, rows, schema), len(rows), estimated_bytes)


def _collect_file_stats(scan_df: DataFrame) -> list[tuple[str, int, int]]:
    """Collect the path, size on disk and row count of each non-empty file."""
    metadata = scan_df.metadataColumn("_metadata")
    return sorted(
        map(
            tuple,
            scan_df.groupBy(metadata["file_path"], metadata["file_size"])
            .count()
            .collect(),
        )
    )


def _is_plain_parquet_scan(docs: DataFrame) -> bool:
    """Check whether the DataFrame is a scan of unpartitioned Parquet files with no transformations applied."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    return plan.relation().partitionSchema().isEmpty()


@dataclass(frozen=True)
class ShardLayout:
    """The files that make up each shard. Holds one entry per file, like Spark's own file index for a table."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of(cls, docs: DataFrame) -> ShardLayout:
        """Create a layout with one shard per Parquet file, largest first. Other inputs are first written to Parquet."""
        spark = docs.sparkSession
        if not _is_plain_parquet_scan(docs):
            scratch_path = new_scratch_path(spark, "unsharded")
            docs.write.parquet(scratch_path)
            docs = spark.read.schema(docs.schema).parquet(scratch_path)
        file_stats = sorted(_collect_file_stats(docs), key=lambda stats: -stats[1])
        return cls(
            spark,
            docs.schema,
            tuple(
                ShardFile(shard, 0, num_rows, path)
                for shard, (path, _, num_rows) in enumerate(file_stats)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardLayout:
        """Load the layout that :func:`reshard` saved to ``folder``."""
        files = sorted(
            ShardFile(*row)
            for row in spark.read.schema(_FILES_SCHEMA)
            .parquet(f"{folder}/manifest")
            .collect()
        )
        return cls(spark, spark.read.parquet(f"{folder}/schema").schema, tuple(files))

    def save(self, folder: str) -> None:
        """Write the schema and manifest. The manifest is written last, so its presence marks the folder as complete."""
        self.spark.createDataFrame([], self.schema).limit(0).write.parquet(
            f"{folder}/schema"
        )
        create_local_df(self.spark, self.files, _FILES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{folder}/manifest")

    def placed_rows(self) -> DataFrame:
        """Return the table's columns nested in a ``row`` struct, along with ``shard`` and ``slot``."""
        escaped_paths = [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file.path))
            for file in self.files
        ]
        scan_df = self.spark.read.schema(self.schema).parquet(*escaped_paths)
        metadata = scan_df.metadataColumn("_metadata")
        nested_df = nest_input_columns(
            scan_df, path=metadata["file_path"], index=metadata["row_index"]
        )
        joined_df = lookup_join(
            nested_df, _listed(self.spark, self.files, _FILES_SCHEMA), "path"
        )
        return joined_df.select(
            "row", "shard", (col("first_slot") + col("index")).alias("slot")
        )

    def read(self) -> DataFrame:
        """Read the table with ``shard`` and ``slot`` (zero-based per shard), replacing any columns with those names."""
        data_cols = [
            col("row")[name].alias(name)
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        ]
        return self.placed_rows().select(*data_cols, "shard", "slot")


def _compute_capacities(total_bytes: int, shards: int | Sequence[float]) -> list[int]:
    """Return integer shard capacities, in bytes, that sum to ``total_bytes``."""
    weights = [1] * shards if isinstance(shards, int) else list(shards)
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "at least one shard must have room, and no capacity may be negative"
        )
    prefix_sums = list(accumulate(map(Fraction, weights), initial=0))
    return [
        end - start
        for start, end in pairwise(
            total_bytes * prefix_sum // prefix_sums[-1] for prefix_sum in prefix_sums
        )
    ]


def _align_transfers_to_rows(
    row_sizes: SizedTable, transfers: list[Transfer]
) -> list[Block]:
    """Map each source shard's transfers to consecutive row ranges, snapping each split point to a row boundary.

    A split point moves to the start or end of the row containing it, whichever better balances the accumulated
    rounding error of the two target shards that share the row.
    """
    by_source = [
        list(group)
        for _, group in groupby(transfers, key=lambda transfer: transfer.source)
    ]
    split_points = [
        (group[0].source, split)
        for group in by_source
        for split in accumulate(transfer.bytes for transfer in group)
    ]
    offsets_df = with_window_measures(
        row_sizes, ["slot"], "shard", end=running_sum("size")
    )
    joined_df = lookup_join(
        offsets_df,
        _listed(offsets_df.sparkSession, split_points, "shard int, cut bigint"),
        "shard",
    )
    boundary_rows = {
        (row.shard, row.cut): row
        for row in joined_df.where("end - size < cut AND cut <= end").collect()
    }

    blocks, rounding_error = [], Counter()
    for group in by_source:
        split = slot = offset = 0
        for (source, target, num_bytes), next_transfer in zip(
            group, [*group[1:], None]
        ):
            split += num_bytes
            row = boundary_rows[source, split]
            end_slot, end = row.slot + 1, row.end
            if next_transfer is not None and row.slot >= slot:
                target_error = rounding_error[target] + end - offset - num_bytes
                if (
                    target_error - (rounding_error[next_transfer.target] + split - end)
                    > row.size
                ):
                    end_slot, end = row.slot, row.end - row.size
            rounding_error[target] += end - offset - num_bytes
            if end_slot > slot:
                blocks.append(Block(source, slot, end_slot, target, end - offset))
            slot, offset = end_slot, end
    return blocks


def plan_blocks(
    layout: ShardLayout,
    shards: int | Sequence[float],
    text: str = "text",
    zones: Mapping[int, Hashable] | None = None,
) -> list[Block]:
    """Return the blocks that :func:`reshard` would keep or move. There are at most two per old and new shard."""
    row_sizes = materialize(
        layout.placed_rows().select(
            "shard", "slot", row_size(col("row")[text]).alias("size")
        )
    )
    shard_sizes = dict(row_sizes.df.groupBy("shard").sum("size").collect())
    transfers = plan_min_cost_transfers(
        shard_sizes, _compute_capacities(sum(shard_sizes.values()), shards), zones
    )
    return _align_transfers_to_rows(row_sizes, transfers) if transfers else []


def reshard(
    layout: ShardLayout,
    shards: int | Sequence[float],
    folder: str,
    *,
    text: str = "text",
    zones: Mapping[int, Hashable] | None = None,
) -> ShardLayout:
    """Redistribute the rows across ``shards`` shards of equal byte size, or shards with the given relative capacities.

    New files and the manifest are written to ``folder``, which must not contain a previous result. Rows are sized by
    :func:`row_size` and never split, so a shard can deviate from its capacity by about its largest row, and some
    shards stay empty if there are too few rows. Rows are identified by their position in their file, so null or
    duplicate ids and texts need no special handling, and a large group of duplicates is spread across shards. All
    columns are preserved regardless of their names, and empty input returns a layout with no files. For ``zones``, see
    :func:`plan_min_cost_transfers`.
    """
    spark = layout.spark
    blocks = plan_blocks(layout, shards, text, zones)
    retained_end_slots = {
        block.source: block.end_slot for block in blocks if block.source == block.target
    }
    files = [
        file
        for file in layout.files
        if file.first_slot + file.rows <= retained_end_slots.get(file.shard, 0)
    ]
    rows_per_shard = Counter()
    for file in files:
        rows_per_shard[file.shard] += file.rows

    if files_to_rewrite := tuple(sorted(set(layout.files) - set(files))):
        df = replace(layout, files=files_to_rewrite).placed_rows()
        df = lookup_join(df, _listed(spark, blocks, _BLOCKS_SCHEMA), "shard")
        partition_col = "shard"
        while partition_col in map(str.lower, layout.schema.names):
            partition_col += "_"
        output_df = df.where("first_slot <= slot AND slot < end_slot").select(
            "row.*", col("target").alias(partition_col)
        )
        output_df.write.partitionBy(partition_col).parquet(f"{folder}/data")
        for path, _, num_rows in _collect_file_stats(
            spark.read.schema(layout.schema).parquet(f"{folder}/data")
        ):
            shard = int(path.split("/")[-2].removeprefix(f"{partition_col}="))
            files.append(ShardFile(shard, rows_per_shard[shard], num_rows, path))
            rows_per_shard[shard] += num_rows

    new_layout = replace(layout, files=tuple(sorted(files)))
    new_layout.save(folder)
    return new_layout
