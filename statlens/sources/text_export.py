"""Export a sorted table to individual text files of any size.

Parallel tasks sort and render range partitions of the table into a shared staging folder. The task that writes an
output file only concatenates those partitions in order, so it neither sorts them nor holds them in memory.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame

from statlens.operators.ordering import OrderBy, sort_columns
from statlens.session import new_scratch_path
from statlens.sources.folders import new_file
from statlens.sources.ranges import resolve_file_system
from statlens.sources.versions import make_folder

_ROWS_PER_STRETCH = 250_000
_ROWS_PER_BATCH = 2048


class TextFileLayout(NamedTuple):
    """The layout of an output file: its header, the name of the text column written for each row, and its footer."""

    opening: str
    text: str
    closing: str = ""


def write_text_files(
    df: DataFrame,
    folder: str,
    order_by: OrderBy,
    texts: Mapping[str, Column],
    files: Mapping[str, TextFileLayout],
) -> None:
    """Write each of ``files`` as UTF-8 by concatenating one of the ``texts`` columns in sort order, skipping nulls."""
    spark = df.sparkSession
    layouts = list(files.items())
    num_partitions = max(
        math.ceil(df.count() / _ROWS_PER_STRETCH), spark.sparkContext.defaultParallelism
    )
    sort_cols = sort_columns(df, order_by)
    staging_path = new_scratch_path(spark, "texts")
    sorted_df = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    rendered_df = sorted_df.select(
        *[text.cast("binary").alias(name) for name, text in texts.items()]
    )
    rendered_df.write.option("maxRecordsPerFile", 0).parquet(
        staging_path, compression="zstd"
    )
    staging_uri = make_folder(spark, staging_path)
    output_uri = make_folder(spark, folder)

    def read_staged_chunks(col_name: str) -> Iterator[bytes]:
        file_system, root = resolve_file_system(staging_uri)
        entries = file_system.get_file_info(fs.FileSelector(root))
        part_paths = {
            int(match[1]): file.path
            for file in entries
            if (match := re.match(r"part-(\d+)", file.base_name))
        }
        for partition_id in sorted(part_paths):
            with file_system.open_input_file(part_paths[partition_id]) as part:
                for batch in pq.ParquetFile(part).iter_batches(
                    _ROWS_PER_BATCH, columns=[col_name], use_threads=False
                ):
                    yield b"".join(batch[0].drop_null().to_numpy(zero_copy_only=False))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(output_uri)
        for name, layout in (
            layouts[index] for batch in batches for index in batch[0].to_pylist()
        ):
            with new_file(file_system, f"{root}/{name}") as stream:
                stream.write(layout.opening.encode())
                stream.writelines(read_staged_chunks(layout.text))
                stream.write(layout.closing.encode())
        yield from ()

    file_index_df = spark.range(0, len(layouts), 1, max(len(layouts), 1))
    file_index_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
