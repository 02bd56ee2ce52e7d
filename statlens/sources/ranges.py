"""Read large files in parallel by splitting them into byte ranges.

A byte range alone does not reveal whether it starts inside quotes or brackets, so reading takes two passes. The first
summarizes each range for both quote states, and running totals over those summaries give the actual parser state at
every range boundary. The second extracts the records that follow each range's separators. The resulting records do not
depend on where the file is split.

Tasks open files through PyArrow, so executors need libhdfs to read from HDFS.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from types import SimpleNamespace
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from statlens.operators.ordering import (
    explode_ranges,
    group_sum,
    with_window_measures,
    lag_value,
    running_max,
    running_sum,
)
from statlens.operators.sizing import materialize

# A record must fit in a task's memory. Anything longer than this is most likely caused by an unmatched quote.
LONGEST_RECORD = 2**30

# Token types used to find record boundaries; all other bytes are 0. END_QUOTE can close a quote but never open one.
SEPARATOR = 1
QUOTE = 2
END_QUOTE = 3
OPENING = 4
CLOSING = 5

# A single row of :class:`ByteRanges`, as seen inside a task.
ByteRange = SimpleNamespace

_BYTES_PER_TASK = 64 * 2**20
_FIRST_CHUNK, _LARGEST_CHUNK = 2**14, 2**20


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def read_chunks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Yield the bytes in ``[start, end)`` in chunks. Chunks start small and grow, as callers may stop early."""
    chunk_size = _FIRST_CHUNK
    while start < end and (chunk := file.read_at(min(chunk_size, end - start), start)):
        yield chunk
        start = start + len(chunk)
        chunk_size = min(2 * chunk_size, _LARGEST_CHUNK)


def count_repeats_before(file: pa.NativeFile, position: int, byte: bytes) -> int:
    """Count the consecutive occurrences of ``byte`` immediately before ``position``."""
    count = 0
    while chunk_size := min(position - count, 64 + count, _LARGEST_CHUNK):
        stripped_length = len(
            file.read_at(chunk_size, position - count - chunk_size).rstrip(byte)
        )
        count += chunk_size - stripped_length
        if stripped_length:
            break
    return count


@dataclass(frozen=True)
class ByteRanges:
    """A DataFrame of byte ranges with at least (path, length, start, end), and the number of tasks to read them."""

    df: DataFrame
    tasks: int

    @classmethod
    def of(cls, files: DataFrame, total_bytes: int, split_bytes: int) -> ByteRanges:
        """Split the files in a (path, length) DataFrame into ranges of at most ``split_bytes``."""
        splits_df = explode_ranges(
            files, lit(0), expr(f"(length - 1) div {split_bytes}"), "part"
        )
        boundary_exprs = [
            f"part * {split_bytes} AS start",
            f"least((part + 1) * {split_bytes}, length) AS end",
        ]
        num_tasks = max(
            math.ceil(total_bytes / _BYTES_PER_TASK),
            files.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(splits_df.selectExpr("path", "length", *boundary_exprs), num_tasks)

    def read(
        self,
        read_range: Callable[[pa.NativeFile, ByteRange], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``read_range`` to each range and its open file, and return the resulting rows."""

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for byte_range in (
                ByteRange(**row) for batch in batches for row in batch.to_pylist()
            ):
                file_system, path = resolve_file_system(byte_range.path)
                with file_system.open_input_file(path) as file:
                    yield from read_range(file, byte_range)

        return self.df.repartition(self.tasks).mapInArrow(read_partition, schema)


def classify_bytes(data: bytes, char_types: dict[str, int]) -> np.ndarray:
    """Return the token type of each byte, given a mapping from ASCII characters to token types."""
    lookup_table = bytearray(256)
    for character, token_type in char_types.items():
        lookup_table[ord(character)] = token_type
    return np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)


@dataclass(frozen=True)
class Framing:
    """Splits a file into records at separators that are outside quotes and at bracket nesting level ``depth``.

    ``mark`` takes a chunk of data, its file and its start offset, and returns the token type of each byte.
    """

    mark: Callable[[bytes, pa.NativeFile, int], np.ndarray]
    depth: int = 0

    def _scan(
        self, token_types: np.ndarray, quoted: bool, depth: int
    ) -> tuple[np.ndarray, bool, int]:
        """Return the separator offsets, and the quote state and nesting depth after the last byte."""
        offsets = np.flatnonzero(token_types)
        tokens = token_types[offsets]
        in_quotes = np.logical_xor.accumulate(np.append(quoted, tokens == QUOTE))
        if len(reset_indices := np.flatnonzero(tokens == END_QUOTE) + 1):
            in_quotes[reset_indices[0] :] ^= np.repeat(
                in_quotes[reset_indices], np.diff(reset_indices, append=len(in_quotes))
            )
        tokens = tokens * ~in_quotes[1:]
        depths = np.cumsum(
            np.append(depth, (tokens == OPENING).astype(np.int8) - (tokens == CLOSING))
        )
        return (
            offsets[(tokens == SEPARATOR) & (depths[1:] == self.depth)],
            bool(in_quotes[-1]),
            int(depths[-1]),
        )

    def located(self, ranges: ByteRanges) -> ByteRanges:
        """Annotate each range with its initial parser state and whether its file's quotes and brackets are balanced.

        Adds the columns ``quoted``, ``depth``, ``balanced`` (valid only for framings without end quotes) and
        ``separators`` (the number of separators before the range, valid only for framings without brackets).
        """

        def summarize_range(
            file: pa.NativeFile, byte_range: ByteRange
        ) -> Iterator[pa.RecordBatch]:
            token_types = self.mark(
                file.read_at(byte_range.end - byte_range.start, byte_range.start),
                file,
                byte_range.start,
            )
            separators, end_states, depth_deltas = zip(
                *[self._scan(token_types, quoted, 0) for quoted in (False, True)]
            )
            quote_stats = {
                "flips": int(end_states[0]),
                "settles": end_states[0] == end_states[1],
            }
            totals = {"climbs": depth_deltas, "counts": list(map(len, separators))}
            yield pa.RecordBatch.from_pylist([vars(byte_range) | quote_stats | totals])

        summary_fields = StructType.fromDDL(
            "flips bigint, settles boolean, climbs array<bigint>, counts array<bigint>"
        )
        summaries = materialize(
            ranges.read(
                summarize_range, StructType([*ranges.df.schema, *summary_fields])
            )
        )
        # A range that ends in the same quote state however it starts resets the state, so count flips from the last reset.
        flip_measures = {
            "flipped": running_sum("flips"),
            "all_flips": group_sum("flips"),
        }
        prev_reset_state = lag_value(expr("if(settles, flips, NULL)"))
        quote_states = summaries.reduced(
            with_window_measures(
                summaries, ["start"], "path", **flip_measures, settled=prev_reset_state
            )
        )
        quote_states = with_window_measures(
            quote_states,
            ["start"],
            "path",
            outdated=running_max(expr("flipped - flips - settled")),
        )
        quote_states = quote_states.selectExpr(
            "*", "(flipped - flips - coalesce(outdated, 0)) % 2 = 1 AS quoted"
        )
        resolved_df = quote_states.selectExpr(
            "*", "climbs[int(quoted)] AS climb", "counts[int(quoted)] AS count"
        )
        total_measures = {
            "climbed": running_sum("climb"),
            "all_climbs": group_sum("climb"),
            "counted": running_sum("count"),
        }
        annotated_df = with_window_measures(
            summaries.reduced(resolved_df), ["start"], "path", **total_measures
        ).selectExpr(
            *ranges.df.columns,
            "quoted",
            "climbed - climb AS depth",
            "counted - count AS separators",
            "all_flips % 2 = 0 AND all_climbs = 0 AS balanced",
        )
        return replace(ranges, df=annotated_df)

    def records(
        self, file: pa.NativeFile, byte_range: ByteRange
    ) -> tuple[bytes, np.ndarray, bool]:
        """Read the records of a range annotated by :meth:`located`.

        Returns their bytes, the record boundary offsets within those bytes, and whether the last record ends the file.
        Each record includes its trailing separator, except the file's last record, which has none and may be empty.
        """
        data = file.read_at(byte_range.end - byte_range.start, byte_range.start)
        separators, quoted, depth = self._scan(
            self.mark(data, file, byte_range.start), byte_range.quoted, byte_range.depth
        )
        record_starts = (
            separators + 1 if byte_range.start else np.append(0, separators + 1)
        )
        if not len(record_starts):
            return b"", np.zeros(1, np.int64), False
        end, next_separators = byte_range.end, ()
        for chunk in read_chunks(file, byte_range.end, byte_range.length):
            next_separators, quoted, depth = self._scan(
                self.mark(chunk, file, end), quoted, depth
            )
            end += int(next_separators[0]) + 1 if len(next_separators) else len(chunk)
            if end - byte_range.start - record_starts[-1] > LONGEST_RECORD:
                raise ValueError(
                    f"{byte_range.path} has a record of over {LONGEST_RECORD} bytes"
                )
            if len(next_separators):
                break
        content = data[record_starts[0] :] + b"".join(
            read_chunks(file, byte_range.end, end)
        )
        return (
            content,
            np.append(record_starts - record_starts[0], len(content)),
            not len(next_separators),
        )
