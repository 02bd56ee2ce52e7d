"""Read folders into DataFrames of whole files, numbered lines, or records produced by a custom Python parser."""

from __future__ import annotations

import codecs
import math
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    posexplode,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from statlens.functions.columns import named_exprs
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import group_sum, with_window_measures, running_sum
from statlens.operators.sizing import checkpointed, materialize
from statlens.sources.ranges import (
    END_QUOTE,
    QUOTE,
    SEPARATOR,
    Framing,
    ByteRange,
    ByteRanges,
    read_chunks,
    resolve_file_system,
    classify_bytes,
    count_repeats_before,
)
from statlens.sources.versions import make_folder

SPLIT_BYTES = 8 * 2**20

_BYTES_PER_TASK = 128 * 2**20
_OPEN_COST_BYTES = 64 * 2**10
_ROWS_PER_BATCH = 2048
_LINES_SCHEMA = "path string, line_no bigint, line binary"


@dataclass(frozen=True)
class Folder:
    """A folder's files grouped by size: ``small`` as (path, length, content) rows and ``large`` as byte ranges."""

    small: DataFrame
    large: ByteRanges | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        pattern: str = "*",
        split_bytes: float = SPLIT_BYTES,
    ) -> Folder:
        """List a folder recursively, splitting files larger than ``split_bytes`` into byte ranges of that size.

        Following Spark's convention, names starting with '_' or '.' mark temporary or metadata files and are skipped.
        """
        if split_bytes < 1:
            raise ValueError("split_bytes must be positive")
        files_df = spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )
        files_df = files_df.select(
            col("_metadata.file_path").alias("path"), "length", "content"
        )
        is_small = col("length") <= min(split_bytes, 2**62)
        num_files, small_bytes, large_bytes = files_df.agg(
            count("*"),
            *[
                F.sum(when(condition, col("length")))
                for condition in (is_small, ~is_small)
            ],
        ).first()
        # Coalesce small files into balanced partitions. By default Spark would launch a task for every few dozen files.
        num_partitions = math.ceil(
            ((small_bytes or 0) + _OPEN_COST_BYTES * num_files) / _BYTES_PER_TASK
        )
        small_df = files_df.where(is_small).coalesce(
            max(num_partitions, spark.sparkContext.defaultParallelism)
        )
        # Spark lists empty files but does not scan them. Add them back so they can be reported as errors.
        if num_files != len(files_df._jdf.inputFiles()):
            empty_files_df = _list_input_files(files_df).join(
                files_df.select("path"), "path", "left_anti"
            )
            small_df = small_df.union(empty_files_df.selectExpr("path", "0", "X''"))
        large_df = files_df.where(~is_small).select("path", "length")
        return cls(
            small_df,
            (
                ByteRanges.of(large_df, large_bytes, int(split_bytes))
                if large_bytes
                else None
            ),
        )

    @classmethod
    def of(cls, files: Folder | DataFrame) -> Folder:
        """Return a ``Folder`` unchanged, or wrap a (path, content) DataFrame as a folder of small files."""
        return files if isinstance(files, Folder) else cls(files)

    def rows(
        self,
        read_small: Callable[[DataFrame], DataFrame],
        read_large: Callable[[ByteRanges], DataFrame],
    ) -> DataFrame:
        """Read the small and large files with their respective readers and union the results."""
        small_rows_df = read_small(self.small)
        return (
            small_rows_df.unionByName(read_large(self.large))
            if self.large
            else small_rows_df
        )


def _list_input_files(files_df: DataFrame) -> DataFrame:
    """Return a scan's input file paths as a DataFrame, without transferring the list out of the JVM."""
    spark = files_df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(files_df._jdf.inputFiles()).toSeq()
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        regexp_replace("value", "^file:/+", "file:/").alias("path")
    )


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read each file in a folder as ``(path, length, content)``. Use :meth:`Folder.open` if files may be large."""
    return Folder.open(spark, folder, pattern, math.inf).small


def _read_byte_at(file: pa.NativeFile, position: int) -> bytes:
    return file.read_at(1, position) if position < file.size() else b""


def _find_field_quotes(
    data: bytes, file: pa.NativeFile, start: int, delimiters: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and token types of unescaped quotes, i.e. the last quote of each odd-length run.

    A run can open a quoted field only at the start of a field, directly after one of the ``delimiters``.
    """
    preceding_quotes = count_repeats_before(file, start, b'"')
    lookbehind = max(map(len, delimiters))
    prefix = b"".join(
        read_chunks(
            file,
            max(start - preceding_quotes - lookbehind, 0),
            start - preceding_quotes,
        )
    ).rjust(lookbehind, b"\n")
    prefix += b'"' * (preceding_quotes % 2)
    buffer = np.frombuffer(
        prefix + data + _read_byte_at(file, start + len(data)), np.uint8
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(buffer == ord('"'), prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    offsets = run_ends - 1 - len(prefix)
    mask = ((run_ends - run_starts) % 2 == 1) & (offsets >= 0) & (offsets < len(data))
    preceding_bytes = buffer[run_starts[mask, None] + np.arange(-lookbehind, 0)]
    follows_delimiter = [
        (preceding_bytes[:, -len(delimiter) :] == list(delimiter)).all(axis=1)
        for delimiter in delimiters
    ]
    return offsets[mask], np.where(np.any(follows_delimiter, axis=0), QUOTE, END_QUOTE)


def _build_line_framing(lone_cr: bool, field_separator: str | None) -> Framing:
    newline_chars = "\n\r" if lone_cr else "\n"

    def classify_line_bytes(data: bytes, file: pa.NativeFile, start: int) -> np.ndarray:
        token_types = classify_bytes(data, dict.fromkeys(newline_chars, SEPARATOR))
        if field_separator:
            delimiters = [
                codecs.BOM_UTF8,
                *map(str.encode, [*newline_chars, field_separator]),
            ]
            token_types.put(*_find_field_quotes(data, file, start, delimiters))
        if lone_cr:
            next_bytes = data[1:] + _read_byte_at(file, start + len(data))
            offsets_before_lf = np.flatnonzero(
                np.frombuffer(next_bytes, np.uint8) == ord("\n")
            )
            token_types[
                offsets_before_lf[
                    np.frombuffer(data, np.uint8)[offsets_before_lf] == ord("\r")
                ]
            ] = 0
        return token_types

    return Framing(classify_line_bytes)


def _read_range_lines(
    file: pa.NativeFile, byte_range: ByteRange, framing: Framing
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of a byte range annotated by :meth:`Framing.located`, without their line terminators."""
    content, boundaries, is_last = framing.records(file, byte_range)
    data = np.frombuffer(content, np.uint8)
    starts = boundaries[:-1]
    ends = boundaries[1:].copy()
    terminated_ends = ends[: len(ends) - is_last]
    terminated_ends -= 1
    terminated_ends -= (
        (terminated_ends > starts[: len(terminated_ends)])
        & (data[terminated_ends] == ord("\n"))
        & (data[terminated_ends - 1] == ord("\r"))
    )
    if num_lines := len(starts) - (is_last and starts[-1] == ends[-1]):
        buffers = map(
            pa.py_buffer, [np.column_stack([starts, ends]).astype(np.int32), content]
        )
        lines_and_terminators = pa.Array.from_buffers(
            pa.binary(), 2 * num_lines - 1, [None, *buffers]
        )
        line_numbers = np.arange(num_lines) + (
            byte_range.separators + 2 if byte_range.start else 1
        )
        lines = lines_and_terminators.take(2 * np.arange(num_lines))
        yield pa.record_batch(
            {
                "path": pa.repeat(byte_range.path, num_lines),
                "line_no": line_numbers,
                "line": lines,
            }
        )


def read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    *,
    lone_cr: bool = True,
    field_separator: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all UTF-8 files under a folder as ``(path, line_no, line)``, numbering lines from 1 within each file.

    Lines end at LF, CRLF or, with ``lone_cr``, a bare CR. If ``field_separator`` is set, lines are treated as delimited
    records, and a line break inside a field that starts with a double quote does not end the line. Files larger than
    ``split_bytes`` are read in byte ranges of that size, with identical lines and numbering. Lines are never shuffled.
    """
    framing = _build_line_framing(lone_cr, field_separator)

    def split_whole_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            file = pa.BufferReader(content.as_buffer())
            full_range = ByteRange(
                path=path.as_py(),
                length=file.size(),
                start=0,
                end=file.size(),
                quoted=False,
                depth=0,
            )
            yield from _read_range_lines(file, full_range, framing)

    def read_small_files(files_df: DataFrame) -> DataFrame:
        files_df = files_df.where("length > 0")
        newline_pattern = r"\r\n|\n|\r" if lone_cr else r"\r\n|\n"
        if field_separator:
            return decode_lines(files_df.mapInArrow(split_whole_files, _LINES_SCHEMA))
        lines = split(
            regexp_replace(
                col("content").cast("string"), rf"(?:{newline_pattern})\z", ""
            ),
            newline_pattern,
        )
        return files_df.select("path", posexplode(lines)).selectExpr(
            "path", "pos + 1L AS line_no", "col AS line"
        )

    def read_large_files(ranges: ByteRanges) -> DataFrame:
        return decode_lines(
            framing.located(ranges).read(
                lambda file, byte_range: _read_range_lines(file, byte_range, framing),
                _LINES_SCHEMA,
            )
        )

    def decode_lines(lines_df: DataFrame) -> DataFrame:
        return lines_df.withColumn("line", col("line").cast("string"))

    return Folder.open(spark, folder, pattern, split_bytes).rows(
        read_small_files, read_large_files
    )


@dataclass(frozen=True)
class RecordParser:
    """Converts the dictionaries yielded by a parser into rows of (path, problem, record_no) plus ``fields``.

    Records are numbered from 1 within each file. If the parser raises one of the exception types in ``faults``, the
    file's records are discarded and replaced by a single row with the error in ``problem``.
    """

    fields: StructType
    faults: tuple[type[Exception], ...]

    def _schema(self, metadata_ddl: str) -> StructType:
        return StructType(
            [
                *StructType.fromDDL(
                    f"{metadata_ddl}, problem string, record_no bigint"
                ),
                *self.fields,
            ]
        )

    def _rows(
        self, metadata: dict, parse: Callable[..., Iterable[dict]], *parse_args: object
    ) -> Iterator[dict]:
        try:
            for record_no, record in enumerate(parse(*parse_args), start=1):
                yield {**record, **metadata, "record_no": record_no}
        except self.faults as error:
            yield {**metadata, "problem": f"{type(error).__name__}: {error}"}

    def of_files(
        self, files_df: DataFrame, parse: Callable[[bytes], Iterable[dict]]
    ) -> DataFrame:
        """Parse small files given as (path, content), buffering each file's rows until it is fully parsed."""
        schema = self._schema("path string")
        arrow_schema = to_arrow_schema(schema)

        def parse_file(path: pa.Scalar, content: pa.Scalar) -> list[dict]:
            rows = list(
                self._rows({"path": path.as_py()}, parse, content.as_py() or b"")
            )
            return rows[-1:] if rows and "problem" in rows[-1] else rows

        def parse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for file in zip(*batch.columns)
                for row in parse_file(*file)
            )
            return _to_record_batches(rows, arrow_schema)

        return files_df.select("path", "content").mapInArrow(parse_partition, schema)

    def staged(
        self,
        ranges: ByteRanges,
        parse: Callable[[pa.NativeFile, ByteRange], Iterable[dict]],
    ) -> DataFrame:
        """Parse byte ranges and checkpoint the rows for per-file validation. ``_range`` is the range's start offset."""
        schema = self._schema("path string, _range bigint")
        arrow_schema = to_arrow_schema(schema)

        def parse_range(
            file: pa.NativeFile, byte_range: ByteRange
        ) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                self._rows(
                    {"path": byte_range.path, "_range": byte_range.start},
                    parse,
                    file,
                    byte_range,
                ),
                arrow_schema,
            )

        return checkpointed(ranges.read(parse_range, schema))

    @staticmethod
    def settled(staged_df: DataFrame) -> DataFrame:
        """Renumber the records of valid files across ranges, and keep only the first error of each invalid file."""
        range_stats = materialize(
            staged_df.groupBy("path", "_range").agg(
                *named_exprs(rows="count(*)", problem="max(problem)")
            )
        )
        errors_df = (
            range_stats.df.where("problem IS NOT NULL")
            .groupBy("path")
            .agg(*named_exprs(problem="min_by(problem, _range)"))
        )
        measures = {
            "through": running_sum("rows"),
            "faults": group_sum(expr("int(problem IS NOT NULL)")),
        }
        valid_ranges_df = with_window_measures(
            range_stats, ["_range"], "path", **measures
        ).where("faults = 0")
        record_offsets = range_stats.reduced(
            valid_ranges_df.selectExpr("path", "_range", "through - rows AS _earlier")
        )
        records_df = lookup_join(
            staged_df, record_offsets, ["path", "_range"]
        ).withColumn("record_no", expr("record_no + _earlier"))
        return records_df.drop("_range", "_earlier").unionByName(
            errors_df, allowMissingColumns=True
        )


def _to_record_batches(
    rows: Iterator[dict], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)


@contextmanager
def new_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries and speculative execution are safe."""
    temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path, buffer_size=2**16) as stream:
        yield stream
    system.move(temp_path, path)


def restore_files(files_df: DataFrame, folder: str) -> None:
    """Write a ``(name, content)`` DataFrame as files under a folder, directly from the executors.

    Consecutive rows with the same name within a partition are concatenated into one file, which may be of any size.
    """
    uri = make_folder(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(uri)
        ensure_dir = cache(file_system.create_dir)
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["content"])
        )
        for name, chunks in groupby(rows, key=lambda row: row[0]):
            target_path = posixpath.normpath(f"{root}/{name}")
            if not target_path.startswith(f"{posixpath.normpath(root)}/"):
                raise ValueError(f"{name!r} lies outside the folder")
            ensure_dir(posixpath.dirname(target_path))
            with new_file(file_system, target_path) as stream:
                stream.writelines(content.as_py() or b"" for _, content in chunks)
        yield from ()

    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
