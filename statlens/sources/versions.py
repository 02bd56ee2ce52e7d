"""Versioned storage that replaces results without deleting earlier ones.

Each write goes to a new numbered subfolder and is committed by a marker file. Readers use the latest committed
version, so they never see a partial write, and a crash leaves the previous version in place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMPLETE"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, so all of Spark's URI schemes and credentials work here too."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is missing, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    matches = (
        re.fullmatch(r"v(\d{6,})", entry.getPath().getName()) for entry in entries
    )
    return sorted(int(match[1]) for match in matches if match)


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an unused path under ``folder`` and commit it as the latest version if the block succeeds."""
    path = f"{folder}/v{max(_list_version_numbers(spark, folder), default=0) + 1:06d}"
    yield path
    write_text(spark, f"{path}/{_COMMIT_MARKER}", "")


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or ``None`` if there is none."""
    paths = (
        f"{folder}/v{version:06d}"
        for version in reversed(_list_version_numbers(spark, folder))
    )
    return next(
        (path for path in paths if exists(spark, f"{path}/{_COMMIT_MARKER}")), None
    )


def get_latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version. Raises ``FileNotFoundError`` if there is none."""
    path = find_latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"nothing has been stored in {folder}")
    return path
