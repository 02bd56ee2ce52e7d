"""Storage for a job's side outputs: reports, quarantined rows, exports and weights."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from statlens.session import new_scratch_path
from statlens.sources.csv_export import export_csv
from statlens.sources.versions import (
    get_latest_version,
    new_version,
    read_text,
    write_text,
)

log = logging.getLogger(__name__)


class Outputs:
    """Stores named outputs in one folder. Writing to an existing name overwrites it.

    If no folder is given, a new one under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "outputs")
        log.info("job outputs are in %s", self.folder)

    def path(self, name: str) -> str:
        """Return the folder path of the named output."""
        return f"{self.folder}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and return a DataFrame backed by the written files."""
        with new_version(self.spark, self.path(name)) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_table(self, name: str) -> DataFrame:
        """Read the latest version of a stored table."""
        return self.spark.read.parquet(get_latest_version(self.spark, self.path(name)))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Export a DataFrame as CSV."""
        export_csv(df, self.path(name))

    def write_json(self, name: str, document: object) -> None:
        """Write a small JSON document."""
        with new_version(self.spark, self.path(name)) as path:
            write_text(self.spark, f"{path}/document.json", json.dumps(document))

    def read_json(self, name: str) -> object:
        """Read the latest version of a stored JSON document."""
        return json.loads(
            read_text(
                self.spark,
                f"{get_latest_version(self.spark, self.path(name))}/document.json",
            )
        )
