"""Save and load several named tables as a single bundle."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statlens.session import run_concurrently
from statlens.sources.versions import (
    get_latest_version,
    new_version,
    read_text,
    write_text,
)

_MANIFEST_FILE = "manifest.json"


def save_bundle(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Atomically replace the bundle in ``folder``. Readers see either all of the old tables or all of the new ones."""
    manifest = [
        {"name": name, "folder": f"table_{index}", "schema": df.schema.jsonValue()}
        for index, (name, df) in enumerate(tables.items(), start=1)
    ]
    with new_version(spark, folder) as path:
        run_concurrently(
            spark,
            lambda entry: tables[entry["name"]].write.parquet(
                f"{path}/{entry['folder']}"
            ),
            manifest,
        )
        write_text(spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest))


def load_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load all tables from the latest version of the bundle in ``folder``, keyed by name."""
    path = get_latest_version(spark, folder)
    return {
        entry["name"]: spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            f"{path}/{entry['folder']}"
        )
        for entry in json.loads(read_text(spark, f"{path}/{_MANIFEST_FILE}"))
    }
