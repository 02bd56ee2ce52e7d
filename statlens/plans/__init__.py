"""Predefined jobs over the tables in :mod:`statlens.sources.tables`.

Every job takes ``(spark, data_dir)`` and returns its main result. Jobs that also write reports or exports take an
``output_dir``. Where a job can be expressed in plain SQL, ``sql/<job>.sql`` holds the equivalent DuckDB query, and the
tests check the job's output against it.
"""

from __future__ import annotations

from importlib import resources


def get_equivalent_sql(job_name: str) -> str | None:
    """Return the DuckDB query equivalent to a job, or ``None`` if there is none."""
    sql_file = resources.files(__name__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
