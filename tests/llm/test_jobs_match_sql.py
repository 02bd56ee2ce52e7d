"""Tests that corpus jobs with an equivalent SQL query return the same results as DuckDB."""

import duckdb
import pytest

from statlens.llm import jobs
from tests.support import assert_rows


@pytest.mark.parametrize(
    "name", [name for name in vars(jobs) if jobs.equivalent_sql(name)]
)
def test_job_matches_equivalent_sql(spark, larger_sample_dir, name):
    result_df = getattr(jobs, name)(spark, larger_sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs.equivalent_sql(name))
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
