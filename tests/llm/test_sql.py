"""Test jobs that can be expressed in SQL against their reference queries in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from crashmart.llm import queries
from crashmart.plans.cross_checks import read_cross_check_sql


@pytest.mark.parametrize(
    ("job", "name"),
    [(queries.line_dedup, "kept_lines"), (queries.substring_dedup, "kept_words")],
)
def test_job_matches_reference_sql(spark, tiny_data, job, name):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{tiny_data}/documents.parquet'")
    expected = connection.sql(read_cross_check_sql(name, queries.SQL_FOLDER))
    result_df = job(spark, tiny_data)
    assert result_df.columns == expected.columns and sorted(
        result_df.collect()
    ) == sorted(expected.fetchall())
