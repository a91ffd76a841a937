"""Each job with an expected-result SQL file gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from comarca import jobs
from comarca.plans.sql import expected_sql
from tests.compare import rows_of_duckdb, rows_of_spark

SQL = expected_sql()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    result = getattr(jobs, name)(spark, folder)
    names, expected = rows_of_duckdb(folder, SQL[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in names]
    got = rows_of_spark(result)
    assert len(got) == len(expected)
    mismatched = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not mismatched, mismatched[:3]
