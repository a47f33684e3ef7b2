"""Each job with reference SQL must return exactly the rows DuckDB computes from the same tables."""

import os

import pytest

from access_ledger.jobs import JOBS, reference_sql
from tests.compare import diff_summary, duckdb_rows, rows_of

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    got = rows_of(JOBS[name](spark, root))
    want = duckdb_rows(root, SQL[name])
    assert got == want, diff_summary(got, want)
