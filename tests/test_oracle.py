"""Every job that has a DuckDB statement returns exactly its rows, on the
smallest tables and on the tables with nulls, repeated rows and keys."""

import pytest

from ledgerline.plans import jobs
from ledgerline.sql import oracle_queries
from support import canon_rows, data_dir, diff, duckdb_rows

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder):
    d = data_dir(folder)
    df = getattr(jobs, name)(spark, d)
    cols, expected = duckdb_rows(SQL[name], d)
    assert df.columns == cols
    got, want = canon_rows(df.collect()), canon_rows(expected)
    assert got == want, diff(want, got)
