"""Every job that has reference SQL returns exactly what the SQL returns.

The SQL runs in DuckDB over the same Parquet tables; results are compared as
multisets, and in order when the SQL orders its rows. Doubles must be equal
bit for bit: every mean, share and score is derived from exact integers with
the same final operations on both sides, so summation order cannot matter.
"""

from __future__ import annotations

import pytest

from reelstat import jobs
from reelstat.plans.sql import reference_sql
from tests.compare import assert_same, duckdb_rows, is_ordered
from tests.conftest import data_folders, data_root

SQL = reference_sql()


@pytest.mark.parametrize("folder", data_folders("sf0.01"))
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, path)
    got = df.collect()
    cols, want = duckdb_rows(path, SQL[name])
    assert_same(got, df.columns, want, cols, is_ordered(SQL[name]))
