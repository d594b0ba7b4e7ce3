"""Every job that has reference SQL returns the same rows as the SQL, on the mid-size and the odd tables."""

import os

import pytest

from sparkminer.jobs import JOBS
from sparkminer.plans.sql import oracle_queries
from tests.compare import assert_same_rows, duck

SQL = oracle_queries()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    if name not in JOBS:
        pytest.skip("job needs staging outside the library")
    df = JOBS[name](spark, tables)
    cols, expected = duck(tables, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], expected)
