"""Plan shape: filters reach the Parquet scan, columns are pruned, relational jobs stay in the JVM."""

import os

import pytest
from sparkminer.plans import logs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    d = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(d):
        pytest.skip("no sf0.001 tables")
    return d


def test_error_filter_is_pushed_and_columns_pruned(spark, small):
    p = plan(logs.log_error_lines(spark, small))
    assert "PushedFilters: [IsNotNull(line), StringContains(line,error)]" in p
    p2 = plan(logs.tweet_text_search(spark, small))
    assert "ReadSchema: struct<tweet_id:bigint,user_name:string,text:string>" in p2
