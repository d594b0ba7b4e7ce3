"""Portfolio jobs: return moments and minimum-variance weights for every portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkminer.operators import portfolio as Q
from sparkminer.session import read_table


def asset_return_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.return_moments(read_table(spark, tables_dir, "asset_returns"))


def min_variance_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.min_variance_portfolios(asset_return_moments(spark, tables_dir))
