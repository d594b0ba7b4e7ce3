"""Access-log mining and post search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkminer.operators import filters
from sparkminer.session import read_table

# Needles the post search looks for (an emoji and a link prefix).
POST_NEEDLES = ("🔥", "https://")


def error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "access_log").select("file", "line_no", "line")
    return filters.log_errors(log)


def log_error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_lines(spark, tables_dir)


def access_log_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines are cached once and reused by the total and the marker counts."""
    errors = error_lines(spark, tables_dir).select("line").cache()
    return filters.log_marker_counts(errors)


def log_marker_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.log_marker_union(error_lines(spark, tables_dir)).select("marker", "file", "line_no", "line")


def tweet_text_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = read_table(spark, tables_dir, "tweets")
    return filters.filter_contains_any(posts, "text", POST_NEEDLES, ["tweet_id", "user_name", "text"])
