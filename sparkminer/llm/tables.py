"""Intermediate tables of the corpus operators, kept as Parquet in the session's shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkminer.session import stored


def numbered(rows: DataFrame, name: str = "row") -> DataFrame:
    """Store the rows with a number each, from 0 without gaps, which tells apart rows with equal or no ids."""
    at, part = "stored_at", F.shiftright("stored_at", 33)
    rows = stored(rows.withColumn(at, F.monotonically_increasing_id()), "numbered_rows")
    sizes = rows.groupBy(part.alias("stored_part")).agg(F.count("*").alias("n"), F.min(at).alias("first"))
    before = F.sum("n").over(Window.orderBy("stored_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("stored_part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("stored_shift"))
    # one row for each partition
    return (rows.join(F.broadcast(starts), part == F.col("stored_part")).withColumn(name, F.col(at) + F.col("stored_shift"))
            .drop(at, "stored_part", "stored_shift"))


def numbered_table(table: DataFrame, name: str = "row") -> DataFrame:
    """Number the rows of a table as it was read, from 0 without gaps, by their places in its Parquet files.

    The places are stable, so nothing is stored again.  The rows must be those of the files: after an ``explode`` or a
    join, use ``numbered``.  Rows that come from no file are stored and numbered by it.
    """
    file, place = "stored_file", "stored_place"
    try:
        rows = table.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    except AnalysisException:
        return numbered(table, name)
    sizes = rows.groupBy(F.col(file).alias("file_path")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("file_path", F.coalesce(before, F.lit(0)).alias("stored_start"))
    # one row for each file
    return (rows.join(F.broadcast(starts), F.col(file) == F.col("file_path")).withColumn(name, F.col("stored_start") + F.col(place))
            .drop(file, place, "file_path", "stored_start"))
