"""Search of stock-exchange listings in CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkminer.operators import filters
from sparkminer.session import run_dir
from sparkminer.sources import files

LISTING_SCHEMA = "Symbol string, Name string, `Last Sale` string, Country string, Sector string"
PHRASES = ("Technology", "Industrial", "United States")


def listing_name_search(spark: SparkSession, csv_files: str, phrases: tuple[str, ...] = PHRASES) -> DataFrame:
    """``(symbol, name)`` of the listings in header CSV files whose name holds a phrase; also written as text files."""
    listings = files.read_csv(spark, csv_files, LISTING_SCHEMA, escape='"', recursiveFileLookup=True)
    found = filters.filter_contains_any(listings, "Name", phrases, ["Symbol", "Name"]).select(
        F.col("Symbol").alias("symbol"), F.col("Name").alias("name"))
    files.write_text(found, f"{run_dir(spark, 'listings')}/found")
    return found
