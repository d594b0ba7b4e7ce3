"""Substring filters and log mining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Browser markers the log miner counts; they overlap (most agents carry 'Mozilla').
LOG_MARKERS = ("Mozilla", "compatible", "iPhone")


def filter_contains_any(df: DataFrame, col: str, needles: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``col`` contains any needle, case-sensitively (null never matches)."""
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.coalesce(F.col(col).contains(n), F.lit(False))
    out = df.where(cond)
    return out.select(*columns) if columns else out


def log_errors(lines: DataFrame, needle: str = "error", line_col: str = "line") -> DataFrame:
    """Lines containing ``needle`` anywhere, case-sensitively, whatever the status code."""
    return lines.where(F.col(line_col).contains(needle))


def log_marker_counts(errors: DataFrame, markers: Sequence[str] = LOG_MARKERS, line_col: str = "line") -> DataFrame:
    """``(marker, count)``: 'total' plus one row per marker, in one scan of the error lines."""
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col(line_col).contains(m)).alias(m) for m in markers
    ]
    wide = errors.agg(*aggs)
    names = ["total", *markers]
    return wide.unpivot([], names, "marker", "count").select("marker", F.col("count").cast("bigint"))


def log_marker_union(errors: DataFrame, markers: Sequence[str] = LOG_MARKERS, line_col: str = "line") -> DataFrame:
    """Bag union of the per-marker subsets, in one scan: a row per (line, marker it contains)."""
    arr = F.array(*[F.lit(m) for m in markers])
    found = F.filter(arr, lambda m: F.col(line_col).contains(m))
    others = [c for c in errors.columns]
    return errors.select(F.explode(found).alias("marker"), *others)
