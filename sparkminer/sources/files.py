"""File sources and sinks.

Readers return DataFrames with declared columns; parsers turn raw text rows (as read from
files, or as rows of a table) into typed relational forms without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkminer.functions.text import col_of, strip


DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan files or folders line by line into ``(line)``."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """Header CSV; every column is a string unless a schema is given."""
    reader = spark.read.option("header", True)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json_feed(spark: SparkSession, paths, schema: StructType | str | None = None) -> DataFrame:
    """Whole-file (multi-line) JSON documents; pass a declared schema to skip inference."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parse_baskets(lines: DataFrame, id_col: str = "basket_id", line_col: str = "line") -> DataFrame:
    """``(basket_id, items array<bigint>)``: the distinct integer tokens of each line, sorted.

    Non-integer tokens are ignored and an empty line is an empty basket.
    """
    toks = F.split(strip(line_col), r"(?U)\s+", -1)
    ints = F.filter(toks, lambda t: t.rlike(r"^[+-]?[0-9]+$"))
    items = F.array_sort(F.array_distinct(F.transform(ints, lambda t: t.try_cast("bigint"))))
    items = F.filter(items, lambda x: x.isNotNull())
    return lines.select(F.col(id_col).alias("basket_id"), items.alias("items"))


def parse_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(src, dst)`` from the first two white-space fields of each line."""
    f = F.split(strip(line_col), r"(?U)\s+", -1)
    return lines.select(F.get(f, 0).alias("src"), F.get(f, 1).alias("dst")).where(
        F.col("dst").isNotNull() & (F.col("src") != "")
    )


def parse_adjacency(rows: DataFrame, vertex_col: str = "vertex", neighbors_col: str = "neighbors") -> DataFrame:
    """Undirected edge table ``(src, dst)``, ``src < dst``, from ``vertex n1,n2,...`` rows.

    Neighbours are split on ',' and trimmed; empty or non-integer parts are ignored. An edge exists
    when either end lists the other; self-edges and repeats are dropped.
    """
    parts = F.transform(F.split(F.col(neighbors_col), ",", -1), strip)
    parts = F.transform(F.filter(parts, lambda p: p.rlike(r"^[+-]?[0-9]+$")), lambda p: p.try_cast("bigint"))
    pairs = rows.select(F.col(vertex_col).cast("bigint").alias("v"), F.explode(parts).alias("n")).where(
        F.col("n").isNotNull() & F.col("v").isNotNull() & (F.col("v") != F.col("n"))
    )
    return pairs.select(F.least("v", "n").alias("src"), F.greatest("v", "n").alias("dst")).distinct()


def parse_labeled_points(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(label double, features array<double>)`` from decimal numbers between commas, spaces or tabs; others give null."""
    tokens = F.split(F.regexp_replace(line_col, r"^[, \t]+|[, \t]+$", ""), r"[, \t]+", -1)
    nums = F.transform(tokens, lambda t: F.when(t.rlike(DECIMAL), t.try_cast("double")))
    return lines.select(F.get(nums, 0).alias("label"), F.slice(nums, 2, F.size(nums)).alias("features"))


def parse_lexicon(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, score)`` from tab-separated ``word<TAB>score`` lines; a bare word gets a null score."""
    f = F.split(F.col(line_col), "\t", -1)
    return lines.select(F.get(f, 0).alias("word"), F.get(f, 1).try_cast("int").alias("score"))


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Basket files, one space-separated basket per line, numbered by a stable per-line id."""
    lines = read_text_lines(spark, path).select(F.col("value").alias("line"))
    return parse_baskets(lines.withColumn("basket_id", F.monotonically_increasing_id()))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Link files: the first two white-space fields of each line as ``(src, dst)``."""
    return parse_edges(read_text_lines(spark, path).select(F.col("value").alias("line")))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``vertex<TAB or space>n1,n2,...`` files as an undirected ``(src, dst)`` edge table."""
    f = F.split(strip("value"), r"(?U)\s+", 2)
    rows = read_text_lines(spark, path).select(F.get(f, 0).try_cast("bigint").alias("vertex"),
                                               F.coalesce(F.get(f, 1), F.lit("")).alias("neighbors"))
    return parse_adjacency(rows.where(F.col("vertex").isNotNull()))


def read_labeled_points(spark: SparkSession, path: str) -> DataFrame:
    """Numeric rows, label first, as ``(label, features)``."""
    return parse_labeled_points(read_text_lines(spark, path).select(F.col("value").alias("line")))


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``word<TAB>score`` files, or plain word lists (null score)."""
    return parse_lexicon(read_text_lines(spark, path).select(F.col("value").alias("line")))


def write_text(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False, mode: str = "overwrite") -> None:
    """Write each row as one delimited text line (nulls as empty fields)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t") -> DataFrame:
    """Read what ``write_text`` wrote, with a declared schema."""
    return spark.read.schema(schema).option("sep", sep).option("header", False).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = (),
                  dynamic_overwrite: bool = False) -> None:
    """Append, overwrite or fail-if-present, optionally partitioned.

    ``dynamic_overwrite`` replaces only the partitions present in ``df`` (rerun-safe loads).
    """
    w = df.write.mode(mode)
    if dynamic_overwrite:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def rows_text(df: DataFrame, sep: str = "\t") -> DataFrame:
    """The text lines ``write_text`` would write, as a ``(value)`` frame."""
    return df.select(F.concat_ws(sep, *[F.coalesce(col_of(c).cast("string"), F.lit("")) for c in df.columns]).alias("value"))
