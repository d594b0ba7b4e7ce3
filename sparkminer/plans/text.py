"""Corpus-line counting jobs: word counts by four tokenizers, keyword count, top word and bigrams.

Jobs whose result is a file write tab-separated text into their run folder and return the
counts read back from that folder with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkminer.operators import text
from sparkminer.session import read_table, run_dir
from sparkminer.sources import files

WORD_COUNT_SCHEMA = "word string, count bigint"


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines").select("corpus", "line")


def _write_and_read(spark: SparkSession, df: DataFrame, job: str, schema: str, path: str | None = None) -> DataFrame:
    path = path or f"{run_dir(spark, job)}/out"
    files.write_text(df, path)
    return files.read_delimited(spark, path, schema)


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip each line, split on single spaces (empty tokens kept), count, write as text."""
    counts = text.word_count_space(corpus_lines(spark, tables_dir))
    return _store_counts(spark, counts, "word_count_space")


def _store_counts(spark: SparkSession, counts: DataFrame, job: str) -> DataFrame:
    """Write the counts as tab-separated text parts and return them from a Parquet copy.

    Tokens can contain tabs or newlines, which a text file cannot round-trip, so the returned
    frame is the exact copy written next to the text parts.
    """
    root = run_dir(spark, job)
    files.write_parquet(counts, f"{root}/counts", mode="overwrite")
    stored = spark.read.parquet(f"{root}/counts")
    files.write_text(stored, f"{root}/text")
    return stored


def word_count_nonword(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = text.word_count_nonword(corpus_lines(spark, tables_dir))
    return _store_counts(spark, counts, "word_count_nonword")


def word_sample(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Ten words drawn without replacement (seeded) from the non-word counts, with their counts."""
    counts = text.word_count_nonword(corpus_lines(spark, tables_dir))
    return text.sample_rows(counts, "word", n, seed)


def word_count_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = text.word_count_boundary(corpus_lines(spark, tables_dir), case_sensitive=True)
    return _store_counts(spark, counts, "word_count_boundary")


def word_count_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = text.word_count_boundary(corpus_lines(spark, tables_dir), case_sensitive=False)
    return _store_counts(spark, counts, "word_count_upper")


def keyword_count(spark: SparkSession, tables_dir: str, keyword: str = "Orvath",
                  corpora: tuple[str, ...] = ("amber", "basalt")) -> DataFrame:
    """Exact matches of one keyword in the bag union of two corpora, written as a text file."""
    lines = corpus_lines(spark, tables_dir)
    parts = [lines.where(F.col("corpus") == c) for c in corpora]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return _write_and_read(spark, text.keyword_count(union, keyword), "keyword_count", "keyword string, count bigint")


def top_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_word(corpus_lines(spark, tables_dir))


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = text.bigram_count(corpus_lines(spark, tables_dir))
    return _store_counts(spark, counts, "bigram_count")


def top_bigram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commonest bigram, written as a single text row."""
    top = text.top_bigram(corpus_lines(spark, tables_dir))
    return _store_counts(spark, top, "top_bigram")
