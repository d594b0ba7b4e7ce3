"""Corpus jobs over a folder of tables: each reads whole tables and runs one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkminer.llm import (
    exact_dedup, language, line_chunks, mixing, near_dedup, packing, personal_data, phrases, quality, top_k, warc,
)
from sparkminer.session import read_table, run_dir


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier document holds too."""
    return line_chunks.drop_repeated_chunks(read_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where e-mail addresses, IP addresses, card numbers and phone numbers stand in every document."""
    return personal_data.summarize(personal_data.find_personal_data(read_table(spark, tables_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a training mix with weighted sources takes each document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens; tokenizers lie in ``TOKENIZER_DIR`` by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), keep_ids=False)


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page, from models of the documents' labelled texts.

    A row has either a ``doc_id`` or a ``page_id``.  Documents declare a language and have their source as host.
    """
    docs = read_table(spark, tables_dir, "documents")
    names, table = language.fit_trigrams(docs, "text", "lang")
    none = F.lit(None).cast("long")
    pages = language.page_evidence(read_table(spark, tables_dir, "pages"))
    rows = document_evidence(docs).select(F.struct("doc_id", none.alias("page_id")).alias("id"), "text", "declared", "suffix", "host").union(
        pages.select(F.struct(none.alias("doc_id"), "page_id").alias("id"), "text", "declared", "suffix", "host"))
    return (language.identify_languages(rows, names, table).select("id.*", "language", "probability", "text_language")
            .withColumn("kept", F.col("language") != language.UNKNOWN))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents as rows for language identification; they have no address."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return top_k.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records as read back from them."""
    folder = run_dir(spark, "page_archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).drop("payload", "url")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two thousand strongest phrases of two and three words in each language of the documents."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules of its language and source."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))
