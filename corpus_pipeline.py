"""Training corpus from raw documents: language, exact copies, near-duplicates, source mix, packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written as Parquet and read again
for the next one.  All but the last return documents with their own columns.  Stages number the rows first and decide by
that number, so a null or repeated ``doc_id`` loses no text: rows with equal ids are documents of their own, and a row
repeated verbatim is a copy.  A null text is empty.  An empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkminer.llm import exact_dedup, jobs, language, mixing, near_dedup, packing
from sparkminer.llm.tables import numbered_table, stored
from sparkminer.session import read_table


#: Columns that the stages add while they work.
KEY, COPIES = "corpus_row", "corpus_copies"


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The numbered rows but for those in ``gone``, without their number; few rows go, so Spark need not move the texts."""
    return rows.join(gone.select(KEY), KEY, "left_anti").drop(KEY)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text looks like no language of the corpus; those without text have their declared language."""
    names, table = language.fit_trigrams(docs, "text", "lang")
    rows = numbered_table(docs, KEY)
    evidence = jobs.document_evidence(rows.withColumn("doc_id", F.col(KEY))).withColumnRenamed("doc_id", "id")
    found = language.identify_languages(evidence, names, table)
    return without(rows, found.where(F.col("language") == language.UNKNOWN).select(F.col("id").alias(KEY)))


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, the longest with its blanks, and of those the first; all empty texts are one."""
    rows = numbered_table(docs, KEY)
    return without(rows, exact_dedup.exact_duplicates(rows, id_col=KEY).where("not kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; texts without words are in no group and stay."""
    rows = numbered_table(docs, KEY)
    return without(rows, near_dedup.near_duplicates(rows, id_col=KEY).where("not kept"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix says; a document taken twice appears twice."""
    rows = numbered_table(docs, KEY)
    taken = mixing.mix_sources(rows, id_col=KEY).where("copies > 0").select(KEY, F.col("copies").cast("int").alias(COPIES))
    return rows.join(taken, KEY).withColumn(COPIES, F.explode(F.sequence(F.lit(1), COPIES))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 1024 tokens, with their ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_" + name.replace(" ", "_"))
    return docs
