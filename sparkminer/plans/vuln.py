"""Vulnerability feed jobs: flatten, index, similarity search and keyword search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkminer.operators import feeds, search, similar_sets
from sparkminer.session import cut_lineage, outputs_dir, publish, run_dir, stored, table_path
from sparkminer.sources import files

# Keyword queries the search job answers (query_id, comma-separated terms).
KEYWORD_QUERIES = [
    (1, "overflow,heap-based"),
    (2, "sql,injection,SQL"),
    (3, "traversal, path"),
    (4, "use-after-free,memory,leak,overflow"),
    (5, "qqqzzz"),
]


def load_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed items with the declared nested schema (no inference scan)."""
    return files.read_parquet(spark, table_path(tables_dir, "cve_feed"), feeds.CVE_FEED_SCHEMA)


def descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_descriptions(load_feed(spark, tables_dir))


def replace_table(rows: DataFrame, job: str, tables_dir: str, path: str | None) -> DataFrame:
    """Write the rows over ``path``, or else as the current version of the job's outputs, and read them back."""
    spark = rows.sparkSession
    folder = path or run_dir(spark, job)
    files.write_parquet(rows, folder, mode="overwrite" if path else "error")
    if not path:
        publish(spark, outputs_dir(spark, job, tables_dir), folder)
    return spark.read.parquet(folder)


def feed_index_load(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Flatten every feed row and replace the ``cveindex`` search index (a Parquet table here).

    Without a path of its own the index is a new version under ``outputs_dir(spark, "cveindex", tables_dir)``.
    """
    return replace_table(feeds.feed_impact(load_feed(spark, tables_dir)), "cveindex", tables_dir, index_path)


def catalog_refresh(spark: SparkSession, feed_files: str, catalogue_path: str | None = None) -> DataFrame:
    """Read nested JSON feed files and replace the stored catalogue, one row per vulnerability id.

    Without a path of its own the catalogue is a new version under ``outputs_dir(spark, "catalogue", feed_files)``.
    """
    items = feeds.explode_feed(files.read_json_feed(spark, feed_files, feeds.CVE_FEED_FILE_SCHEMA))
    return replace_table(feeds.catalogue(items), "catalogue", feed_files, catalogue_path)


def release_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current vulnerabilities apply to each product release, and how bad is the worst?"""
    return feeds.release_exposure(feeds.current_records(load_feed(spark, tables_dir), fields=("configurations", "impact")))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_products(feeds.current_records(load_feed(spark, tables_dir), fields=("configurations",)))


def products_all_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-to-product rows from the CPE names of every configuration node of the current records."""
    return feeds.feed_products(feeds.current_records(load_feed(spark, tables_dir), fields=("configurations",)), all_nodes=True)


def distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.distinct_products(products(spark, tables_dir))


def tokens_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.token_table(descriptions(spark, tables_dir), search.english_stop_words(spark))


def tokens_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.token_table_spaced(descriptions(spark, tables_dir), search.english_stop_words(spark))


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.corpus_size(descriptions(spark, tables_dir))


def top_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.top_document_frequency(tokens_a(spark, tables_dir), 100)


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.build_vocabulary(tokens_a(spark, tables_dir))


def tfidf_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = cut_lineage(descriptions(spark, tables_dir))
    toks = search.token_table(docs, search.english_stop_words(spark))
    return search.tfidf_normalized(toks, search.build_vocabulary(toks), search.corpus_size(docs))


def justification_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vulnerabilities with nearly equal descriptions, so that one justification can be written for a whole group."""
    return similar_sets.similar_groups(tfidf_normalized(spark, tables_dir).select("id", "token", "df"))


def tfidf_raw(spark: SparkSession, tables_dir: str, postings_path: str | None = None) -> DataFrame:
    """Raw-count postings from cleaner-B tokens, stored as Parquet for the keyword search."""
    postings_path = postings_path or f"{run_dir(spark, 'vuln')}/postings"
    docs = descriptions(spark, tables_dir)
    toks = search.token_table_spaced(docs, search.english_stop_words(spark))
    files.write_parquet(search.tfidf_raw(toks, search.corpus_size(docs)), postings_path, mode="overwrite")
    return spark.read.parquet(postings_path)


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = descriptions(spark, tables_dir)
    toks = search.token_table(docs, search.english_stop_words(spark))
    vocab = search.build_vocabulary(toks)
    return search.tfidf_vectors(search.tfidf_normalized(toks, vocab, search.corpus_size(docs)), vocab)


def build_search_index(spark: SparkSession, tables_dir: str, index_dir: str) -> dict[str, str]:
    """Tokenise, build the vocabulary, postings and vectors; overwrite them as Parquet under ``index_dir``.

    Returns the table paths: ``documents`` (id, publisheddate), ``vocabulary`` (token, df,
    token_index), ``postings`` and ``vectors``.
    """
    records = feeds.current_records(load_feed(spark, tables_dir), fields=("publisheddate",))
    paths = {n: f"{index_dir}/{n}" for n in ("documents", "vocabulary", "postings", "vectors")}
    files.write_parquet(records.select("id", "description", "publisheddate"), paths["documents"], mode="overwrite")
    docs = spark.read.parquet(paths["documents"])
    toks = search.token_table(docs, search.english_stop_words(spark))
    files.write_parquet(search.build_vocabulary(toks), paths["vocabulary"], mode="overwrite")
    vocab = spark.read.parquet(paths["vocabulary"])
    files.write_parquet(search.tfidf_normalized(toks, vocab, search.corpus_size(docs)), paths["postings"], mode="overwrite")
    postings = spark.read.parquet(paths["postings"])
    files.write_parquet(search.tfidf_vectors(postings, vocab), paths["vectors"], mode="overwrite")
    return paths


def newest_documents(docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(query_id)``: indexed documents published on the latest publication date among them."""
    d = docs.join(vectors.select("id"), "id").select("id", F.substring("publisheddate", 1, 10).alias("day"))
    latest = d.agg(F.max("day").alias("day"))
    return d.join(latest, "day").select(F.col("id").alias("query_id"))


def similarity_search(spark: SparkSession, tables_dir: str, index_dir: str | None = None, k: int = 5) -> DataFrame:
    """Which k documents are most like each newly published one? Builds and stores the index first.

    Without a folder of its own the index is a new version under ``outputs_dir(spark, "similarity_index", tables_dir)``.
    """
    folder = index_dir or run_dir(spark, "similarity_index")
    paths = build_search_index(spark, tables_dir, folder)
    if not index_dir:
        publish(spark, outputs_dir(spark, "similarity_index", tables_dir), folder)
    vectors = spark.read.parquet(paths["vectors"])
    queries = newest_documents(spark.read.parquet(paths["documents"]), vectors)
    return search.similar_documents(search.vector_entries(vectors), queries, k)


def similar_binary(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top k by token-presence cosine over the normalised postings, same query documents."""
    docs = cut_lineage(feeds.current_records(load_feed(spark, tables_dir), fields=("publisheddate",)))
    toks = stored(search.token_table(docs, search.english_stop_words(spark)), "tokens")
    vocab = search.build_vocabulary(toks)
    postings = stored(search.tfidf_normalized(toks, vocab, search.corpus_size(docs)), "postings")
    vectors = postings.select("id").distinct()
    nonzero = postings.groupBy("id").agg(F.max(F.abs("tf_idf")).alias("m")).where("m > 0").select("id")
    queries = newest_documents(docs, nonzero.join(vectors, "id"))
    return search.similar_documents_binary(postings, queries, k)


def keyword_queries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(KEYWORD_QUERIES, "query_id int, text string")


def keyword_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings = tfidf_raw(spark, tables_dir)
    return search.match_keywords(keyword_queries(spark), postings.select("token", "df"))


def keyword_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ranks documents for the keyword queries from the stored raw postings."""
    postings = tfidf_raw(spark, tables_dir)
    matched = search.match_keywords(keyword_queries(spark), postings.select("token", "df"))
    return search.keyword_search(postings, matched, k)
