"""Market-basket jobs: frequent items, pairs, Apriori levels and the two-pass SON job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkminer.operators import itemsets as I
from sparkminer.session import cut_lineage, read_table, run_dir
from sparkminer.sources import files

PAIR_FRACTION = 0.01
ITEMSET_FRACTION = 0.005
MIN_BASKETS = 12
CHUNKS = 2


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed baskets ``(basket_id, items)`` from the space-separated basket lines."""
    return files.parse_baskets(read_table(spark, tables_dir, "market_baskets"))


def threshold(b: DataFrame, fraction: float = PAIR_FRACTION) -> int:
    return I.support_threshold(b.count(), fraction, MIN_BASKETS)


def basket_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = baskets(spark, tables_dir)
    return I.frequent_items(b, threshold(b))


def market_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = baskets(spark, tables_dir)
    return I.frequent_pairs(b, threshold(b))


def basket_candidate_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = baskets(spark, tables_dir)
    return I.candidate_triples(I.frequent_pairs(b, threshold(b)))


def basket_triple_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = baskets(spark, tables_dir)
    cands = I.candidate_triples(I.frequent_pairs(b, threshold(b)))
    return I.itemset_support(b, cands)


def basket_frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets of every size, by parallel FP-growth."""
    b = baskets(spark, tables_dir)
    n = b.count()
    return I.frequent_itemsets_fpgrowth(b, I.support_threshold(n, ITEMSET_FRACTION, MIN_BASKETS), n)


def basket_frequent_itemsets_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.002,
                                      floor: int = MIN_BASKETS) -> DataFrame:
    """Itemsets that reach both a fraction of all baskets and a number of baskets."""
    b = baskets(spark, tables_dir)
    n = b.count()
    return I.frequent_itemsets_fpgrowth(b, I.support_threshold(n, fraction, floor), n)


def basket_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which item do baskets with these items also hold in at least half of the cases, and how far above chance?"""
    return I.association_rules(cut_lineage(basket_frequent_itemsets(spark, tables_dir)), baskets(spark, tables_dir).count())


def _chunked(b: DataFrame) -> DataFrame:
    return b.withColumn("chunk", F.pmod(F.col("basket_id"), F.lit(CHUNKS)))


def son_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = baskets(spark, tables_dir)
    s = threshold(b)
    return I.son_candidates(_chunked(b), "chunk", -(-s // CHUNKS))


def son_frequent_pairs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Pass 1 candidates are written to a folder; pass 2 recounts them and writes tab-separated pairs."""
    root = root or run_dir(spark, "son")
    b = baskets(spark, tables_dir)
    s = threshold(b)
    files.write_parquet(I.son_candidates(_chunked(b), "chunk", -(-s // CHUNKS)), f"{root}/candidates", mode="overwrite")
    cands = spark.read.parquet(f"{root}/candidates")
    files.write_text(I.son_frequent_pairs(b, cands, s), f"{root}/pairs")
    return files.read_delimited(spark, f"{root}/pairs", "item_a bigint, item_b bigint, support bigint")


def pairs_in_all_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = baskets(spark, tables_dir)
    s = threshold(b)
    return I.pairs_in_all_chunks(_chunked(b), "chunk", CHUNKS, -(-s // CHUNKS), s)
