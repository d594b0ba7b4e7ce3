"""Frequent itemsets: item and pair supports, Apriori levels, and the two-pass SON algorithm.

Baskets are ``(basket_id, items array<bigint>)`` with items distinct and sorted, so a basket is
a set. Support is a count of baskets; thresholds are inclusive. Pair expansion is quadratic in
basket size, so baskets are first pruned to items that can still be frequent (Apriori property),
and every count is a grouped aggregate with map-side partial counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkminer.session import cut_lineage


def support_threshold(n_baskets: int, fraction: float, minimum: int = 0) -> int:
    """The larger of ``minimum`` and ``ceil(fraction * n)`` baskets."""
    return max(int(minimum), int(math.ceil(fraction * n_baskets - 1e-9)))


def item_occurrences(baskets: DataFrame) -> DataFrame:
    return baskets.select("basket_id", F.explode("items").alias("item"))


def frequent_items(baskets: DataFrame, min_support: int) -> DataFrame:
    """``(item, support)`` for single items found in at least ``min_support`` baskets."""
    return item_occurrences(baskets).groupBy("item").agg(F.count(F.lit(1)).alias("support")) \
        .where(F.col("support") >= min_support)


def prune_baskets(baskets: DataFrame, keep_items: DataFrame) -> DataFrame:
    """Baskets restricted to the items of ``keep_items`` (one ``item`` column), still sorted sets."""
    occ = item_occurrences(baskets).join(keep_items.select("item"), "item")
    return occ.groupBy("basket_id").agg(F.array_sort(F.collect_list("item")).alias("items"))


def basket_pairs(baskets: DataFrame, keep: str = "basket_id") -> DataFrame:
    """``(keep, item_a, item_b)`` for every pair a < b of each (sorted) basket, expanded in place.

    Prune the baskets to frequent items first; the support fraction then bounds their length.
    """
    first = baskets.select(keep, "items", F.posexplode("items").alias("pos", "item_a"))
    return first.select(keep, "item_a", F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("item_b"))


def pair_counts(baskets: DataFrame) -> DataFrame:
    """``(item_a, item_b, support)`` for every pair found in some basket."""
    return basket_pairs(baskets).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))


def frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """``(item_a, item_b, support)``: pairs in at least ``min_support`` baskets, a < b."""
    pruned = prune_baskets(baskets, frequent_items(baskets, min_support))
    return pair_counts(pruned).where(F.col("support") >= min_support)


def candidate_triples(pairs: DataFrame) -> DataFrame:
    """``(items)``: frequent pairs (a, b) and (a, c) with b < c merged into [a, b, c]."""
    p1 = pairs.select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))
    p2 = pairs.select(F.col("item_a").alias("a"), F.col("item_b").alias("c"))
    return p1.join(p2, "a").where(F.col("b") < F.col("c")) \
        .select(F.array("a", "b", "c").alias("items")).distinct()


def item_bitmaps(baskets: DataFrame) -> DataFrame:
    """``(item, bucket, baskets)``: which of a bucket's 32,768 baskets hold the item, as one bit each.

    Baskets are numbered anew, so their ids may lie far apart. The numbers are checkpointed: a task that runs again after a
    lost executor could otherwise number its baskets in another order.
    """
    numbered = cut_lineage(baskets.select(F.monotonically_increasing_id().alias("n"), "items"))
    return numbered.select("n", F.explode("items").alias("item")) \
        .groupBy("item", F.bitmap_bucket_number("n").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("baskets"))


def itemset_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(items, support)``: baskets containing every item of each candidate.

    The bitmaps of a candidate's items are intersected bucket by bucket and the bits left are counted, so no row
    is made for a basket and a candidate. Candidates found in no basket give no row.
    """
    named = candidates.select("items").distinct().select("items", F.explode("items").alias("item"))
    wanted = named.select("item").distinct()
    known = baskets.select("items").where(F.size("items") > 0)
    both = named.join(item_bitmaps(known).join(wanted, "item", "left_semi"), "item").groupBy("items", "bucket") \
        .agg(F.count(F.lit(1)).alias("n"), F.bitmap_and_agg("baskets").alias("baskets")).where(F.col("n") == F.size("items"))
    return both.groupBy("items").agg(F.sum(F.bitmap_count("baskets")).alias("support")).where(F.col("support") > 0)


def _next_candidates(level: DataFrame, k: int) -> DataFrame:
    """Join (k-1)-sets sharing their first k-2 items; keep those whose every (k-1)-subset is frequent."""
    a = level.select(F.slice("items", 1, k - 2).alias("prefix"), F.element_at("items", k - 1).alias("x"))
    b = a.select("prefix", F.col("x").alias("y"))
    cand = a.join(b, "prefix").where(F.col("x") < F.col("y")) \
        .select(F.concat("prefix", F.array("x", "y")).alias("items"))
    if k <= 2:
        return cand
    # Apriori pruning: every subset dropping one item must be a frequent (k-1)-set.
    subsets = cand.select("items", F.posexplode("items").alias("drop", "_i")).select(
        "items", F.filter("items", lambda v, i: i != F.col("drop")).alias("sub"))
    ok = subsets.join(level.select(F.col("items").alias("sub")), "sub") \
        .groupBy("items").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    return ok.select("items")


def frequent_itemsets(baskets: DataFrame, min_support: int, max_size: int | None = None) -> DataFrame:
    """``(items, size, support)``: every itemset in at least ``min_support`` baskets, level by level.

    Level k counts candidates built from level k-1 against an occurrence table: the (basket,
    itemset) rows of level k-1, extended by one item and checked by an equi-join on (basket,
    item). Work per level is the number of (basket, candidate) containments, and every level is
    checkpointed so the loop's lineage stays short.
    """
    items = frequent_items(baskets, min_support)
    pruned = cut_lineage(prune_baskets(baskets, items))
    occ_items = item_occurrences(pruned)
    result = items.select(F.array("item").alias("items"), "support")
    if max_size is not None and max_size < 2:
        return result.select("items", F.size("items").alias("size"), "support")
    # Level 2 counts the pairs of the pruned baskets directly (no candidate self-join).
    pairs = cut_lineage(pair_counts(pruned).where(F.col("support") >= min_support))
    level = pairs.select(F.array("item_a", "item_b").alias("items"), "support")
    occ = basket_pairs(pruned).join(pairs.select("item_a", "item_b"), ["item_a", "item_b"], "left_semi") \
        .select("basket_id", F.array("item_a", "item_b").alias("items"))
    result = result.unionByName(level)
    k = 3
    while (max_size is None or k <= max_size) and level.limit(1).count() > 0:
        cand = _next_candidates(level.select("items"), k).select(
            "items", F.slice("items", 1, k - 1).alias("parent"))
        hits = occ.select("basket_id", F.col("items").alias("parent")).join(cand, "parent") \
            .select("basket_id", "items")
        contained = hits.select("basket_id", "items", F.element_at("items", k).alias("item")) \
            .join(occ_items, ["basket_id", "item"], "left_semi").select("basket_id", "items")
        contained = cut_lineage(contained)
        level = cut_lineage(contained.groupBy("items").agg(F.count(F.lit(1)).alias("support"))
                            .where(F.col("support") >= min_support))
        occ = contained.join(level.select("items"), "items", "left_semi")
        result = result.unionByName(level)
        k += 1
    return result.select("items", F.size("items").alias("size"), "support")


def mining_parts(baskets: DataFrame, n_baskets: int, most: int = 50_000) -> int:
    """Parts for mining: the session's number of shuffle partitions, or more so that none has over ``most`` baskets in the mean."""
    return max(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_baskets // most))


def frequent_itemsets_fpgrowth(baskets: DataFrame, min_support: int, n_baskets: int) -> DataFrame:
    """The same result from Spark ML's parallel FP-growth.

    Each part mines the sets of its own items.  Spark would take as many parts as the input has, which may be one file.
    """
    from pyspark.ml.fpm import FPGrowth

    frac, parts = (min_support - 0.5) / max(n_baskets, 1), mining_parts(baskets, n_baskets)
    model = FPGrowth(itemsCol="items", minSupport=frac, minConfidence=1.0, numPartitions=parts).fit(baskets.select("items").repartition(parts))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.size("items").alias("size"),
                                     F.col("freq").alias("support"))


def association_rules(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """``(antecedent, consequent, support, confidence, lift)`` of the rules that hold in at least half of the cases.

    ``itemsets`` (items, size, support) holds every frequent set, so also the parts of each.
    """
    rules = itemsets.where("size > 1").select("items", "support", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    before = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("antecedent_support"))
    after = itemsets.where("size = 1").select(F.col("items")[0].alias("consequent"), F.col("support").alias("consequent_support"))
    confidence = F.col("support") / F.col("antecedent_support")
    return (rules.join(before, "antecedent").where("2 * support >= antecedent_support").join(after, "consequent")
            .select("antecedent", "consequent", "support", confidence.alias("confidence"),
                    (confidence / (F.col("consequent_support") / F.lit(n_baskets))).alias("lift")))


def son_candidates(baskets: DataFrame, chunk_col: str, local_support: int) -> DataFrame:
    """SON pass 1: ``(item_a, item_b)`` pairs frequent within at least one chunk."""
    return chunk_pair_counts(baskets, chunk_col, local_support).select("item_a", "item_b").distinct()


def chunk_pair_counts(baskets: DataFrame, chunk_col: str, local_support: int) -> DataFrame:
    """``(chunk, item_a, item_b, support)`` of pairs reaching ``local_support`` within their chunk."""
    occ = baskets.select("basket_id", chunk_col, F.explode("items").alias("item"))
    items = occ.groupBy(chunk_col, "item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= local_support)
    pruned = occ.join(items.select(chunk_col, "item"), [chunk_col, "item"]) \
        .groupBy("basket_id", chunk_col).agg(F.array_sort(F.collect_list("item")).alias("items"))
    pairs = basket_pairs(pruned, chunk_col)
    return pairs.groupBy(F.col(chunk_col).alias("chunk"), "item_a", "item_b") \
        .agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= local_support)


def son_frequent_pairs(baskets: DataFrame, candidates: DataFrame, min_support: int) -> DataFrame:
    """SON pass 2: recount the candidates over all baskets and keep those reaching ``min_support``."""
    named = candidates.select(F.explode(F.array("item_a", "item_b")).alias("item")).distinct()
    pairs = basket_pairs(prune_baskets(baskets, named)) \
        .join(candidates.select("item_a", "item_b"), ["item_a", "item_b"], "left_semi")
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support")) \
        .where(F.col("support") >= min_support)


def pairs_in_all_chunks(baskets: DataFrame, chunk_col: str, n_chunks: int, local_support: int,
                        min_support: int) -> DataFrame:
    """Pairs reaching ``local_support`` in every chunk, chunk counts summed, then ``min_support``."""
    per = chunk_pair_counts(baskets, chunk_col, local_support)
    return per.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("_c"), F.sum("support").alias("support")) \
        .where((F.col("_c") == n_chunks) & (F.col("support") >= min_support)).select("item_a", "item_b", "support")
