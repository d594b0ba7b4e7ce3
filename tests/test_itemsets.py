"""Frequent items, pairs, Apriori levels and SON on the lettered baskets, plus brute-force checks."""

import itertools
import random

import pytest

from sparkminer.operators import itemsets as I
from sparkminer.sources import files

CHUNK0 = ["abc", "ab", "abd", "ac"]
CHUNK1 = ["ac", "acd", "abc", "d"]


@pytest.fixture()
def baskets(spark):
    rows = [(i, sorted(ord(c) for c in s), i % 2) for i, s in enumerate(x for pair in zip(CHUNK0, CHUNK1) for x in pair)]
    return spark.createDataFrame(rows, "basket_id long, items array<bigint>, chunk int")


def letters(items):
    return "".join(chr(i) for i in items)


def test_items_pairs_and_son(spark, baskets):
    assert {chr(r.item): r.support for r in I.frequent_items(baskets, 4).collect()} == {"a": 7, "b": 4, "c": 5}
    pairs = {chr(r.item_a) + chr(r.item_b): r.support for r in I.frequent_pairs(baskets, 4).collect()}
    assert pairs == {"ab": 4, "ac": 5}
    cands = {chr(r.item_a) + chr(r.item_b) for r in I.son_candidates(baskets, "chunk", 2).collect()}
    assert {"ab", "ac"} <= cands
    son = {chr(r.item_a) + chr(r.item_b): r.support for r in I.son_frequent_pairs(
        baskets, I.son_candidates(baskets, "chunk", 2), 4).collect()}
    assert son == pairs
    every = {chr(r.item_a) + chr(r.item_b): r.support for r in I.pairs_in_all_chunks(baskets, "chunk", 2, 2, 4).collect()}
    assert every == {"ac": 5}


def test_triples_at_support_two(spark, baskets):
    sets = {letters(r["items"]): r.support for r in I.frequent_itemsets(baskets, 2).collect() if r["size"] == 3}
    assert sets == {"abc": 2}


def brute_force(baskets, s):
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for c in itertools.combinations(items, k):
            n = sum(1 for b in baskets if set(c) <= b)
            if n >= s:
                out[c] = n
                found = True
        if not found:
            break
    return out


def test_levelwise_equals_brute_force_and_fpgrowth(spark):
    rnd = random.Random(3)
    raw = [set(rnd.sample(range(8), rnd.randint(0, 6))) for _ in range(60)]
    df = spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(raw)], "basket_id long, items array<bigint>")
    want = brute_force(raw, 9)
    got = {tuple(r["items"]): r.support for r in I.frequent_itemsets(df, 9).collect()}
    assert got == want
    fp = {tuple(r["items"]): r.support for r in I.frequent_itemsets_fpgrowth(df, 9, len(raw)).collect()}
    assert fp == want


def test_triple_support_counts_every_candidate_seen(spark):
    raw = [{1, 2, 3}, {1, 2, 3, 4}, {1, 2}, {2, 3, 4}]
    df = spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(raw)], "basket_id long, items array<bigint>")
    cands = spark.createDataFrame([([1, 2, 3],), ([2, 3, 4],), ([1, 3, 5],)], "items array<bigint>")
    got = {tuple(r["items"]): r.support for r in I.itemset_support(df, cands).collect()}
    assert got == {(1, 2, 3): 2, (2, 3, 4): 2}


def test_support_of_sets_of_any_size_matches_brute_force(spark):
    rnd = random.Random(6)
    raw = {rnd.randrange(-2**62, 2**62): set(rnd.sample(range(9), rnd.randint(0, 7))) for _ in range(300)}
    df = spark.createDataFrame([(i, sorted(b)) for i, b in raw.items()], "basket_id long, items array<bigint>")
    sets = [c for k in range(1, 5) for c in itertools.combinations(range(10), k)]
    cands = spark.createDataFrame([(list(c),) for c in sets + sets[:5]], "items array<bigint>")
    want = {c: n for c in sets if (n := sum(set(c) <= b for b in raw.values()))}
    assert {tuple(r["items"]): r.support for r in I.itemset_support(df, cands).collect()} == want


def test_basket_parser_ignores_junk_and_repeats(spark):
    lines = spark.createDataFrame([(1, " 3 1  x17 3 "), (2, ""), (3, "7\t8")], "basket_id long, line string")
    got = {r.basket_id: r["items"] for r in files.parse_baskets(lines).collect()}
    assert got == {1: [1, 3], 2: [], 3: [7, 8]}


def test_threshold_rounds_up():
    assert I.support_threshold(2000, 0.01, 12) == 20
    assert I.support_threshold(150, 0.01, 12) == 12
    assert I.support_threshold(2001, 0.01, 0) == 21


def test_pairs_of_baskets_match_combinations(spark):
    rnd = random.Random(9)
    raw = [sorted(rnd.sample(range(30), rnd.randint(0, 12))) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(raw)), "basket_id long, items array<bigint>")
    want = sorted((i, a, b) for i, items in enumerate(raw) for a, b in itertools.combinations(items, 2))
    assert sorted(tuple(r) for r in I.basket_pairs(df).collect()) == want


def test_association_rules_match_brute_force(spark):
    rnd = random.Random(4)
    raw = [sorted(rnd.sample(range(6), rnd.randint(1, 5))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(raw)), "basket_id long, items array<bigint>")

    def support(items):
        return sum(set(items) <= set(b) for b in raw)

    want = {}
    for k in range(2, 7):
        for items in itertools.combinations(range(6), k):
            for c in items if support(items) >= 5 else ():
                rest = tuple(i for i in items if i != c)
                if 2 * support(items) >= support(rest):
                    want[rest, c] = (support(items), support(items) / support(rest) / (support([c]) / 60))
    rules = I.association_rules(I.frequent_itemsets_fpgrowth(df, 5, 60), 60).collect()
    assert {(tuple(r.antecedent), r.consequent): r.support for r in rules} == {k: v[0] for k, v in want.items()}
    assert all(abs(r.lift - want[tuple(r.antecedent), r.consequent][1]) < 1e-9 for r in rules)


def test_baskets_of_one_file_are_mined_in_parallel(spark, baskets):
    found = I.frequent_itemsets_fpgrowth(baskets.coalesce(1), 2, 8)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert I.mining_parts(baskets, 1_000_000) == 20
