"""Rank propagation and triangle listing on small graphs, with brute-force checks."""

import itertools
import random

import pytest

from sparkminer.operators import graph as G
from sparkminer.sources import files


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_two_rounds_by_hand(spark):
    e = edges(spark, [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("a", "b")])
    r1 = {r.node: r.rank for r in G.pagerank(e, 1).collect()}
    assert r1 == pytest.approx({"b": 1.425, "c": 1.0, "d": 0.575})
    r2 = {r.node: r.rank for r in G.pagerank(e, 2).collect()}
    assert r2 == pytest.approx({"b": 0.575, "c": 1.36125, "d": 0.575})


def test_hub_and_leaves_closed_form(spark):
    e = edges(spark, [("h", x) for x in "xyz"] + [(x, "h") for x in "xyz"])
    h = 3.55 / 1.85
    ranks = {r.node: r.rank for r in G.pagerank(e, 20).collect()}
    assert ranks["h"] == pytest.approx(h + (1 - h) * (-0.85) ** 20, abs=1e-9)
    assert ranks["h"] == pytest.approx(1.8833020525, abs=1e-9)
    assert ranks["x"] == pytest.approx(0.7055659825, abs=1e-9)


def test_links_of_hub_pages_in_parts_give_the_same_ranks(spark):
    rnd = random.Random(8)
    pairs = [("h", f"p{k}") for k in range(60)] + [(f"p{k}", "h") for k in range(0, 60, 2)]
    pairs += [(f"p{rnd.randrange(60)}", f"p{rnd.randrange(60)}") for _ in range(80)]
    want = {r.node: r.rank for r in G.pagerank(edges(spark, pairs), 6).collect()}
    got = {r.node: r.rank for r in G.pagerank(edges(spark, pairs), 6, hub_links=7).collect()}
    assert got == pytest.approx(want) and len(want) > 50


def test_out_links_and_extremes(spark):
    e = edges(spark, [("1", "2"), ("1", "2"), ("1", "1"), ("2", "3")])
    out = {r.src: (r.neighbors, r.out_degree) for r in G.out_links(e).collect()}
    assert out == {"1": (["1", "2"], 2), "2": (["3"], 1)}
    ranks = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0), ("d", 2.0)], "node string, rank double")
    pages = spark.createDataFrame([("a", "u2"), ("a", "u1"), ("d", "ud")], "node string, url string")
    got = {r.kind: (r.node, r.url) for r in G.rank_extremes(ranks, pages).collect()}
    assert got == {"min": ("a", "u1"), "max": ("d", "ud")}


def test_triangles_of_k4_plus_tail(spark):
    rows = [(1, "2,3,4"), (2, "1, 3,4"), (3, "4"), (4, "5,x,"), (4, "4")]
    e = files.parse_adjacency(spark.createDataFrame(rows, "vertex long, neighbors string"))
    got = sorted(tuple(r) for r in G.triangles(e).collect())
    assert got == [(1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)]


def test_triangles_match_brute_force(spark):
    rnd = random.Random(5)
    pairs = {tuple(sorted(rnd.sample(range(25), 2))) for _ in range(120)}
    df = spark.createDataFrame(sorted(pairs), "src long, dst long")
    adj = {v: set() for p in pairs for v in p}
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    want = sorted(t for t in itertools.combinations(sorted(adj), 3)
                  if t[1] in adj[t[0]] and t[2] in adj[t[0]] and t[2] in adj[t[1]])
    assert sorted(tuple(r) for r in G.triangles(df).collect()) == want
