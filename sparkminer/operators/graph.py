"""Link graphs and social graphs: out-links, rank propagation, extremes and triangle listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkminer.session import cut_lineage

# Links of one page that a single task reads in a round; pages with more are hubs.
HUB_LINKS = 1_000_000


def distinct_links(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").distinct()


def out_links(edges: DataFrame) -> DataFrame:
    """``(src, neighbors, out_degree)``: distinct targets per source, sorted; self-links kept."""
    return distinct_links(edges).groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("neighbors")) \
        .select("src", "neighbors", F.size("neighbors").cast("bigint").alias("out_degree"))


def weighted_links(edges: DataFrame) -> DataFrame:
    """``(src, dst, share)`` with share = 1 / out-degree of src, over distinct links."""
    links = distinct_links(edges)
    deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    return links.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("share"))


def rank_contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """One step: each ranked source sends rank x share along its links, summed per target."""
    return links.join(ranks.withColumnRenamed("node", "src"), "src") \
        .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("share")).alias("contribution"))


def initial_ranks(links: DataFrame) -> DataFrame:
    """Every page with out-links starts at rank 1.0."""
    return links.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))


def hub_contributions(links: DataFrame, hubs: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(node, contribution)`` along hub links, which lie in parts; each part gets a copy of its hub's rank."""
    copies = ranks.join(hubs, ranks["node"] == hubs["src"]).select("src", "rank", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return links.join(copies, ["src", "part"]).groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("share")).alias("contribution"))


def pagerank(edges: DataFrame, iterations: int = 20, damping: float = 0.85, checkpoint_every: int = 5,
             hub_links: int = HUB_LINKS) -> DataFrame:
    """``(node, rank)`` after a fixed number of unnormalised updates ``rank = (1 - d) + d * received``.

    Only sources start; pages that receive nothing leave the table; dangling mass is lost. The
    weighted link table is checkpointed once, then dealt by source and kept, so no round shuffles it
    again; ranks are checkpointed every few rounds so lineage stays short and a lost executor
    recomputes at most those rounds. Links of a page with more than ``hub_links`` are dealt in parts
    of about that size, so that no task reads them all.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = cut_lineage(weighted_links(edges))
    ranks = initial_ranks(weighted)
    # A share is 1 / out-degree.
    degree = F.round(1 / F.col("share")).cast("bigint")
    hubs = cut_lineage(weighted.where(degree > hub_links).select("src", F.ceil(degree / hub_links).alias("parts")).distinct())
    links, of_hubs = weighted, None
    if not hubs.isEmpty():
        links = weighted.where(degree <= hub_links)
        of_hubs = weighted.where(degree > hub_links).withColumn("part", F.pmod(F.xxhash64("dst"), F.ceil(degree / hub_links))) \
            .repartition(parts, "src", "part").persist()
    links = links.repartition(parts, "src").persist()
    for i in range(1, iterations + 1):
        c = rank_contributions(links, ranks)
        if of_hubs is not None:
            c = c.unionByName(hub_contributions(of_hubs, hubs, ranks)).groupBy("node").agg(F.sum("contribution").alias("contribution"))
        ranks = c.select("node", (F.lit(1.0 - damping) + F.lit(damping) * F.col("contribution")).alias("rank"))
        # With hubs a round reads the ranks twice, so each is stored; else the work would double with every round.
        if of_hubs is not None or i % checkpoint_every == 0 or i == iterations:
            ranks = cut_lineage(ranks)
    links.unpersist()
    if of_hubs is not None:
        of_hubs.unpersist()
    return ranks


def rank_extremes(ranks: DataFrame, pages: DataFrame) -> DataFrame:
    """``(kind, node, rank, url)``: lowest rank (ties to the smallest id) and highest (ties to the largest).

    url is the node's smallest url, null when it has none.
    """
    # Ranks are compared at 12 decimals, so sums that differ only in float rounding tie as intended.
    key = F.struct(F.round("rank", 12).alias("r"), F.col("node"), F.col("rank"))
    ext = ranks.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    rows = ext.select(F.explode(F.array(
        F.struct(F.lit("min").alias("kind"), F.col("lo.node").alias("node"), F.col("lo.rank").alias("rank")),
        F.struct(F.lit("max").alias("kind"), F.col("hi.node").alias("node"), F.col("hi.rank").alias("rank")),
    )).alias("r")).select("r.*").where(F.col("node").isNotNull())
    urls = pages.groupBy("node").agg(F.min("url").alias("url"))
    return rows.join(urls, "node", "left").select("kind", "node", "rank", "url")


def triangles(edges: DataFrame) -> DataFrame:
    """``(a, b, c)``, a < b < c: every triangle of an undirected edge table ``(src, dst)`` once.

    Edges are oriented from the lower- to the higher-(degree, id) end, which bounds every
    vertex's out-degree by about sqrt(2m); wedges are pairs of out-edges of one vertex and are
    closed by a semi join against the oriented edges. Hubs therefore never expand their full
    neighbourhood.
    """
    e = edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()
    deg = e.select(F.col("u").alias("x")).unionAll(e.select(F.col("v").alias("x"))) \
        .groupBy("x").agg(F.count(F.lit(1)).alias("d"))
    du = deg.select(F.col("x").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("x").alias("v"), F.col("d").alias("dv"))
    low_first = F.struct("du", "u") < F.struct("dv", "v")
    o = e.join(du, "u").join(dv, "v").select(
        F.when(low_first, F.col("u")).otherwise(F.col("v")).alias("p"),
        F.when(low_first, F.col("v")).otherwise(F.col("u")).alias("q"),
    )
    o = cut_lineage(o)
    w1 = o.select("p", F.col("q").alias("x"))
    w2 = o.select("p", F.col("q").alias("y"))
    wedges = w1.join(w2, "p").where(F.col("x") < F.col("y"))
    closing = o.select(F.least("p", "q").alias("x1"), F.greatest("p", "q").alias("y1"))
    tri = wedges.join(closing, (F.col("x") == F.col("x1")) & (F.col("y") == F.col("y1")), "left_semi")
    s = F.sort_array(F.array("p", "x", "y"))
    return tri.select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))


def click_depths(links: DataFrame, pages: DataFrame, start: str = "1", merge_every: int = 10) -> DataFrame:
    """``(node, clicks)``: the fewest links ``(src, dst)`` to follow from ``start`` to each page, null if no path leads there.

    Pages are all ids of ``pages(node)`` and of the links' ends.  Each step joins only the pages found last with the links,
    so every link is followed once; there are as many steps as the farthest page has clicks.
    """
    links = cut_lineage(links.select("src", "dst").distinct())
    nodes = pages.select("node").union(links.select("src")).union(links.select("dst")).distinct()
    last = cut_lineage(nodes.where(F.col("node") == start).withColumn("clicks", F.lit(0)))
    found, clicks = last, 0
    while not last.isEmpty():
        clicks += 1
        ahead = last.join(links, last["node"] == links["src"]).select(F.col("dst").alias("node")).distinct()
        last = cut_lineage(ahead.join(found, "node", "left_anti").withColumn("clicks", F.lit(clicks)))
        found = found.union(last)
        if clicks % merge_every == 0:  # keeps the plan short on long paths
            found = cut_lineage(found)
    return nodes.join(found, "node", "left")
