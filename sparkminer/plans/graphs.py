"""Link-graph and social-graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkminer.operators import graph as G
from sparkminer.session import read_table, run_dir
from sparkminer.sources import files


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_links").select("src", "dst")


def page_out_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.out_links(links(spark, tables_dir))


def page_rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    wl = G.weighted_links(links(spark, tables_dir))
    return G.rank_contributions(wl, G.initial_ranks(wl))


def page_rank(spark: SparkSession, tables_dir: str, iterations: int = 20) -> DataFrame:
    """Twenty rounds of the unnormalised update; final ranks are also written as tab-separated text."""
    ranks = G.pagerank(links(spark, tables_dir), iterations)
    files.write_text(ranks, f"{run_dir(spark, 'page_rank')}/ranks")
    return ranks


def page_rank_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranks = G.pagerank(links(spark, tables_dir), 20)
    return G.rank_extremes(ranks, read_table(spark, tables_dir, "web_pages"))


def friend_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency rows to an undirected edge table, every triangle listed once, written as text."""
    edges = files.parse_adjacency(read_table(spark, tables_dir, "friend_lists"))
    root = run_dir(spark, "triangles")
    files.write_text(G.triangles(edges), f"{root}/triangles")
    return files.read_delimited(spark, f"{root}/triangles", "a bigint, b bigint, c bigint")


def page_click_depth(spark: SparkSession, link_files: str, page_files: str, start: str = "1") -> DataFrame:
    """Clicks from the start page to every page of the link and page files; pages that no path reaches have none."""
    pages = files.read_text_lines(spark, page_files).select(F.regexp_extract("value", r"(?U)^\s*(\S+)", 1).alias("node"))
    return G.click_depths(files.read_edges(spark, link_files), pages.where("node <> ''"), start)
