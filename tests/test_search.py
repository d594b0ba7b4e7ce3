"""TF-IDF postings, vocabulary numbering and similarity on four tiny documents."""

import math
import random

import pytest

DOCS = [("1", "kernel buffer overflow buffer"), ("2", "kernel buffer leak"), ("3", "the browser leak"), ("4", "zebra")]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(DOCS, "id string, description string")


def test_products_from_first_or_every_node(spark):
    from sparkminer.operators import feeds

    rows = [("A", {"nodes": [{"operator": "OR", "cpe_match": [{"vulnerable": True, "cpe23uri": "cpe:2.3:a:v:p1:1", "versionendexcluding": None}]},
                             {"operator": "OR", "cpe_match": None},
                             {"operator": "OR", "cpe_match": [{"vulnerable": True, "cpe23uri": "cpe:2.3", "versionendexcluding": None}]}]}),
            ("B", None), ("C", {"nodes": []})]
    schema = ("id string, configurations struct<nodes:array<struct<operator:string, cpe_match:array<struct<"
              "vulnerable:boolean, cpe23uri:string, versionendexcluding:string>>>>>")
    rec = spark.createDataFrame(rows, schema)
    assert [tuple(r) for r in feeds.feed_products(rec).collect()] == [("A", "p1")]
    got = sorted((tuple(r) for r in feeds.feed_products(rec, all_nodes=True).collect()), key=str)
    assert got == [("A", "p1"), ("A", None)]
