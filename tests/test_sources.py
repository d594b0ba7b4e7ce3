"""Readers and writers round-trip: text lines, CSV, whole-file JSON feeds, Parquet, parsers."""

import json
import os

from pyspark.sql import functions as F

from sparkminer.operators import feeds
from sparkminer.sources import files


def test_text_round_trip_and_single_file(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", None)], "word string, count long")
    out = str(tmp_path / "txt")
    files.write_text(df, out, single_file=True)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    assert sorted(r.value for r in files.read_text_lines(spark, out).collect()) == ["a\t1", "b\t"]
    back = files.read_delimited(spark, out, "word string, count long")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_with_and_without_schema(spark, tmp_path):
    p = tmp_path / "listings.csv"
    p.write_text('Symbol,Name,Price\nAB,"Acme, Inc.",3\nCD,Bolt Gear,4\n')
    raw = files.read_csv(spark, str(p))
    assert [f.dataType.simpleString() for f in raw.schema] == ["string"] * 3
    typed = files.read_csv(spark, str(p), "Symbol string, Name string, Price int")
    assert typed.where(F.col("Price") == 3).first().Name == "Acme, Inc."


def test_whole_file_feed_flattens(spark, tmp_path):
    # A made-up feed item for the test.
    item = {"cve": {"cve_data_meta": {"id": "CVE-1"}, "description": {"description_data": [{"lang": "en", "value": "x y"}]},
                    "problemtype": {"problemtype_data": [{"description": [{"lang": "en", "value": "CWE-79"}]}]}},
            "configurations": {"nodes": [{"operator": "OR", "cpe_match": [{"vulnerable": True, "cpe23uri": "cpe:2.3:a:v:prod:1"}]}]},
            "impact": {"basemetricv3": {"cvssv3": {"basescore": 9.8, "baseseverity": "CRITICAL"}, "exploitabilityscore": 3.9}},
            "publisheddate": "2024-01-01T00:00Z", "lastmodifieddate": "2024-01-02T00:00Z"}
    path = tmp_path / "feed.json"
    path.write_text(json.dumps({"CVE_Items": [item, item]}, indent=2))
    items = feeds.explode_feed(files.read_json_feed(spark, str(path), feeds.CVE_FEED_FILE_SCHEMA))
    flat = feeds.feed_impact(items.withColumn("feed_name", F.lit("vulnfeed-2024"))).collect()
    assert len(flat) == 2 and flat[0].id == "CVE-1" and flat[0].basescore == 9.8
    assert flat[0].cve_description == ["x y"] and flat[0].problem_description[0][0].value == "CWE-79"
    assert [tuple(r) for r in feeds.feed_products(feeds.current_records(items.withColumn("feed_name", F.lit("f")))).collect()] == [("CVE-1", "prod")]


def test_line_parsers(spark):
    pts = files.parse_labeled_points(spark.createDataFrame([("1 0.5,2",), ("0,1,1",)], "line string")).collect()
    assert [(r.label, r.features) for r in pts] == [(1.0, [0.5, 2.0]), (0.0, [1.0, 1.0])]
    lex = files.parse_lexicon(spark.createDataFrame([("good\t3",), ("meh",)], "line string")).collect()
    assert [(r.word, r.score) for r in lex] == [("good", 3), ("meh", None)]
    e = files.parse_edges(spark.createDataFrame([("1  2 extra",), ("3",), ("4\t5",)], "line string")).collect()
    assert [(r.src, r.dst) for r in e] == [("1", "2"), ("4", "5")]


def test_parquet_partitioned_overwrite_is_dynamic(spark, tmp_path):
    out = str(tmp_path / "pq")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, day string")
    files.write_parquet(df, out, mode="overwrite", partition_by=("day",), dynamic_overwrite=True)
    files.write_parquet(spark.createDataFrame([(3, "b")], "v int, day string"), out, mode="overwrite",
                        partition_by=("day",), dynamic_overwrite=True)
    assert sorted((r.v, r.day) for r in spark.read.parquet(out).collect()) == [(1, "a"), (3, "b")]


def test_file_readers(spark, tmp_path):
    (tmp_path / "b.txt").write_text("1 2 3\n2 3\n")
    assert sorted(r["items"] for r in files.read_baskets(spark, str(tmp_path / "b.txt")).collect()) == [[1, 2, 3], [2, 3]]
    (tmp_path / "e.txt").write_text("1 2\n2 3\n")
    assert sorted(tuple(r) for r in files.read_edges(spark, str(tmp_path / "e.txt")).collect()) == [("1", "2"), ("2", "3")]
    (tmp_path / "a.txt").write_text("1\t2,3\n2\t3\n4\t\n")
    assert sorted(tuple(r) for r in files.read_adjacency(spark, str(tmp_path / "a.txt")).collect()) == [(1, 2), (1, 3), (2, 3)]
    (tmp_path / "p.txt").write_text("1,0.5,2\n")
    assert files.read_labeled_points(spark, str(tmp_path / "p.txt")).first().features == [0.5, 2.0]
    (tmp_path / "l.txt").write_text("good\t3\nbad\t-2\n")
    assert sorted(tuple(r) for r in files.read_lexicon(spark, str(tmp_path / "l.txt")).collect()) == [("bad", -2), ("good", 3)]
