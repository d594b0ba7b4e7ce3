"""Later jobs find what the last run stored."""

from sparkminer.plans import vuln
from sparkminer.session import current_version, outputs_dir


def test_each_run_replaces_the_index(spark, data_root):
    tables = f"{data_root}/sf0.001"
    runs = [vuln.feed_index_load(spark, tables) for _ in range(2)]
    place = outputs_dir(spark, "cveindex", tables + "/")
    current = spark.read.parquet(current_version(spark, place))
    assert current.inputFiles() == runs[1].inputFiles() != runs[0].inputFiles()
    assert current.count() == runs[0].count() == vuln.load_feed(spark, tables).count()


def test_the_similarity_index_can_be_found(spark, data_root):
    tables = f"{data_root}/sf0.001"
    vuln.similarity_search(spark, tables)
    folder = current_version(spark, outputs_dir(spark, "similarity_index", tables))
    assert all(spark.read.parquet(f"{folder}/{name}").count() for name in ("documents", "vocabulary", "postings", "vectors"))
