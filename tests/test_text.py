"""Tokenizers, cleaners and counters on hand-sized lines."""

from pyspark.sql import functions as F

from sparkminer.functions import text as T
from sparkminer.operators import filters, text

LINE = "Hi,  it's café."


def tokens(spark, expr, line=LINE):
    return spark.createDataFrame([(line,)], "line string").select(expr.alias("t")).first()["t"]


def test_tokenizers_on_one_line(spark):
    assert tokens(spark, T.tokens_space("line")) == ["Hi,", "", "it's", "café."]
    assert tokens(spark, T.tokens_nonword("line")) == ["Hi", "it", "s", "café", ""]
    assert tokens(spark, T.tokens_boundary("line")) == ["Hi", ",", "it", "'", "s", "café", "."]
    assert tokens(spark, T.tokens_lower_wordchars("line")) == ["hi", "its", "café"]
    assert tokens(spark, T.tokens_top_word("line")) == ["HI", "IT'S", "CAFÉ"]
    assert tokens(spark, T.bigrams(T.split_white_runs(F.upper("line")))) == ["HI, IT'S", "IT'S CAFÉ."]
    assert tokens(spark, T.split_single_space(T.clean_ascii_words("line"))) == ["hi", "", "its", "caf"]


def test_boundary_keeps_punctuation_runs_and_upper_folds_sharp_s(spark):
    assert tokens(spark, T.tokens_boundary("line"), "a - - b") == ["a", "- -", "b"]
    assert tokens(spark, T.tokens_boundary("line", upper=True), "straße") == ["STRASSE"]


def test_edge_cases_empty_and_blank_lines(spark):
    assert tokens(spark, T.tokens_space("line"), "   ") == [""]
    assert tokens(spark, T.tokens_nonword("line"), "") == [""]
    assert tokens(spark, T.tokens_boundary("line"), "") == []
    assert tokens(spark, T.bigrams(T.split_white_runs("line")), "one") == []


def test_cleaners(spark):
    raw = 'Acme(TM) lib.so: it\'s "bad" (v1.2).\nSee\nnotes.'
    assert tokens(spark, T.clean_a("line"), raw) == "acme lib.so its bad v1.2 seenotes"
    assert tokens(spark, T.clean_b("line"), raw) == "acme  lib.so it s  bad   v1.2  see\nnotes"


def test_counts_top_and_keyword(spark):
    lines = spark.createDataFrame([("a b a",), ("b a",), ("",)], "line string")
    got = {r.word: r["count"] for r in text.word_count_space(lines).collect()}
    assert got == {"a": 3, "b": 2, "": 1}
    assert text.top_word(lines).collect()[0].asDict() == {"word": "A", "count": 3}
    assert text.keyword_count(lines, "a").first()["count"] == 3
    assert text.keyword_count(lines, "zzz").count() == 0
    tb = text.top_bigram(spark.createDataFrame([("x y",), ("b c",), ("a b",)], "line string")).first()
    assert tb["bigram"] == "A B" and tb["count"] == 1
    assert text.top_bigram(spark.createDataFrame([("one",)], "line string")).count() == 0


def test_sample_is_seeded_and_exact(spark):
    counts = spark.createDataFrame([(f"w{i}", i) for i in range(50)], "word string, count long")
    a = text.sample_rows(counts, "word", 10, seed=7).collect()
    b = text.sample_rows(counts.repartition(5), "word", 10, seed=7).collect()
    assert sorted(a) == sorted(b) and len(a) == 10
    assert all(r["count"] == int(r.word[1:]) for r in a)


def test_log_markers_overlap_and_zero_rows(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame([("GET /error Mozilla compatible",), ("Error iPhone",), ("x error",)], "line string")
    errs = filters.log_errors(lines)
    got = {r.marker: r["count"] for r in filters.log_marker_counts(errs).collect()}
    assert got == {"total": 2, "Mozilla": 1, "compatible": 1, "iPhone": 0}
    assert filters.log_marker_union(errs).count() == 2
