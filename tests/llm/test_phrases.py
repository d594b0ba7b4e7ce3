"""Phrases counted by indexes, compared with plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sparkminer.llm import phrases
from sparkminer.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, phrase string, shard long"


def plain(rows, max_words=3, min_count=10, per_lang=2000):
    counts, n = {}, Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f = counts.setdefault(lang or "und", Counter())
            f.update(tuple(words[i: i + k]) for k in range(1, max_words + 2) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found, within = [], Counter()
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) <= max_words}
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        within[p[i:j]] = max(within[p[i:j]], a)
        for p, a in frequent.items():
            if len(p) > 1 and 100 * within[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:per_lang], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["The", "river", "boat", "é", "of", "ß-x", "new", "york", "city", "ZZ", " ", "日本"]
    out = []
    for k in range(240):
        text = "".join(rng.choices(words, weights=range(12, 0, -1))[0] + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","])
                       for _ in range(rng.randrange(60)))
        out.append((k, text, rng.choice(["en", "en", "de", None]), "x", 1))
    return out + [(900, None, "en", None, None), (901, "", "fr", None, None), (902, " \t.\n", None, None, None), (903, "one two", "fr", "", 0),
                  (904, "la " * 30_000, "de", None, 1)] + out[:5]


@pytest.mark.parametrize(("max_words", "shard_words"), [(3, 500), (3, 10**6), (4, 2000), (2, 300)])
def test_phrases_match_plain_counts(spark, rows, max_words, shard_words):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.collocations(docs, max_words=max_words, per_lang=40, shard_words=shard_words)
    assert sorted(map(tuple, found.collect())) == plain(rows, max_words, per_lang=40)


def test_products_beyond_64_bits_stay_exact(spark):
    a, l, r = 3_000_000_017, 4_000_000_007, 5_000_000_029
    ones = spark.createDataFrame([("en", "x", l), ("en", "y", r)], "lang string, phrase string, a long")
    twos = spark.createDataFrame([("en", "x y", a)], "lang string, phrase string, a long")
    assert phrases.scored([ones, twos], 50).first().score == 1_000_000 * a * a // (l * r)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_rows_are_read_one_at_a_time(spark):
    files = stored(spark.range(7).coalesce(1), "large_rows", large_rows=True).inputFiles()
    kept = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in files]
    assert [m.row_group(k).num_rows for m in kept for k in range(m.num_row_groups)] == [1] * 7
