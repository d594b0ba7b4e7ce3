"""The stages on tables with null and repeated ids. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline
from sparkminer.llm.tables import numbered_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, copies int"
COMMON = {"en": "the and of with that this from have", "de": "der und die nicht auch eine werden für"}


def text(seed, lang="en", size=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(COMMON[lang].split()) + rng.choice(["", "", f" {rng.choice('abcdefgh') * 2}"]) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    out = [(k, text(k, lang), lang, f"s{k % 2}") for k in range(40) for lang in COMMON]
    out += [(None, text(100), "en", "s0"), (None, text(101), "en", None), (7, text(7), "en", "s0"), (1, text(102), "en", "s1"), (1, text(7), None, "s1"),
            (3, None, "en", "s0"), (4, "", None, "s0")]
    return [(*r, 1, 2, 3) for r in out + out[-7:-5]]


@pytest.fixture(scope="module", params=["in memory", "in files"])
def docs(spark, rows, request, tmp_path_factory):
    made = spark.createDataFrame(rows, SCHEMA).repartition(3)
    if request.param == "in memory":
        return made
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    made.write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[:-1]])
def test_stages_lose_no_text_and_keep_the_columns(spark, docs, rows, stage):
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    texts = [r.text for r in out.collect()]
    want = {r[1] for r in rows if r[1]}
    if stage is pipeline.source_mix:
        assert set(texts) <= want | {None, ""} and len(texts) > 0
    else:
        assert {t for t in texts if t} == want
    if stage in (pipeline.exact_copies, pipeline.near_duplicates):
        assert len([t for t in texts if t]) == len(want)


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[:-1]])
def test_stages_of_an_empty_table(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_the_mix_counts_repeated_ids_one_by_one(spark):
    docs = spark.createDataFrame([(k % 3 or None, "w " * (k % 40 + 1), "en", f"s{k % 2}", 1, 1, 1) for k in range(2000)], SCHEMA)
    taken = {r.source: r.n for r in pipeline.source_mix(spark, docs, "").groupBy("source").agg({"text": "count"}).withColumnRenamed("count(text)", "n").collect()}
    assert abs(taken["s0"] / (taken["s0"] + taken["s1"]) - 5 / 7) < 0.05


def test_packing_takes_every_document(spark, docs, rows):
    out = pipeline.packed_sequences(spark, docs, "").collect()
    assert sum(r.start == 0 for r in out) == len(rows)


def test_row_numbers_have_no_gaps(docs, rows):
    assert sorted(r.at for r in numbered_table(docs, "at").select("at").collect()) == list(range(len(rows)))
