"""Lexicon scores, dominant corpus, metrics, splits and model laws."""

import os

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from sparkminer.operators import classify as M
from sparkminer.operators import sentiment as S
from sparkminer.plans import tweets


def test_document_sentiment_by_hand(spark):
    posts = spark.createDataFrame([(1, "Good, good... bad!"), (2, "nothing"), (3, None), (1, "Good, good... bad!")],
                                  "tweet_id long, text string")
    docs = S.prepare_documents(posts)
    lex = spark.createDataFrame([("good", 3), ("bad", -2)], "word string, score int")
    got = {r.tweet_id: (r.sentiment, r.category) for r in S.document_sentiment(docs, lex).collect()}
    assert got == {1: (4, 1), 2: (0, 0)}


def test_dominant_corpus_needs_a_strict_winner(spark):
    corpora = ("a", "b", "c")
    rows = [(1, "a", 2), (1, "b", -5), (1, "c", 1), (2, "a", 3), (2, "b", -3), (2, "c", 1),
            (3, "a", 0), (3, "b", 0), (3, "c", 0)]
    scores = spark.createDataFrame(rows, "tweet_id long, corpus string, sentiment long")
    got = {r.tweet_id: r.category for r in S.dominant_corpus(scores, corpora).collect()}
    assert got == {1: 2, 2: 0, 3: 0}


def test_metrics_fixture_and_evaluator_agree(spark):
    pred = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 0.0)],
                                 "label double, prediction double")
    m = M.metrics_weighted(pred).first()
    assert m.accuracy == pytest.approx(0.666667, abs=1e-6)
    assert m.weighted_f1 == pytest.approx(0.6, abs=1e-6)
    assert m.weighted_precision == pytest.approx(0.555556, abs=1e-6)
    assert m.weighted_fpr == pytest.approx(0.25, abs=1e-6)
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert ev.evaluate(pred, {ev.metricName: "f1"}) == pytest.approx(m.weighted_f1)
    assert ev.evaluate(pred, {ev.metricName: "weightedPrecision"}) == pytest.approx(m.weighted_precision)


def test_hashed_tfidf_rows_equal_spark_ml(spark):
    docs = spark.createDataFrame([(i, (["x", "y", "y"] if i % 2 else ["x", "z"]) + [f"u{i % 7}"]) for i in range(40)],
                                 "tweet_id long, words array<string>")
    rows = {(r.tweet_id, r.bucket): r.value for r in M.hashed_tfidf_rows(docs).collect()}
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=30000).transform(docs)
    vec = IDF(inputCol="tf", outputCol="v", minDocFreq=5).fit(tf).transform(tf)
    want = {}
    for r in vec.collect():
        for i, v in zip(r.v.indices, r.v.values):
            if v != 0:
                want[(r.tweet_id, int(i))] = v
    assert rows.keys() == want.keys()
    assert all(rows[k] == pytest.approx(want[k]) for k in want)


def test_split_is_seeded_disjoint_and_near_weights(spark):
    ids = spark.range(5000).withColumnRenamed("id", "tweet_id")
    a = M.split_rows(ids, "tweet_id").collect()
    b = M.split_rows(ids.repartition(7), "tweet_id").collect()
    assert sorted(a) == sorted(b)
    share = sum(1 for r in a if r.split == "train") / len(a)
    assert abs(share - 0.7) <= 3 * (0.21 / len(a)) ** 0.5


def test_label_index_orders_ties_by_text(spark):
    df = spark.createDataFrame([(1,), (1,), (-1,), (0,), (-1,)], "category int")
    got = {r.category: r.label for r in M.index_labels(df, "category").collect()}
    assert got == {-1: 0.0, 1: 1.0, 0: 2.0}


@pytest.fixture(scope="module")
def mid_tables(data_root):
    d = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(d):
        pytest.skip("no sf0.01 tables")
    return d


def test_models_beat_the_majority_law(spark, mid_tables):
    lab = tweets._sentiment_posts(spark, mid_tables)
    train = lab.where("split = 'train'")
    test = lab.where("split = 'test'")
    top = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    base = test.where(F.col("label") == top).count() / test.count()
    comp = tweets.compare_models(lab).collect()
    assert {r.model for r in comp} == set(M.MODEL_NAMES)
    for r in comp:
        assert 0.0 <= r.f1 <= 1.0 and 0.0 <= r.accuracy <= 1.0
        assert r.accuracy >= base - 0.02, r.model


def test_naive_bayes_top_predictions_law(spark, mid_tables):
    top = tweets.sentiment_top_predictions(spark, mid_tables).orderBy("rank").collect()
    assert len(top) <= 10
    assert all(r.prediction == 0.0 for r in top)
    probs = [r.probability0 for r in top]
    assert probs == sorted(probs, reverse=True)


def test_sliced_tree_equals_full_tree(spark, mid_tables):
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.functions import vector_to_array

    lab = tweets._sentiment_posts(spark, mid_tables)
    train, test = M.featurize(lab, M.tfidf_pipeline)
    sliced = M.fit_predict("decision_tree", train, test).orderBy("tweet_id").collect()
    full = DecisionTreeClassifier(maxDepth=3, impurity="gini", seed=100).fit(train).transform(test) \
        .select("tweet_id", "label", "prediction", vector_to_array("probability").alias("probability")) \
        .orderBy("tweet_id").collect()
    assert sliced == full


def test_more_rows_are_dealt_into_more_partitions(spark):
    rows = spark.range(1000)
    few, many = M.evenly_dealt(rows, "id"), M.evenly_dealt(rows, "id", most=50)
    assert few.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = [len(p) for p in many.rdd.glom().collect()]
    assert len(sizes) == 20 and sum(sizes) == 1000 and max(sizes) < 100
