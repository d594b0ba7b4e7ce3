"""Features, labels, seeded splits, classifiers and their evaluation.

Relational feature tables (``count_feature_rows``, ``hashed_tfidf_rows``) state exactly what the
model features hold; the models themselves use Spark ML pipelines fitted on training rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.classification import LogisticRegressionWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkminer.session import cut_lineage

# ---- relational feature tables ----------------------------------------------------------------


def term_occurrences(docs: DataFrame) -> DataFrame:
    """``(tweet_id, token, count)``: occurrences of each term in each document."""
    return docs.select("tweet_id", F.explode("words").alias("token")).groupBy("tweet_id", "token") \
        .agg(F.count(F.lit(1)).alias("count"))


def count_vocabulary(occ: DataFrame, min_df: int = 5, vocab_size: int = 30000) -> DataFrame:
    """``(token, df, total)``: terms in at least ``min_df`` documents, the ``vocab_size`` most frequent."""
    stats = occ.groupBy("token").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total")) \
        .where(F.col("df") >= min_df)
    return stats.orderBy(F.desc("total"), F.asc("token")).limit(vocab_size)


def count_feature_rows(docs: DataFrame, min_df: int = 5, vocab_size: int = 30000) -> DataFrame:
    """``(tweet_id, token, count)`` restricted to the vocabulary."""
    occ = term_occurrences(docs)
    vocab = count_vocabulary(occ, min_df, vocab_size).select("token")
    return occ.join(vocab, "token").select("tweet_id", "token", "count")


def hashed_tfidf_rows(docs: DataFrame, num_features: int = 30000, min_doc_freq: int = 5) -> DataFrame:
    """``(tweet_id, bucket, value)``: hashed term counts times idf; buckets under ``min_doc_freq`` zeroed."""
    hashed = HashingTF(inputCol="words", outputCol="hashed", numFeatures=num_features).transform(docs)
    vector = F.unwrap_udt("hashed")
    tf = hashed.select("tweet_id", F.explode(F.arrays_zip(vector["indices"].alias("bucket"), vector["values"].alias("tf"))).alias("t")) \
        .select("tweet_id", "t.bucket", "t.tf")
    m = docs.agg(F.count(F.lit(1)).alias("m")).scalar()
    df = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select(
        "bucket", F.when(F.col("df") >= min_doc_freq, F.log((m + 1.0) / (F.col("df") + 1.0)))
        .otherwise(F.lit(0.0)).alias("idf"))
    v = tf.join(idf, "bucket").select("tweet_id", "bucket", (F.col("tf") * F.col("idf")).alias("value"))
    return v.where(F.col("value") != 0)


# ---- labels and splits -------------------------------------------------------------------------


def index_labels(df: DataFrame, col: str) -> DataFrame:
    """``(col, count, label)``: categories numbered by falling frequency, ties by text form."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.desc("count"), F.asc(F.col(col).cast("string")))
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("double"))


def split_rows(df: DataFrame, key: str, weights: Sequence[float] = (0.7, 0.3), seed: int = 100,
               names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Adds ``split``: a seeded hash of the key picks the part, so it is independent of partitioning."""
    u = (F.abs(F.xxhash64(F.col(key), F.lit(seed)) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0))
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for b, n in reversed(list(zip(bounds[:-1], names[:-1]))):
        expr = F.when(u < b, F.lit(n)).otherwise(expr)
    return df.withColumn("split", expr)


# ---- models -----------------------------------------------------------------------------------

MODEL_NAMES = ("logistic_count", "logistic_tfidf", "naive_bayes", "decision_tree", "random_forest", "one_vs_rest")


def count_pipeline(train: DataFrame, num_terms: int = 30000, min_df: int = 5) -> Pipeline:
    """Counts of the commonest terms of the training rows; ties at the cap go by term, and at most ``num_terms`` are collected."""
    terms = [r["token"] for r in count_vocabulary(term_occurrences(train), min_df, num_terms).collect()]
    return Pipeline(stages=[CountVectorizerModel.from_vocabulary(terms, inputCol="words", outputCol="features")])


def tfidf_pipeline(train: DataFrame, num_features: int = 30000, min_doc_freq: int = 5) -> Pipeline:
    return Pipeline(stages=[HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
                            IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq)])


def make_classifier(name: str, seed: int = 100):
    if name in ("logistic_count", "logistic_tfidf"):
        return LogisticRegression(maxIter=20, regParam=0.3, elasticNetParam=0.0, family="multinomial")
    if name == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial")
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=3, impurity="gini", seed=seed)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=100, maxDepth=4, maxBins=32, seed=seed)
    if name == "one_vs_rest":
        return OneVsRest(classifier=LogisticRegression(maxIter=20, regParam=0.3), parallelism=4)
    raise ValueError(name)


def evenly_dealt(df: DataFrame, key: str, most: int = 2000) -> DataFrame:
    """Rows dealt by key into the session's number of shuffle partitions or more, sorted within each.

    Trees keep a number for every feature of a row, 120 KB for 30,000 features, so more rows get more partitions, of
    ``most`` rows in the mean.  Spark seeds the sampling of a forest by partition, so models depend on this setting and
    the number of rows, and on nothing else.
    """
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // most))
    return df.repartition(n, key).sortWithinPartitions(key)


def featurize(labeled: DataFrame, pipeline: Callable[[DataFrame], Pipeline]) -> tuple[DataFrame, DataFrame]:
    """Fit the feature pipeline on the training rows only; return checkpointed (train, test) features."""
    train = evenly_dealt(labeled.where(F.col("split") == "train"), "tweet_id")
    test = labeled.where(F.col("split") == "test")
    model = pipeline(train).fit(train)
    cols = ["tweet_id", "label", "features"]
    return cut_lineage(model.transform(train).select(*cols)), cut_lineage(model.transform(test).select(*cols))


def active_features(train: DataFrame, features: str = "features") -> list[int]:
    """Indices of features that are non-zero in some training row (a vector-sized result)."""
    from pyspark.ml.stat import Summarizer

    nnz = train.select(Summarizer.metrics("numNonZeros").summary(F.col(features)).alias("s")).first()["s"]
    return [int(i) for i, v in enumerate(nnz.numNonZeros.toArray()) if v > 0]


def slice_features(train: DataFrame, test: DataFrame, indices: list[int]) -> tuple[DataFrame, DataFrame]:
    from pyspark.ml.feature import VectorSlicer

    sl = VectorSlicer(inputCol="features", outputCol="_sliced", indices=indices)

    def apply(df: DataFrame) -> DataFrame:
        return sl.transform(df).drop("features").withColumnRenamed("_sliced", "features")

    return apply(train), apply(test)


def fit_predict(name: str, train: DataFrame, test: DataFrame) -> DataFrame:
    """``(tweet_id, label, prediction[, probability])`` on the test rows.

    A single decision tree is fitted on the features that occur in training rows only: a feature
    that is zero in every training row can never split, and slicing keeps the feature order, so
    the tree is unchanged while each pass aggregates far fewer histograms.
    """
    if name == "decision_tree":
        idx = active_features(train)
        if idx:
            train, test = slice_features(train, test, idx)
    model = make_classifier(name).fit(train)
    pred = model.transform(test)
    cols = [F.col("tweet_id"), F.col("label"), F.col("prediction")]
    if name != "one_vs_rest":
        cols.append(vector_to_array("probability").alias("probability"))
    return pred.select(*cols)


def top_predictions(predictions: DataFrame, cls: int = 0, k: int = 10) -> DataFrame:
    """Rows predicted as ``cls``, most confident first (ties by tweet_id), with their rank."""
    p = predictions.where(F.col("prediction") == float(cls)).withColumn("probability0", F.col("probability")[cls])
    top = p.orderBy(F.desc("probability0"), F.asc("tweet_id")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("probability0"), F.asc("tweet_id"))))


# ---- evaluation ---------------------------------------------------------------------------------


def metrics_by_label(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, fpr, tpr, precision, recall, f1)`` for every value seen as a label or a prediction; 0/0 is 0."""
    cells = pred.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    per = cells.select(F.explode(F.array(
        F.struct(F.col("l").alias("v"), F.col("n").alias("as_label"), F.lit(0).cast("bigint").alias("as_pred"),
                 F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("p").alias("v"), F.lit(0).cast("bigint").alias("as_label"), F.col("n").alias("as_pred"),
                 F.lit(0).cast("bigint").alias("tp")),
    )).alias("r")).select("r.*").groupBy("v").agg(
        F.sum("as_label").alias("pos"), F.sum("as_pred").alias("pp"), F.sum("tp").alias("tp"))
    n = F.sum("pos").over(Window.partitionBy())
    per = per.withColumn("total", n)

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    fp = F.col("pp") - F.col("tp")
    fn = F.col("pos") - F.col("tp")
    tn = F.col("total") - F.col("tp") - fp - fn
    out = per.select(
        F.col("v").alias("label"), F.col("pos"), F.col("total"), F.col("tp"),
        ratio(fp, fp + tn).alias("fpr"), ratio(F.col("tp"), F.col("pos")).alias("tpr"),
        ratio(F.col("tp"), F.col("pp")).alias("precision"), ratio(F.col("tp"), F.col("pos")).alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1)


def metrics_weighted(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy and the label-share-weighted precision, recall, F1 and false positive rate."""
    m = metrics_by_label(pred, label, prediction)
    acc = F.sum("tp") / F.max("total")
    wt = F.col("pos") / F.col("total")
    w = m.agg(acc.alias("accuracy"), *[F.sum(wt * F.col(c)).alias(f"weighted_{c}") for c in ("precision", "recall", "f1", "fpr")])
    return w.select("accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "weighted_fpr")


# ---- gradient descent ---------------------------------------------------------------------------


def logistic_gradient_descent(points: DataFrame, n_features: int, iterations: int = 100, reg: float = 0.01,
                              tol: float = 0.001) -> DataFrame:
    """``(feature, weight, train_error)``: full-batch L2 logistic regression, no intercept, zero start.

    Step t uses s = 1/sqrt(t): ``w = w (1 - reg s) - s mean((sigmoid(w.x) - y) x)``.  Stops after step t >= 2
    when the change is below ``tol * max(|w|, 1)``.  Spark ML has no plain gradient descent, so Spark's older
    trainer does the steps: points stay as packed vectors in the executors, which sum the gradient as a tree.
    Without points the error is null.
    """
    # one conversion for all steps
    pts = cut_lineage(points.select(F.col("y").cast("double").alias("y"), "x"))
    spark = pts.sparkSession
    labeled = pts.rdd.map(lambda r: LabeledPoint(r.y, r.x))
    model = LogisticRegressionWithSGD.train(labeled, iterations=iterations, step=1.0, miniBatchFraction=1.0, regParam=reg,
                                            initialWeights=[0.0] * n_features, regType="l2", intercept=False,
                                            validateData=False, convergenceTol=tol)
    w = [float(v) for v in model.weights]
    dot = sum((F.col("x")[i] * F.lit(w[i]) for i in range(n_features)), F.lit(0.0))
    wrong = F.when((F.lit(1.0) / (F.lit(1.0) + F.exp(-dot)) > 0.5) != (F.col("y") == 1), 1.0).otherwise(0.0)
    weights = spark.createDataFrame(list(enumerate(w)), "feature int, weight double")
    return weights.withColumn("train_error", pts.agg(F.avg(wrong)).scalar())
