"""Post and corpus sentiment jobs, feature tables, classifiers and their comparison."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkminer.operators.text import rank_within
from sparkminer.operators import classify as M
from sparkminer.operators import sentiment as S
from sparkminer.session import cut_lineage, read_table
from sparkminer.sources import files


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon").select("word", "score", "list")


# ---- corpus word statistics -------------------------------------------------------------------

def scripture_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "corpus_lines").select("corpus", "line")
    return S.corpus_word_counts(lines, S.lexicon_words(lexicon(spark, tables_dir), "stop"))


def corpus_distinctive_words(spark: SparkSession, corpus_files: str, stop_files: str) -> DataFrame:
    """The hundred words that most set each corpus apart; ``corpus_files`` has a folder ``corpus=<name>`` for each corpus."""
    lines = files.read_text_lines(spark, corpus_files).select("corpus", F.col("value").alias("line"))
    counts = S.corpus_word_counts(lines, files.read_lexicon(spark, stop_files).select("word").distinct(), ranked=False)
    return S.distinctive_words(cut_lineage(counts.where("word <> ''")))


def scripture_lexicon_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "corpus_lines").select("corpus", "line")
    return S.corpus_list_counts(lines, lexicon(spark, tables_dir))


def word_count_filtered_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, the words of the positive and of the negative list with their counts, commonest first."""
    counts = scripture_lexicon_word_counts(spark, tables_dir)
    return rank_within(counts, ("corpus", "list"), [F.desc("count"), F.asc("word")])


def scripture_word_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.word_polarity(scripture_word_counts(spark, tables_dir), S.scored_words(lexicon(spark, tables_dir)))


# ---- post scores --------------------------------------------------------------------------------

def tweet_clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.prepare_documents(posts(spark, tables_dir))


def tweet_sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.document_sentiment(tweet_clean_tokens(spark, tables_dir), S.scored_words(lexicon(spark, tables_dir)))


def corpus_lexicons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(corpus, word, score, count, type)``: the scored words found in each corpus (no ranking)."""
    lines = read_table(spark, tables_dir, "corpus_lines").select("corpus", "line")
    lex = lexicon(spark, tables_dir)
    counts = S.corpus_word_counts(lines, S.lexicon_words(lex, "stop"), ranked=False)
    return S.word_polarity(counts, S.scored_words(lex), ranked=False)


def tweet_corpus_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.corpus_sentiment(tweet_clean_tokens(spark, tables_dir), corpus_lexicons(spark, tables_dir))


def tweet_corpus_sentiment_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.corpus_sentiment_wide(tweet_corpus_sentiment(spark, tables_dir))


def tweet_corpus_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dominant_corpus(tweet_corpus_sentiment(spark, tables_dir))


def sentiment_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.index_labels(tweet_sentiment_labels(spark, tables_dir), "category").select("category", "count", "label")


def tweet_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.split_rows(tweet_clean_tokens(spark, tables_dir).select("tweet_id"), "tweet_id")


def tweet_count_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.count_feature_rows(tweet_clean_tokens(spark, tables_dir))


def tweet_hashed_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hashed_tfidf_rows(tweet_clean_tokens(spark, tables_dir))


# ---- predictions and metrics ----------------------------------------------------------------------

def _amber_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = tweet_sentiment_labels(spark, tables_dir)
    amber = tweet_corpus_sentiment(spark, tables_dir).where(F.col("corpus") == "amber") \
        .select("tweet_id", F.signum("sentiment").cast("int").alias("prediction"))
    return labels.join(amber, "tweet_id").select("tweet_id", F.col("category").alias("label"), "prediction")


def sentiment_metrics_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = M.metrics_by_label(_amber_predictions(spark, tables_dir))
    return m.select(F.col("label").cast("int"), "fpr", "tpr", "precision", "recall", "f1")


def sentiment_metrics_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.metrics_weighted(_amber_predictions(spark, tables_dir))


def labeled_posts(spark: SparkSession, tables_dir: str, labels: DataFrame) -> DataFrame:
    """Posts with words, an indexed label and their train/test part; checkpointed for reuse."""
    docs = tweet_clean_tokens(spark, tables_dir).select("tweet_id", "words")
    index = M.index_labels(labels, "category").select("category", "label")
    lab = labels.join(F.broadcast(index), "category").select("tweet_id", "label")
    return cut_lineage(M.split_rows(docs.join(lab, "tweet_id"), "tweet_id"))


def _sentiment_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_posts(spark, tables_dir, tweet_sentiment_labels(spark, tables_dir))


def _predict(spark: SparkSession, tables_dir: str, model: str, features: str) -> DataFrame:
    lab = _sentiment_posts(spark, tables_dir)
    pipe = M.count_pipeline if features == "count" else M.tfidf_pipeline
    train, test = M.featurize(lab, pipe)
    return M.fit_predict(model, train, test)


def sentiment_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predict(spark, tables_dir, "logistic_count", "count")


def sentiment_logistic_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predict(spark, tables_dir, "logistic_tfidf", "tfidf")


def sentiment_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predict(spark, tables_dir, "naive_bayes", "tfidf")


def sentiment_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predict(spark, tables_dir, "decision_tree", "tfidf")


def sentiment_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predict(spark, tables_dir, "random_forest", "tfidf")


def sentiment_one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predict(spark, tables_dir, "one_vs_rest", "tfidf")


def sentiment_top_predictions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    pred = sentiment_naive_bayes(spark, tables_dir)
    top = M.top_predictions(pred, 0, k)
    docs = tweet_clean_tokens(spark, tables_dir).select("tweet_id", "clean_text")
    cats = tweet_sentiment_labels(spark, tables_dir).select("tweet_id", "category")
    return top.join(docs, "tweet_id").join(cats, "tweet_id").select(
        "rank", "tweet_id", "clean_text", "category", "probability0", "label", "prediction")


def compare_models(labeled: DataFrame) -> DataFrame:
    """``(model, f1, accuracy)`` of the six classifiers on their own held-out predictions.

    Count and hashed TF-IDF features are fitted on the training rows once, checkpointed, and
    reused by every model.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = labeled.sparkSession
    count_train, count_test = M.featurize(labeled, M.count_pipeline)
    tfidf_train, tfidf_test = M.featurize(labeled, M.tfidf_pipeline)

    def score(name: str) -> tuple[str, float, float]:
        train, test = (count_train, count_test) if name == "logistic_count" else (tfidf_train, tfidf_test)
        m = M.metrics_weighted(M.fit_predict(name, train, test)).first()
        return name, float(m["weighted_f1"] or 0.0), float(m["accuracy"] or 0.0)

    # The models are independent; fitting a few at once lets their Spark jobs share the executors.
    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(score, M.MODEL_NAMES))
    return spark.createDataFrame(rows, "model string, f1 double, accuracy double")


def sentiment_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_models(_sentiment_posts(spark, tables_dir))


def corpus_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_models(labeled_posts(spark, tables_dir, tweet_corpus_category(spark, tables_dir)))


def labeled_point_regression(spark: SparkSession, tables_dir: str, n_features: int = 8) -> DataFrame:
    """Gradient-descent logistic regression of 0/1 labels on numeric text lines; lines of another form are left out."""
    points = files.parse_labeled_points(read_table(spark, tables_dir, "labeled_points"))
    good = F.col("label").isin(0.0, 1.0) & (F.size("features") == n_features) \
        & F.forall("features", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    fitted = M.logistic_gradient_descent(points.where(good).select(F.col("label").alias("y"), F.col("features").alias("x")), n_features)
    return fitted.where("train_error is not null")  # null without points


def verified_logistic_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-descent logistic regression of the verified flag on log follower and friend counts."""
    p = posts(spark, tables_dir).dropDuplicates(["tweet_id"]) \
        .where(F.col("user_followers").isNotNull() & F.col("user_friends").isNotNull())
    pts = p.select(F.when(F.col("user_verified") == "True", 1.0).otherwise(0.0).alias("y"),
                   F.array(F.log1p(F.col("user_followers").cast("double")),
                           F.log1p(F.col("user_friends").cast("double"))).alias("x"))
    return M.logistic_gradient_descent(pts, 2, 100)


