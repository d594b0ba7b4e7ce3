"""Lexicon sentiment: per-corpus word polarity, post scores per lexicon and the dominant corpus.

Lexicons are small fixed word lists, so they are broadcast; posts and corpora are only ever
joined to them on the word, never to each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkminer.functions import text as T
from sparkminer.operators.ordering import bucketed_row_number
from sparkminer.operators.text import word_count_filtered

# The five prose corpora, numbered 1-5 in this order by the dominant-corpus category.
CORPORA = ("amber", "basalt", "cobalt", "dune", "ember")


def lexicon_words(lexicon: DataFrame, list_name: str) -> DataFrame:
    """Distinct words of one list (stop, positive, negative, afinn)."""
    return lexicon.where(F.col("list") == list_name).select("word").distinct()


def scored_words(lexicon: DataFrame, list_name: str = "afinn") -> DataFrame:
    """``(word, score)`` rows of a scored list, every listed row kept."""
    return lexicon.where((F.col("list") == list_name) & F.col("score").isNotNull()).select("word", "score")


def corpus_tokens(lines: DataFrame) -> DataFrame:
    """``(corpus, word)``: lower-cased white-space tokens with non-word characters deleted."""
    return lines.select("corpus", F.explode(T.tokens_lower_wordchars("line")).alias("word"))


def corpus_word_counts(lines: DataFrame, stop: DataFrame, ranked: bool = True) -> DataFrame:
    """``(corpus, word, count, rank)``: stop-filtered counts, ranked within each corpus (unless not ``ranked``)."""
    counts = word_count_filtered(lines, stop, "exclude", by=("corpus",))
    if not ranked:
        return counts
    ranked = bucketed_row_number(counts, ["corpus"], [F.desc("count"), F.asc("word")], _count_word_buckets())
    return ranked.select("corpus", "word", "count", "rank")


def _count_word_buckets():
    # (count desc, first two characters asc) orders like (count desc, word asc).
    return [("_bc", F.col("count"), False), ("_bw", F.substring("word", 1, 2), True)]


def corpus_list_counts(lines: DataFrame, lexicon: DataFrame, lists: Sequence[str] = ("positive", "negative")) -> DataFrame:
    """``(corpus, list, word, count)``: tokens on each word list, counted per corpus."""
    words = lexicon.where(F.col("list").isin(list(lists))).select("list", "word").distinct()
    toks = corpus_tokens(lines).join(F.broadcast(words), "word")
    return toks.groupBy("corpus", "list", "word").agg(F.count(F.lit(1)).alias("count"))


def word_polarity(counts: DataFrame, scores: DataFrame, ranked: bool = True) -> DataFrame:
    """``(corpus, word, score, count, type, rank)``: counted words found in the scored lexicon."""
    s = scores.select("word", "score").distinct()
    j = counts.select("corpus", "word", "count").join(F.broadcast(s), "word")
    kind = F.when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative").otherwise("neutral")
    if not ranked:
        return j.withColumn("type", kind)
    ranked = bucketed_row_number(j.withColumn("type", kind), ["corpus"],
                                 [F.desc("count"), F.asc("word"), F.asc("score")], _count_word_buckets())
    return ranked.select("corpus", "word", "score", "count", "type", "rank")


def prepare_documents(posts: DataFrame, id_col: str = "tweet_id", text_col: str = "text") -> DataFrame:
    """``(tweet_id, clean_text, words, token_count)``: null text dropped, ASCII word characters kept."""
    p = posts.where(F.col(text_col).isNotNull()).dropDuplicates([id_col])
    clean = T.clean_ascii_words(text_col)
    return p.select(F.col(id_col).alias("tweet_id"), clean.alias("clean_text")) \
        .withColumn("words", T.split_single_space("clean_text")) \
        .withColumn("token_count", F.size("words"))


def document_sentiment(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """``(tweet_id, sentiment, category)``: summed scores of matching token occurrences, and the sign.

    One pass: tokens are exploded (posts without tokens kept), looked up in the broadcast lexicon
    and summed per post, so no join back to the posts is needed.
    """
    toks = docs.select("tweet_id", F.explode_outer("words").alias("word"))
    lex = F.broadcast(scores.select("word", "score"))
    sums = toks.join(lex, "word", "left").groupBy("tweet_id").agg(F.coalesce(F.sum("score"), F.lit(0)).alias("s"))
    sent = F.col("s").cast("bigint")
    return sums.select("tweet_id", sent.alias("sentiment"), F.signum(sent).cast("int").alias("category"))


def corpus_sentiment(docs: DataFrame, polarity: DataFrame, corpora: Sequence[str] = CORPORA) -> DataFrame:
    """``(tweet_id, corpus, sentiment)``: one score per post and corpus from that corpus's found words.

    Each token meets the broadcast corpus lexicons once; a post's five sums are conditional
    aggregates of one group, then unfolded into five rows.
    """
    lex = F.broadcast(polarity.select("corpus", "word", "score").distinct())
    toks = docs.select("tweet_id", F.explode_outer("words").alias("word"))
    hits = toks.join(lex, "word", "left")
    sums = [F.coalesce(F.sum(F.when(F.col("corpus") == c, F.col("score"))), F.lit(0)).cast("bigint").alias(f"_{i}")
            for i, c in enumerate(corpora)]
    wide = hits.groupBy("tweet_id").agg(*sums)
    rows = F.array(*[F.struct(F.lit(c).alias("corpus"), F.col(f"_{i}").alias("sentiment")) for i, c in enumerate(corpora)])
    return wide.select("tweet_id", F.explode(rows).alias("r")).select("tweet_id", "r.corpus", "r.sentiment")


def corpus_sentiment_wide(scores: DataFrame, corpora: Sequence[str] = CORPORA) -> DataFrame:
    """``(tweet_id, <corpus>...)``: one row per post with one score column per corpus (a fixed pivot)."""
    cols = [F.max(F.when(F.col("corpus") == c, F.col("sentiment"))).alias(c) for c in corpora]
    return scores.groupBy("tweet_id").agg(*cols)


def dominant_corpus(scores: DataFrame, corpora: Sequence[str] = CORPORA) -> DataFrame:
    """``(tweet_id, category)``: 1-based number of the corpus with the strictly largest |score|; 0 on a tie."""
    cols = [F.max(F.when(F.col("corpus") == c, F.abs("sentiment"))).alias(f"_{i}") for i, c in enumerate(corpora)]
    wide = scores.groupBy("tweet_id").agg(*cols)
    arr = F.array(*[F.coalesce(F.col(f"_{i}"), F.lit(0)) for i in range(len(corpora))])
    top = F.array_max(arr)
    n_top = F.size(F.filter(arr, lambda x: x == top))
    cat = F.when(n_top == 1, F.array_position(arr, top)).otherwise(F.lit(0)).cast("int")
    return wide.select("tweet_id", cat.alias("category"))


def distinctive_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(corpus, rank, word, count, score)``: the k words that most set each corpus apart from all others together.

    ``counts`` is ``(corpus, word, count)``.  The score is the log-likelihood ratio of the word's counts in and outside the
    corpus against equal rates; only words with a higher rate in the corpus compete.  Ties go by word.
    """
    sizes = counts.groupBy("corpus").agg(F.sum("count").alias("c"))
    sizes = sizes.withColumn("d", F.sum("c").over(Window.partitionBy()) - F.col("c"))  # one row per corpus
    rows = counts.withColumn("b", F.sum("count").over(Window.partitionBy("word")) - F.col("count")).join(F.broadcast(sizes), "corpus")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("count", "b", "c", "d")}
    a, b, c, d = (F.col(x).cast("double") for x in ("count", "b", "c", "d"))
    inside, outside = c * (a + b) / (c + d), d * (a + b) / (c + d)
    score = 2 * (a * F.log(a / inside) + F.when(b > 0, b * F.log(b / outside)).otherwise(0.0))
    rows = rows.where(exact["count"] * exact["d"] > exact["b"] * exact["c"]).withColumn("score", score)
    best = F.row_number().over(Window.partitionBy("corpus").orderBy(F.desc("score"), "word"))
    return rows.withColumn("rank", best).where(F.col("rank") <= k).select("corpus", "rank", "word", "count", "score")
