"""Token counting: words, keywords, bigrams, top-1 and seeded samples.

All counts are a ``groupBy(token).count()``, so Spark combines partial counts map-side before
the shuffle; a very frequent token (the empty token, 'the') costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkminer.functions import text as T


def count_tokens(df: DataFrame, tokens: Column, name: str = "word", drop_empty: bool = False) -> DataFrame:
    """``(name, count)``: occurrences of every token of the array column ``tokens``."""
    toks = df.select(F.explode(tokens).alias(name))
    if drop_empty:
        toks = toks.where(F.col(name) != "")
    return toks.groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def word_count_space(lines: DataFrame, line_col: str = "line", drop_empty: bool = False) -> DataFrame:
    return count_tokens(lines, T.tokens_space(line_col), drop_empty=drop_empty)


def word_count_nonword(lines: DataFrame, line_col: str = "line", drop_empty: bool = False) -> DataFrame:
    return count_tokens(lines, T.tokens_nonword(line_col), drop_empty=drop_empty)


def word_count_boundary(lines: DataFrame, line_col: str = "line", case_sensitive: bool = True) -> DataFrame:
    return count_tokens(lines, T.tokens_boundary(line_col, upper=not case_sensitive))


def word_count_filtered(lines: DataFrame, words: DataFrame | None = None, mode: str = "all",
                        by: tuple[str, ...] = (), line_col: str = "line") -> DataFrame:
    """Lower-cased, punctuation-stripped white-space tokens, counted per ``by`` keys.

    ``mode``: 'exclude' drops tokens found in ``words`` (a stop list), 'keep' keeps only them,
    'all' keeps every token. ``words`` has a single ``word`` column; the list is small and fixed,
    so Spark broadcasts it.
    """
    toks = lines.select(*by, F.explode(T.tokens_lower_wordchars(line_col)).alias("word"))
    if mode != "all":
        w = F.broadcast(words.select("word").distinct())
        toks = toks.join(w, "word", "left_anti" if mode == "exclude" else "left_semi")
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def rank_within(df: DataFrame, by: tuple[str, ...], order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``row_number`` within ``by`` groups in the given order."""
    from pyspark.sql import Window

    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def keyword_count(lines: DataFrame, keyword: str, line_col: str = "line") -> DataFrame:
    """``(keyword, count)``: exact matches among non-word-split tokens; no row when none match."""
    toks = lines.select(F.explode(T.tokens_nonword(line_col)).alias("t")).where(F.col("t") == F.lit(keyword))
    return toks.groupBy(F.lit(keyword).alias("keyword")).agg(F.count(F.lit(1)).alias("count"))


def top_one(counts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """The row with the highest count; ties to the smallest key. Empty input gives no row."""
    return counts.orderBy(F.desc(count), F.asc(key)).limit(1)


def top_word(lines: DataFrame, line_col: str = "line", deleted: str = T.TOP_WORD_DELETED) -> DataFrame:
    return top_one(count_tokens(lines, T.tokens_top_word(line_col, deleted)), "word")


def bigram_count(lines: DataFrame, line_col: str = "line", case_sensitive: bool = False) -> DataFrame:
    text = F.col(line_col) if case_sensitive else F.upper(F.col(line_col))
    return count_tokens(lines, T.bigrams(T.split_white_runs(text)), name="bigram")


def top_bigram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return top_one(bigram_count(lines, line_col), "bigram")


def sample_rows(df: DataFrame, key: str, n: int = 10, seed: int = 42) -> DataFrame:
    """n distinct rows drawn without replacement: the n smallest seeded hashes of the key.

    Deterministic for a seed and independent of partitioning; a top-n, so no global sort.
    """
    h = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), F.col(key).cast("string")))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
