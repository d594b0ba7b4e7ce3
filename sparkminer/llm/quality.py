"""Quality rules for texts: fixed limits on simple statistics, and robust multivariate outliers for each language and source.

What is normal differs between languages and sources, so each such group gets its own centre and covariance of four
statistics.  They come from the minimum-covariance-determinant method, which fits the densest three quarters of the
group only; junk cannot shift them unless it makes up more than a quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkminer.llm.tables import stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Statistics that are compared, with the least spread that a group is credited with: most texts have no symbols or
#: repeated lines at all, and the first one that does is no outlier yet.
SPREAD = {"word_length": 0.1, "symbols": 0.5, "repeated_lines": 0.5, "repeated_words": 0.7}
#: Squared Mahalanobis distance beyond which a text is an outlier; normal vectors pass it five times in a million.
FARTHEST = 30.0
#: Groups with fewer texts are fitted together with others.
GROUP_ROWS = 200


def repeated_words(words: str) -> list[dict[str, Column]]:
    """Steps that lead from an array column of words to ``n_repeat_words``, the words in three-word runs found twice or more.

    Equal runs meet by sorting numbers that hold a run's hash above its place; in a text of 20,000 words two different
    runs share those bits with a chance below one in a million.  Each place of a repeated run covers three words, or as
    many as there are before the next such place.
    """

    def following(array: str) -> Column:
        return F.slice(array, F.lit(2), F.greatest(F.size(array) - 1, F.lit(0)))

    def hash_of(x: Column) -> Column:
        return F.call_function("shiftright", x, F.col("bits"))

    def repeats(x: Column, i: Column) -> Column:
        return (hash_of(x) == hash_of(F.get("runs", i - 1))) | (hash_of(x) == hash_of(F.get("runs", i + 1)))

    return [
        {"runs": F.zip_with(words, following(words), lambda a, b: F.xxhash64(a, b)), "bits": F.length(F.bin(F.size(words)))},
        {"runs": F.zip_with("runs", following("runs"), lambda a, b: F.xxhash64(a, b))},
        {"runs": F.sort_array(F.transform(F.slice("runs", F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                                          lambda h, i: F.call_function("shiftleft", h, F.col("bits")) + i))},
        {"places": F.filter("runs", repeats)},
        {"places": F.sort_array(F.transform("places", lambda x: x - F.call_function("shiftleft", hash_of(x), F.col("bits"))))},
        {"n_repeat_words": F.aggregate(F.zip_with("places", following("places"), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))),
                                       F.lit(0).cast("long"), lambda n, x: n + x)},
    ]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of whole texts; a null text has none of them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    without = F.translate(text, BLANKS, "")
    out = docs.withColumns({
        "words": F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
        "lines": F.filter(F.split(text, "\n"), lambda x: F.translate(x, BLANKS, "") != ""),
        "word_chars": F.length(without).cast("long"),
        "n_symbols": (F.length(without) - F.length(F.translate(without, SYMBOLS, ""))).cast("long")})
    out = out.withColumns({"n_words": F.size("words").cast("long"), "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")})
    for step in repeated_words("words"):
        out = out.withColumns(step)
    return out.drop("words", "lines", "runs", "bits", "places")


def vector(rows: DataFrame) -> DataFrame:
    """Add the compared statistics, on scales where ordinary texts are spread evenly."""
    return rows.withColumns({
        "word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "symbols": F.log1p(1000 * F.col("n_symbols") / F.col("word_chars")),
        "repeated_lines": F.log1p("n_dup_lines"),
        "repeated_words": F.log1p(100 * F.col("n_repeat_words") / F.col("n_words"))})


def fitted_groups(rows: DataFrame, by: list[str], least: int) -> DataFrame:
    """The fit that each group of ``by`` takes part in: its own, or with few rows one of all small groups that share the first column."""
    groups = rows.groupBy(*by).agg(F.count("*").alias("n"))
    small = groups.withColumn("own", F.col("n") >= least)
    together = F.sum("n").over(Window.partitionBy(by[0], "own"))
    # JSON leaves out nulls and names the rest, so labels of different groups differ
    label = F.when(F.col("own"), F.concat(F.lit("own "), F.to_json(F.struct(*by)))).when(together >= least, F.to_json(F.struct(F.col(by[0]).alias("small")))).otherwise("small")
    return small.select(*by, label.alias("fit"))


def triangular(fits: DataFrame) -> DataFrame:
    """Add the Cholesky factor of each fit's covariance (columns l_i_j) and the logarithm of its determinant."""
    names = list(SPREAD)
    for j in range(len(names)):
        for i in range(j, len(names)):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            fits = fits.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return fits.withColumn("log_det", 2 * sum(F.log(f"l_{i}_{i}") for i in range(len(names))))


def distance() -> Column:
    """Squared Mahalanobis distance of a row to the fit beside it."""
    steps: list[Column] = []
    for i, name in enumerate(SPREAD):
        rest = F.col(name) - F.col(f"m_{i}")
        for k, step in enumerate(steps):
            rest = rest - F.col(f"l_{i}_{k}") * step
        steps.append(rest / F.col(f"l_{i}_{i}"))
    return sum(step * step for step in steps)


def densest_fit(rows: DataFrame, share: float = 0.75, most_steps: int = 20) -> DataFrame:
    """Centre and covariance of the densest ``share`` of the rows of each ``fit``.

    Starts from medians and median deviations.  Each step fits the rows nearest to the fit before, which never raises
    the determinant, until no determinant falls any more.
    """
    names, pairs = list(SPREAD), [(i, j) for i in range(len(SPREAD)) for j in range(i + 1)]
    floor = {i: F.lit(spread ** 2) for i, spread in enumerate(SPREAD.values())}
    medians = rows.groupBy("fit").agg(*(F.percentile_approx(x, 0.5).alias(f"m_{i}") for i, x in enumerate(names)))
    spreads = rows.join(medians, "fit").groupBy("fit", *(f"m_{i}" for i in floor)).agg(
        *(F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{i}")), 0.5).alias(f"s_{i}") for i, x in enumerate(names)))
    start = spreads.select("fit", *(f"m_{i}" for i in floor), *(
        ((1.4826 * F.col(f"s_{i}")) ** 2 + floor[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in pairs))
    fits, total = stored(triangular(start), "quality_fits"), None
    for _ in range(most_steps):
        near = rows.join(fits, "fit").select("fit", *names, distance().alias("d"))
        limits = near.groupBy("fit").agg(F.percentile_approx("d", share).alias("limit"))
        moments = near.join(limits, "fit").where("d <= limit").groupBy("fit").agg(
            *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs))
        fits = stored(triangular(moments.withColumns({f"c_{i}_{i}": F.col(f"c_{i}_{i}") + floor[i] for i in floor})), "quality_fits")
        last, total = total, fits.agg(F.sum("log_det")).first()[0]
        if total is None or last is not None and total > last - 1e-3:
            break
    return fits


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", by: tuple[str, ...] = ("lang", "source"),
                     farthest: float = FARTHEST, least: int = GROUP_ROWS) -> DataFrame:
    """One row per input row: the id, the statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and those with more than half of their words in repeated runs of
    three.  The others are fitted by ``by``, a null being a value of its own, and kept within the squared distance
    ``farthest``; ``distance`` is null for those that failed.  A null text is empty.  Repeated rows count each.  Other
    columns are ignored.
    """
    keys = [f"by_{k}" for k in range(len(by))]
    rows = text_statistics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(F.col(c).alias(k) for c, k in zip(by, keys, strict=True))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(rows.drop("text").withColumn("base_failed", failed), "quality_statistics")
    sound = vector(rows.where("not base_failed"))
    fits = fitted_groups(sound, keys, least).select("fit", *(F.col(k).alias(f"of_{k}") for k in keys))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    judged = sound.join(fits, same)
    found = judged.join(densest_fit(judged.select("fit", *SPREAD)), "fit").withColumn("distance", distance())
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    out = found.select("id", *statistics, "distance").union(rows.where("base_failed").select("id", *statistics, F.lit(None).cast("double")))
    return out.select(F.col("id").alias(id_col), *statistics, "distance", F.coalesce(F.col("distance") <= farthest, F.lit(False)).alias("kept"))
