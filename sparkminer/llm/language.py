"""Language of texts by Bayesian fusion of evidence.

The likelihood of a text's byte trigrams under each language is combined with the language that the markup
declares, the suffix of the address, and a prior for the host.  How far to trust the declared language and the
suffix, and which languages a host uses, is counted over all rows by grouped aggregation; a host with few rows
leans on its domain and that on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkminer.llm.tables import stored

#: Trigrams are hashed into this many features.
FEATURES = 1 << 16
#: Neighbouring trigrams share bytes, so each counts as a third of an independent observation.
WEIGHT = 1 / 3
#: Bytes of text scored at once.
CHUNK_BYTES = 1 << 21
#: Rows that a host's or a domain's own counts must outweigh.
PRIOR_ROWS = 20.0
#: Language of texts that look like none of the known ones.
UNKNOWN = "und"
UNKNOWN_PRIOR = 1e-3


def trigram_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature of the trigram around each inner byte, in lower case, and whether that byte belongs to a letter."""
    lower = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    letter = ((lower >= 97) & (lower <= 122)) | (lower >= 128)
    seen = np.where(letter, lower, np.uint8(32)).astype(np.uint32)
    code = (seen[:-2] << np.uint32(16) | seen[1:-1] << np.uint32(8) | seen[2:]) * np.uint32(0x9E3779B1)
    return (code >> np.uint32(16)).astype(np.int64), letter[1:-1]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of values (from, to) with their bytes, blanks between them, and the first byte of each."""
    sizes, at = pc.binary_length(column).to_numpy(), 0
    ends = np.cumsum(sizes)
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + CHUNK_BYTES, "right")))
        some = column.slice(at, to - at).to_pylist()
        yield at, to, np.frombuffer(b" " + b" ".join(some) + b"  ", np.uint8), np.cumsum([0, *(sizes[at:to - 1] + 1)])
        at = to


def fit_trigrams(labelled: DataFrame, text_col: str, label_col: str) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities of the features under each, the last one for unknown text.

    All labelled rows count.  The driver gets sums of one row per language and feature, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for at, to, data, first in text_chunks(batch.column(0)):
                feature, letter = trigram_features(data)
                for k, start, end in zip(range(at, to), first, [*first[1:], len(feature)], strict=True):
                    own = totals.setdefault(labels[k], np.zeros(FEATURES, np.int64))
                    np.add.at(own, feature[start:end][letter[start:end]], 1)
        for label, own in totals.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(some)), pa.array(some), pa.array(own[some])], ["label", "feature", "n"])

    rows = labelled.where(F.col(label_col).isNotNull()).select(F.coalesce(text_col, F.lit("")).cast("binary").alias("text"), F.col(label_col).alias("label"))
    sums = rows.mapInArrow(count, "label string, feature long, n long").groupBy("label", "feature").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sums["label"].unique())
    table = np.full((len(names) + 1, FEATURES), 0.5)
    for k, name in enumerate(names):
        own = sums[sums["label"] == name]
        table[k, own["feature"]] += own["n"]
    return names, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def score_texts(rows: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """Add ``letters`` (scored trigrams), ``scores`` (one log-likelihood per language, unknown last) and ``guess`` by text alone."""
    columns = [c for c in rows.columns if c != "text"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, scores = np.zeros(len(batch), np.int64), np.zeros((len(batch), len(table)))
            for at, to, data, first in text_chunks(batch.column(0)):
                feature, letter = trigram_features(data)
                counts[at:to] = np.add.reduceat(letter, first, dtype=np.int64)
                for k, own in enumerate(table):
                    scores[at:to, k] = np.add.reduceat(np.where(letter, own[feature], 0), first, dtype=np.float64)
            guess = np.where(counts > 0, scores.argmax(1), -1) if len(batch) else counts
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, scores.size + 1, len(table), dtype=np.int32)), pa.array((WEIGHT * scores).ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(counts), lists, pa.array(guess)], [*columns, "letters", "scores", "guess"])

    rows = rows.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), *columns)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(work, f"{kinds}, letters long, scores array<double>, guess long")


def _counts(size: int) -> list[Column]:
    return [F.sum(F.when(F.col("guess") == k, 1.0).otherwise(0.0)).alias(f"n{k}") for k in range(size)]


def evidence(scored: DataFrame, column: str, totals: list[float]) -> DataFrame:
    """For each value of a column: the log-probability of the value given each language, smoothed by one row."""
    size = len(totals)
    values = scored.where(F.col(column).isNotNull() & (F.col("guess") >= 0)).groupBy(column).agg(*_counts(size))
    return values.select(F.col(column).alias(f"{column}_value"), F.array(
        *[F.log((F.col(f"n{k}") + 1.0) / F.lit(totals[k] + 100.0)) for k in range(size)]).alias(f"{column}_evidence"))


def host_priors(scored: DataFrame, totals: list[float]) -> DataFrame:
    """For each host: the log-probability of each language, smoothed towards its domain and the whole corpus."""
    size, everything = len(totals), sum(totals)
    hosts = (scored.where(F.col("host").isNotNull() & (F.col("guess") >= 0)).groupBy("host").agg(*_counts(size))
             .withColumn("domain", F.substring_index("host", ".", -2)))
    domains = hosts.groupBy("domain").agg(*[F.sum(f"n{k}").alias(f"d{k}") for k in range(size)])

    def rows_of(letter: str) -> Column:
        return sum((F.col(f"{letter}{k}") for k in range(size)), F.lit(0.0))

    corpus = [(n + 1.0) / (everything + size) for n in totals]
    domain = [(F.col(f"d{k}") + PRIOR_ROWS * corpus[k]) / (rows_of("d") + PRIOR_ROWS) for k in range(size)]
    prior = [F.log((F.col(f"n{k}") + PRIOR_ROWS * domain[k]) / (rows_of("n") + PRIOR_ROWS)) for k in range(size)]
    return hosts.join(domains, "domain").select(F.col("host").alias("host_value"), F.array(*prior).alias("host_evidence"))


def identify_languages(rows: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """The language of each row of (id, text, declared, suffix, host): adds ``language``, ``probability`` and ``text_language``.

    ``names`` and ``table`` come from ``fit_trigrams``.  Evidence that is null is left out: a text without letters
    goes by what is declared and by its host, and with nothing to go by at all it is ``und``, as is a text whose
    trigrams fit no known language.  Repeated rows each get a row.
    """
    scored = stored(score_texts(rows.select("id", "text", "declared", "suffix", "host"), names, table), "language_scores")
    size = len(names) + 1
    first = scored.agg(*_counts(size)).first()
    totals = [float(first[k] or 0) for k in range(size)]
    out = scored
    for column, values in (("declared", evidence(scored, "declared", totals)), ("suffix", evidence(scored, "suffix", totals)),
                           ("host", host_priors(scored, totals))):
        out = out.join(values, F.col(column) == F.col(f"{column}_value"), "left")
    everything = sum(totals)
    corpus = F.array(*[F.lit(float(np.log((n + 1.0) / (everything + size)))) for n in totals])
    none = F.array(*[F.lit(0.0)] * size)
    posterior = F.coalesce("host_evidence", corpus)
    for column in ("scores", "declared_evidence", "suffix_evidence"):
        posterior = F.zip_with(posterior, F.coalesce(column, none), lambda a, b: a + b)
    # unknown text is rare, whatever the counts say
    unknown = F.array(*[F.lit(0.0)] * (size - 1), F.lit(float(np.log(UNKNOWN_PRIOR))))
    out = out.withColumn("posterior", F.zip_with(posterior, unknown, lambda a, b: a + b))
    top = F.array_max("posterior")
    number = F.array_position("posterior", top).cast("int")
    languages = F.array(*map(F.lit, [*names, UNKNOWN]))
    blind = (F.col("letters") == 0) & F.col("declared").isNull() & F.col("host").isNull() & F.col("suffix").isNull()
    return out.select("id", F.when(blind, UNKNOWN).otherwise(F.element_at(languages, number)).alias("language"),
                      (1 / F.aggregate("posterior", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("probability"),
                      F.when(F.col("guess") >= 0, F.element_at(languages, F.col("guess").cast("int") + 1)).alias("text_language"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """(page_id, text, declared, suffix, host) of raw web pages (page_id, url, html)."""
    html = F.coalesce("html", F.lit(""))
    visible = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>", " "), r"<[^>]*+>", " ")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/:?#]+)", 1))
    host = F.when(host != "", host)
    declared = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*?\blang=[\"']?([a-z]{2,3})", 1))
    return pages.select("page_id", visible.alias("text"), F.when(declared != "", declared).alias("declared"),
                        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"))
