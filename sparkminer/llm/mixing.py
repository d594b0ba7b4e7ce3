"""Mixing sources to target weights by balanced sampling (the cube method).

Each document has an expected number of copies, its source's target divided by the source's size.  The whole part
is taken outright.  The fraction is an inclusion probability, and the cube method turns all fractions into 0 or 1
while it keeps two totals per source, the number of documents and their words: it moves three fractions at a time
along the direction that changes neither total until one of them is 0 or 1.  Blocks of documents are worked off in
parallel; what each leaves open, two documents, meets in the next level's blocks until one block per source is
left, whose last fractions are rounded so that the words taken come nearest to the target.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkminer.llm.tables import stored

#: Source weights in order of the sources' names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is taken at most this many times.
MOST_COPIES = 3
#: Documents that one task balances at once.
BLOCK = 2_000
#: Documents of a source that the landing rounds: few enough to try every choice.
LANDED = 12
EDGE = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    The weights share out all words; a source stops at ``most`` times its own size, and the excess goes to the
    others by weight until no target is above.  Sources fill up in order of ``most * size / weight``, so one
    running sum over that order finds where filling stops.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = (rows.withColumn("left_words", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("full", F.col("limit") <= F.col("left_words") / F.col("left_weight") * F.col("weight")))
    # the first source that does not fill up fixes the share of words for each unit of weight
    rate = F.first(F.when(~F.col("full"), F.col("left_words") / F.col("left_weight")), ignorenulls=True).over(
        filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("rate", rate).select(
        "source", "source_size", F.when(F.col("rate").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("rate") * F.col("weight"))).alias("target"))


def flight(chances: list[float], sizes: list[float], rng: random.Random) -> list[float]:
    """Turn all but at most two of the chances into 0 or 1; their sum and their sum weighted by size stay the same."""
    out, open_ = list(chances), []
    for i in range(len(out)):
        if EDGE < out[i] < 1 - EDGE:
            open_.append(i)
        else:
            out[i] = float(round(out[i]))
        if len(open_) < 3:
            continue
        a, b, c = open_
        # orthogonal to (1, 1, 1) and to the three sizes
        step = [sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a]]
        if not any(step):
            step = [1.0, -1.0, 0.0]
        up = min((1 - out[i]) / s if s > 0 else out[i] / -s for i, s in zip(open_, step, strict=True) if s)
        down = min(out[i] / s if s > 0 else (1 - out[i]) / -s for i, s in zip(open_, step, strict=True) if s)
        move = up if rng.random() * (up + down) < down else -down
        for i, s in zip(open_, step, strict=True):
            out[i] = min(1.0, max(0.0, out[i] + move * s))
        still = [i for i in open_ if EDGE < out[i] < 1 - EDGE]
        for i in set(open_) - set(still):
            out[i] = float(round(out[i]))
        open_ = still
    return out


def landing(chances: list[float], sizes: list[float]) -> list[float]:
    """Round the few open chances so that the sum weighted by size changes least, and then their number."""
    out, open_ = np.array(chances), [i for i, p in enumerate(chances) if EDGE < p < 1 - EDGE]
    if open_:
        choices = np.arange(1 << len(open_))[:, None] >> np.arange(len(open_)) & 1
        p, weight = out[open_], np.array(sizes)[open_]
        off = np.abs(choices @ weight - p @ weight) + 1e-3 * np.abs(choices.sum(1) - p.sum())
        out[open_] = choices[off.argmin()]
    return out.tolist()


def balance(rows: DataFrame, last: bool, seed: int) -> DataFrame:
    """One level over blocks of rows: new chances, settled but for two documents of each block, or all if it is the last."""

    def work(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["place", "key", "size"], ignore_index=True)
        rng = random.Random(f"{seed} {part['place'].iat[0]} {len(part)}")
        sizes = part["size"].astype(float).tolist()
        chances = part["chance"].tolist()
        flown = len(chances) - LANDED if last else len(chances)
        chances = flight(chances[: max(0, flown)], sizes, rng) + chances[max(0, flown):]
        return part.assign(chance=landing(chances, sizes) if last else chances)

    return rows.groupBy("source", "block").applyInPandas(work, rows.schema)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, block: int = BLOCK, seed: int = 7) -> DataFrame:
    """One row per input row: the id, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words).

    The sources' targets come from ``source_targets``; ``copies`` says how often the mix takes the document, the
    whole part of target / source_size or one more, so never above ``most``.  The same rows give the same mix.
    A null text has no words; a null source is a source of its own, last in order.  A source without words has
    the target 0 and is not taken.  Repeated rows are drawn separately.  Other columns are ignored.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
                  .withColumn("at", F.monotonically_increasing_id()), "mix_sizes")
    # rows that share an id, or have none, are dealt by their place in the table, so that they spread over the blocks
    shared = rows.groupBy("id").count().where("count > 1").select(F.col("id").alias("shared"), F.lit(True).alias("is_shared"))
    rows = rows.join(shared, F.col("id").eqNullSafe(F.col("shared")), "left").withColumn("at", F.when(F.col("is_shared"), F.col("at")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sources.drop("rows"), weights, most).withColumnRenamed("source", "name")
    counts = sources.select(F.col("source").alias("counted"), "rows")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    drawn = (rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).join(counts, F.col("source").eqNullSafe(F.col("counted")))
             .withColumn("ratio", F.least(ratio, F.lit(float(most))))
             .withColumn("whole", F.floor(F.col("ratio") + F.lit(EDGE)))
             .withColumn("place", F.xxhash64("id", "at", F.lit(seed)))
             .select(F.col("id").cast("string").alias("key"), "source", "size", "source_size", "target", "whole", "place",
                     F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0)).alias("chance"),
                     F.pmod("place", F.ceil(F.col("rows") / F.lit(float(block)))).alias("block")))
    largest = sources.agg(F.max("rows")).first()[0] or 0
    settled, open_ = [], drawn
    while largest > block:
        level = stored(balance(open_, False, seed), "mix_level")
        is_open = (F.col("chance") > EDGE) & (F.col("chance") < 1 - EDGE)
        settled.append(level.where(~is_open))
        largest = 2 * -(-largest // block)
        # blocks of half the size in the mean, so that an uneven deal stays below a block
        open_ = level.where(is_open).withColumn("block", F.pmod(F.xxhash64("place", F.lit(largest)), F.lit(-(-2 * largest // block) if largest > block else 1)))
    out = balance(open_.withColumn("block", F.lit(0).cast("long")) if largest <= block else open_, True, seed)
    for part in settled:
        out = out.union(part)
    copies = (F.col("whole") + F.round("chance")).cast("long")
    return out.select(F.col("key").cast(docs.schema[id_col].dataType).alias(id_col), "size", "source_size", "target",
                      copies.alias("copies"), (copies * F.col("size")).alias("taken"))
