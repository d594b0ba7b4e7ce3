"""Near-duplicate documents: one-permutation sketches, banded buckets, star-shaped candidates, exact confirmation.

1. Each text's shingle set is hashed once; the smallest hash per bin is the sketch, and empty bins borrow from
   bins that a fixed random order of their own names (densification).  Equal sets collapse to one document.
2. Documents that agree on a band of bins share a bucket.  Each is compared with the bucket's smallest document
   only, so a bucket of n documents gives n - 1 candidate pairs, however large it is.
3. Where a bucket still spans several groups, its documents' rarest shingles decide exactly which of them can
   still be linked: two sets as similar as asked must share one of them early in rarity order.  Each document is first
   compared with the most typical one of the largest group it may belong to, so that variants of one text join its
   group at once and are not compared with all of the others.

Candidates are always confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkminer.operators.components import connected_components
from sparkminer.llm.shingles import mix, text_sets
from sparkminer.session import cut_lineage, stored

#: Two sets at the threshold of 0.75 agree on none of 32 bands of 4 bins with probability 5e-6.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: Links need 100 * intersection >= 75 * union.
PERCENT = 75


@lru_cache(maxsize=1)
def donors() -> np.ndarray:
    """For each bin, all bins in a random order of its own: where it looks for a value when it is empty."""
    return np.stack([np.random.default_rng(k).permutation(BINS) for k in range(BINS)])


def sketch(elements: np.ndarray) -> np.ndarray:
    """The smallest element of each bin (bins split the range of hashes evenly), empty bins filled from their donors."""
    bins = (elements >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    out[bins[first]], full[bins[first]] = elements[first], True
    empty = np.flatnonzero(~full)
    if len(empty):
        order = donors()[empty]
        out[empty] = out[order[np.arange(len(empty)), full[order].argmax(1)]]
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One key per document and band; equal keys mean equal bins of the same band."""
    rows = sketches.reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        keys = mix(keys ^ rows[:, :, k], k)
    return keys


def sketch_texts(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``id``, the set's size ``n``, a 128-bit digest of the set (``h1``, ``h2``) and its ``bands``, for each row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for s in text_sets(batch.column(1), width):
                sizes.append(len(s))
                digests.append((mix(s, 1).sum(), mix(s, 2).sum()))
                sketches.append(sketch(s) if len(s) else np.zeros(BINS, np.uint64))
            if not sizes:
                continue
            keys = band_keys(np.stack(sketches)).view(np.int64)
            both = np.array(digests, np.uint64).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(both[:, 0]),
                                              pa.array(both[:, 1]), lists], ["id", "n", "h1", "h2", "bands"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, n long, h1 long, h2 long, bands array<long>")


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are as similar as asked."""
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= PERCENT * (len(both) - shared)


def confirm(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough; ``texts`` has (id, text)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(text_sets(batch.column(2), width), text_sets(batch.column(3), width), strict=True)
            yield batch.select([0, 1]).filter(pa.array([linked(x, y) for x, y in sets], pa.bool_()))

    rows = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))
    return rows.mapInArrow(work, rows.select("a", "b").schema)


def rare_shingles(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """(id, n, typical, shingle, reach): where a set of ``members`` (id, n) may first meet one that it is linked with.

    With shingles in one order for all, rarest first, and i and j the places (from 0) of the first one that two
    linked sets share: both sets have at least 3/7 of the two sizes together from that place on.  So the other set has
    ``reach`` shingles at most.  ``typical`` says how common the set's shingles are in the mean.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, s in enumerate(text_sets(batch.column(2), width)):
                same = pa.array(np.full(len(s), k))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(same) for c in range(2)), pa.array(s.view(np.int64))],
                                                 ["id", "n", "shingle"])

    rows = members.join(texts, "id").select("id", "n", "text")
    kind = rows.schema["id"].dataType.simpleString()
    # by column, since a text's id and size are the same in all of its rows
    elements = stored(rows.mapInArrow(work, f"id {kind}, n long, shingle long"), "shingles")
    common = elements.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ranked = (elements.join(common, "shingle").groupBy("id", "n")
              .agg((F.sum("df") / F.col("n")).alias("typical"), F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("shared")))
    # shingles found in one document only come first in rarity order
    placed = (ranked.select("id", "n", "typical", (F.col("n") - F.size("shared")).alias("alone"), F.posexplode("shared"))
              .select("id", "n", "typical", F.col("col.shingle").alias("shingle"),
                      F.floor((F.col("n") - F.col("alone") - F.col("pos")) * 7 / 3 - F.col("n")).alias("reach")))
    return stored(placed.where("reach >= 0.75 * n"), "rare_shingles")


def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with the ``component`` of their id, which is the id itself where it has no links."""
    return rows.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")).drop("node")


def typical_pairs(places: DataFrame) -> DataFrame:
    """Pairs (a, b) of each document and the most typical one of the largest group that it shares a rare shingle with."""
    typical = (places.select("component", "id", "typical").distinct().groupBy("component")
               .agg(F.count("*").alias("size"), F.max(F.struct("typical", "id"))["id"].alias("center")))
    named = places.select("id", "shingle", "component").join(typical, "component")
    largest = named.groupBy("shingle").agg(F.max(F.struct("size", "center", "component")).alias("largest"))
    return (named.join(largest, "shingle").where("component <> largest.component")
            .select(F.least("id", "largest.center").alias("a"), F.greatest("id", "largest.center").alias("b")).distinct())


def rare_shingle_pairs(places: DataFrame) -> DataFrame:
    """All pairs (a, b) of different groups that can still be linked."""
    mixed = (places.groupBy("shingle").agg(F.min("n").alias("least"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("shingle", "least"))
    placed = cut_lineage(places.join(mixed, "shingle").where("reach >= least").select("id", "n", "component", "shingle", "reach"))
    x, y = placed.alias("x"), placed.alias("y")
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (F.col("x.reach") >= F.col("y.n")) & (F.col("y.reach") >= F.col("x.n")))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5) -> DataFrame:
    """One row per input row: the id, ``n_shingles``, ``component_id`` and ``kept`` (true for the id it names).

    Documents are linked when their sets of ``width``-word shingles have a similarity of 0.75 or more;
    ``component_id`` is the smallest id reachable over links.  A null or blank text has no shingles and is
    linked with nothing.  Rows with equal ids are classed each by its own text; a row with a null id gets the
    component of its equals, if they have an id, else null, and is kept.  Other columns are ignored.
    """
    sketches = cut_lineage(sketch_texts(docs, id_col, text_col, width))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # the bands follow from the set, so grouping by them too keeps this a plain hash aggregation
    sets = cut_lineage(sketches.where("n > 0 and id is not null").groupBy("h1", "h2", "n", "bands")
                       .agg(F.min("id").alias("id")))
    places = sets.select("id", "n", F.explode("bands").alias("bucket"))
    centers = places.groupBy("bucket").agg(F.min("id").alias("center"), F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(places.join(centers, "bucket").select("bucket", "id", "n", "center"))
    stars = shared.where("id <> center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    links = cut_lineage(confirm(stars, texts, width))
    groups = connected_components(links)
    grouped = with_groups(shared.select("bucket", "id", "n"), groups)
    open_buckets = (grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low <> high").select("bucket"))
    members = cut_lineage(grouped.join(open_buckets, "bucket").select("id", "n").distinct())
    # only these texts are still compared
    texts = stored(texts.join(members.select("id").distinct(), "id"), "open_texts")
    places = rare_shingles(members, texts, width)
    links = cut_lineage(links.union(confirm(typical_pairs(with_groups(places, groups)), texts, width)))
    more = confirm(rare_shingle_pairs(with_groups(places, connected_components(links))), texts, width)
    groups = connected_components(links.union(more))
    classes = (sets.join(groups, sets["id"] == groups["node"], "left")
               .select("h1", "h2", "n", F.coalesce("component", "id").alias("component_id")))
    out = sketches.drop("bands").join(classes, ["h1", "h2", "n"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
