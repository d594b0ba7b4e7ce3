"""Exact top-k search by inner product with the threshold algorithm over sorted per-dimension lists.

Vectors are dealt into blocks.  Within a block each dimension has a list of the block's vectors in order of that
component.  Queries read all lists from the end that favours them, a few queries together, score every vector they
meet, and stop once no vector further down can reach their k-th best scores.  The blocks' best rows are then merged
per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkminer.llm.tables import stored

#: Vectors of a block of candidates and of a block of queries.
CANDIDATES, QUERIES = 4096, 512
#: Queries that search a block together: few, so that their scores take little memory.
TOGETHER = 32
#: Below every score, as a whole number and as a float.
LOWEST = -2**63


def quantized(vector: Column, scale: float) -> Column:
    """Each component as floor(scale * x); null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def exact_floats(vectors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floats, which multiply many times faster, if these hold every inner product exactly; else as they are."""
    floats = vectors.astype(float), queries.astype(float)
    largest = [np.abs(x).max(initial=0) for x in floats]
    return floats if largest[0] * largest[1] * vectors.shape[1] < 2**53 else (vectors, queries)


def threshold_search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of the ``queries`` its k best vectors, as (query row, vector row, score); ties go to the smaller id.

    ``lists`` holds for each dimension the vectors' rows by rising component; positive weights read it from the end,
    negative ones from the start.  The queries read on together until none of them can gain.  A query does not find
    vectors with its ``own`` id.
    """
    n, dimensions = len(ids), np.arange(vectors.shape[1])
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    others, unseen, depth = own[:, None] != ids, np.ones(n, bool), max(16, k)
    scores = np.full((len(queries), n), LOWEST, vectors.dtype)
    while True:
        met = np.full(n, depth >= n)
        met[lists[rising.any(axis=0), -depth:]] = True
        met[lists[falling.any(axis=0), :depth]] = True
        new = np.flatnonzero(met & unseen)
        scores[:, new] = np.where(others[:, new], queries @ vectors[new].T, LOWEST)
        unseen[new] = False
        least = np.partition(scores, n - k, axis=1)[:, n - k] if n > k else np.full(len(queries), LOWEST)
        if not unseen.any():
            break
        further = rising @ vectors[lists[:, -depth], dimensions] + falling @ vectors[lists[:, depth - 1], dimensions]
        if (further < least).all():
            break
        depth *= 4
    query, found = np.nonzero(others & ~unseen & (scores >= least[:, None]))
    score = scores[query, found]
    order = np.lexsort((ids[found], -score, query))
    order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return query[order], found[order], score[order]


def packed(vectors: DataFrame, size: int, rows: int, width: int) -> DataFrame:
    """Blocks of about ``size`` vectors as one row each: (block, ids, values) in binary."""

    def work(table: pa.Table) -> pa.Table:
        ids, vectors = table.column("id").to_numpy(), table.column("vector").combine_chunks()
        row = pc.list_parent_indices(vectors).to_numpy()
        place = np.arange(len(row)) - np.searchsorted(row, row)
        matrix = np.zeros((len(ids), width), np.int64)
        matrix[row, place] = vectors.flatten().to_numpy()
        order = np.argsort(ids, kind="stable")
        return pa.table({"block": table.column("block")[:1], "ids": pa.array([ids[order].tobytes()]), "matrix": pa.array([matrix[order].tobytes()])})

    blocks = max(1, -(-rows // size))
    return (vectors.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks))).groupBy("block")
            .applyInArrow(work, "block long, ids binary, matrix binary"))


def nearest(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
            scale: float = 64.0) -> DataFrame:
    """(query_id, rank, id, score): for each row that meets ``queries``, the k rows with the highest inner product.

    Components are compared as floor(scale * x), so scores are whole numbers; ties go to the smaller id.  A query
    does not find its own id; with fewer than k other rows it gets them all.  Vectors that are null or hold a
    null or non-finite component take no part, nor do null ids; shorter vectors count as ending in zeros.  Rows that
    repeat an id are all candidates, and one query, by the smallest of their vectors.  Ids are whole numbers.
    """
    rows = stored(vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), quantized(F.col(vector_col), scale).alias("vector"), queries.alias("asks"))
        .where("vector is not null"), "search_vectors")
    count, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    asked = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    candidates = packed(rows.select("id", "vector"), CANDIDATES, count, width or 0)
    asks = packed(asked, QUERIES, asking, width or 0).select(F.col("block").alias("ask"), F.col("ids").alias("ask_ids"), F.col("matrix").alias("ask_matrix"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix, own_ids, own_matrix in zip(*(batch.column(c) for c in range(4)), strict=True):
                ids, own_ids = (np.frombuffer(x.as_py(), np.int64) for x in (ids, own_ids))
                matrix, own_matrix = (np.frombuffer(x.as_py(), np.int64).reshape(len(n), -1) for x, n in ((matrix, ids), (own_matrix, own_ids)))
                matrix, own_matrix = exact_floats(matrix, own_matrix)
                lists = np.argsort(np.ascontiguousarray(matrix.T), axis=1)
                for start in range(0, len(own_ids), TOGETHER):
                    own = own_ids[start: start + TOGETHER]
                    query, found, score = threshold_search(own_matrix[start: start + TOGETHER], own, matrix, ids, lists, k)
                    yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(ids[found]), pa.array(score.astype(np.int64))], ["query_id", "id", "score"])

    numbers = F.sequence(F.lit(0), F.lit(max(0, -(-asking // QUERIES) - 1))).cast("array<long>")
    pairs = candidates.withColumn("ask", F.explode(numbers)).join(asks, "ask").select("ids", "matrix", "ask_ids", "ask_matrix")
    found = pairs.mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
