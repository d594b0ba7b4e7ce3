"""Packing tokenised documents into fixed-length sequences as a cutting-stock problem.

Documents are cut into full sequences and one remainder.  Only the histogram of the remainders' lengths, in steps
of a few tokens and so at most ``STEPS`` rows, goes to the driver.  There column generation solves the linear
program over patterns, sets of lengths that fit one sequence: a knapsack dynamic program finds the pattern that
the current prices value most.  Rounded pattern counts then become ranges of ranks: the r-th piece of a length
goes where that rank lies.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkminer.llm.tables import stored

#: How byte-level BPE splits a text into words: contractions, letters, digits, signs, white space.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: The only special token; where a text contains it, it is one token after all ranks.
END_OF_TEXT = "<|endoftext|>"
#: Lengths are told apart in this many steps; 1024 tokens in steps of 8 cost about half a percent of padding.
STEPS = 128
#: Pieces of one length that a task numbers at once.
RANKED = 10_000
#: The linear program ends this close to the total length, which no packing can beat.
GAP = 0.001


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: how often to take each length (ascending) for the highest total price."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for c in range(1, capacity + 1):
        best[c] = best[c - 1]
        if n := fits[c]:
            worth = prices[:n] + best[c - lengths[:n]]
            k = int(worth.argmax())
            if worth[k] > best[c] + 1e-12:
                best[c], choice[c] = worth[k], k
    counts, c = np.zeros(len(lengths)), capacity
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            counts[choice[c]] += 1
            c -= lengths[choice[c]]
    return float(best[capacity]), counts


def solve_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Column generation by the revised simplex method: patterns as columns, and how often each is used (fractional)."""
    # no matrix products or solvers here: their thread pools can hang in a process that has started a JVM
    per, where = np.floor(capacity / lengths), {n: i for i, n in enumerate(lengths.tolist())}
    patterns, inverse, used = np.diag(per), np.diag(1 / per), demand / per
    for n, i in where.items():
        j = where.get(capacity - n)
        # start from pairs that fill a sequence; the more common length of a pair also has a pattern of its own
        if j is not None and (demand[i], n) < (demand[j], capacity - n):
            patterns[[i, j], i], inverse[[i, j], i] = 1, (1, -1 / per[j])
            used[[i, j]] = demand[i], (demand[j] - demand[i]) / per[j]
    floor = float((lengths * demand).sum()) / capacity
    for _ in range(20 * len(lengths)):
        prices = inverse.sum(0)
        value, column = best_pattern(lengths, prices, capacity)
        # total / value is below any packing, so it bounds what is left to gain
        if value <= 1 + 1e-9 or used.sum() <= max(floor, used.sum() / value) * (1 + gap):
            break
        step = (inverse * column).sum(1)
        rising = step > 1e-9
        ratios = np.where(rising, used / np.where(rising, step, 1), np.inf)
        out = int(ratios.argmin())
        move = ratios[out]
        used = np.maximum(used - move * step, 0)
        used[out] = move
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = column
    return patterns, used


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: rows (length, first rank, end rank, copies, first sequence).

    The q-th piece from the first rank lies in sequence first + q // copies.
    What rounding down leaves over, a few documents per pattern, is packed by best fit, longest first.
    """
    lengths = np.array(sorted(histogram))
    left = np.array([histogram[n] for n in lengths], np.int64)
    plan, ranks, sequence = [], dict.fromkeys(lengths.tolist(), 0), 0

    def use(items: list[tuple[int, int]], times: int) -> None:
        nonlocal sequence
        for length, copies in items:
            plan.append((length, ranks[length], ranks[length] + times * copies, copies, sequence))
            ranks[length] += times * copies
        sequence += times

    if len(lengths):
        patterns, used = solve_patterns(lengths, left.astype(float), capacity)
        for k, times in enumerate(np.floor(used + 1e-6).astype(np.int64)):
            column = patterns[:, k].astype(np.int64)
            times = min([int(times), *(left[column > 0] // column[column > 0]).tolist()])
            if times > 0:
                use([(int(lengths[i]), int(column[i])) for i in np.flatnonzero(column)], times)
                left -= times * column
    room: dict[int, list[list[int]]] = {}
    for length, count in zip(lengths[::-1].tolist(), left[::-1].tolist(), strict=True):
        for _ in range(count):
            free = min((r for r, bins in room.items() if r >= length and bins), default=None)
            items = room[free].pop() if free is not None else []
            items.append(length)
            room.setdefault((capacity if free is None else free) - length, []).append(items)
    for bins in room.values():
        for items in bins:
            use([(n, items.count(n)) for n in dict.fromkeys(items)], 1)
    return plan


@lru_cache(maxsize=1)
def tokenizer(ranks: bytes):
    """A byte-level BPE tokenizer from the contents of a rank file, one for all tasks of a worker process."""
    import tiktoken

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, length: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Tokenise each text, add the end id, and cut it every ``length`` ids."""
    with open(tokenizer_file, "rb") as f:
        ranks = f.read()  # under a MB; executors need no file

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks).encode_to_numpy
        names = ["id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows, pieces = [], []
                for k, text in enumerate(batch.column(1).slice(at, 200), at):
                    ids = np.append(encode(text.as_py(), allowed_special="all"), np.uint32(end_id))
                    for start in range(0, len(ids), length):
                        piece = ids[start: start + length]
                        rows.append((k, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                        if keep_ids:
                            pieces.append(piece.astype(np.int32))
                numbers = np.array(rows, np.int64)
                out = [batch.column(0).take(pa.array(numbers[:, 0])), *(pa.array(numbers[:, c]) for c in range(1, 5))]
                yield pa.RecordBatch.from_arrays(out + [pa.array(pieces, pa.list_(pa.int32()))] * keep_ids, names)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids)


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = 1024,
                   end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it starts in the document and in which sequence and offset it lies.

    A document is its token ids and ``end_id``; it is cut into pieces of ``length`` ids and a remainder, and
    every id lies in exactly one piece.  Sequences hold at most ``length`` ids; the rest is padding.  Returns
    the id, ``start``, ``length``, ``ids_crc32`` (of little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` and, with ``keep_ids``, the ``ids``.  A null text counts as empty and gives a
    piece with the end id only.  Repeated rows and null ids are packed like any other.  Other columns are ignored.
    """
    tokens = stored(token_pieces(docs, id_col, text_col, tokenizer_file, length, end_id, keep_ids)
                    .withColumn("piece", F.monotonically_increasing_id()), "token_pieces")
    pieces = tokens.drop("ids")  # the ids are moved once, when every piece has its place
    step = max(1, length // STEPS)
    pieces = pieces.withColumn("steps", F.ceil(F.col("length") / step))
    # at most one row for each step
    histogram = {r["steps"]: r["count"] for r in pieces.groupBy("steps").count().collect()}
    plan = plan_sequences(histogram, length // step)
    splits = -(-max(histogram.values(), default=1) // RANKED)
    pieces = pieces.withColumn("split", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(splits)))
    before = Window.partitionBy("steps").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (pieces.groupBy("steps", "split").agg(F.count("*").alias("n"))
              .select("steps", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("steps", "split").orderBy("id", "start", "ids_crc32")
    ranked = (pieces.withColumn("row", F.row_number().over(within)).join(firsts, ["steps", "split"])
              .withColumn("rank", F.col("before") + F.col("row") - 1))
    # a few rows for each step, whatever the number of documents
    places = docs.sparkSession.createDataFrame(plan, "size long, low long, high long, copies long, first long")
    placed = ranked.join(F.broadcast(places), (F.col("steps") == F.col("size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    placed = placed.withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("copies")))
    earlier = Window.partitionBy("sequence_id").orderBy("steps", "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    if keep_ids:
        placed = placed.join(tokens.select("piece", "ids"), "piece")
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids)
