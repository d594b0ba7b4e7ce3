"""Collocations: phrases whose words occur together more often than by chance, counted with word-level FM-indexes.

The corpus is cut into shards of one language.  Each shard keeps its distinct words and a bidirectional FM-index of
its text over word numbers, that is the word before and the word after every place, both in sorted order of what
lies on the other side.  An interval of that order stands for one phrase, its length is the phrase's count, and the
words found in it are the phrase's extensions.  Phrases grow by a word at a time, to the left and to the right in
turn; the shards' counts are summed after each step, and only phrases frequent in the whole language grow on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkminer.llm.shingles import mix
from sparkminer.llm.tables import stored

#: Words of a shard; a longer text makes a longer shard.
SHARD_WORDS = 1_000_000
SLICE_BYTES = 1 << 22
#: Places of the corpus for each part in which the shards' keys are summed.
PART_PLACES = 1_000_000
BREAK, BLANK = 10, 32
SHARDS = "lang string, words array<string>, counts array<long>, starts array<long>, before binary, after binary"


def byte_classes() -> np.ndarray:
    """Every byte's replacement: A-Z in lower case, a line end for what ends a piece, a space for a tab."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(b".,;:!?\x0a\x0b\x0c\x0d")] = BREAK
    table[9] = BLANK
    return table


CLASSES = byte_classes()


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a large_string column without nulls, and whether each one starts a piece."""
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    data, edge = CLASSES[data], np.zeros(offsets[-1] - offsets[0] + 1, bool)
    edge[offsets - offsets[0]] = True
    inside = (data != BREAK) & (data != BLANK)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return pa.array([], pa.large_string()), np.zeros(0, bool)
    # a piece starts where a text or a line end lies since the word before
    cuts = np.cumsum((data == BREAK) | edge[:-1])[starts]
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=kept[1:])
    bounds = np.append(kept[starts], kept[-1])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
    return words, np.append(True, cuts[1:] != cuts[:-1])


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts a few megabytes at a time, since splitting takes many times their memory; a longer text comes alone."""
    offsets, at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield texts[at:to]
        at = to


def neighbours(text: np.ndarray, depth: int) -> np.ndarray:
    """The symbol before each place, places sorted by the ``depth`` symbols from there on (a Burrows-Wheeler transform)."""
    ahead = np.concatenate((text, np.zeros(depth, text.dtype)))
    order = np.lexsort([ahead[k: k + len(text)] for k in range(depth - 1, -1, -1)])
    return text[order - 1]


def shard_row(lang: str, words: list[pa.Array], starts: list[np.ndarray], depth: int) -> pa.RecordBatch:
    """One shard as a row; word numbers start at 1, and 0 separates pieces.

    A word's places start at the same row of both orders, after the separators and the words before it.
    """
    encoded = pa.chunked_array(words, pa.large_string()).combine_chunks().dictionary_encode()
    numbers, starts = encoded.indices.to_numpy().astype(np.int32) + 1, np.concatenate(starts)
    text = np.zeros(len(numbers) + int(starts.sum()) + 1, np.int32)
    text[np.arange(len(numbers)) + np.cumsum(starts)] = numbers
    counts = np.bincount(text)
    lists = (encoded.dictionary.cast(pa.string()), pa.array(counts[1:]), pa.array(np.cumsum(counts)[:-1]))
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), *(pa.ListArray.from_arrays([0, len(x)], x) for x in lists),
         *(pa.array([neighbours(side, depth).tobytes()], pa.binary()) for side in (text, text[::-1]))],
        ["lang", "words", "counts", "starts", "before", "after"])


def index_shards(docs: DataFrame, depth: int, shard_words: int) -> DataFrame:
    """Shards of (lang, text) rows without nulls, with a number each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[list, list]] = {}
        size = 0
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            order = np.argsort(langs.indices.to_numpy(), kind="stable")
            texts, bounds = batch.column(1).cast(pa.large_string()).take(pa.array(order)), np.append(0, np.cumsum(np.bincount(langs.indices)))
            for lang, low, high in zip(langs.dictionary.to_pylist(), bounds[:-1], bounds[1:], strict=True):
                for words, starts in map(split_words, slices(texts[low:high])):
                    for kept, new in zip(held.setdefault(lang, ([], [])), (words, starts), strict=True):
                        kept.append(new)
                    size += len(words)
                    if size >= shard_words:
                        for full in list(held):
                            yield shard_row(full, *held.pop(full), depth)
                        size = 0
        for lang in list(held):
            yield shard_row(lang, *held.pop(lang), depth)

    return docs.mapInArrow(work, SHARDS).withColumn("shard", F.monotonically_increasing_id())


def extend(symbols: np.ndarray, here: np.ndarray, there: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every extension of the phrases by one word on one side.

    ``here`` and ``there`` are the starts of a phrase's interval in this side's and the other side's order.  Returns the
    phrase that each extension comes from, its new word, its starts in both orders and its count.
    """
    ends = np.cumsum(counts)
    phrase = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    index = np.repeat((here - ends + counts).astype(np.int32), counts)
    index += np.arange(len(index), dtype=np.int32)
    size = int(symbols.max(initial=0)) + 1
    keys = phrase.astype(np.int64)
    keys *= size
    keys += symbols[index]
    del phrase, index
    keys, sizes = np.unique(keys, return_counts=True)
    phrase, word = keys // size, keys % size
    # in the other order the extensions of a phrase follow each other by word, the ends of pieces first
    before = np.cumsum(sizes) - sizes
    other = there[phrase] + before - before[np.searchsorted(phrase, phrase)]
    # the k-th place with a word before it belongs to the k-th place that starts with this word
    ranked = symbols.astype(np.int64)
    ranked *= len(symbols)
    ranked += np.arange(len(symbols))
    ranked.sort()
    own = np.searchsorted(ranked, word * len(symbols) + here[phrase])
    real = word > 0
    return phrase[real], word[real], own[real], other[real], sizes[real]


def inside_known(starts: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each start lies in one of the known intervals."""
    order = np.argsort(known)
    at = np.searchsorted(known[order], starts, "right") - 1
    return (at >= 0) & (starts < (known + counts)[order][at])


def phrases_of(shard: dict[str, pa.Scalar], to_left: bool) -> tuple[np.ndarray, ...]:
    """A shard's next phrases: keys that other shards give them too, counts, starts in both orders, and their two parts.

    Without ``known`` phrases these are the words.  Else they are the known ones' extensions whose other part is known
    too, which shows in their interval lying within that part's.
    """
    words = shard["words"].values
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    if "known" not in shard:
        starts = shard["starts"].values.to_numpy()
        return hashes, shard["counts"].values.to_numpy(), starts, starts, (np.arange(len(words)), None)
    known = shard["known"].values
    counts, left, right = (known.field(c).to_numpy() for c in ("count", "left", "right"))
    here, there = (left, right) if to_left else (right, left)
    phrase, word, own, other, sizes = extend(np.frombuffer(shard["symbols"].as_buffer(), np.int32), here, there, counts)
    sure = inside_known(own, here, counts)
    phrase, word, own, other, sizes = phrase[sure], word[sure] - 1, own[sure], other[sure], sizes[sure]
    keys = mix(pd.util.hash_array(known.field("phrase").to_numpy(zero_copy_only=False), categorize=False))[phrase] ^ hashes[word]
    return mix(keys), sizes, *((own, other) if to_left else (other, own)), (word, phrase)


def frequent_keys(shards: DataFrame, to_left: bool, min_count: int, parts: int) -> DataFrame:
    """For each shard the keys of its next phrases that may reach ``min_count`` over all shards: (shard, sure).

    Most phrases are rare, so only packed keys of 32 bits and counts move here, dealt into parts by other bits of the
    keys.  Phrases that share a key pass together; their exact counts follow.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rows_of(batches):
            keys, sizes, *_ = phrases_of(shard, to_left)
            part, low = split_keys(keys, parts)
            order = np.argsort(part, kind="stable")
            low, sizes = low[order], np.minimum(sizes, min_count).astype(np.int32)[order]
            found, lengths = np.unique(part, return_counts=True)
            # both are four bytes each, so the same bounds cut them into a value for each part
            bounds = pa.py_buffer(np.append(0, 4 * np.cumsum(lengths)).astype(np.int32))
            packed = (pa.Array.from_buffers(pa.binary(), len(found), [None, bounds, pa.py_buffer(x)]) for x in (low, sizes))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.repeat(shard["shard"], len(found)), *packed], ["part", "shard", "keys", "sizes"])

    def merge(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("keys")]
        found, at = np.unique(np.concatenate(lists), return_inverse=True)
        sums = np.bincount(at, np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("sizes")]), len(found))
        sure = np.split((sums >= min_count)[at], np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({"shard": table.column("shard"), "part": table.column("part"),
                         "keys": pa.array([x[s].tobytes() for x, s in zip(lists, sure, strict=True)])})

    return (shards.mapInArrow(keys, "part long, shard long, keys binary, sizes binary").groupBy("part")
            .applyInArrow(merge, "shard long, part long, keys binary").where("octet_length(keys) > 0")
            .groupBy("shard").agg(F.collect_list(F.struct("part", "keys")).alias("sure")))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for k in range(len(batch)):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def split_keys(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    return ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), keys.astype(np.uint32)


def shard_counts(shards: DataFrame, to_left: bool, parts: int) -> DataFrame:
    """The shards' next phrases with a key among the ``sure`` ones: (shard, lang, phrase, count, left, right)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rows_of(batches):
            keys, *numbers, (word, phrase) = phrases_of(shard, to_left)
            part, low = split_keys(keys, parts)
            sure = np.concatenate([np.frombuffer(x["keys"].as_buffer(), np.uint32) + (np.uint64(x["part"].as_py()) << np.uint64(32)) for x in shard["sure"]])
            keep = np.flatnonzero(np.isin(low + (part.astype(np.uint64) << np.uint64(32)), sure))
            text = shard["words"].values.take(pa.array(word[keep]))
            if phrase is not None:
                sides = [text, shard["known"].values.field("phrase").take(pa.array(phrase[keep]))]
                text = pc.binary_join_element_wise(*(sides if to_left else sides[::-1]), " ")
            table = pa.table({"shard": pa.repeat(shard["shard"], len(text)), "lang": pa.repeat(shard["lang"], len(text)), "phrase": text,
                              **{name: x[keep] for name, x in zip(("count", "left", "right"), numbers, strict=True)}})
            yield from table.to_batches(max_chunksize=100_000)

    return shards.mapInArrow(work, "shard long, lang string, phrase string, count long, left long, right long")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
                 per_lang: int = 2000, absorbed: int = 50, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The strongest phrases of two to ``max_words`` words per language: lang, rank, phrase, a, l, r, n and score.

    Words are what lies between blanks after lower-casing A-Z; phrases don't cross line ends or the marks ``.,;:!?``.
    ``a`` counts the phrase, ``n`` the language's words, and ``l`` and ``r`` the two parts of the phrase where it is
    weakest, by the score floor(1000000 * a * a / (l * r)), ties to the shortest first part.  Phrases counted fewer than
    ``min_count`` times are left out, and so are those of which ``absorbed`` percent or more stand in one longer phrase.
    Higher scores come first, then higher counts, then the order of the phrases' bytes.  All counts are exact.
    A null text is empty and a null language is ``und``; repeated rows count again; other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    shards = stored(index_shards(rows, max(1, max_words - 1), shard_words), "phrase_shards", large_rows=True)
    parts = 1 + (shards.agg(F.sum(F.octet_length("before"))).first()[0] or 0) // (4 * PART_PLACES)
    # few shards to a task, since Arrow hands over all of its rows at once
    totals, at = [], shards.select("shard", "lang", "words", "counts", "starts").repartition(2 * parts, "shard")
    for length in range(1, max_words + 1):
        to_left = length % 2 == 0
        if length > 1:
            known = (level.join(totals[-1], ["lang", "phrase"]).repartition(2 * parts, "shard").groupBy("shard")
                     .agg(F.collect_list(F.struct("phrase", "count", "left", "right")).alias("known")))
            at = (shards.select("shard", "lang", "words", F.col("before" if to_left else "after").alias("symbols"))
                  .repartition(2 * parts, "shard").join(known, "shard"))
        level = stored(shard_counts(at.join(frequent_keys(at, to_left, min_count, parts), "shard"), to_left, parts), "phrase_counts")
        totals.append(stored(level.groupBy("lang", "phrase").agg(F.sum("count").alias("a")).where(F.col("a") >= min_count), "phrase_totals"))
    words = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    return strongest(scored(totals, absorbed), per_lang).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def scored(totals: list[DataFrame], absorbed: int) -> DataFrame:
    """Score the frequent phrases (lang, phrase, a), given by length; those absorbed by a longer one are gone."""
    known = candidates = longer = None
    for length, found in enumerate(totals, 1):
        known = found if known is None else known.union(found)
        if length == 1:
            continue
        parts = F.split("phrase", " ")
        candidates = found if candidates is None else candidates.union(found)
        inner = found.select("lang", "a", F.explode(F.array(*(F.array_join(F.slice(parts, k, length - 1), " ") for k in (1, 2)))).alias("phrase"))
        longer = inner if longer is None else longer.union(inner)
    # a phrase inside one that is longer by several words is inside one longer by one word, which is at least as frequent
    longest = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    alone = candidates.join(longest, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < absorbed * F.col("a")))
    parts = F.split("phrase", " ")
    cuts = alone.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.array_join(F.slice(parts, F.lit(1), F.col("k")), " "),
                             "rest": F.array_join(F.slice(parts, F.col("k") + 1, F.size(parts)), " ")})
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]))
    # decimals, since the products may pass 64 bits
    score = F.expr("cast((1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0))) as long)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def strongest(phrases: DataFrame, per_lang: int) -> DataFrame:
    """Number each language's best phrases; parts of a language are ranked first, so no task sorts a whole one."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= per_lang)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= per_lang)
