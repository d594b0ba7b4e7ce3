"""Repair of damaged conversations: the cheapest edits that leave user and assistant turns in alternation.

The roles must read ``(system? (user assistant)+)?``.  Every way to edit a conversation is a path through a graph of
turns and grammar states, and the weight of an edge is one whole number: its high digits are the cost, and its low
digits hold the letters of the edits, each turn's in a place of its own, padded with zeros at the end.  The least sum
is then both the cheapest repair and, of those, the one whose letters come first; nothing else needs comparing.

Conversations are cut into blocks of turns.  A block is solved for each state that it may start in, which needs
neither its neighbours nor more memory than a block; a second pass of the same kind links the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkminer.llm.tables import stored

#: Turns of a block are those whose places share all but this many low bits.
BLOCK_BITS = 8
#: Letters of the edits in ASCII order, so that their digits compare as they do; 0 is the padding.
LETTERS = " DIKR"
#: A turn takes up to two inserted turns and its own edit, three bits each.
DIGIT, GROUP = 3, 9
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: What may follow each state, by initial; a turn added or renamed becomes the last of them.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Ends of a conversation: the number of turns to insert after the last one.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


def group_code(letters: str) -> int:
    return sum(LETTERS.index(x) << DIGIT * (2 - k) for k, x in enumerate(letters))


def added(state: int) -> int:
    """The state after a turn that was inserted or renamed to fit."""
    return list(FOLLOWS[state].values())[-1]


@lru_cache
def edges(initial: str, fault: str | None) -> tuple[tuple[int, int, int, int], ...]:
    """(from, to, cost, letters) for every pair of states that a turn can link; the best edits of each pair only."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    extra = CUT_OFF if fault == "truncated" else 0
    for start in FOLLOWS:
        state = start
        for inserts in range(3):
            ways = [("D", state, DELETE)]
            if fault not in ("blank", "duplicate"):
                ways.append(("R", added(state), REROLE + extra))
                if initial in FOLLOWS[state]:
                    ways.append(("K", FOLLOWS[state][initial], extra))
            for letter, end, cost in ways:
                way = cost + INSERT * inserts, group_code("I" * inserts + letter)
                best[start, end] = min(best.get((start, end), way), way)
            state = added(state)
    return tuple((*pair, *way) for pair, way in best.items())


def least_sums(start: int, steps: Iterable[Iterable[tuple[int, int, int, int]]], count: int, bits: int) -> dict[int, tuple[int, int]]:
    """Shortest paths from ``start`` through ``count`` steps to each state, as (cost, letters)."""
    sums = {start: 0}
    for k, step in enumerate(steps, 1):
        reached: dict[int, int] = {}
        for a, b, cost, letters in step:
            if a in sums:
                total = sums[a] + (cost << bits * count) + (letters << bits * (count - k))
                if b not in reached or total < reached[b]:
                    reached[b] = total
        sums = reached
    return {state: (total >> bits * count, total & (1 << bits * count) - 1) for state, total in sums.items()}


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def as_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


WAYS = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("rank", pa.int64()), ("letters", pa.binary())]))


def solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (block, conversation, place, initial, fault) in order to (conversation, first, size, ways).

    The rank of a way stands for its letters among the block's ways, so the next pass needs only a digit for them.
    """

    def solved() -> Iterator[tuple]:
        for _, rows in groupby(rows_of(batches), itemgetter(0, 1)):
            rows = list(rows)
            steps = [edges(initial, fault) for *_, initial, fault in rows]
            ways = [(a, b, cost, letters) for a in FOLLOWS for b, (cost, letters) in least_sums(a, steps, len(rows), GROUP).items()]
            ranks = {x: k for k, x in enumerate(sorted({w[3] for w in ways}), 1)}
            yield rows[0][1], rows[0][2], len(rows), [row[3][:1] or " " for row in rows], [
                {"from": a, "to": b, "cost": cost, "rank": ranks[letters], "letters": letters.to_bytes(GROUP * len(rows) // 8 + 1)} for a, b, cost, letters in ways]

    return as_batches(solved(), pa.schema([("conversation", pa.string()), ("first", pa.int64()), ("size", pa.int64()), ("initials", pa.list_(pa.string())), ("ways", WAYS)]), 100)


def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conversation, first, ways) in order to the way taken through each block: (first, from, to, inserted at the end)."""

    def linked() -> Iterator[tuple]:
        for _, rows in groupby(rows_of(batches), itemgetter(0)):
            rows = list(rows)
            # sixteen ways at most have ranks up to 16, which take five bits
            steps = [[(w["from"], w["to"], w["cost"], w["rank"]) for w in ways] for *_, ways in rows]
            steps.append([(a, START, INSERT * n, group_code("I" * n)) for a, n in MISSING.items()])
            ranks = least_sums(START, steps, len(steps), GROUP)[START][1]
            state = START
            for k, (_, first, _) in enumerate(rows):
                rank = ranks >> GROUP * (len(rows) - k) & (1 << GROUP) - 1
                # the letters and the state before a block settle the state after it
                way = next(w for w in steps[k] if w[0] == state and w[3] == rank)
                yield first, state, way[1], MISSING[way[1]] if k == len(rows) - 1 else 0
                state = way[1]

    return as_batches(linked(), pa.schema([("first", pa.int64()), ("from", pa.int32()), ("to", pa.int32()), ("missing", pa.int32())]))


def spell_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (first, size, from, letters, missing, initials) to one row for each edit: (place, step, edit, given_role)."""

    def spelled() -> Iterator[tuple]:
        for first, size, state, letters, missing, initials in rows_of(batches):
            code = int.from_bytes(letters)
            for k in range(size):
                group = code >> GROUP * (size - 1 - k) & (1 << GROUP) - 1
                for step in range(3):
                    edit = LETTERS[group >> DIGIT * (2 - step) & (1 << DIGIT) - 1]
                    if edit in "IR":
                        state = added(state)
                        yield first + k, step, edit, NAMES[state]
                    elif edit in "DK":
                        state = FOLLOWS[state][initials[k]] if edit == "K" else state
                        yield first + k, step, edit, None
            for step in range(missing):
                state = added(state)
                yield first + size - 1, 3 + step, "I", NAMES[state]

    return as_batches(spelled(), pa.schema([("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("given_role", pa.string())]), 20_000)


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Turns (conversation, turn, role, text) in order with a ``place`` each, and their first ``fault`` if any."""
    kept = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    # places follow the order, so turns may lie in any number of partitions
    rows = stored(turns.withColumns({"start": F.substring("text", 1, 40), "same": F.sha2(F.concat_ws("\0", "role", "text"), 256)})
                  .repartitionByRange("conversation", "turn", "role", "start").sortWithinPartitions("conversation", "turn", "role", "text")
                  .drop("start").withColumn("place", F.monotonically_increasing_id()), "turns_in_order")
    again = (rows.groupBy("conversation", "same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
             .select(F.col("conversation").alias("of"), F.col("same").alias("as"), "first"))
    rows = rows.join(again, F.col("conversation").eqNullSafe(F.col("of")) & (F.col("same") == F.col("as")), "left")
    fault = F.when(kept == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(
        ~F.substring(kept, -1, 1).isin(".", "!", "?"), "truncated")
    return rows.select("conversation", "place", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every edit of every conversation in order of (place, step), with the turn as it was and as it becomes.

    Turns are taken by number, nulls first, then role and text.  ``edit`` is K(eep), R(erole), D(elete) or I(nsert).
    Keeping is free, renaming the role or inserting an empty turn costs 3, deleting 4.  Blank turns and repetitions of
    an earlier role and text must go; a turn that stays without a closing mark (``.``, ``!``, ``?``) costs 3 more.  Of the
    cheapest repairs the one whose letters come first in ASCII order is taken.  Returns the id, ``place``, ``step``,
    ``edit``, ``fault`` (blank, duplicate, truncated or null), the old ``turn`` and ``old_role`` (null for inserted ones),
    and the new ``role`` and ``text`` (deleted turns keep theirs).  A null role or text counts as one space; turns of a null
    id are one conversation; other columns are ignored.
    """
    rows = stored(faulty_turns(turns.select(F.col(id_col).cast("string").alias("conversation"), F.col(turn_col).alias("turn"),
                                            *(F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))))), "turn_faults")
    narrow = rows.select(F.shiftright("place", BLOCK_BITS).alias("block"), "conversation", "place", F.substring("role", 1, 1).alias("initial"), "fault")
    blocks = stored(narrow.repartition("conversation", "block").sortWithinPartitions("conversation", "block", "place").mapInArrow(
        solve_blocks, "conversation string, first long, size long, initials array<string>, "
                      "ways array<struct<from: int, to: int, cost: long, rank: long, letters: binary>>"), "turn_blocks")
    small = blocks.select("conversation", "first", F.transform("ways", lambda w: w.dropFields("letters")).alias("ways"))
    ways = small.repartition("conversation").sortWithinPartitions("conversation", "first").mapInArrow(link_blocks, "first long, from int, to int, missing int")
    letters = F.filter("ways", lambda w: (w["from"] == F.col("from")) & (w["to"] == F.col("to")))[0]["letters"]
    edits = blocks.join(ways, "first").select("first", "size", "from", letters.alias("letters"), "missing", "initials").mapInArrow(
        spell_edits, "place long, step int, edit string, given_role string")
    old = F.col("edit") != "I"
    return edits.join(rows, "place").select(
        F.col("conversation").cast(turns.schema[id_col].dataType).alias(id_col), "place", "step", "edit", F.when(old, F.col("fault")).alias("fault"),
        F.when(old, F.col("turn")).alias("turn"), F.when(old, F.col("role")).alias("old_role"), F.coalesce("given_role", "role").alias("role"),
        F.when(old, F.col("text")).otherwise("").alias("text"))


def summarize_repairs(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: faults found, what the repair cost, the letters of its edits and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbouring turns whose roles may not
    follow each other.  The digest is the SHA-256 of the repaired ``role:text`` lines.  Turns stream through, so that a
    conversation of any length needs no more memory than its letters.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for ident, rows in groupby(rows_of(batches), itemgetter(0)):
                found = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
                audit, digest, cost, illegal, distinct, lines = bytearray(), hashlib.sha256(), 0, 0, 0, 0
                lowest = highest = last = None
                for _, edit, fault, turn, old_role, role, text in rows:
                    audit += edit.encode()
                    cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
                    if edit != "I":
                        if fault:
                            found[fault] += 1
                            cost += CUT_OFF * (fault == "truncated" and edit != "D")
                        illegal += last is not None and last + old_role[:1] not in ("su", "ua", "au")
                        last = old_role[:1]
                        if turn is not None and turn != highest:
                            lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
                    if edit != "D":
                        digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode())
                        lines += 1
                gaps = highest - lowest + 1 - distinct if distinct else 0
                yield ident, gaps, *found.values(), illegal, cost, audit.decode(), digest.hexdigest()

        return as_batches(conversations(), pa.schema([("conversation", pa.string()), *((n, pa.int64()) for n in names[:6]), *((n, pa.string()) for n in names[6:])]))

    rows = edits.select(F.col(id_col).cast("string").alias("conversation"), "place", "step", "edit", "fault", F.col("turn").cast("long").alias("turn"), "old_role", "role", "text")
    out = rows.repartition("conversation").sortWithinPartitions("conversation", "place", "step").drop("place", "step").mapInArrow(
        summed, "conversation string, " + ", ".join(f"{n} long" for n in names[:6]) + ", audit string, repaired_sha256 string")
    return out.select(F.col("conversation").cast(edits.schema[id_col].dataType).alias(id_col), *names)
