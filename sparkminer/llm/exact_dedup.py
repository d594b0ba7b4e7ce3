"""Exact copies of texts, found by inserting whole byte strings into compressed radix tries.

Two passes share the work.  First every task collapses the copies among its own rows, so a text that a third of
all rows repeat leaves a task once.  Then the remaining texts are dealt out by length and content hash, sorted,
and inserted into one trie per partition.  A terminal node stands for one text and holds the row to keep, the
smallest id among the longest originals.  Past a memory budget a trie spills its subtrees: in the first pass a
text may then leave a task twice, which the second pass merges; in the second, sorted pass all subtrees but the
one of the latest text are finished, so they go out as results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkminer.llm.tables import stored

#: Blanks that do not count when texts are compared.
BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of text that a trie holds before it spills.
BUDGET_BYTES = 48 << 20


class Terminal:
    """One distinct text: the row to keep, the length of its original, the number of copies, and who refers to it."""

    __slots__ = ("text", "keep", "chars", "copies", "names")

    def __init__(self, text: bytes) -> None:
        self.text, self.keep, self.chars, self.copies, self.names = text, None, -1, 0, []

    def add(self, keep, chars: int, copies: int) -> None:
        """Count copies; the longest original wins, then the smallest id (a null id comes last)."""
        first = self.keep is None or keep is not None and keep < self.keep
        if chars > self.chars or chars == self.chars and first:
            self.keep, self.chars = keep, chars
        self.copies += copies


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class PatriciaTrie:
    """Distinct byte strings; an edge is a whole run of bytes, kept under its first byte.

    A node is a list: its children by first byte as (label, node), and its terminal or None.
    """

    def __init__(self) -> None:
        self.root, self.size, self.terminals = [{}, None], 0, []

    def terminal(self, key: bytes) -> Terminal:
        """The terminal of a byte string, inserted if it is new."""
        node, at = self.root, 0
        while at < len(key):
            label, child = node[0].get(key[at], (b"", None))
            if child is None:
                child = [{}, None]
                node[0][key[at]] = (key[at:], child)
                at = len(key)
            elif key.startswith(label, at):
                at += len(label)
            else:
                same = shared_length(label, key[at: at + len(label)])
                child = [{label[same]: (label[same:], child)}, None]
                node[0][key[at]] = (label[:same], child)
                at += same
            node = child
        if node[1] is None:
            node[1] = Terminal(key)
            self.terminals.append(node[1])
            self.size += len(key) + 500
        return node[1]

    def spill(self, keep_last: Terminal | None = None) -> list[Terminal]:
        """Give up all subtrees but the path of one terminal."""
        out = [t for t in self.terminals if t is not keep_last]
        self.__init__()
        if keep_last is not None:
            again = self.terminal(keep_last.text)
            again.keep, again.chars, again.copies, again.names = keep_last.keep, keep_last.chars, keep_last.copies, keep_last.names
        return out


def collapse_copies(rows: DataFrame, budget: int) -> DataFrame:
    """First pass over (id, text, chars): every row with the name of its terminal, then the terminals.

    A name is the task's number and a counter, the same whenever the task runs again.  Only terminals carry a text.
    """
    kind = rows.schema["id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, trie, types = TaskContext.get().partitionId(), 0, PatriciaTrie(), []

        def rows_of(*columns) -> pa.RecordBatch:
            size = max(len(c) for c in columns if c is not None)
            arrays = [pa.nulls(size, t) if c is None else c if isinstance(c, pa.Array) else pa.array(c, t)
                      for c, t in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["id", "name", "text", "keep", "chars", "copies"])

        def spilled() -> Iterator[pa.RecordBatch]:
            out = trie.spill()
            for at in range(0, len(out), 200):
                some = out[at: at + 200]
                yield rows_of(None, [t.names[0] for t in some], [t.text for t in some], [t.keep for t in some],
                              [t.chars for t in some], [t.copies for t in some])

        for batch in batches:
            types = [batch.column(0).type, pa.string(), pa.binary(), batch.column(0).type, pa.int32(), pa.int64()]
            names = []
            for ident, text, chars in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                found = trie.terminal(text.as_py().translate(None, BLANKS))
                if not found.names:
                    number += 1
                    found.names.append(f"{task}-{number}")
                found.add(ident, chars, 1)
                names.append(found.names[0])
                if trie.size > budget:
                    yield from spilled()
            if names:
                yield rows_of(batch.column(0), names, None, None, None, None)
        yield from spilled()

    return rows.mapInArrow(work, f"id {kind}, name string, text binary, keep {kind}, chars int, copies long")


def merge_copies(terminals: DataFrame, budget: int) -> DataFrame:
    """Second pass over sorted partitions: for each name of the first pass, the row to keep, the group's size and digest."""
    kind = terminals.schema["keep"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, keep_type, latest = PatriciaTrie(), None, None

        def rows_of(out: list[Terminal]) -> Iterator[pa.RecordBatch]:
            rows = [(name, t.keep, t.copies, digest) for t in out for digest in [hashlib.sha256(t.text).hexdigest()] for name in t.names]
            if rows:
                columns = zip(zip(*rows, strict=True), (pa.string(), keep_type, pa.int64(), pa.string()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["name", "keep_id", "group_size", "text_sha256"])

        for batch in batches:
            keep_type = batch.column(2).type
            numbers = zip(*(batch.column(k).to_pylist() for k in (0, 2, 3, 4)), strict=True)
            for text, (name, keep, chars, copies) in zip(batch.column(1), numbers, strict=True):
                latest = trie.terminal(text.as_py())
                latest.add(keep, chars, copies)
                latest.names.append(name)
                if trie.size > budget:
                    yield from rows_of(trie.spill(keep_last=latest))
        yield from rows_of(trie.spill())

    dealt = (terminals.repartition(F.octet_length("text"), F.xxhash64("text")).sortWithinPartitions("text")
             .select("name", "text", "keep", "chars", "copies"))
    return dealt.mapInArrow(work, f"name string, keep_id {kind}, group_size long, text_sha256 string")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", budget: int = BUDGET_BYTES) -> DataFrame:
    """One row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without blanks (space, tab, line feeds, vertical tab, form feed,
    carriage return); a null text counts as empty, and all empty texts are equal.  Of equal texts the longest
    original stays, then the smallest id; null ids come last.  Rows repeated under the kept id are all marked
    ``kept``.  The digest is over the text without blanks.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", F.col("text").cast("binary").alias("text"), F.length("text").alias("chars"))
    first = stored(collapse_copies(rows, budget), "exact_copies")
    groups = merge_copies(first.where("text is not null"), budget)
    return (first.where("text is null").select("id", "name").join(groups, "name")
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
