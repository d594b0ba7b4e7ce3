"""Repairs compared with trying all edits by cost. The chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from sparkminer.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place long, fault int"
BLANKS = " \t\n\x0b\x0c\r"


def plain(rows):
    """Cheapest repair by best-first search over (cost, letters), whole strings compared."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.rstrip(BLANKS)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, out = heapq.heappop(heap)
        last = roles[-1:]
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        fits = [(c, n) for c, n in (("u", "user"), ("a", "assistant")) if re.fullmatch("s?(ua)*u?", roles + c)]
        for c, n in fits:
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + c, (*out, f"{n}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, out))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                for c, n in fits:
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, roles + c, (*out, f"{n}:{text}")))
                if re.fullmatch("s?(ua)*u?", roles + role[:1]) and role:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + role[0], (*out, f"{role}:{text}")))
    turns = [t for t, *_ in rows if t is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False)), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng, out = random.Random(8), {}
    for k in range(250):
        out[k] = [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]),
                   rng.choice(["Yes.", "No!", "why?", "cut", "", None, " \n", "é.", "Done. ", "a", "b."])) for _ in range(rng.randrange(1, 9))]
    out[900] = [(k, rng.choice(["user", "assistant"]), f"turn {k}" + rng.choice([".", ".", "."," "])) for k in range(700)]
    out[901] = [(1, "user", "x" * 200_000 + ".")] * 3
    return out


@pytest.mark.parametrize("bits", [1, 8])
def test_repairs_match_a_search_over_all_edits(spark, conversations, monkeypatch, bits):
    monkeypatch.setattr(repair, "BLOCK_BITS", bits)
    rows = [(k, *turn, 5, 6) for k, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    out = repair.summarize_repairs(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    found = {r.conv_id: tuple(r)[1:] for r in out}
    assert len(out) == len(found) == len(conversations)
    for k, turns in conversations.items():
        assert found[k] == plain(turns), (k, turns[:9])


def test_the_repaired_turns_alternate(spark, conversations):
    rows = [(k, *turn, 5, 6) for k, turns in conversations.items() for turn in turns]
    edits = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).where("edit <> 'D'").orderBy("place", "step").collect()
    roles = {}
    for r in edits:
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert all(re.fullmatch("s?(ua)+", x) for x in roles.values())


def test_turns_without_an_id_are_one_conversation_and_no_turns_none(spark):
    rows = [(None, 0, "user", "Hi.", 1, 1), (None, 1, "assistant", "Hi!", 1, 1)]
    out = repair.summarize_repairs(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [(r.conv_id, r.audit, r.cost) for r in out] == [(None, "KK", 0)]
    assert repair.summarize_repairs(repair.repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
