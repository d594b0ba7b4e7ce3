"""Small tables built here, compared with plain Python over whole texts. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from sparkminer.llm import chat, exact_dedup, language, mixing, near_dedup, packing, personal_data
from sparkminer.operators import components
from sparkminer.operators.components import connected_components
from sparkminer.session import cut_lineage

WORDS = [f"w{k}" for k in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, id long, n long"


def text(start, size=60, swap=()):
    words = [WORDS[(start * 7 + k) % len(WORDS)] for k in range(size)]
    for k in swap:
        words[k] = f"x{start}y{k}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base = [text(1), text(1), text(1, swap=[30]), text(1, swap=[5]), text(1, swap=[5, 20, 33, 50]), text(40), text(40).upper(),
            text(40).replace(" ", "\n"), None, "", "  \t", "one two", "One two", "a b c d e", "long " * 40_000, "x" * 300_000, "é ü ß " * 9]
    return [(k, t, [None, "en", "de"][k % 3], [None, "s1", "s2"][k % 3], 1, 2) for k, t in enumerate(base)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(value):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), value or ""))
    return frozenset(tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_brute_force(docs, rows):
    sets, group = {r[0]: shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_a_family_whose_members_link_only_through_some(spark):
    family = [(k, text(3, 150, swap=range(k % 9, 150, 40 + k % 5 * 30)), None, None, 1, 1) for k in range(60)]
    test_near_duplicates_match_brute_force(spark.createDataFrame(family, SCHEMA), family)


def test_variants_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    """Most of the made-up variants link only with the text that they come from, which isn't the first of them."""
    rng, base, compared = random.Random(8), [f"w{k}" for k in range(150)], []
    variants = [(k, " ".join(f"v{k}x{i}" if i in swaps else w for i, w in enumerate(base)))
                for k in range(300) for swaps in [rng.sample(range(3, 147), 4)]]
    confirm = near_dedup.confirm

    def counted(pairs, texts, width):
        compared.append(pairs.count())
        return confirm(pairs, texts, width)

    monkeypatch.setattr(near_dedup, "confirm", counted)
    rows = [*variants, (1000, " ".join(base))]
    sets = {k: shingles(v) for k, v in rows}
    group = {k: k for k in sets}
    for a, b in ((a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])):
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == group
    assert sum(compared[1:]) < 2 * len(rows)


@pytest.mark.parametrize("budget", [1, 1 << 20])
def test_exact_copies_match_grouping(docs, rows, budget):
    groups = defaultdict(list)
    for ident, value, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", value or "")].append((-len(value or ""), ident))
    want = {k: (min(g)[1], len(g), min(g)[1] == k, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, k in g}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_duplicates(docs, budget=budget).collect()}
    assert found == want


def test_trie_splits_edges_and_finds_prefixes():
    trie, keys = exact_dedup.PatriciaTrie(), [b"", b"abc", b"abd", b"ab", b"abcdef", b"b"]
    first = {k: trie.terminal(k) for k in keys}
    assert all(trie.terminal(k) is first[k] and first[k].text == k for k in keys) and len(trie.terminals) == len(keys)


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame([(k, "w " * (k % 50), None, f"s{k % 4}" if k % 7 else None, 1, 1) for k in range(3000)], SCHEMA)
    out = mixing.mix_sources(docs, block=100)
    first, again = sorted(map(tuple, out.collect())), sorted(map(tuple, mixing.mix_sources(docs, block=100).collect()))
    assert first == again and len(first) == 3000
    taken = defaultdict(int)
    for _, size, source_size, target, copies, words in first:
        taken[source_size, target] += words
        assert words == copies * size and copies <= 3
    assert all(abs(words - target) <= 10 for (_, target), words in taken.items())
    assert abs(sum(t for _, t in taken) - sum(s for s, _ in taken)) < 1e-3


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 30 and found[None] == 0 and abs(found["b"] - 1980 * 2 / 3) < 1e-6 and abs(found["c"] - 1980 / 3) < 1e-6


def test_pattern_plan_places_every_piece_once():
    plan = packing.plan_sequences({3: 50, 5: 40, 7: 9, 10: 4}, 10)
    used, ranks = defaultdict(int), defaultdict(set)
    for length, low, high, copies, first in plan:
        for rank in range(low, high):
            used[first + (rank - low) // copies] += length
            assert rank not in ranks[length]
            ranks[length].add(rank)
    assert {k: len(v) for k, v in ranks.items()} == {3: 50, 5: 40, 7: 9, 10: 4} and max(used.values()) <= 10


def test_personal_data_kinds_and_places(spark):
    value = "é mail bob@example.com_x@b.org, 1.2.3.4.5 999.1.1.1 card 4111 1111 1111 1111 or 4111111111111112 +1 (555) 010-0199 " \
            "IBAN GB82 WEST 1234 5698 7654 32 call 555-010-0199"
    docs = spark.createDataFrame([(1, value), (2, None), (3, "1." * 50_000 + "a" * 100_000)], "doc_id long, text string")
    found = {r.doc_id: [(f.kind, value[f.start: f.end]) for f in r.findings] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1] == [("email", "bob@example.com"), ("email", "_x@b.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                        ("phone", "+1 (555) 010-0199"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "555-010-0199")]
    assert found[2] == []


def test_preferences_share_their_prompt(spark):
    turns = "array<struct<role:string,text:string>>"
    a, b, c = ("user", "hi"), ("assistant", "hello"), ("assistant", None)
    pairs = spark.createDataFrame([(1, [a, b], [a, c]), (2, [a], [a]), (3, None, [b])], f"pair_id long, chosen {turns}, rejected {turns}")
    out = {r.pair_id: r for r in chat.format_preferences(pairs).collect()}
    assert out[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and out[1].usable
    span = out[1].chosen_mask[0]
    assert out[1].chosen[span.start: span.end] == "hello<|im_end|>"
    assert out[2].chosen == out[2].rejected == "" and not out[2].usable and not out[3].usable


def test_languages_on_held_out_texts(spark, docs):
    common = {"en": "the and of with that this from have", "de": "der und die nicht auch eine werden für"}
    made = [(k, " ".join(common[lang].split()[(k * j) % 8] for j in range(1, 30)), lang) for k in range(80) for lang in common]
    names, table = language.fit_trigrams(spark.createDataFrame(made[:80], "id long, text string, lang string"), "text", "lang")
    rows = [(k, t, None, None, None) for k, (_, t, _) in enumerate(made[80:])] + [(900, "жзш юяф " * 50, None, None, None), (901, None, "de", None, None), (902, None, None, None, None)]
    out = language.identify_languages(spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string"), names, table)
    found = defaultdict(set)
    for r in out.collect():
        found[r.id].add(r.language)
    assert found[900] == {"und"} and found[901] == {"de"} and found[902] == {"und"}
    right = sum(found[k] == {lang} for k, (_, _, lang) in enumerate(made[80:]))
    assert right >= 75


def test_components_of_chains_and_loops(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 51), (52, 51), (60, 60)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {**dict.fromkeys(range(1, 41), 1), 50: 50, 51: 50, 52: 50}


def test_few_edges_are_not_shuffled_at_each_step(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(components, "cut_lineage", lambda rows: kept.append(cut_lineage(rows)) or kept[-1])
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)], "a long, b long").repartition(4)
    few = {tuple(r) for r in connected_components(edges).collect()}
    assert few == {(k, 0) for k in range(41)} and {rows.rdd.getNumPartitions() for rows in kept[1:]} == {1}
    assert {tuple(r) for r in connected_components(edges, few_edges=0).collect()} == few
