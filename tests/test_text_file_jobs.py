"""Jobs that start from text files, against plain Python; links and texts are made up for the tests."""

import math
import random
from collections import Counter

import pytest

from sparkminer.plans import graphs, tweets


def test_click_depth(spark, tmp_path):
    chain = [(str(k), str(k + 1)) for k in range(1, 14)]  # longer than the steps between two merges
    links = chain + [("1", "5"), ("5", "1"), ("3", "3"), ("a", "b"), ("1", "5"), ("14", "x"), ("self", "self")]
    (tmp_path / "links").write_text("\n".join(f"{a}\t{b}" for a, b in links) + "\n\n  \n")
    (tmp_path / "pages").write_text("1\thttps://one.example\nlone\n7 https://seven.example more\n\n")
    depths, last = {"1": 0}, ["1"]
    while last:
        ahead = [(b, depths[a] + 1) for a, b in links if a in last and b not in depths]
        depths |= dict(ahead)
        last = [b for b, _ in ahead]
    pages = {p for link in links for p in link} | {"lone"}
    got = graphs.page_click_depth(spark, str(tmp_path / "links"), str(tmp_path / "pages")).collect()
    assert sorted((r.node, r.clicks) for r in got) == sorted((p, depths.get(p)) for p in pages)
    missing = graphs.page_click_depth(spark, str(tmp_path / "links"), str(tmp_path / "pages"), start="nowhere").collect()
    assert len(missing) == len(pages) and all(r.clicks is None for r in missing)


def test_distinctive_words(spark, tmp_path):
    rng, counts = random.Random(5), {}
    for corpus, own in (("north", "snow ice wind"), ("south", "sand sun wind"), ("west", "rain")):
        words = rng.choices(own.split() + ["day", "night", "the"], k=300)
        folder = tmp_path / "corpora" / f"corpus={corpus}"
        folder.mkdir(parents=True)
        (folder / "a.txt").write_text("\n".join(" ".join(words[i:i + 7]).title() + ". --" for i in range(0, 300, 7)))
        counts[corpus] = Counter(w for w in words if w != "the")
    (tmp_path / "stop").write_text("the\nof\n")
    expected = []
    for corpus, inside in counts.items():
        others = sum((n for c, n in counts.items() if c != corpus), Counter())
        c, d, scored = sum(inside.values()), sum(others.values()), []
        for word, a in inside.items():
            b = others[word]
            if a * d > b * c:
                e, f = c * (a + b) / (c + d), d * (a + b) / (c + d)
                scored.append((-2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)), word, a))
        expected += [(corpus, rank + 1, word, a, pytest.approx(-s)) for rank, (s, word, a) in enumerate(sorted(scored))]
    got = tweets.corpus_distinctive_words(spark, str(tmp_path / "corpora"), str(tmp_path / "stop"))
    assert [tuple(r) for r in got.orderBy("corpus", "rank").collect()] == expected
