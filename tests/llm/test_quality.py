"""Quality rules on small tables, compared with plain Python. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkminer.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, id long, fit long, kept string"


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    found = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if found[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "one two", "a b c", "a b c a b c", "a b a b a b a", "x\nx\n x\nx\n\n", "é é é é", "#*$ %& |<>  x",
             "long " * 50_000, "y" * 300_000, "a\x0bb\x0cc\rd a b c d"]
    texts += ["".join(rng.choice("abcd") + rng.choice("  \n") for _ in range(rng.randrange(200))) for _ in range(60)]
    return [(k, t, [None, "en"][k % 2], [None, "s", "t"][k % 3], 1, 2, "x") for k, t in enumerate(texts)]


def test_statistics_match_plain_python(spark, rows):
    out = quality.quality_verdicts(spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(3)).collect()
    assert len(out) == len(rows) + 3
    for r in out:
        want = plain(rows[r.doc_id][1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, rows[r.doc_id][1][:50]
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0]) and not (r.base_failed and r.kept)


def test_junk_goes_and_ordinary_texts_of_every_group_stay(spark):
    rng, docs = random.Random(1), []
    for k in range(900):
        lang, source = ("en", "de")[k % 2], f"s{k % 3 if k < 890 else k}"
        size = 5 if lang == "en" else 9
        words = ["".join(rng.choices("abcdefgh", k=max(1, round(rng.gauss(size, 1.5))))) for _ in range(rng.randrange(60, 400))]
        if k % 10 == 0:  # every tenth text has symbols all over
            words = [w + "|" if rng.random() < 0.7 else w for w in words]
        docs.append((k, " ".join(words), lang, source, None, None, None))
    # an English source whose words are as long as German ones
    docs.append((1000, " ".join("".join(rng.choices("abcdefgh", k=14)) for _ in range(200)), "en", "s0", None, None, None))
    out = {r.doc_id: r for r in quality.quality_verdicts(spark.createDataFrame(docs, SCHEMA), least=50).collect()}
    assert {k for k, r in out.items() if not r.kept} == {k for k in range(0, 900, 10)} | {1000}


def test_fit_and_distance_match_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.multivariate_normal([1, 2, 3, 4], np.diag([1, 2, 3, 4]) + 0.5, 400)
    x[:60] += 30
    data = spark.createDataFrame([(7, *map(float, r)) for r in x], ["fit", *quality.SPREAD])
    out = np.array([r.d for r in data.join(quality.densest_fit(data), "fit").select(*quality.SPREAD, quality.distance().alias("d")).orderBy(
        *quality.SPREAD).collect()])
    x = x[np.lexsort(x.T[::-1])]
    near = x[out <= np.sort(out)[int(np.ceil(0.75 * 400)) - 1]]
    cov = np.cov(near.T, bias=True) + np.diag(np.square(list(quality.SPREAD.values())))
    centred = x - near.mean(0)
    assert np.allclose(np.einsum("ij,jk,ik->i", centred, np.linalg.inv(cov), centred), out, rtol=0.05)
    assert (out > quality.FARTHEST).sum() == 60 and not math.isnan(out.sum())


def test_no_documents_no_verdicts(spark):
    assert quality.quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
