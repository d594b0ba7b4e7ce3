"""Jobs whose result SQL cannot state, checked on the mid-size tables against brute force or Spark ML."""

import math
import os

import numpy as np
import pytest
from pyspark.ml.feature import IDF, HashingTF

from sparkminer.operators import itemsets as I
from sparkminer.plans import baskets, portfolio, text, tweets
from tests.compare import duck


@pytest.fixture(scope="module")
def tables(data_root):
    d = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(d):
        pytest.skip("no sf0.01 tables")
    return d


def test_gradient_descent_matches_numpy(spark, tables):
    _, rows = duck(tables, """SELECT DISTINCT tweet_id, user_verified, user_followers, user_friends FROM tweets
                               WHERE user_followers IS NOT NULL AND user_friends IS NOT NULL""")
    seen, pts = set(), []
    for tid, ver, fo, fr in rows:
        if tid not in seen:
            seen.add(tid)
            pts.append((1.0 if ver == "True" else 0.0, math.log1p(fo), math.log1p(fr)))
    a = np.array(pts)
    y, x = a[:, 0], a[:, 1:]
    w = np.zeros(2)
    for t in range(1, 101):
        s = 1 / math.sqrt(t)
        g = ((1 / (1 + np.exp(-x @ w)) - y)[:, None] * x).mean(axis=0)
        new = w * (1 - 0.01 * s) - s * g
        done = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    err = float(((1 / (1 + np.exp(-x @ w)) > 0.5) != (y == 1)).mean())
    got = {r.feature: r for r in tweets.verified_logistic_sgd(spark, tables).collect()}
    assert [got[0].weight, got[1].weight] == pytest.approx(list(w), abs=1e-9)
    assert got[0].train_error == pytest.approx(err)


def test_min_variance_weights_match_numpy(spark, tables):
    mom = {}
    for r in portfolio.asset_return_moments(spark, tables).collect():
        mom.setdefault(r.portfolio_id, []).append(r)
    got = {}
    for r in portfolio.min_variance_portfolios(spark, tables).collect():
        got.setdefault(r.portfolio_id, {})[r.asset] = r
    for p, rows in mom.items():
        assets = sorted({r.asset_i for r in rows})
        idx = {a: i for i, a in enumerate(assets)}
        n = len(assets)
        c = np.full((n, n), np.nan)
        m = np.zeros(n)
        for r in rows:
            c[idx[r.asset_i], idx[r.asset_j]] = np.nan if r.cov is None else r.cov
            m[idx[r.asset_i]] = r.mean_i
        if np.isnan(c).any():
            assert all(v.weight is None for v in got[p].values())
            continue
        k = np.block([[c, -m[:, None], -np.ones((n, 1))], [m[None, :], np.zeros((1, 2))], [np.ones((1, n)), np.zeros((1, 2))]])
        sol = np.linalg.solve(k, np.r_[np.zeros(n), m.mean(), 1.0])[:n]
        assert [got[p][a].weight for a in assets] == pytest.approx(list(sol), rel=1e-6, abs=1e-9)
        assert got[p][assets[0]].variance == pytest.approx(float(sol @ c @ sol), rel=1e-6)


def test_hashed_tfidf_matches_spark_ml_on_posts(spark, tables):
    docs = tweets.tweet_clean_tokens(spark, tables).select("tweet_id", "words")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=30000).transform(docs)
    vec = IDF(inputCol="tf", outputCol="v", minDocFreq=5).fit(tf).transform(tf)
    want = {(r.tweet_id, int(i)): v for r in vec.collect() for i, v in zip(r.v.indices, r.v.values) if v != 0}
    got = {(r.tweet_id, r.bucket): r.value for r in tweets.tweet_hashed_tfidf(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_frequent_itemsets_match_the_levelwise_method(spark, tables):
    b = baskets.baskets(spark, tables)
    s = baskets.threshold(b, baskets.ITEMSET_FRACTION)
    got = {tuple(r["items"]): r.support for r in baskets.basket_frequent_itemsets(spark, tables).collect()}
    levels = {tuple(sorted(r["items"])): r.support for r in I.frequent_itemsets(b, s).collect()}
    assert got == levels and max(len(k) for k in got) >= 2


def test_word_sample_counts_are_exact(spark, tables):
    counts = {r.word: r["count"] for r in text.word_count_nonword(spark, tables).collect()}
    sample = text.word_sample(spark, tables).collect()
    assert len(sample) == min(10, len(counts)) and len({r.word for r in sample}) == len(sample)
    assert all(counts[r.word] == r["count"] for r in sample)
    assert sorted(sample) == sorted(text.word_sample(spark, tables).collect())
