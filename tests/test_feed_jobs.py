"""Catalogue, release exposure, listings and labelled points against plain Python over small rows made up for the tests."""

import itertools
import json
import os

import numpy as np

from sparkminer.operators import feeds
from sparkminer.plans import listings, tweets, vuln


def item(ident, date, score=None, matches=(), kinds=(), published="2020-01-02T03:04Z"):
    return {"cve": {"cve_data_meta": {"id": ident}, "problemtype": {"problemtype_data": [{"description": [{"value": k} for k in kinds]}]}},
            "configurations": {"nodes": [{"cpe_match": [m]} for m in matches] + [{}]},
            "impact": {"basemetricv3": {"cvssv3": {"basescore": score}}}, "publisheddate": published, "lastmodifieddate": date}


def test_catalogue_from_json_files(spark, tmp_path):
    new, old = "2021-05-01T00:00Z", "2020-05-01T00:00Z"
    (tmp_path / "in").mkdir()
    first = [item("a", old, 9.9, kinds=["z"]), item("a", new, 5.0, kinds=["y", "x"], published="2020-02-30T00:00Z"), item(None, new)]
    second = [item("a", new, 6.0, kinds=["x", None], published="2020-03-01T00:00Z"), item("b", None), item("b", "soon", kinds=[])]
    for name, items in (("one", first), ("two", second)):
        (tmp_path / "in" / f"{name}.json").write_text(json.dumps({"CVE_Items": items}, indent=1))
    out = {r.id: r for r in vuln.catalog_refresh(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert set(out) == {"a", "b"}
    assert (out["a"].base_score, out["a"].problem_types, out["a"].records, out["a"].published) == (6.0, ["x", "y"], 3, None)
    assert out["a"].last_modified.isoformat().startswith("2021-0")
    assert (out["b"].last_modified, out["b"].base_score, out["b"].problem_types, out["b"].records) == (None, None, [], 2)
    assert out["b"].published is not None


def test_release_exposure_matches_brute_force(spark):
    def key(version):
        parts = [int(x) for x in version.split(".")]
        while parts and not parts[-1]:
            parts.pop()
        return parts

    def is_release(version):
        return all(x.isdecimal() for x in version.split("."))

    rng = np.random.default_rng(3)
    versions = ["1", "1.0", "1.0.1", "01.2", "1.10", "2", "0", "0.0", "*", "*", "*", "beta", "-"]
    ends = [None, None, "1.2", "1.10", "2.0", "0.0.1", "next"]
    rows = []
    for k in range(60):
        score = None if k % 7 == 0 else float(rng.integers(1, 10))
        matches = [{"vulnerable": bool(rng.random() < 0.8), "cpe23uri": f"cpe:2.3:a:v:p{rng.integers(3)}:{rng.choice(versions)}:*",
                    "versionendexcluding": ends[rng.integers(len(ends))]} for _ in range(rng.integers(0, 4))]
        rows.append((f"id{k}", score, matches))
    found = [(k, s, m["cpe23uri"].split(":")[4], m["cpe23uri"].split(":")[5], m["vulnerable"], m["versionendexcluding"]) for k, s, ms in rows for m in ms]
    want = {}
    for product, version in {(f[2], f[3]) for f in found if is_release(f[3])}:
        hits = {(k, s) for k, s, p, v, bad, end in found if bad and p == product and (
            v == version or v == "*" and (end is None or is_release(end) and key(end) > key(version)))}
        want["v", product, version] = (len(hits), max((s for _, s in hits if s is not None), default=None))
    lines = [json.dumps(item(k, "2020", s, ms)) for k, s, ms in rows]
    schema = f"cve {feeds.CVE_STRUCT}, configurations {feeds.CONFIGURATIONS_STRUCT}, impact {feeds.IMPACT_STRUCT}"
    records = spark.createDataFrame([(x,) for x in lines], "line string").selectExpr(f"from_json(line, '{schema}') as r").select("r.*", "r.cve.cve_data_meta.id")
    out = {(r.vendor, r.product, r.version): (r.vulnerabilities, r.worst_score) for r in feeds.release_exposure(records).collect()}
    assert out == want and len(want) > 10


def test_listings_in_csv_files(spark, tmp_path):
    lines = ["Symbol,Name,Last Sale,Country,Sector", 'A,"Big ""Blue"" Technology, Inc ",1,x,y', "B,technology,1,United States,Technology", "C", "",
             "D,Back\\slash Industrials ,2,x,y", 'E,"",1,,', "D,Back\\slash Industrials ,2,x,y"]
    (tmp_path / "part=1").mkdir()
    (tmp_path / "part=1" / "a.csv").write_text("\n".join(lines))
    found = sorted(map(tuple, listings.listing_name_search(spark, str(tmp_path)).collect()))
    assert found == [("A", 'Big "Blue" Technology, Inc '), ("D", "Back\\slash Industrials "), ("D", "Back\\slash Industrials ")]


def test_labeled_points_from_text(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 8)).round(3)
    y = (x[:, 0] + 0.3 * rng.normal(size=80) > 0).astype(int)
    good = [f"{b}{sep}" + sep.join(map(str, a)) + end for a, b, sep, end in zip(x, y, itertools.cycle([",", "  ", "\t, "]), itertools.cycle(["", " ,"]))]
    bad = ["", "1 2 3", "2" + ",1" * 8, "1" + ",1" * 7 + ",n/a", "1" + ",1" * 7 + ",1e999", "1" + ",1" * 7 + ",1d", "1" + ",1" * 9]
    spark.createDataFrame(list(enumerate(good + bad)), "point_id long, line string").write.parquet(os.path.join(tmp_path, "labeled_points.parquet"))
    w = np.zeros(8)
    for t in range(1, 101):
        s, before = t ** -0.5, w
        w = w * (1 - 0.01 * s) - s * ((1 / (1 + np.exp(-x @ w)) - y) @ x) / len(y)
        if t >= 2 and np.linalg.norm(w - before) < 0.001 * max(np.linalg.norm(w), 1):
            break
    out = sorted(tweets.labeled_point_regression(spark, str(tmp_path)).collect())
    assert np.allclose([r.weight for r in out], w) and abs(out[0].train_error - np.mean((x @ w > 0) != y)) < 1e-9
