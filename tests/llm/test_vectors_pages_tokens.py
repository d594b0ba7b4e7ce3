"""Top-k search, archives and packing, compared with brute force and exact round trips."""

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkminer.llm import packing, top_k, warc


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES", 50)
    monkeypatch.setattr(top_k, "QUERIES", 3)
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(size=4).round(1).tolist(), 0) for k in range(300)]
    rows += [(300, None, 0), (301, [1.0, float("nan"), 0.0, 0.0], 0), (302, [None, 1.0, 0.0, 0.0], 0), (320, [0.0] * 4, 0), (303, rows[0][1], 0)]
    out = top_k.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int"), F.col("vec_id") % 20 == 0, k=7)
    good = {k: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for k, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in sorted(k for k in good if k % 20 == 0):
        best = sorted((-int(good[q] @ v), k) for k, v in good.items() if k != q)[:7]
        want += [(q, r, k, -s) for r, (s, k) in enumerate(best, 1)]
    assert sorted(map(tuple, out.collect())) == want


@pytest.mark.parametrize("size", [1.0, 2.0**24])
def test_top_k_of_odd_vectors_matches_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(top_k, "CANDIDATES", 40)
    rng = np.random.default_rng(8)
    # lengths differ, some ids come twice or are missing, and many vectors are equal
    rows = [(k % 110, (size * rng.integers(-3, 4, k % 5)).tolist()) for k in range(150)] + [(k, [size, size]) for k in range(200, 260)] + [(None, [size])]
    rows += [(300, [size * 1.5 + 1 / 64, -size]), (20, None)]
    out = top_k.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    good = [(k, [int(np.floor(64 * x)) for x in v]) for k, v in rows if k is not None and v is not None]
    want = []
    for q in sorted({k for k, _ in good if k % 20 == 0}):
        query = min(v for k, v in good if k == q)
        best = sorted((-sum(a * b for a, b in zip(query, v)), k) for k, v in good if k != q)[:5]
        want += [(q, r, k, -s) for r, (s, k) in enumerate(best, 1)]
    assert sorted(map(tuple, out.collect())) == want


def test_queries_search_together_and_stop_at_the_threshold():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-5, 6, (2000, 3)).astype(float)
    vectors[:30] *= 40
    lists, queries = np.argsort(vectors.T, axis=1), vectors[:8]
    scores = queries @ vectors.T
    vectors[np.abs(vectors).max(axis=1) < 2] = np.nan  # so far down all lists that no query reads them
    query, row, score = top_k.threshold_search(queries, np.arange(8), vectors, np.arange(2000), lists, 4)
    for q in range(8):
        best = sorted((-scores[q, r], r) for r in range(2000) if r != q)[:4]
        assert list(zip(-score[query == q], row[query == q])) == best


def test_archives_round_trip(spark, tmp_path):
    long_page = "<p>é" + "page " * 50_000
    rows = [(k, f"http://a.example/{k}", f"<html>{k % 40} made up" + " text" * (k % 40), 1) for k in range(200)]
    rows += [(300, None, None, 1), (301, "x y", "", 1), (302, "http://b.example", long_page, 1), (303, None, "\r\n\r\nP*M\x18\0\0\0\0", 1)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload int"), folder)
    first: dict = {}
    want = {}
    for k, _, html, _ in rows:
        data = (html or "").encode()
        owner = first.setdefault(data, k)
        want[k] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), None if owner == k else owner, data if owner == k else None)
    found = warc.read_archives(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found} == want
    assert len(found) == len(rows) and all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)


def test_pages_under_one_id_keep_each_payload(spark, tmp_path):
    folder = str(tmp_path / "one_id")
    rows = [(1, "http://a.example", "first"), (2, "http://a.example", "first"), (2, "http://a.example", "second")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {(r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archives(spark, folder).collect()}
    assert found == {(1, None, b"first"), (2, 1, None), (2, None, b"second")}


def test_pages_without_id_have_records(spark, tmp_path):
    folder = str(tmp_path / "no_id")
    rows = [(None, "http://a.example", "alone"), (None, "http://a.example", "alone"), (None, None, "shared"), (7, None, "shared"), (4, None, "shared")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = [(r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(found, key=str) == sorted([(None, "response", None, b"alone")] * 2 + [
        (None, "revisit", 4, None), (7, "revisit", 4, None), (4, "response", None, b"shared")], key=str)


@pytest.mark.parametrize("frames, size", [(10, 1 << 30), (40, 3_000)])
def test_full_archives_are_followed_by_new_ones(spark, tmp_path, frames, size):
    folder = tmp_path / "small"
    rows = [(k, None, f"made up page {k} " * (k % 9)) for k in range(95)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(folder), archive_frames=frames, archive_bytes=size)
    each = [list(warc.read_records(file.read_bytes())) for file in folder.glob("part-*")]
    assert len(each) > 5 and all(0 < len(records) < frames for records in each)
    assert all(sum(len(block) for _, block in records[:-1]) < size for records in each)
    empty = [k for k, _, html in rows if not html]
    found = {r.page_id: r.payload and bytes(r.payload).decode() for r in warc.read_archives(spark, str(folder)).collect()}
    assert found == {k: None if k in empty[1:] else html or b"" for k, _, html in rows}


def test_no_pages_give_no_records(spark, tmp_path):
    folder = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0


@pytest.mark.parametrize("rows", [[], [(k % 90, f"some made up words {k} " * (k * k % 700), 1) for k in range(120)] + [(None, None, 1)]])
def test_packing_keeps_every_id_once(spark, rows):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    out = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), length=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(int)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.start, tuple(r.ids)] += 1
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    want = defaultdict(int)
    for ident, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 256):
            want[ident, start, tuple(ids[start: start + 256])] += 1
    assert pieces == want
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
