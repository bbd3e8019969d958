"""The named text jobs on a small folder of made-up tables: every column of their results."""

import hashlib
import random
import zlib

import pytest

from tillstar.llm import jobs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(90)]
    texts[0], texts[1], texts[2], texts[3] = f"{texts[0]}\n{passage}", f"{passage} {texts[1]}", None, ""
    docs = [(i, t, ["en", "de"][i % 2], "src", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    items = [("b", " ".join(texts[5].split()[:20])), ("a", " ".join(texts[5].split()[3:30])), ("c", "unseen words")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "http://a/", "<p>é" + "x" * 200), (2, "http://b/", "<p>é" + "x" * 200), (3, None, None), (4, "http://a/", "small"), (5, "http://a/", "small")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path, texts, pages


def test_substring_dedup(spark, folder):
    path, texts, _ = folder
    got = {r.doc_id: tuple(r)[1:] for r in jobs.substring_dedup(spark, path).collect()}
    for i, text in enumerate(texts):
        kept = [w for w in (text or "").split() if not w.startswith("p")]
        assert got[i] == (len((text or "").split()), 40 if i < 2 else 0, sha(" ".join(kept)))


def test_benchmark_hits(spark, folder):
    path, texts, _ = folder
    got = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_hits(spark, path).collect()}
    assert got[5] == (60, 30, 2, sha("a,b"), True)
    assert got[2] == (0, 0, 0, sha(""), False) and got[6] == (60, 0, 0, sha(""), False)


def test_document_shards(spark, folder):
    path, texts, _ = folder
    rows = jobs.document_shards(spark, path).collect()
    sizes = [0] * 40
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        sizes[r.shard] += r.size
    assert len(rows) == len(texts) and max(sizes) - min(x for x in sizes) <= 2 * max(r.size for r in rows)
    slots = sorted((r.shard, r.slot) for r in rows)
    assert slots == [(s, k) for s in range(40) for k in range(sum(r.shard == s for r in rows))]


def test_document_languages(spark, folder):
    path, texts, _ = folder
    for r in jobs.document_languages(spark, path).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert r.lang_pred in (("en", "de") if texts[r.doc_id] else ("und",))


def test_page_archive(spark, folder):
    path, _, pages = folder
    got = {r.page_id: r for r in jobs.page_archive(spark, path).collect()}
    assert len(got) == len(pages)
    for key, _, html in pages:
        data, r = (html or "").encode(), got[key]
        want = ("revisit", 1) if key == 2 else ("response", None)
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (len(data), hashlib.sha256(data).hexdigest(), *want)
        assert r.record_bytes > 200 + (0 if key == 2 else len(data))


def test_page_texts(spark, folder):
    path, _, pages = folder
    got = {r.page_id: tuple(r)[1:] for r in jobs.page_texts(spark, path).collect()}
    assert got == {1: ("http://a/", "é" + "x" * 200, 201), 2: ("http://b/", "é" + "x" * 200, 201), 3: (None, "", 0), 4: ("http://a/", "small", 5), 5: ("http://a/", "small", 5)}
