"""Benchmark overlap against a search for every window."""

import random
import re

from tillstar.llm.decontaminate import benchmark_overlap

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def parts(text):
    return WORD.findall((text or "").encode().lower())


def brute_force(docs, items, span=13):
    windows = {}
    for item, text in items:
        x = parts(text)
        size = min(span, len(x))
        for i in range(len(x) - size + 1 if x else 0):
            windows.setdefault(tuple(x[i : i + size]), set()).add(item)
    out = []
    for key, text in docs:
        x, hit, found = parts(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(x) - size + 1):
                if names := windows.get(tuple(x[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        out.append((key, len(x), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def check(spark, docs, items):
    got = benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["doc_id", "n_words", "n_hit", "items"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(docs, items)


def test_planted_passages(spark):
    rng = random.Random(4)
    vocabulary = ["Été", "a1", "the", "of", "xy", "It's"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice((2, 5, 12, 13, 14, 40))))) for i in range(12)]
    docs = []
    for i in range(150):
        own = " ".join(rng.choices(vocabulary[:5], k=rng.randint(0, 30)))
        text = rng.choice(items)[1]
        docs.append((i, f"{own}. {text.upper() if i % 2 and 'É' not in text else text}, {own[:9]}"))
    check(spark, docs, [*items, items[3], (99, items[3][1])])


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "--- !"), (None, "a b c"), (4, "x " * 50_000), (4, "x " * 50_000), (5, "word")]
    check(spark, docs, [(1, "a b"), (None, "b c"), (2, None), (3, "..."), (4, "x " * 20), (5, "word"), (5, "word")])
    check(spark, docs, [])
    check(spark, [], [(1, "a b")])
