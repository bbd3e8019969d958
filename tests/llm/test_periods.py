"""Periodic runs against a search of every period, and common extensions against a word-by-word comparison."""

import random

import numpy as np

from tillstar.llm.periods import CommonExtension, find_runs


def brute_force(text):
    a = (text or "").encode().split()
    n, runs = len(a), []
    for p in range(1, n // 4 + 1):
        s = 0
        while s < n:
            e = s
            while e + p < n and a[e] == a[e + p]:
                e += 1
            length = e + p - s
            smaller = any(a[s : s + length - q] == a[s + q : s + length] for q in range(1, p))
            if e > s and length >= max(6, 4 * p) and not smaller:
                runs.append((s, length, p))
            s = max(e, s + 1)
    gone = {i for s, length, p in runs for i in range(s + p, s + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), b" ".join(x for i, x in enumerate(a) if i not in gone).decode()


def check(spark, rows):
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in got), key=str)
    assert found == sorted(((key, *brute_force(text)) for key, text in rows), key=str)
    return found


def test_random_texts_with_planted_runs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        parts = []
        for _ in range(rng.randint(0, 7)):
            phrase = rng.choices(["a", "b", "é", "A", "dd"], k=rng.randint(1, 7))
            parts += (phrase * rng.randint(1, 9))[: rng.randint(1, 50)]
        rows.append((i, rng.choice(["", " ", "\n"]) + "".join(x + rng.choice([" ", "  ", "\t\n"]) for x in parts)))
    assert sum(len(r[1]) for r in check(spark, rows)) > 300


def test_odd_rows(spark):
    long = "one two three " * 40_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (None, "x " * 6), (4, "x " * 5), (4, "x " * 5), (5, "a b " * 4 + "a"), (6, "y" * 100_000)]
    check(spark, rows)
    found = find_runs(spark.createDataFrame([(1, long)], "doc_id long, text string")).first()
    assert [tuple(r) for r in found.runs] == [(0, 120_000, 3)] and found.collapsed_text == "one two three"
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    one = spark.createDataFrame([(1, "b " * 7, "mine", 2)], "doc_id long, text string, runs string, start int")
    assert find_runs(one).first().asDict(recursive=True) == {"doc_id": 1, "start": 2, "runs": [{"start": 0, "length": 7, "period": 1}], "collapsed_text": "b"}


def test_common_extension():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(2, 90)
        a = np.array(rng.choices(range(rng.choice([1, 2, 3, 20])), k=n))
        if rng.random() < 0.5:
            a = np.resize(a[: rng.randint(1, 9)], n)
        i, j = (x.ravel() for x in np.nonzero(~np.eye(n, dtype=bool)))
        want = [next((k for k in range(n) if max(x, y) + k >= n or a[x + k] != a[y + k]), n) for x, y in zip(i, j)]
        assert CommonExtension(a).of(i, j).tolist() == want
