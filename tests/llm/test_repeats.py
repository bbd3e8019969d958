"""Substring dedup against a brute-force count of every window."""

import random
from collections import Counter

from tillstar.llm.repeats import remove_repeats


def brute_force(rows, span):
    texts = [((t or "").encode().split()) for _, t in rows]
    seen = Counter(tuple(x[i : i + span]) for x in texts for i in range(len(x) - span + 1))
    out = []
    for (key, _), parts in zip(rows, texts):
        gone = set()
        for i in range(len(parts) - span + 1):
            if seen[tuple(parts[i : i + span])] > 1:
                gone.update(range(i, i + span))
        out.append((key, len(parts), len(gone), b" ".join(p for i, p in enumerate(parts) if i not in gone).decode()))
    return sorted(out, key=str)


def check(spark, rows, span):
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), span=span)
    assert sorted((tuple(r) for r in got.select("doc_id", "n_words", "n_removed", "kept_text").collect()), key=str) == brute_force(rows, span)


def test_random_texts_with_planted_passages(spark):
    rng = random.Random(5)
    words = ["été", "a", "b", "cc", "dd", "the"]
    passages = [" ".join(rng.choices(words, k=n)) for n in (12, 30, 9)]
    rows = []
    for i in range(120):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 25))) for _ in range(3)]
        rows.append((i, f" {parts[0]}\n{rng.choice(passages)}\t{parts[1]}  {rng.choice(passages)} {parts[2]}"))
    check(spark, rows, 12)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (1, "other text"), (None, text[:-4]), (None, None), (2, None), (3, ""), (4, " \n"), (5, "w1 " * 90), (6, "x" * 100_000)]
    check(spark, rows, 35)


def test_no_rows_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).count() == 0
    one = spark.createDataFrame([(1, "a b", "mine", 7, "x")], "doc_id long, text string, kept_text string, start int, anchor string")
    assert remove_repeats(one).collect()[0].asDict() == {"doc_id": 1, "text": "a b", "start": 7, "anchor": "x", "n_words": 2, "n_removed": 0, "kept_text": "a b"}
