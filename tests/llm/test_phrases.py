"""Collocations against a count of every phrase."""

import random
import re
from collections import Counter

from tillstar.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string"


def brute_force(rows, least, top):
    out = []
    by_lang = {}
    for _, text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        by_lang.setdefault(lang or "und", []).extend(re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", low))
    for lang, pieces in by_lang.items():
        f = Counter(tuple(p[i : i + k]) for p in pieces for k in (1, 2, 3) for i in range(len(p) - k + 1))
        n = sum(map(len, pieces))
        candidates = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        inside = {}
        for g, a in candidates.items():
            if len(g) == 3:
                for part in (g[:2], g[1:]):
                    inside[part] = max(inside.get(part, 0), a)
        scored = []
        for g, a in candidates.items():
            if 100 * inside.get(g, 0) >= 50 * a:
                continue
            score, k = min((1000000 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
            scored.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        for rank, (s, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -s))
    return sorted(out)


def check(spark, rows, least=10, top=2000):
    got = sorted(tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA), least=least, top=top).collect())
    assert got == brute_force(rows, least, top)
    return got


def texts(n, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "The", "the", "x", "x"]
    fixed = ["new york city", "of the", "x x x x", "alpha beta", "Gamma Delta epsilon"]
    rows = []
    for i in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        rows.append((i, "".join(p + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n"]) for p in parts), rng.choice(["en", "en", "de", None])))
    return rows


def test_all_phrases(spark):
    assert len(check(spark, texts(400, 1))) > 50


def test_growth_goes_on_until_enough_phrases_survive(spark):
    # Made up: the pairs that score best all lie in phrases of three words, so most of them don't survive.
    rows = [(i, f"a{i % 60} b{i % 60} c{i % 60}. d{i % 7} e{i % 11}", "en") for i in range(3000)]
    check(spark, rows + texts(200, 2), top=5)
    check(spark, rows + texts(200, 2), top=90)


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", None), (3, ".,;", "fr"), (None, "one two " * 20_000, "es"), (4, "y" * 100_000, "es")] + [(5, "same words here", "it")] * 12
    check(spark, rows)
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    more = spark.createDataFrame([(5, "a b", "it", 1, "x")] * 12, SCHEMA + ", n int, score string")
    assert [tuple(r) for r in collocations(more).collect()] == [("it", 1, "a b", 12, 12, 12, 24, 1000000)]
