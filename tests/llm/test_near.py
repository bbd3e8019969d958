"""Near-duplicate groups against all pairs of full shingle sets."""

import random

import numpy as np

from tillstar.llm import near
from tillstar.llm.components import components


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute_force(rows):
    sets = []
    for _, text in rows:
        parts = lower(text or "").encode().split()
        size = min(5, len(parts))
        sets.append({tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    groups = {}
    for i, (key, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(key)
    least = {r: min((k for k in keys if k is not None), default=None) for r, keys in groups.items()}
    return sorted(((k, len(s), least[root(i)], k == least[root(i)]) for i, ((k, _), s) in enumerate(zip(rows, sets))), key=str)


def check(spark, rows):
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows)


def test_edited_copies(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(12):
        base = rng.choices(vocabulary, k=rng.randint(40, 200))
        for _ in range(rng.choice((1, 2, 5, 30))):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(text)))
    rng.shuffle(rows)
    check(spark, rows)


def test_odd_rows(spark):
    long_text = " ".join(f"x{i % 5000}" for i in range(30_000))
    check(
        spark,
        [(1, "One Two"), (2, "one\ntwo"), (2, "one\ntwo"), (3, None), (4, ""), (5, " \t"), (6, "É b c d e"), (7, "é b c d e"), (None, "q r s t u v"), (8, long_text), (9, long_text + " end")],
    )


def test_link_with_a_low_estimate(spark):
    rng = random.Random(1842)  # similarity 0.75, estimated more than three standard deviations lower
    text = [f"w{rng.randrange(10**6)}" for _ in range(164)]
    check(spark, [(1, " ".join(text[:144])), (2, " ".join(text[20:]))])


def test_no_rows(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string, label string, band int")).count() == 0


def test_estimate_follows_similarity():
    rng = np.random.default_rng(2)
    for common in (100, 600, 900):
        x = rng.integers(0, 2**64, 2000 - common, dtype=np.uint64)
        a, b = x[:1000], x[1000 - common :]
        sketch = near.registers(np.concatenate([a, b]), np.array([1000, 1000]))
        got = near.estimate(sketch[:1], sketch[1:], np.array([1000]), np.array([1000]))[0]
        assert abs(got - common / (2000 - common)) < 0.12


def test_parity_maps_differ_in_no_more_bits_than_the_sets_in_elements():
    rng = np.random.default_rng(4)
    for changed, size in ((0, 50), (1, 1), (20, 200), (900, 1000)):
        x = rng.integers(0, 2**64, size + changed, dtype=np.uint64)
        a, b = np.sort(x[:size]), np.sort(x[changed:])
        maps = near.parity_maps(np.concatenate([a, b]), np.array([size, 0, size]))
        bits = int(np.bitwise_count((maps[0] ^ maps[2]).view(np.uint64)).sum())
        assert not maps[1].any()
        assert bits <= 2 * changed and bits % 2 == 0
        assert changed > 20 or bits >= 1.8 * changed


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    assert sorted(tuple(r) for r in components(edges).collect()) == [(i, 0) for i in range(1, 41)] + [(101, 100)]
