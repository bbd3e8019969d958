"""Laws of the shards: every row once, gapless slots, near equal sizes, neighbours together."""

import random
import zlib
from collections import defaultdict

from tillstar.llm.sharding import shard_rows

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def check(spark, rows, shards):
    got = shard_rows(spark.createDataFrame(rows, SCHEMA), shards, ["source", "lang", "n_chars", "doc_id"]).collect()
    texts = [(k, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t, *_ in rows]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=str) == sorted(texts, key=str)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        assert 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return got, sizes


def test_near_equal_sizes_with_a_hot_source(spark):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 60), "src0" if i % 3 else f"src{i % 20}", rng.choice(["en", "de"]), rng.randint(0, 9)) for i in range(20_000)]
    got, sizes = check(spark, rows, 40)
    assert len(sizes) == 40 and max(sizes.values()) < 1.02 * min(sizes.values())


def test_rows_of_a_source_stay_together(spark):
    rows = [(i, "x", f"{'abcd'[i % 4]}", "en", 1) for i in range(4000)]
    got, _ = check(spark, rows, 4)
    source = {k: s for k, _, s, _, _ in rows}
    together = defaultdict(set)
    for r in got:
        together[r.shard].add(source[r.doc_id])
    assert len(together) == 4 and sum(map(len, together.values())) <= 8


def test_odd_rows(spark):
    check(spark, [(1, None, None, None, None), (1, None, None, None, None), (None, "a", "s", "en", 3), (2, "x" * 90_000, "s", "", -5), (2, "y", "s", "en", 1)], 8)
    check(spark, [], 8)
