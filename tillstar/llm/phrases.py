"""Collocations: phrases whose words occur together far more often than apart.

A phrase of two or three words is cut after each word; its score is the share of both parts' occurrences that
the phrase makes up, at the cut where that share is least. Phrases grow best first. A phrase can't be more
frequent than its beginning, so the counts of a pair of words bound the scores of everything that starts with
it. Three-word phrases are therefore counted only behind pairs whose bound reaches the current frontier, and
where they may replace a pair that scores as high. If too few phrases survive above the frontier, it is lowered
and the growth goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm import words as w
from tillstar.llm.common import in_filter, key_filter, written

#: Occurrences that a phrase needs.
LEAST = 10
#: Phrases reported of each language.
TOP = 2000
#: Scores are millionths.
SCALE = 1_000_000

_BREAKS = b".,;:!?\n\v\f\r"
_WORD = np.ones(256, dtype=bool)
_WORD[list(b" \t" + _BREAKS)] = False
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(_BREAKS)] = True
_CHUNK_BYTES = 1 << 21


def _rotated(x: np.ndarray) -> np.ndarray:
    return (x << np.uint64(21)) | (x >> np.uint64(43))


def _pair_key(a: Column, b: Column) -> Column:
    """A hash of two words, the same as ``_Words.pairs`` computes."""
    return a.bitwiseXOR(F.shiftleft(b, 21).bitwiseOR(F.shiftrightunsigned(b, 43)))


class _Words:
    """Word keys of a chunk, made from language and lower-cased word, and which neighbours share a piece of text."""

    def __init__(self, chunk: w.Chunk, languages: np.ndarray):
        document = chunk.document_of_word()
        self.chunk, self.document = chunk, document
        self.keys = w.mix(chunk.word_hashes(lower=True) ^ languages[document])
        piece = np.cumsum(_BREAK[chunk.data])[chunk.starts]
        self.joined = (piece[1:] == piece[:-1]) & (document[1:] == document[:-1])

    def pairs(self) -> np.ndarray:
        return self.keys[:-1] ^ _rotated(self.keys[1:])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Words]]:
    for batch in batches:
        languages = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
        for chunk in w.chunks(batch.column("text"), _WORD, _CHUNK_BYTES):
            if len(chunk.starts):
                yield batch, _Words(chunk, languages[chunk.first : chunk.stop])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a chunk with its count; a row without a word has the number of all words of a language."""
    for batch, found in _chunks(batches):
        keys, first, counts = np.unique(found.keys, return_index=True, return_counts=True)
        chunk, data = found.chunk, found.chunk.data.tobytes()
        texts = [data[s:e].lower() for s, e in zip(chunk.starts[first].tolist(), chunk.ends[first].tolist())]
        names = batch.column("lang").slice(chunk.first, len(chunk.counts))
        rows, one = np.unique(batch.column("language").to_numpy(zero_copy_only=False)[chunk.first : chunk.stop], return_index=True, return_inverse=True)[1:]
        totals = np.bincount(one, weights=chunk.counts, minlength=len(rows)).astype(np.int64)
        yield pa.record_batch(
            [
                pa.concat_arrays([names.take(pa.array(found.document[first])), names.take(pa.array(rows))]),
                pa.array(np.concatenate([keys.view(np.int64), np.zeros(len(rows), dtype=np.int64)])),
                pa.array([*texts, *[None] * len(rows)], pa.binary()).cast(pa.string()),
                pa.array(np.concatenate([counts, totals])),
            ],
            names=["lang", "key", "word", "n"],
        )


def _count_pairs(frequent: np.ndarray) -> Callable:
    """Counts of neighbouring words that may both be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _chunks(batches):
            known = in_filter(frequent, found.keys)
            at = np.flatnonzero(found.joined & known[1:] & known[:-1])
            _, first, counts = np.unique(found.pairs()[at], return_index=True, return_counts=True)
            keys, at = found.keys.view(np.int64), at[first]
            yield pa.record_batch([pa.array(keys[at]), pa.array(keys[at + 1]), pa.array(counts)], names=["a", "b", "n"])

    return count


def _count_triples(frequent: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Callable:
    """Counts of three words that begin with a pair in ``begins`` or end with one in ``ends``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _chunks(batches):
            pairs = found.pairs()
            known = found.joined & in_filter(frequent, pairs)
            at = np.flatnonzero(known[1:] & known[:-1])
            at = at[in_filter(begins, pairs[at]) | in_filter(ends, pairs[at + 1])]
            _, first, counts = np.unique(w.mix(pairs[at]) ^ found.keys[at + 2], return_index=True, return_counts=True)
            keys, at = found.keys.view(np.int64), at[first]
            yield pa.record_batch([*(pa.array(keys[at + i]) for i in range(3)), pa.array(counts)], names=["a", "b", "c", "n"])

    return count


def _score(n: str, left: str, right: str) -> Column:
    """``SCALE`` * n * n / (left * right), rounded down. Decimals hold the products, which pass 64 bits."""
    return F.expr(f"cast(cast({n} as decimal(19,0)) * {n} * {SCALE} div (cast({left} as decimal(19,0)) * {right}) as bigint)")


def _frontier(pairs: DataFrame, size: int) -> DataFrame:
    """For each language the greatest score that at least ``size`` pairs reach, or 0.

    The pairs are counted by score first; there are at most ``SCALE`` + 1 scores.
    """
    by_score = pairs.groupBy("lang", "score").agg(F.count("*").alias("n"))
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return by_score.withColumn("reached", reached).groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= size, F.col("score"))), F.lit(0)).alias("least"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces and tabs; A-Z count
    as a-z. ``a`` counts the phrase, ``l`` and ``r`` the parts at its lowest-scoring cut (the first of equal
    ones), ``n`` all words of the language. A pair is left out if it mostly occurs inside one frequent phrase of
    three words (half of the time or more). Equal scores are ordered by ``a``, then by phrase.

    A null text has no words, a null language reads as ``und``. Repeated rows count each time. Languages without
    a phrase have no row, and neither has an empty table. Other columns don't matter. A text is never cut, so a
    worker holds at least the longest one.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.col(text_col).alias("text"))
    words = written(
        texts.mapInArrow(_count_words, "lang string, key long, word string, n long")
        .groupBy("lang", "key", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull()),
        "frequent-words",
    )
    totals, words = words.where("word is null").select("lang", F.col("n").alias("total")), words.where("word is not null")
    known = words.select("lang", "key", "n")
    side = lambda key, n: words.select(F.col("key").alias(key), F.col("n").alias(n))

    short = texts.select("language", "text")
    pairs = short.mapInArrow(_count_pairs(key_filter(known, F.col("key"))), "a long, b long, n long")
    pairs = pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    pairs = written(pairs, "frequent-pairs").join(known.select("lang", F.col("key").alias("a"), F.col("n").alias("l")), "a").join(side("b", "r"), "b")
    pairs = written(pairs.withColumns({"score": _score("n", "l", "r"), "bound": _score("n", "l", "n")}), "scored-pairs")

    pair_key = _pair_key(F.col("a"), F.col("b"))
    frequent = key_filter(pairs, pair_key)
    size = 2 * top
    while True:
        frontier = written(_frontier(pairs, size), "frontier")
        ranked = pairs.join(F.broadcast(frontier), "lang")  # a row for each language
        begins, ends = ranked.where("bound >= least"), ranked.where("score >= least")
        triples = short.mapInArrow(
            _count_triples(frequent, key_filter(begins, pair_key), key_filter(ends, pair_key)), "a long, b long, c long, n long"
        )
        triples = written(triples.groupBy("a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "frequent-triples")
        found = written(_survivors(ranked, triples, pairs, side), "phrases")
        settled = found.groupBy("lang").agg(F.count("*").alias("n"))
        if frontier.where("least > 0").join(settled, "lang", "left").where(F.coalesce("n", F.lit(0)) < top).isEmpty():
            break
        size *= 8

    for part in "abc":
        found = found.join(words.select(F.col("key").alias(part), F.col("word").alias(f"word_{part}")), part, "left")
    phrase = F.concat_ws(" ", "word_a", "word_b", "word_c")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    best = found.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )


def _survivors(ranked: DataFrame, triples: DataFrame, pairs: DataFrame, side: Callable) -> DataFrame:
    """Phrases that score at least as high as their language's frontier and aren't part of a longer one."""
    around = triples.select("a", "b", F.col("n").alias("longer")).unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), F.col("n").alias("longer")))
    around = written(around.groupBy("a", "b").agg(F.max("longer").alias("longer")), "longer-phrases")
    two = (
        ranked.where("score >= least").join(around, ["a", "b"], "left").where("longer is null or 2 * longer < n")
        .select("lang", "a", "b", F.lit(None).cast("long").alias("c"), "n", "l", "r", "score")
    )
    first = ranked.select("lang", "least", "a", "b", F.col("l").alias("l1"), F.col("n").alias("l2"))
    last = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("r1"), F.col("r").alias("r2"))
    three = triples.join(first, ["a", "b"]).join(last, ["b", "c"]).withColumns({"s1": _score("n", "l1", "r1"), "s2": _score("n", "l2", "r2")})
    early = F.col("s1") <= F.col("s2")
    cut = {name: F.when(early, F.col(f"{x}1")).otherwise(F.col(f"{x}2")) for name, x in (("l", "l"), ("r", "r"), ("score", "s"))}
    three = three.withColumns(cut).where("score >= least").select("lang", "a", "b", "c", "n", "l", "r", "score")
    return two.unionByName(three)
