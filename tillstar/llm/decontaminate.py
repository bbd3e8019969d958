"""Benchmark decontamination by winnowing.

Every window of ``span`` words keeps the least hash of its k-grams as fingerprint. Training and test texts
are joined on fingerprints and the hits are extended to the whole window. Equal windows always have equal
fingerprints, so every shared run of at least ``span`` words is found. Benchmark items shorter than that are
one window of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import words as w
from tillstar.llm.common import KEY, in_filter, key_filter, lists, row_key, written

#: Words of a window, and of the k-grams whose least hash is its fingerprint.
SPAN, GRAM = 13, 5


def _windows(chunk: w.Chunk, span: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every window of ``length`` words; short ones are their own fingerprint."""
    start = w.window_starts(chunk, length)
    roll = w.Rolling(chunk.word_hashes(lower=True))
    window = roll.of(start, length)
    if length < span or not len(start):
        return start, window, window
    size = min(GRAM, span)
    grams = roll.of(np.arange(len(chunk.starts) - size + 1), size)
    return start, grams[w.leftmost_minimum(grams, span - size + 1)[start]], window


def _item_windows(span: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in w.chunks(batch.column("text"), w.ALPHANUMERIC):
                for length in np.unique(np.minimum(chunk.counts, span)):
                    if length:
                        start, print_, window = _windows(chunk, span, int(length))
                        item = np.searchsorted(chunk.offsets, start, side="right") - 1
                        own = np.minimum(chunk.counts[item], span) == length
                        yield pa.record_batch(
                            [
                                batch.column("item").take(pa.array(item[own] + chunk.first)),
                                pa.array(print_[own].view(np.int64)),
                                pa.array(window[own].view(np.int64)),
                                pa.array(np.full(own.sum(), length, dtype=np.int32)),
                            ],
                            names=["item", "fingerprint", "window", "length"],
                        )

    return find


def _document_windows(span: int, lengths: list[int], prints, windows):
    """Word counts of all documents with those windows that the filters of benchmark windows let through."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in w.chunks(batch.column("text"), w.ALPHANUMERIC):
                parts = []
                for length in lengths:
                    start, print_, window = _windows(chunk, span, length)
                    maybe = np.flatnonzero(in_filter(prints.value, print_))
                    maybe = maybe[in_filter(windows.value, window[maybe])]
                    parts.append((start[maybe], print_[maybe], window[maybe], np.full(len(maybe), length, dtype=np.int32)))
                start, print_, window, length = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, dtype=np.int64),) * 4
                row = np.searchsorted(chunk.offsets, start, side="right") - 1
                order = np.argsort(row, kind="stable")
                hit = pa.StructArray.from_arrays(
                    [
                        pa.array(print_[order].view(np.int64)),
                        pa.array(window[order].view(np.int64)),
                        pa.array((start - chunk.offsets[row])[order].astype(np.int32)),
                        pa.array(length[order].astype(np.int32)),
                    ],
                    names=["fingerprint", "window", "start", "length"],
                )
                bounds = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(chunk.counts)))))
                rows = batch.slice(chunk.first, len(chunk.counts))
                yield pa.record_batch(
                    [*(rows.column(k) for k in ["id", *KEY]), pa.array(chunk.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), hit)],
                    names=["id", *KEY, "n_words", "hits"],
                )

    return find


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    span: int = SPAN,
    keys: bool = False,
) -> DataFrame:
    """One row per document: id, n_words, n_hit (words inside any benchmark window) and items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``span`` consecutive words of an item, or a whole shorter item. ``items`` lists the distinct ids, as
    sorted strings, of items of which a window occurs; null item ids count hits but aren't listed. Null and
    empty texts have no words and hit nothing; an empty benchmark leaves every document clean. Only the id
    and the results are returned; ``keys`` adds the columns of ``row_key``. Rows equal in id and text get equal results.
    """
    items = written(
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).mapInArrow(
            _item_windows(span), "item string, fingerprint long, window long, length int"
        ),
        "benchmark-windows",
    )
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # at most ``span`` numbers
    share = docs.sparkSession.sparkContext.broadcast
    prints, windows = (share(key_filter(items, F.col(c))) for c in ("fingerprint", "window"))
    texts = docs.select(F.col(id_col).alias("id"), *row_key(id_col, text_col), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    counted = written(
        texts.mapInArrow(
            _document_windows(span, lengths, prints, windows),
            f"id {id_type}, {KEY[0]} long, {KEY[1]} int, n_words long, hits array<struct<fingerprint: long, window: long, start: int, length: int>>",
        ),
        "document-windows",
    )
    join = ["fingerprint", "window", "length"]
    hits = counted.select(*KEY, F.explode("hits").alias("hit")).select(*KEY, "hit.*")
    covered = (
        hits.join(items.select(*join).distinct(), join).groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))
    )
    # Windows of a prompt that many items share have one set of items, and a document meets each set once.
    sets = items.groupBy(*join).agg(F.sort_array(F.collect_set("item")).alias("items"))
    sets = written(sets.withColumn("set_id", F.sha2(F.to_json("items"), 256)), "item-sets")
    found = written(hits.select(*KEY, *join).join(sets.select(*join, "set_id"), join).select(*KEY, "set_id").distinct(), "document-item-sets")
    named = (
        found.join(sets.select("set_id", "items").dropDuplicates(["set_id"]), "set_id")
        .groupBy(*KEY)
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    )

    def extend(state, span):
        end = F.greatest(state.end, span.start + span.length)
        fresh = F.greatest(F.lit(0), span.start + span.length - F.greatest(state.end, span.start))
        return F.struct(end.alias("end"), (state.words + fresh).alias("words"))

    words = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), extend, lambda state: state.words)
    return (
        counted.drop("hits")
        .join(covered.select(*KEY, words.cast("long").alias("n_hit")), KEY, "left")
        .join(named, KEY, "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            *(KEY if keys else []),
        )
    )


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words", percent: int = 5):
    """Whether benchmark passages make up at least ``percent`` of a document's words."""
    return (F.col(n_hit) > 0) & (100 * F.col(n_hit) >= percent * F.col(n_words))
