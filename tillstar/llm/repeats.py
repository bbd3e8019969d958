"""Substring dedup: remove every long passage that occurs more than once in a corpus.

Seed and extend. Each window of ``span`` words owns the least of its k-gram hashes (winnowing), so equal
windows own equal anchors, wherever they stand. Documents meet on anchors that occur more than once. An
anchor's context is all words of the windows that own it; anchors whose whole context occurs elsewhere are
repeated at full length, which covers the inside of every shared passage without comparing pairs. Only where
a context is alone, at the ends of passages, are single windows compared, with one row for each distinct
context. The windows found this way join up to the maximal repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import words as w
from tillstar.llm.common import KEY, key_filter, may_match, only_keys, row_key, written

#: Words of a window: passages of at least this many words are found.
SPAN = 35
#: Words of an anchor; ``SPAN - ANCHOR + 1`` candidates per window leave one anchor every 14 words or so.
ANCHOR = 8


def _anchors(span: int, size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in w.chunks(batch.column("text")):
                start = w.window_starts(chunk, span)
                if not len(start):
                    continue
                roll = w.Rolling(chunk.word_hashes())
                grams = roll.of(np.arange(len(chunk.starts) - size + 1), size)
                owner = w.leftmost_minimum(grams, span - size + 1)[start]
                # Neighbouring windows with the same anchor make one run.
                new = np.ones(len(start), dtype=bool)
                new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
                at = np.flatnonzero(new)
                count = np.diff(np.append(at, len(start)))
                first, anchor = start[at], owner[at]
                row = np.searchsorted(chunk.offsets, first, side="right") - 1
                context = w.mix(roll.of(first, count + span - 1) + (anchor - first).astype(np.uint64))
                keys = [batch.column(k).take(pa.array(row + chunk.first)) for k in KEY]
                yield pa.record_batch(
                    [
                        pa.array(grams[anchor].view(np.int64)),
                        pa.array(context.view(np.int64)),
                        *keys,
                        pa.array((first - chunk.offsets[row]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                    ],
                    names=["anchor", "context", *KEY, "start", "windows"],
                )

    return find


def _window_hashes(span: int):
    """Hashes of single windows, for rows with a text and lists of runs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs").combine_chunks() if isinstance(batch.column("runs"), pa.ChunkedArray) else batch.column("runs")
            bounds, flat = runs.offsets.to_numpy().astype(np.int64), runs.values
            start, windows = flat.field("start").to_numpy(), flat.field("windows").to_numpy()
            for chunk in w.chunks(batch.column("text")):
                mine = np.arange(bounds[chunk.first], bounds[chunk.stop])
                row = np.repeat(np.arange(len(chunk.counts)), np.diff(bounds[chunk.first : chunk.stop + 1]))
                count = windows[mine].astype(np.int64)
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                inside = np.repeat(start[mine], count) + step
                run = pa.array(np.repeat(mine, count))
                row = np.repeat(row, count)
                hashes = w.Rolling(chunk.word_hashes()).of(inside + chunk.offsets[row], span)
                keys = [batch.column(k).take(pa.array(row + chunk.first)) for k in KEY]
                yield pa.record_batch(
                    [flat.field("anchor").take(run), pa.array(hashes.view(np.int64)), flat.field("alone").take(run), *keys, pa.array(inside.astype(np.int32))],
                    names=["anchor", "window", "alone", *KEY, "start"],
                )

    return find


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN) -> DataFrame:
    """Runs of windows that occur more than once: the row key, first word and number of windows of each run.

    Words are runs of characters other than ASCII white space, compared as they are written. A window is
    repeated if its words also stand anywhere else, in another document or in the same one.
    """
    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    anchors = written(
        texts.mapInArrow(_anchors(span, min(ANCHOR, span)), f"anchor long, context long, {KEY[0]} long, {KEY[1]} int, start int, windows int"),
        "anchors",
    )
    again = written(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    hits = written(anchors.join(again, "anchor"), "anchor-hits")
    contexts = written(
        hits.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "start", "windows")).alias("one")),
        "contexts",
    )
    whole = hits.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"]).select(*KEY, "start", "windows")

    # One occurrence of each context, for anchors that have a context seen only once.
    open_anchors = contexts.where("n = 1").select("anchor").distinct()
    single = (
        contexts.join(open_anchors, "anchor", "left_semi")
        .select("one.*", "anchor", (F.col("n") == 1).alias("alone"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("start", "windows", "anchor", "alone")).alias("runs"))
    )
    single = written(single, "open-contexts")
    compared = written(
        only_keys(texts, single)
        .join(single, KEY)
        .mapInArrow(_window_hashes(span), f"anchor long, window long, alone boolean, {KEY[0]} long, {KEY[1]} int, start int"),
        "windows",
    )
    # Written, so that the join below can split a window that very many contexts share.
    twice = written(compared.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "window"), "repeated-windows")
    edges = compared.where("alone").join(twice, ["anchor", "window"]).select(*KEY, "start", F.lit(1).alias("windows"))
    return whole.unionByName(edges)


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _without(text: bytes, stays: np.ndarray) -> bytes:
    """The text without the words that don't stay. White space goes only between two words that go."""
    at = np.array([m.span() for m in _WORD.finditer(text)], dtype=np.int64).reshape(-1, 2)
    change = np.diff(np.concatenate(([True], stays, [True])).astype(np.int8))
    first, last = at[np.flatnonzero(change == -1), 0], at[np.flatnonzero(change == 1) - 1, 1]
    return b"".join(text[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), len(text)]))


def _cut(span: int, keep_spacing: bool):
    def cut(texts: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
        kept, total, gone = [], [], []
        for text, start, count in zip(texts, starts, windows):
            whole = (text.as_py() or "").encode()
            parts = whole.split()
            total.append(len(parts))
            if start.is_valid:
                first, n = start.values.to_numpy(), count.values.to_numpy()
                change = np.bincount(first, minlength=len(parts) + 1) - np.bincount(first + n + span - 1, minlength=len(parts) + 1)
                stays = np.cumsum(change)[: len(parts)] == 0
                parts = [parts[i] for i in np.flatnonzero(stays)]
                if keep_spacing:
                    whole = _without(whole, stays)
            gone.append(total[-1] - len(parts))
            kept.append((whole if keep_spacing else b" ".join(parts)).decode())
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], names=["n_words", "n_removed", "kept_text"]
        )

    return F.arrow_udf(cut, "n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN, keep_spacing: bool = False) -> DataFrame:
    """Documents with n_words, n_removed and kept_text: each word inside a repeated window is removed.

    All occurrences of a repeated passage go, the first one included. Kept words are joined by one space; with
    ``keep_spacing``, all white space around them stays as it is, line breaks and indentation included.
    Other columns stay; input columns named like the three results are replaced. Null, empty and short texts
    have no window and lose nothing (null reads as no words). Rows equal in id and text are copies of each
    other. An empty table gives an empty result. A document's runs are held together, so memory follows the
    longest text, not the number of copies.
    """
    spans = written(
        repeated_windows(docs, id_col, text_col, span)
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("start", "windows")).alias("runs")),
        "repeats",
    )
    results = ["n_words", "n_removed", "kept_text"]
    own = [c for c in docs.columns if c.lower() not in results]
    rows = docs.select(F.struct(*own).alias("doc"), F.col(text_col).alias("text"), *row_key(id_col, text_col))
    hashed = F.xxhash64(*KEY)
    rows = rows.withColumn("may_repeat", may_match(rows, key_filter(spans, hashed), hashed))
    found = rows.where("may_repeat").join(spans, KEY, "left").select("doc", "text", "runs")
    clean = rows.where("not may_repeat").select("doc", "text", F.lit(None).cast(spans.schema["runs"].dataType).alias("runs"))
    cut = _cut(span, keep_spacing)(F.col("text"), F.col("runs.start"), F.col("runs.windows"))
    return found.unionByName(clean).select("doc", cut.alias("cut")).select("doc.*", "cut.*")
