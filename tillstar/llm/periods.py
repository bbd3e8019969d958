"""Periodic runs: stretches of text that repeat a phrase of one or more words many times over.

Two positions that agree on a long stretch are found without comparing it. The words of a difference cover's
positions are sampled; any two positions reach sampled ones after the same few steps, and only sampled suffixes
are sorted. Neighbours in that order know how far they agree, and the least of a range of these lengths answers
for any two samples. For each period, positions on a grid are compared with the position one period on; the
grid is as wide as the shortest run allows, so all grids together have about n log n points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import words as w

#: Residues modulo MODULUS such that any difference of two positions is a difference of two of them.
MODULUS, COVER = 13, (0, 1, 3, 9)
#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

_IN_COVER = np.isin(np.arange(MODULUS), COVER)
#: Steps after which two positions with the given residues are both sampled.
_STEPS = np.array([[next(d for d in range(MODULUS) if _IN_COVER[(i + d) % MODULUS] and _IN_COVER[(j + d) % MODULUS]) for j in range(MODULUS)] for i in range(MODULUS)])


class CommonExtension:
    """How many words two suffixes of a sequence of word numbers have in common."""

    def __init__(self, ids: np.ndarray):
        self.n = n = len(ids)
        # Past the end, every position is a word of its own.
        self.ids = np.concatenate([ids, -1 - np.arange(2 * MODULUS)])
        at = np.flatnonzero(_IN_COVER[np.arange(n) % MODULUS])
        at = at[np.lexsort((at, at % MODULUS))]  # the sample MODULUS words on is the next one of its residue
        follows = np.append(at[1:] == at[:-1] + MODULUS, False)
        rank = self._ranked(*(self.ids[at + i] for i in range(MODULUS)))
        levels, step = [rank], 1
        while len(rank) and rank.max() + 1 < len(rank):
            linked = np.zeros(len(at), dtype=bool)
            linked[: len(at) - step] = at[step:] == at[:-step] + MODULUS * step
            after = np.where(linked, np.append(rank[step:], np.zeros(step, dtype=rank.dtype))[: len(at)], -1 - np.arange(len(at)))
            rank = self._ranked(rank, after)
            levels.append(rank)
            step *= 2
        order = np.argsort(rank)
        self.place = np.zeros(n + 2 * MODULUS, dtype=np.int64)
        self.place[at] = rank
        self.least = [self._neighbours(at, follows, order, levels)]
        while 2 ** len(self.least) <= len(order):
            half, last = 2 ** (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _ranked(*columns: np.ndarray) -> np.ndarray:
        """Position of each row among the distinct rows, in a fixed order."""
        if not len(columns[0]):
            return np.zeros(0, dtype=np.int64)
        order = np.lexsort(columns[::-1])
        new = np.zeros(len(order), dtype=bool)
        for column in columns:
            new[1:] |= column[order[1:]] != column[order[:-1]]
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.cumsum(new)
        return rank

    def _neighbours(self, at, follows, order, levels) -> np.ndarray:
        """Common words of sorted samples and their successors: whole blocks first, single words last."""
        x, y = order[:-1].copy(), order[1:].copy()
        length, open_ = np.zeros(len(x), dtype=np.int64), np.ones(len(x), dtype=bool)
        for level in range(len(levels) - 1, -1, -1):
            rank, step = levels[level], 2**level
            equal = np.flatnonzero(open_ & (rank[np.minimum(x, len(rank) - 1)] == rank[np.minimum(y, len(rank) - 1)]))
            length[equal] += MODULUS * step
            x[equal] += step
            y[equal] += step
            past = (x >= len(at)) | (y >= len(at))
            ended = equal[past[equal] | ~follows[np.minimum(x[equal], len(at)) - 1] | ~follows[np.minimum(y[equal], len(at)) - 1]]
            open_[ended] = False
        return length + self._compare(at[order[:-1]] + length, at[order[1:]] + length, np.full(len(x), MODULUS))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from each i and j on, at most ``most``, looked at one by one."""
        length, left = np.zeros(len(i), dtype=np.int64), np.arange(len(i))
        for step in range(int(most.max(initial=0))):
            left = left[most[left] > step]
            left = left[self.ids[i[left] + step] == self.ids[j[left] + step]]
            length[left] += 1
        return length

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words from positions i and j on; i and j differ everywhere."""
        steps = _STEPS[i % MODULUS, j % MODULUS]
        length = self._compare(i, j, steps)
        far = np.flatnonzero((length == steps) & (np.maximum(i, j) + steps < self.n))
        a, b = self.place[i[far] + steps[far]], self.place[j[far] + steps[far]]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((b - a).astype(float))[1] - 1
        for k in np.unique(level):
            rows = np.flatnonzero(level == k)
            table = self.least[k]
            length[far[rows]] += np.minimum(table[a[rows]], table[b[rows] - 2**k])
        return length


def periodic_runs(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of word numbers, sorted; a run lies between two of ``bounds``."""
    n, sizes = len(ids), np.diff(bounds)
    # Every period of every document, and its grid. A run's words that equal the one a period on are a stretch
    # of at least ``width`` words, so one of them is on the grid.
    most = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    document = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(document)) - np.repeat(np.cumsum(most) - most, most) + 1
    width = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
    points = (sizes[document] - period - 1) // width + 1
    step = np.arange(points.sum()) - np.repeat(np.cumsum(points) - points, points)
    x = np.repeat(bounds[document], points) + step * np.repeat(width, points)
    period, width = np.repeat(period, points), np.repeat(width, points)
    equal = np.flatnonzero(ids[x] == ids[x + period])
    x, period, width = x[equal], period[equal], width[equal]
    if not len(x):
        return x, x, x

    # Words of different documents never count as equal.
    apart = np.unique(ids + np.repeat(np.arange(len(sizes)), sizes) * (int(ids.max()) + 1), return_inverse=True)[1]
    right = CommonExtension(apart).of(x, x + period)
    left = CommonExtension(apart[::-1].copy()).of(n - 1 - x, n - 1 - x - period)
    start, end = x - left + 1, x + right + period
    full = end - start >= width + period
    start, end, period = start[full], end[full], period[full]
    # A run is found again at multiples of its period, with the same ends.
    keep = np.lexsort((period, end, start))
    start, end, period = start[keep], end[keep], period[keep]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[first], end[first], period[first]
    keep = np.lexsort((period, start))
    return start[keep], (end - start)[keep], period[keep]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in w.chunks(batch.column("text")):
            ids = np.unique(chunk.word_hashes(), return_inverse=True)[1]
            start, length, period = periodic_runs(ids, chunk.offsets)
            document = np.searchsorted(chunk.offsets, start, side="right") - 1
            # Words after the first period of any run are dropped.
            change = np.bincount(start + period, minlength=len(ids) + 1) - np.bincount(start + length, minlength=len(ids) + 1)
            stays = np.cumsum(change)[: len(ids)] == 0
            data = chunk.data.tobytes()
            kept = [
                b" ".join(data[s:e] for s, e in zip(chunk.starts[mine].tolist(), chunk.ends[mine].tolist()))
                for mine in (first + np.flatnonzero(stays[first:stop]) for first, stop in zip(chunk.offsets[:-1], chunk.offsets[1:]))
            ]
            runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - chunk.offsets[document], length, period)], names=["start", "length", "period"])
            places = pa.array(np.searchsorted(document, np.arange(len(chunk.counts) + 1)), pa.int32())
            yield pa.record_batch(
                [batch.column("doc").slice(chunk.first, len(kept)), pa.ListArray.from_arrays(places, runs), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc", "runs", "collapsed_text"],
            )


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Documents with ``runs`` (start, length and period of each, by start and period) and ``collapsed_text``.

    Words are runs of characters other than ASCII white space, numbered from 0. A run is a stretch of at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` of its smallest period that no neighbouring word extends. The
    collapsed text keeps the first period of every run and all words outside runs, joined by one space.

    Other columns stay; the text and input columns named like a result are left out. Null and blank texts have
    no run and an empty collapsed text. Repeated rows get equal results, an empty table gives an empty one. Each
    text is searched whole and alone, so no data moves between tasks and memory follows the longest text.
    """
    own = [c for c in docs.columns if c != text_col and c.lower() not in ("runs", "collapsed_text")]
    rows = docs.select(F.struct(*own).alias("doc"), F.col(text_col).alias("text"))
    found = "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    schema = rows.select("doc").schema
    for field in rows.sparkSession.createDataFrame([], found).schema:
        schema = schema.add(field)
    return rows.mapInArrow(_find, schema).select("doc.*", "runs", "collapsed_text")
