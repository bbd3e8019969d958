"""Language identification with a bidirectional gated recurrent network over bytes.

The network is trained here by backpropagation through time, in numpy, on a bounded sample of labelled
texts. It labels every byte of a text; a document's language is the one with the largest mean probability.
Texts are read in windows of ``WINDOW`` bytes in both directions, so all windows of a batch run side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm import words as w
from tillstar.session import configure

#: Bytes read together, and units of each direction.
WINDOW, UNITS = 64, 8
#: Texts of each label that the network learns from at most, and characters taken from each.
SAMPLE, SAMPLE_BYTES = 1000, 256
#: Parts of each label's texts that are drawn from apart before the draw for the label.
PARTS = 64
STEPS, BATCH, RATE = 300, 256, 0.02
#: Bytes of text that are labelled in one go, so that the values of a step stay in the processor's cache.
TOGETHER = 1 << 17


@dataclass
class Network:
    """Weights of both directions: ``inputs`` by byte, ``state`` and ``output``; gates stand in the order z, r, n.

    Values of many windows stand side by side in rows, one row for each unit.
    """

    labels: list[str]
    inputs: np.ndarray  # 2, 3 * UNITS, 256
    state: np.ndarray  # 2, 3 * UNITS, UNITS
    output: np.ndarray  # 2, labels, UNITS
    bias: np.ndarray  # labels, 1

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.output, self.bias]


def _read(net: Network, side: int, text: np.ndarray, trace: list | None = None) -> np.ndarray:
    """One direction's label scores for every byte: bytes by labels by windows. ``trace`` keeps the steps."""
    length, windows = text.shape
    scores = np.empty((length, len(net.labels), windows), dtype=np.float32)
    hidden = np.zeros((UNITS, windows), dtype=np.float32)
    entered, recurrent = (np.empty((3 * UNITS, windows), dtype=np.float32) for _ in range(2))
    gates, new = 2 * UNITS, slice(2 * UNITS, None)
    for t in range(length) if side == 0 else range(length - 1, -1, -1):
        np.take(net.inputs[side], text[t], axis=1, out=entered, mode="clip")
        np.matmul(net.state[side], hidden, out=recurrent)
        opened = entered[:gates]
        opened += recurrent[:gates]  # the sigmoid of x is (tanh(x / 2) + 1) / 2
        opened *= 0.5
        np.tanh(opened, out=opened)
        opened += 1
        opened *= 0.5
        keep, reset, drawn = opened[:UNITS], opened[UNITS:], entered[new]
        drawn += reset * recurrent[new]
        np.tanh(drawn, out=drawn)
        if trace is not None:
            trace.append((t, hidden.copy(), recurrent[new].copy(), keep.copy(), reset.copy(), drawn.copy()))
        hidden -= drawn
        hidden *= keep
        hidden += drawn
        np.matmul(net.output[side], hidden, out=scores[t])
    return scores


def _chances(net: Network, text: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
    """Probability of each label at every byte: bytes by labels by windows."""
    scores = _read(net, 0, text, traces[0])
    scores += _read(net, 1, text, traces[1])
    scores += net.bias
    np.exp(scores, out=scores)  # scores are sums of a few bounded units, far from overflow
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def gradients(net: Network, text: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss over all bytes of ``text`` (bytes by windows), and its gradient for each weight, through time."""
    traces: tuple = ([], [])
    wrong = _chances(net, text, traces)
    columns = np.arange(len(label))
    loss = -float(np.log(wrong[:, label, columns] + 1e-9).mean())
    wrong[:, label, columns] -= 1
    wrong /= text.size
    inputs, state, output = (np.zeros_like(x) for x in net.weights()[:3])
    for side, trace in enumerate(traces):
        back = np.zeros((UNITS, len(label)), dtype=np.float32)
        for t, before, recurrent, keep, reset, new in reversed(trace):
            output[side] += wrong[t] @ (new + keep * (before - new)).T
            back = back + net.output[side].T @ wrong[t]
            to_new = back * (1 - keep) * (1 - new * new)
            to_keep = back * (before - new) * keep * (1 - keep)
            to_reset = to_new * recurrent * reset * (1 - reset)
            through = np.concatenate([to_keep, to_reset, to_new * reset])
            state[side] += through @ before.T
            np.add.at(inputs[side].T, text[t], np.concatenate([to_keep, to_reset, to_new]).T)
            back = back * keep + net.state[side].T @ through
    return loss, [inputs, state, output, wrong.sum(axis=(0, 2))[:, None]]


def train(texts: list[bytes], languages: list[str], seed: int = 1) -> Network:
    """Fit a network to labelled texts; the same texts give the same network."""
    rng = np.random.default_rng(seed)
    labels = sorted(set(languages))
    target = np.searchsorted(labels, languages)
    shapes = [(2, 3 * UNITS, 256), (2, 3 * UNITS, UNITS), (2, len(labels), UNITS), (len(labels), 1)]
    net = Network(labels, *(rng.normal(0, 0.3, s).astype(np.float32) for s in shapes))
    padded = np.zeros((len(texts), SAMPLE_BYTES), dtype=np.uint8)
    for row, text in zip(padded, texts):
        row[: len(text[:SAMPLE_BYTES])] = np.frombuffer(text[:SAMPLE_BYTES], dtype=np.uint8)
    length = np.array([min(len(t), SAMPLE_BYTES) for t in texts])
    mean, spread = ([np.zeros_like(x) for x in net.weights()] for _ in range(2))
    for step in range(1, STEPS + 1):
        row = rng.integers(0, len(texts), BATCH)
        first = (rng.random(BATCH) * np.maximum(length[row] - WINDOW + 1, 1)).astype(np.int64)
        window = padded[row[:, None], first[:, None] + np.arange(WINDOW)]
        _, found = gradients(net, window.T, target[row])
        rate = RATE * (1 - step / (STEPS + 1))
        for x, g, m, v in zip(net.weights(), found, mean, spread):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def label_documents(net: Network, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Label index and mean probability of every text, over all of its bytes. Empty texts get -1 and 0."""
    best, score = np.full(len(column), -1), np.zeros(len(column))
    for first, bounds, data in w.byte_chunks(column, TOGETHER):
        size = np.diff(bounds)
        windows = -(-size // WINDOW)
        document = np.repeat(np.arange(len(size)), windows)
        step = np.arange(len(document)) - np.repeat(np.cumsum(windows) - windows, windows)
        left = size[document] - step * WINDOW
        at = (bounds[document] + step * WINDOW)[:, None] + np.arange(WINDOW)
        inside = np.arange(WINDOW) < left[:, None]
        if not len(document):
            continue
        text = np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)
        chance = _chances(net, np.ascontiguousarray(text.T))
        chance *= inside.T[:, None]
        full = np.flatnonzero(size)
        pooled = np.add.reduceat(chance.sum(axis=0).T.astype(np.float64), (np.cumsum(windows) - windows)[full], axis=0) / size[full, None]
        best[first + full] = pooled.argmax(axis=1)
        score[first + full] = pooled.max(axis=1)
    return best, np.clip(score, 0, 1)


def identify_languages(
    docs: DataFrame, labelled: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", sample: int = SAMPLE
) -> DataFrame:
    """One row per document: id, lang_pred and score (the mean probability of that language over all bytes).

    The network learns from at most ``sample`` different texts of each label, drawn by a hash of the text among
    the rows for which ``labelled`` holds and text and label aren't null. So neither copies of a text nor
    frequent labels take the places of others. Predictions see the text alone. Texts that are null or have no letter
    get ``und`` and 0, as do all texts if there is nothing to learn from. Only the id and the results are
    returned; repeated rows get equal results and an empty table gives none.
    """
    spark = docs.sparkSession
    configure(spark)
    text = F.col(text_col)
    start = F.pmod(F.hash(text), F.greatest(F.length(text) - SAMPLE_BYTES, F.lit(1))) + 1

    def first_of(rows: DataFrame, *group: Column | str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("label", *group).orderBy("draw", "text"))
        return rows.withColumn("place", place).where(F.col("place") <= sample).drop("place")

    candidates = (
        docs.where(labelled & F.col(label_col).isNotNull() & text.rlike(r"\p{L}"))
        .select(F.xxhash64(text).alias("draw"), F.substring(text, start, F.lit(SAMPLE_BYTES)).alias("text"), F.col(label_col).cast("string").alias("label"))
        .distinct()
    )
    # The last pick for a label is made among at most PARTS * sample texts, however many tasks send some.
    parts = first_of(candidates, F.pmod(F.xxhash64("draw"), F.lit(PARTS)))
    rows = sorted(first_of(parts).select("draw", "text", "label").collect())
    if not rows:
        return docs.select(id_col, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(train([r.text.encode() for r in rows], [r.label for r in rows]))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = label_documents(shared.value, texts)
        names = pa.array([*shared.value.labels, "und"])
        return pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)], names=["lang_pred", "score"])

    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col(id_col), lettered.alias("lettered"), predict(text).alias("found")).select(
        id_col,
        F.when(F.col("lettered"), F.col("found.lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
    )
