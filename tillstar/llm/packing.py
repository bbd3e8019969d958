"""Best-fit packing of tokenized documents into training sequences.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit; then its smallest piece is
swapped for two unpacked ones that fill the larger gap more tightly. The decision needs only how many pieces
there are of each length, which is at most one number per token of a sequence, whatever the size of the
corpus. The plan is made from these counts, and pieces take their places by their number within their length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import number_rows, row_key, written

#: Tokens of a sequence, and the id that ends each document.
CAPACITY, END = 1024, 2
#: Distinct words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 700_000
#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_UNEVEN, _CUT = re.compile(r" (?!\S)"), re.compile(r" (?=\S)")


class WordIds(dict):
    """Token ids of words with a leading space, as little-endian 32-bit bytes, computed once per word.

    No token of the vocabulary reaches over a space that another character follows, so a text's ids are
    those of its words in turn.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.of(" " + word)
        return ids

    def of(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def document(self, text: str) -> bytes:
        first, *rest = _CUT.split(text) if _UNEVEN.search(text) else text.split(" ")
        return b"".join((self.of(first), *map(self.__getitem__, rest)))


_loaded: dict[str, WordIds] = {}


def _pieces(path: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _loaded:
            _loaded[path] = WordIds(path)
        tokens, end = _loaded[path], np.array([END], dtype="<u4").tobytes()
        for batch in batches:
            rows, start, length, checksum = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = tokens.document(text.as_py() or "") + end
                n = len(ids) // 4
                at = 0
                while at < n:
                    size = (n - 1) % capacity + 1 if at == 0 else capacity
                    rows.append(row)
                    start.append(at)
                    length.append(size)
                    checksum.append(zlib.crc32(ids[4 * at : 4 * (at + size)]))
                    at += size
            start, length = np.array(start, dtype=np.int64), np.array(length, dtype=np.int64)
            taken = batch.drop_columns(["text"]).take(pa.array(rows, pa.int64()))
            piece = -(-start // capacity)
            yield pa.record_batch(
                [*taken.columns, *map(pa.array, (piece.astype(np.int32), start, length, np.array(checksum, dtype=np.int64)))],
                names=[*taken.schema.names, "piece", "start", "length", "ids_crc32"],
            )

    return cut


def plan_sequences(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n in sequences of ``len(counts) - 1`` tokens.

    Each entry (length, first, number, sequence, offset) places the pieces numbered from ``first`` within
    their length, one in each of as many sequences from ``sequence`` on. Every filling is used as often as
    the counts allow, which uses up one length, so there are at most as many fillings as lengths.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    used, sequence, places = np.zeros_like(left), 0, []
    lengths = np.arange(capacity + 1)

    def longest(limit: int) -> int:
        fits = np.flatnonzero(left[: limit + 1])
        return int(fits[-1]) if len(fits) else 0

    while left.any():
        filling, gap = [], capacity
        while size := longest(gap):
            filling.append(size)
            left[size] -= 1
            gap -= size
        while gap:
            # The tightest pair of unpacked pieces for the gap that the smallest piece would leave.
            smallest = min(filling)
            room = gap + smallest
            fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))
            first = np.flatnonzero(left[: room + 1])
            second = fits[np.minimum(room - first, first)]
            second = np.where((second == first) & (left[first] < 2), fits[np.maximum(second - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if not len(total) or total.max() <= smallest:
                break
            best = int(total.argmax())
            filling.remove(smallest)
            filling += [int(first[best]), int(second[best])]
            left[smallest] += 1
            left[first[best]] -= 1
            left[second[best]] -= 1
            gap = room - int(total[best])
        kinds, times = np.unique(filling, return_counts=True)
        number = 1 + int((left[kinds] // times).min())
        left[kinds] -= times * (number - 1)
        offset = 0
        for size in filling:
            places.append((size, int(used[size]), number, sequence, offset))
            used[size] += number
            offset += size
        sequence += number
    return places


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and an end id. Longer ones than a sequence are cut into full pieces, of which
    the first takes the remainder. Null and empty texts are the end id alone. The string of a special token is
    ordinary text, so that no document can bring in a mark of its own. Rows equal in id and text are
    packed separately. ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` on every executor and defaults to
    the environment's ``TOKENIZER_DIR``. Only the id and the results are returned; an empty table gives none.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = docs.select(F.col(id_col).alias("id"), *row_key(id_col, text_col), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, key_id long, key_text int, piece int, start long, length long, ids_crc32 long"
    pieces = written(texts.mapInArrow(_pieces(path, capacity), schema), "pieces")

    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per token of a sequence
        counts[row.length] = row["count"]
    places = sorted(plan_sequences(counts))
    if not places:
        places = [(0, 0, 0, 0, 0)]
    table = docs.sparkSession.sparkContext.broadcast(np.array(places, dtype=np.int64).T)

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        sizes, first, _, sequence, offset = table.value
        length, number = length.to_numpy(), number.to_numpy()
        base = np.int64(1) << np.int64(48)
        at = np.searchsorted(sizes * base + first, length * base + number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[at] + number - first[at]), pa.array(offset[at])], names=["sequence_id", "offset"])

    numbered = number_rows(pieces, ["length"], ["key_id", "key_text", "piece"], "number", int(counts.sum()))
    placed = numbered.withColumn("place", place("length", "number"))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.*")
