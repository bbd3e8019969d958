"""Token counts under a unigram model, with the work shared along a trie of pre-tokens.

A pre-token is a word with the space before it. Distinct pre-tokens are walked in sorted order, which is a
depth-first walk of their trie: the forward scores of a prefix are computed once and reused by every word
below it. The score and the token count at the end of each word are kept, and documents add them up.

The model is learned from the corpus first: Spark counts every distinct pre-token, each is segmented by the order
of the vocabulary alone, and the pieces that this gives count as often as their pre-token.
"""

from __future__ import annotations

import base64
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.words import byte_chunks
from tillstar.session import configure

#: Bytes that the distinct pre-tokens which a Python worker remembers may take, and those of each beside its text.
REMEMBERED, ENTRY = 128 << 20, 250
#: Bytes of text that are split into words together.
TOGETHER = 1 << 23


def zipf_scores(path: str) -> dict[bytes, float]:
    """Log probabilities of a ranked vocabulary: the piece of rank r has a share in proportion to 1 / (r + 1)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(r + 1) - total for piece, r in ranks.items()}


def with_endings(scores: dict[bytes, float]) -> dict[bytes, float]:
    """The scores, with minus infinity for endings of pieces that aren't pieces: what is absent ends no piece."""
    endings = {piece[i:] for piece in scores for i in range(1, len(piece))}
    return dict.fromkeys(endings, -math.inf) | scores


def segment(words: Iterable[bytes], scores: dict[bytes, float]) -> Iterator[tuple[bytes, list, list, list]]:
    """Each distinct word with, for all its prefixes, the best log probability, its tokens and where the last one starts.

    ``scores`` come from ``with_endings`` and hold every single byte. Of equally likely segmentations the one with
    fewer tokens counts. The lists are those of the walk: they change when the next word is taken.
    """
    best, tokens, starts, last, find = [0.0], [0], [0], b"", scores.get
    for word in sorted(words):
        shared = len(os.path.commonprefix((last, word)))
        del best[shared + 1 :], tokens[shared + 1 :], starts[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, count, begin = -math.inf, 0, 0
            for start in range(end - 1, -1, -1):
                score = find(word[start:end])
                if score is None:
                    break
                score += best[start]
                if score > top or (score == top and tokens[start] < count):
                    top, count, begin = score, tokens[start] + 1, start
            best.append(top)
            tokens.append(count)
            starts.append(begin)
        last = word
        yield word, best, tokens, starts


def walk_trie(words: Iterable[bytes], scores: dict[bytes, float]) -> Iterator[tuple[bytes, int, float]]:
    """Each distinct word with the token count and log probability of its likeliest segmentation."""
    for word, best, tokens, _ in segment(words, scores):
        yield word, tokens[-1], best[-1]


def _pretokens(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Distinct pre-tokens of some texts at a time, the place of each pre-token among them, and where each text begins."""
    texts = pc.fill_null(texts, "")
    for first, bounds, _ in byte_chunks(texts, TOGETHER):
        split = pc.split_pattern(texts.slice(first, len(bounds) - 1), " ")
        begins = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))[:-1]
        coded = split.flatten().dictionary_encode()
        # Only the first word of a text has no space before it.
        places = coded.indices.to_numpy().astype(np.int64) * 2 + 1
        places[begins] -= 1
        used = np.zeros(2 * len(coded.dictionary), dtype=bool)
        used[places] = True
        places, used = (np.cumsum(used) - 1)[places], np.flatnonzero(used)
        words = coded.dictionary.take(pa.array(used // 2)).cast(pa.binary()).to_pylist()
        yield [b" " + x if spaced else x for x, spaced in zip(words, used % 2)], places, begins


def _count_pieces(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = with_endings(zipf_scores(path))
        found: Counter = Counter()
        times: dict[bytes, int] = {}

        def settle() -> None:
            for word, _, _, starts in segment(times, scores):
                end, n = len(word), times[word]
                while end:
                    found[word[starts[end] : end]] += n
                    end = starts[end]
            times.clear()

        size = 0
        for batch in batches:
            times.update(zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()))
            size += batch.nbytes + ENTRY * len(batch)
            if size > REMEMBERED:
                settle()
                size = 0
        settle()
        yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["piece", "n"])

    return count


def corpus_scores(docs: DataFrame, path: str, text_col: str = "text") -> dict[bytes, float]:
    """Log probabilities of the vocabulary's pieces by their counts over all texts.

    Every piece counts once more than it was found, so that any text has a segmentation. Spark adds up the
    counts; the driver receives one row for each piece of the vocabulary at most.
    """
    split = docs.select(F.posexplode(F.split(text_col, " ")).alias("place", "word"))
    word = F.when(F.col("place") == 0, F.col("word")).otherwise(F.concat(F.lit(" "), "word")).cast("binary")
    words = split.groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    counted = words.mapInArrow(_count_pieces(path), "piece binary, n long")
    table = counted.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(table["piece"].to_pylist(), table["n"].to_pylist()))
    pieces = zipf_scores(path)
    total = math.log(sum(found.values()) + len(pieces))
    return {piece: math.log(found.get(piece, 0) + 1) - total for piece in pieces}


#: The model that this Python worker used last, by name: scores, results of remembered pre-tokens, and their size.
_remembered: dict[str, tuple[dict, dict, list[int]]] = {}


def _count(shared, name: str):
    def count(texts: pa.Array) -> pa.Array:
        if name not in _remembered:
            _remembered.clear()
            _remembered[name] = with_endings(shared.value), {}, [0]
        scores, known, size = _remembered[name]
        columns = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.float64)]
        for words, places, begins in _pretokens(texts):
            if size[0] > REMEMBERED:
                known.clear()
                size[0] = 0
            for word, n, score in walk_trie([x for x in words if x not in known], scores):
                known[word] = n, score
                size[0] += len(word) + ENTRY
            results = [known[x] for x in words]
            full = np.array([word != b"" for word in words], np.int64)
            tokens, likely = np.array([n for n, _ in results], np.int64), np.array([score for _, score in results])
            for column, values in zip(columns, (full, tokens, likely)):
                column.append(np.add.reduceat(values[places], begins))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=["n_pretokens", "n_tokens", "log_probability"])

    return F.arrow_udf(count, "n_pretokens long, n_tokens long, log_probability double")


def count_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None, scores: dict[bytes, float] | None = None
) -> DataFrame:
    """One row per document: id, n_pretokens, n_tokens and log_probability of the likeliest segmentation.

    ``scores`` are the log probabilities of all pieces, every single byte among them; by default they are
    learned from ``docs`` itself (``corpus_scores``). Every byte of a text is in exactly one token. Null and
    empty texts have no tokens. ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` on every executor and
    defaults to the environment's ``TOKENIZER_DIR``. Only the id and the results are returned; repeated rows
    get equal results and an empty table gives none.
    """
    spark = docs.sparkSession
    configure(spark)
    if scores is None:
        scores = corpus_scores(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), text_col)
    shared = spark.sparkContext.broadcast(scores)
    counts = _count(shared, uuid.uuid4().hex)(F.col(text_col))
    return docs.select(F.col(id_col), counts.alias("counts")).select(id_col, "counts.*")
