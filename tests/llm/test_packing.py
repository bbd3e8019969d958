"""Packing: ids against the tokenizer itself, and the laws of a packing."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillstar.llm.packing import pack_documents, plan_sequences


def check(spark, rows):
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    want = []
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 1024 + 1
        for piece, at in enumerate([0, *range(first, len(ids), 1024)]):
            part = ids[at : first if at == 0 else at + 1024]
            want.append((key, piece, at, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes())))
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    return len(sequences), sum(r.length for r in got)


def test_random_texts(spark):
    rng = random.Random(8)
    vocabulary = ["the", "Éte", "ing,", "42", "it's", "\n\nnew", "  ", " x", "　", "日本語", "🙂", "end. ", "\t"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.choice((3, 40, 300, 900))))) for i in range(150)]
    sequences, tokens = check(spark, rows)
    assert sequences <= 1.03 * tokens / 1024 + 1


def test_odd_rows(spark):
    check(spark, [(1, None), (1, None), (None, ""), (2, " "), (3, "a" * 20_000), (3, "other"), (4, "word " * 5000), (5, "one <|endoftext|> two<|endoftext|>")])
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, piece string")).count() == 0


def test_two_smaller_pieces_replace_one():
    counts = np.zeros(11, dtype=np.int64)
    counts[[6, 3, 2]] = 1, 1, 2  # greedy leaves 6 + 3 and 2 + 2
    places = plan_sequences(counts)
    assert sorted(size for size, _, _, sequence, _ in places if sequence == 0) == [2, 2, 6]


def test_every_piece_has_one_place():
    rng = np.random.default_rng(1)
    counts = np.concatenate(([0], (rng.integers(0, 5000, 1024) * np.exp(-np.arange(1024) / 300)).astype(int)))
    places = plan_sequences(counts)
    taken = defaultdict(list)
    for size, first, number, _, _ in places:
        taken[size].append((first, number))
    for size, runs in taken.items():
        end = 0
        for first, number in sorted(runs):
            assert first == end
            end += number
        assert end == counts[size]
    tokens = int((counts * np.arange(1025)).sum())
    last = max(sequence + number for _, _, number, sequence, _ in places)
    assert last <= tokens / 1024 * 1.001 + 1
