"""Unigram counts against dynamic programming over each word alone."""

import math
import os
from collections import Counter

from tillstar.llm.token_counts import corpus_scores, count_tokens, walk_trie, with_endings, zipf_scores


def brute_force(word, scores):
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            if (piece := word[start:end]) in scores:
                score, tokens = best[start][0] + scores[piece], best[start][1] + 1
                if score > best[end][0] or (score == best[end][0] and tokens < best[end][1]):
                    best[end] = (score, tokens)
    return best[-1]


def test_shared_prefixes():
    scores = {bytes([i]): -9.0 for i in range(256)} | {b"ab": -5.0, b"abc": -7.0, b"cd": -3.0, b"bcd": -6.0}
    words = [b"", b"a", b"ab", b"abcd", b"abcdab", b"abd", b"b", b"bcdcd", b"\xff\x00"]
    got = {w: (s, n) for w, n, s in walk_trie(words, with_endings(scores))}
    assert got == {w: brute_force(w, scores) for w in words}


def pretokens(text):
    first, *rest = (text or "").encode().split(b" ")
    return [first, *(b" " + x for x in rest)]


def likeliest_pieces(word, scores):
    best = [(0.0, 0, [])]
    for end in range(1, len(word) + 1):
        ways = [(best[i][0] + scores[word[i:end]], -best[i][1] - 1, -i) for i in range(end) if word[i:end] in scores]
        score, tokens, start = max(ways)
        best.append((score, -tokens, best[-start][2] + [word[-start:end]]))
    return best[-1][2]


ROWS = [(1, "the cat  sat\non été"), (1, "the cat  sat\non été"), (2, None), (3, ""), (None, " "), (4, "x" * 3000), (5, "日本 🙂"), (6, " the cat ")]


def test_scores_follow_the_corpus(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    start = zipf_scores(path)
    assert abs(sum(map(math.exp, start.values())) - 1) < 1e-9
    found = Counter(piece for _, text in ROWS if text != "x" * 3000 for word in pretokens(text) for piece in likeliest_pieces(word, start))
    docs = spark.createDataFrame([r for r in ROWS if r[1] != "x" * 3000], "doc_id long, text string").repartition(3)
    scores = corpus_scores(docs, path)
    total = sum(found.values()) + len(start)
    assert scores.keys() == start.keys()
    assert all(abs(math.exp(score) * total - found[piece] - 1) < 1e-6 for piece, score in scores.items())


def test_documents(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    scores = corpus_scores(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    got = count_tokens(docs).collect()
    assert len(got) == len(ROWS)
    for key, text in ROWS:
        parts = [brute_force(p, scores) for p in pretokens(text)]
        row = next(r for r in got if r.doc_id == key)
        assert row.n_tokens == sum(n for _, n in parts) and abs(row.log_probability - sum(s for s, _ in parts)) < 1e-6
        assert row.n_pretokens == sum(p != b"" for p in pretokens(text))
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string, n_tokens int")).count() == 0
