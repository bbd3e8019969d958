"""The corpus pipeline: each stage's decisions take effect on what the one before kept."""

import random

import corpus_pipeline
from tillstar.llm.common import written


def test_stages(spark, tmp_path):
    rng = random.Random(2)

    def prose(n):
        return "\n".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) + "." for _ in range(n))

    passage, item, copied = prose(5), prose(2), prose(12)
    texts = [prose(10), copied, copied, copied + "\nOne more word here.", prose(8) + "\n" + passage, passage + "\n" + prose(9), prose(6) + "\n" + item, "Home | News | Shop | Help", None]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or ""), 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long, kept int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = [[0, 1, 2, 3, 4, 5, 6], [0, 1, 4, 5, 6], [0, 1, 4, 5, 6], [0, 1, 4, 5]]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, left):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
        rows = {r.doc_id: r for r in docs.collect()}
        assert all(r.kept == 1 for r in rows.values())
        assert sorted(rows) == ids
        docs = spark.createDataFrame(list(rows.values()), docs.schema)
    assert rows[0].text == texts[0] and rows[1].text == copied
    # Only the passage goes: line breaks around it and in the rest stay.
    assert rows[4].text == texts[4][: -len(passage)] and rows[5].text == texts[5][len(passage) :]
    assert rows[5].n_chars == len(rows[5].text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 1, 4, 5}


def test_repeated_rows_and_rows_without_id(spark, tmp_path):
    rng = random.Random(5)
    texts = ["\n".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) + "." for _ in range(10)) for _ in range(6)]
    more = "\nOne more word here."
    rows = [(1, texts[0])] * 3 + [(2, texts[1]), (2, texts[1] + more), (3, texts[1])] + [(None, texts[2])] * 2 + [(None, texts[2] + more)]
    rows += [(None, texts[3]), (None, texts[4]), (4, texts[4]), (4, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "some other words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, str(tmp_path)), "stage")
        if name != "quality rules":
            left = sorted(((r.doc_id, r.text.removesuffix(more)) for r in docs.collect()), key=str)
            assert left == sorted([(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (4, texts[4]), (4, texts[5])], key=str)
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    assert sorted((r.doc_id for r in packed), key=str) == [1, 2, 4, 4, None, None]


def test_code_keeps_its_lines_and_texts_without_words_go(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(40))
    code = "def f(x):\n    return x\n"
    docs = spark.createDataFrame([(1, f"{code}{passage}\n\n\tend"), (2, passage), (3, passage + " "), (4, None), (5, " \n"), (6, code)], "doc_id long, text string")
    left = dict(tuple(r) for r in corpus_pipeline.cut_repeats(spark, docs, str(tmp_path)).collect())
    assert left == {1: f"{code}\n\n\tend", 6: code}


def test_no_rows_and_a_very_long_text(spark, tmp_path):
    spark.createDataFrame([(1, "some other words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    rng = random.Random(7)
    long = "\n".join(" ".join(f"w{rng.randrange(90000)}" for _ in range(12)) + "." for _ in range(9000))
    spark.createDataFrame([(1, long), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/long/documents.parquet")
    spark.read.parquet(f"{tmp_path}/benchmark.parquet").write.parquet(f"{tmp_path}/long/benchmark.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/long")
    assert packed.select("doc_id").distinct().count() == 1 and packed.count() > 100
