"""Language identification: gradients, held-out accuracy and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from tillstar.llm import language


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    shapes = [(2, 24, 256), (2, 24, 8), (2, 3, 8), (3, 1)]
    net = language.Network(list("abc"), *(rng.normal(0, 0.5, s).astype(np.float32) for s in shapes))
    text, label = rng.integers(0, 5, (6, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    _, found = language.gradients(net, text, label)
    for weight, gradient in zip(net.weights(), found):
        for at in np.argsort(-np.abs(gradient).ravel())[:4]:
            place = np.unravel_index(at, weight.shape)
            loss = []
            for step in (0.01, -0.02):
                weight[place] += step
                loss.append(language.gradients(net, text, label)[0])
            weight[place] += 0.01
            assert abs((loss[0] - loss[1]) / 0.02 - gradient[place]) < 0.01 * abs(gradient[place]) + 1e-3


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.identify_languages(docs, F.col("doc_id") % 3 != 1).join(docs, "doc_id").where("doc_id % 3 = 1 and lang is not null and text is not null")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !", "en"), (5, "", None), (None, "the und", None), (6, "the " * 40_000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify_languages(docs, F.lit(True)).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {3, 4, 5}
    assert {r.lang_pred for r in language.identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_copies_and_frequent_labels_leave_places_for_others(spark):
    english = [(f"the cat and the dog saw {i} birds with the man", "en") for i in range(300)]
    german = [(f"der Hund und die Katze sahen {i} Vögel mit dem Mann", "de") for i in range(5)]
    texts = spark.createDataFrame(english + german, "text string, lang string")
    first = texts.where("lang = 'en'").orderBy(F.xxhash64("text")).first()
    docs = texts.unionByName(spark.createDataFrame([first] * 500, texts.schema)).withColumn("doc_id", F.monotonically_increasing_id())
    found = language.identify_languages(docs, F.lit(True), sample=20).join(docs, "doc_id")
    assert found.where("lang_pred <> lang").count() == 0
