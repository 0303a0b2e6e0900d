import random

import numpy as np

from vitalframe.llm.toxicity import keep_ordinary, learn_toxicity, look_up, ratio_table, score_toxicity

SCHEMA = "doc_id long, text string, score string"


def _corpus(count):
    """Made-up texts; the odd ones hold words that stand for insults."""
    rng = random.Random(3)
    plain = ["".join(rng.choices("aeiournstl", k=6)) for _ in range(300)]
    rude = ["zwackig", "quoxhead", "jubblek", "vyxwort"]
    rows = []
    for i in range(count):
        words = rng.choices(plain, k=40)
        if i % 2:
            words[5:5] = rng.choices(rude, k=3)
        rows.append((i, " ".join(words), "x"))
    return rows


def test_held_out_texts_are_told_apart(spark):
    docs = spark.createDataFrame(_corpus(400), SCHEMA)
    labels = docs.selectExpr("doc_id", "doc_id % 2 toxic").where("doc_id < 300")
    scored = score_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, labels)).where("doc_id >= 300").collect()
    assert sum((r["score"] >= 0.5) == r["doc_id"] % 2 for r in scored) >= 98


def test_every_expression_has_its_own_ratio(spark):
    table = ratio_table(spark.range(0, 60_000, 2).selectExpr("id * 65537 expression", "double(id) ratio"))
    found = look_up(table, np.arange(60_000, dtype=np.uint64) * np.uint64(65537))
    assert (found[::2] == np.arange(0, 60_000, 2)).all() and np.isnan(found[1::2]).all()


def test_odd_rows(spark):
    rows = [*_corpus(200), (None, "silent rain", None), (900, None, "x"), (901, "", "x"), (902, "12 34", "x"), (0, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, None if i % 10 == 0 else i % 2) for i in [*range(150), 900, 900, 5000]], "doc_id long, toxic int")
    kept = keep_ordinary(docs, labels)
    assert kept.columns == docs.columns
    found = [r["doc_id"] for r in kept.collect()]
    assert {None, 900, 901, 902} <= set(found) and sum(i is not None and i < 200 and i % 2 for i in found) <= 3


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame(_corpus(10), SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = score_toxicity(docs.drop("score"), learn_toxicity(docs, labels)).collect()
    assert [r["score"] for r in scored] == [0.5] * 10
    assert keep_ordinary(docs.limit(0), labels).count() == 0
