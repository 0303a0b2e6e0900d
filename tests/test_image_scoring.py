import os

from vitalframe.plans import image_scoring as S


def _flaky_predictor():
    # Made-up model behaviour for the test: errors, odd confidences and empty replies.
    def predict(row):
        name = row["image_path"]
        if name.endswith("boom.jpg"):
            raise RuntimeError("model timed out")
        if name.endswith("odd.jpg"):
            return {"predicted_food": 42, "confidence": "high"}
        if name.endswith("empty.jpg"):
            return None
        if name.endswith("nan.jpg"):
            return {"predicted_food": "x", "confidence": float("nan"), "notes": None}
        return {"predicted_food": row["label"].upper(), "confidence": 0.5, "notes": "ok"}

    return predict


def test_scoring_matches_a_plain_loop(spark):
    rows = [(f"img/{n}.jpg", lbl) for n, lbl in
            [("a", "pizza"), ("boom", "ramen"), ("odd", "sushi"), ("empty", "tacos"), ("nan", "pho"), ("b", "pizza")]]
    rows = rows * 3 + [(f"img/more{i}.jpg", "waffles") for i in range(40)]
    df = spark.createDataFrame(rows, "image_path string, label string")
    got = sorted(tuple(r) for r in S.score_images(df, _flaky_predictor, partitions=5, threads=3).collect())
    predict = _flaky_predictor()
    want = sorted(tuple(S.score_one(predict, {"image_path": p, "label": lbl}).values()) for p, lbl in rows)
    assert got == want
    by_path = {r[0]: r for r in got}
    assert by_path["img/boom.jpg"][2:] == (None, None, "error: model timed out")
    assert by_path["img/odd.jpg"][2:] == ("42", None, "")
    assert by_path["img/empty.jpg"][2:] == (None, None, "")
    assert by_path["img/nan.jpg"][3] is None
