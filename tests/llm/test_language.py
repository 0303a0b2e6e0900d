import random
from itertools import product

import numpy as np

from vitalframe.llm.language import forward_backward, label_languages, label_words, learn_languages

SCHEMA = "doc_id long, text string, lang string, score int"


def _text(rng, letters, count=30):
    """Made-up words of a made-up language."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count))


def test_forward_backward_sums_over_all_paths():
    rng = np.random.default_rng(1)
    scores, row, moves = rng.normal(size=(9, 3)), np.array([0, 0, 0, 0, 2, 2, 2, 2, 2]), np.exp(rng.normal(size=(3, 3)))
    likely, _ = forward_backward(scores, row, moves)
    for text in (0, 2):
        at = np.flatnonzero(row == text)
        want = np.zeros((len(at), 3))
        for path in product(range(3), repeat=len(at)):
            weight = np.exp(scores[at, path].sum()) * (np.ones(3) / 3 @ moves)[path[0]]
            weight *= np.prod([moves[a, b] for a, b in zip(path, path[1:], strict=False)])
            want[np.arange(len(at)), path] += weight
        assert np.allclose(likely[at], want / want.sum(axis=1, keepdims=True))


def test_long_texts_have_the_same_result_in_blocks():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(400, 2)), np.array([[3.0, 1.0], [1.0, 2.0]])
    likely, _ = forward_backward(scores, np.zeros(400, dtype=int), moves)
    before, ahead = np.ones((401, 2)) / 2, np.ones((401, 2))
    for i in range(400):
        before[i + 1] = (before[i] @ moves) * np.exp(scores[i])
        before[i + 1] /= before[i + 1].sum()
    for i in range(399, 0, -1):
        ahead[i] = moves @ (np.exp(scores[i]) * ahead[i + 1])
        ahead[i] /= ahead[i].sum()
    want = before[1:] * ahead[1:]
    assert np.allclose(likely, want / want.sum(axis=1, keepdims=True))


def test_words_of_mixed_texts_are_labelled(spark):
    rng = random.Random(8)
    rows = [(i, _text(rng, "abcdef" if i % 2 else "uvwxyé"), "odd" if i % 2 else "even", 1) for i in range(80)]
    parts = [_text(rng, "uvwxyé", 12), _text(rng, "abcdef", 15), _text(rng, "uvwxyé", 9)]
    text = "«" + ", ".join(parts) + "»"
    docs = spark.createDataFrame([(1, "12", None, 1), (2, None, None, 1), (3, text, None, 1)], SCHEMA)
    found = sorted(label_words(docs, learn_languages(spark.createDataFrame(rows, SCHEMA))).collect(), key=lambda r: r["start_char"])
    assert [(r["doc_id"], r["lang"]) for r in found] == [(3, "even"), (3, "odd"), (3, "even")]
    assert [text[r["start_char"] : r["end_char"]].strip("«»") for r in found] == parts


def test_held_out_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, "abcdef" if i % 2 else "defghé"), "odd" if i % 2 else "even", 1) for i in range(120)]
    docs = spark.createDataFrame([*rows, (200, None, "odd", 1), (201, "12 !", None, None), (None, _text(rng, "ghé"), None, 1), (202, _text(rng, "abc"), None, 1), (202, _text(rng, "abc"), None, 1)], SCHEMA)
    found = label_languages(docs, docs.where("doc_id < 80 or doc_id = 200")).collect()
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found}
    assert len(found) == 125 and got[200] == got[201] == ("und", 0.0)
    assert got[None][0] == "even" and got[202][0] == "odd"
    assert all(got[i][0] == ("odd" if i % 2 else "even") for i in range(80, 120))
    assert {r["lang_pred"] for r in label_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert label_languages(docs.limit(0), docs).count() == 0
