import random

from vitalframe.llm.winnowing import GRAM_CHARS, WINDOW_GRAMS, compare_with_edited_text, fingerprint_documents, winnow

SCHEMA = "doc_id long, text string, follows int"


def test_texts_with_a_long_enough_copy_share_a_hash():
    rng = random.Random(4)
    for _ in range(200):
        shared = "".join(rng.choices("abcé", k=GRAM_CHARS + WINDOW_GRAMS - 1))
        a, b = ("".join(rng.choices("xyz", k=rng.randint(0, 40))) + shared + "".join(rng.choices("uvw", k=rng.randint(0, 40))) for _ in "ab")
        assert set(winnow(a)[0].tolist()) & set(winnow(b)[0].tolist())


def test_rightmost_of_equal_hashes_is_chosen():
    hashes, places = winnow("a" * 60)
    assert len(set(hashes.tolist())) == 1 and places.tolist() == list(range(WINDOW_GRAMS - 1, 60 - GRAM_CHARS + 1))
    assert [len(winnow(t)[0]) for t in (None, "", "a", "short")] == [0, 0, 1, 1]


def test_every_document_meets_the_next_one(spark):
    rng = random.Random(8)
    rows = [(i * 7 % 101, "".join(rng.choices("ab é😀", k=rng.randint(0, 90))), 1) for i in range(101)]
    rows[5] = (rows[5][0], None, None)
    found = {r["doc_id"]: r for r in compare_with_edited_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    from hashlib import sha256

    texts = {i: t or "" for i, t, _ in rows}
    for i, text in texts.items():
        follows = texts[i - 1 if i else 100]
        cut = len(text) // 3
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == sha256((text[: len(text) - cut] + follows[:cut]).encode()).hexdigest()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "no id", 1), (2, "same", 1), (2, "same", 1), (3, None, None)], SCHEMA)
    assert sorted(str(r["doc_id"]) for r in compare_with_edited_text(docs).collect()) == ["2", "2", "3", "None"]
    assert [r["near_next"] for r in compare_with_edited_text(docs.where("doc_id = 3")).collect()] == [1.0]
    assert compare_with_edited_text(docs.limit(0)).count() == 0
    assert sorted(len(r["hashes"]) for r in fingerprint_documents(docs).collect()) == [0, 1, 1, 1]
