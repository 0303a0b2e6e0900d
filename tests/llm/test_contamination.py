import random

from vitalframe.llm.contamination import find_benchmark_passages, remove_contaminated

SCHEMA = "doc_id long, text string, n_words string"
ITEMS = "item_id string, text string"


def _brute_force(text, items, window=10):
    words = (text or "").lower().split()
    hit, found, longest = set(), set(), 0
    for name, item in items:
        item = item.lower().split()
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(name)
                    n = size
                    while i + n < len(item) and j + n < len(words) and item[i + n] == words[j + n]:
                        n += 1
                    longest = max(longest, n)
    return len(words), len(hit), longest, sorted(found)


def test_same_as_brute_force_in_one_or_several_blocks(spark):
    rng = random.Random(9)

    def text(count):
        return " ".join(rng.choices(["one", "Two", "three"], k=count))

    items = [(str(i), text(rng.choice([1, 4, 9, 10, 12, 30]))) for i in range(2, 14)]
    items = [(i, t) for i, t in items if len(t.split()) > 5]
    docs = [(i, text(rng.choice([0, 3, 9, 10, 40, 90])) + (" " + rng.choice(items)[1] if i % 3 == 0 else ""), "x") for i in range(40)]
    for block_bytes in (1 << 20, 200):
        found = find_benchmark_passages(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, ITEMS), block_bytes=block_bytes).collect()
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["longest_match"], r["items"]) for r in found}
        assert got == {i: _brute_force(t, items) for i, t, _ in docs}
        texts, tests = {i: t.lower().split() for i, t, _ in docs}, {i: t.lower().split() for i, t in items}
        for r in found:
            assert max((m["words"] for m in r["matches"]), default=0) == r["longest_match"]
            for m in r["matches"]:
                assert texts[r["doc_id"]][m["start_word"] :][: m["words"]] == tests[m["item_id"]][m["item_word"] :][: m["words"]]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "a short item", "x"), (3, "a short item", "x"), (None, "A SHORT item, too", "x"), (4, "a short walk", "y")], SCHEMA)
    items = spark.createDataFrame([("7", "A short item!"), ("7", "A short item!"), (None, "a"), ("8", None), ("9", " .")], ITEMS)
    found = find_benchmark_passages(docs, items).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in found) == [
        ("1", 0, 0, []), ("2", 0, 0, []), ("3", 3, 3, ["7"]), ("3", 3, 3, ["7"]), ("4", 3, 0, []), ("None", 4, 3, ["7"])
    ]
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted((r["doc_id"], r["n_words"]) for r in kept.collect()) == [(1, "x"), (2, None), (4, "y")]
    assert remove_contaminated(docs, items.limit(0)).count() == 6 and remove_contaminated(docs.limit(0), items).count() == 0


def test_very_repetitive_texts_take_no_longer(spark):
    # Made-up spam: every window of the document is every window of the items.
    docs = spark.createDataFrame([(1, "spam " * 100_000, "x"), (2, "some " + "spam " * 40, "x")], SCHEMA)
    items = spark.createDataFrame([("a", "spam " * 1000), ("b", "spam " * 999 + "ham"), ("c", "spam " * 9)], ITEMS)
    found = {r["doc_id"]: r for r in find_benchmark_passages(docs, items).collect()}
    assert [(found[i]["n_hit"], found[i]["longest_match"], found[i]["items"]) for i in (1, 2)] == [(100_000, 1000, ["a", "b", "c"]), (40, 40, ["a", "b", "c"])]
    assert [tuple(m) for m in found[1]["matches"]] == [(0, 1000, 0, "a")]
