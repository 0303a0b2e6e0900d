import random

import numpy as np

from vitalframe.llm.components import connected_components
from vitalframe.llm.simhash import keep_one_of_each_group, link_fingerprints, near_duplicate_groups, simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def _groups(values, links):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {v: find(v) for v in values}


def test_links_join_every_pair_within_four_bits(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values):  # invented neighbours of one to six bits
        for _ in range(3):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    close = [(a, b) for a in values for b in values if a < b and np.bitwise_count(np.uint64((a ^ b) & (2**64 - 1))) <= 4]
    found = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert {tuple(sorted(r)) for r in found} <= set(close)
    assert _groups(values, found) == _groups(values, close)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(1000, i) for i in range(100, 160)]
    odd = [(7, 7), (None, 3), (2001, 2000), (2000, 2001)]
    rows = connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()
    labels = {r["node"]: r["label"] for r in rows}
    assert len(rows) == len(labels) and all(labels[i] == 0 for i in range(41))
    assert all(labels[i] == 100 for i in [*range(100, 160), 1000]) and labels[2001] == 2000


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "x"), (3, text.upper().replace(" ", "\n\t"), None), (9, None, "x"), (8, " \n", "x"), (None, text, "y"),
            (12, "another text with no likeness at all to the rest of them", "z"), (12, "another text with no likeness at all to the rest of them", "z")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(near_duplicate_groups(docs).collect(), key=str)
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (12, 12)}
    assert simhash(None) == simhash("  ") == 0 and simhash("a b") == simhash("A  b ")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [3, 8, 12]


def test_rows_with_the_same_id_are_judged_by_their_texts(spark):
    """Made-up words; the second text of document 7 is a copy and the first is not."""
    texts = [" ".join(f"{name}{i * i}" for i in range(300)) for name in ("rain", "snow", "wind")]
    rows = [(1, texts[0], "x"), (1, texts[0], "x"), (7, texts[1], "x"), (7, texts[0], "x"), (None, texts[2], "x"), (None, texts[2], "x")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, texts[2]), (1, texts[0]), (7, texts[1])]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(docs).count() == 0 and keep_one_of_each_group(docs).count() == 0


def test_tables_are_merged_and_not_sent_through_the_driver(spark, capsys):
    docs = spark.createDataFrame([(i, f"made up text number {i % 20}", None) for i in range(60)], SCHEMA)
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    prints = spark.createDataFrame([(i,) for i in range(40)], "fingerprint long")
    for found in (near_duplicate_groups(docs), keep_one_of_each_group(docs), connected_components(links), link_fingerprints(prints)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
