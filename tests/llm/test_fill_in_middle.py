import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalframe.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, form string, one string, output int"


def _units(text):
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)


@settings(max_examples=200, deadline=None)
@given(text=st.text(alphabet="aZé日😀 \n.", max_size=40), repeat=st.sampled_from([1, 90, 400]))
def test_tree_finds_every_boundary(text, repeat):
    text *= repeat
    counts, units = fim.TextCounts(np.frombuffer(text.encode(), np.uint8)), _units(text)
    assert counts.total == len(units)
    for cut in {0, 1, len(units) // 3, len(units) // 2, len(units) - 1, len(units)} & set(range(len(units) + 1)):
        before = "".join(units[:cut])
        assert counts.end_of(cut) == (len(before.encode()), len(before))


def test_forms_cuts_and_restored_texts(spark):
    texts = [None, "", "one", "Holds <S> itself", "two  words.", "two  words.", "Ünï 日本 😀 text " * 9000, "a" * 300_000, "<P", "S>"] + [f"made up text {i}, of some words" for i in range(300)]
    docs = spark.createDataFrame([(i if i else None, t, "old", "x", 1) for i, t in enumerate(texts)], SCHEMA)
    moved = fim.fill_in_middle(docs).withColumn("restored", fim.original_text(F.col("output"), F.col("form")))
    forms = set()
    for row in moved.collect():
        text = texts[row.doc_id or 0] or ""
        digits = hashlib.sha256(f"1:{row.doc_id or ''}".encode()).hexdigest()
        draws, units = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)], _units(text)
        first, second = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
        if not text or "<S>" in text or draws[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif draws[3] % 100 < 20:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(units), *want)
        assert row.restored == text
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"} and moved.count() == len(texts)


def test_other_shares_and_markers(spark):
    markers = fim.Markers("[pre]", "[suf]", "[mid]")
    docs = spark.range(50).selectExpr("id doc_id", "concat('<P> text ', id) text")
    moved = fim.fill_in_middle(docs, seed=7, moved_percent=100, suffix_first_percent=100, markers=markers)
    rows = moved.withColumn("restored", fim.original_text(F.col("output"), F.col("form"), markers)).collect()
    assert {r.form for r in rows} == {"spm"} and all(r.restored == f"<P> text {r.doc_id}" for r in rows)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
