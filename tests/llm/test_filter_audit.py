from itertools import permutations

import pytest

from tests.oracle import assert_same
from vitalframe.llm.filter_audit import audit_filter_orders, audit_text_filters, audit_text_filters_at, count_failures, removal_intervals
from vitalframe.llm.filter_audit_sql import TEXT_FILTER_AUDIT_SQL

DOCS = "doc_id long, source string, text string, failed string, rank int"
LABELS = "doc_id long, quality int, toxic int, part string"


def test_intervals_cover_the_orders_that_remove_a_set_at_each_step():
    orders = list(permutations(range(4)))
    found = {}
    for failed, step, start, end in removal_intervals(4):
        for rank in range(start, end):
            assert (failed, rank) not in found
            found[failed, rank] = step
    for failed in range(1, 16):
        for rank, order in enumerate(orders):
            assert found[failed, rank] == next(i for i, f in enumerate(order, 1) if failed >> f & 1)


def test_audit_matches_filters_applied_one_by_one(spark, small_dir):
    assert_same(audit_text_filters_at(spark, small_dir), TEXT_FILTER_AUDIT_SQL, small_dir, ["documents", "labels"])


def test_odd_rows(spark):
    plain = " ".join(f"w{i}" for i in range(60))  # passes all filters but the last
    rows = [(1, "a", plain), (2, "a", plain), (2, "b", plain), (None, None, plain), (3, "a", None), (4, "", ""), (5, "b", "A" * 200_000 + " #"), (None, "b", "é"), (None, "b", "é")]
    labels = [(2, 1, None, "x"), (2, 0, 1, "x"), (9, 1, 1, "x"), (None, 1, 1, "x")]
    docs = spark.createDataFrame([(*row, "old", 7) for row in rows], DOCS)
    counts = {(r.part, r.failed): (r.documents, r.good, r.toxic) for r in count_failures(docs, spark.createDataFrame(labels, LABELS)).collect() if r.documents}
    assert counts == {("a", 0): (1, 0, 0), ("a", 16): (1, 1, 1), ("b", 16): (1, 1, 1), ("", 16): (1, 0, 0), ("a", 1): (1, 0, 0), ("", 17): (1, 0, 0), ("b", 13): (1, 0, 0), ("b", 1): (2, 0, 0)}
    audited = audit_text_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert len(audited) == 3 * 600
    row = next(r for r in audited if (r.part, r.filter_order, r.step) == ("a", "EDCBA", 1))
    assert (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.toxic_lost, row.shapley) == (2, 1, 0, 1, 1, 1, 120)


@pytest.mark.parametrize("labelled", [True, False])
def test_empty_tables(spark, labelled):
    docs = spark.createDataFrame([] if labelled else [(1, "a", "text", "x", 1)], DOCS)
    labels = spark.createDataFrame([(1, 1, 1, "x")] if labelled else [], LABELS)
    assert audit_text_filters(docs, labels).count() == (0 if labelled else 600)


def test_other_filters(spark):
    counts = spark.createDataFrame([("p", 3, 5, 2, 1), ("p", 1, 1, 0, 0), ("p", 0, 4, 4, 0), ("p", 1, 1, 0, 0)], "part string, failed int, documents long, good long, toxic long")
    found = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in audit_filter_orders(counts, "XY").collect()}
    assert found == {("XY", 1): (4, 7, 0, 2, 2, 1, 9), ("XY", 2): (4, 0, 5, 0, 0, 0, 5), ("YX", 1): (6, 5, 0, 0, 2, 1, 5), ("YX", 2): (4, 2, 5, 2, 0, 0, 9)}
