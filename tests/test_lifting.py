import pytest

from tests.oracle import assert_same
from vitalframe.plans import lifting as L
from vitalframe.plans import lifting_sql as Q
from vitalframe.session import read_table


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_table(spark, small_dir, "lifting_sets")


def _clean(raw):
    return L.clean_sets(L.tagged_sets(raw))


@pytest.mark.parametrize(
    "fn,sql",
    [
        (L.lifting_clean, Q.LIFTING_CLEAN_SQL),
        (L.lifting_quarantine, Q.LIFTING_QUARANTINE_SQL),
        (L.lifting_cleaning_summary, Q.LIFTING_CLEANING_SUMMARY_SQL),
        (lambda r: L.strength_sessions(_clean(r)), Q.STRENGTH_SESSIONS_SQL),
        (lambda r: L.exercise_volume(_clean(r)), Q.EXERCISE_VOLUME_SQL),
        (lambda r: L.weekday_counts(_clean(r)), Q.WEEKDAY_COUNTS_SQL),
    ],
)
def test_matches_sql(raw, small_dir, fn, sql):
    assert_same(fn(raw), sql, small_dir, ["lifting_sets"], digits=4)


def test_odd_rows(spark):
    # Made-up export rows covering date formats, padded numbers, repeats and each rule.
    cols = "source_file string, row_no bigint, user_id bigint, date string, workout_name string, " \
        "exercise_name string, set_order string, weight string, reps string, distance string, seconds string"
    rows = [
        ("a.csv", 1, 1, "2026-01-11 12:01:46", "A", "Squat", "1", " 100 ", "8.0", None, None),
        ("a.csv", 2, 1, " 2026-01-11 12:01:46\t", "A", "Squat", "1", "100", "8", None, None),
        ("a.csv", 3, 1, "25 Jan 2026 12:04", "A", "Bench", "2", "50", "10", None, "-10"),
        ("a.csv", 4, 1, "13/40/2026 10:00", " ", "Row", "0", "800", "300", "200000", None),
        ("a.csv", 5, None, "01/12/2026 07:38", "B", "Curl", "150", "abc", "8.5", None, None),
        ("a.csv", 6, None, "2026-02-27", "B", "Curl", "3", "12.5", "12", None, None),
    ]
    raw = spark.createDataFrame(rows, cols)
    clean = L.lifting_clean(raw).collect()
    assert [(r.exercise_name, r.reps, str(r.date)) for r in clean] == [
        ("Squat", 8, "2026-01-11 12:01:46"),
        ("Curl", 12, "2026-02-27 00:00:00"),
    ]
    q = {r.date_text: list(r.issue_codes) for r in L.lifting_quarantine(raw).collect()}
    assert q["25 Jan 2026 12:04"] == ["negative_seconds"]
    assert q["13/40/2026 10:00"] == [
        "invalid_or_missing_date", "missing_workout_name", "set_order_out_of_range",
        "weight_exceeds_max", "reps_exceeds_max", "distance_exceeds_max",
    ]
    assert q["01/12/2026 07:38"] == ["set_order_out_of_range"]
    s = L.lifting_cleaning_summary(raw).collect()[0]
    assert (s.raw_rows, s.duplicate_rows, s.clean_rows, s.rejected_rows, s.passed) == (6, 1, 2, 3, False)
    sessions = {r.user_id: r for r in L.strength_sessions(L.clean_sets(L.tagged_sets(raw))).collect()}
    assert sessions[0].max_1rm == pytest.approx(12.5 * 1.4)
    assert sessions[1].strength_score == pytest.approx(0.7 * 100 * (1 + 8 / 30) + 0.2 * 100 + 0.1)


def test_repeats_are_combined_only_after_sets_are_brought_together(spark, raw, monkeypatch, capsys):
    monkeypatch.setattr(L, "SETS_PER_PART", max(1, raw.count() // 20))
    once = L.drop_repeat_sets(L.coerce_sets(raw))
    once.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]
    assert once.rdd.getNumPartitions() >= 20
    assert once.agg({"copies": "sum"}).first()[0] == raw.count()
