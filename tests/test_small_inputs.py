"""Made-up rows at the edges of what the inputs can hold."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vitalframe.functions.text import parse_double
from vitalframe.operators.sequence import number_within_groups
from vitalframe.operators.sessions import history_features
from vitalframe.plans import daily, energy, metrics
from vitalframe.session import ensure_checkpoint_dir

DOCS = "doc_path string, collection string, update_time timestamp, doc string"
NOW = dt.datetime(2026, 1, 9)


def _docs(spark, rows):
    return spark.createDataFrame([(path, collection, NOW, json.dumps(doc)) for path, collection, doc in rows], DOCS)


def test_absent_fields_are_type_errors(spark):
    docs = _docs(spark, [("users/u/sleep_logs/1", "sleep_logs", {"user_id": "u", "date": "2026-01-01"}),
                         ("users/u/sleep_logs/2", "sleep_logs", {"user_id": "u", "date": "2026-01-01", "sleepHours": None, "quality": 3})])
    found = {r.source: r.errors for r in daily.extract_type_check(docs).collect()}
    assert found == {"profiles": 0, "sleep_logs": 2, "quiz_attempts": 0, "all": 2}


def test_trend_needs_all_five_scores(spark):
    def trend(scores):
        rows = [("u", dt.datetime(2026, 1, 1 + i), s) for i, s in enumerate(scores)]
        sessions = spark.createDataFrame(rows, "user_id string, ts timestamp, score double")
        features = history_features(sessions, "user_id", "ts", "score", [("score", "score")])
        return {r._pos: r.score_trend_5 for r in features.select("_pos", "score_trend_5").collect()}

    assert trend([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]) == {6: 1.0, 7: 1.0}
    assert trend([1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0]) == {6: None, 7: None}


def test_zero_height_has_the_default_class(spark):
    columns = ["age", "sleep_hours", "sleep_satisfaction", "rolling_sleep_hours_7d", "bedtime_variability_7d", "avg_accuracy", "int_score", "rolling_int_7d", "bmr"]
    row = spark.range(1).select(F.lit("u").alias("user_id"), F.lit("2026-01-01").alias("date"), F.lit("male").alias("sex"), F.lit(0.0).alias("height"),
                                F.lit(70.0).alias("weight"), F.lit(2).alias("attempts_count"), *[F.lit(0.5).alias(c) for c in columns])
    assert [r.bmi_numeric for r in energy.daily_energy_table(row).collect()] == [1.0]


def test_number_literals_of_sql_are_no_numbers(spark):
    texts = ["1.5", "1.5d", "2F", " 3e2 ", "nan", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_double(F.col("t")).alias("v")).collect()
    assert [r.v for r in rows] == [1.5, None, None, 300.0, None, None, None]


def test_sleep_from_clock_times(spark):
    logs = [("a", "2026-01-01", "23:30", "07:00"), ("b", "2026-01-02", "00:30", "07:00"), ("c", "2026-01-02", "13:00", "14:30"),
            ("d", "2026-01-02", "13:00", "14:30"), ("e", "2026-01-05", "08:00", "08:00"), ("f", "2026-02-30", "23:00", "07:00"), ("g", "2026-01-07", "11:00 PM", "07:00"), ("h", "2026-01-07", None, "99:99")]
    docs = _docs(spark, [(f"users/u/sleep_logs/{i}", "sleep_logs", {"date": d, "bedTime": b, "wakeTime": w}) for i, d, b, w in logs])
    found = {str(r.date): (r.sleep_hours, r.sleeps) for r in daily.sleep_clock_hours(docs).collect()}
    assert found == {"2026-01-02": (7.5 + 6.5 + 1.5, 3), "2026-01-05": (0.0, 1)}


def test_leaderboard_skips_places_after_ties(spark):
    shares = {"a": True, "b": True, "c": True, "d": False, "e": "true", "f": None}
    docs = _docs(spark, [(f"users/{u}", "users", {"displayName": u.upper() if u != "b" else 5, "privacy": {"shareLeaderboard": s}}) for u, s in shares.items()] + [("users/g", "users", {})])
    scores = spark.createDataFrame([("speed", u, s) for u, s in zip("abcdefg", [5.0, 9.0, 9.0, 10.0, 10.0, 10.0, 10.0], strict=True)] + [("stamina", "a", 1.0)], "metric string, user_id string, score double")
    found = {tuple(r) for r in metrics.metric_leaderboard(docs, scores).collect()}
    assert found == {("speed", "b", None, 9.0, 1, 3), ("speed", "c", "C", 9.0, 1, 3), ("speed", "a", "A", 5.0, 3, 3), ("stamina", "a", "A", 1.0, 1, 1)}


def test_positions_match_a_window_for_one_heavy_key(spark):
    rows = spark.range(3000).selectExpr("if(id % 10 < 8, 1, id % 10) k", "hash(id) v", "id")
    found = number_within_groups(rows, ["k"], ["v", "id"]).collect()
    want = {}
    for r in sorted(found, key=lambda r: (r.k, r.v, r.id)):
        want[r.k] = want.get(r.k, 0) + 1
        assert r.position == want[r.k]
    assert len(found) == 3000


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        """Stands for a session on a cluster without a checkpoint folder."""

        class conf:
            @staticmethod
            def get(name, default=None):
                return default

        class sparkContext:
            master = "spark://host:7077"

            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(RuntimeError, match="checkpoint"):
        ensure_checkpoint_dir(Cluster())
