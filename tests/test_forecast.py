import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalframe.operators.sessions import history_features, with_earlier_sessions
from vitalframe.plans import forecast as FC


def _brute_target(times, scores, i, h):
    best, gap_best = None, math.inf
    for t, s in zip(times, scores):
        g = abs(math.floor((t - times[i]).total_seconds() / 86400) - h)
        if g <= 2 and g < gap_best:
            best, gap_best = s, g
    return best


def test_history_matches_loop(spark):
    # Made-up sessions: irregular gaps, two sessions on one day, a null score.
    rnd = random.Random(7)
    rows, t = [], dt.datetime(2026, 1, 1, 8)
    # The first user trains often, the third so rarely that whole months are empty.
    gaps = {"a": [5, 20, 30, 50], "b": [5, 100, 200], "c": [24, 300, 900, 2500]}
    for u in gaps:
        for i in range(30 if u != "a" else 200):
            t = t + dt.timedelta(hours=rnd.choice(gaps[u]))
            rows.append((u, t, None if i == 9 else float(rnd.randint(0, 100))))
    df = spark.createDataFrame(rows, "user_id string, ts timestamp_ntz, score double")
    got = {(r.user_id, r.ts): r for r in history_features(df, "user_id", "ts", "score", [("score", "score")]).collect()}
    for u in gaps:
        mine = sorted((r for r in rows if r[0] == u), key=lambda r: r[1])
        times, scores = [r[1] for r in mine], [r[2] for r in mine]
        for i in range(5, len(mine)):
            g = got[(u, times[i])]
            assert [g[f"score_lag_{k}"] for k in range(1, 6)] == scores[i - 5 : i][::-1]
            assert g.days_ago_lag_5 == math.floor((times[i] - times[i - 5]).total_seconds() / 86400)
            assert g.workout_count_7d == sum(1 for x in times[:i] if (times[i] - x).days <= 7)
            assert g.workout_count_14d == sum(1 for x in times[:i] if (times[i] - x).days <= 14)
            for h in (1, 3, 7, 14):
                assert getattr(g, f"target_d{h}") == _brute_target(times, scores, i, h), (u, i, h)
        assert len([k for k in got if k[0] == u]) == len(mine) - 5


def test_a_heavy_user_is_spread_over_windows(spark):
    # Made-up sessions: one user holds nearly all, one every hour for a year, with ties.
    sessions = spark.range(9000).selectExpr("if(id % 50 = 0, id % 5, 9) user_id", "timestamp_seconds((id div 2) * 7200)::timestamp_ntz ts", "double(id % 17) score", "id tie")
    found = history_features(sessions, "user_id", "ts", "score", [("score", "score")], tie="tie")
    window = "OVER (PARTITION BY user_id ORDER BY ts, tie)"
    want = sessions.selectExpr("tie", f"row_number() {window} pos", f"lag(score, 1) {window} l1", f"lag(score, 5) {window} l5").filter("pos > 5")
    both = found.join(want, "tie")
    assert both.count() == want.count() == found.count()
    assert both.filter("_pos <> pos or not score_lag_1 <=> l1 or not score_lag_5 <=> l5").count() == 0
    sizes = [r["count"] for r in with_earlier_sessions(sessions.selectExpr("*", "unix_seconds(ts::timestamp) _ts_s", "tie _tie"), "user_id", 5).groupBy("user_id", "_window").count().collect()]
    assert max(sizes) < 1200


def test_many_sessions_in_one_day(spark):
    # Made-up sessions: one user has 3000 within a day, three at a time, and a few on later days.
    days = [0] * 3000 + [1, 2, 4, 8, 13, 16]
    rows = [("u", dt.datetime(2026, 1, 1 + d) + dt.timedelta(seconds=i // 3 * 60), float(i), i) for i, d in enumerate(days)]
    sessions = spark.createDataFrame(rows, "user_id string, ts timestamp_ntz, score double, tie long")
    windows = with_earlier_sessions(sessions.selectExpr("*", "unix_seconds(ts::timestamp) _ts_s", "tie _tie"), "user_id", 5)
    assert max(r["count"] for r in windows.groupBy("user_id", "_window").count().collect()) < 1200
    got = {r.tie: r for r in history_features(sessions, "user_id", "ts", "score", [("score", "score")], tie="tie").collect()}
    assert len(got) == len(rows) - 5
    times, scores = [r[1] for r in rows], [r[2] for r in rows]
    for i in [5, 6, 7, 1500, 2998, 2999, *range(3000, 3006)]:
        assert got[i].workout_count_7d == sum((times[i] - t).days <= 7 for t in times[:i])
        assert [got[i][f"target_d{h}"] for h in (1, 3, 7, 14)] == [_brute_target(times, scores, i, h) for h in (1, 3, 7, 14)]


def test_strength_errors_of_a_user_with_many_sessions(spark):
    # Made-up sessions, one a minute for 20 days: the score is the number of the day, so a target is as far off as its horizon.
    sessions = spark.range(20 * 1440).selectExpr("0L user_id", "timestamp_seconds(id * 60)::timestamp_ntz date", "double(id div 1440) strength_score",
                                                 "1d max_1rm", "1d avg_1rm", "1d total_1rm_volume")
    found = FC.strength_naive_forecast_metrics(FC.strength_features(sessions)).orderBy("horizon").collect()
    # Only the last days lack sessions at the longer horizons and take the nearest.
    assert [(r.horizon, r.mae) for r in found[:3]] == [(1, 1.0), (3, 3.0), (7, 7.0)]
    assert found[3].n == found[0].n > 1000 and 12 <= found[3].mae < 14 and found[0].passed


def test_ridge_matches_numpy(spark):
    # Made-up training matrix with a constant and an empty feature.
    rnd = np.random.default_rng(3)
    n = 60
    x = rnd.normal(size=(n, 3))
    rows = []
    for i in range(n):
        tgt = [float(x[i] @ [1.0, -2.0, 0.5] + h + rnd.normal()) for h in (1, 3, 7, 14)]
        rows.append(("u", dt.datetime(2026, 1, 1) + dt.timedelta(days=i), "train" if i < 45 else "test",
                     *map(float, x[i]), 5.0, None, *tgt))
    cols = "user_id string, ref_date timestamp_ntz, part string, f1 double, f2 double, f3 double, f4 double, " \
        "f5 double, target_d1 double, target_d3 double, target_d7 double, target_d14 double"
    matrix = spark.createDataFrame(rows, cols)
    got = {(r.ref_date, r.horizon): r.prediction for r in FC.forecast_ridge_predictions(matrix).collect()}
    train = x[:45]
    mu, sd = train.mean(axis=0), train.std(axis=0)
    z = (train - mu) / sd
    zc = z - z.mean(axis=0)
    for k, h in enumerate((1, 3, 7, 14)):
        y = np.array([r[8 + k] for r in rows[:45]])
        b = np.linalg.solve(zc.T @ zc + np.eye(3), zc.T @ (y - y.mean()))
        c = y.mean() - z.mean(axis=0) @ b
        for i in range(45, n):
            want = c + ((x[i] - mu) / sd) @ b
            assert got[(rows[i][1], h)] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_explain_sample_is_stable(spark):
    df = spark.range(0, 3000).select(F.lit("u").alias("user_id"),
                                     F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("ref_date"),
                                     F.col("id").cast("double").alias("ref_score"))
    a = {tuple(r) for r in FC.explain_sample(df).collect()}
    b = {tuple(r) for r in FC.explain_sample(df.repartition(7)).collect()}
    assert len(a) == 1000 and a == b
