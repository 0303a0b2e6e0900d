import datetime as dt

import pytest

from vitalframe.plans import metrics as M
from vitalframe.plans import profiles as P

COLS = "doc_path string, collection string, update_time timestamp, doc string"
T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _docs(spark, rows):
    return spark.createDataFrame(rows, COLS)


def _codes(df):
    return {(r.doc_path, r.code) for r in df.collect()}


def test_profiles_and_scores(spark):
    # Made-up user documents and metric events.
    rows = [
        ("users/u1", "users", T0, '{"profile":{"age":"30","sex":" female ","height_cm":170,"weight_kg":60}}'),
        ("users/u2", "users", T0, '{"profile":{"age":250,"sex":"M","height_cm":180}}'),
        ("users/u3", "users", T0, '{"displayName":"x"}'),
        ("users/u1/metric_events/a", "metric_events", T0,
         '{"ts":"2026-03-01T08:00:00Z","day":"2026-03-01","metric":"speed","source":"wearable","score":40,'
         '"confidence":0.5,"payload":{"sprint_100m_sec":15.5,"note":"x"}}'),
        ("users/u1/metric_events/b", "metric_events", T0,
         '{"ts":"2026-03-04T08:00:00Z","day":"2026-03-04","metric":"speed","source":"manual","score":99.96,'
         '"payload":{"sprint_100m_sec":14}}'),
        ("users/u1/metric_events/c", "metric_events", T0,
         '{"ts":"2026-03-05T08:00:00Z","day":"2026-03-05","metric":"speed","source":"manual","score":"80"}'),
    ]
    docs = _docs(spark, rows)
    prof = {r.user_id: r for r in P.user_profiles(docs).collect()}
    assert prof["u1"].bmr == 1352.0  # 1351.5 rounded half to even
    assert (prof["u1"].age_bucket, prof["u1"].sex_encoded) == ("30-39", None)
    assert (prof["u2"].age_bucket, prof["u2"].age_bucket_enc, prof["u2"].sex_encoded, prof["u2"].bmr) == (
        "unknown", -1, 1.0, None)
    assert prof["u3"].age is None
    usable = M.usable_events(docs)
    cur = M.current_scores(usable).collect()[0]
    assert (cur.score, cur.level, cur.sources, cur.components) == (100.0, 9, ["manual", "wearable"],
                                                                     {"sprint_100m_sec": 14.0})
    ch = {r.doc_path: r for r in M.score_changes(usable).collect()}
    assert ch["users/u1/metric_events/a"].change_from_previous is None
    assert ch["users/u1/metric_events/b"].days_since_previous == 3
    assert ch["users/u1/metric_events/b"].change_from_baseline == pytest.approx(60.0)
    roll = M.daily_metric_rollup(usable).collect()
    assert len(roll) == 2
