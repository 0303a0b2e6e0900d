"""Whole jobs: what they write, and when they stop. All rows here are made up."""

import datetime as dt
import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from vitalframe.plans import dataset_runs, energy, forecast, users
from vitalframe.plans.cleaning_runs import GateFailed
from vitalframe.plans.daily import daily_joined_from
from vitalframe.session import read_table
from vitalframe.sources.models import newest_version, save_version

DOCS = "doc_path string, collection string, update_time timestamp, doc string"
NOW = dt.datetime(2026, 1, 9)


def _docs(spark, rows):
    return spark.createDataFrame([(path, path.split("/")[2] if path.count("/") > 1 else "users", time, json.dumps(doc)) for path, time, doc in rows], DOCS)


def test_saved_energy_model_has_medians_and_errors(spark, tmp_path, monkeypatch):
    assert energy.boosted().getFeatureSubsetStrategy() == "0.8" and energy.boosted().getMinInstancesPerNode() == 3
    few_rounds = energy.boosted().setMaxIter(3)
    monkeypatch.setattr(energy, "boosted", few_rounds.copy)
    survey = spark.range(60).selectExpr("string(id) user_id", *[f"double((id * {i + 3}) % 17) {c}" for i, c in enumerate(energy.FEATURES)])
    table = survey.withColumn("energy_score", F.col("sleep_satisfaction") * 5)
    split = table.selectExpr("user_id", "if(int(user_id) % 5 = 0, 'test', 'train') part")
    energy.energy_model_training(table, split, str(tmp_path), folds=2).collect()
    saved = spark.read.parquet(str(tmp_path / "versions")).first()
    assert {m.feature for m in saved.medians} == set(energy.FEATURES) and set(saved.metrics) == {"mae", "r2"}


def test_energy_scores_of_days_with_gaps(spark, small_dir, tmp_path):
    joined = daily_joined_from(read_table(spark, small_dir, "app_documents"))
    statement = "SELECT *, 3 * sleep_hours + attempts_count - 20 AS prediction FROM __THIS__"
    medians = dict.fromkeys(energy.FEATURES, 1.0) | {"sleep_hours": 7.0}
    save_version(spark, str(tmp_path), "linear", {"score": PipelineModel([SQLTransformer(statement=statement)])}, medians, {}, passed=True)
    scores = {(r.user_id, r.date): r.energy_score for r in energy.daily_energy_scores(joined, newest_version(spark, str(tmp_path))).collect()}
    rows = joined.collect()
    assert len(scores) == len(rows) and any(r.sleep_hours is None for r in rows)
    for r in rows:
        want = 3 * (7.0 if r.sleep_hours is None else r.sleep_hours) + (1.0 if r.attempts_count is None else r.attempts_count) - 20
        assert scores[r.user_id, r.date] == pytest.approx(min(100, max(0, want)))


def test_daily_job_needs_profiles(spark, small_dir, tmp_path):
    docs = read_table(spark, small_dir, "app_documents")
    found = {r.output: r.row_count for r in dataset_runs.daily_feature_run(docs, str(tmp_path / "run")).collect()}
    assert set(found) == {"sleep", "quiz", "daily", "profile", "anomalies", "slices"} and max(found["sleep"], found["quiz"]) <= found["daily"] <= found["sleep"] + found["quiz"]
    with pytest.raises(GateFailed):
        dataset_runs.daily_feature_run(docs.filter("collection <> 'users'"), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_users_who_left_are_removed_everywhere(spark, tmp_path):
    later = NOW + dt.timedelta(1)
    docs = _docs(spark, [("users/a", NOW, {"active": False}), ("users/b", NOW, {"active": False}), ("users/b", later, {"active": True}), ("users/A", NOW, {"active": "false"}),
                         ("users/c", NOW, {"active": None}), ("users/a/sleep_logs/1", NOW, {}), ("users/b/sleep_logs/1", NOW, {})])
    meals = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3)], "user_id string, meal_id long")
    workouts = spark.createDataFrame([("b", 1)], "user_id string, workout_id long")
    report = {r[0]: tuple(r)[1:] for r in users.deactivated_user_purge(docs, meals, workouts, str(tmp_path / "one")).collect()}
    assert report == {"app_documents": (5, 2, 1), "meals": (3, 2, 1), "workouts": (1, 0, 0)}
    written = spark.read.parquet(str(tmp_path / "one" / "meals"))
    assert sorted((r.user_id or "", r.meal_id) for r in written.collect()) == [("", 3), ("b", 2), ("b", 2)]
    chosen = spark.createDataFrame([("b",), ("b",), ("x",)], "user_id string")
    assert users.deactivated_user_purge(docs, meals, workouts, str(tmp_path / "two"), chosen).agg(F.sum("rows_removed")).first()[0] == 3 + 2 + 1


def test_retention_counts_weeks_from_the_first_monday(spark):
    docs = _docs(spark, [("users/a", NOW, {"createdAt": "2026-01-04T23:30:00-02:00"}), ("users/b", NOW, {"createdAt": "2026-01-11T10:00:00"}), ("users/c", NOW, {"createdAt": "yesterday"}),
                         ("users/b/flexibility_workouts/1", NOW, {"date": "01/19/2026"}), ("users/b/flexibility_workouts/2", NOW, {"date": "2026-01-04"}), ("users/z/sleep_logs/1", NOW, {"date": "2026-01-06"}),
                         ("users/a/sleep_logs/1", NOW, {"date": "2026-01-06"}), ("users/a/metric_events/1", NOW, {"day": "2026-01-20"})])
    meals = spark.createDataFrame([(1, "a", dt.datetime(2026, 1, 20), 1.0, 1.0, 1.0, 1.0)], "meal_id long, user_id string, datetime timestamp_ntz, calories double, protein_g double, carbs_g double, fat_g double")
    workouts = spark.createDataFrame([(1, "c", dt.datetime(2026, 1, 20), 1.0, 1.0, 1.0)], "workout_id long, user_id string, workout_datetime timestamp_ntz, duration_min double, calories_burned double, stamina_score double")
    found = {(str(r.cohort_week), r.week_no): (r.cohort_users, r.active_users, r.retention_pct) for r in users.user_retention(docs, meals, workouts).collect()}
    assert found == {("2026-01-05", 0): (2, 1, 50.0), ("2026-01-05", 2): (2, 2, 100.0)}


def test_strength_errors_have_a_row_for_every_horizon(spark, small_dir):
    features = forecast.strength_features_at(spark, small_dir)
    found = forecast.strength_naive_forecast_metrics(features).collect()
    assert {r.horizon for r in found} == {1, 3, 7, 14} and all(r.n > 0 and r.passed for r in found)
    rows = [r for r in features.collect() if None not in (r.target_d1, r.target_d3, r.target_d7, r.target_d14)]
    dates = sorted({r.ref_date for r in rows})
    gaps = [r.ref_score - r.target_d7 for r in rows if r.ref_date >= dates[int(0.8 * len(dates))] and r.ref_score is not None]
    day7 = next(r for r in found if r.horizon == 7)
    assert day7.n == len(gaps) and day7.rmse == pytest.approx((sum(g * g for g in gaps) / len(gaps)) ** 0.5, abs=1e-3)
    none = forecast.strength_naive_forecast_metrics(features.limit(0)).collect()
    assert {(r.horizon, r.n, r.rmse, r.passed) for r in none} == {(h, 0, None, False) for h in (1, 3, 7, 14)}
    with pytest.raises(forecast.FeatureGateFailed):
        forecast.write_feature_table(features.limit(20), features.sparkSession.conf.get("spark.checkpoint.dir") + f"/few-{dt.datetime.now():%f}")
