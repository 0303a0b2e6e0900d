import datetime as dt

import pytest

from tests.oracle import assert_same
from vitalframe.plans import behavior as B
from vitalframe.plans import behavior_sql as Q
from vitalframe.session import read_table


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return read_table(spark, small_dir, "meals"), read_table(spark, small_dir, "workouts")


@pytest.mark.parametrize(
    "fn,sql",
    [
        (lambda m, w: B.nutrition_daily(m), Q.NUTRITION_DAILY_SQL),
        (lambda m, w: B.workouts_daily(w), Q.WORKOUTS_DAILY_SQL),
        (B.workout_fueling, Q.WORKOUT_FUELING_SQL),
    ],
)
def test_matches_sql(tables, small_dir, fn, sql):
    assert_same(fn(*tables), sql, small_dir, ["meals", "workouts"], digits=6)


def test_fueling_looks_back_over_days(spark):
    # Made-up meals and workouts: a meal days before, one at midnight, a repeated meal row.
    t = dt.datetime
    meals = spark.createDataFrame(
        [
            (1, "u", t(2026, 1, 1, 12), 500.0, 30.0, 60.0, 10.0, None),
            (2, "u", t(2026, 1, 5, 23, 30), 200.0, 10.0, 20.0, 5.0, None),
            (2, "u", t(2026, 1, 5, 23, 30), 200.0, 10.0, 20.0, 5.0, None),
            (3, "v", t(2026, 1, 6, 9), 100.0, None, None, None, None),
        ],
        "meal_id bigint, user_id string, datetime timestamp_ntz, calories double, protein_g double, carbs_g double, "
        "fat_g double, note string",
    )
    workouts = spark.createDataFrame(
        [
            (10, "u", t(2026, 1, 4, 8), 30.0, 200.0, 70.0),
            (11, "u", t(2026, 1, 6, 1), 30.0, 200.0, None),
            (12, "w", t(2026, 1, 6, 1), 30.0, 200.0, None),
        ],
        "workout_id bigint, user_id string, workout_datetime timestamp_ntz, duration_min double, "
        "calories_burned double, stamina_score double",
    )
    got = {r.workout_id: r for r in B.workout_fueling(meals, workouts).collect()}
    assert got[10].last_meal_time == t(2026, 1, 1, 12) and got[10].meal_gap_category == "too_long"
    assert got[10].pre_window_carbs_g == 0.0
    assert got[11].meal_gap_hours == pytest.approx(1.5) and got[11].meal_gap_category == "optimal"
    assert got[11].pre_window_carbs_g == 20.0
    assert got[12].last_meal_time is None and got[12].meal_gap_category == "unknown"


def test_correlations_of_constant_values(spark):
    """Made-up workouts: u's carbs never change, v's sleep doesn't, and w has one workout."""
    rows = [("u", 1, 20.0, 50.0, 7.0), ("u", 2, 20.0, 60.0, 8.0), ("v", 1, 10.0, 50.0, 6.5), ("v", 2, 20.0, 40.0, 6.5), ("w", 1, 10.0, 50.0, 7.0), ("x", 1, 10.0, None, None)]
    fueling = spark.createDataFrame(
        [(u, dt.datetime(2026, 1, day, 9), carbs, stamina) for u, day, carbs, stamina, _ in rows],
        "user_id string, workout_datetime timestamp_ntz, pre_window_carbs_g double, stamina_score double",
    )
    sleep = spark.createDataFrame([(u, dt.date(2026, 1, day), hours) for u, day, _, _, hours in rows], "user_id string, date date, sleep_hours double")
    got = {r["user_id"]: tuple(r)[1:] for r in B.behavior_correlations(fueling, sleep).collect()}
    assert got["u"] == (2, None, 2, pytest.approx(1)) and got["v"] == (2, pytest.approx(-1), 2, None)
    assert got["w"] == (1, None, 1, None) and got["x"] == (0, None, 0, None)
