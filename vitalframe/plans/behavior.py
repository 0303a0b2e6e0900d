"""Nutrition and workout behaviour: daily totals, pre-workout fueling, daily energy balance and per-user insights.

Meals and workouts are keyed by app user id. Exact repeats (same id) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions.times import epoch_seconds
from vitalframe.plans.daily import sleep_features
from vitalframe.plans.profiles import user_profiles

# Hours of eating before a workout that count as pre-workout fueling.
PRE_WINDOW_HOURS = 3
# Meal gap categories by hours since the last meal: (upper bound, label), checked in order.
GAP_CATEGORIES = [(1.0, "too_close", False), (3.0, "optimal", True), (4.0, "acceptable", True)]
# Protein goal in grams per kg of body weight; energy per gram of protein, carbohydrate and fat.
PROTEIN_G_PER_KG = 1.6
KCAL_PER_G = {"protein": 4.0, "carbs": 4.0, "fat": 9.0}
# Rows (days with food) in the trailing means of daily_behavior, current row included.
ROLLING_ROWS = 7


def unique_meals(meals: DataFrame) -> DataFrame:
    """One row per meal_id (rows sharing an id are copies)."""
    return meals.dropDuplicates(["meal_id"])


def unique_workouts(workouts: DataFrame) -> DataFrame:
    return workouts.dropDuplicates(["workout_id"])


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).alias(c)


def nutrition_daily(meals: DataFrame) -> DataFrame:
    """Per user and calendar day of the meal's wall time: meal count and calorie and macro totals."""
    m = unique_meals(meals).withColumn("date", F.to_date("datetime"))
    return m.groupBy("user_id", "date").agg(
        F.count_distinct("meal_id").alias("meals"),
        _sum0("calories"), _sum0("protein_g"), _sum0("carbs_g"), _sum0("fat_g"),
    )


def workouts_daily(workouts: DataFrame) -> DataFrame:
    """Per user and day: workouts, total duration and burned calories, mean stamina score."""
    w = unique_workouts(workouts).withColumn("date", F.to_date("workout_datetime"))
    return w.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("workouts"),
        _sum0("duration_min"), _sum0("calories_burned"),
        F.avg("stamina_score").alias("stamina_score"),
    )


def gap_category(hours: Column) -> Column:
    out = F.when(hours.isNull(), F.lit("unknown"))
    for bound, label, inclusive in GAP_CATEGORIES:
        out = out.when(hours <= bound if inclusive else hours < bound, F.lit(label))
    return out.otherwise(F.lit("too_long"))


def workout_fueling(meals: DataFrame, workouts: DataFrame) -> DataFrame:
    """Per workout: the user's last meal at or before it, the gap and its category, and what was eaten in the
    three hours before.

    An as-of join without a per-user window over raw rows: each workout is joined to the user's meals of
    its own and the previous calendar day (an equi-join on ``(user, day)``; the three-hour window never
    reaches further). Workouts with no meal in those two days take the latest meal of any earlier day from
    a per-user-and-day table of last meal times, whose running maximum per user has one row per day.
    """
    m = unique_meals(meals).select(
        "user_id", F.col("datetime").alias("meal_time"), F.to_date("datetime").alias("day"),
        "calories", "protein_g", "carbs_g",
    )
    w = unique_workouts(workouts).select(
        "workout_id", "user_id", "workout_datetime", "stamina_score", F.to_date("workout_datetime").alias("_wday")
    )
    probes = w.select("workout_id", "user_id", "workout_datetime", F.explode(
        F.array(F.col("_wday"), F.date_sub("_wday", 1))).alias("day"))
    near = probes.join(m, ["user_id", "day"], "inner").filter(F.col("meal_time") <= F.col("workout_datetime"))
    secs_before = epoch_seconds(F.col("workout_datetime")) - epoch_seconds(F.col("meal_time"))
    in_window = secs_before <= PRE_WINDOW_HOURS * 3600
    recent = near.groupBy("workout_id").agg(
        F.max("meal_time").alias("_recent_meal"),
        F.coalesce(F.sum(F.when(in_window, F.col("carbs_g"))), F.lit(0.0)).alias("pre_window_carbs_g"),
        F.coalesce(F.sum(F.when(in_window, F.col("calories"))), F.lit(0.0)).alias("pre_window_calories"),
        F.coalesce(F.sum(F.when(in_window, F.col("protein_g"))), F.lit(0.0)).alias("pre_window_protein_g"),
    )
    # Latest meal on or before each day, per user: one row per user and day with meals or workouts.
    meal_days = m.groupBy("user_id", "day").agg(F.max("meal_time").alias("_last"))
    query_days = w.select("user_id", F.date_sub("_wday", 2).alias("day"), F.lit(None).cast("timestamp_ntz").alias("_last"))
    upto = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    earlier = (
        meal_days.unionByName(query_days)
        .groupBy("user_id", "day")
        .agg(F.max("_last").alias("_last"))
        .select("user_id", "day", F.max("_last").over(upto).alias("_earlier_meal"))
    )
    base = w.withColumn("day", F.date_sub("_wday", 2)).join(earlier, ["user_id", "day"], "left")
    joined = base.join(recent, "workout_id", "left")
    last = F.coalesce(F.col("_recent_meal"), F.col("_earlier_meal"))
    gap = (epoch_seconds(F.col("workout_datetime")) - epoch_seconds(last)) / 3600.0
    return joined.select(
        "workout_id", "user_id", "workout_datetime", "stamina_score",
        last.alias("last_meal_time"),
        gap.alias("meal_gap_hours"),
        gap_category(gap).alias("meal_gap_category"),
        F.coalesce(F.col("pre_window_carbs_g"), F.lit(0.0)).alias("pre_window_carbs_g"),
        F.coalesce(F.col("pre_window_calories"), F.lit(0.0)).alias("pre_window_calories"),
        F.coalesce(F.col("pre_window_protein_g"), F.lit(0.0)).alias("pre_window_protein_g"),
    )


def bmr_unrounded(weight: Column, height: Column, age: Column, sex: Column) -> Column:
    """Mifflin-St Jeor BMR: +5 for a male text (male or m), -161 otherwise; null if a measure is null."""
    male = F.coalesce(F.lower(F.trim(sex)).isin("male", "m"), F.lit(False))
    return F.lit(10.0) * weight + F.lit(6.25) * height - F.lit(5.0) * age + F.when(male, 5.0).otherwise(-161.0)


def daily_behavior(nutrition: DataFrame, workouts_by_day: DataFrame, sleep: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per user and day with food: energy balance, protein adequacy, recovery, macro shares and 7-row means.

    Trailing means run per user over this one-row-per-day table, so a window holds one row per day.
    """
    burned = workouts_by_day.select("user_id", "date", F.col("calories_burned").alias("burned"))
    nights = sleep.select("user_id", "date", F.col("sleep_hours").alias("_sleep"))
    prof = profiles.select("user_id", "age", "sex", "height", "weight")
    d = (
        nutrition.join(burned, ["user_id", "date"], "left")
        .join(nights, ["user_id", "date"], "left")
        .join(prof, "user_id", "left")
        .withColumn("burned", F.coalesce(F.col("burned"), F.lit(0.0)))
        .withColumn("sleep_hours", F.coalesce(F.col("_sleep"), F.lit(0.0)))
    )
    goal = F.lit(PROTEIN_G_PER_KG) * F.col("weight")
    bmr = bmr_unrounded(F.col("weight"), F.col("height"), F.col("age"), F.col("sex"))
    kcal = {k: F.lit(v) * F.col(c) for (k, v), c in zip(KCAL_PER_G.items(), ["protein_g", "carbs_g", "fat_g"])}
    total = kcal["protein"] + kcal["carbs"] + kcal["fat"]
    total = F.when(total == 0, F.lit(1.0)).otherwise(total)
    d = d.select(
        "user_id", "date", "calories", "protein_g", "carbs_g", "fat_g", "burned", "sleep_hours",
        goal.alias("protein_goal"),
        F.when(goal != 0, F.col("protein_g") / goal).alias("protein_adequacy"),
        (F.col("calories") - bmr - F.col("burned")).alias("net_energy"),
        (F.lit(0.6) * F.col("protein_g") + F.lit(10.0) * F.col("sleep_hours")).alias("recovery_score"),
        (kcal["protein"] * 100 / total).alias("protein_pct"),
        (kcal["carbs"] * 100 / total).alias("carbs_pct"),
        (kcal["fat"] * 100 / total).alias("fat_pct"),
    )
    w = Window.partitionBy("user_id").orderBy("date").rowsBetween(-(ROLLING_ROWS - 1), 0)
    return d.select(
        "*",
        F.avg("calories").over(w).alias("calories_7d_avg"),
        F.avg("protein_g").over(w).alias("protein_7d_avg"),
        F.avg("sleep_hours").over(w).alias("sleep_7d_avg"),
        F.avg("recovery_score").over(w).alias("recovery_7d_avg"),
    )


def _pearson(x: str, y: str, ok: Column) -> tuple[Column, Column]:
    """(pairs, correlation) over complete pairs where ``ok``; null with under two pairs or a constant side.

    Built from the covariance, as ``corr`` divides by zero where a side is constant, even if its result isn't used.
    """
    xs, ys = F.when(ok, F.col(x)), F.when(ok, F.col(y))
    both = xs.isNotNull() & ys.isNotNull()
    xb, yb = F.when(both, xs), F.when(both, ys)
    n = F.count(F.when(both, 1))
    varied = (F.min(xb) != F.max(xb)) & (F.min(yb) != F.max(yb))
    r = F.when(varied, F.try_divide(F.covar_pop(xb, yb), F.stddev_pop(xb) * F.stddev_pop(yb)))
    return n, r


def behavior_correlations(fueling: DataFrame, sleep: DataFrame) -> DataFrame:
    """Per user: Pearson correlation of stamina with pre-workout carbs and with that night's sleep hours."""
    nights = sleep.select("user_id", "date", F.col("sleep_hours").alias("_sleep"))
    f = fueling.withColumn("date", F.to_date("workout_datetime")).join(nights, ["user_id", "date"], "left")
    has_stamina = F.col("stamina_score").isNotNull()
    cn, cr = _pearson("pre_window_carbs_g", "stamina_score", has_stamina)
    sn, sr = _pearson("_sleep", "stamina_score", has_stamina)
    return f.groupBy("user_id").agg(
        cn.alias("carbs_pairs"), cr.alias("carbs_corr"), sn.alias("sleep_pairs"), sr.alias("sleep_corr")
    )


def behavior_insights(daily: DataFrame, fueling: DataFrame) -> DataFrame:
    """Per user: mean energy balance, protein, sleep, meal gap and pre-workout carbs, labels and advice."""
    a = daily.groupBy("user_id").agg(
        F.avg("net_energy").alias("avg_net_energy"),
        F.avg("protein_adequacy").alias("avg_protein_adequacy"),
        F.avg("sleep_hours").alias("avg_sleep_hours"),
    )
    b = fueling.groupBy("user_id").agg(
        F.avg("meal_gap_hours").alias("avg_meal_gap_hours"),
        F.avg("pre_window_carbs_g").alias("avg_pre_carbs_g"),
    )
    u = a.join(b, "user_id", "full_outer")
    e, p, s = F.col("avg_net_energy"), F.col("avg_protein_adequacy"), F.col("avg_sleep_hours")
    g, c = F.col("avg_meal_gap_hours"), F.col("avg_pre_carbs_g")
    advice = F.array_compact(F.array(
        F.when(p < 0.9, F.lit("increase_protein")),
        F.when(s < 7, F.lit("improve_sleep")),
        F.when(c < 25, F.lit("add_pre_workout_carbs")),
        F.when(g > 4, F.lit("shorten_meal_gap")),
    ))
    return u.select(
        "user_id", "avg_net_energy", "avg_protein_adequacy", "avg_sleep_hours", "avg_meal_gap_hours", "avg_pre_carbs_g",
        F.when(e < -300, "deficit").when(e > 300, "surplus").when(e.isNotNull(), "maintenance").alias("energy_balance"),
        F.when(p < 0.9, "low").when(p.isNotNull(), "ok").alias("protein_status"),
        F.when(s < 6, "low").when(s < 7, "moderate").when(s.isNotNull(), "good").alias("sleep_status"),
        F.when(g > 4, "long").when(g < 1, "close").when(g.isNotNull(), "normal").alias("meal_gap_status"),
        F.when(c < 25, "low").when(c.isNotNull(), "ok").alias("carb_status"),
        advice.alias("recommendations"),
    )


# Queries over a folder of tables: each takes a session and the folder holding the meal, workout and
# app-document tables.


def _t(spark, root: str, name: str) -> DataFrame:
    from vitalframe.session import read_table

    return read_table(spark, root, name)


def nutrition_daily_at(spark, root: str) -> DataFrame:
    return nutrition_daily(_t(spark, root, "meals"))


def workouts_daily_at(spark, root: str) -> DataFrame:
    return workouts_daily(_t(spark, root, "workouts"))


def workout_fueling_at(spark, root: str) -> DataFrame:
    return workout_fueling(_t(spark, root, "meals"), _t(spark, root, "workouts"))


def _daily_behavior(spark, root: str) -> DataFrame:
    docs = _t(spark, root, "app_documents")
    return daily_behavior(
        nutrition_daily(_t(spark, root, "meals")), workouts_daily(_t(spark, root, "workouts")),
        sleep_features(docs), user_profiles(docs),
    )


def daily_behavior_at(spark, root: str) -> DataFrame:
    return _daily_behavior(spark, root)


def behavior_correlations_at(spark, root: str) -> DataFrame:
    return behavior_correlations(workout_fueling_at(spark, root), sleep_features(_t(spark, root, "app_documents")))


def behavior_insights_at(spark, root: str) -> DataFrame:
    return behavior_insights(_daily_behavior(spark, root), workout_fueling_at(spark, root))
