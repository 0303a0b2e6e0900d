"""Reference SQL (DuckDB dialect) for the meal and workout queries, over views ``meals`` and ``workouts``.

The fueling query is restated as a plain correlated lookup, independent of the bounded-lookback join.
"""

NUTRITION_DAILY_SQL = """
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meal_id) AS rn FROM meals) WHERE rn = 1)
SELECT user_id, CAST(datetime AS DATE) AS date, count(DISTINCT meal_id) AS meals,
       coalesce(sum(calories), 0) AS calories, coalesce(sum(protein_g), 0) AS protein_g,
       coalesce(sum(carbs_g), 0) AS carbs_g, coalesce(sum(fat_g), 0) AS fat_g
FROM m GROUP BY 1, 2
"""

WORKOUTS_DAILY_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workout_id) AS rn FROM workouts) WHERE rn = 1)
SELECT user_id, CAST(workout_datetime AS DATE) AS date, count(*) AS workouts,
       coalesce(sum(duration_min), 0) AS duration_min, coalesce(sum(calories_burned), 0) AS calories_burned,
       avg(stamina_score) AS stamina_score
FROM w GROUP BY 1, 2
"""

WORKOUT_FUELING_SQL = """
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meal_id) AS rn FROM meals) WHERE rn = 1),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workout_id) AS rn FROM workouts) WHERE rn = 1),
f AS (
  SELECT w.workout_id, w.user_id, w.workout_datetime, w.stamina_score,
         (SELECT max(m.datetime) FROM m WHERE m.user_id = w.user_id AND m.datetime <= w.workout_datetime)
           AS last_meal_time,
         (SELECT coalesce(sum(carbs_g), 0) FROM m WHERE m.user_id = w.user_id AND m.datetime <= w.workout_datetime
            AND m.datetime >= w.workout_datetime - INTERVAL 3 HOUR) AS pre_window_carbs_g,
         (SELECT coalesce(sum(calories), 0) FROM m WHERE m.user_id = w.user_id AND m.datetime <= w.workout_datetime
            AND m.datetime >= w.workout_datetime - INTERVAL 3 HOUR) AS pre_window_calories,
         (SELECT coalesce(sum(protein_g), 0) FROM m WHERE m.user_id = w.user_id AND m.datetime <= w.workout_datetime
            AND m.datetime >= w.workout_datetime - INTERVAL 3 HOUR) AS pre_window_protein_g
  FROM w
)
SELECT workout_id, user_id, workout_datetime, stamina_score, last_meal_time,
       epoch(workout_datetime - last_meal_time) / 3600.0 AS meal_gap_hours,
       CASE WHEN last_meal_time IS NULL THEN 'unknown'
            WHEN epoch(workout_datetime - last_meal_time) / 3600.0 < 1 THEN 'too_close'
            WHEN epoch(workout_datetime - last_meal_time) / 3600.0 <= 3 THEN 'optimal'
            WHEN epoch(workout_datetime - last_meal_time) / 3600.0 <= 4 THEN 'acceptable'
            ELSE 'too_long' END AS meal_gap_category,
       pre_window_carbs_g, pre_window_calories, pre_window_protein_g
FROM f
"""

SURVEY_ENERGY_TABLE_SQL = """
WITH s AS (
  SELECT CAST(person_id AS VARCHAR) AS user_id, gender AS sex, CAST(age AS DOUBLE) AS age,
         CASE WHEN lower(trim(gender)) IN ('female', 'f') THEN 0.0 ELSE 1.0 END AS sex_numeric,
         CASE bmi_category WHEN 'Underweight' THEN 0.0 WHEN 'Normal' THEN 1.0 WHEN 'Normal Weight' THEN 1.0
                           WHEN 'Overweight' THEN 2.0 WHEN 'Obese' THEN 3.0 ELSE 1.0 END AS bmi_numeric,
         least(greatest(sleep_duration, 2), 14) AS sleep_hours,
         (least(greatest(quality_of_sleep, 1), 10) - 1) / 9.0 AS sleep_satisfaction,
         least(greatest(12.0 * coalesce(stress_level, 5), 5), 120) AS bedtime_variability_7d,
         round_even(least(greatest(coalesce(physical_activity_level, 50), 0), 100) / 20.0, 1) AS attempts_count,
         CASE WHEN lower(trim(gender)) IN ('male', 'm') THEN round_even(10 * 70 + 6.25 * 175 - 5 * age + 5, 0)
              ELSE round_even(10 * 60 + 6.25 * 163 - 5 * age - 161, 0) END AS bmr
  FROM sleep_survey
), a AS (SELECT *, least(greatest(sleep_satisfaction, 0.3), 1) AS avg_accuracy FROM s)
SELECT user_id, sex, age, sex_numeric, bmi_numeric, sleep_hours, sleep_satisfaction, sleep_hours AS rolling_sleep_hours_7d,
       bedtime_variability_7d, avg_accuracy, least(greatest(75 * avg_accuracy + 5 * attempts_count, 0), 100) AS int_score,
       least(greatest(75 * avg_accuracy + 5 * attempts_count, 0), 100) AS rolling_int_7d, bmr, attempts_count,
       round_even(least(greatest(55 * sleep_satisfaction + 35 * avg_accuracy + 10 * least(attempts_count, 5) / 5, 0), 100), 2)
         AS energy_score
FROM a
WHERE sleep_hours IS NOT NULL AND sleep_satisfaction IS NOT NULL AND bmr IS NOT NULL AND age IS NOT NULL
"""

# The reports below read views named after the queries that they build on.

DAILY_BEHAVIOR_SQL = """
WITH d AS (
  SELECT n.user_id, n.date, n.calories, n.protein_g, n.carbs_g, n.fat_g, coalesce(w.calories_burned, 0) AS burned, coalesce(s.sleep_hours, 0) AS sleep_hours,
         10 * p.weight + 6.25 * p.height - 5 * p.age + CASE WHEN trim(lower(p.sex)) IN ('male', 'm') THEN 5 ELSE -161 END AS bmr_raw, 1.6 * p.weight AS goal,
         4 * n.protein_g AS pk, 4 * n.carbs_g AS ck, 9 * n.fat_g AS fk
  FROM nutrition_daily n LEFT JOIN workouts_daily w USING (user_id, date) LEFT JOIN sleep_features s USING (user_id, date) LEFT JOIN user_profiles p USING (user_id)
), m AS (
  SELECT *, calories - bmr_raw - burned AS net_energy, CASE WHEN goal <> 0 THEN protein_g / goal END AS protein_adequacy, 0.6 * protein_g + 10 * sleep_hours AS recovery_score,
         CASE WHEN pk + ck + fk = 0 THEN 1 ELSE pk + ck + fk END AS total
  FROM d
)
SELECT user_id, date, net_energy, protein_adequacy, sleep_hours, recovery_score, 100 * pk / total AS protein_pct, 100 * ck / total AS carbs_pct, 100 * fk / total AS fat_pct,
       avg(calories) OVER w AS calories_7d_avg, avg(protein_g) OVER w AS protein_7d_avg, avg(sleep_hours) OVER w AS sleep_7d_avg, avg(recovery_score) OVER w AS recovery_7d_avg
FROM m WINDOW w AS (PARTITION BY user_id ORDER BY date ROWS 6 PRECEDING)
"""

BEHAVIOR_CORRELATIONS_SQL = """
WITH f AS (
  SELECT f.user_id, f.stamina_score, f.pre_window_carbs_g AS carbs, s.sleep_hours
  FROM workout_fueling f LEFT JOIN sleep_features s ON s.user_id = f.user_id AND s.date = f.workout_datetime::DATE
)
SELECT user_id, CASE WHEN var_pop(carbs) FILTER (stamina_score IS NOT NULL) > 0 AND var_pop(stamina_score) > 0 THEN corr(carbs, stamina_score) END AS carbs_corr,
       count(*) FILTER (stamina_score IS NOT NULL AND carbs IS NOT NULL) AS carbs_pairs,
       CASE WHEN var_pop(sleep_hours) FILTER (stamina_score IS NOT NULL) > 0 AND var_pop(stamina_score) FILTER (sleep_hours IS NOT NULL) > 0 THEN corr(sleep_hours, stamina_score) END AS sleep_corr,
       count(*) FILTER (stamina_score IS NOT NULL AND sleep_hours IS NOT NULL) AS sleep_pairs
FROM f GROUP BY user_id
"""

BEHAVIOR_INSIGHTS_SQL = """
WITH d AS (SELECT user_id, avg(net_energy) AS e, avg(protein_adequacy) AS p, avg(sleep_hours) AS s FROM daily_behavior GROUP BY user_id),
f AS (SELECT user_id, avg(meal_gap_hours) AS g, avg(pre_window_carbs_g) AS c FROM workout_fueling GROUP BY user_id)
SELECT user_id, e AS avg_net_energy, p AS avg_protein_adequacy, s AS avg_sleep_hours, g AS avg_meal_gap_hours, c AS avg_pre_carbs_g,
       CASE WHEN e < -300 THEN 'deficit' WHEN e > 300 THEN 'surplus' WHEN e IS NOT NULL THEN 'maintenance' END AS energy_balance,
       CASE WHEN p < 0.9 THEN 'low' WHEN p IS NOT NULL THEN 'ok' END AS protein_status, CASE WHEN s < 6 THEN 'low' WHEN s < 7 THEN 'moderate' WHEN s IS NOT NULL THEN 'good' END AS sleep_status,
       CASE WHEN g > 4 THEN 'long' WHEN g < 1 THEN 'close' WHEN g IS NOT NULL THEN 'normal' END AS meal_gap_status, CASE WHEN c < 25 THEN 'low' WHEN c IS NOT NULL THEN 'ok' END AS carb_status,
       list_filter([CASE WHEN p < 0.9 THEN 'increase_protein' END, CASE WHEN s < 7 THEN 'improve_sleep' END, CASE WHEN c < 25 THEN 'add_pre_workout_carbs' END,
                    CASE WHEN g > 4 THEN 'shorten_meal_gap' END], lambda x: x IS NOT NULL) AS recommendations
FROM d FULL JOIN f USING (user_id)
"""

ACTIVITY_BIAS_ALERTS_SQL = """
SELECT *, value > threshold AS alert FROM (
  SELECT 'activity_gap_pct' AS "check", gap_pct::DOUBLE AS value, 50::DOUBLE AS threshold FROM activity_gap
  UNION ALL SELECT 'outlier_users', count(*) FILTER (outlier), 0 FROM user_stamina_outliers
  UNION ALL SELECT 'top5_volume_pct', top5_volume_pct, 80 FROM volume_concentration)
"""
