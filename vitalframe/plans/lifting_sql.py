"""Reference SQL (DuckDB dialect) for the strength-training queries, over a view named ``lifting_sets``.

These restate coercion, repeat removal and the set rules independently of the DataFrame code; tests
compare the two.
"""

TYPED_SETS_SQL = r"""
WITH t AS (
  SELECT source_file, row_no, user_id,
         NULLIF(regexp_replace(date, '^\s+|\s+$', '', 'g'), '') AS date_text,
         NULLIF(regexp_replace(workout_name, '^\s+|\s+$', '', 'g'), '') AS workout_name,
         NULLIF(regexp_replace(exercise_name, '^\s+|\s+$', '', 'g'), '') AS exercise_name,
         TRY_CAST(regexp_replace(set_order, '^\s+|\s+$', '', 'g') AS DOUBLE) AS so,
         TRY_CAST(regexp_replace(weight, '^\s+|\s+$', '', 'g') AS DOUBLE) AS w,
         TRY_CAST(regexp_replace(reps, '^\s+|\s+$', '', 'g') AS DOUBLE) AS r,
         TRY_CAST(regexp_replace(distance, '^\s+|\s+$', '', 'g') AS DOUBLE) AS di,
         TRY_CAST(regexp_replace(seconds, '^\s+|\s+$', '', 'g') AS DOUBLE) AS se
  FROM lifting_sets
)
SELECT source_file, row_no, user_id, date_text,
       try_strptime(date_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M',
                                '%d %b %Y %H:%M']) AS date,
       workout_name, exercise_name,
       CASE WHEN NOT isnan(so) AND so = floor(so) THEN CAST(so AS BIGINT) END AS set_order,
       CASE WHEN NOT isnan(w) THEN w END AS weight,
       CASE WHEN NOT isnan(r) AND r = floor(r) THEN CAST(r AS BIGINT) END AS reps,
       CASE WHEN NOT isnan(di) THEN di END AS distance,
       CASE WHEN NOT isnan(se) AND se = floor(se) THEN CAST(se AS BIGINT) END AS seconds
FROM t
"""

TAGGED_SETS_SQL = f"""
WITH typed AS ({TYPED_SETS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, date_text, workout_name, exercise_name, set_order, weight, reps
                               ORDER BY source_file, row_no) AS rn
  FROM typed
)
SELECT *, list_filter([
    CASE WHEN date IS NULL THEN 'invalid_or_missing_date' END,
    CASE WHEN exercise_name IS NULL THEN 'missing_exercise_name' END,
    CASE WHEN workout_name IS NULL THEN 'missing_workout_name' END,
    CASE WHEN set_order IS NULL THEN 'missing_set_order'
         WHEN set_order < 1 OR set_order > 100 THEN 'set_order_out_of_range' END,
    CASE WHEN weight < 0 THEN 'negative_weight' WHEN weight > 700 THEN 'weight_exceeds_max' END,
    CASE WHEN reps < 0 THEN 'negative_reps' WHEN reps > 200 THEN 'reps_exceeds_max' END,
    CASE WHEN seconds < 0 THEN 'negative_seconds' WHEN seconds > 36000 THEN 'seconds_exceeds_max' END,
    CASE WHEN distance < 0 THEN 'negative_distance' WHEN distance > 100000 THEN 'distance_exceeds_max' END
  ], lambda x: x IS NOT NULL) AS issue_codes
FROM ranked WHERE rn = 1
"""

LIFTING_CLEAN_SQL = f"""
SELECT user_id, date, workout_name, exercise_name, set_order, weight, reps, distance, seconds, source_file
FROM ({TAGGED_SETS_SQL}) WHERE len(issue_codes) = 0
"""

LIFTING_QUARANTINE_SQL = f"""
SELECT user_id, date_text, workout_name, exercise_name, set_order, weight, reps, distance, seconds, source_file,
       issue_codes
FROM ({TAGGED_SETS_SQL}) WHERE len(issue_codes) > 0
"""

LIFTING_CLEANING_SUMMARY_SQL = f"""
WITH tagged AS ({TAGGED_SETS_SQL}),
c AS (
  SELECT (SELECT count(*) FROM lifting_sets) AS raw_rows,
         count(*) AS kept,
         count(*) FILTER (WHERE len(issue_codes) = 0) AS clean_rows,
         count(*) FILTER (WHERE len(issue_codes) > 0) AS rejected_rows,
         count(DISTINCT exercise_name) FILTER (WHERE len(issue_codes) = 0) AS distinct_exercises,
         count(DISTINCT workout_name) FILTER (WHERE len(issue_codes) = 0) AS distinct_workouts,
         min(date) FILTER (WHERE len(issue_codes) = 0) AS min_date,
         max(date) FILTER (WHERE len(issue_codes) = 0) AS max_date
  FROM tagged
)
SELECT raw_rows, raw_rows - kept AS duplicate_rows, clean_rows, rejected_rows,
       CASE WHEN raw_rows = 0 THEN 0.0 ELSE round_even(100.0 * rejected_rows / raw_rows, 2) END AS reject_pct,
       distinct_exercises, distinct_workouts, min_date, max_date,
       (CASE WHEN raw_rows = 0 THEN 0.0 ELSE round_even(100.0 * rejected_rows / raw_rows, 2) END) <= 15
         AND clean_rows > 0 AS passed
FROM c
"""

STRENGTH_SESSIONS_SQL = f"""
WITH clean AS ({LIFTING_CLEAN_SQL}),
s AS (SELECT coalesce(user_id, 0) AS user_id, date, exercise_name, weight, reps,
             weight * (1 + reps / 30.0) AS one_rm FROM clean),
g AS (
  SELECT user_id, date, max(one_rm) AS max_1rm, avg(one_rm) AS avg_1rm,
         coalesce(sum(one_rm), 0) AS total_1rm_volume, max(weight) AS max_weight,
         coalesce(sum(weight), 0) AS total_weight, coalesce(sum(reps), 0) AS total_reps,
         count(reps) AS num_sets, count(DISTINCT exercise_name) AS exercise_variety
  FROM s GROUP BY user_id, date
)
SELECT *, CASE WHEN max_1rm IS NOT NULL
               THEN 0.4 * max_1rm + 0.3 * total_1rm_volume + 0.2 * total_weight + 0.1 * num_sets END AS strength_score
FROM g
"""

EXERCISE_VOLUME_SQL = f"""
SELECT exercise_name,
       round_even(sum(coalesce(weight, 0) * coalesce(reps, 0)), 2) AS total_volume,
       round_even(avg(weight), 2) AS avg_weight, round_even(avg(reps), 2) AS avg_reps, count(*) AS set_count
FROM ({LIFTING_CLEAN_SQL}) GROUP BY exercise_name
"""

WEEKDAY_COUNTS_SQL = f"""
SELECT dayname(date) AS day_of_week, count(*) AS sets FROM ({LIFTING_CLEAN_SQL}) GROUP BY 1
"""

PERSONAL_RECORDS_SQL = f"""
WITH workouts AS (
  SELECT coalesce(user_id, 0) AS user_id, exercise_name, date, max(round_even(weight * (1 + reps / 30.0), 2)) AS one_rm
  FROM ({LIFTING_CLEAN_SQL}) WHERE weight > 0 AND reps > 0 GROUP BY ALL
), compared AS (
  SELECT *, max(one_rm) OVER (PARTITION BY user_id, exercise_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM workouts
), records AS (
  SELECT * FROM compared WHERE best IS NULL OR one_rm > best
)
SELECT user_id, exercise_name, date, one_rm, lag(one_rm) OVER w AS previous_best, lag(date) OVER w AS previous_date
FROM records WINDOW w AS (PARTITION BY user_id, exercise_name ORDER BY date)
"""

# The reports below read views named after the queries that they build on.

TOP_EXERCISES_SQL = """
SELECT row_number() OVER (ORDER BY total_volume DESC, exercise_name) AS rank, *
FROM exercise_volume QUALIFY rank <= 10
"""

VOLUME_CONCENTRATION_SQL = """
WITH ranked AS (SELECT total_volume, row_number() OVER (ORDER BY total_volume DESC) AS place FROM exercise_volume)
SELECT count(*) AS unique_exercises, sum(total_volume) AS total_volume,
       CASE WHEN sum(total_volume) > 0 THEN round_even(100 * sum(total_volume) FILTER (WHERE place <= 5) / sum(total_volume), 2) ELSE 0 END AS top5_volume_pct
FROM ranked
"""

WEIGHT_TREND_SQL = """
WITH sides AS (
  SELECT avg(weight) FILTER (WHERE date >= last - INTERVAL 30 DAY) AS r, avg(weight) FILTER (WHERE date < last - INTERVAL 30 DAY) AS o
  FROM lifting_clean, (SELECT max(date) AS last FROM lifting_clean)
)
SELECT round_even(r, 2) AS recent_avg, round_even(o, 2) AS older_avg,
       CASE WHEN r + o = 0 THEN 0 ELSE round_even(100 * abs(r - o) / ((r + o) / 2), 2) END AS change_pct,
       CASE WHEN round_even(r, 2) > round_even(o, 2) THEN 'up' ELSE 'down' END AS direction
FROM sides WHERE r IS NOT NULL AND o IS NOT NULL
"""
