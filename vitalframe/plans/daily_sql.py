"""Reference SQL (DuckDB dialect) for the daily sleep and quiz tables, over a view named ``app_documents``."""

_NUMBER = "json_type({v}, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def _latest(collection: str) -> str:
    return f"""
  SELECT doc_path, split_part(doc_path, '/', 2) AS user_id, arg_max(update_time, update_time) AS update_time, arg_max(doc, (update_time, doc)) AS doc
  FROM app_documents WHERE collection = '{collection}' GROUP BY doc_path
"""


def _number(key: str) -> str:
    """A JSON number as a double; null for text, booleans and absent fields."""
    return f"CASE WHEN {_NUMBER.format(v='doc', k=key)} THEN (doc ->> '$.{key}')::DOUBLE END"


def _text(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def _clock(key: str) -> str:
    return rf"CASE WHEN regexp_full_match({_text(key)}, '\d+:\d+') THEN 60 * split_part({_text(key)}, ':', 1)::INT + split_part({_text(key)}, ':', 2)::INT END"


SLEEP_FEATURES_SQL = f"""
WITH logs AS (
  SELECT user_id, doc_path, update_time, try_strptime({_text("date")}, '%Y-%m-%d')::DATE AS date, {_number("sleepHours")} AS hours,
         {_clock("bedTime")} AS s, {_clock("wakeTime")} AS e, ({_number("quality")} - 1) / 4 AS sleep_satisfaction
  FROM ({_latest("sleep_logs")})
), first AS (
  SELECT *, CASE WHEN hours BETWEEN 2 AND 14 THEN hours END AS sleep_hours FROM logs WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY update_time, doc_path) = 1
)
SELECT user_id, date, sleep_hours, s AS sleep_start_minutes, e AS sleep_end_minutes,
       CASE WHEN s <= e THEN (s + e) / 2.0 ELSE ((s + e + 1440) / 2.0) % 1440 END AS sleep_midpoint, sleep_satisfaction,
       round_even(avg(sleep_hours) OVER (PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 2 DAY PRECEDING AND CURRENT ROW), 2) AS rolling_sleep_hours_3d,
       round_even(avg(sleep_hours) OVER week, 2) AS rolling_sleep_hours_7d, round_even(stddev_samp(s) OVER week, 2) AS bedtime_variability_7d
FROM first WINDOW week AS (PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

QUIZ_FEATURES_SQL = f"""
WITH attempts AS (
  SELECT user_id, try_cast({_text("timestamp")} AS TIMESTAMPTZ)::TIMESTAMP::DATE AS date, {_number("num_correct")} AS correct, {_number("num_questions")} AS questions,
         coalesce({_number("avg_time_per_question_seconds")}, {_number("avg_time_per_question")}) AS seconds
  FROM ({_latest("quiz_attempts")})
), days AS (
  SELECT user_id, date, count(accuracy) AS attempts_count, round_even(avg(accuracy), 4) AS avg_accuracy,
         round_even(avg(CASE WHEN seconds > 0 AND seconds <= 300 THEN seconds END), 2) AS avg_time_per_question
  FROM (SELECT *, CASE WHEN questions > 0 THEN least(greatest(correct / questions, 0), 1) END AS accuracy FROM attempts WHERE date IS NOT NULL AND correct >= 0)
  GROUP BY user_id, date
), runs AS (
  SELECT *, date - row_number() OVER (PARTITION BY user_id ORDER BY date)::INT AS run FROM days
), scored AS (
  SELECT *, round_even(least(greatest(75 * least(1, avg_accuracy) + 25 * least(1, row_number() OVER (PARTITION BY user_id, run ORDER BY date) / 7), 0), 100), 2) AS score FROM runs
)
SELECT user_id, date, attempts_count, avg_accuracy, avg_time_per_question, CASE WHEN avg_accuracy IS NOT NULL THEN score END AS int_score,
       round_even(avg(CASE WHEN avg_accuracy IS NOT NULL THEN score END) OVER (PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 2 DAY PRECEDING AND CURRENT ROW), 2) AS rolling_int_3d,
       round_even(avg(CASE WHEN avg_accuracy IS NOT NULL THEN score END) OVER (PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW), 2) AS rolling_int_7d
FROM scored
"""

# The queries below read views named after the queries that they build on.

DAILY_JOINED_SQL = """
SELECT user_id, date, s.* EXCLUDE (user_id, date), q.* EXCLUDE (user_id, date), p.age, p.sex, p.height, p.weight, p.bmr
FROM sleep_features s FULL JOIN quiz_features q USING (user_id, date) LEFT JOIN user_profiles p USING (user_id)
"""

DAILY_ANOMALY_REPORT_SQL = """
WITH rules AS (
  SELECT * FROM (
    SELECT 'high_missingness' AS rule, unnest(['sleep_hours', 'attempts_count', 'avg_accuracy']) AS column_name, 'warning' AS severity,
           unnest([count(*) - count(sleep_hours), count(*) - count(attempts_count), count(*) - count(avg_accuracy)]) AS affected_rows FROM daily_joined
    UNION ALL SELECT 'out_of_range', unnest(['sleep_hours', 'avg_accuracy', 'avg_time_per_question']), unnest(['error', 'error', 'warning']),
           unnest([count(*) FILTER (sleep_hours < 2 OR sleep_hours > 14), count(*) FILTER (avg_accuracy < 0 OR avg_accuracy > 1),
                   count(*) FILTER (avg_time_per_question <= 0 OR avg_time_per_question > 300)]) FROM daily_joined
    UNION ALL SELECT 'negative_value', unnest(['sleep_hours', 'attempts_count', 'int_score', 'bmr']), 'error',
           unnest([count(*) FILTER (sleep_hours < 0), count(*) FILTER (attempts_count < 0), count(*) FILTER (int_score < 0), count(*) FILTER (bmr < 0)]) FROM daily_joined
  ), (SELECT count(*) AS n FROM daily_joined)
)
SELECT rule, column_name, severity, affected_rows, round_even(100.0 * affected_rows / n, 2) AS affected_pct, 'FAIL' AS status
FROM rules WHERE CASE WHEN rule = 'high_missingness' THEN affected_rows > 0.2 * n ELSE affected_rows > 0 END
"""

DAILY_SLICE_REPORT_SQL = """
WITH sliced AS (
  SELECT 'sex' AS slice_type, sex AS slice, * FROM daily_joined WHERE sex IS NOT NULL
  UNION ALL
  SELECT 'age_bucket', CASE WHEN trunc(age) BETWEEN 0 AND 19 THEN '<20' WHEN trunc(age) BETWEEN 20 AND 29 THEN '20-29' WHEN trunc(age) BETWEEN 30 AND 39 THEN '30-39'
                            WHEN trunc(age) BETWEEN 40 AND 200 THEN '40+' ELSE 'unknown' END, * FROM daily_joined
)
SELECT slice_type, slice, count(*) AS rows, round_even(avg(int_score), 2) AS mean_int_score, round_even(avg(avg_accuracy), 4) AS mean_accuracy,
       round_even(avg(sleep_hours), 2) AS mean_sleep_hours, count(*) < 10 AS small_slice
FROM sliced GROUP BY slice_type, slice
"""

DAILY_COLUMN_PROFILE_SQL = """
SELECT 'sleep_hours' AS column_name, count(*) > count(sleep_hours) AS has_nulls, count(DISTINCT sleep_hours) AS distinct_count, count(*) - count(sleep_hours) AS missing_count,
       round_even(100.0 * (count(*) - count(sleep_hours)) / count(*), 2) AS missing_pct, round_even(avg(sleep_hours), 4) AS mean, round_even(stddev_samp(sleep_hours), 4) AS std,
       min(sleep_hours) AS min, max(sleep_hours) AS max, count(*) AS table_rows FROM daily_joined
UNION ALL
SELECT 'sex', count(*) > count(sex), count(DISTINCT sex), count(*) - count(sex), round_even(100.0 * (count(*) - count(sex)) / count(*), 2), NULL, NULL, NULL, NULL, count(*) FROM daily_joined
"""

DAILY_TABLE_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM user_profiles) AS profiles, (SELECT count(*) FROM ({_latest("sleep_logs")})) AS raw_sleep_docs, (SELECT count(*) FROM ({_latest("quiz_attempts")})) AS raw_quiz_docs,
       (SELECT count(*) FROM sleep_features) AS sleep_rows, (SELECT count(*) FROM quiz_features) AS quiz_rows, count(*) AS processed_rows, count(DISTINCT user_id) AS distinct_users,
       round_even(avg(sleep_hours), 2) AS mean_sleep_hours, round_even(100.0 * (count(*) - count(sleep_hours)) / count(*), 2) AS sleep_missing_pct,
       round_even(avg(avg_accuracy), 4) AS mean_accuracy, round_even(avg(int_score), 2) AS mean_int_score, (SELECT count(*) FROM user_profiles) > 0 AS passed
FROM daily_joined
"""

DAILY_METRIC_ROLLUP_SQL = f"""
WITH events AS (
  SELECT user_id, doc_path, {_text("day")} AS day, {_text("metric")} AS metric, {_number("score")} AS score, {_number("confidence")} AS confidence, try_cast({_text("ts")} AS TIMESTAMPTZ) AS ts
  FROM ({_latest("metric_events")})
)
SELECT user_id, day::DATE AS day, metric, arg_max(score, (coalesce(ts, '-infinity'::TIMESTAMPTZ), doc_path)) AS score FROM events
WHERE metric IN ('strength', 'stamina', 'speed', 'flexibility', 'intelligence') AND regexp_full_match(day, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_cast(day AS DATE) IS NOT NULL AND score BETWEEN 0 AND 100
GROUP BY ALL
"""

MISSING_PAYLOAD_KEYS_SQL = f"""
WITH events AS (
  SELECT doc_path, {_text("metric")} AS metric, json_keys(doc, '$.payload') AS keys,
         map {{'strength': ['bench_1rm', 'squat_1rm', 'deadlift_1rm'], 'stamina': ['vo2max', 'resting_hr'], 'speed': ['sprint_100m_sec'],
              'flexibility': ['sit_and_reach_cm', 'shoulder_mobility'], 'intelligence': ['memory_task', 'reaction_time_ms']}}[{_text("metric")}] AS required
  FROM ({_latest("metric_events")}) WHERE json_type(doc, '$.payload') = 'OBJECT'
)
SELECT doc_path, metric, list_filter(required, lambda k: NOT list_contains(keys, k)) AS missing_keys FROM events WHERE len(missing_keys) > 0
"""
