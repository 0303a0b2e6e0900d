"""Reference SQL (DuckDB dialect) for the sensor queries, over a view named ``sensor_lines``.

These restate the parsing and rules independently of the DataFrame code; tests compare the two.
"""

# Parsed readings after the file filter, blank-line and field-count rules, before repeat removal.
PARSED_READINGS_SQL = r"""
WITH src AS (
  SELECT source_file, line_no, string_split(line, ',') AS f
  FROM sensor_lines
  WHERE regexp_matches(regexp_extract(source_file, '([^/]+)$', 1), 'accel.*\.txt$')
    AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), fields AS (
  SELECT source_file, line_no,
         regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS u,
         regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS a,
         regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS t,
         TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) AS dx,
         TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) AS dy,
         TRY_CAST(regexp_replace(replace(f[6], ';', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) AS dz
  FROM src WHERE len(f) <= 6
)
SELECT source_file, line_no,
       CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS "user",
       NULLIF(a, '') AS activity,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS "timestamp",
       CASE WHEN NOT isnan(dx) THEN dx END AS x,
       CASE WHEN NOT isnan(dy) THEN dy END AS y,
       CASE WHEN NOT isnan(dz) THEN dz END AS z
FROM fields
"""

KEPT_READINGS_SQL = f"""
WITH parsed AS ({PARSED_READINGS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "user", activity, "timestamp", x, y, z
                               ORDER BY source_file, line_no) AS rn
  FROM parsed
)
SELECT *,
  list_filter([
    CASE WHEN "user" IS NULL THEN 'missing_user' END,
    CASE WHEN activity IS NULL OR NOT regexp_full_match(activity, '[A-MO-S]') THEN 'invalid_activity' END,
    CASE WHEN x IS NULL THEN 'missing_x' END,
    CASE WHEN y IS NULL THEN 'missing_y' END,
    CASE WHEN z IS NULL THEN 'missing_z' END,
    CASE WHEN "timestamp" IS NULL THEN 'missing_timestamp' END,
    CASE WHEN x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND sqrt(x*x + y*y + z*z) > 200
         THEN 'extreme_magnitude' END
  ], lambda c: c IS NOT NULL) AS issue_codes
FROM ranked WHERE rn = 1
"""

SENSOR_CLEAN_SQL = f"""
SELECT "user", activity, "timestamp", x, y, z, source_file
FROM ({KEPT_READINGS_SQL}) WHERE len(issue_codes) = 0
"""

SENSOR_QUARANTINE_SQL = f"""
SELECT "user", activity, "timestamp", x, y, z, source_file, issue_codes
FROM ({KEPT_READINGS_SQL}) WHERE len(issue_codes) > 0
"""

SENSOR_CLEANING_SUMMARY_SQL = f"""
WITH p AS (SELECT count(*) AS raw_rows FROM ({PARSED_READINGS_SQL})),
k AS (
  SELECT count(*) AS kept,
         count(*) FILTER (WHERE len(issue_codes) = 0) AS clean_rows,
         count(*) FILTER (WHERE len(issue_codes) > 0) AS rejected_rows,
         count(DISTINCT "user") FILTER (WHERE len(issue_codes) = 0) AS distinct_users,
         count(DISTINCT activity) FILTER (WHERE len(issue_codes) = 0) AS distinct_activities
  FROM ({KEPT_READINGS_SQL})
)
SELECT raw_rows, raw_rows - kept AS duplicate_rows, clean_rows, rejected_rows,
       CASE WHEN raw_rows = 0 THEN 0.0 ELSE round_even(100.0 * rejected_rows / raw_rows, 2) END AS reject_pct,
       distinct_users, distinct_activities,
       (CASE WHEN raw_rows = 0 THEN 0.0 ELSE round_even(100.0 * rejected_rows / raw_rows, 2) END) <= 10
         AND clean_rows > 0 AS passed
FROM p, k
"""

SENSOR_STAMINA_SQL = f"""
WITH clean AS (
  SELECT * FROM ({KEPT_READINGS_SQL}) WHERE len(issue_codes) = 0
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY "timestamp", source_file, line_no) AS pos
  FROM clean
), windows AS (
  SELECT "user", CAST(floor((pos - 1) / 200) AS BIGINT) AS window_id,
         arg_min(activity, pos) AS activity, avg(x) AS x, avg(y) AS y, avg(z) AS z
  FROM numbered GROUP BY 1, 2
)
SELECT "user", window_id, activity, x, y, z,
       round_even(greatest(0.0, 100.0 - sum(0.01 * sqrt(x*x + y*y + z*z))
         OVER (PARTITION BY "user" ORDER BY window_id ROWS UNBOUNDED PRECEDING)), 4) AS stamina
FROM windows
"""

# The reports below read views named after the queries that they build on.

SENSOR_OUTLIERS_SQL = """
WITH m AS (SELECT sqrt(x * x + y * y + z * z) AS m FROM sensor_clean),
s AS (SELECT avg(m) AS mean, stddev_samp(m) AS std, count(*) AS n FROM m)
SELECT round_even(mean, 4) AS mean_magnitude, round_even(std, 4) AS std_magnitude, round_even(mean + 5 * std, 4) AS threshold,
       (SELECT count(*) FROM m WHERE m.m > s.mean + 5 * s.std) AS outlier_count, n AS total_rows
FROM s
"""

ACTIVITY_STAMINA_STATS_SQL = """
SELECT activity, round_even(avg(stamina), 4) AS mean_stamina, round_even(stddev_samp(stamina), 4) AS std_stamina,
       round_even(min(stamina), 4) AS min_stamina, round_even(max(stamina), 4) AS max_stamina, count(*) AS windows
FROM sensor_stamina GROUP BY activity
"""

ACTIVITY_GAP_SQL = """
WITH s AS (SELECT arg_max(activity, (mean_stamina, -ascii(activity))) AS highest_activity, arg_min(activity, (mean_stamina, ascii(activity))) AS lowest_activity,
                  max(mean_stamina) AS a, min(mean_stamina) AS b FROM activity_stamina_stats)
SELECT highest_activity, lowest_activity, CASE WHEN a + b = 0 THEN 0 ELSE round_even(100 * abs(a - b) / ((a + b) / 2), 2) END AS gap_pct FROM s
"""

USER_STAMINA_OUTLIERS_SQL = """
WITH u AS (SELECT "user", round_even(avg(stamina), 4) AS mean_stamina, round_even(stddev_samp(stamina), 4) AS std_stamina, count(*) AS windows
           FROM sensor_stamina GROUP BY "user"),
s AS (SELECT avg(mean_stamina) AS m, stddev_samp(mean_stamina) AS s FROM u)
SELECT u.*, coalesce(mean_stamina < m - 2 * s OR mean_stamina > m + 2 * s, false) AS outlier FROM u, s
"""
