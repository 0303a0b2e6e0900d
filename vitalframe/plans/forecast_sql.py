"""Reference SQL (DuckDB dialect) for the forecast and energy reports, over views named after the queries that they build on."""

_HORIZONS = (1, 3, 7, 14)
_TARGETS = [f"target_d{h}" for h in _HORIZONS]
_COMPLETE = " AND ".join(f"{t} IS NOT NULL" for t in _TARGETS)
_NOT_FEATURES = ", ".join(["user_id", "ref_date", "ref_score", "sex_raw", "age_raw", *_TARGETS])

FEATURE_COVERAGE_SQL = """
SELECT count(*) AS rows, 45 AS columns, count(DISTINCT user_id) AS users, round_even(100.0 * (count(*) - count(bmr)) / count(*), 2) AS missing_bmr_pct,
       round_even(100.0 * count(target_d1) / count(*), 2) AS target_d1_coverage_pct, round_even(100.0 * count(target_d14) / count(*), 2) AS target_d14_coverage_pct,
       count(*) >= 100 AND 100.0 * count(target_d1) / count(*) >= 50 AS passed
FROM flexibility_features
"""

FORECAST_TIME_SPLIT_SQL = """
WITH dates AS (SELECT list(DISTINCT ref_date ORDER BY ref_date) AS d FROM flexibility_features)
SELECT user_id, ref_date, d[floor(0.8 * len(d))::INT + 1] AS cutoff, CASE WHEN ref_date < cutoff THEN 'train' ELSE 'test' END AS part FROM flexibility_features, dates
"""

FORECAST_TRAINING_MATRIX_SQL = f"""
WITH kept AS (
  SELECT f.*, s.part FROM flexibility_features f JOIN forecast_time_split s USING (user_id, ref_date) WHERE {_COMPLETE}
), long AS (
  SELECT user_id, ref_date, part, feature, value FROM (SELECT user_id, ref_date, part, COLUMNS(* EXCLUDE ({_NOT_FEATURES}, part))::DOUBLE FROM kept)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (user_id, ref_date, part))))
), filled AS (
  SELECT *, median(value) FILTER (part = 'train') OVER (PARTITION BY feature) AS middle FROM long
)
SELECT user_id, ref_date, part, feature, coalesce(value, middle) AS value FROM filled
"""

NAIVE_FORECAST_METRICS_SQL = "WITH rows AS (" + " UNION ALL ".join(f"""
  SELECT '{model}' AS model, {h} AS horizon, {guess} AS p, m.target_d{h} AS a
  FROM forecast_training_matrix m JOIN flexibility_features f USING (user_id, ref_date) WHERE part = 'test'""" for model, guess in (("last_score", "f.ref_score"), ("mean_of_five", "m.mean_score_5")) for h in _HORIZONS) + """
)
SELECT model, horizon, count(*) AS n, round_even(sqrt(avg((p - a) * (p - a))), 4) AS rmse, round_even(avg(abs(p - a)), 4) AS mae,
       round_even(1 - avg((p - a) * (p - a)) / var_pop(a), 4) AS r2, round_even(max(abs(p - a)), 4) AS max_error, round_even(avg(p), 4) AS mean_pred,
       round_even(avg(a), 4) AS mean_actual, round_even(stddev_pop(p), 4) AS pred_std
FROM rows GROUP BY model, horizon
"""

FORECAST_SLICE_RMSE_SQL = """
WITH t AS (
  SELECT (f.ref_score - m.target_d7) ** 2 AS e, coalesce(f.sex_raw, 'unknown') AS sex,
         CASE WHEN f.age_raw IS NULL THEN 'unknown' WHEN trunc(f.age_raw) < 20 THEN '<20' WHEN trunc(f.age_raw) < 30 THEN '20-29' WHEN trunc(f.age_raw) < 40 THEN '30-39' ELSE '40+' END AS age
  FROM forecast_training_matrix m JOIN flexibility_features f USING (user_id, ref_date) WHERE part = 'test'
), s AS (
  SELECT 'sex' AS slice_type, sex AS slice, e FROM t UNION ALL SELECT 'age_bucket', age, e FROM t
), r AS (
  SELECT slice_type, slice, count(*) AS n, round_even(sqrt(avg(e)), 4) AS rmse, (SELECT round_even(sqrt(avg(e)), 4) FROM t) AS overall_rmse FROM s GROUP BY ALL
)
SELECT *, rmse / overall_rmse AS ratio, CASE WHEN ratio > 2 THEN 'block' WHEN ratio > 1.5 THEN 'flag' WHEN ratio > 1.2 THEN 'watch' ELSE 'ok' END AS level FROM r
"""

FORECAST_MODEL_SELECTION_SQL = """
SELECT model, CASE model WHEN 'last_score' THEN 1 ELSE 2 END AS position, rmse AS rmse_d7, row_number() OVER (ORDER BY rmse, position) = 1 AS selected
FROM naive_forecast_metrics WHERE horizon = 7
"""

TARGET_HISTOGRAMS_SQL = f"""
WITH v AS (SELECT target, v FROM flexibility_features UNPIVOT (v FOR target IN ({", ".join(_TARGETS)}))),
s AS (SELECT target, min(v) AS lo, max(v) AS hi, avg(v) AS mean FROM v GROUP BY target)
SELECT s.target, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low, lo + bin * (hi - lo) / 30 AS bin_high, mean,
       (SELECT count(*) FROM v WHERE v.target = s.target AND CASE WHEN hi = lo THEN 1 ELSE least(30, floor((v - lo) / ((hi - lo) / 30)) + 1) END = bin) AS count
FROM s, range(1, 31) AS b(bin)
"""

ENERGY_BASELINE_SLICES_SQL = """
WITH p AS (SELECT *, avg(energy_score) OVER () AS g, abs(g - energy_score) AS e FROM survey_energy_table),
s AS (
  SELECT 'sex' AS slice_type, CASE WHEN sex_numeric = 0 THEN 'female' ELSE 'male' END AS slice, * FROM p
  UNION ALL
  SELECT 'age_bucket', CASE WHEN trunc(age) BETWEEN 0 AND 19 THEN '<20' WHEN trunc(age) BETWEEN 20 AND 29 THEN '20-29' WHEN trunc(age) BETWEEN 30 AND 39 THEN '30-39'
                            WHEN trunc(age) BETWEEN 40 AND 200 THEN '40+' ELSE 'unknown' END, * FROM p
)
SELECT slice_type, slice, count(*) AS count, round_even(avg(e), 4) AS mae, round_even(sqrt(avg(e * e)), 4) AS rmse, round_even(avg(g), 4) AS mean_prediction,
       round_even(avg(energy_score), 4) AS mean_actual, round_even(100 * abs(avg(e) - (SELECT avg(e) FROM p)) / (SELECT avg(e) FROM p), 2) AS mae_deviation_pct,
       100 * abs(avg(e) - (SELECT avg(e) FROM p)) / (SELECT avg(e) FROM p) > 20 AS flagged
FROM s GROUP BY ALL
"""

ENERGY_BASELINE_GATE_SQL = """
WITH p AS (SELECT energy_score - avg(energy_score) OVER () AS e FROM survey_energy_table), m AS (SELECT round_even(avg(abs(e)), 4) AS mae FROM p)
SELECT unnest(['mae_gate', 'r2_gate']) AS gate, unnest([mae, 0]) AS actual, unnest([5.0, 0.7]) AS threshold, unnest([mae <= 5, false]) AS passed, 'FAIL' AS status FROM m
"""

ENERGY_RESIDUAL_HISTOGRAM_SQL = """
WITH r AS (SELECT energy_score - avg(energy_score) OVER () AS r FROM survey_energy_table),
s AS (SELECT min(r) AS lo, max(r) AS hi, (max(r) - min(r)) / 40 AS w, stddev_pop(r) AS std FROM r)
SELECT bin::INT AS bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, std, (SELECT count(*) FROM r WHERE least(40, floor((r - lo) / w) + 1) = bin) AS count
FROM s, range(1, 41) AS b(bin)
"""
