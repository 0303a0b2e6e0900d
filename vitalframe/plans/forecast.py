"""Score forecasting for flexibility and strength sessions: feature tables, time split, model-ready matrix,
stand-in forecasters, ridge regression, error slices, selection and promotion gates.

Everything model-related runs as Spark aggregates: medians, means, Gram matrices and error sums are single
distributed aggregates whose results are a few numbers per feature, and the small linear systems are
solved on the driver from those sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions import json as J
from vitalframe.functions.numbers import pct, round_even
from vitalframe.functions.times import parse_first_timestamp
from vitalframe.operators.medians import exact_medians
from vitalframe.operators.sequence import number_within_groups
from vitalframe.operators.sessions import HORIZONS, history_features
from vitalframe.plans import lifting
from vitalframe.plans.profiles import user_profiles
from vitalframe.session import ensure_checkpoint_dir, work_dir
from vitalframe.sources.documents import latest_versions, user_of
from vitalframe.operators.scalars import with_scalars

TARGETS = [f"target_d{h}" for h in HORIZONS]
# Session dates of flexibility workouts, tried in this order.
FLEX_DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy"]
# Share of distinct reference dates before the cutoff (training part).
TRAIN_SHARE = 0.8
# Feature-table gates: minimum rows and day-1 target coverage.
MIN_FEATURE_ROWS = 100
MIN_D1_COVERAGE_PCT = 50.0
# Day-7 RMSE limits for promotion.
FLEXIBILITY_RMSE_LIMIT = 10.0
STRENGTH_RMSE_LIMIT = 2000.0
GATE_HORIZON = 7
# Ridge penalty on the weights of standardised features.
RIDGE_ALPHA = 1.0
# Slice error ratio levels, checked from the most severe.
SLICE_LEVELS = [(2.0, "block"), (1.5, "flag"), (1.2, "watch")]
# Deployed model comparison: worse than this factor of the deployed RMSE blocks promotion.
DEPLOYED_TOLERANCE = 1.10
HISTOGRAM_BINS = 30
EXPLAIN_ROWS = 1000
EXPLAIN_SEED = 42

FLEX_LAGS = [("score_after", "score"), ("effort_level", "effort"), ("session_duration_min", "duration"),
             ("sit_and_reach_cm", "reach")]
STRENGTH_LAGS = [("max_1rm", "max_1rm"), ("avg_1rm", "avg_1rm"), ("total_1rm_volume", "volume"),
                 ("strength_score", "strength")]
NOT_FEATURES = {"user_id", "ref_date", "ref_score", "sex_raw", "age_raw", *TARGETS}


def flexibility_sessions(docs: DataFrame) -> DataFrame:
    """Newest version of each flexibility workout with a date and a final score."""
    latest = latest_versions(docs, "flexibility_workouts").select("doc_path", J.parse(F.col("doc")).alias("_v"))
    v = F.col("_v")
    return latest.select(
        user_of(F.col("doc_path")).alias("user_id"),
        "doc_path",
        parse_first_timestamp(J.text(v, "date"), FLEX_DATE_FORMATS).alias("ref_date"),
        J.number(v, "score_after").alias("score_after"),
        J.number(v, "effort_level").alias("effort_level"),
        J.number(v, "session_duration_min").alias("session_duration_min"),
        J.number(v, "sit_and_reach_cm").alias("sit_and_reach_cm"),
        J.number(v, "streak_days").cast("int").alias("current_streak"),
    ).filter(F.col("ref_date").isNotNull() & F.col("score_after").isNotNull())


def flexibility_features(docs: DataFrame) -> DataFrame:
    """Forecast rows of flexibility sessions with profile attributes."""
    h = history_features(flexibility_sessions(docs), "user_id", "ref_date", "score_after", FLEX_LAGS, tie="doc_path")
    effort = [F.col(f"effort_lag_{k}") for k in range(1, 6)]
    n_eff = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in effort), F.lit(0))
    mean_effort = F.when(n_eff > 0, sum((F.coalesce(c, F.lit(0.0)) for c in effort), F.lit(0.0)) / n_eff)
    prof = user_profiles(docs).select(
        "user_id", "age", "sex_encoded", "bmr", F.col("age_bucket_enc").cast("double").alias("age_bucket_enc"),
        F.col("sex").alias("sex_raw"), F.col("age").alias("age_raw"),
    )
    lag_cols = [F.col(f"{p}_lag_{k}") for p in ["score", "effort", "duration", "reach"] for k in range(1, 6)]
    out = h.select(
        "user_id", "ref_date", F.col("score_after").alias("ref_score"),
        *lag_cols,
        *[F.col(f"days_ago_lag_{k}").cast("double").alias(f"days_ago_lag_{k}") for k in range(1, 6)],
        F.col("workout_count_7d").cast("int").alias("workout_count_7d"),
        F.col("workout_count_14d").cast("int").alias("workout_count_14d"),
        F.col("days_since_last").cast("int").alias("days_since_last"),
        "current_streak", "mean_score_5", "score_trend_5", mean_effort.alias("mean_effort_5"), *TARGETS,
    )
    return out.join(prof, "user_id", "left")


def strength_features(sessions: DataFrame) -> DataFrame:
    """Forecast rows of strength sessions (lifting users have no profiles)."""
    h = history_features(sessions, "user_id", "date", "strength_score", STRENGTH_LAGS)
    lag_cols = [F.col(f"{p}_lag_{k}") for p in ["max_1rm", "avg_1rm", "volume", "strength"] for k in range(1, 6)]
    return h.select(
        "user_id", F.col("date").alias("ref_date"), F.col("strength_score").alias("ref_score"), *lag_cols,
        *[F.col(f"days_ago_lag_{k}") for k in range(1, 6)], "days_since_last",
        F.col("workout_count_7d").cast("bigint").alias("workout_count_7d"),
        F.col("workout_count_14d").cast("bigint").alias("workout_count_14d"),
        "mean_score_5", "score_trend_5", *TARGETS,
    )


def feature_coverage(features: DataFrame) -> DataFrame:
    """Rows, columns, users, missing BMR and target coverage of the feature table, with its gate."""
    n = F.count(F.lit(1))
    agg = features.agg(
        n.alias("rows"),
        F.count_distinct("user_id").alias("users"),
        pct(n - F.count("bmr"), n).alias("missing_bmr_pct"),
        pct(F.count("target_d1"), n).alias("target_d1_coverage_pct"),
        pct(F.count("target_d14"), n).alias("target_d14_coverage_pct"),
    )
    return agg.select(
        "rows", F.lit(len(features.columns)).alias("columns"), "users", "missing_bmr_pct",
        "target_d1_coverage_pct", "target_d14_coverage_pct",
        ((F.col("rows") >= MIN_FEATURE_ROWS) & (F.col("target_d1_coverage_pct") >= MIN_D1_COVERAGE_PCT)).alias("passed"),
    )


def time_cutoff(features: DataFrame) -> DataFrame:
    """One row: the distinct ``ref_date`` at zero-based position floor(0.8 n) of the n sorted distinct dates.

    The distinct dates are numbered with a range-partitioned sort (no single-task window), then the one at
    that position is picked against the count.
    """
    dates = features.select("ref_date").distinct()
    numbered = number_within_groups(dates, [], ["ref_date"], out="_pos")
    n = dates.agg(F.count(F.lit(1)).alias("_n"))
    return with_scalars(numbered, n).filter(
        F.col("_pos") == F.floor(F.col("_n") * F.lit(TRAIN_SHARE)) + 1
    ).select(F.col("ref_date").alias("cutoff"))


def forecast_time_split(features: DataFrame) -> DataFrame:
    """Every feature row tagged train (before the cutoff date) or test."""
    return with_scalars(features.select("user_id", "ref_date"), time_cutoff(features)).select(
        "user_id", "ref_date", "cutoff",
        F.when(F.col("ref_date") < F.col("cutoff"), "train").otherwise("test").alias("part"),
    )


def feature_names(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in NOT_FEATURES]


def complete_targets(features: DataFrame) -> DataFrame:
    """Rows for which every horizon has a target."""
    return features.dropna(subset=TARGETS)


def forecast_training_matrix(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows with all targets, features as doubles with nulls filled by exact training medians, tagged by part.

    The columns in ``keep`` are added unchanged. The features are saved first, as the cutoff and the medians read them too.
    """
    ensure_checkpoint_dir(features.sparkSession)
    features = features.checkpoint()
    names = feature_names(features)
    rows = with_scalars(complete_targets(features), time_cutoff(features)).select(
        "user_id", "ref_date",
        F.when(F.col("ref_date") < F.col("cutoff"), "train").otherwise("test").alias("part"),
        *[F.col(c).cast("double").alias(c) for c in names], *[F.col(t).cast("double").alias(t) for t in TARGETS], *keep,
    )
    medians = exact_medians(rows.filter(F.col("part") == "train"), names)
    return rows.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in medians.items() if m is not None})


def regression_metrics(df: DataFrame, pred: Column, actual: Column, group: Sequence[Column]) -> DataFrame:
    """n, rmse, mae, r2, max_error, mean_pred, mean_actual and population std of predictions per group."""
    err = pred - actual
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.var_pop(actual).alias("_var"),
        F.max(F.abs(err)).alias("_max"),
        F.avg(pred).alias("_mp"),
        F.avg(actual).alias("_ma"),
        F.stddev_pop(pred).alias("_sp"),
    )
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).when(F.col("_mse") == 0, 1.0).otherwise(0.0)
    return agg.select(
        *[c for c in agg.columns if not c.startswith("_") and c != "n"], "n",
        round_even(F.sqrt("_mse"), 4).alias("rmse"), round_even(F.col("_mae"), 4).alias("mae"),
        round_even(r2, 4).alias("r2"), round_even(F.col("_max"), 4).alias("max_error"),
        round_even(F.col("_mp"), 4).alias("mean_pred"), round_even(F.col("_ma"), 4).alias("mean_actual"),
        round_even(F.col("_sp"), 4).alias("pred_std"),
    )


def _by_horizon(df: DataFrame, predictions: dict[str, Column]) -> DataFrame:
    """Long table ``(model, horizon, prediction, actual)`` of test rows."""
    rows = [
        F.struct(F.lit(m).alias("model"), F.lit(h).alias("horizon"), p.alias("prediction"),
                 F.col(f"target_d{h}").alias("actual"))
        for m, p in predictions.items() for h in HORIZONS
    ]
    return df.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def naive_test_rows(features: DataFrame) -> DataFrame:
    return forecast_training_matrix(features, ["ref_score", "sex_raw", "age_raw"]).filter(F.col("part") == "test")


def naive_forecast_metrics(features: DataFrame) -> DataFrame:
    """Metrics per stand-in model (last score, mean of five) and horizon on the test rows."""
    long = _by_horizon(naive_test_rows(features), {"last_score": F.col("ref_score"), "mean_of_five": F.col("mean_score_5")})
    m = regression_metrics(long, F.col("prediction"), F.col("actual"), [F.col("model"), F.col("horizon")])
    return m.select("model", F.col("horizon").cast("int").alias("horizon"), "n", "rmse", "mae", "r2", "max_error",
                    "mean_pred", "mean_actual", "pred_std")


def _age_slice(age: Column) -> Column:
    whole = F.when(age < 0, F.ceil(age)).otherwise(F.floor(age))
    return (F.when(age.isNull(), "unknown").when(whole < 20, "<20").when(whole < 30, "20-29")
            .when(whole < 40, "30-39").otherwise("40+"))


def slice_rmse(rows: DataFrame, prediction: Column) -> DataFrame:
    """Day-7 error of ``prediction`` per sex and age slice against the overall error, with its severity level."""
    t = rows.withColumn("_e2", F.pow(prediction - F.col(f"target_d{GATE_HORIZON}"), 2))
    overall = t.agg(round_even(F.sqrt(F.avg("_e2")), 4).alias("overall_rmse"))
    slices = F.inline(F.array(
        F.struct(F.lit("sex").alias("slice_type"), F.coalesce(F.col("sex_raw"), F.lit("unknown")).alias("slice")),
        F.struct(F.lit("age_bucket").alias("slice_type"), _age_slice(F.col("age_raw")).alias("slice")),
    ))
    per = with_scalars(t.select("_e2", slices).groupBy("slice_type", "slice").agg(
        F.count(F.lit(1)).alias("n"), round_even(F.sqrt(F.avg("_e2")), 4).alias("rmse")
    ), overall)
    ratio = F.when(F.col("overall_rmse") != 0, F.col("rmse") / F.col("overall_rmse"))
    level = F.when(F.col("overall_rmse") == 0, "ok")
    for bound, name in SLICE_LEVELS:
        level = level.when(ratio > bound, name)
    return per.select("slice_type", "slice", "n", "rmse", "overall_rmse", ratio.alias("ratio"), level.otherwise("ok").alias("level"))


def forecast_slice_rmse(features: DataFrame) -> DataFrame:
    """Day-7 errors of the last score by sex and age."""
    return slice_rmse(naive_test_rows(features), F.col("ref_score"))


CANDIDATES = ["last_score", "mean_of_five"]


def forecast_model_selection(metrics: DataFrame) -> DataFrame:
    """Candidates in order with their day-7 RMSE; the lowest rounded RMSE wins, the earlier on ties."""
    pos = F.array_position(F.array(*[F.lit(c) for c in CANDIDATES]), F.col("model")).cast("int")
    c = metrics.filter((F.col("horizon") == GATE_HORIZON) & F.col("model").isin(*CANDIDATES)).select(
        "model", pos.alias("position"), round_even(F.col("rmse"), 4).alias("rmse_d7")
    )
    best = c.agg(F.min(F.struct("rmse_d7", "position")).alias("_b"))
    return with_scalars(c, best).select("model", "position", "rmse_d7", (F.col("position") == F.col("_b.position")).alias("selected"))


def forecast_model_gates(selection: DataFrame, slices: DataFrame, limit: float = FLEXIBILITY_RMSE_LIMIT,
                         deployed_rmse: float | None = None) -> DataFrame:
    """Promotion decision for the selected model: error limit, slice bias block, deployed comparison."""
    chosen = selection.filter("selected").select("model", "rmse_d7")
    blocked = slices.agg(F.coalesce(F.max(F.col("level") == "block"), F.lit(False)).alias("bias_blocked"))
    r = F.col("rmse_d7")
    passed = (r <= limit) & ~F.col("bias_blocked")
    if deployed_rmse is None:
        comparison = F.lit("first_deploy")
    else:
        d = F.lit(float(deployed_rmse))
        comparison = F.when(r > d * DEPLOYED_TOLERANCE, "blocked").when(r < d, "improved").otherwise("similar")
    return with_scalars(chosen, blocked).select(
        "model", "rmse_d7", "bias_blocked", passed.alias("passed"), comparison.alias("comparison"),
        (passed & (comparison != "blocked")).alias("promote"),
    )


def standardisation(train: DataFrame, names: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Train mean and population std of each feature (one aggregate; only 2 numbers per feature return)."""
    row = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)],
                    *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(names)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(names)}


def standardised(names: Sequence[str], stats: dict[str, tuple[float, float]]) -> list[Column]:
    """z-score columns; a feature with no values or zero spread is 0."""
    cols = []
    for c in names:
        m, s = stats[c]
        if m is None or s is None or s == 0:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(F.coalesce((F.col(c) - F.lit(m)) / F.lit(s), F.lit(0.0)).alias(c))
    return cols


def fit_ridge(train_z: DataFrame, names: Sequence[str], targets: Sequence[str], alpha: float = RIDGE_ALPHA):
    """Intercept and weights per target minimising sum (y - c - z.b)^2 + alpha |b|^2 (c unpenalised)."""
    spread = train_z.agg(F.count(F.lit(1)).alias("n"), *[F.stddev_pop(c).alias(c) for c in [*names, *targets]]).first()
    used = [c for c in names if spread[c]]  # a constant feature has weight zero
    rows = VectorAssembler(inputCols=used, outputCol="_features").transform(train_z).select("_features", *targets).persist()
    fits = {}
    for y in targets:
        # Spark minimises the mean error of a target divided by its deviation, so the penalty is scaled alike.
        penalty = alpha * (spread[y] or 1.0) / spread["n"]
        ridge = LinearRegression(featuresCol="_features", labelCol=y, regParam=penalty, standardization=False, solver="normal")
        model = ridge.fit(rows)
        weights = dict(zip(used, model.coefficients.toArray(), strict=True))
        fits[y] = (float(model.intercept), np.array([weights.get(c, 0.0) for c in names]))
    rows.unpersist()
    return fits


def ridge_models(matrix: DataFrame):
    """Standardisation stats and one ridge fit per horizon from the training part of the matrix."""
    names = [c for c in matrix.columns if c not in {"user_id", "ref_date", "part", *TARGETS}]
    train = matrix.filter(F.col("part") == "train")
    stats = standardisation(train, names)
    fits = fit_ridge(train.select(*standardised(names, stats), *TARGETS), names, TARGETS)
    return names, stats, {h: fits[f"target_d{h}"] for h in HORIZONS}


def _linear(names, c, b) -> Column:
    expr = F.lit(float(c))
    for name, w in zip(names, b):
        expr = expr + F.lit(float(w)) * F.col(name)
    return expr


def forecast_ridge_predictions(matrix: DataFrame) -> DataFrame:
    """One ridge prediction per test row and horizon, with the actual target."""
    ensure_checkpoint_dir(matrix.sparkSession)
    matrix = matrix.checkpoint()
    names, stats, fits = ridge_models(matrix)
    test = matrix.filter(F.col("part") == "test").select("user_id", "ref_date", *standardised(names, stats), *TARGETS)
    rows = [F.struct(F.lit(h).alias("horizon"), _linear(names, *fits[h]).alias("prediction"),
                     F.col(f"target_d{h}").alias("actual")) for h in HORIZONS]
    return test.select("user_id", "ref_date", F.explode(F.array(*rows)).alias("_r")).select(
        "user_id", "ref_date", "_r.horizon", "_r.prediction", "_r.actual"
    )


def explain_sample(features: DataFrame, rows: int = EXPLAIN_ROWS, seed: int = EXPLAIN_SEED) -> DataFrame:
    """Exactly min(rows, n) feature rows chosen by a seeded hash of the row key.

    A global sort with a limit plans as a top-k: every task keeps at most ``rows`` candidates.
    """
    h = F.xxhash64(F.lit(seed), F.col("user_id"), F.col("ref_date"))
    return features.select("user_id", "ref_date", "ref_score").orderBy(h, "user_id", "ref_date").limit(rows)


def linear_feature_attribution(matrix: DataFrame, sample: DataFrame, top: int = 10) -> DataFrame:
    """Top features by mean |b_f z_f| of the day-7 ridge fit over the sampled rows."""
    ensure_checkpoint_dir(matrix.sparkSession)
    matrix = matrix.checkpoint()
    names, stats, fits = ridge_models(matrix)
    _, b = fits[GATE_HORIZON]
    rows = matrix.join(sample.select("user_id", "ref_date"), ["user_id", "ref_date"]).select(*standardised(names, stats))
    means = rows.agg(*[F.avg(F.abs(F.lit(float(w)) * F.col(c))).alias(c) for c, w in zip(names, b)])
    long = means.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), round_even(F.col(c), 5).alias("importance")) for c in names
    ])).alias("_f")).select("_f.*")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return long.orderBy(F.col("importance").desc(), "feature").limit(top).select(
        F.row_number().over(order).cast("int").alias("rank"), "feature", "importance"
    )


def target_histograms(features: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms of each forecast target, empty bins included."""
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("v")) for t in TARGETS
    ])).alias("_t")).select("_t.*").filter(F.col("v").isNotNull())
    stats = long.groupBy("target").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.avg("v").alias("mean"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = long.join(F.broadcast(stats), "target").select(
        "target",
        F.when(F.col("hi") == F.col("lo"), 1).otherwise(
            F.least(F.lit(bins), F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1)
        ).alias("bin"),
    ).groupBy("target", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(binned, ["target", "bin"], "left").select(
        "target", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean",
    )


def strength_naive_forecast_metrics(features: DataFrame, limit: float = STRENGTH_RMSE_LIMIT) -> DataFrame:
    """Last-score stand-in errors per horizon on the strength test rows, gated on the day-7 RMSE.

    The cutoff is taken from the rows with all targets, as the log ends too early for the latest ones. Rows without a last
    score have no prediction. Every horizon has a row; without test rows its metrics are null and the gate fails.
    """
    ensure_checkpoint_dir(features.sparkSession)
    complete = complete_targets(features).checkpoint()
    test = with_scalars(complete, _one_row(time_cutoff(complete), "cutoff")).filter("ref_date >= cutoff and ref_score is not null")
    m = regression_metrics(_by_horizon(test, {"last_score": F.col("ref_score")}), F.col("prediction"), F.col("actual"), [F.col("horizon")])
    m = m.sparkSession.createDataFrame([(h,) for h in HORIZONS], "horizon int").join(m, "horizon", "left")
    gate = m.filter(F.col("horizon") == GATE_HORIZON).agg(F.coalesce(F.max(F.col("rmse") <= limit), F.lit(False)).alias("passed"))
    return with_scalars(m, gate).select("horizon", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rmse", "mae", "r2", "passed")


def _one_row(rows: DataFrame, column: str) -> DataFrame:
    """The value of a table with one row at most; null if it has none."""
    return rows.agg(F.max(column).alias(column))


class FeatureGateFailed(RuntimeError):
    """A feature table has too few rows or too few targets; it has been written."""


def write_feature_table(features: DataFrame, path: str) -> DataFrame:
    """Write a forecast table to ``path`` and read it back. Fails when it has too few rows or day-1 targets to train on."""
    features.write.parquet(path)
    written = features.sparkSession.read.parquet(path)
    rows, targets = written.agg(F.count(F.lit(1)), F.count("target_d1")).first()
    if rows < MIN_FEATURE_ROWS or 100.0 * targets < MIN_D1_COVERAGE_PCT * rows:
        raise FeatureGateFailed(f"{rows} rows, {targets} with a day-1 target")
    return written


# Queries over a folder of tables: each takes a session and the folder holding the tables.


def _t(spark, root: str, name: str) -> DataFrame:
    from vitalframe.session import read_table

    return read_table(spark, root, name)


def _flex(spark, root: str) -> DataFrame:
    return flexibility_features(_t(spark, root, "app_documents"))


def _strength(spark, root: str) -> DataFrame:
    return strength_features(lifting.strength_sessions(lifting._clean(spark, root)))


def flexibility_features_at(spark, root: str) -> DataFrame:
    return write_feature_table(_flex(spark, root), work_dir(spark, "flexibility-features"))


def strength_features_at(spark, root: str) -> DataFrame:
    return write_feature_table(_strength(spark, root), work_dir(spark, "strength-features"))


def feature_coverage_at(spark, root: str) -> DataFrame:
    return feature_coverage(_flex(spark, root))


def forecast_time_split_at(spark, root: str) -> DataFrame:
    return forecast_time_split(_flex(spark, root))


def forecast_training_matrix_at(spark, root: str) -> DataFrame:
    return forecast_training_matrix(_flex(spark, root))


def naive_forecast_metrics_at(spark, root: str) -> DataFrame:
    return naive_forecast_metrics(_flex(spark, root))


def forecast_slice_rmse_at(spark, root: str) -> DataFrame:
    return forecast_slice_rmse(_flex(spark, root))


def forecast_model_selection_at(spark, root: str) -> DataFrame:
    return forecast_model_selection(naive_forecast_metrics(_flex(spark, root)))


def forecast_model_gates_at(spark, root: str) -> DataFrame:
    f = _flex(spark, root)
    return forecast_model_gates(forecast_model_selection(naive_forecast_metrics(f)), forecast_slice_rmse(f))


def forecast_ridge_predictions_at(spark, root: str) -> DataFrame:
    return forecast_ridge_predictions(forecast_training_matrix(_flex(spark, root)))


def linear_feature_attribution_at(spark, root: str) -> DataFrame:
    f = _flex(spark, root)
    return linear_feature_attribution(forecast_training_matrix(f), explain_sample(f))


def target_histograms_at(spark, root: str) -> DataFrame:
    return target_histograms(_flex(spark, root))


def explain_sample_at(spark, root: str) -> DataFrame:
    return explain_sample(_flex(spark, root))


def strength_naive_forecast_metrics_at(spark, root: str) -> DataFrame:
    return strength_naive_forecast_metrics(_strength(spark, root))
