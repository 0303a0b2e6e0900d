"""Random search over boosted-tree settings for the flexibility forecaster, and how each setting relates to
the cross-validated error.

The search fits Spark ML's ``GBTRegressor`` once per (setting, fold, horizon). Every fit is a distributed
Spark job over the training rows; the fits are independent, so a small thread pool on the driver submits
them concurrently and Spark's scheduler interleaves their tasks. The driver only holds the setting table
(one row per trial) and one RMSE per fit.

Setting names follow the usual boosted-tree vocabulary. They map to Spark's parameters as follows:
``n_estimators`` -> ``maxIter``, ``max_depth`` -> ``maxDepth``, ``learning_rate`` -> ``stepSize``,
``subsample`` -> ``subsamplingRate``, ``colsample_bytree`` -> ``featureSubsetStrategy`` (a fraction of the
features, drawn per tree node in Spark), ``min_child_weight`` -> ``minInstancesPerNode`` (with squared
error each row has unit hessian weight, so both bound the rows in a leaf). Spark's trees have no L1 or L2
penalty on leaf values, so ``reg_alpha`` and ``reg_lambda`` are drawn and reported but do not change the fit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions.numbers import round_even
from vitalframe.plans.forecast import HORIZONS, TARGETS, forecast_training_matrix
from vitalframe.plans.forecast_models import feature_vectors
from vitalframe.session import ensure_checkpoint_dir

TRIALS = 20
FOLDS = 3
SEARCH_SEED = 42
# Candidate values of each boosted-tree setting, sampled uniformly per trial.
SEARCH_SPACE = {
    "n_estimators": [100, 200, 300, 400],
    "max_depth": [3, 4, 5, 6],
    "learning_rate": [0.01, 0.05, 0.1, 0.15, 0.2],
    "subsample": [0.7, 0.8, 0.9, 1.0],
    "colsample_bytree": [0.6, 0.7, 0.8, 1.0],
    "min_child_weight": [1, 3, 5],
    "reg_alpha": [0, 0.05, 0.1, 0.5],
    "reg_lambda": [1.0, 1.5, 2.0],
}
PARAMETERS = list(SEARCH_SPACE)
# Fits submitted to Spark at the same time.
CONCURRENT_FITS = 8


def sample_settings(trials: int = TRIALS, seed: int = SEARCH_SEED, space: dict | None = None) -> list[dict]:
    """``trials`` settings, each value drawn uniformly from its candidate list with a seeded generator."""
    rng = np.random.default_rng(seed)
    space = space or SEARCH_SPACE
    return [{k: v[int(rng.integers(len(v)))] for k, v in space.items()} for _ in range(trials)]


def _estimator(setting: dict, label: str) -> GBTRegressor:
    share = float(setting["colsample_bytree"])
    return GBTRegressor(
        labelCol=label, featuresCol="features", maxIter=int(setting["n_estimators"]),
        maxDepth=int(setting["max_depth"]), stepSize=float(setting["learning_rate"]),
        subsamplingRate=float(setting["subsample"]),
        featureSubsetStrategy="all" if share >= 1.0 else str(share),
        minInstancesPerNode=int(setting["min_child_weight"]), seed=SEARCH_SEED,
    )


def with_folds(rows: DataFrame, folds: int = FOLDS, seed: int = SEARCH_SEED) -> DataFrame:
    """Assign each row a fold from a seeded hash of its key, so the split needs no shuffle and is the same
    on every run and every cluster size."""
    return rows.withColumn("_fold", F.pmod(F.xxhash64("user_id", "ref_date", F.lit(seed)), F.lit(folds)).cast("int"))


def forecast_random_search(matrix: DataFrame, trials: int = TRIALS, folds: int = FOLDS,
                           seed: int = SEARCH_SEED, concurrency: int = CONCURRENT_FITS,
                           space: dict | None = None) -> DataFrame:
    """One row per trial: its setting, the cross-validated RMSE (per fold, the RMSE of each horizon averaged
    over horizons; then averaged over folds), its rank (1 = lowest RMSE) and whether it is the best."""
    spark = matrix.sparkSession
    ensure_checkpoint_dir(spark)
    train = with_folds(feature_vectors(matrix.filter(F.col("part") == "train")), folds, seed)
    train = train.select("_fold", "features", *TARGETS).checkpoint()
    settings = sample_settings(trials, seed, space)

    def fit(job):
        t, k, h = job
        label = f"target_d{h}"
        rows = train.filter(F.col(label).isNotNull())
        fit_rows, held = rows.filter(F.col("_fold") != k), rows.filter(F.col("_fold") == k)
        model = _estimator(settings[t], label).fit(fit_rows)
        rmse = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse").evaluate(
            model.transform(held)
        )
        return t, k, h, float(rmse)

    jobs = [(t, k, h) for t in range(trials) for k in range(folds) for h in HORIZONS]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        results = list(pool.map(fit, jobs))
    per_fold: dict[tuple[int, int], list[float]] = {}
    for t, k, _h, rmse in results:
        per_fold.setdefault((t, k), []).append(rmse)
    cv = [float(np.mean([np.mean(per_fold[(t, k)]) for k in range(folds)])) for t in range(trials)]
    rank = {t: i + 1 for i, t in enumerate(sorted(range(trials), key=lambda t: (cv[t], t)))}
    schema = ("trial int, n_estimators int, max_depth int, learning_rate double, subsample double, "
              "colsample_bytree double, min_child_weight int, reg_alpha double, reg_lambda double, "
              "_cv double, rank int, best boolean")
    table = spark.createDataFrame(
        [
            (t, int(s["n_estimators"]), int(s["max_depth"]), float(s["learning_rate"]), float(s["subsample"]),
             float(s["colsample_bytree"]), int(s["min_child_weight"]), float(s["reg_alpha"]),
             float(s["reg_lambda"]), cv[t], rank[t], rank[t] == 1)
            for t, s in enumerate(settings)
        ],
        schema,
    )
    return table.select("trial", *PARAMETERS, round_even(F.col("_cv"), 4).alias("cv_rmse"), "rank", "best")


def parameter_sensitivity(trials: DataFrame) -> DataFrame:
    """Per numeric search parameter, the Pearson correlation of its values with the negated cross-validated
    RMSE over the trials, 4 decimals; positive means larger values did better. 0 when the correlation is
    undefined (fewer than two trials or a constant side)."""
    score = -F.col("cv_rmse").cast("double")
    long = trials.select(score.alias("_score"), *[F.col(p).cast("double").alias(p) for p in PARAMETERS]).unpivot(
        "_score", PARAMETERS, "parameter", "value"
    )
    # covariance over the product of deviations; try_divide turns a constant side into null, not an error
    r = F.try_divide(F.covar_samp("value", "_score"), F.stddev_samp("value") * F.stddev_samp("_score"))
    return long.groupBy("parameter").agg(
        F.when(r.isNull() | F.isnan(r), F.lit(0.0)).otherwise(round_even(r, 4)).alias("correlation")
    ).orderBy(F.array_position(F.array(*[F.lit(p) for p in PARAMETERS]), F.col("parameter")))


def _matrix(spark, root: str) -> DataFrame:
    from vitalframe.plans.forecast_models import _flex

    return forecast_training_matrix(_flex(spark, root))


def forecast_random_search_at(spark, root: str) -> DataFrame:
    return forecast_random_search(_matrix(spark, root))


def parameter_sensitivity_at(spark, root: str) -> DataFrame:
    return parameter_sensitivity(forecast_random_search(_matrix(spark, root)))
