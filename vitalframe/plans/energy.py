"""Energy-score model: features and label from the sleep and lifestyle survey or from the daily app table,
holdout split, a stand-in predictor with its slices, gates and residuals, and Spark ML tree ensembles.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.functions.numbers import round_even
from vitalframe.operators.rules import require_columns
from vitalframe.operators.scalars import with_scalars
from vitalframe.operators.sequence import number_within_groups
from vitalframe.plans.daily import daily_joined_from
from vitalframe.plans.profiles import age_bucket
from vitalframe.session import ensure_checkpoint_dir, read_table, work_dir
from vitalframe.sources.models import ModelVersion, model_folder, newest_version, save_version

FEATURES = [
    "age", "sex_numeric", "bmi_numeric", "sleep_hours", "sleep_satisfaction", "rolling_sleep_hours_7d",
    "bedtime_variability_7d", "avg_accuracy", "int_score", "rolling_int_7d", "bmr", "attempts_count",
]
LABEL = "energy_score"
SURVEY_REQUIRED = [
    "person_id", "gender", "age", "sleep_duration", "quality_of_sleep", "physical_activity_level",
    "bmi_category", "blood_pressure", "heart_rate", "daily_steps",
]
# Survey BMI categories as ordinal codes; anything else counts as normal (1).
BMI_CODES = {"Underweight": 0.0, "Normal": 1.0, "Normal Weight": 1.0, "Overweight": 2.0, "Obese": 3.0}
# Reference body used for the survey's BMR, which has no height or weight: (weight kg, height cm) per sex.
MALE_BODY, FEMALE_BODY = (70.0, 175.0), (60.0, 163.0)
HOLDOUT_SHARE = 0.2
SEED = 42
# Promotion gates of the energy model.
MAE_LIMIT = 5.0
R2_FLOOR = 0.7
SLICE_DEVIATION_PCT = 20.0
RESIDUAL_BINS = 40
#: Spark ML fits that run at a time; each is a long series of small jobs.
CONCURRENT_FITS = 8
#: A training table is cut into partitions of ``ROWS_PER_PARTITION`` until it has ``FEW_PARTITIONS``, from then on into large ones.
ROWS_PER_PARTITION, FEW_PARTITIONS, ROWS_PER_LARGE_PARTITION = 100_000, 3, 250_000
CV_FOLDS = 5
SEARCH_DRAWS = 30


def clip(c: Column, lo: float, hi: float) -> Column:
    """``c`` limited to [lo, hi]; null stays null."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def energy_label(satisfaction: Column, accuracy: Column, attempts: Column) -> Column:
    """Energy score 0-100 from sleep satisfaction, quiz accuracy and activity, 2 decimals half to even;
    null when any input is null (``least``/``greatest`` would skip a null)."""
    raw = F.lit(55.0) * satisfaction + F.lit(35.0) * accuracy + F.lit(10.0) * F.least(attempts, F.lit(5.0)) / 5.0
    known = satisfaction.isNotNull() & accuracy.isNotNull() & attempts.isNotNull()
    return F.when(known, round_even(clip(raw, 0.0, 100.0), 2))


def _is_female(sex: Column) -> Column:
    return F.coalesce(F.lower(F.trim(sex)).isin("female", "f"), F.lit(False))


def survey_energy_table(survey: DataFrame) -> DataFrame:
    """The survey mapped to the twelve model features and the energy label, one row per person."""
    require_columns(survey, SURVEY_REQUIRED, "sleep survey")
    stress = F.col("stress_level") if "stress_level" in survey.columns else F.lit(None)
    sleep_hours = clip(F.col("sleep_duration").cast("double"), 2.0, 14.0)
    satisfaction = (clip(F.col("quality_of_sleep").cast("double"), 1.0, 10.0) - 1) / 9.0
    attempts = round_even(clip(F.coalesce(F.col("physical_activity_level").cast("double"), F.lit(50.0)), 0.0, 100.0) / 20.0, 1)
    accuracy = clip(satisfaction, 0.3, 1.0)
    int_score = clip(F.lit(75.0) * accuracy + F.lit(5.0) * attempts, 0.0, 100.0)
    male = F.coalesce(F.lower(F.trim(F.col("gender"))).isin("male", "m"), F.lit(False))
    age = F.col("age").cast("double")
    (mw, mh), (fw, fh) = MALE_BODY, FEMALE_BODY
    bmr = F.when(male, F.bround(10 * mw + 6.25 * mh - 5 * age + 5, 0)).otherwise(F.bround(10 * fw + 6.25 * fh - 5 * age - 161, 0))
    bmi = F.coalesce(*[F.when(F.col("bmi_category") == k, F.lit(v)) for k, v in BMI_CODES.items()], F.lit(1.0))
    t = survey.select(
        F.col("person_id").cast("string").alias("user_id"), F.col("gender").alias("sex"), age.alias("age"),
        F.when(_is_female(F.col("gender")), 0.0).otherwise(1.0).alias("sex_numeric"), bmi.alias("bmi_numeric"),
        sleep_hours.alias("sleep_hours"), satisfaction.alias("sleep_satisfaction"),
        sleep_hours.alias("rolling_sleep_hours_7d"),
        clip(F.lit(12.0) * F.coalesce(stress.cast("double"), F.lit(5.0)), 5.0, 120.0).alias("bedtime_variability_7d"),
        accuracy.alias("avg_accuracy"), int_score.alias("int_score"), int_score.alias("rolling_int_7d"),
        bmr.alias("bmr"), attempts.alias("attempts_count"), energy_label(satisfaction, accuracy, attempts).alias(LABEL),
    )
    return t.dropna(subset=["sleep_hours", "sleep_satisfaction", "avg_accuracy", "int_score", "bmr", "age"])


def daily_energy_features(joined: DataFrame) -> DataFrame:
    """Model features and energy label of every row of the daily app table; the label is null where an input is missing."""
    bmi_value = F.try_divide(F.col("weight"), F.pow(F.col("height") / 100.0, 2))
    bmi = (F.when((bmi_value > 0) & (bmi_value <= 18.5), 0.0).when((bmi_value > 18.5) & (bmi_value <= 25), 1.0)
           .when((bmi_value > 25) & (bmi_value <= 30), 2.0).when((bmi_value > 30) & (bmi_value <= 100), 3.0).otherwise(1.0))
    attempts = F.col("attempts_count").cast("double")
    label = energy_label(F.col("sleep_satisfaction"), F.col("avg_accuracy"), attempts)
    return joined.select(
        "user_id", "date", "age", F.when(_is_female(F.col("sex")), 0.0).otherwise(1.0).alias("sex_numeric"),
        bmi.alias("bmi_numeric"), "sleep_hours", "sleep_satisfaction", "rolling_sleep_hours_7d", "bedtime_variability_7d",
        "avg_accuracy", "int_score", "rolling_int_7d", "bmr", attempts.alias("attempts_count"), label.alias(LABEL),
    )


def daily_energy_table(joined: DataFrame) -> DataFrame:
    """Model features and energy label from the daily app table; rows without a label are dropped."""
    return daily_energy_features(joined).filter(F.col(LABEL).isNotNull())


def energy_holdout_split(table: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SEED) -> DataFrame:
    """Exactly ceil(share * n) rows in test: the first in the order of a seeded hash of user_id.

    The rows are numbered range by range, so no task holds more than its own range."""
    hashed = table.select("user_id", F.xxhash64(F.lit(seed), F.col("user_id")).alias("_h"))
    numbered = number_within_groups(hashed, [], ["_h", "user_id"])
    size = math.ceil(share * table.count())
    return numbered.select("user_id", F.when(F.col("position") <= size, "test").otherwise("train").alias("part"))


def with_mean_prediction(table: DataFrame) -> DataFrame:
    """Stand-in predictor: every row gets the mean energy score of all rows."""
    mean = table.agg(F.avg(LABEL).alias("prediction"))
    return with_scalars(table, mean)


def energy_baseline_slices(table: DataFrame) -> DataFrame:
    """Errors of the mean prediction by sex and age, and the slices that deviate from the overall error."""
    return prediction_slices(with_mean_prediction(table))


def prediction_slices(predicted: DataFrame) -> DataFrame:
    """Errors of ``prediction`` by sex and age bucket, and whether a slice deviates from the overall error."""
    p = predicted.withColumn("_e", F.col("prediction") - F.col(LABEL))
    label, _ = age_bucket(F.col("age"))
    sliced = p.select(F.lit("sex").alias("slice_type"), F.when(F.col("sex_numeric") == 0, "female").otherwise("male").alias("slice"),
                      "_e", "prediction", LABEL) \
        .unionByName(p.select(F.lit("age_bucket").alias("slice_type"), label.alias("slice"), "_e", "prediction", LABEL))
    overall = p.agg(F.avg(F.abs("_e")).alias("_omae"))
    per = with_scalars(sliced.groupBy("slice_type", "slice").agg(
        F.count(F.lit(1)).alias("count"), F.avg(F.abs("_e")).alias("_mae"), F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("_rmse"),
        F.avg("prediction").alias("_mp"), F.avg(LABEL).alias("_ma"), F.stddev_pop("prediction").alias("_sp"),
    ), overall)
    dev = F.when(F.col("_omae") == 0, 0.0).otherwise(F.abs(F.col("_mae") - F.col("_omae")) * 100 / F.col("_omae"))
    return per.select(
        "slice_type", "slice", "count", round_even(F.col("_mae"), 4).alias("mae"), round_even(F.col("_rmse"), 4).alias("rmse"),
        round_even(F.col("_mp"), 4).alias("mean_prediction"), round_even(F.col("_ma"), 4).alias("mean_actual"),
        round_even(F.col("_sp"), 4).alias("prediction_spread"), round_even(dev, 2).alias("mae_deviation_pct"),
        (dev > SLICE_DEVIATION_PCT).alias("flagged"),
    )


def energy_baseline_gate(table: DataFrame) -> DataFrame:
    p = with_mean_prediction(table).withColumn("_e", F.col("prediction") - F.col(LABEL))
    a = p.agg(F.avg(F.abs("_e")).alias("_mae"), F.avg(F.col("_e") * F.col("_e")).alias("_mse"), F.var_pop(LABEL).alias("_var"))
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).when(F.col("_mse") == 0, 1.0).otherwise(0.0)
    rows = a.select(F.explode(F.array(
        F.struct(F.lit("mae_gate").alias("gate"), round_even(F.col("_mae"), 4).alias("actual"), F.lit(MAE_LIMIT).alias("threshold"),
                 (round_even(F.col("_mae"), 4) <= MAE_LIMIT).alias("passed")),
        F.struct(F.lit("r2_gate").alias("gate"), round_even(r2, 4).alias("actual"), F.lit(R2_FLOOR).alias("threshold"),
                 (round_even(r2, 4) >= R2_FLOOR).alias("passed")),
    )).alias("_g")).select("_g.*")
    both = rows.agg(F.bool_and("passed").alias("_all"))
    return with_scalars(rows, both).select("gate", "actual", "threshold", "passed",
                                       F.when(F.col("_all"), "PASS").otherwise("FAIL").alias("status"))


def energy_residual_histogram(table: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    r = with_mean_prediction(table).select((F.col(LABEL) - F.col("prediction")).alias("r"))
    stats = r.agg(F.min("r").alias("lo"), F.max("r").alias("hi"), F.avg("r").alias("mean"), F.stddev_pop("r").alias("std"))
    width = (F.col("hi") - F.col("lo")) / bins
    counted = with_scalars(r, stats).select(
        F.when(F.col("hi") == F.col("lo"), 1).otherwise(F.least(F.lit(bins), F.floor((F.col("r") - F.col("lo")) / width).cast("int") + 1)).alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.filter(F.col("lo").isNotNull()).select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counted, "bin", "left").select(
        F.col("bin").cast("int"), (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std",
    )


# --- Spark ML tree ensembles -------------------------------------------------------------------------------


def training_frame(table: DataFrame, split: DataFrame) -> DataFrame:
    """``table`` with each row's ``part``, checkpointed in as few partitions as its size needs.

    Every fit reads the rows hundreds of times, and several run at once, so each needless task costs more than the work."""
    ensure_checkpoint_dir(table.sparkSession)
    rows = table.join(split, "user_id").checkpoint()
    count = rows.count()
    partitions = max(min(1 + count // ROWS_PER_PARTITION, FEW_PARTITIONS), 1 + count // ROWS_PER_LARGE_PARTITION)
    return rows.coalesce(partitions).persist()


def _pipeline(model) -> Pipeline:
    """Median imputation fitted on the rows it is trained on, feature vector, then the regressor."""
    filled = [f"{c}_f" for c in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="features", handleInvalid="keep"),
        model,
    ])


def forest() -> RandomForestRegressor:
    """It keeps each row's node in every tree; otherwise each level would pass all rows down from the roots again."""
    return RandomForestRegressor(labelCol=LABEL, featuresCol="features", seed=SEED, numTrees=100, maxDepth=8,
                                 minInstancesPerNode=2, cacheNodeIds=True)


def boosted() -> GBTRegressor:
    return GBTRegressor(labelCol=LABEL, featuresCol="features", seed=SEED, maxIter=150, maxDepth=6, stepSize=0.1,
                        subsamplingRate=0.8, featureSubsetStrategy="0.8", minInstancesPerNode=3)


def _mae() -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="mae")


def energy_cross_validation(train: DataFrame, model=None, folds: int = CV_FOLDS) -> DataFrame:
    """MAE of each of ``folds`` seeded folds of the training rows, with their mean and population std."""
    model = model or forest()
    folded = train.withColumn("_fold", F.pmod(F.xxhash64(F.lit(SEED), F.col("user_id")), F.lit(folds)))

    def held_out_mae(k: int) -> tuple[int, float]:
        fitted = _pipeline(model.copy()).fit(folded.filter(F.col("_fold") != k))
        return k + 1, float(_mae().evaluate(fitted.transform(folded.filter(F.col("_fold") == k))))

    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        rows = list(pool.map(held_out_mae, range(folds)))
    maes = np.array([m for _, m in rows])
    spark = train.sparkSession
    return spark.createDataFrame(
        [(k, m, float(maes.mean()), float(maes.std())) for k, m in rows], "fold int, mae double, mean_mae double, std_mae double"
    )


def search_space(kind: str, draws: int = SEARCH_DRAWS, seed: int = SEED) -> list[dict]:
    rng = np.random.default_rng(seed)
    if kind == "forest":
        return [{"numTrees": int(rng.integers(20, 120)), "maxDepth": int(rng.integers(3, 10)),
                 "minInstancesPerNode": int(rng.integers(1, 8)), "subsamplingRate": float(rng.uniform(0.6, 1.0))}
                for _ in range(draws)]
    return [{"maxIter": int(rng.integers(20, 100)), "maxDepth": int(rng.integers(2, 6)),
             "stepSize": float(rng.uniform(0.03, 0.3)), "subsamplingRate": float(rng.uniform(0.6, 1.0))}
            for _ in range(draws)]


def _cv(kind: str, draws: int, folds: int):
    model = forest() if kind == "forest" else boosted()
    grid = []
    for params in search_space(kind, draws):
        grid.append({getattr(model, k): v for k, v in params.items()})
    return CrossValidator(estimator=_pipeline(model), estimatorParamMaps=grid or ParamGridBuilder().build(),
                          evaluator=_mae(), numFolds=folds, seed=SEED, parallelism=CONCURRENT_FITS), grid


def energy_hyperparameter_search(train: DataFrame, draws: int = SEARCH_DRAWS, folds: int = CV_FOLDS) -> DataFrame:
    """Random search of ``draws`` settings per model family, each scored by ``folds``-fold mean MAE."""
    rows = []
    for kind in ["forest", "boosted"]:
        cv, grid = _cv(kind, draws, folds)
        fitted = cv.fit(train)
        for i, (pm, mae) in enumerate(zip(grid, fitted.avgMetrics)):
            rows.append((kind, i + 1, str({p.name: v for p, v in pm.items()}), float(mae)))
    return train.sparkSession.createDataFrame(rows, "model string, trial int, params string, cv_mae double")


def energy_model_training(table: DataFrame, split: DataFrame, model_dir: str, folds: int = CV_FOLDS) -> DataFrame:
    """Fit forest and boosted models, pick the lower cross-validated MAE, evaluate on the holdout, slice and gate.

    The winner is saved as the newest version in ``model_dir``, with its training medians. One row for each model; the
    winner's has its holdout errors, the slices (sex, age bucket) whose error deviates from the overall one, and the gate.
    """
    data = training_frame(table, split)
    train, test = data.filter(F.col("part") == "train"), data.filter(F.col("part") == "test")
    scores = {}
    for name, model in [("forest", forest()), ("boosted", boosted())]:
        cv = energy_cross_validation(train, model, folds)
        scores[name] = (cv.first()["mean_mae"], model)
    winner = min(scores, key=lambda k: (scores[k][0], k != "forest"))
    fitted = _pipeline(scores[winner][1]).fit(train)
    pred = fitted.transform(test)
    mae = _mae().evaluate(pred)
    r2 = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="r2").evaluate(pred)
    passed = mae <= MAE_LIMIT and r2 >= R2_FLOOR
    slices = prediction_slices(pred)
    medians = fitted.stages[0].surrogateDF.first().asDict()
    save_version(train.sparkSession, model_dir, winner, {"score": fitted}, {c: medians[c] for c in FEATURES}, {"mae": mae, "r2": r2}, passed, {"slices": slices})
    flagged = sorted(f"{r.slice_type}={r.slice}" for r in slices.filter("flagged").collect())
    rows = [(name, float(s), name == winner, float(mae) if name == winner else None,
             float(r2) if name == winner else None, flagged if name == winner else None) for name, (s, _) in scores.items()]
    out = train.sparkSession.createDataFrame(rows, "model string, cv_mae double, selected boolean, test_mae double, test_r2 double, flagged_slices array<string>")
    return out.withColumn("passed", F.when(F.col("selected"), F.lit(passed)))


def daily_energy_scores(joined: DataFrame, model: ModelVersion) -> DataFrame:
    """Energy score (0 to 100) of every row of the daily app table, by a saved model; missing features take its medians."""
    scored = model.parts["score"].transform(model.filled(daily_energy_features(joined).drop(LABEL)))
    return scored.select("user_id", "date", clip(F.col("prediction"), 0.0, 100.0).alias(LABEL))


def energy_tree_importance(table: DataFrame, split: DataFrame) -> DataFrame:
    """Feature importances of the forest fitted on the training part, ranked."""
    train = training_frame(table, split).filter(F.col("part") == "train")
    model = _pipeline(forest()).fit(train).stages[-1]
    imp = model.featureImportances.toArray()
    rows = sorted(zip(FEATURES, map(float, imp)), key=lambda r: (-r[1], r[0]))
    return train.sparkSession.createDataFrame(
        [(i + 1, f, round(v, 6)) for i, (f, v) in enumerate(rows)], "rank int, feature string, importance double"
    )


# Queries over a folder of tables: each takes a session and the folder holding the tables.


def _survey(spark, root: str) -> DataFrame:
    return survey_energy_table(read_table(spark, root, "sleep_survey"))


def survey_energy_table_at(spark, root: str) -> DataFrame:
    return _survey(spark, root)


def daily_energy_table_at(spark, root: str) -> DataFrame:
    return daily_energy_table(daily_joined_from(read_table(spark, root, "app_documents")))


def energy_holdout_split_at(spark, root: str) -> DataFrame:
    return energy_holdout_split(_survey(spark, root))


def energy_baseline_slices_at(spark, root: str) -> DataFrame:
    return energy_baseline_slices(_survey(spark, root))


def energy_baseline_gate_at(spark, root: str) -> DataFrame:
    return energy_baseline_gate(_survey(spark, root))


def energy_residual_histogram_at(spark, root: str) -> DataFrame:
    return energy_residual_histogram(_survey(spark, root))


def _train(spark, root: str) -> DataFrame:
    t = _survey(spark, root)
    return training_frame(t, energy_holdout_split(t)).filter(F.col("part") == "train")


def energy_cross_validation_at(spark, root: str) -> DataFrame:
    return energy_cross_validation(_train(spark, root))


def energy_hyperparameter_search_at(spark, root: str) -> DataFrame:
    return energy_hyperparameter_search(_train(spark, root))


def energy_model_training_at(spark, root: str) -> DataFrame:
    t = _survey(spark, root)
    return energy_model_training(t, energy_holdout_split(t), model_folder(spark, root, "energy"))


def daily_energy_scores_at(spark, root: str) -> DataFrame:
    """Score with the newest energy model; the first run trains one."""
    folder = model_folder(spark, root, "energy")
    model = newest_version(spark, folder)
    if model is None:
        energy_model_training_at(spark, root)
        model = newest_version(spark, folder)
    if model is None:
        raise ValueError("no energy model has passed its gate")
    out = work_dir(spark, "energy-scores")
    daily_energy_scores(daily_joined_from(read_table(spark, root, "app_documents")), model).write.parquet(out)
    return spark.read.parquet(out)


def energy_tree_importance_at(spark, root: str) -> DataFrame:
    t = _survey(spark, root)
    return energy_tree_importance(t, energy_holdout_split(t))
