"""Whole jobs over the daily health table and the food-image set: write every output, check the gate, report what was written.

A job's folder has one folder for each output and ``run_metrics``, to which every run adds. Running again replaces the outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.plans import daily, images
from vitalframe.plans.cleaning_runs import GateFailed, collect_outputs, count_output
from vitalframe.plans.profiles import user_profiles
from vitalframe.plans.runs import log_metrics
from vitalframe.session import ensure_checkpoint_dir, read_table, work_dir

# Texts are written and read back as they are, spaces and line ends included.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _replaced(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` in place of an earlier run's, and read them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _replaced_csv(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").options(**_CSV).csv(path)
    return rows.sparkSession.read.schema(rows.schema).options(multiLine=True, **_CSV).csv(path)


def daily_feature_run(docs: DataFrame, folder: str) -> DataFrame:
    """Write the sleep, quiz and daily tables, then profile, check and slice the daily table as written.

    Returns a row for each output with its rows and users, as read back. Type errors in the documents are logged and don't
    stop the run, nor do anomalies. Fails before writing anything when there is no user profile.
    """
    spark, run_id = docs.sparkSession, uuid.uuid4().hex
    profiles = user_profiles(docs)
    if profiles.isEmpty():
        raise GateFailed("daily_features: no user profiles")
    for row in daily.extract_type_check(docs).collect():
        log_metrics(spark, f"{folder}/run_metrics", run_id, "daily_features", row["source"], {"records": row["records"], "type_errors": row["errors"]})
    sleep = _replaced(daily.sleep_features(docs), f"{folder}/sleep")
    quiz = _replaced(daily.quiz_features(docs), f"{folder}/quiz")
    joined = _replaced(daily.daily_joined(sleep, quiz, profiles).orderBy("user_id", "date"), f"{folder}/daily")
    reports = {"profile": daily.daily_column_profile(joined), "anomalies": daily.daily_anomaly_report(joined), "slices": daily.daily_slice_report(joined)}
    counts = [count_output(name, rows, "user_id") for name, rows in (("sleep", sleep), ("quiz", quiz), ("daily", joined))]
    return collect_outputs([*counts, *[count_output(name, _replaced(rows, f"{folder}/{name}"), None) for name, rows in reports.items()]])


def food_dataset_run(lists: DataFrame, files: DataFrame, responses: DataFrame, folder: str) -> DataFrame:
    """Write manifest, train and validation parts and class counts as CSV, and the alerts if the manifest passes its gate.

    Returns a row for each output with its rows and distinct labels, as read back. When the gate fails, the outputs before
    it stay and the job ends with an error.
    """
    spark, run_id = lists.sparkSession, uuid.uuid4().hex
    ensure_checkpoint_dir(spark)
    manifest = _replaced_csv(images.image_manifest(lists, files), f"{folder}/manifest").checkpoint()
    split = images.image_split(manifest).checkpoint()
    parts = {name: _replaced_csv(split.filter(F.col("part") == name), f"{folder}/{name}") for name in ("train", "val")}
    classes = _replaced_csv(images.class_sizes(parts["train"]), f"{folder}/classes")
    summary = images.image_manifest_summary(manifest).first().asDict()
    log_metrics(spark, f"{folder}/run_metrics", run_id, "food_dataset", "manifest", summary)
    if not summary["passed"]:
        raise GateFailed(f"food_dataset: {summary['missing_pct']} % of the images are missing, {summary['unique_classes']} classes")
    predictions = images.vision_predictions(responses, manifest)
    alerts = images.food_bias_alerts(images.class_balance(manifest), images.split_skew(split), images.label_accuracy(predictions), images.confidence_by_class(predictions))
    outputs = {"manifest": manifest, **parts, "classes": classes}
    counts = [count_output(name, rows, "label") for name, rows in outputs.items()]
    return collect_outputs([*counts, count_output("alerts", _replaced(alerts, f"{folder}/alerts"), None)]).withColumnRenamed("users", "labels")


# Queries over a folder of tables: each takes a session and the folder holding the tables.


def daily_feature_run_at(spark, root: str) -> DataFrame:
    return daily_feature_run(read_table(spark, root, "app_documents"), work_dir(spark, "daily-feature-run"))


def food_dataset_run_at(spark, root: str) -> DataFrame:
    tables = [read_table(spark, root, name) for name in ("image_lists", "image_files", "vision_responses")]
    return food_dataset_run(*tables, work_dir(spark, "food-dataset-run"))
