"""Whole cleaning jobs: write clean and rejected rows, stop when the cleaning gate fails, then write what builds on them.

Folders of a job: ``clean`` (and ``stamina``) hold a snapshot of each run, ``quarantine`` the rejected rows of each run as
CSV, ``run_metrics`` the logged counts, and the others one folder for each run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.plans import lifting, sensor
from vitalframe.plans.runs import latest_snapshot, log_metrics, write_snapshot
from vitalframe.session import ensure_checkpoint_dir, read_table, work_dir

OUTPUT_SCHEMA = "output string, row_count bigint, users bigint"


class GateFailed(RuntimeError):
    """Too many rows were rejected, or none were left; the clean and rejected rows have been written."""


def count_output(output: str, rows: DataFrame, user: str | None) -> DataFrame:
    users = F.count_distinct(user) if user else F.lit(None).cast("bigint")
    return rows.agg(F.lit(output).alias("output"), F.count(F.lit(1)).alias("row_count"), users.alias("users"))


def _write_cleaned(
    tagged: DataFrame, summary: DataFrame, clean: Sequence[str], rejected: Sequence[str], user: str, folder: str, job: str, run_id: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Write the ``clean`` columns of rows without issues and the ``rejected`` columns of the others, and check the gate.

    ``summary`` is the one-row summary of ``tagged``. Returns the clean rows of this run as read back, and the counts of
    both outputs.
    """
    spark = tagged.sparkSession
    good = F.size("issue_codes") == 0
    rows = tagged.filter(good).select(*clean)
    write_snapshot(rows, f"{folder}/clean", dt.datetime.now(dt.timezone.utc))
    counts = summary.first().asDict()
    bad = spark.createDataFrame([], f"{user} bigint")
    if counts["rejected_rows"]:
        path = f"{folder}/quarantine/run={run_id}"
        issues = F.array_join("issue_codes", "; ").alias("issues")
        csv = {"header": True, "escape": '"'}
        tagged.filter(~good).select(*[c for c in rejected if c != "issue_codes"], issues).write.options(**csv).csv(path)
        bad = spark.read.options(multiLine=True, **csv).csv(path)
    logged = {name: value for name, value in counts.items() if isinstance(value, (int, float))}
    log_metrics(spark, f"{folder}/run_metrics", run_id, job, "clean", logged)
    if not counts["passed"]:
        raise GateFailed(f"{job}: {counts['rejected_rows']} of {counts['raw_rows']} rows rejected ({counts['reject_pct']} %), {counts['clean_rows']} clean")
    newest = latest_snapshot(spark, f"{folder}/clean", rows.schema)
    return newest, [count_output("clean", newest, user), count_output("quarantine", bad, user)]


def collect_outputs(parts: list[DataFrame]) -> DataFrame:
    rows = [tuple(r) for part in parts for r in part.collect()]  # one row for each output
    return parts[0].sparkSession.createDataFrame(rows, OUTPUT_SCHEMA)


def sensor_stamina_run(lines: DataFrame, folder: str) -> DataFrame:
    """Clean accelerometer lines, then write the stamina windows and the activity report.

    Returns a row for each output with its rows and users, as read back. Fails when no file matches and, after the clean
    and rejected readings are written, when the cleaning gate fails.
    """
    spark, run_id = lines.sparkSession, uuid.uuid4().hex
    ensure_checkpoint_dir(spark)
    tagged = sensor.tagged_readings(lines).checkpoint()
    columns = [*sensor.OUTPUT_COLUMNS, "line_no"]
    clean, counts = _write_cleaned(
        tagged, sensor.cleaning_summary(tagged), columns, [*sensor.OUTPUT_COLUMNS, "issue_codes"], "user", folder, "sensor_stamina", run_id
    )
    outliers = sensor.magnitude_outliers(clean).first()["outlier_count"]
    log_metrics(spark, f"{folder}/run_metrics", run_id, "sensor_stamina", "outliers", {"outlier_count": outliers})
    windows = sensor.stamina_windows(clean)
    write_snapshot(windows, f"{folder}/stamina", dt.datetime.now(dt.timezone.utc))
    stamina = latest_snapshot(spark, f"{folder}/stamina", windows.schema)
    report = f"{folder}/activity_report/run={run_id}"
    sensor.activity_stamina_stats(stamina).write.parquet(report)
    return collect_outputs([*counts, count_output("stamina", stamina, "user"), count_output("activity_report", spark.read.parquet(report), None)])


def lifting_session_run(raw: DataFrame, folder: str) -> DataFrame:
    """Clean strength sets, then write the sessions of this run's clean sets.

    Returns a row for each output with its rows and users, as read back. Fails when a column is missing and, after the
    clean and rejected sets are written, when the cleaning gate fails.
    """
    spark, run_id = raw.sparkSession, uuid.uuid4().hex
    ensure_checkpoint_dir(spark)
    tagged = lifting.tagged_sets(raw).checkpoint()
    clean, counts = _write_cleaned(
        tagged, lifting.cleaning_summary(tagged), lifting.CLEAN_COLUMNS, lifting.QUARANTINE_COLUMNS, "user_id", folder, "lifting_sessions", run_id
    )
    sessions = f"{folder}/sessions/run={run_id}"
    lifting.strength_sessions(clean).write.parquet(sessions)
    return collect_outputs([*counts, count_output("sessions", spark.read.parquet(sessions), "user_id")])


def sensor_stamina_run_at(spark, root: str) -> DataFrame:
    return sensor_stamina_run(read_table(spark, root, "sensor_lines"), work_dir(spark, "sensor_stamina_run"))


def lifting_session_run_at(spark, root: str) -> DataFrame:
    return lifting_session_run(read_table(spark, root, "lifting_sets"), work_dir(spark, "lifting_session_run"))
