"""Run bookkeeping: an append-only run metrics table and run-time partitioned snapshots."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalframe.plans import sensor

METRICS_SCHEMA = "run_id string, logged_at timestamp, job string, step string, metric string, value double"


def log_metrics(spark: SparkSession, table_dir: str, run_id: str, job: str, step: str, values: dict) -> None:
    """Append one row per metric to the metrics table; existing rows are never rewritten."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(run_id, now, job, step, name, float(v) if v is not None else None) for name, v in values.items()]
    spark.createDataFrame(rows, METRICS_SCHEMA).write.mode("append").parquet(table_dir)


def sensor_cleaning_run(lines: DataFrame, out_dir: str, metrics_dir: str, run_id: str | None = None) -> str:
    """Write clean and rejected readings in one pass, logging the cleaning counts taken during that write,
    then the outlier count of the clean readings."""
    spark = lines.sparkSession
    run_id = run_id or uuid.uuid4().hex
    tagged = sensor.tagged_readings(lines)
    is_clean = F.size("issue_codes") == 0
    obs = Observation(f"clean_{run_id}")
    observed = tagged.observe(
        obs,
        F.coalesce(F.sum("copies"), F.lit(0)).alias("raw_rows"), F.count(F.lit(1)).alias("kept_rows"),
        F.count(F.when(is_clean, 1)).alias("clean_rows"), F.count(F.when(~is_clean, 1)).alias("rejected_rows"),
    )
    observed.withColumn("outcome", F.when(is_clean, "clean").otherwise("rejected")).write.mode("overwrite") \
        .partitionBy("outcome").parquet(f"{out_dir}/readings")
    m = obs.get
    raw = m["raw_rows"]
    reject_pct = round(100.0 * m["rejected_rows"] / raw, 2) if raw else 0.0
    log_metrics(spark, metrics_dir, run_id, "sensor_cleaning", "clean", {
        "raw_rows": raw, "duplicate_rows": raw - m["kept_rows"], "clean_rows": m["clean_rows"],
        "rejected_rows": m["rejected_rows"], "reject_pct": reject_pct,
    })
    clean = spark.read.parquet(f"{out_dir}/readings/outcome=clean").select(*sensor.OUTPUT_COLUMNS, "line_no")
    outliers = sensor.magnitude_outliers(clean).first()
    log_metrics(spark, metrics_dir, run_id, "sensor_cleaning", "outliers", {"outlier_count": outliers["outlier_count"]})
    return run_id


def write_snapshot(df: DataFrame, root: str, run_ts: dt.datetime) -> None:
    """Add ``df`` as the snapshot of a run under ``run_ts=`` (earlier snapshots stay)."""
    stamped = df.withColumn("run_ts", F.lit(run_ts).cast("timestamp"))
    stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_ts").parquet(root)


def latest_snapshot(spark: SparkSession, root: str, schema: str | StructType) -> DataFrame:
    """Rows of the newest snapshot only, in the columns of ``schema``, or no rows when there is none.

    The newest run time comes from the partition column alone (no data columns are read); the filter on it
    prunes every other run's files.
    """
    empty = spark.createDataFrame([], schema)
    try:
        snaps = spark.read.parquet(root)
    except Exception as err:  # a missing folder means no snapshot yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty
        raise
    newest = snaps.agg(F.max("run_ts").alias("m")).first()["m"]
    if newest is None:
        return empty
    return snaps.filter(F.col("run_ts") == F.lit(newest)).select(*empty.columns)


def run_metrics_log_in(lines: DataFrame, work_dir: str) -> DataFrame:
    """One cleaning run into ``work_dir``; returns the rows it appended to the metrics table."""
    run_id = sensor_cleaning_run(lines, f"{work_dir}/output", f"{work_dir}/run_metrics")
    return lines.sparkSession.read.parquet(f"{work_dir}/run_metrics").filter(F.col("run_id") == run_id)


def run_metrics_log_at(spark, root: str) -> DataFrame:
    from vitalframe.session import read_table, work_dir

    return run_metrics_log_in(read_table(spark, root, "sensor_lines"), work_dir(spark, "sensor_cleaning_run"))
