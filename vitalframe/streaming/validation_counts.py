"""Streaming validation counts: documents, errors and warnings per collection and day as documents arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.functions import json as J
from vitalframe.plans.validation import (
    DATE_PATTERN, MAX_ERROR_PCT, MIN_DOCS_FOR_GATE, finding_counts, metric_event_checks, quiz_attempt_checks,
    sleep_log_checks,
)

# Repeated deliveries of a version arrive close together in update_time; older ones are let go from the state.
DEDUP_LATENESS = "1 day"
CHECKED = {"metric_events": metric_event_checks, "sleep_logs": sleep_log_checks, "quiz_attempts": quiz_attempt_checks}


def _valid_day(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def version_counts(versions: DataFrame) -> DataFrame:
    """Per document version of a checked collection: collection, day, errors and warnings."""
    v = F.col("_v")
    parsed = versions.filter(F.col("collection").isin(*CHECKED)).select("collection", "doc", J.parse(F.col("doc")).alias("_v"))
    quiz_day = F.to_date(F.try_to_timestamp(J.text(v, "timestamp")))
    day = (F.when(F.col("collection") == "metric_events", _valid_day(J.text(v, "day")))
           .when(F.col("collection") == "sleep_logs", _valid_day(J.text(v, "date")))
           .otherwise(quiz_day))
    errors, warnings = F.lit(0), F.lit(0)
    for coll, checks in CHECKED.items():
        e, w = finding_counts(checks)
        errors = F.when(F.col("collection") == coll, e).otherwise(errors)
        warnings = F.when(F.col("collection") == coll, w).otherwise(warnings)
    return parsed.select("collection", day.alias("day"), errors.alias("errors"), warnings.alias("warnings"))


def summarise(counts: DataFrame) -> DataFrame:
    agg = counts.groupBy("collection", "day").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("errors").cast("bigint").alias("errors"),
        F.sum("warnings").cast("bigint").alias("warnings"),
    )
    return agg


def verdict(summary: DataFrame) -> DataFrame:
    raw = F.when(F.col("docs") > 0, F.col("errors") * 100.0 / F.col("docs")).otherwise(0.0)
    return summary.select(
        "collection", "day", "docs", "errors", "warnings", F.bround(raw, 2).alias("error_pct"),
        ((F.col("docs") < MIN_DOCS_FOR_GATE) | (raw <= MAX_ERROR_PCT)).alias("passed"),
    )


def start_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, schema: str,
                 available_now: bool = True):
    """Start the stream: distinct versions, per-version findings, running counts per collection and day.

    The running aggregate lives in the checkpointed state store (one row per collection and day); each
    trigger rewrites the full count table at ``table_dir``.
    """
    versions = (
        spark.readStream.schema(schema).parquet(source_dir)
        .withWatermark("update_time", DEDUP_LATENESS)
        .dropDuplicatesWithinWatermark(["doc_path", "update_time"])
    )
    running = summarise(version_counts(versions))

    def write(batch: DataFrame, _batch_id: int) -> None:
        verdict(batch).write.mode("overwrite").parquet(table_dir)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        running.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def batch_counts(docs: DataFrame) -> DataFrame:
    """The same counts over a whole table at once (every distinct version once)."""
    versions = docs.dropDuplicates(["doc_path", "update_time"])
    return verdict(summarise(version_counts(versions)))
