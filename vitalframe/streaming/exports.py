"""Metric-event exports as JSON lines partitioned by day and metric, in batch for one day and as a stream.

The batch export checks every selected event before writing any file and replaces only that day's
partitions. The stream export remembers every version in its state, so each lands exactly once, however late it
arrives and however often the query stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.functions import json as J
from vitalframe.plans.validation import daily_validation_report
from vitalframe.sources.documents import last_segment, latest_versions, user_of

MAX_RECORDS_PER_FILE = 5000
MAX_EVENTS_PER_DAY = 500_000
# Written with microseconds, as versions are told apart by their update time.
TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
VERSION_SCHEMA = "uid string, eventId string, update_time timestamp, doc string, day string, metric string"


def _record(doc: Column) -> Column:
    """The document as JSON with ``uid`` and ``eventId`` added in front (all fields and nulls kept)."""
    body = F.regexp_replace(F.trim(doc), r"^\{\s*", "")
    sep = F.when(body.startswith("}"), F.lit("")).otherwise(F.lit(","))
    head = F.to_json(F.struct(F.col("uid"), F.col("eventId")))
    return F.concat(F.regexp_replace(head, r"\}$", ""), sep, body)


def day_events(docs: DataFrame, target_day: str) -> DataFrame:
    """Newest versions of the metric events whose day text is ``target_day``: uid, eventId, metric, doc."""
    latest = latest_versions(docs, "metric_events")
    v = J.parse(F.col("doc"))
    return latest.filter(J.text(v, "day") == target_day).select(
        user_of(F.col("doc_path")).alias("uid"), last_segment(F.col("doc_path")).alias("eventId"),
        J.text(v, "metric").alias("metric"), "doc",
    )


def export_day(docs: DataFrame, target_day: str, out_dir: str, require_validation: bool = True,
               max_events: int | None = MAX_EVENTS_PER_DAY) -> DataFrame:
    """Write one day's metric events under ``day=/metric=`` and return the records as read back from there.

    Fails before writing anything when validation of the day fails, when an event lacks a metric, or when
    the day has more than ``max_events`` events (None: no limit).
    """
    spark = docs.sparkSession
    if require_validation:
        verdict = daily_validation_report(docs, target_day).select("all_passed").first()
        if verdict is not None and not verdict["all_passed"]:
            raise RuntimeError(f"validation of {target_day} failed; export blocked")
    events = day_events(docs, target_day).persist()
    check = events.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("metric").isNull() | (F.col("metric") == ""), 1)).alias("bad"),
    ).first()
    if check["bad"] > 0:
        raise RuntimeError(f"{check['bad']} metric events of {target_day} have no metric; nothing written")
    if max_events is not None and check["n"] > max_events:
        raise RuntimeError(f"{check['n']} metric events on {target_day} exceed {max_events}; nothing written")
    (
        events.select(_record(F.col("doc")).alias("value"), F.lit(target_day).alias("day"), "metric")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("day", "metric")
        .text(out_dir)
    )
    events.unpersist()
    written = spark.read.schema("value string, day string, metric string").text(out_dir).filter(F.col("day") == target_day)
    v = F.get_json_object
    return written.select(v("value", "$.uid").alias("uid"), v("value", "$.eventId").alias("eventId"), "metric", F.col("value").alias("doc"))


def _write_batch(versions: DataFrame, folder: str, partitions: list[str], batch_id: int) -> None:
    """Write ``versions`` under their ``partitions`` and ``batch=``. A batch that is repeated after a failure replaces what it had written.

    Each task writes a range of the partitions, so there are about as many files as partitions and tasks together, and a large
    partition is shared among tasks.
    """
    ranged = versions.repartitionByRange(*partitions, "uid", "eventId", "update_time")
    (
        ranged.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").partitionBy(*partitions, "batch")
        .options(partitionOverwriteMode="dynamic", ignoreNullFields="false", **TIMESTAMPS).json(folder)
    )


def stream_export(spark: SparkSession, source_dir: str, out_dir: str, side_dir: str, checkpoint_dir: str,
                  schema: str, available_now: bool = True):
    """Start the streaming export of metric-event versions from Parquet files in ``source_dir``.

    Each distinct ``(doc_path, update_time)`` is written once under ``day=/metric=`` of ``out_dir`` (JSON
    lines), also when it arrives long after later ones; versions without a metric or day text go to ``side_dir``.
    The versions seen so far are kept in RocksDB beside the checkpoint, so a batch reads no earlier output and memory doesn't
    grow with them. Returns the started query.
    """
    for folder in (out_dir, side_dir):  # so that there is a folder to read even without versions
        spark.createDataFrame([], VERSION_SCHEMA).write.mode("append").json(folder)
    v = J.parse(F.col("doc"))
    versions = spark.readStream.schema(schema).parquet(source_dir).filter(F.col("collection") == "metric_events").select(
        user_of(F.col("doc_path")).alias("uid"), last_segment(F.col("doc_path")).alias("eventId"), "update_time",
        "doc", J.text(v, "day").alias("day"), J.text(v, "metric").alias("metric"),
    )
    good = F.coalesce((F.col("metric") != "") & (F.col("day") != ""), F.lit(False))

    def export(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch.filter(good), out_dir, ["day", "metric"], batch_id)
        _write_batch(batch.filter(~good), side_dir, [], batch_id)
        batch.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    new = versions.dropDuplicates(["uid", "eventId", "update_time"])
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings with which it starts
    try:
        return new.writeStream.foreachBatch(export).option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records of a streaming export, with the number of the ``batch`` that wrote each."""
    return spark.read.schema(f"{VERSION_SCHEMA}, batch long").options(**TIMESTAMPS).json(out_dir)


def metric_event_export_at(spark, root: str) -> DataFrame:
    """Export the last day of the export's metric events into a new folder of the shared work area."""
    from vitalframe.plans.validation import latest_event_day
    from vitalframe.session import read_table, work_dir

    docs = read_table(spark, root, "app_documents")
    return export_day(docs, latest_event_day(docs), work_dir(spark, "metric_event_export"))
