"""App document-store export: one row per document version ``(doc_path, collection, update_time, doc)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.operators.rules import require_columns

COLLECTIONS = ["users", "metric_events", "sleep_logs", "quiz_attempts", "flexibility_workouts"]


def newest_documents(docs: DataFrame, collections: Sequence[str]) -> DataFrame:
    """The newest version (greatest ``update_time``) of each document of the ``collections``.

    The collection filter reaches the Parquet scan; the aggregation is keyed by ``doc_path`` (a handful of
    versions each), so it has no hot key and keeps only one partial row per path and task.
    """
    require_columns(docs, ["doc_path", "collection", "update_time", "doc"], "app documents")
    newest = F.max(F.struct("update_time", "doc")).alias("_v")
    return (
        docs.filter(F.col("collection").isin(*collections))
        .groupBy("doc_path", "collection")
        .agg(newest)
        .select("doc_path", "collection", F.col("_v.update_time").alias("update_time"), F.col("_v.doc").alias("doc"))
    )


def latest_versions(docs: DataFrame, collection: str) -> DataFrame:
    """``newest_documents`` of one collection, without its name."""
    return newest_documents(docs, [collection]).drop("collection")


def user_of(doc_path: Column) -> Column:
    """User id: the path segment after ``users/``."""
    return F.split(doc_path, "/").getItem(1)


def last_segment(doc_path: Column) -> Column:
    return F.regexp_extract(doc_path, r"([^/]+)$", 1)
