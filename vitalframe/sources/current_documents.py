"""A stored table of every app document's newest version, kept up to date delivery by delivery.

The table is cut into buckets by document path. A delivery rewrites only the buckets that it touches, into a folder of its
own, and then lists them; readers take each bucket from the newest delivery listed for it. So a delivery that breaks off
changes nothing, and can be applied again. One delivery is applied at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKETS = 64
_COLUMNS = ["doc_path", "collection", "update_time", "doc"]
_DOCUMENTS = "doc_path string, collection string, update_time timestamp, doc string"
_LISTED = "delivery long, folder string, bucket int, buckets int"


def _listed(spark: SparkSession, root: str) -> tuple[int, int | None, dict[int, str]]:
    """Deliveries so far, the table's number of buckets, and the folder that holds each bucket now."""
    try:
        rows = spark.read.schema(_LISTED).parquet(f"{root}/deliveries")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0, None, {}
        raise
    newest = rows.groupBy("bucket").agg(F.max_by("folder", "delivery").alias("folder"), F.max("delivery").alias("delivery"), F.max("buckets").alias("buckets")).collect()
    return max(r["delivery"] for r in newest) + 1, newest[0]["buckets"], {r["bucket"]: r["folder"] for r in newest}


def _read_buckets(spark: SparkSession, root: str, folders: dict[int, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _DOCUMENTS)
    paths = [f"{root}/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())]
    return spark.read.schema(_DOCUMENTS).parquet(*paths)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("doc_path"), F.lit(buckets)).cast("int")


def current_documents(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every document in the table at ``root``; no rows before the first delivery."""
    return _read_buckets(spark, root, _listed(spark, root)[2])


def apply_delivery(delivery: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Bring the table at ``root`` up to date with document versions (``doc_path``, ``collection``, ``update_time``, ``doc``).

    The version with the greatest ``update_time`` stays, whatever the order of deliveries; repeated ones change nothing.
    ``buckets`` counts for the first delivery. Rows without a path are left out. An empty delivery changes nothing.
    """
    spark = delivery.sparkSession
    number, known, folders = _listed(spark, root)
    buckets = known or buckets
    new = delivery.select(*_COLUMNS).filter("doc_path is not null")
    touched = [r["bucket"] for r in new.select(_bucket(buckets).alias("bucket")).distinct().collect()]  # at most one for each bucket
    if not touched:
        return
    before = _read_buckets(spark, root, {b: f for b, f in folders.items() if b in touched})
    newest = before.unionByName(new).groupBy("doc_path").agg(F.max(F.struct("update_time", "doc", "collection")).alias("v"))
    rows = newest.select("doc_path", "v.collection", "v.update_time", "v.doc", _bucket(buckets).alias("bucket"))
    folder = f"delivery-{number:06d}-{uuid.uuid4().hex}"
    rows.repartition(min(buckets, len(touched)), "bucket").sortWithinPartitions("bucket", "doc_path").write.partitionBy("bucket").parquet(f"{root}/{folder}")
    listed = spark.createDataFrame([(number, folder, b, buckets) for b in touched], _LISTED)
    listed.coalesce(1).write.mode("append").parquet(f"{root}/deliveries")
