"""Positions and running totals inside groups, without funnelling a large group through one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task. When one user
holds a large share of all rows that task becomes the whole job. The helpers here split such groups
across tasks and stitch the pieces back together with a small table of per-piece offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.session import ensure_checkpoint_dir

# Pieces of a group beyond this many rows per task are chained through offsets, not one window.
DEFAULT_CHUNK_ROWS = 50_000


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``out`` position of each row inside its ``keys`` group, ordered by ``order``.

    Equal to ``row_number()`` over ``partitionBy(keys).orderBy(order)`` when ``order`` is a total order
    inside each group. The rows are range-partitioned on ``keys + order`` so a large group is spread over
    several tasks; each task numbers its own run of the group from ``monotonically_increasing_id`` and a
    small table of run sizes gives every run the count of rows that come before it. The numbered rows are
    checkpointed to the shared checkpoint folder so both uses see the same ids, lineage is cut and a lost
    executor costs no recomputation. The offsets table has at most one row per group and task; adaptive
    execution picks the join by its size.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(keys) + list(order)
    # An explicit partition count keeps adaptive execution from coalescing the ranges, so task ids stay stable.
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_seq_mid", F.monotonically_increasing_id())
        .withColumn("_seq_part", F.shiftright(F.col("_seq_mid"), 33))
        .checkpoint(eager=True)
    )
    runs = ranged.groupBy("_seq_part", *keys).agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_mid").alias("_seq_first")
    )
    before = Window.partitionBy(*keys).orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    right = runs.select(
        "_seq_part",
        *keys,
        "_seq_first",
        F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_before"),
    )
    right = right.select(*[F.col(c).alias(f"_r_{c}") for c in ["_seq_part", *keys]], "_seq_first", "_seq_before")
    cond = ranged["_seq_part"] == right["_r__seq_part"]
    for k in keys:
        cond = cond & ranged[k].eqNullSafe(right[f"_r_{k}"])
    joined = ranged.join(right, cond, "inner")
    return joined.select(
        *[ranged[c] for c in df.columns],
        (F.col("_seq_before") + (F.col("_seq_mid") - F.col("_seq_first")) + 1).alias(out),
    )


def running_sum_by_index(
    df: DataFrame,
    keys: Sequence[str],
    index: str,
    value: str,
    out: str,
    chunk: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Inclusive running sum of ``value`` inside each ``keys`` group, ordered by the integer ``index``.

    ``index`` must be unique inside a group (a window number, for example). Rows are cut into chunks of
    ``chunk`` consecutive index values; a window runs inside each chunk only, and the totals of earlier
    chunks (a table ``chunk`` times smaller) are added back. No task holds more than one chunk of a group.
    """
    with_chunk = df.withColumn("_rs_chunk", F.floor(F.col(index) / F.lit(chunk)))
    totals = with_chunk.groupBy(*keys, "_rs_chunk").agg(F.sum(value).alias("_rs_total"))
    earlier = Window.partitionBy(*keys).orderBy("_rs_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_rs_chunk", F.coalesce(F.sum("_rs_total").over(earlier), F.lit(0.0)).alias("_rs_before")
    )
    inside = Window.partitionBy(*keys, "_rs_chunk").orderBy(index).rowsBetween(Window.unboundedPreceding, 0)
    local = with_chunk.withColumn("_rs_local", F.sum(value).over(inside))
    joined = local.join(offsets, on=[*keys, "_rs_chunk"], how="inner")
    return joined.select(*df.columns, (F.col("_rs_before") + F.col("_rs_local")).alias(out))
