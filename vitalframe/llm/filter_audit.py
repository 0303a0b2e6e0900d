"""How filters on texts interact: what each one removes, in every order in which they can be applied.

A document is described by the set of filters that it fails, and only the sizes of these sets matter. In a list of all
orders, sorted like words, those that begin alike stand together. So the orders in which a set is removed at a given step
are a few intervals of ranks: its size is added at the start of each and taken off at the end, and running sums over the
ranks give the totals of every order, without going through documents and orders one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalframe.llm.storage import saved
from vitalframe.session import read_table

#: Too short, too repetitive, too many capitals, symbols of markup, and a text that another document has too.
TEXT_FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 50, 65, 5
#: Tasks over which rows without an id are dealt.
_SPREAD = 1024
_COUNTS = ["documents", "good", "toxic"]


def failed_texts(text: Column) -> Column:
    """The filters of ``TEXT_FILTERS`` that a text fails by itself (all but the last), as bits of a number from the lowest up."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the rows of ``docs`` (``doc_id``, ``source``, ``text``) by ``part`` and by ``failed``, the filters that they fail.

    ``part`` is the source, empty if it is null. Bits of ``failed`` stand for ``TEXT_FILTERS`` from the lowest up. The
    last filter is failed by every row whose text a row with a smaller id has too; no id is larger than any. Null texts
    count as empty. ``good`` and ``toxic`` count the rows that ``labels`` (``doc_id``, ``quality``, ``toxic``) gives a 1
    there; of repeated labels, the larger counts. Other columns are ignored, whatever their names.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows without an id match no label, so they can be dealt out evenly.
    spread = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id() % _SPREAD).otherwise(0)
    described = docs.select(
        F.col("doc_id").alias("id"), spread.cast("int").alias("spread"), F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), failed_texts(text).alias("failed"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("long").alias("is_good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("long").alias("is_toxic"),
    ).withColumn("spread", F.lit(0))
    rows = saved(
        described.join(marks, ["id", "spread"], "left")
        .groupBy("id", "spread", "digest", "part", "failed")
        .agg(F.count("*").alias("documents"), F.sum(F.coalesce("is_good", F.lit(0))).alias("good"), F.sum(F.coalesce("is_toxic", F.lit(0))).alias("toxic")),
        "described-texts",
    )
    # All rows count as repeats at first, then the first holders of each text are moved. Only they pass the second shuffle of a common text.
    repeated = F.col("failed").bitwiseOR(1 << len(TEXT_FILTERS) - 1)
    order = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())
    first = rows.withColumn("place", F.rank().over(order)).where("place = 1")
    moves = F.inline(F.array(
        F.struct(F.col("failed"), *_COUNTS),
        F.struct(repeated.alias("failed"), *[(-F.col(c)).alias(c) for c in _COUNTS]),
    ))
    counted = rows.select("part", repeated.alias("failed"), *_COUNTS).unionByName(first.select("part", moves))
    return counted.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """For each set of failed filters: steps, and the first and last but one rank of orders that remove it at that step.

    Ranks count the orders from 0 as sorted by their filters. Each filter of an order adds its place among those that are
    left, times the number of orders of the others.
    """

    def follow(failed: int, left: list[int], step: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        size = factorial(len(left) - 1)
        for place, applied in enumerate(left):
            start = rank + place * size
            if failed >> applied & 1:
                yield failed, step, start, start + size
            else:
                yield from follow(failed, left[:place] + left[place + 1 :], step + 1, start)

    for failed in range(1, 1 << filters):
        yield from follow(failed, list(range(filters)), 1, 0)


def audit_filter_orders(counts: DataFrame, filters: str = TEXT_FILTERS) -> DataFrame:
    """What each filter removes at each step of every order, for each part of ``counts``.

    ``counts`` has ``part``, ``failed`` (bits for the letters of ``filters``, from the lowest up) and the numbers
    ``documents``, ``good`` and ``toxic``; equal sets may stand in several rows. Returns one row per part, ``filter_order``
    and ``step`` (from 1) with the numbers of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (the
    filter would remove them, but an earlier one has), ``unique_fails`` (which fail this filter alone), ``good_lost`` and
    ``toxic_lost`` (removed here), and ``shapley``, which the filter removes in all orders together. Its size is that of
    the orders times the parts, whatever the corpus. An empty table gives no rows.
    """
    orders = ["".join(order) for order in permutations(filters)]
    intervals = counts.sparkSession.createDataFrame(list(removal_intervals(len(filters))), "failed int, step int, start int, end int")
    ends = F.inline(F.array(
        F.struct(F.col("start").alias("rank"), *_COUNTS),
        F.struct(F.col("end").alias("rank"), *[(-F.col(c)).alias(c) for c in _COUNTS]),
    ))
    changes = (
        counts.join(F.broadcast(intervals), "failed").select("part", "step", ends)
        .groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    )

    def failing(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    parts = counts.groupBy("part").agg(
        F.sum("documents").alias("total"),
        F.array(*[failing(F.col("failed").bitwiseAND(1 << i) != 0) for i in range(len(filters))]).alias("fails"),
        F.array(*[failing(F.col("failed") == 1 << i) for i in range(len(filters))]).alias("fails_alone"),
    )
    steps = (
        parts.select("*", F.posexplode(F.array(*map(F.lit, orders))).alias("rank", "filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    )
    ranks = Window.partitionBy("part", "step").orderBy("rank")
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    number = F.instr(F.lit(filters), F.col("filter"))
    return (
        steps.join(changes, ["part", "step", "rank"], "left")
        .select("part", "filter_order", "step", "rank", "filter", "total", F.element_at("fails", number).alias("fails"), F.element_at("fails_alone", number).alias("unique_fails"),
                *[F.coalesce(F.sum(c).over(ranks), F.lit(0)).alias(c) for c in _COUNTS])
        .select("part", "filter_order", "step", (F.col("total") - F.sum("documents").over(so_far)).alias("kept"), F.col("documents").alias("removed"),
                (F.col("fails") - F.col("documents")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
                F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"))
    )


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filter_orders`` for the five text filters over ``docs``, by source."""
    return audit_filter_orders(count_failures(docs, labels))


def audit_text_filters_at(spark: SparkSession, folder: str) -> DataFrame:
    """What the five text filters remove from the documents in ``folder``, in all 120 orders."""
    return audit_text_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
