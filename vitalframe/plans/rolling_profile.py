"""Column profiles of a growing table over any span of days, merged from summaries that are stored once per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vitalframe.plans.daily import daily_joined_from
from vitalframe.session import read_table, work_dir

SPAN_DAYS = 30
#: Sizes of the sketches: about 0.8 % error of distinct counts, and 1 % of a median's rank.
DISTINCT_BITS, RANK_SIZE = 14, 400


def _sums(rows: Column, missing: Column, total: Column, least: Column, most: Column) -> list[Column]:
    return [F.sum(rows).alias("table_rows"), F.sum(missing).alias("missing_count"), F.sum(total).alias("total"), F.min(least).alias("min"), F.max(most).alias("max")]


def daily_summaries(table: DataFrame) -> DataFrame:
    """A summary of every column of ``table`` for each ``date``, which can be merged with those of other days.

    Holds counts, sums and extremes, a HyperLogLog sketch of the values and a KLL sketch of the numbers. Rows without a date are left out.
    """
    cells = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("text"), (F.col(f.name) if isinstance(f.dataType, NumericType) else F.lit(None)).cast("double").alias("number"))
        for f in table.schema.fields
    ]
    values = table.filter("date is not null").select("date", F.inline(F.array(*cells)))
    number = F.col("number")
    return values.groupBy("date", "column_name").agg(
        *_sums(F.lit(1), F.when(F.col("text").isNull(), 1).otherwise(0), number, number, number), F.count("number").alias("numbers"),
        F.hll_sketch_agg("text", DISTINCT_BITS).alias("values"), F.kll_sketch_agg_double("number", RANK_SIZE).alias("ranks"),
    )


def write_daily_summaries(table: DataFrame, folder: str) -> None:
    """Store the summaries of every date in ``table``; those of other dates in ``folder`` stay."""
    summaries = daily_summaries(table).repartition("date").sortWithinPartitions("date", "column_name")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(folder)


def rolling_column_profile(summaries: DataFrame, days: int = SPAN_DAYS) -> DataFrame:
    """For each date and column, a profile of the ``days`` days that end there, from the stored summaries alone.

    Exact are ``table_rows``, ``missing_count``, ``mean``, ``min`` and ``max``; distinct values and the median are estimated.
    Only columns of numbers have the last four.
    """
    ends = summaries.select(F.col("date").alias("end")).distinct()
    spans = summaries.withColumn("end", F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1)))).join(ends, "end")
    merged = spans.groupBy("end", "column_name").agg(
        *_sums(*map(F.col, ("table_rows", "missing_count", "total", "min", "max"))), F.sum("numbers").alias("numbers"),
        F.hll_union_agg("values").alias("values"), F.kll_merge_agg_double("ranks").alias("ranks"),
    )
    return merged.select(
        F.col("end").alias("date"), "column_name", "table_rows", "missing_count", F.hll_sketch_estimate("values").alias("distinct_estimate"),
        F.when(F.col("numbers") > 0, F.col("total") / F.col("numbers")).alias("mean"), "min", "max",
        F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5))).alias("median_estimate"),
    )


def rolling_column_profile_at(spark, root: str) -> DataFrame:
    """Summarise the daily table of ``root`` day by day, then profile each day's last 30 days."""
    folder = work_dir(spark, "daily-summaries")
    write_daily_summaries(daily_joined_from(read_table(spark, root, "app_documents")), folder)
    return rolling_column_profile(spark.read.parquet(folder))
