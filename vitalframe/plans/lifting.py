"""Strength-training CSV exports: coerce, de-duplicate, validate, roll up into sessions and report volume.

Input is one row per CSV data row, every field as text: ``(source_file, row_no, user_id, date,
workout_name, exercise_name, set_order, weight, reps, distance, seconds, notes)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions.numbers import pct, round_even
from vitalframe.functions.text import blank_to_null, parse_double, parse_number_as_long
from vitalframe.functions.times import parse_first_timestamp
from vitalframe.operators.rules import issue_codes, require_columns
from vitalframe.operators.scalars import with_scalars

REQUIRED_COLUMNS = [
    "source_file", "row_no", "user_id", "date", "workout_name", "exercise_name",
    "set_order", "weight", "reps", "distance", "seconds",
]
# Workout start formats seen in exports, tried in this order (English month names).
DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd", "MM/dd/yyyy HH:mm", "dd MMM yyyy HH:mm"]
# Allowed set order and upper bounds of each measure; measures must also be at least 0.
SET_ORDER_RANGE = (1, 100)
MEASURE_MAX = {"weight": 700.0, "reps": 200, "seconds": 36000, "distance": 100000.0}
# Order in which measure rules are reported.
MEASURE_ORDER = ["weight", "reps", "seconds", "distance"]
# Quality gate: at most this share of raw rows may be rejected.
MAX_REJECT_PCT = 15.0
# Rows equal in these coerced fields (nulls equal) are one set repeated.
REPEAT_KEY = ["user_id", "date_text", "workout_name", "exercise_name", "set_order", "weight", "reps"]
# Sets that one task sorts to find repeats, at most about.
SETS_PER_PART = 200_000

CLEAN_COLUMNS = [
    "user_id", "date", "workout_name", "exercise_name", "set_order", "weight", "reps", "distance", "seconds",
    "source_file",
]
QUARANTINE_COLUMNS = [
    "user_id", "date_text", "workout_name", "exercise_name", "set_order", "weight", "reps", "distance", "seconds",
    "source_file", "issue_codes",
]


def coerce_sets(raw: DataFrame) -> DataFrame:
    """Typed sets: trimmed text (blank is null), parsed date, doubles and integers (``8.0`` is 8)."""
    require_columns(raw, REQUIRED_COLUMNS, "lifting sets")
    date_text = blank_to_null(F.col("date"))
    return raw.select(
        "source_file",
        "row_no",
        F.col("user_id").cast("bigint").alias("user_id"),
        date_text.alias("date_text"),
        parse_first_timestamp(date_text, DATE_FORMATS).alias("date"),
        blank_to_null(F.col("workout_name")).alias("workout_name"),
        blank_to_null(F.col("exercise_name")).alias("exercise_name"),
        parse_number_as_long(F.col("set_order")).alias("set_order"),
        parse_double(F.col("weight")).alias("weight"),
        parse_number_as_long(F.col("reps")).alias("reps"),
        parse_double(F.col("distance")).alias("distance"),
        parse_number_as_long(F.col("seconds")).alias("seconds"),
    )


def drop_repeat_sets(typed: DataFrame) -> DataFrame:
    """Keep each repeated set once, at its lowest ``(source_file, row_no)``; ``copies`` counts folded rows.

    The sets are brought together by the repeat key first, in more parts if there are many. Otherwise each task would sort all
    that it reads, to combine the few that repeat within it, and a small file can hold millions of sets.
    """
    parts = -(-typed.count() // SETS_PER_PART)
    few = parts <= int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = typed.repartition(*REPEAT_KEY) if few else typed.repartition(parts, *REPEAT_KEY)
    rest = ["date", "distance", "seconds"]
    first = F.min(F.struct("source_file", "row_no", *rest)).alias("_first")
    return together.groupBy(*REPEAT_KEY).agg(first, F.count(F.lit(1)).alias("copies")).select(
        *REPEAT_KEY, *[F.col(f"_first.{c}").alias(c) for c in ["source_file", "row_no", *rest]], "copies"
    )


def set_rules() -> list[tuple[str, Column]]:
    """Row rules of a set, in reporting order."""
    lo, hi = SET_ORDER_RANGE
    so = F.col("set_order")
    rules = [
        ("invalid_or_missing_date", F.col("date").isNull()),
        ("missing_exercise_name", F.col("exercise_name").isNull()),
        ("missing_workout_name", F.col("workout_name").isNull()),
        ("missing_set_order", so.isNull()),
        ("set_order_out_of_range", (so < lo) | (so > hi)),
    ]
    for name in MEASURE_ORDER:
        c = F.col(name)
        rules.append((f"negative_{name}", c < 0))
        rules.append((f"{name}_exceeds_max", c > F.lit(MEASURE_MAX[name])))
    return rules


def tagged_sets(raw: DataFrame) -> DataFrame:
    """Coerced, de-duplicated sets with their ordered ``issue_codes``."""
    return drop_repeat_sets(coerce_sets(raw)).withColumn("issue_codes", issue_codes(set_rules()))


def clean_sets(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.size("issue_codes") == 0).select(*CLEAN_COLUMNS)


def lifting_clean(raw: DataFrame) -> DataFrame:
    """Clean sets sorted by date, workout, exercise and set order (file and row break ties)."""
    tagged = tagged_sets(raw)
    clean = tagged.filter(F.size("issue_codes") == 0)
    return clean.orderBy("date", "workout_name", "exercise_name", "set_order", "source_file", "row_no").select(
        *CLEAN_COLUMNS
    )


def lifting_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected sets with the trimmed raw date text and the ordered rule codes they break."""
    return tagged_sets(raw).filter(F.size("issue_codes") > 0).select(*QUARANTINE_COLUMNS)


def cleaning_summary(tagged: DataFrame, max_reject_pct: float = MAX_REJECT_PCT) -> DataFrame:
    """One row: raw, repeated, clean, rejected counts, reject percent, distinct names, date range, gate."""
    is_clean = F.size("issue_codes") == 0
    agg = tagged.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("kept_rows"),
        F.count(F.when(is_clean, 1)).alias("clean_rows"),
        F.count(F.when(~is_clean, 1)).alias("rejected_rows"),
        F.count_distinct(F.when(is_clean, F.col("exercise_name"))).alias("distinct_exercises"),
        F.count_distinct(F.when(is_clean, F.col("workout_name"))).alias("distinct_workouts"),
        F.min(F.when(is_clean, F.col("date"))).alias("min_date"),
        F.max(F.when(is_clean, F.col("date"))).alias("max_date"),
    )
    reject_pct = pct(F.col("rejected_rows"), F.col("raw_rows"))
    return agg.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("kept_rows")).alias("duplicate_rows"),
        "clean_rows",
        "rejected_rows",
        reject_pct.alias("reject_pct"),
        "distinct_exercises",
        "distinct_workouts",
        "min_date",
        "max_date",
        ((reject_pct <= F.lit(max_reject_pct)) & (F.col("clean_rows") > 0)).alias("passed"),
    )


def lifting_cleaning_summary(raw: DataFrame) -> DataFrame:
    return cleaning_summary(tagged_sets(raw))


def strength_sessions(clean: DataFrame) -> DataFrame:
    """One session per user (null user is 0) and workout start, with one-rep-max estimates and a score.

    ``one_rm = weight * (1 + reps / 30)`` (Epley). The score weighs max 1RM 0.4, 1RM volume 0.3, total
    weight 0.2 and set count 0.1. A plain grouped aggregate: partial sums before the shuffle.
    """
    one_rm = F.col("weight") * (F.lit(1.0) + F.col("reps") / F.lit(30.0))
    s = clean.select(
        F.coalesce(F.col("user_id"), F.lit(0)).cast("bigint").alias("user_id"),
        "date", "exercise_name", "weight", "reps", one_rm.alias("one_rm"),
    )
    sessions = s.groupBy("user_id", "date").agg(
        F.max("one_rm").alias("max_1rm"),
        F.avg("one_rm").alias("avg_1rm"),
        F.coalesce(F.sum("one_rm"), F.lit(0.0)).alias("total_1rm_volume"),
        F.max("weight").alias("max_weight"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total_weight"),
        F.coalesce(F.sum("reps"), F.lit(0)).cast("bigint").alias("total_reps"),
        F.count("reps").alias("num_sets"),
        F.count_distinct("exercise_name").alias("exercise_variety"),
    )
    score = (
        F.lit(0.4) * F.col("max_1rm")
        + F.lit(0.3) * F.col("total_1rm_volume")
        + F.lit(0.2) * F.col("total_weight")
        + F.lit(0.1) * F.col("num_sets")
    )
    return sessions.withColumn("strength_score", F.when(F.col("max_1rm").isNotNull(), score))


def exercise_volume(clean: DataFrame) -> DataFrame:
    """Per exercise: total volume (weight * reps, null factor 0), mean weight and reps, set count."""
    volume = F.coalesce(F.col("weight"), F.lit(0.0)) * F.coalesce(F.col("reps"), F.lit(0))
    return clean.groupBy("exercise_name").agg(
        round_even(F.sum(volume), 2).alias("total_volume"),
        round_even(F.avg("weight"), 2).alias("avg_weight"),
        round_even(F.avg("reps"), 2).alias("avg_reps"),
        F.count(F.lit(1)).alias("set_count"),
    )


def personal_records(clean: DataFrame) -> DataFrame:
    """Workouts in which a user (null user is 0) beat their best estimated one-rep max in an exercise.

    Sets without weight or reps don't count. Each record comes with the one that it broke; the first workout is always one.
    A history is compared month by month with the best of all earlier months, so no task holds a long one whole.
    """
    one_rm = round_even(F.col("weight") * (F.lit(1.0) + F.col("reps") / F.lit(30.0)), 2)
    keys = ["user_id", "exercise_name"]
    best = clean.filter("weight > 0 and reps > 0").groupBy(F.coalesce(F.col("user_id"), F.lit(0)).cast("bigint").alias("user_id"), "exercise_name", "date").agg(F.max(one_rm).alias("one_rm"))
    best = best.withColumns({"_month": F.date_trunc("MONTH", "date").cast("timestamp_ntz"), "_exercise": F.coalesce("exercise_name", F.lit(""))})
    # The greatest value and, of equal ones, the first date: that workout set the record.
    record = F.min(F.struct((-F.col("one_rm")).alias("minus"), "date"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    months = best.groupBy("user_id", "_exercise", "_month").agg(record.alias("_best"))
    months = months.select("user_id", "_exercise", "_month", F.min("_best").over(earlier.partitionBy("user_id", "_exercise").orderBy("_month")).alias("_before"))
    within = record.over(earlier.partitionBy("user_id", "_exercise", "_month").orderBy("date"))
    compared = best.withColumn("_within", within).join(months, ["user_id", "_exercise", "_month"]).withColumn("_previous", F.least("_before", "_within"))
    return compared.filter(F.col("_previous").isNull() | (F.col("one_rm") > -F.col("_previous.minus"))).select(
        *keys, "date", "one_rm", (-F.col("_previous.minus")).alias("previous_best"), F.col("_previous.date").alias("previous_date")
    )


def top_exercises(volume: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` exercises with the largest volume (name breaks ties), ranked from 1.

    ``limit`` after a global sort plans as a top-k: each task keeps only ``n`` rows, and the final
    numbering runs over those ``n`` rows alone.
    """
    top = volume.orderBy(F.col("total_volume").desc(), F.col("exercise_name").asc()).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("total_volume").desc(), F.col("exercise_name").asc())).cast("int"),
    )
    return ranked.select("rank", "exercise_name", "total_volume", "avg_weight", "avg_reps", "set_count")


def volume_concentration(volume: DataFrame, top_n: int = 5) -> DataFrame:
    """Number of exercises, total volume and the share of it in the ``top_n`` largest exercises."""
    totals = volume.agg(
        F.count(F.lit(1)).alias("unique_exercises"),
        F.coalesce(F.sum("total_volume"), F.lit(0.0)).alias("total_volume"),
    )
    top = volume.orderBy(F.col("total_volume").desc(), F.col("exercise_name").asc()).limit(top_n)
    top_sum = top.agg(F.coalesce(F.sum("total_volume"), F.lit(0.0)).alias("_top"))
    share = F.when(
        F.col("total_volume") > 0, round_even(F.col("_top") * F.lit(100.0) / F.col("total_volume"), 2)
    ).otherwise(F.lit(0.0))
    return with_scalars(totals, top_sum).select("unique_exercises", "total_volume", share.alias("top5_volume_pct"))


def weight_trend(clean: DataFrame, days: int = 30) -> DataFrame:
    """Mean set weight in the last ``days`` days of the log against the mean before; no row if a side is empty."""
    bounds = clean.agg(F.max("date").alias("_max")).select(
        (F.col("_max") - F.make_dt_interval(F.lit(days))).alias("_cutoff")
    )
    marked = with_scalars(clean, bounds).withColumn("_recent", F.col("date") >= F.col("_cutoff"))
    sides = marked.agg(
        F.count(F.when(F.col("_recent"), 1)).alias("_nr"),
        F.count(F.when(~F.col("_recent"), 1)).alias("_no"),
        F.avg(F.when(F.col("_recent"), F.col("weight"))).alias("_r"),
        F.avg(F.when(~F.col("_recent"), F.col("weight"))).alias("_o"),
    )
    mid = (F.col("_r") + F.col("_o")) / 2
    change = F.when(mid == 0, F.lit(0.0)).otherwise(round_even(F.abs(F.col("_r") - F.col("_o")) * 100 / mid, 2))
    return sides.filter((F.col("_nr") > 0) & (F.col("_no") > 0)).select(
        round_even(F.col("_r"), 2).alias("recent_avg"),
        round_even(F.col("_o"), 2).alias("older_avg"),
        change.alias("change_pct"),
        F.when(F.col("_r") > F.col("_o"), F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def weekday_counts(clean: DataFrame) -> DataFrame:
    """Clean sets per English weekday name of the workout start."""
    return clean.groupBy(F.date_format("date", "EEEE").alias("day_of_week")).agg(F.count(F.lit(1)).alias("sets"))


# Queries over a folder of tables: each takes a session and the folder holding ``lifting_sets.parquet``.


def _raw(spark, root: str) -> DataFrame:
    from vitalframe.session import read_table

    return read_table(spark, root, "lifting_sets")


def _clean(spark, root: str) -> DataFrame:
    return clean_sets(tagged_sets(_raw(spark, root)))


def lifting_clean_at(spark, root: str) -> DataFrame:
    return lifting_clean(_raw(spark, root))


def lifting_quarantine_at(spark, root: str) -> DataFrame:
    return lifting_quarantine(_raw(spark, root))


def lifting_cleaning_summary_at(spark, root: str) -> DataFrame:
    return lifting_cleaning_summary(_raw(spark, root))


def strength_sessions_at(spark, root: str) -> DataFrame:
    return strength_sessions(_clean(spark, root))


def personal_records_at(spark, root: str) -> DataFrame:
    return personal_records(_clean(spark, root))


def exercise_volume_at(spark, root: str) -> DataFrame:
    return exercise_volume(_clean(spark, root))


def top_exercises_at(spark, root: str) -> DataFrame:
    return top_exercises(exercise_volume(_clean(spark, root)))


def volume_concentration_at(spark, root: str) -> DataFrame:
    return volume_concentration(exercise_volume(_clean(spark, root)))


def weight_trend_at(spark, root: str) -> DataFrame:
    return weight_trend(_clean(spark, root))


def weekday_counts_at(spark, root: str) -> DataFrame:
    return weekday_counts(_clean(spark, root))
