"""Daily user features from app documents: sleep, quizzes, their full join with profiles, and reports on it.

Every feature table here has at most one row per user and calendar day. Per-user windows over such a
table hold at most one row per day of history, however many raw documents a user has, so rolling means
and streaks use ordinary range windows without a skew risk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vitalframe.functions import json as J
from vitalframe.functions.numbers import pct, round_even
from vitalframe.plans.profiles import age_bucket, user_profiles
from vitalframe.sources.documents import latest_versions, user_of
from vitalframe.operators.scalars import with_scalars

# Plausible nightly sleep in hours; other values are nulled.
SLEEP_HOURS_RANGE = (2.0, 14.0)
# Plausible seconds per quiz question, (low, high].
TIME_PER_QUESTION_RANGE = (0.0, 300.0)
# Weights of accuracy and streak in the intelligence score; a streak of this many days earns full credit.
INT_SCORE_ACCURACY_WEIGHT = 75.0
INT_SCORE_STREAK_WEIGHT = 25.0
STREAK_FULL_DAYS = 7
MINUTES_PER_DAY = 1440

SLEEP_COLUMNS = [
    "sleep_hours", "sleep_start_minutes", "sleep_end_minutes", "sleep_midpoint", "sleep_satisfaction",
    "rolling_sleep_hours_3d", "rolling_sleep_hours_7d", "bedtime_variability_7d",
]
QUIZ_COLUMNS = ["attempts_count", "avg_accuracy", "avg_time_per_question", "int_score", "rolling_int_3d", "rolling_int_7d"]
PROFILE_COLUMNS = ["age", "sex", "height", "weight", "bmr"]


def _day_number(date: Column) -> Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def _trailing_days(days: int) -> Window:
    """The user's rows dated in (d - days, d]."""
    return Window.partitionBy("user_id").orderBy(_day_number(F.col("date"))).rangeBetween(-(days - 1), 0)


def clock_minutes(text: Column) -> Column:
    """Minutes after midnight of an ``H:M`` text with integer parts (no range check); else null."""
    m = F.regexp_extract_all(text, F.lit(r"^(\d+):(\d+)$"), 0)
    h = F.regexp_extract(text, r"^(\d+):(\d+)$", 1)
    mi = F.regexp_extract(text, r"^(\d+):(\d+)$", 2)
    return F.when(F.size(m) > 0, (h.try_cast("int").cast("long") * 60 + mi.try_cast("int")).try_cast("int"))


def midpoint_minutes(start: Column, end: Column) -> Column:
    """Middle of a night from bed time to wake time in minutes after midnight, wrapping past midnight."""
    same_day = (start + end) / 2.0
    wrapped = F.pmod((start + end + F.lit(MINUTES_PER_DAY)) / 2.0, F.lit(float(MINUTES_PER_DAY)))
    return F.when(start.isNull() | end.isNull(), F.lit(None)).when(start <= end, same_day).otherwise(wrapped)


def sleep_clock_hours(docs: DataFrame) -> DataFrame:
    """Hours slept per user and day of waking, from bed and wake times rather than the hours typed in.

    A sleep starts on the log's date at ``bedTime`` and ends at the first ``wakeTime`` from then on. Logs with other than a
    real date and two 24-hour clock texts are left out; logs of one user with equal start and end are one sleep.
    """
    v = J.parse(F.col("doc"))
    clock = r"^([01]\d|2[0-3]):[0-5]\d$"
    logs = latest_versions(docs, "sleep_logs").select(
        user_of(F.col("doc_path")).alias("user_id"), J.text(v, "date").alias("_date"),
        J.text(v, "bedTime").alias("_bed"), J.text(v, "wakeTime").alias("_wake"),
    ).filter(F.col("_date").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.col("_bed").rlike(clock) & F.col("_wake").rlike(clock))
    start, end = clock_minutes(F.col("_bed")), clock_minutes(F.col("_wake"))
    slept = logs.select(
        "user_id", F.try_to_date("_date", "yyyy-MM-dd").alias("_night"), start.alias("_start"),
        F.pmod(end - start, F.lit(MINUTES_PER_DAY)).alias("_minutes"),
    ).filter(F.col("_night").isNotNull()).distinct()
    woke = F.date_add("_night", F.floor((F.col("_start") + F.col("_minutes")) / MINUTES_PER_DAY).cast("int"))
    return slept.groupBy("user_id", woke.alias("date")).agg(
        (F.sum("_minutes") / 60).alias("sleep_hours"), F.count(F.lit(1)).alias("sleeps")
    )


def sleep_features(docs: DataFrame) -> DataFrame:
    """One row per user and night with hours, clock minutes, midpoint, satisfaction and trailing means."""
    latest = latest_versions(docs, "sleep_logs").select(
        "doc_path", "update_time", J.parse(F.col("doc")).alias("_v")
    )
    v = F.col("_v")
    date_text = J.text(v, "date")
    lo, hi = SLEEP_HOURS_RANGE
    hours = J.number(v, "sleepHours")
    logs = latest.select(
        user_of(F.col("doc_path")).alias("user_id"),
        F.try_to_date(date_text, "yyyy-MM-dd").alias("date"),
        "doc_path",
        "update_time",
        F.when(hours.between(lo, hi), hours).alias("sleep_hours"),
        clock_minutes(J.text(v, "bedTime")).alias("sleep_start_minutes"),
        clock_minutes(J.text(v, "wakeTime")).alias("sleep_end_minutes"),
        ((J.number(v, "quality") - 1) / 4.0).alias("sleep_satisfaction"),
    ).filter(F.col("date").isNotNull())
    # Of several logs of one night, the first written wins.
    first = logs.groupBy("user_id", "date").agg(
        F.min(F.struct("update_time", "doc_path", "sleep_hours", "sleep_start_minutes", "sleep_end_minutes",
                       "sleep_satisfaction")).alias("_l")
    )
    nights = first.select(
        "user_id", "date", "_l.sleep_hours", "_l.sleep_start_minutes", "_l.sleep_end_minutes", "_l.sleep_satisfaction"
    ).withColumn("sleep_midpoint", midpoint_minutes(F.col("sleep_start_minutes"), F.col("sleep_end_minutes")))
    w3, w7 = _trailing_days(3), _trailing_days(7)
    return nights.select(
        "user_id", "date", "sleep_hours", "sleep_start_minutes", "sleep_end_minutes", "sleep_midpoint",
        "sleep_satisfaction",
        round_even(F.avg("sleep_hours").over(w3), 2).alias("rolling_sleep_hours_3d"),
        round_even(F.avg("sleep_hours").over(w7), 2).alias("rolling_sleep_hours_7d"),
        round_even(F.stddev_samp("sleep_start_minutes").over(w7), 2).alias("bedtime_variability_7d"),
    )


def quiz_features(docs: DataFrame) -> DataFrame:
    """One row per user and day with attempts, accuracy, time per question, streak score and trailing means."""
    latest = latest_versions(docs, "quiz_attempts").select("doc_path", J.parse(F.col("doc")).alias("_v"))
    v = F.col("_v")
    nq, nc = J.number(v, "num_questions"), J.number(v, "num_correct")
    accuracy = F.when(nq > 0, F.least(F.greatest(nc / nq, F.lit(0.0)), F.lit(1.0)))
    tpq = F.coalesce(J.number(v, "avg_time_per_question_seconds"), J.number(v, "avg_time_per_question"))
    lo, hi = TIME_PER_QUESTION_RANGE
    attempts = latest.select(
        user_of(F.col("doc_path")).alias("user_id"),
        F.to_date(F.try_to_timestamp(J.text(v, "timestamp"))).alias("date"),
        nc.alias("_nc"),
        accuracy.alias("accuracy"),
        F.when((tpq > lo) & (tpq <= hi), tpq).alias("tpq"),
    ).filter(F.col("date").isNotNull() & F.col("_nc").isNotNull() & (F.col("_nc") >= 0))
    days = attempts.groupBy("user_id", "date").agg(
        F.count("accuracy").alias("attempts_count"),
        round_even(F.avg("accuracy"), 4).alias("avg_accuracy"),
        round_even(F.avg("tpq"), 2).alias("avg_time_per_question"),
    )
    # Consecutive days share (day number - position); the streak is the position inside that run.
    order = Window.partitionBy("user_id").orderBy("date")
    runs = days.withColumn("_pos", F.row_number().over(order)).withColumn(
        "_run", _day_number(F.col("date")) - F.col("_pos")
    )
    streak = F.row_number().over(Window.partitionBy("user_id", "_run").orderBy("date"))
    score = (
        F.lit(INT_SCORE_ACCURACY_WEIGHT) * F.least(F.lit(1.0), F.col("avg_accuracy"))
        + F.lit(INT_SCORE_STREAK_WEIGHT) * F.least(F.lit(1.0), F.col("_streak") / F.lit(float(STREAK_FULL_DAYS)))
    )
    scored = runs.withColumn("_streak", streak).withColumn(
        "int_score",
        F.when(F.col("avg_accuracy").isNotNull(), round_even(F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)), 2)),
    )
    return scored.select(
        "user_id", "date", "attempts_count", "avg_accuracy", "avg_time_per_question", "int_score",
        round_even(F.avg("int_score").over(_trailing_days(3)), 2).alias("rolling_int_3d"),
        round_even(F.avg("int_score").over(_trailing_days(7)), 2).alias("rolling_int_7d"),
    )


def daily_joined(sleep: DataFrame, quiz: DataFrame, profiles: DataFrame) -> DataFrame:
    """Full outer join of sleep and quiz days, then profile attributes of the user (left join)."""
    both = sleep.join(quiz, ["user_id", "date"], "full_outer")
    prof = profiles.select("user_id", *PROFILE_COLUMNS)
    return both.join(prof, "user_id", "left").select("user_id", "date", *SLEEP_COLUMNS, *QUIZ_COLUMNS, *PROFILE_COLUMNS)


def daily_joined_from(docs: DataFrame) -> DataFrame:
    return daily_joined(sleep_features(docs), quiz_features(docs), user_profiles(docs))


# Expected JSON types of the fields each feature job extracts: (field, kind, null allowed).
PROFILE_TYPES = [("age", "number", False), ("sex", "text", False), ("height_cm", "number", False),
                 ("weight_kg", "number", False)]
SLEEP_TYPES = [("user_id", "text", False), ("date", "text", False), ("sleepHours", "number", True),
               ("quality", "number", True)]
QUIZ_TYPES = [("user_id", "text", False), ("timestamp", "text", False), ("num_questions", "number", False),
              ("num_correct", "number", False), ("total_time_seconds", "number", False)]


def _type_errors(v: Column, spec, absent_is_null: bool) -> Column:
    errs = []
    for key, kind, nullable in spec:
        t = J.jtype(v, key)
        ok = J.is_text(t) if kind == "text" else J.is_number(t)
        null = F.coalesce(t == "VOID", F.lit(False))
        absent = t.isNull()
        bad = ~ok & ~(null & F.lit(nullable))
        if absent_is_null:
            bad = F.when(absent, F.lit(not nullable)).otherwise(bad)
        errs.append(F.when(bad, 1).otherwise(0))
    total = errs[0]
    for e in errs[1:]:
        total = total + e
    return total


def extract_type_check(docs: DataFrame) -> DataFrame:
    """Type errors per extracted source (profiles, sleep logs, quiz attempts) and an overall verdict."""
    users = latest_versions(docs, "users").select(J.nested(J.parse(F.col("doc")), "profile").alias("_v"))
    sleep = latest_versions(docs, "sleep_logs").select(J.parse(F.col("doc")).alias("_v"))
    quiz = latest_versions(docs, "quiz_attempts").select(J.parse(F.col("doc")).alias("_v"))
    parts = [
        ("profiles", users, PROFILE_TYPES, True),
        ("sleep_logs", sleep, SLEEP_TYPES, False),
        ("quiz_attempts", quiz, QUIZ_TYPES, False),
    ]
    rows = None
    for name, df, spec, absent_is_null in parts:
        counted = df.agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(_type_errors(F.col("_v"), spec, absent_is_null)), F.lit(0)).cast("bigint").alias("errors"),
        ).select(F.lit(name).alias("source"), "records", "errors")
        rows = counted if rows is None else rows.unionByName(counted)
    total = rows.agg(
        F.sum("records").cast("bigint").alias("records"), F.sum("errors").cast("bigint").alias("errors")
    ).select(F.lit("all").alias("source"), "records", "errors", (F.col("errors") == 0).alias("passed"))
    return rows.withColumn("passed", F.lit(None).cast("boolean")).unionByName(total)


def column_profile(table: DataFrame, exact: bool = True, rsd: float = 0.02) -> DataFrame:
    """One row per column: type, nulls, distinct count and numeric statistics, in one pass over the table.

    All statistics of all columns are computed in a single aggregate (partial per task, then merged). With
    ``exact=False`` distinct values are estimated with HyperLogLog++ (relative standard deviation ``rsd``)
    instead of an exact count, which needs no shuffle of the values themselves.
    """
    fields = table.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_n{i}"))
        aggs.append((F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)).alias(f"_d{i}"))
        if isinstance(f.dataType, NumericType):
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"_m{i}"), F.stddev_samp(d).alias(f"_s{i}"),
                     F.min(d).alias(f"_lo{i}"), F.max(d).alias(f"_hi{i}")]
    one = table.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        numeric = f"_m{i}" in one.columns
        stat = (lambda k: round_even(F.col(f"{k}{i}"), 4)) if numeric else (lambda k: F.lit(None).cast("double"))
        missing = F.col("_rows") - F.col(f"_n{i}")
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            (missing > 0).alias("has_nulls"),
            F.col(f"_d{i}").cast("bigint").alias("distinct"),
            missing.cast("bigint").alias("missing_count"),
            pct(missing, F.col("_rows")).alias("missing_pct"),
            stat("_m").alias("mean"), stat("_s").alias("std"), stat("_lo").alias("min"), stat("_hi").alias("max"),
        ))
    out = one.select(F.explode(F.array(*rows)).alias("_c"), "_rows").select(
        "_c.*", F.col("_rows").alias("table_rows"), F.lit(len(fields)).alias("table_columns")
    )
    name = "distinct_count" if exact else "distinct_estimate"
    return out.withColumnRenamed("distinct", name)


def daily_column_profile(joined: DataFrame) -> DataFrame:
    return column_profile(joined, exact=True)


def daily_column_profile_approx(joined: DataFrame) -> DataFrame:
    return column_profile(joined, exact=False)


MISSINGNESS_COLUMNS = ["sleep_hours", "attempts_count", "avg_accuracy"]
MAX_MISSING_SHARE = 0.20
NEGATIVE_COLUMNS = ["sleep_hours", "attempts_count", "int_score", "bmr"]


def daily_anomaly_report(joined: DataFrame) -> DataFrame:
    """Rule findings over the daily table in one aggregate; a rule gives a row only when it fires."""
    tpq = F.col("avg_time_per_question")
    rules = [("high_missingness", c, "warning", F.col(c).isNull()) for c in MISSINGNESS_COLUMNS]
    lo, hi = SLEEP_HOURS_RANGE
    rules += [
        ("out_of_range", "sleep_hours", "error", ~F.col("sleep_hours").between(lo, hi)),
        ("out_of_range", "avg_accuracy", "error", ~F.col("avg_accuracy").between(0.0, 1.0)),
        ("out_of_range", "avg_time_per_question", "warning", (tpq <= 0) | (tpq > 300)),
    ]
    rules += [("negative_value", c, "error", F.col(c) < 0) for c in NEGATIVE_COLUMNS]
    counts = joined.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.when(pred, 1)).alias(f"_r{i}") for i, (_, _, _, pred) in enumerate(rules)]
    )
    found = []
    for i, (rule, col, sev, _) in enumerate(rules):
        hit = F.col(f"_r{i}")
        fires = (hit > F.col("_n") * MAX_MISSING_SHARE) if rule == "high_missingness" else (hit > 0)
        found.append(F.when(fires, F.struct(
            F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.lit(sev).alias("severity"),
            hit.alias("affected_rows"), pct(hit, F.col("_n")).alias("affected_pct"), F.lit("FAIL").alias("status"),
        )))
    return counts.select(F.explode(F.array_compact(F.array(*found))).alias("_f")).select("_f.*")


SMALL_SLICE_ROWS = 10


def daily_slice_report(joined: DataFrame) -> DataFrame:
    """Mean intelligence score, accuracy and sleep per raw sex text and per age bucket."""
    label, _ = age_bucket(F.col("age"))
    by_sex = joined.filter(F.col("sex").isNotNull()).select(F.lit("sex").alias("slice_type"), F.col("sex").alias("slice"), "*")
    by_age = joined.select(F.lit("age_bucket").alias("slice_type"), label.alias("slice"), "*")
    cols = ["slice_type", "slice", "int_score", "avg_accuracy", "sleep_hours"]
    both = by_sex.select(*cols).unionByName(by_age.select(*cols))
    return both.groupBy("slice_type", "slice").agg(
        F.count(F.lit(1)).alias("rows"),
        round_even(F.avg("int_score"), 2).alias("mean_int_score"),
        round_even(F.avg("avg_accuracy"), 4).alias("mean_accuracy"),
        round_even(F.avg("sleep_hours"), 2).alias("mean_sleep_hours"),
    ).withColumn("small_slice", F.col("rows") < SMALL_SLICE_ROWS)


def daily_table_summary(docs: DataFrame) -> DataFrame:
    """One row: input and output counts of the daily job and headline means of the joined table."""
    sleep, quiz, profiles = sleep_features(docs), quiz_features(docs), user_profiles(docs)
    joined = daily_joined(sleep, quiz, profiles)
    counts = [
        profiles.agg(F.count(F.lit(1)).alias("profiles")),
        latest_versions(docs, "sleep_logs").agg(F.count(F.lit(1)).alias("raw_sleep_docs")),
        latest_versions(docs, "quiz_attempts").agg(F.count(F.lit(1)).alias("raw_quiz_docs")),
        sleep.agg(F.count(F.lit(1)).alias("sleep_rows")),
        quiz.agg(F.count(F.lit(1)).alias("quiz_rows")),
        joined.agg(
            F.count(F.lit(1)).alias("processed_rows"),
            F.count_distinct("user_id").alias("distinct_users"),
            round_even(F.avg("sleep_hours"), 2).alias("mean_sleep_hours"),
            pct(F.count(F.lit(1)) - F.count("sleep_hours"), F.count(F.lit(1))).alias("sleep_missing_pct"),
            round_even(F.avg("avg_accuracy"), 4).alias("mean_accuracy"),
            round_even(F.avg("int_score"), 2).alias("mean_int_score"),
        ),
    ]
    row = counts[0]
    for c in counts[1:]:
        row = with_scalars(row, c)
    return row.withColumn("passed", F.col("profiles") > 0)


# Queries over a folder of tables: each takes a session and the folder holding ``app_documents.parquet``.


def _docs(spark, root: str) -> DataFrame:
    from vitalframe.session import read_table

    return read_table(spark, root, "app_documents")


def sleep_clock_hours_at(spark, root: str) -> DataFrame:
    from vitalframe.session import read_table

    return sleep_clock_hours(read_table(spark, root, "app_documents"))


def sleep_features_at(spark, root: str) -> DataFrame:
    return sleep_features(_docs(spark, root))


def quiz_features_at(spark, root: str) -> DataFrame:
    return quiz_features(_docs(spark, root))


def daily_joined_at(spark, root: str) -> DataFrame:
    return daily_joined_from(_docs(spark, root))


def extract_type_check_at(spark, root: str) -> DataFrame:
    return extract_type_check(_docs(spark, root))


def daily_column_profile_at(spark, root: str) -> DataFrame:
    return daily_column_profile(daily_joined_from(_docs(spark, root)))


def daily_column_profile_approx_at(spark, root: str) -> DataFrame:
    return daily_column_profile_approx(daily_joined_from(_docs(spark, root)))


def daily_anomaly_report_at(spark, root: str) -> DataFrame:
    return daily_anomaly_report(daily_joined_from(_docs(spark, root)))


def daily_slice_report_at(spark, root: str) -> DataFrame:
    return daily_slice_report(daily_joined_from(_docs(spark, root)))


def daily_table_summary_at(spark, root: str) -> DataFrame:
    return daily_table_summary(_docs(spark, root))
