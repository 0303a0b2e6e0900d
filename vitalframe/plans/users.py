"""Jobs about the app's users as a whole: how long they stay active, and removing those who left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import json as J
from vitalframe.functions.numbers import pct
from vitalframe.functions.times import parse_first_timestamp
from vitalframe.plans.behavior import nutrition_daily, workouts_daily
from vitalframe.plans.daily import quiz_features, sleep_features
from vitalframe.plans.forecast import FLEX_DATE_FORMATS
from vitalframe.session import read_table, work_dir
from vitalframe.sources.documents import latest_versions, user_of

# An ISO date and time, as far as Spark's parser doesn't check it itself.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"


def _week(date: Column) -> Column:
    """The Monday of a date's week."""
    return F.to_date(F.date_trunc("WEEK", date))


def active_days(docs: DataFrame, meals: DataFrame, workouts: DataFrame) -> DataFrame:
    """Each ``user_id`` and ``date`` on which the user logged sleep, a quiz, food or a workout of either kind."""
    flexibility = latest_versions(docs, "flexibility_workouts").select(
        user_of(F.col("doc_path")).alias("user_id"), F.to_date(parse_first_timestamp(J.text(J.parse(F.col("doc")), "date"), FLEX_DATE_FORMATS)).alias("date")
    )
    days = flexibility
    for logged in (sleep_features(docs), quiz_features(docs), nutrition_daily(meals), workouts_daily(workouts)):
        days = days.unionByName(logged.select("user_id", F.to_date("date").alias("date")))
    return days.filter("date is not null").distinct()


def user_retention(docs: DataFrame, meals: DataFrame, workouts: DataFrame) -> DataFrame:
    """Share of the users who signed up in a week that is active in each week from then on.

    Users without a sign-up time are left out, as are weeks without active users. Metric events are no activity, as a model
    writes them.
    """
    created = J.text(J.parse(F.col("doc")), "createdAt")
    users = latest_versions(docs, "users").select(
        user_of(F.col("doc_path")).alias("user_id"), _week(F.when(created.rlike(ISO_TIME), F.try_to_timestamp(created))).alias("cohort_week")
    ).filter("cohort_week is not null")
    cohorts = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    weeks = active_days(docs, meals, workouts).select("user_id", _week(F.col("date")).alias("week")).distinct().join(users, "user_id").filter("week >= cohort_week")
    active = weeks.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no")).agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(cohorts, "cohort_week").select(
        "cohort_week", "week_no", "cohort_users", "active_users", pct(F.col("active_users"), F.col("cohort_users")).alias("retention_pct")
    )


def deactivated_users(docs: DataFrame) -> DataFrame:
    """Ids of the users whose newest document says that they aren't active."""
    v = J.parse(F.col("doc"))
    inactive = (J.jtype(v, "active") == "BOOLEAN") & ~F.try_variant_get(v, J.path("active"), "boolean")
    return latest_versions(docs, "users").filter(inactive).select(user_of(F.col("doc_path")).alias("user_id")).distinct()


def purge_users(tables: dict[str, tuple[DataFrame, Column]], user_ids: DataFrame, folder: str) -> DataFrame:
    """Write every table without the rows of ``user_ids``, each to its own folder, and report what was removed.

    ``tables`` holds each table with the column that tells whose a row is. Rows without a user stay. Returns a row for each
    table: ``rows_kept``, ``rows_removed`` and ``users_removed``. Fails if a removed user is left in a written table.
    """
    spark = user_ids.sparkSession
    gone = user_ids.select(F.col("user_id").alias("_gone")).distinct()
    report = []
    for name, (rows, owner) in tables.items():
        removed = rows.withColumn("_owner", owner).join(gone, F.col("_owner") == F.col("_gone"), "left_semi")
        rows.withColumn("_owner", owner).join(gone, F.col("_owner") == F.col("_gone"), "left_anti").drop("_owner").write.parquet(f"{folder}/{name}")
        written = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
        if not written.withColumn("_owner", owner).join(gone, F.col("_owner") == F.col("_gone"), "left_semi").isEmpty():
            raise RuntimeError(f"{name}: a removed user is left")
        counts = removed.agg(F.count(F.lit(1)), F.count_distinct("_owner")).first()
        report.append((name, written.count(), *counts))
    return spark.createDataFrame(report, "table_name string, rows_kept bigint, rows_removed bigint, users_removed bigint")


def deactivated_user_purge(docs: DataFrame, meals: DataFrame, workouts: DataFrame, folder: str, user_ids: DataFrame | None = None) -> DataFrame:
    """Remove ``user_ids``, or else all deactivated users, from the app documents, the meal log and the workout log."""
    tables = {"app_documents": (docs, user_of(F.col("doc_path"))), "meals": (meals, F.col("user_id")), "workouts": (workouts, F.col("user_id"))}
    return purge_users(tables, deactivated_users(docs) if user_ids is None else user_ids, folder)


# Queries over a folder of tables: each takes a session and the folder holding the tables.


def _tables(spark, root: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in ("app_documents", "meals", "workouts")]


def user_retention_at(spark, root: str) -> DataFrame:
    return user_retention(*_tables(spark, root))


def deactivated_user_purge_at(spark, root: str) -> DataFrame:
    return deactivated_user_purge(*_tables(spark, root), work_dir(spark, "without-deactivated-users"))
