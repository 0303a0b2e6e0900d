"""Metric events (model updates of a user's strength, stamina, speed, flexibility and intelligence scores):
daily rollups, current scores and score changes.

Only usable events count: the newest version of a metric-event document whose metric is known, whose day
is a valid date and whose score is a JSON number from 0 to 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions import json as J
from vitalframe.functions.numbers import round_even
from vitalframe.operators.sequence import number_within_groups
from vitalframe.plans.validation import DATE_PATTERN, VALID_METRICS
from vitalframe.sources.documents import latest_versions, user_of

USABLE_COLUMNS = ["doc_path", "user_id", "metric", "day", "ts", "score", "confidence", "source", "doc"]


def usable_events(docs: DataFrame) -> DataFrame:
    """Usable metric events with typed fields; ``doc`` keeps the JSON text for later payload reads."""
    latest = latest_versions(docs, "metric_events").select("doc_path", "doc", J.parse(F.col("doc")).alias("_v"))
    v = F.col("_v")
    day_text = J.text(v, "day")
    typed = latest.select(
        "doc_path",
        user_of(F.col("doc_path")).alias("user_id"),
        J.text(v, "metric").alias("metric"),
        F.when(day_text.rlike(DATE_PATTERN), F.try_to_date(day_text, "yyyy-MM-dd")).alias("day"),
        F.try_to_timestamp(J.text(v, "ts")).alias("ts"),
        J.number(v, "score").alias("score"),
        J.number(v, "confidence").alias("confidence"),
        J.text(v, "source").alias("source"),
        "doc",
    )
    ok = F.col("metric").isin(*VALID_METRICS) & F.col("day").isNotNull() & F.col("score").between(0.0, 100.0)
    return typed.filter(ok).select(*USABLE_COLUMNS)


def daily_metric_rollup(usable: DataFrame) -> DataFrame:
    """Per user and day: metric -> (score, confidence) of that day's latest event (by ts, then path).

    Two grouped aggregates with partial combining; the second groups at most five rows per key.
    """
    latest = usable.groupBy("user_id", "day", "metric").agg(
        F.max(F.struct("ts", "doc_path", "score", "confidence")).alias("_e")
    )
    entry = F.struct(F.col("metric"), F.struct(F.col("_e.score").alias("score"), F.col("_e.confidence").alias("confidence")))
    return latest.groupBy("user_id", "day").agg(F.map_from_entries(F.collect_list(entry)).alias("metrics"))


def current_scores(usable: DataFrame) -> DataFrame:
    """Per user and metric, the latest event's score, level, confidence and numeric payload components,
    and the sorted distinct sources of all that user's events of the metric."""
    nonempty_source = F.when(F.col("source") != "", F.col("source"))
    g = usable.groupBy("user_id", "metric").agg(
        F.max(F.struct("ts", "doc_path", "score", "confidence", "doc")).alias("_e"),
        F.sort_array(F.collect_set(nonempty_source)).alias("sources"),
    )
    score = F.col("_e.score")
    level = F.floor(F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)) / 10).cast("int")
    return g.select(
        "user_id",
        "metric",
        round_even(score, 1).alias("score"),
        level.alias("level"),
        F.col("_e.confidence").alias("confidence"),
        "sources",
        J.numeric_entries(J.parse(F.col("_e.doc")), "payload").alias("components"),
    )


def metric_leaderboard(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Place of every user who agreed to appear on leaderboards, for each metric of ``current_scores``.

    Equal scores share a place. Places come from the numbers of players with each score, as scores have one decimal
    from 0 to 100, so no task sorts all players of a metric.
    """
    profile = J.parse(F.col("doc"))
    players = latest_versions(docs, "users").select(
        user_of(F.col("doc_path")).alias("user_id"), J.text(profile, "displayName").alias("display_name"),
        F.try_variant_get(profile, "$.privacy.shareLeaderboard", "boolean").alias("_shares"),
        F.schema_of_variant(F.try_variant_get(profile, "$.privacy.shareLeaderboard", "variant")).alias("_type"),
    ).filter((F.col("_type") == "BOOLEAN") & F.col("_shares"))
    ranked = scores.filter(F.col("score").isNotNull()).join(players, "user_id").select("metric", "user_id", "display_name", "score")
    better = Window.partitionBy("metric").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = ranked.groupBy("metric", "score").agg(F.count(F.lit(1)).alias("_n")).select(
        "metric", "score", (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).alias("place"),
        F.sum("_n").over(Window.partitionBy("metric")).alias("players"),
    )
    return ranked.join(places, ["metric", "score"]).select("metric", "user_id", "display_name", "score", "place", "players")


def score_changes(usable: DataFrame) -> DataFrame:
    """Each usable event's change from the user's first score of the metric, from the previous score, and
    days since the previous event (ordered by ts, then path).

    The first score is a grouped ``min_by`` (combined before the shuffle); the previous event is found by
    numbering events per user and metric without sending a large group to one task, then joining each
    event to the one numbered just before it on ``(user, metric, position)``, which has no hot key.
    """
    keys = ["user_id", "metric"]
    ev = usable.select("doc_path", *keys, "day", "ts", "score")
    first = ev.groupBy(*keys).agg(F.min_by("score", F.struct("ts", "doc_path")).alias("_first"))
    numbered = number_within_groups(ev, keys, ["ts", "doc_path"], out="_pos")
    prev = numbered.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        (F.col("_pos") + 1).alias("_p_pos"),
        F.col("score").alias("_prev_score"),
        F.col("day").alias("_prev_day"),
    )
    cond = (
        (numbered["user_id"] == prev["_p_user_id"])
        & (numbered["metric"] == prev["_p_metric"])
        & (numbered["_pos"] == prev["_p_pos"])
    )
    joined = numbered.join(prev, cond, "left").join(first, keys, "inner")
    return joined.select(
        "doc_path",
        "user_id",
        "metric",
        "day",
        "score",
        round_even(F.col("score") - F.col("_first"), 1).alias("change_from_baseline"),
        round_even(F.col("score") - F.col("_prev_score"), 2).alias("change_from_previous"),
        F.coalesce(F.datediff("day", "_prev_day"), F.lit(0)).cast("int").alias("days_since_previous"),
    )


# Queries over a folder of tables: each takes a session and the folder holding ``app_documents.parquet``.


def _usable(spark, root: str) -> DataFrame:
    from vitalframe.session import read_table

    return usable_events(read_table(spark, root, "app_documents"))


def daily_metric_rollup_at(spark, root: str) -> DataFrame:
    return daily_metric_rollup(_usable(spark, root))


def current_scores_at(spark, root: str) -> DataFrame:
    return current_scores(_usable(spark, root))


def score_changes_at(spark, root: str) -> DataFrame:
    return score_changes(_usable(spark, root))


def metric_leaderboard_at(spark, root: str) -> DataFrame:
    from vitalframe.session import read_table

    return metric_leaderboard(read_table(spark, root, "app_documents"), current_scores_at(spark, root))
