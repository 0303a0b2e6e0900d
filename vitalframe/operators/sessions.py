"""Forecast rows from a per-user history of scored sessions: lags, recency, counts, trend and future targets.

A user's sessions are numbered and cut into pieces of equal size, and the last sessions before a piece are copied into it, so
no task holds a long history whole. Counts and targets need sessions some days away. Instead of pairing sessions, each
looks up the first one from a given time on, in its hour or else among the first sessions of the hours that follow. So the
work grows with the number of sessions, however many of them a user has in a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.functions.times import SECONDS_PER_DAY, epoch_seconds
from vitalframe.operators.sequence import number_within_groups

HORIZONS = (1, 3, 7, 14)
# A target is the session whose whole-day distance from the reference is closest to the horizon, if within this.
TARGET_TOLERANCE_DAYS = 2
N_LAGS = 5
MIN_SESSIONS = 7
# Earlier sessions are counted up to so many whole days back.
COUNTED_DAYS = (7, 14)
# Sessions of a user that one window holds, besides those copied from before.
PIECE_SESSIONS = 1000
SECONDS_PER_HOUR = 3600


def with_earlier_sessions(s: DataFrame, key: str, n_lags: int) -> DataFrame:
    """Sessions in pieces of ``PIECE_SESSIONS``, each piece preceded by the ``n_lags`` sessions before it.

    ``s`` has ``_ts_s`` and ``_tie``, which order a user's sessions. Adds ``_pos`` (place in the history, from 1), ``_window`` (the
    piece for which a row stands here) and ``_own`` (false for copies).
    """
    numbered = number_within_groups(s, [key], ["_ts_s", "_tie"], out="_pos")
    piece = F.floor((F.col("_pos") - 1) / PIECE_SESSIONS)
    last = F.floor((F.col("_pos") - 1 + n_lags) / PIECE_SESSIONS)
    return numbered.select("*", F.explode(F.sequence(piece, last)).alias("_window")).withColumn("_own", F.col("_window") == piece)


def history_features(
    sessions: DataFrame,
    key: str,
    ts: str,
    score: str,
    lag_columns: Sequence[tuple[str, str]],
    tie: str | None = None,
    n_lags: int = N_LAGS,
    min_sessions: int = MIN_SESSIONS,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Forecast rows for sessions ``(key, ts, score, ...)``.

    ``lag_columns`` lists ``(source column, output prefix)``; each gives ``{prefix}_lag_1..n``, the value of
    the k-th previous session. Adds ``days_ago_lag_k`` (whole days back), ``days_since_last``,
    ``workout_count_7d``/``_14d`` (earlier sessions at most 7 or 14 whole days back), ``mean_score_5``,
    ``score_trend_5`` (least-squares slope of the last five scores) and ``target_dH``. Keeps users with at
    least ``min_sessions`` sessions, from session ``n_lags + 1`` on. ``tie`` orders sessions with equal times.
    """
    s = sessions.select(
        "*",
        epoch_seconds(F.col(ts)).alias("_ts_s"),
        (F.col(tie) if tie else F.lit(0)).alias("_tie"),
    )
    s = with_earlier_sessions(s, key, n_lags)
    w = Window.partitionBy(key, "_window").orderBy("_pos")
    cols = [F.col("*")]
    for k in range(1, n_lags + 1):
        for src, prefix in lag_columns:
            cols.append(F.lag(src, k).over(w).alias(f"{prefix}_lag_{k}"))
        prev_ts = F.lag("_ts_s", k).over(w)
        cols.append(F.floor((F.col("_ts_s") - prev_ts) / SECONDS_PER_DAY).cast("bigint").alias(f"days_ago_lag_{k}"))
    lagged = s.select(*cols)
    prefix = _score_prefix(lag_columns, score)
    score_lags = [F.col(f"{prefix}_lag_{k}") for k in range(1, n_lags + 1)]
    non_null = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in score_lags), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in score_lags), F.lit(0.0))
    mean5 = F.when(non_null > 0, total / non_null)
    l1, l2, l3, l4, l5 = score_lags[:5]
    trend = F.when(l3.isNotNull(), (2 * l1 + l2 - l4 - 2 * l5) / 10.0)
    featured = lagged.select(
        "*", mean5.alias("mean_score_5"), trend.alias("score_trend_5"),
        F.col("days_ago_lag_1").alias("days_since_last"),
    )
    own = s.filter("_own")
    users = own.groupBy(F.col(key).alias("_user")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_sessions)
    kept = featured.filter(F.col("_own") & (F.col("_pos") > n_lags)).join(users, F.col(key).eqNullSafe(F.col("_user"))).drop("_user")
    around = counts_and_targets(own, key, score, horizons, n_lags).withColumnsRenamed({key: "_user", "_pos": "_place"})
    return kept.join(around, F.col(key).eqNullSafe(F.col("_user")) & (F.col("_pos") == F.col("_place"))).drop("_user", "_place")


def _score_prefix(lag_columns: Sequence[tuple[str, str]], score: str) -> str:
    for src, prefix in lag_columns:
        if src == score:
            return prefix
    raise ValueError(f"the score column {score} must be among the lag columns")


def first_sessions_from(s: DataFrame, key: str, score: str, offsets: Sequence[int], after: int = 0) -> DataFrame:
    """For each session beyond place ``after`` and each of ``offsets``, the user's first session that many seconds later or after that.

    Returns ``key``, ``_pos``, ``_ts_s``, ``_offset`` and ``_found`` with ``ts``, ``pos`` and ``score``; null if there is none.
    """
    session = F.struct(F.col("_ts_s").alias("ts"), F.col("_pos").alias("pos"), F.col(score).cast("double").alias("score"))
    asked = s.filter(F.col("_pos") > after).select(key, "_pos", "_ts_s", F.explode(F.array(*map(F.lit, offsets))).alias("_offset"))
    rows = s.select(key, F.col("_ts_s").alias("_at"), session.alias("_session")).unionByName(
        asked.withColumn("_at", F.col("_ts_s") + F.col("_offset")), allowMissingColumns=True
    ).withColumn("_hour", F.floor(F.col("_at") / SECONDS_PER_HOUR))
    # From the latest time backwards, so that the least session so far is the next one.
    backwards = Window.partitionBy(key, "_hour").orderBy(F.desc("_at"), F.col("_offset").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(key).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)  # a row for each hour of a user
    hours = rows.groupBy(key, "_hour").agg(F.min("_session").alias("_first")).select(
        F.col(key).alias("_user"), F.col("_hour").alias("_of_hour"), F.min("_first").over(later).alias("_later")
    )
    met = rows.withColumn("_met", F.min("_session").over(backwards)).filter("_offset is not null")
    met = met.join(hours, F.col(key).eqNullSafe(F.col("_user")) & (F.col("_hour") == F.col("_of_hour")))
    return met.select(key, "_pos", "_ts_s", "_offset", F.coalesce("_met", "_later").alias("_found"))


def counts_and_targets(s: DataFrame, key: str, score: str, horizons: Sequence[int], after: int = 0) -> DataFrame:
    """``workout_count_Nd`` and ``target_dH`` of each session beyond place ``after``, by ``key`` and ``_pos``.

    The count is of earlier sessions at most N whole days back. The target is the score of the user's session (current
    included) whose ``floor((t - ref) / 1 day)`` is closest to H, within the tolerance; earliest wins ties. Of the sessions at
    the same distance that is the first, so one is looked up for each distance.
    """
    tol = TARGET_TOLERANCE_DAYS
    back = {n: 1 - (n + 1) * SECONDS_PER_DAY for n in COUNTED_DAYS}
    days = sorted({h + gap for h in horizons for gap in range(-tol, tol + 1)})
    found = first_sessions_from(s, key, score, [*back.values(), *[d * SECONDS_PER_DAY for d in days]], after)
    aggs = [F.max(F.when(F.col("_offset") == offset, F.col("_pos") - F.col("_found.pos"))).alias(f"workout_count_{n}d") for n, offset in back.items()]
    distance = F.floor((F.col("_found.ts") - F.col("_ts_s")) / SECONDS_PER_DAY)
    for h in horizons:
        gap = F.abs(distance - h)
        best = F.min(F.when((F.col("_offset") == distance * SECONDS_PER_DAY) & (gap <= tol), F.struct(gap.alias("gap"), "_found")))
        aggs.append(best["_found"]["score"].alias(f"target_d{h}"))
    return found.groupBy(key, "_pos").agg(*aggs)
