"""Bias alerts over activity data: a check row per signal, with its value, threshold and whether it alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.plans import lifting, sensor

# Alert when the stamina gap between activities exceeds this percent.
ACTIVITY_GAP_PCT_LIMIT = 50.0
# Alert when more than this many users are stamina outliers.
OUTLIER_USERS_LIMIT = 0.0
# Alert when the five largest exercises hold more than this percent of training volume.
TOP5_VOLUME_PCT_LIMIT = 80.0


def _check(df: DataFrame, name: str, value, threshold: float) -> DataFrame:
    v = value.cast("double")
    return df.select(
        F.lit(name).alias("check"), v.alias("value"), F.lit(threshold).alias("threshold"), (v > threshold).alias("alert")
    )


def activity_bias_alerts(gap: DataFrame, user_outliers: DataFrame, concentration: DataFrame) -> DataFrame:
    """Check rows for the activity stamina gap, outlier users and exercise volume concentration.

    A check whose input has no rows (no clean readings or sets) is skipped.
    """
    gap_row = _check(gap, "activity_gap_pct", F.col("gap_pct"), ACTIVITY_GAP_PCT_LIMIT)
    outliers = user_outliers.agg(
        F.count(F.lit(1)).alias("_users"), F.count(F.when(F.col("outlier"), 1)).alias("_n")
    ).filter(F.col("_users") > 0)
    outlier_row = _check(outliers, "outlier_users", F.col("_n"), OUTLIER_USERS_LIMIT)
    conc = concentration.filter(F.col("unique_exercises") > 0)
    top_row = _check(conc, "top5_volume_pct", F.col("top5_volume_pct"), TOP5_VOLUME_PCT_LIMIT)
    return gap_row.unionByName(outlier_row).unionByName(top_row)


def activity_bias_alerts_at(spark, root: str) -> DataFrame:
    stamina = sensor.sensor_stamina(sensor._lines(spark, root))
    volume = lifting.exercise_volume(lifting._clean(spark, root))
    return activity_bias_alerts(
        sensor.activity_gap(sensor.activity_stamina_stats(stamina)),
        sensor.user_stamina_outliers(stamina),
        lifting.volume_concentration(volume),
    )
