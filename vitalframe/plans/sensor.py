"""Accelerometer files: parse, de-duplicate, validate, and turn clean readings into a stamina report.

Input is one row per physical line of the raw text files: ``(source_file, line_no, line)``. Each line is
``user,activity,timestamp,x,y,z;``. The functions below build lazy DataFrames; ``vitalframe.plans.runs`` has the
jobs that write files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.functions.numbers import magnitude, pct, round_even
from vitalframe.functions.text import blank_to_null, parse_double, parse_long, strip_ws
from vitalframe.operators.rules import issue_codes, require_columns
from vitalframe.operators.sequence import number_within_groups, running_sum_by_index
from vitalframe.operators.scalars import with_scalars

# Base names of accelerometer files; gyroscope files and anything else are skipped (case-sensitive glob *accel*.txt).
ACCEL_FILE_PATTERN = r"accel.*\.txt$"
# Activity codes of the sensor study: one upper-case letter A to S, where N is unused.
VALID_ACTIVITY_PATTERN = r"^[A-MO-S]$"
# Readings whose vector length exceeds this many m/s² are physically implausible.
MAGNITUDE_CEILING = 200.0
# Clean readings are averaged over windows of this many consecutive rows per user.
WINDOW_ROWS = 200
# Stamina starts full and drains by this factor times each window's mean magnitude.
STAMINA_START = 100.0
STAMINA_DRAIN = 0.01
# Quality gate: at most this share of parsed rows may be rejected.
MAX_REJECT_PCT = 10.0
# Outliers lie more than this many standard deviations above the mean magnitude.
OUTLIER_SIGMAS = 5.0

PARSED_FIELDS = ["user", "activity", "timestamp", "x", "y", "z"]
OUTPUT_COLUMNS = ["user", "activity", "timestamp", "x", "y", "z", "source_file"]


def select_accel_files(lines: DataFrame, pattern: str = ACCEL_FILE_PATTERN) -> DataFrame:
    """Keep lines of files whose base name matches the accelerometer pattern; it is an error if there is none."""
    require_columns(lines, ["source_file", "line_no", "line"], "sensor lines")
    base = F.regexp_extract(F.col("source_file"), r"([^/]+)$", 1)
    kept = lines.filter(base.rlike(pattern))
    if kept.select("source_file").isEmpty():
        raise FileNotFoundError(f"no file matches {pattern}")
    return kept


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split text lines into typed readings.

    Lines blank after trimming are ignored and lines with more than six fields dropped; shorter lines
    are padded with nulls. ``;`` and white space are removed from z, activity is trimmed (empty is null),
    user and clock parse as integers and axes as doubles; anything unparsable, empty or NaN is null.
    """
    fields = F.split(F.col("line"), ",")
    return (
        lines.filter(strip_ws(F.col("line")) != "")
        .withColumn("_fields", fields)
        .filter(F.size("_fields") <= 6)
        .select(
            "source_file",
            "line_no",
            parse_long(F.get("_fields", 0)).alias("user"),
            blank_to_null(F.get("_fields", 1)).alias("activity"),
            parse_long(F.get("_fields", 2)).alias("timestamp"),
            parse_double(F.get("_fields", 3)).alias("x"),
            parse_double(F.get("_fields", 4)).alias("y"),
            parse_double(F.regexp_replace(F.get("_fields", 5), ";", "")).alias("z"),
        )
    )


def drop_repeats(parsed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per distinct reading (nulls equal), kept at its lowest ``(source_file, line_no)``.

    Adds ``copies``, the number of parsed rows folded into the kept one. ``carry`` names columns that are
    functions of the reading itself (such as its issue codes); they pass through the aggregate so later
    filters on them stay above it instead of re-deriving them from the raw text. The grouping key is the
    whole reading, so the aggregation has no hot key and combines partially before the shuffle.
    """
    carry = carry or []
    first = F.min(F.struct("source_file", "line_no")).alias("_first")
    kept = [F.any_value(c).alias(c) for c in carry]
    return parsed.groupBy(*PARSED_FIELDS).agg(first, F.count(F.lit(1)).alias("copies"), *kept).select(
        *PARSED_FIELDS, "_first.source_file", "_first.line_no", "copies", *carry
    )


def sensor_rules() -> list[tuple[str, Column]]:
    """Row rules of a reading, in reporting order."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    axes_present = x.isNotNull() & y.isNotNull() & z.isNotNull()
    activity = F.col("activity")
    return [
        ("missing_user", F.col("user").isNull()),
        ("invalid_activity", activity.isNull() | ~activity.rlike(VALID_ACTIVITY_PATTERN)),
        ("missing_x", x.isNull()),
        ("missing_y", y.isNull()),
        ("missing_z", z.isNull()),
        ("missing_timestamp", F.col("timestamp").isNull()),
        ("extreme_magnitude", axes_present & (magnitude(x, y, z) > F.lit(MAGNITUDE_CEILING))),
    ]


def tagged_readings(lines: DataFrame) -> DataFrame:
    """Parsed, de-duplicated readings with their ordered ``issue_codes``."""
    parsed = parse_lines(select_accel_files(lines)).withColumn("issue_codes", issue_codes(sensor_rules()))
    return drop_repeats(parsed, carry=["issue_codes"])


def clean_readings(tagged: DataFrame) -> DataFrame:
    """Readings that pass every rule, with ``line_no`` kept for ordering."""
    return tagged.filter(F.size("issue_codes") == 0).select(*OUTPUT_COLUMNS, "line_no")


def rejected_readings(tagged: DataFrame) -> DataFrame:
    """Readings that break at least one rule, with their issue codes."""
    return tagged.filter(F.size("issue_codes") > 0).select(*OUTPUT_COLUMNS, "issue_codes")


def sensor_clean(lines: DataFrame) -> DataFrame:
    """Clean readings sorted by user and clock (then file and line for equal clocks)."""
    clean = clean_readings(tagged_readings(lines))
    return clean.orderBy("user", "timestamp", "source_file", "line_no").select(*OUTPUT_COLUMNS)


def sensor_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected readings with the ordered list of rule codes each one breaks."""
    return rejected_readings(tagged_readings(lines))


def cleaning_summary(tagged: DataFrame, max_reject_pct: float = MAX_REJECT_PCT) -> DataFrame:
    """One row: raw, repeated, clean and rejected counts, reject percent, distinct users and activities, gate."""
    is_clean = F.size("issue_codes") == 0
    agg = tagged.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("kept_rows"),
        F.count(F.when(is_clean, 1)).alias("clean_rows"),
        F.count(F.when(~is_clean, 1)).alias("rejected_rows"),
        F.count_distinct(F.when(is_clean, F.col("user"))).alias("distinct_users"),
        F.count_distinct(F.when(is_clean, F.col("activity"))).alias("distinct_activities"),
    )
    reject_pct = pct(F.col("rejected_rows"), F.col("raw_rows"))
    return agg.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("kept_rows")).alias("duplicate_rows"),
        "clean_rows",
        "rejected_rows",
        reject_pct.alias("reject_pct"),
        "distinct_users",
        "distinct_activities",
        ((reject_pct <= F.lit(max_reject_pct)) & (F.col("clean_rows") > 0)).alias("passed"),
    )


def sensor_cleaning_summary(lines: DataFrame) -> DataFrame:
    return cleaning_summary(tagged_readings(lines))


def magnitude_outliers(clean: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Count readings whose magnitude lies more than ``sigmas`` sample deviations above the mean.

    Two global aggregates; the threshold reaches the second as a scalar subquery, so no row moves.
    """
    m = magnitude(F.col("x"), F.col("y"), F.col("z"))
    stats = clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.avg(m).alias("mean_m"),
        F.stddev_samp(m).alias("std_m"),
    ).withColumn("thr", F.col("mean_m") + F.lit(sigmas) * F.col("std_m"))
    counted = with_scalars(clean, stats.select("thr")).agg(
        F.count(F.when(m > F.col("thr"), 1)).alias("outlier_count")
    )
    return with_scalars(stats, counted).select(
        F.col("total_rows"),
        round_even(F.col("mean_m"), 4).alias("mean_magnitude"),
        round_even(F.col("std_m"), 4).alias("std_magnitude"),
        round_even(F.col("thr"), 4).alias("threshold"),
        F.col("outlier_count"),
    )


def sensor_outliers(lines: DataFrame) -> DataFrame:
    return magnitude_outliers(clean_readings(tagged_readings(lines)))


def stamina_windows(
    clean: DataFrame,
    window_rows: int = WINDOW_ROWS,
    start: float = STAMINA_START,
    drain: float = STAMINA_DRAIN,
) -> DataFrame:
    """Mean axes per user over consecutive ``window_rows``-row windows and the stamina left after each.

    Rows are numbered per user in clock order (file and line break ties) without sending a whole user to
    one task; windows then aggregate on ``(user, window_id)``, which has no hot key. Stamina starts at
    ``start`` and drops by ``drain`` times each window's mean magnitude, never below 0; since every drop
    is non-negative this equals ``max(0, start - drain * running sum of magnitudes)``.
    """
    numbered = number_within_groups(clean, ["user"], ["timestamp", "source_file", "line_no"], out="_pos")
    windows = (
        numbered.withColumn("window_id", F.floor((F.col("_pos") - 1) / F.lit(window_rows)).cast("bigint"))
        .groupBy("user", "window_id")
        .agg(
            F.min_by("activity", "_pos").alias("activity"),
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.avg("z").alias("z"),
        )
        .withColumn("_drop", F.lit(drain) * magnitude(F.col("x"), F.col("y"), F.col("z")))
    )
    drained = running_sum_by_index(windows, ["user"], "window_id", "_drop", "_drained")
    stamina = F.greatest(F.lit(0.0), F.lit(start) - F.col("_drained"))
    return drained.select("user", "window_id", "activity", "x", "y", "z", round_even(stamina, 4).alias("stamina"))


def sensor_stamina(lines: DataFrame) -> DataFrame:
    return stamina_windows(clean_readings(tagged_readings(lines)))


def activity_stamina_stats(stamina: DataFrame) -> DataFrame:
    """Mean, sample std, min, max and window count of stamina per activity."""
    return stamina.groupBy("activity").agg(
        round_even(F.avg("stamina"), 4).alias("mean_stamina"),
        round_even(F.stddev_samp("stamina"), 4).alias("std_stamina"),
        round_even(F.min("stamina"), 4).alias("min_stamina"),
        round_even(F.max("stamina"), 4).alias("max_stamina"),
        F.count(F.lit(1)).alias("windows"),
    )


def activity_gap(stats: DataFrame) -> DataFrame:
    """Highest and lowest mean-stamina activities and their percent gap (ties: first activity A–Z)."""
    pairs = stats.filter(F.col("mean_stamina").isNotNull()).agg(
        F.min_by("activity", F.struct(-F.col("mean_stamina"), F.col("activity"))).alias("highest_activity"),
        F.min_by("activity", F.struct(F.col("mean_stamina"), F.col("activity"))).alias("lowest_activity"),
        F.max("mean_stamina").alias("a"),
        F.min("mean_stamina").alias("b"),
    )
    mid = (F.col("a") + F.col("b")) / 2
    gap = F.when(mid == 0, F.lit(0.0)).otherwise(round_even(F.abs(F.col("a") - F.col("b")) * 100 / mid, 2))
    return pairs.filter(F.col("highest_activity").isNotNull()).select(
        "highest_activity", "lowest_activity", gap.alias("gap_pct")
    )


def user_stamina_outliers(stamina: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Per-user mean stamina, flagged when outside mean ± ``sigmas`` std of all user means."""
    users = stamina.groupBy("user").agg(
        round_even(F.avg("stamina"), 4).alias("mean_stamina"),
        round_even(F.stddev_samp("stamina"), 4).alias("std_stamina"),
        F.count(F.lit(1)).alias("windows"),
    )
    spread = users.agg(F.avg("mean_stamina").alias("_m"), F.stddev_samp("mean_stamina").alias("_s"))
    flagged = with_scalars(users, spread)
    lo = F.col("_m") - F.lit(sigmas) * F.col("_s")
    hi = F.col("_m") + F.lit(sigmas) * F.col("_s")
    outlier = F.coalesce((F.col("mean_stamina") < lo) | (F.col("mean_stamina") > hi), F.lit(False))
    return flagged.select("user", "mean_stamina", "std_stamina", "windows", outlier.alias("outlier"))


# Queries over a folder of tables: each takes a session and the folder holding ``sensor_lines.parquet``.


def _lines(spark, root: str) -> DataFrame:
    from vitalframe.session import read_table

    return read_table(spark, root, "sensor_lines")


def sensor_clean_at(spark, root: str) -> DataFrame:
    return sensor_clean(_lines(spark, root))


def sensor_quarantine_at(spark, root: str) -> DataFrame:
    return sensor_quarantine(_lines(spark, root))


def sensor_cleaning_summary_at(spark, root: str) -> DataFrame:
    return sensor_cleaning_summary(_lines(spark, root))


def sensor_outliers_at(spark, root: str) -> DataFrame:
    return sensor_outliers(_lines(spark, root))


def sensor_stamina_at(spark, root: str) -> DataFrame:
    return sensor_stamina(_lines(spark, root))


def activity_stamina_stats_at(spark, root: str) -> DataFrame:
    return activity_stamina_stats(sensor_stamina(_lines(spark, root)))


def activity_gap_at(spark, root: str) -> DataFrame:
    return activity_gap(activity_stamina_stats(sensor_stamina(_lines(spark, root))))


def user_stamina_outliers_at(spark, root: str) -> DataFrame:
    return user_stamina_outliers(sensor_stamina(_lines(spark, root)))
