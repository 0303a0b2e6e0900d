"""Column helpers for dates and times.

Times without zone (``timestamp_ntz``) are compared through whole seconds since 1970-01-01, which does
not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"
SECONDS_PER_DAY = 86400


def parse_first_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Wall-clock time (``timestamp_ntz``) from the first of ``formats`` that parses the whole text; else null."""
    tries = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*tries).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts.cast("timestamp_ntz"))


def whole_days_between(later: Column, earlier: Column) -> Column:
    """floor((later - earlier) / 1 day), negative when ``later`` comes first."""
    secs = epoch_seconds(later) - epoch_seconds(earlier)
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("bigint")


def day_index(ts: Column) -> Column:
    """Whole days since 1970-01-01 of a wall-clock time."""
    return F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("bigint")
