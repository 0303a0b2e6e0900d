"""Row rules: each rule is a code plus a boolean Column that is true when the row breaks it.

All rules of a table run in one projection and yield an ordered array of the codes that apply, so a
row's verdict costs one pass and stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def issue_codes(rules: Sequence[Rule]) -> Column:
    """Array of the codes whose predicate is true, in rule order; a null predicate counts as passed."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(code)) for code, pred in rules]))


def tag_issues(df: DataFrame, rules: Sequence[Rule], out: str = "issue_codes") -> DataFrame:
    """Add ``out`` holding the ordered issue codes of every row."""
    return df.withColumn(out, issue_codes(rules))


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required column names that the frame lacks; callers refuse to run on any."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    """Raise when ``df`` lacks any of ``required``."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
