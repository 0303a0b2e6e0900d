"""Numeric helpers shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(c: Column, digits: int) -> Column:
    """Round half to even to ``digits`` decimals, as Python and NumPy round."""
    return F.bround(c, digits)


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half to even; 0 when whole is 0 or null."""
    return F.coalesce(round_even(F.try_divide(part * F.lit(100.0), whole), digits), F.lit(0.0))


def magnitude(x: Column, y: Column, z: Column) -> Column:
    """Length of the vector (x, y, z)."""
    return F.sqrt(x * x + y * y + z * z)
