"""Column helpers for parsing dirty text into typed values.

All helpers are built-in expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters (the regex class \s: space, tab, line feed, vertical tab, form feed, carriage
# return); ``trim`` alone only drops spaces.
_WS = " \t\n\u000b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove white space of any kind from both ends (a plain character trim, no regex)."""
    return F.btrim(c, F.lit(_WS))


def blank_to_null(c: Column) -> Column:
    """Strip white space; an empty result becomes null."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None)).otherwise(s)


def parse_long(c: Column) -> Column:
    """Whole number written as digits with an optional sign; anything else is null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("bigint"))


def parse_double(c: Column) -> Column:
    """Decimal number; unparsable, empty and NaN values become null."""
    s = strip_ws(c)
    # Spark also reads the number literals 1.5d and 1.5f, which aren't numbers in a data file.
    return F.when(~s.rlike("[0-9.][dDfF]$"), F.nanvl(s.try_cast("double"), F.lit(None).cast("double")))


def parse_number_as_long(c: Column) -> Column:
    """Integer given as a number in text, also written like ``8.0``; fractions and junk are null."""
    d = parse_double(c)
    return F.when(d == F.floor(d), d.cast("bigint"))


def round_half_even(c: Column, digits: int) -> Column:
    """Round a number half to even, as Python and NumPy do."""
    return F.bround(c, digits)
