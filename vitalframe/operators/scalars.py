"""Attach one-row results (global aggregates) to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of ``one_row``, a global aggregate with exactly one row, to each row of ``rows``.

    The columns travel as one struct-valued scalar subquery: Spark computes the aggregate once and folds the
    value into the projection, so ``rows`` is not joined or moved.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_scalars")).scalar()
    return rows.withColumn("_scalars", packed).select(*rows.columns, *[F.col("_scalars")[c].alias(c) for c in one_row.columns])
