"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck_rows(sql: str, table_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(table_dir, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same_over(spark_df, sql: str, table_dir: str, tables: list[str], views: dict, digits: int = 6):
    """Like ``assert_same``, with Arrow tables of earlier results as further views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(table_dir, t + '.parquet')}')")
    for name, table in views.items():
        con.register(name, table)
    rel = con.execute(sql)
    _compare(spark_df, [d[0] for d in rel.description], rel.fetchall(), digits)


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, table_dir: str, tables: list[str], digits: int = 6):
    _compare(spark_df, *duck_rows(sql, table_dir, tables), digits)


def _compare(spark_df, cols, expected, digits):
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = _sorted(got, digits), _sorted(expected, digits)
    bad = [(x, y) for x, y in zip(a, b) if not _same_row(x, y, digits)]
    assert not bad, bad[:5]


def _sorted(rows, digits):
    return sorted(rows, key=lambda r: tuple((x is None, str(_norm(x, digits - 2))) for x in r))


def _same_value(x, y, digits):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1.5 * 10 ** (-digits))
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_same_value(a, b, digits) for a, b in zip(x, y))
    return x == y


def _same_row(x, y, digits):
    return len(x) == len(y) and all(_same_value(a, b, digits) for a, b in zip(x, y))
