"""Order-insensitive comparison of a Spark result with a DuckDB query."""

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, columns=None):
    """The Spark result and the SQL give the same multiset of rows (doubles to 6 places)."""
    if columns:
        assert spark_df.columns == columns, spark_df.columns
    left = Counter(rows_of_spark(spark_df))
    right = Counter(rows_of_duck(con, sql))
    only_left = left - right
    only_right = right - left
    assert not only_left and not only_right, (
        f"spark-only {list(only_left.items())[:5]} duckdb-only {list(only_right.items())[:5]}")
