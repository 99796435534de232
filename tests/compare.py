"""Order-insensitive comparison of a Spark result with DuckDB rows."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", Decimal(repr(round(value, 6))).normalize())
    if isinstance(value, int):
        return ("num", Decimal(value).normalize() if value != 0 else Decimal(0))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, limit=10):
    left, right = Counter(spark_rows), Counter(duck_rows)
    if left == right:
        return
    only_spark = list((left - right).elements())[:limit]
    only_duck = list((right - left).elements())[:limit]
    raise AssertionError(f"{len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows\n"
                         f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
