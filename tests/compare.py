"""Order-insensitive comparison of Spark results with DuckDB or Python results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("cores", "responses", "questions", "question_totals", "response_drops")


def normalise(value, digits: int = 9):
    if isinstance(value, dict):
        return tuple((k, normalise(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return normalise(value.asDict(recursive=True), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df) -> Counter:
    return Counter(normalise(tuple(r)) for r in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return columns, Counter(normalise(tuple(r)) for r in rows)


def assert_same(spark_df, sql: str, folder: str) -> None:
    columns, expected = duckdb_rows(sql, folder)
    assert spark_df.columns == columns
    actual = spark_rows(spark_df)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
