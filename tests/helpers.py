"""Comparing Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["source_files", "file_lines", "word_lists", "count_files", "index_shards", "lookups"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _micros(value: dt.datetime) -> int:
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return calendar.timegm(value.timetuple()) * 1_000_000 + value.microsecond


def _plain(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return _micros(value)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(_plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of a Spark result with timestamps as epoch microseconds."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return [_plain(tuple(row)) for row in df.select(*cols).collect()]


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    """Rows of a DuckDB statement with the tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [_plain(tuple(row)) for row in con.execute(sql).fetchall()]


def _key(row: tuple):
    return repr(row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], limit: int = 5) -> None:
    """Assert two row lists are equal as multisets, showing a few differences."""
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    missing = sorted((e - a).elements(), key=_key)[:limit]
    extra = sorted((a - e).elements(), key=_key)[:limit]
    raise AssertionError(
        f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
    )
