"""Compare a Spark result with rows from DuckDB as bags, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("messages", "dictionary", "lexicon", "seen_words", "watch_tags")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, str)):
        try:
            return float(v)
        except (TypeError, ValueError):
            return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    if ordered:
        if spark_rows == sql_rows:
            return None
        for i, (a, b) in enumerate(zip(spark_rows, sql_rows)):
            if a != b:
                return f"row {i}: spark {a} sql {b}"
        return f"lengths {len(spark_rows)} vs {len(sql_rows)}"
    a, b = Counter(spark_rows), Counter(sql_rows)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return f"{len(spark_rows)} vs {len(sql_rows)} rows; only spark {only_spark}; only sql {only_sql}"
