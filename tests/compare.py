"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "larder" / "jobs" / "sql"

TABLES = ("ingredient_lines", "recipe_details", "vocab_files", "upload_notices", "image_labels",
          "taste_requests", "score_replies", "star_answers", "recipe_feedback",
          "recipe_submissions", "embeddings")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c], 6) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(_norm(d[c], 6) for c in columns))
    return out


def diff(a_rows, b_rows, limit: int = 5):
    a, b = Counter(a_rows), Counter(b_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
