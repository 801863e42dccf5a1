"""Run reference SQL with DuckDB over a data folder and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("chat_messages", "block_events", "word_events", "msg_log", "change_log",
          "db_users", "db_orders", "order_dumps", "metric_samples")


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return cols, types, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
            return ("map",) + tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def norm_map(v):
    return v


def spark_rows(df):
    out = []
    for r in df.collect():
        vals = []
        for x in r:
            if isinstance(x, dict):
                vals.append(_map(x))
            else:
                vals.append(norm(x))
        out.append(tuple(vals))
    return df.columns, out


def _map(v):
    if v is None:
        return None
    if isinstance(v, dict) and set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
        v = dict(zip(v["key"], v["value"]))
    return ("map",) + tuple(sorted((norm(k), norm(x)) for k, x in v.items()))


def duck_normed(sql: str, tables_dir: str):
    cols, types, rows = duck_rows(sql, tables_dir)
    is_map = [t.upper().startswith("MAP") for t in types]
    return cols, [tuple(_map(x) if m else norm(x) for x, m in zip(r, is_map)) for r in rows]


def compare(df, sql: str, tables_dir: str) -> str | None:
    """None when equal as multisets with equal column names, else a short report."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_normed(sql, tables_dir)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark {scols} duckdb {dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return (f"rows differ: spark {len(srows)} duckdb {len(drows)}; "
            f"only in spark {only_s}; only in duckdb {only_d}")
