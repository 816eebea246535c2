"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = [
    "freight_orders", "order_references", "routes", "route_stops", "driver_assignments",
    "tracking_updates", "stop_events", "delivery_ledger", "sync_cursors",
]

SQL_DIR = Path(__file__).resolve().parents[1] / "haulwise" / "plans" / "sql"


def reference_sql():
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df_rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df_rows)


def compare(spark_df, con, sql):
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows_of([dict(zip(names, r)) for r in cur.fetchall()], cols)
    return got, want
