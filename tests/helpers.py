"""Shared test helpers: compare a Spark result with SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["teams", "agents", "customers", "categories", "subcategories", "sla_rules", "tickets",
          "ticket_status_history", "ticket_feed", "event_landing", "ticket_routing"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("f", float(f"{float(value):.9g}"))
    if hasattr(value, "__float__") and not isinstance(value, str):
        return ("f", float(f"{float(value):.9g}"))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("s", value)


def normalised(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, folder: str, sql: str) -> None:
    """The Spark frame and the SQL result hold the same rows (as multisets), column by column name."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    assert sorted(got_cols) == sorted(cols), (got_cols, cols)
    got = [r.asDict() for r in spark_df.collect()]
    exp = [dict(zip(cols, r)) for r in expected]
    g, e = normalised(got, got_cols), normalised(exp, got_cols)
    assert len(g) == len(e), f"{len(g)} rows from Spark, {len(e)} from SQL"
    mismatches = [(a, b) for a, b in zip(g, e) if a != b]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
