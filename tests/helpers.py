"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb

LANDED = [
    "division_docs", "division_lists", "catalog_polls", "event_state", "rosters", "ladder_docs",
    "heat_sheets", "site_pages", "calendar_events", "countries", "event_lookup", "fix_rules",
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    """Rows as a multiset of plain tuples (decimals as floats)."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(base_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every landed table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def write_tables(spark, folder, **tables) -> str:
    """Write ``name=(schema, rows)`` as landed tables below ``folder``; returns the folder."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
