"""Helpers that compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["taxi_trips", "zip_city_snapshot", "zip_city_reference", "zip_lookup_responses", "etl_watermark"]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else str(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_value(v) for v in row) for row in rows]
    return sorted(out, key=repr)
