"""Helpers to compare a DataFrame with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

import ledgerlake

TABLE_NAMES = [
    "ledger",
    "quotes",
    "history",
    "valuation_runs",
    "quote_payloads",
    "info_payloads",
    "catalog_payloads",
    "purchase_forms",
    "ledger_edits",
]


def reference_sql() -> dict[str, str]:
    root = Path(ledgerlake.__file__).parent
    return {p.stem: p.read_text() for p in sorted(root.rglob("*.sql"))}


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def canonical(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def canonical_rows(rows) -> list[tuple]:
    out = [tuple(canonical(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
