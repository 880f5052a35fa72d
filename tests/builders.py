"""Small tables built in tests, with the stored schemas."""

from datetime import datetime
from decimal import Decimal

from ledgerlake import schemas

AS_OF = datetime(2025, 1, 1)


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def ledger(spark, rows):
    """rows: (txn_id, portfolio_id, asset_id, qty, total_cost[, purchased_at])"""
    full = [
        (r[0], r[1], r[2], D(r[3]), D(r[4]), r[5] if len(r) > 5 else datetime(2024, 6, 1, 12, 0, 0)) for r in rows
    ]
    return spark.createDataFrame(full, schemas.LEDGER)


def quotes(spark, rows):
    """rows: dicts with asset_id and any quote columns."""
    names = schemas.column_names(schemas.QUOTES)
    money = {"price", "pct_24h", "pct_7d"}
    full = [tuple(D(r.get(c)) if c in money else r.get(c) for c in names) for r in rows]
    return spark.createDataFrame(full, schemas.QUOTES)


def history(spark, rows):
    return spark.createDataFrame([(p, d, D(v), D(pr)) for p, d, v, pr in rows], schemas.HISTORY)
