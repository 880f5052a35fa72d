"""Coercion to the stored types, typed reads by kind, and report text."""

from datetime import date
from decimal import Decimal

from ledgerlake import schemas
from ledgerlake.functions.formatting import format_report
from ledgerlake.sources.tables import load_table, write_table


def test_conform_rounds_half_away_and_orders_columns(spark):
    df = spark.createDataFrame(
        [(1, Decimal("0.004"), Decimal("0.005"), Decimal("-0.005"), "up"), (2, None, Decimal("1.234999"), None, None)],
        "asset_id long, pct_24h decimal(38,18), price decimal(38,18), pct_7d decimal(38,18), trend_24h string",
    )
    out = schemas.conform(df, "quotes")
    assert out.schema == schemas.QUOTES
    rows = {r.asset_id: r for r in out.collect()}
    assert (rows[1].price, rows[1].pct_24h, rows[1].pct_7d) == (Decimal("0.01"), Decimal("0.00"), Decimal("-0.01"))
    assert rows[2].price == Decimal("1.23") and rows[2].logo is None


def test_conform_quantity_to_fifteen_places(spark):
    df = spark.createDataFrame([(1, 2.5, "0.0000000000000005")], "txn_id long, total_cost double, qty string")
    row = schemas.conform(df, "ledger").first()
    assert row.qty == Decimal("0.000000000000001") and row.total_cost == Decimal("2.50")


def test_write_with_kind_then_load(spark, tmp_path):
    df = spark.createDataFrame([(7, date(2024, 1, 1), Decimal("1.005"), Decimal("-2.5"))],
                               "portfolio_id long, day date, total_value decimal(10,3), total_profit decimal(10,1)")
    write_table(df, str(tmp_path / "h"), "history")
    back = load_table(spark, str(tmp_path / "h"), "history").first()
    assert (back.total_value, back.total_profit) == (Decimal("1.01"), Decimal("-2.50"))


def test_format_report(spark):
    df = spark.createDataFrame([(1234567, Decimal("1234.50"), -1234, date(2022, 7, 1)), (0, Decimal("2.000"), 5, date(2023, 12, 31))],
                               "value long, qty decimal(20,3), profit long, day date")
    rows = format_report(df, amounts=["value", "qty", "profit"], signed=["profit"], dates=["day"]).collect()
    assert [(r.value, r.qty, r.profit, r.profit_sign, r.day) for r in rows] == [
        ("1,234,567", "1,234.5", "-1,234", "loss", "01-Jul-22"),
        ("0", "2", "5", "gain", "31-Dec-23"),
    ]
