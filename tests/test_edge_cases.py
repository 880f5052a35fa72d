"""Rounding, truncation, staleness, trends and other rules at their edges."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlake.operators import quotes as quote_ops
from ledgerlake.operators import valuation
from tests import builders as b


def test_empty_ledger_gives_no_totals(spark):
    empty = b.ledger(spark, [])
    quotes = b.quotes(spark, [dict(asset_id=1, price="1.00")])
    assert valuation.portfolio_totals(empty, quotes).count() == 0


def test_stored_precision_and_trends(spark):
    parsed = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), 1, "A", "a", Decimal("0.004"), Decimal("0.004"), Decimal("-0.004")),
         (2, datetime(2024, 1, 1), 2, "B", "b", Decimal("0.005"), Decimal("0"), None)],
        "seq long, observed_at timestamp_ntz, asset_id long, symbol string, name string, price decimal(38,18), pct_24h decimal(38,18), pct_7d decimal(38,18)",
    )
    rows = {r.asset_id: r for r in quote_ops.conform_quotes(parsed).collect()}
    assert rows[1].price == Decimal("0.00") and rows[2].price == Decimal("0.01")
    assert (rows[1].pct_24h, rows[1].trend_24h, rows[1].trend_7d) == (Decimal("0.00"), "up", "down")
    assert (rows[2].trend_24h, rows[2].trend_7d) == ("down", None)


def test_staleness_is_strict_and_fractional(spark):
    as_of = datetime(2025, 1, 1)
    quotes = b.quotes(
        spark,
        [
            dict(asset_id=1, updated_at=as_of - timedelta(minutes=15)),
            dict(asset_id=2, updated_at=as_of - timedelta(minutes=15, microseconds=1)),
            dict(asset_id=3, updated_at=as_of - timedelta(minutes=15, seconds=30)),
            dict(asset_id=4),
            dict(asset_id=5, updated_at=as_of - timedelta(days=3)),
            dict(asset_id=6, updated_at=as_of + timedelta(minutes=5)),
        ],
    )
    ledger = b.ledger(spark, [(1, 1, a, 1, 1) for a in (1, 2, 3, 4, 6, 9)])
    stale = sorted(r.asset_id for r in quote_ops.stale_assets(ledger, quotes, as_of, 15).collect())
    assert stale == [2, 3, 4]
    report = {r.asset_id: r for r in quote_ops.quote_age_report(ledger, quotes, as_of, 15).collect()}
    assert report[1].age_seconds == 900.0 and report[1].stale is False
    assert report[6].age_seconds == -300.0
    assert report[9].registered is False and report[9].stale is False and report[9].age_seconds is None


def test_wall_clock_differences_ignore_session_zone(spark):
    from ledgerlake.functions.timecols import as_utc_instant, epoch_micros, seconds_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; as wall-clock time it still counts
        pairs = [(datetime(2024, 3, 10, 1, 59), datetime(2024, 3, 10, 3, 1, 0, 250000)),
                 (datetime(2024, 11, 3, 0, 30), datetime(2024, 11, 3, 2, 30)),
                 (datetime(1969, 12, 31, 23, 59, 59, 1), datetime(1970, 1, 1))]
        df = spark.createDataFrame([(a.isoformat(), b.isoformat()) for a, b in pairs], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        got = [r.s for r in df.select(seconds_between(F.col("a"), F.col("b")).alias("s")).collect()]
        assert got == [(b - a).total_seconds() for a, b in pairs]
        micros = [r.m for r in df.select(epoch_micros(F.col("a")).alias("m")).collect()]
        assert micros == [int((a - datetime(1970, 1, 1)) / timedelta(microseconds=1)) for a, _ in pairs]
        utc = df.select(F.unix_micros(as_utc_instant(F.col("b"))).alias("u")).collect()
        assert [r.u for r in utc] == [int((b - datetime(1970, 1, 1)) / timedelta(microseconds=1)) for _, b in pairs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_long_text_is_kept_whole(spark):
    symbol, name = "ABCDEFGHIJKL", "A name that is much longer than thirty characters, kept whole"
    ledger = b.ledger(spark, [(1, 1, 1, 1, 1)])
    quotes = b.quotes(spark, [dict(asset_id=1, price="1.00", symbol=symbol, name=name)])
    row = valuation.positions(ledger, quotes).first()
    assert (row.symbol, row.name) == (symbol, name)
