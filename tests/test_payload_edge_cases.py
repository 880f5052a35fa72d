"""Parsing of landed responses on bodies built here to cover odd shapes.
All bodies below are made up for the test."""

from datetime import datetime
from decimal import Decimal

from ledgerlake import schemas
from ledgerlake.sources import payloads

AT = datetime(2024, 12, 31, 12, 0, 0)


def frame(spark, bodies):
    return spark.createDataFrame([(i + 1, AT, b) for i, b in enumerate(bodies)], schemas.PAYLOADS)


QUOTE_BODIES = [
    # 1: two assets, one quoted only in another currency
    '{"data": {"1": {"symbol": "BTC", "name": "Bitcoin", "quote": {"2790": {"price": 40000.5, "percent_change_24h": 0.004, "percent_change_7d": -1.5}}},'
    ' "2": {"symbol": "X", "name": "Only dollars", "quote": {"2781": {"price": 1}}}}}',
    # 2: truncated JSON
    '{"data": {"3": {"symbol": "T", "quote": {"2790": {"price": 1',
    # 3: error response
    '{"status": {"error_code": 1008, "error_message": "request quota exceeded"}, "data": null}',
    # 4: tiny price in exponent notation, NULL 24h change, absent 7d change
    '{"data": {"4": {"symbol": "TINY", "name": "Tiny", "quote": {"2790": {"price": 1.25e-7, "percent_change_24h": null}}}}}',
    # 5: one entry is not an object; the other still counts
    '{"data": {"5": "unexpected", "6": {"symbol": "OK", "name": "Fine", "quote": {"2790": {"price": 2}}}}}',
    # 6: a price too large for the stored precision, and a key that is not an id
    '{"data": {"7": {"symbol": "BIG", "quote": {"2790": {"price": 123456789012345678901234.5}}}, "abc": {"symbol": "N", "quote": {"2790": {"price": 1}}}}}',
    # 7: data is an array
    '{"data": [1, 2, 3]}',
    # 8: more than 18 decimals, rounded half away from zero
    '{"data": {"8": {"symbol": " sp ", "name": "ünï", "quote": {"2790": {"price": 0.0000000000000000015, "percent_change_7d": -0.0000000000000000015}}}}}',
]


def test_parse_quotes_odd_bodies(spark):
    rows = {(r.seq, r.asset_id): r for r in payloads.parse_quotes(frame(spark, QUOTE_BODIES)).collect()}
    assert sorted(rows) == [(1, 1), (4, 4), (5, 6), (6, 7), (8, 8)]
    assert (rows[(1, 1)].price, rows[(1, 1)].pct_24h, rows[(1, 1)].pct_7d) == (Decimal("40000.5"), Decimal("0.004"), Decimal("-1.5"))
    assert (rows[(4, 4)].price, rows[(4, 4)].pct_24h, rows[(4, 4)].pct_7d) == (Decimal("1.25E-7"), None, None)
    assert rows[(5, 6)].price == Decimal(2)
    assert rows[(6, 7)].price is None and rows[(6, 7)].symbol == "BIG"
    assert (rows[(8, 8)].symbol, rows[(8, 8)].name) == (" sp ", "ünï")
    assert (rows[(8, 8)].price, rows[(8, 8)].pct_7d) == (Decimal("0.000000000000000002"), Decimal("-0.000000000000000002"))


def test_quarantine_reasons(spark):
    rows = {r.seq: r.reason for r in payloads.quarantine_quote_payloads(frame(spark, QUOTE_BODIES)).collect()}
    assert sorted(rows) == [2, 3, 7]
    assert "not valid JSON" in rows[2]
    assert "quota" in rows[3]
    assert rows[7]


def test_copies_of_a_response_count_once(spark):
    df = frame(spark, QUOTE_BODIES[:1]).unionByName(frame(spark, QUOTE_BODIES[:1]))
    assert payloads.parse_quotes(df).count() == 1
    assert payloads.quote_rows(df).count() == 2


def test_parse_asset_info_odd_bodies(spark):
    bodies = [
        '{"data": {"1": {"id": 1, "logo": "https://example.invalid/1.png?v=2"}, "2": {"id": 2, "logo": null}, "3": {"id": 3}}}',
        '{"data": null}',
        '{"data": {"4": {"logo": "https://example.invalid/4.png"',
    ]
    got = {(r.seq, r.asset_id): r.logo for r in payloads.parse_asset_info(frame(spark, bodies)).collect()}
    assert got == {(1, 1): "https://example.invalid/1.png?v=2", (1, 2): None, (1, 3): None}


def test_parse_catalog_odd_bodies(spark):
    bodies = [
        '{"data": [{"id": 11, "name": "Zentacoin", "symbol": "ZTC"}, {"id": 12, "name": "zeta", "symbol": "z"}, {"id": 13, "name": "Zentacoin", "symbol": "ZTC2"}]}',
        '{"status": {"error_code": 500}, "data": null}',
        '{"data": {"id": 1}}',
        "not json",
    ]
    got = sorted((r.seq, r.rank, r.asset_id, r.name) for r in payloads.parse_catalog(frame(spark, bodies)).collect())
    assert got == [(1, 1, 11, "Zentacoin"), (1, 2, 12, "zeta"), (1, 3, 13, "Zentacoin")]
