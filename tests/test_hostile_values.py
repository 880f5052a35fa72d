"""Landed values that are odd or out of range harm only themselves.

The bodies and amounts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake import schemas
from ledgerlake.operators import  quotes
from ledgerlake.sources.payloads import parse_asset_info, parse_catalog, parse_quotes, quarantine_quote_payloads

NOW = dt.datetime(2024, 5, 1, 12)
ONE = '"%s": {"symbol": "A", "name": "n", "quote": {"2790": %s}}'


def _payloads(spark, *bodies):
    return spark.createDataFrame([(i, NOW, body) for i, body in enumerate(bodies)], schemas.PAYLOADS)


def _prices(spark, body):
    return {row.asset_id: row.price for row in parse_quotes(_payloads(spark, body)).collect()}


def test_long_ids_are_kept(spark):
    body = '{"data": {%s, %s}}' % (ONE % (10**18 + 1, '{"price": 2}'), ONE % (10**19, '{"price": 3}'))
    assert _prices(spark, body) == {10**18 + 1: 2}
    assert quarantine_quote_payloads(_payloads(spark, body)).count() == 0
    logos = parse_asset_info(_payloads(spark, '{"data": {"1000000000000000001": {"logo": "x"}}}')).collect()
    assert [(row.asset_id, row.logo) for row in logos] == [(10**18 + 1, "x")]


def test_an_odd_entry_leaves_its_neighbours_exact(spark):
    body = '{"data": {%s, "2": 7, %s}}' % (ONE % (1, '{"price": 0.1234567890123456785}'), ONE % (3, "5"))
    assert _prices(spark, body) == {1: Decimal("0.123456789012345679"), 3: None}
    assert _prices(spark, '{"data": {%s}}' % ONE % (1, "5")) == {1: None}


@pytest.mark.parametrize("neighbour", ["7", '{"symbol": "B"}', '{"quote": {"1": 5}}'])
def test_exponents_stay_exact_beside_an_odd_entry(spark, neighbour):
    body = '{"data": {%s, "2": %s}}' % (ONE % (1, '{"price" : 1.234567890123456785e-1}'), neighbour)
    assert _prices(spark, body) == {1: Decimal("0.123456789012345679")}


@pytest.mark.parametrize("change", [lambda b: b + " junk", lambda b: b + b, lambda b: b.replace('"', "'"), lambda b: b[:-3]])
def test_only_one_whole_json_object_counts(spark, change):
    quote = change('{"data": {%s}}' % ONE % (1, '{"price": 1}'))
    assert _prices(spark, quote) == {}
    assert [row.reason for row in quarantine_quote_payloads(_payloads(spark, quote)).collect()] == ["body is not valid JSON"]
    assert parse_catalog(_payloads(spark, change('{"data": [{"id": 1, "name": "n", "symbol": "s"}]}'))).count() == 0


def test_an_absurd_price_is_stored_as_unknown(spark):
    body = '{"data": {%s, %s}}' % (ONE % (1, '{"price": 5e18}'), ONE % (2, '{"price": 3}'))
    stored = quotes.conform_quotes(parse_quotes(_payloads(spark, body)))
    assert {row.asset_id: row.price for row in stored.collect()} == {1: None, 2: 3}
