"""The application's own scenario: three purchases of two assets, then an
insert, an update, a delete preview and a delete."""

from datetime import date, datetime

import pytest
from ledgerlake.operators import valuation
from tests import builders as b


@pytest.fixture()
def seeded(spark):
    ledger = b.ledger(spark, [(1, 1, 1, 10, 500000), (2, 1, 1027, 20, 20000), (3, 1, 1027, 1, 2000)])
    quotes = b.quotes(
        spark,
        [
            dict(asset_id=1, price=40000, logo="link logo BTC", pct_24h=5, pct_7d=-10, trend_24h="up",
                 trend_7d="down", symbol="BTC", name="Bitcoin"),
            dict(asset_id=1027, price=3000, logo="link logo ETH", pct_24h=3, pct_7d=7, trend_24h="up",
                 trend_7d="up", symbol="ETH", name="Etherum"),
        ],
    )
    return ledger, quotes


def test_value_and_profit_per_asset(seeded):
    ledger, quotes = seeded
    rows = {r.asset_id: r for r in valuation.positions(ledger, quotes).collect()}
    assert (rows[1].value, rows[1].profit) == (400000, -100000)
    assert (rows[1027].value, rows[1027].profit) == (63000, 41000)
    assert [r.asset_id for r in valuation.positions(ledger, quotes).collect()] == [1, 1027]
