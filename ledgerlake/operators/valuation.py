"""Holdings, value and profit.

The ledger is reduced to one row per holding first (a grouped sum that runs
partially on every executor, so an asset or portfolio with a large share of
purchases is no hot spot), and only then joined with the quote table, which
has one row per asset.  Value and profit are exact products truncated toward
zero to whole euros; totals add the truncated figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.formatting import gain_or_loss, grouped_decimal, grouped_integer
from ledgerlake.functions.money import exact_product, round_half_away, truncate_to_long

_QUOTE_FIELDS = ["logo", "price", "symbol", "name", "pct_24h", "pct_7d", "trend_24h", "trend_7d"]
_POSITION_TAIL = ["logo", "price", "qty", "symbol", "name", "value", "profit", "pct_24h", "pct_7d", "trend_24h", "trend_7d"]


def holdings(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Exact sums of quantity (S) and cost (C) per holding; NULL amounts are
    skipped and a sum over no amounts is NULL."""
    return ledger.groupBy(*keys).agg(F.sum("qty").alias("_s"), F.sum("total_cost").alias("_c"))


def value_holdings(sums: DataFrame, quotes: DataFrame, keys: list[str]) -> DataFrame:
    """Attach quote fields and compute qty (S to 3 places), value = trunc(S x
    price) and profit = trunc(S x price - C); NULL inputs give NULL."""
    joined = sums.join(quotes.select("asset_id", *_QUOTE_FIELDS), "asset_id", "left")
    s, price = F.col("_s"), F.col("price")
    cost = F.col("_c").cast("decimal(38,2)")
    return joined.select(
        *keys,
        "logo",
        "price",
        round_half_away(s, 3, 38).alias("qty"),
        "symbol",
        "name",
        truncate_to_long(exact_product(s, price)).alias("value"),
        truncate_to_long(exact_product(s, price, cost)).alias("profit"),
        "pct_24h",
        "pct_7d",
        "trend_24h",
        "trend_7d",
    )


def positions(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Holdings per asset over the whole ledger, ordered by asset id."""
    return value_holdings(holdings(ledger, ["asset_id"]), quotes, ["asset_id"]).orderBy("asset_id")


def positions_by_portfolio(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Holdings per (portfolio, asset).  Truncation is per holding, so the
    rows of one asset need not add up to its row in ``positions``."""
    keys = ["portfolio_id", "asset_id"]
    return value_holdings(holdings(ledger, keys), quotes, keys)


def _totals(grouped) -> DataFrame:
    return grouped.agg(
        F.try_sum("value").cast("bigint").alias("total_value"),
        F.try_sum("profit").cast("bigint").alias("total_profit"),
        F.count(F.lit(1)).alias("n_assets"),
        F.count_if(F.col("value").isNull()).alias("n_unpriced"),
    )


def portfolio_totals(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Total value and profit as sums of the truncated per-asset figures, with
    the number of assets and of unpriced ones.  No row for an empty ledger."""
    pos = value_holdings(holdings(ledger, ["asset_id"]), quotes, ["asset_id"])
    return _totals(pos.groupBy()).where(F.col("n_assets") > 0)


def totals_by_portfolio(position_rows: DataFrame) -> DataFrame:
    return _totals(position_rows.groupBy("portfolio_id"))


def portfolio_totals_by_portfolio(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each portfolio's totals from its truncated per-asset figures."""
    return totals_by_portfolio(positions_by_portfolio(ledger, quotes))


def holdings_report(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per-portfolio holdings as display text: grouped thousands, at most 3
    decimals for quantity and price, and a gain or loss mark."""
    pos = positions_by_portfolio(ledger, quotes)
    return pos.select(
        "portfolio_id",
        "asset_id",
        "symbol",
        "name",
        grouped_decimal(F.col("qty")).alias("qty_text"),
        grouped_decimal(F.col("price")).alias("price_text"),
        grouped_integer(F.col("value")).alias("value_text"),
        grouped_integer(F.col("profit")).alias("profit_text"),
        gain_or_loss(F.col("profit")).alias("profit_sign"),
    )


def asset_allocation(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each priced holding's share of its portfolio's priced value.

    Over the ``positions_by_portfolio`` rows with a value: ``share = value /
    sum of the portfolio's values``, NULL when that sum is not above zero or out of range.
    The window per portfolio holds one row per asset it holds.
    """
    priced = positions_by_portfolio(ledger, quotes).where(F.col("value").isNotNull())
    total = F.try_sum("value").over(Window.partitionBy("portfolio_id"))
    return priced.select(
        "portfolio_id",
        "asset_id",
        "symbol",
        "value",
        total.alias("portfolio_value"),
        F.when(total > 0, F.col("value") / total).alias("share"),
    )


def monthly_purchases(ledger: DataFrame) -> DataFrame:
    """Purchases and money spent per portfolio and calendar month of
    purchase: purchase count, distinct assets bought, and the sum of the
    recorded costs (NULL costs skipped)."""
    month = F.trunc(F.to_date("purchased_at"), "month").alias("month")
    return ledger.groupBy("portfolio_id", month).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("asset_id").alias("n_assets"),
        F.sum("total_cost").cast("decimal(38,2)").alias("total_spent"),
    )
