"""Estimates over the ledger: distinct holders, profit percentiles and the
most-bought assets.  Each is one aggregation that combines partial results
from every executor, so no group is gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.valuation import portfolio_totals_by_portfolio

PROFIT_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_holders_per_asset(ledger: DataFrame, relative_sd: float | None = None) -> DataFrame:
    """Number of distinct portfolios that bought each held asset.

    By default the count is exact and costs about what a sketch costs: the
    (asset, portfolio) pairs are deduplicated on the map side, shuffled by
    pair (so an asset bought by many portfolios spreads over many tasks) and
    counted per asset.  A HyperLogLog++ sketch tight enough for a 5% bound
    (``relative_sd = 0.01``) carries about 12 KB per asset per task, which
    outgrows the pairs when many assets meet many tasks; pass
    ``relative_sd`` to use it anyway.
    """
    if relative_sd is not None:
        return ledger.groupBy("asset_id").agg(
            F.approx_count_distinct("portfolio_id", rsd=relative_sd).cast("double").alias("holders")
        )
    pairs = ledger.select("asset_id", "portfolio_id").distinct()
    return pairs.groupBy("asset_id").agg(F.count("portfolio_id").cast("double").alias("holders"))


def approx_profit_quantiles(
    ledger: DataFrame,
    quotes: DataFrame,
    percentiles: tuple[float, ...] = PROFIT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Chosen percentiles of the portfolios' total profits (rank error about
    1/accuracy).  No rows when no portfolio has a profit figure."""
    totals = portfolio_totals_by_portfolio(ledger, quotes).where(F.col("total_profit").isNotNull())
    estimate = totals.agg(
        F.percentile_approx(F.col("total_profit").cast("double"), list(percentiles), accuracy).alias("_p")
    )
    qs = F.array(*[F.lit(float(q)) for q in percentiles])
    return estimate.where(F.col("_p").isNotNull()).select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_p").alias("profit"))).alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.profit").cast("double").alias("profit"))


def approx_top_assets_by_purchases(ledger: DataFrame, support: float = 0.0075) -> DataFrame:
    """Assets bought in at least ``support`` of all purchases, with counts.

    Counts per asset are exact (a partially aggregated count, one row per
    asset after the shuffle) and are compared with the ledger's number of rows,
    a one-row aggregate.  A support between 0.5% and 1% returns every asset with
    at least 1% of purchases and none below 0.5%.
    """
    counts = ledger.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_n"))
    shares = counts.crossJoin(F.broadcast(ledger.agg(F.count(F.lit(1)).alias("_total"))))
    return shares.where(F.col("_n") >= F.col("_total") * F.lit(support)).select(
        "asset_id", F.col("_n").cast("double").alias("purchases")
    )
