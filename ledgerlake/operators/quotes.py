"""Quote upkeep: trends, latest observations, staleness and table updates.

The stored quote table keeps one row per registered asset.  Observations
arrive as parsed responses (``parse_quotes``); the newest one per asset is
found with a grouped ``max`` over a struct ordered by (observed_at, seq),
which aggregates partially on each executor before the shuffle, so an asset
present in a large share of responses costs no more than any other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.money import to_money
from ledgerlake.functions.ranking import with_ranks
from ledgerlake.functions.timecols import DEFAULT_AS_OF, day_of, ntz_literal, ntz_minus_minutes, seconds_between

QUOTE_COLUMNS = schemas.column_names(schemas.QUOTES)


def trend(change: Column) -> Column:
    """'up' above zero, 'down' at or below zero, NULL when NULL; decided on
    the unrounded change."""
    return F.when(change > 0, F.lit("up")).when(change <= 0, F.lit("down"))


def with_trends(parsed: DataFrame) -> DataFrame:
    """Label each parsed quote's 24-hour and 7-day change."""
    return parsed.select(
        "seq",
        "asset_id",
        "pct_24h",
        "pct_7d",
        trend(F.col("pct_24h")).alias("trend_24h"),
        trend(F.col("pct_7d")).alias("trend_7d"),
    )


def conform_quotes(parsed: DataFrame) -> DataFrame:
    """Parsed quotes coerced to the stored types: amounts to 2 places (halves
    away from zero), trends from the unrounded changes, stamps from
    ``observed_at``."""
    return parsed.select(
        "seq",
        "asset_id",
        to_money(F.col("price")).alias("price"),
        to_money(F.col("pct_24h")).alias("pct_24h"),
        to_money(F.col("pct_7d")).alias("pct_7d"),
        trend(F.col("pct_24h")).alias("trend_24h"),
        trend(F.col("pct_7d")).alias("trend_7d"),
        "symbol",
        "name",
        F.col("observed_at").alias("updated_at"),
        day_of(F.col("observed_at")).alias("updated_on"),
    )


def latest_by(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``keys``, as a grouped
    max over a struct (partial aggregation on the map side)."""
    best = F.max(F.struct(*[F.col(c) for c in order + carry])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + carry])


def latest_quotes(parsed: DataFrame) -> DataFrame:
    """The newest parsed quote per asset: greatest observed_at, then seq.
    Late rows (high seq, early observed_at) do not win."""
    return latest_by(
        parsed, ["asset_id"], ["observed_at", "seq"], ["symbol", "name", "price", "pct_24h", "pct_7d"]
    ).select("asset_id", "seq", "observed_at", "symbol", "name", "price", "pct_24h", "pct_7d")


def daily_last_quotes(parsed: DataFrame) -> DataFrame:
    """Each asset's last parsed quote per calendar day of observed_at."""
    return latest_by(
        parsed.withColumn("day", day_of(F.col("observed_at"))),
        ["asset_id", "day"],
        ["observed_at", "seq"],
        ["price", "pct_24h", "pct_7d"],
    ).select("asset_id", "day", "seq", "observed_at", "price", "pct_24h", "pct_7d")


def latest_logos(info: DataFrame) -> DataFrame:
    """The newest parsed logo per asset (NULL logos included)."""
    return latest_by(info, ["asset_id"], ["observed_at", "seq"], ["logo"])


def held_assets(ledger: DataFrame) -> DataFrame:
    """Distinct asset ids of the ledger (partially aggregated per task)."""
    return ledger.select("asset_id").distinct()


def stale_assets(
    ledger: DataFrame,
    quotes: DataFrame,
    as_of: datetime | str = DEFAULT_AS_OF,
    ttl_minutes: float = 15,
) -> DataFrame:
    """Held, registered assets never quoted or quoted strictly more than
    ``ttl_minutes`` before ``as_of`` (fractional age: exactly 15:00 is fresh).
    A quote stamped after ``as_of`` is fresh."""
    cutoff = ntz_minus_minutes(as_of, ttl_minutes)
    candidates = quotes.where(F.col("updated_at").isNull() | (F.col("updated_at") < cutoff)).select("asset_id")
    return candidates.join(held_assets(ledger), "asset_id", "left_semi").distinct()


def quote_age_report(
    ledger: DataFrame,
    quotes: DataFrame,
    as_of: datetime | str = DEFAULT_AS_OF,
    ttl_minutes: float = 15,
) -> DataFrame:
    """For every held asset: purchases, whether it is registered, its quote
    stamp, the quote's age in seconds at ``as_of`` and whether it is stale."""
    cutoff = ntz_minus_minutes(as_of, ttl_minutes)
    counts = ledger.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_purchases"))
    registered = quotes.select("asset_id", "updated_at", F.lit(True).alias("_registered"))
    joined = counts.join(registered, "asset_id", "left")
    is_registered = F.coalesce(F.col("_registered"), F.lit(False))
    return joined.select(
        "asset_id",
        "n_purchases",
        is_registered.alias("registered"),
        "updated_at",
        seconds_between(F.col("updated_at"), ntz_literal(as_of)).alias("age_seconds"),
        (is_registered & (F.col("updated_at").isNull() | (F.col("updated_at") < cutoff))).alias("stale"),
    )


def stale_fetch_plan(
    ledger: DataFrame,
    quotes: DataFrame,
    as_of: datetime | str = DEFAULT_AS_OF,
    ttl_minutes: float = 15,
    ids_per_request: int = 5,
    calls_per_request: int = 2,
    daily_quota: int = 333,
) -> DataFrame:
    """The fetch list as batched requests within a daily request quota.

    Stale held assets (``stale_assets``), never-quoted ones first, then the
    oldest quotes, asset id breaking ties.  Each run of ``ids_per_request``
    assets in that order shares one batch, which costs ``calls_per_request``
    calls (a quote and an info request); ``within_quota`` tells whether the
    batch's calls fit in ``daily_quota``.
    """
    report = quote_age_report(ledger, quotes, as_of, ttl_minutes).where(F.col("stale"))
    order = [F.col("updated_at").asc_nulls_first(), F.col("asset_id").asc()]
    ranked = with_ranks(report.select("asset_id", "updated_at", "age_seconds"), order, "fetch_rank")
    request = F.ceil(F.col("fetch_rank") / F.lit(ids_per_request)).cast("int")
    return ranked.select(
        "asset_id",
        "updated_at",
        "age_seconds",
        F.col("fetch_rank").cast("int").alias("fetch_rank"),
        request.alias("request_no"),
        (request * F.lit(calls_per_request) <= F.lit(daily_quota)).alias("within_quota"),
    )


def apply_quotes(quotes: DataFrame, latest: DataFrame) -> DataFrame:
    """Overwrite stored quotes with the newest observations, never inserting
    and never going back in time.

    ``latest`` has one row per asset (``latest_quotes``).  A stored row is
    updated when it was never quoted or the observation is at or after its
    stamp; the logo is never changed.  Applying the same observations twice
    gives the same table.
    """
    obs = latest.select(
        "asset_id",
        F.lit(True).alias("_seen"),
        F.col("observed_at").alias("_observed_at"),
        to_money(F.col("price")).alias("_price"),
        to_money(F.col("pct_24h")).alias("_pct_24h"),
        to_money(F.col("pct_7d")).alias("_pct_7d"),
        trend(F.col("pct_24h")).alias("_trend_24h"),
        trend(F.col("pct_7d")).alias("_trend_7d"),
        F.col("symbol").alias("_symbol"),
        F.col("name").alias("_name"),
    )
    joined = quotes.join(obs, "asset_id", "left")
    take = F.coalesce(F.col("_seen"), F.lit(False)) & (
        F.col("updated_at").isNull() | (F.col("_observed_at") >= F.col("updated_at"))
    )

    def pick(name: str, new: Column) -> Column:
        return F.when(take, new).otherwise(F.col(name)).alias(name)

    return joined.select(
        "asset_id",
        pick("price", F.col("_price")),
        "logo",
        pick("updated_on", day_of(F.col("_observed_at"))),
        pick("updated_at", F.col("_observed_at")),
        pick("pct_24h", F.col("_pct_24h")),
        pick("pct_7d", F.col("_pct_7d")),
        pick("trend_24h", F.col("_trend_24h")),
        pick("trend_7d", F.col("_trend_7d")),
        pick("symbol", F.col("_symbol")),
        pick("name", F.col("_name")),
    )


def apply_logos(quotes: DataFrame, logos: DataFrame) -> DataFrame:
    """Overwrite stored logos with the newest observed logo per asset
    (``latest_logos``); a NULL logo is written as NULL, stamps stay, nothing
    is inserted."""
    obs = logos.select("asset_id", F.lit(True).alias("_seen"), F.col("logo").alias("_logo"))
    joined = quotes.join(obs, "asset_id", "left")
    logo = F.when(F.coalesce(F.col("_seen"), F.lit(False)), F.col("_logo")).otherwise(F.col("logo"))
    return joined.select(*[logo.alias("logo") if c == "logo" else F.col(c) for c in QUOTE_COLUMNS])


def register_assets(quotes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a key-only quote row for every held asset without one; existing
    rows, key-only ones included, are untouched."""
    new_ids = held_assets(ledger).join(quotes.select("asset_id"), "asset_id", "left_anti")
    return quotes.unionByName(new_ids, allowMissingColumns=True).select(QUOTE_COLUMNS)


def unpriced_holdings(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Held assets that cannot be valued: no quote row, or no stored price.

    Purchases of priced assets are removed first with an anti-join (map-side
    when the priced ids fit a broadcast), then the rest is aggregated per
    (asset, portfolio) and per asset, both partially on the map side.
    """
    priced = quotes.where(F.col("price").isNotNull()).select("asset_id")
    rows = ledger.join(priced, "asset_id", "left_anti")
    per_pair = rows.groupBy("asset_id", "portfolio_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("qty").alias("_qty")
    )
    per_asset = per_pair.groupBy("asset_id").agg(
        F.sum("_n").alias("n_purchases"),
        F.count(F.lit(1)).alias("n_portfolios"),
        F.sum("_qty").cast("decimal(38,15)").alias("qty_sum"),
    )
    registered = quotes.select("asset_id", F.lit(True).alias("_registered"))
    return per_asset.join(registered, "asset_id", "left").select(
        "asset_id",
        F.coalesce(F.col("_registered"), F.lit(False)).alias("registered"),
        F.col("n_purchases").cast("bigint").alias("n_purchases"),
        "n_portfolios",
        "qty_sum",
    )


def orphan_quotes(quotes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored quotes of assets no purchase refers to; they are never refreshed."""
    return quotes.join(held_assets(ledger), "asset_id", "left_anti").select(
        "asset_id",
        "symbol",
        "name",
        "updated_at",
        (F.col("price").isNull() & F.col("updated_at").isNull()).alias("key_only"),
    )


def top_assets(catalog: DataFrame, n: int = 200) -> DataFrame:
    """Per listing snapshot, the top ``n`` by rank re-sorted by name.

    Names compare by Unicode code point (Spark's binary string order:
    case-sensitive, no trimming); equal names keep rank order.  Each window
    partition holds at most ``n`` rows.
    """
    kept = catalog.where(F.col("rank") <= n)
    by_name = Window.partitionBy("seq").orderBy(F.col("name").asc_nulls_last(), F.col("rank"))
    return kept.select(
        "seq", "rank", "asset_id", "symbol", "name", F.row_number().over(by_name).cast("int").alias("sort_pos")
    )


def newest_listing(catalog: DataFrame) -> DataFrame:
    """The ``seq`` of the newest listing snapshot that has rows: one row."""
    snapshots = catalog.select("seq", "observed_at").distinct()
    return snapshots.agg(F.max(F.struct("observed_at", "seq")).alias("_m")).select(F.col("_m.seq").alias("seq"))


def asset_picker(catalog: DataFrame, n: int = 200) -> DataFrame:
    """The purchase form's list: ``top_assets`` of the newest usable snapshot.
    Error responses parse to no rows, so they are never chosen."""
    newest = F.broadcast(newest_listing(catalog))  # a global aggregate: exactly one row
    return top_assets(catalog.join(newest, "seq", "left_semi"), n).select(
        "rank", "asset_id", "symbol", "name", "sort_pos"
    )
