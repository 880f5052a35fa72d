"""How the market-data service's limited requests were spent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.timecols import day_of, epoch_micros

_SLICES = 16  # of a slice's rows, one in so many is also carried into the next slice


def fresh_repeats(observations: DataFrame, ttl_minutes: float = 15) -> DataFrame:
    """``observations`` of assets (``asset_id``, ``observed_at``, ``seq``) with ``fresh``.

    True when the asset's previous observation, in order of ``observed_at`` and then
    ``seq``, is at most ``ttl_minutes`` old; false for the first one.  Each asset's feed is
    cut into slices of time, so an asset that is asked for all the time does not land in one
    task.  The end of a slice, as far back as a quote stays fresh, is carried into the next.
    """
    ttl = int(ttl_minutes * 60_000_000)
    width = ttl * _SLICES
    at = observations.withColumn("_at", epoch_micros(F.col("observed_at")))
    own = F.floor(F.col("_at") / width)
    carried = F.floor((F.col("_at") + ttl) / width)
    slices = at.withColumn("_own", own).withColumn("_slice", F.explode(F.array_distinct(F.array(own, carried))))
    before = Window.partitionBy("asset_id", "_slice").orderBy("_at", "seq")
    fresh = F.coalesce(F.col("_at") - F.lag("_at").over(before) <= ttl, F.lit(False))
    return slices.withColumn("fresh", fresh).where(F.col("_own") == F.col("_slice")).select(*observations.columns, "fresh")


def api_usage_by_day(
    quote_requests: DataFrame,
    info_requests: DataFrame,
    listing_requests: DataFrame,
    daily_quota: int = 333,
    ttl_minutes: float = 15,
) -> DataFrame:
    """Requests of each day by endpoint, how many brought nothing or came too early, and
    whether the day went over the quota.

    Each input has one row per request: ``seq``, ``observed_at`` and ``assets``, the ids
    that the response told something about.  Copies of a request count once.  A quote
    request came too early when every asset in its response was still fresh.
    """
    day = day_of(F.col("observed_at")).alias("day")

    def once(requests: DataFrame) -> DataFrame:
        return requests.select("seq", "observed_at", "assets").dropDuplicates(["seq"])

    quotes = once(quote_requests)
    asked = fresh_repeats(quotes.select("seq", "observed_at", F.explode("assets").alias("asset_id")), ttl_minutes)
    early = asked.groupBy("seq", day).agg(F.every("fresh").alias("early")).where("early").groupBy("day").agg(
        F.count("*").alias("early_requests")
    )
    kinds = {"quote_requests": quotes, "info_requests": once(info_requests), "listing_requests": once(listing_requests)}
    rows = None
    for kind, requests in kinds.items():
        part = requests.select(day, F.lit(kind).alias("kind"), (F.size("assets") == 0).alias("empty"))
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("day").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds], F.count_if("empty").alias("empty_requests")
    )
    total = F.col("quote_requests") + F.col("info_requests") + F.col("listing_requests")
    return counts.join(early, "day", "left").select(
        "day",
        *kinds,
        "empty_requests",
        F.coalesce("early_requests", F.lit(0).cast("bigint")).alias("early_requests"),
        (total > daily_quota).alias("over_quota"),
    )
