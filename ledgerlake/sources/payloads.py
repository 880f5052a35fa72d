"""Landed responses of the market-data service, as rows.

Three endpoints land JSON bodies, one row per response with ``seq`` (landing
order) and ``observed_at``:

* quotes - ``data`` maps an asset id to ``{symbol, name, quote}``, and
  ``quote`` maps a currency id to ``{price, percent_change_24h, ...}``;
* asset info - ``data`` maps an asset id to ``{logo, ...}``;
* listing - ``data`` is an array in rank order.

A body must be exactly one JSON object; anything else gives no rows.  Bodies are
parsed with ``from_json`` against a declared schema, so numbers go straight from
the JSON text to exact decimals (exponent notation included, rounded half away
from zero to 18 places).  An entry of an unexpected shape only loses itself: a
body that the typed parse cannot read in full is read again as variants, which
keep decimals exact too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import spread

# The market-data service's currency id for the euro.
EURO = "2790"

_QUOTE_FIELDS = (
    "struct<price: decimal(38,18), percent_change_24h: decimal(38,18), percent_change_7d: decimal(38,18)>"
)
_QUOTE_ENTRY = f"struct<symbol: string, name: string, quote: map<string, {_QUOTE_FIELDS}>>"
_QUOTE_BODY = f"struct<data: map<string, {_QUOTE_ENTRY}>>"
_INFO_ENTRY = "struct<logo: string>"
_INFO_BODY = f"struct<data: map<string, {_INFO_ENTRY}>>"
_CATALOG_ENTRY = "struct<id: bigint, name: string, symbol: string>"
_CATALOG_BODY = f"struct<data: array<{_CATALOG_ENTRY}>>"
_LOOSE_ARRAY_BODY = "struct<data: array<string>>"
_ENTRY_MAP = "map<string, variant>"
# A field that holds an amount, with a number in exponent notation.  Quotes inside JSON
# strings are escaped, so this matches fields only.
_EXPONENT_AMOUNT = (
    '("(?:price|percent_change_24h|percent_change_7d)"\\s*:\\s*)(-?[0-9]+(?:\\.[0-9]+)?[eE][+-]?[0-9]+)'
)


def _parse_single(body: Column, schema: str) -> Column:
    """The body in an array of one element.  Text that is not JSON gives NULL, and
    empty text or several values give another number of elements."""
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})


def _quote_from_variant(entry: Column) -> Column:
    amount = lambda quote, name: F.try_variant_get(quote, F.lit(f"$.{name}"), "decimal(38,18)").alias(name)
    quotes = F.try_variant_get(entry, F.lit("$.quote"), _ENTRY_MAP)
    return F.struct(
        F.try_variant_get(entry, F.lit("$.symbol"), "string").alias("symbol"),
        F.try_variant_get(entry, F.lit("$.name"), "string").alias("name"),
        F.transform_values(
            quotes,
            lambda _k, quote: F.struct(
                amount(quote, "price"), amount(quote, "percent_change_24h"), amount(quote, "percent_change_7d")
            ),
        ).alias("quote"),
    )


def _logo_from_variant(entry: Column) -> Column:
    return F.struct(F.try_variant_get(entry, F.lit("$.logo"), "string").alias("logo"))


def _with_entries(
    payloads: DataFrame, typed_body: str, from_variant: Callable[[Column], Column], required: str | None = None
) -> DataFrame:
    """Add ``_valid``, whether the body is one JSON value, and ``_data``, its
    ``data`` as a map of typed entries.  The typed parse runs once per body.
    Bodies it rejects, or where an entry lacks the ``required`` field, are read
    again from variants.  Variants would hold numbers in exponent notation as
    inexact doubles, so those amounts are handed over as text."""
    parsed = spread(payloads).withColumn("_parsed", _parse_single(F.col("body"), typed_body))
    typed = F.get("_parsed", F.lit(0)).getField("data")
    complete = typed.isNotNull()
    if required:
        complete = complete & ~F.exists(F.map_values(typed), lambda entry: entry[required].isNull())
    exact = F.regexp_replace("body", _EXPONENT_AMOUNT, '$1"$2"')
    entries = F.try_variant_get(F.try_parse_json(exact), F.lit("$.data"), _ENTRY_MAP)
    reparsed = F.transform_values(entries, lambda _k, entry: from_variant(entry))
    valid = F.coalesce(F.size("_parsed") == 1, F.lit(False))
    return (
        parsed.withColumn("_valid", valid)
        .withColumn("_data", F.when(valid & complete, typed).when(valid, reparsed))
        .drop("_parsed")
    )


def _explode_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry of ``_data``.  ``explode_outer`` plus a filter keeps
    the optimizer from inferring a ``size(data) > 0`` filter from the
    generator and evaluating it, with the whole JSON parse, a second time
    below the repartition."""
    exploded = parsed.select("seq", "observed_at", F.explode_outer("_data").alias("key", "entry"))
    return exploded.where(F.col("key").isNotNull())


def _asset_key(key: Column) -> Column:
    return F.when(key.rlike("^[0-9]+\\z"), key.try_cast("bigint"))


def read_quote_responses(payloads: DataFrame, currency: str = EURO) -> DataFrame:
    """One row per response, with everything its body says, parsed once.

    ``entries`` holds one quote per asset quoted in ``currency``.  A response without
    any has a ``reason`` and keeps its ``body``; both are NULL for the others.  Jobs
    that need the quotes and the responses to set aside keep this and take
    both from it (``entries_in``, ``set_aside``).  For the quotes alone,
    ``quote_rows`` is faster.
    """
    body = F.col("body")
    quoted = F.filter(
        F.map_entries("_data"),
        lambda e: F.coalesce(F.map_contains_key(e["value"]["quote"], F.lit(currency)), F.lit(False))
        & _asset_key(e["key"]).isNotNull(),
    )

    def as_quote(entry: Column) -> Column:
        amounts = F.element_at(entry["value"]["quote"], F.lit(currency))
        return F.struct(
            _asset_key(entry["key"]).alias("asset_id"),
            entry["value"]["symbol"].alias("symbol"),
            entry["value"]["name"].alias("name"),
            amounts["price"].alias("price"),
            amounts["percent_change_24h"].alias("pct_24h"),
            amounts["percent_change_7d"].alias("pct_7d"),
        )

    parsed_any = F.from_json(body, "struct<data: string, status: struct<error_message: string>>")
    reason = (
        F.when(~F.col("_valid"), F.lit("body is not valid JSON"))
        .when(
            parsed_any.getField("data").isNull(),
            F.concat(
                F.lit("no data in response"),
                F.coalesce(F.concat(F.lit(": "), parsed_any.getField("status").getField("error_message")), F.lit("")),
            ),
        )
        .when(F.col("_data").isNull(), F.lit("data is not an object of asset entries"))
        .otherwise(F.lit(f"no entry quoted in currency {currency}"))
    )
    parsed = _with_entries(payloads, _QUOTE_BODY, _quote_from_variant, required="quote")
    return _responses(parsed, F.transform(quoted, as_quote), reason)


def read_info_responses(payloads: DataFrame) -> DataFrame:
    """As ``read_quote_responses``, with the logo of each asset described."""
    described = F.filter(F.map_entries("_data"), lambda e: _asset_key(e["key"]).isNotNull())
    logos = F.transform(
        described, lambda e: F.struct(_asset_key(e["key"]).alias("asset_id"), e["value"]["logo"].alias("logo"))
    )
    parsed = _with_entries(payloads, _INFO_BODY, _logo_from_variant)
    return _responses(parsed, logos, F.lit("no asset entries in response"))


def _responses(parsed: DataFrame, entries: Column, reason: Column) -> DataFrame:
    parsed = parsed.withColumn("_entries", F.coalesce(entries, F.array()))
    empty = F.size("_entries") == 0
    response = F.struct(
        F.col("_entries").alias("entries"), F.when(empty, reason).alias("reason"), F.when(empty, F.col("body")).alias("body")
    )
    # A generator of one row keeps filters on these columns above the parse.  Pushed
    # below it, they would run the parse again, in the few tasks of an unspread input.
    return parsed.select("seq", "observed_at", F.inline_outer(F.array(response)))


def entries_in(responses: DataFrame) -> DataFrame:
    """The quotes or logos of read responses; copies of a response give copies of its rows."""
    rows = responses.select("seq", "observed_at", F.inline_outer("entries"))
    return rows.where(F.col("asset_id").isNotNull())


def set_aside(responses: DataFrame) -> DataFrame:
    """The read responses without a usable entry, once per ``seq``, with body and reason."""
    unusable = responses.where(F.col("reason").isNotNull())
    return unusable.select("seq", "observed_at", "body", "reason").dropDuplicates(["seq"])


def parse_quotes(payloads: DataFrame, currency: str = EURO) -> DataFrame:
    """One unrounded quote row per response and asset quoted in ``currency``.

    Entries without that currency, error responses and bodies that are not
    JSON give no rows.  Copies of a response (equal ``seq``) count once.
    """
    return quote_rows(payloads, currency).dropDuplicates(["seq", "asset_id"])


def quote_rows(payloads: DataFrame, currency: str = EURO) -> DataFrame:
    """The row-level part of ``parse_quotes``: copies of a response give
    copies of its rows.  Operators that keep the newest row per asset need no
    deduplication."""
    entries = _explode_entries(_with_entries(payloads, _QUOTE_BODY, _quote_from_variant, required="quote"))
    quote = F.col("entry.quote")
    amounts = F.element_at(quote, F.lit(currency))
    return (
        entries.where(F.coalesce(F.map_contains_key(quote, F.lit(currency)), F.lit(False)))
        .select(
            "seq",
            "observed_at",
            _asset_key(F.col("key")).alias("asset_id"),
            F.col("entry.symbol").alias("symbol"),
            F.col("entry.name").alias("name"),
            amounts["price"].alias("price"),
            amounts["percent_change_24h"].alias("pct_24h"),
            amounts["percent_change_7d"].alias("pct_7d"),
        )
        .where(F.col("asset_id").isNotNull())
    )


def quarantine_quote_payloads(payloads: DataFrame, currency: str = EURO) -> DataFrame:
    """Responses that yield no usable quote, with the raw body and a reason.

    Decided per row from the body alone, so no join with the parsed rows is
    needed; only the set-aside rows are deduplicated by ``seq``.
    """
    return set_aside(read_quote_responses(payloads, currency))


def parse_asset_info(payloads: DataFrame) -> DataFrame:
    """One logo row per info response and asset; a missing or null logo is
    NULL.  Copies of a response count once."""
    return logo_rows(payloads).dropDuplicates(["seq", "asset_id"])


def logo_rows(payloads: DataFrame) -> DataFrame:
    """The row-level part of ``parse_asset_info`` (copies give copies)."""
    entries = _explode_entries(_with_entries(payloads, _INFO_BODY, _logo_from_variant))
    return (
        entries.select(
            "seq",
            "observed_at",
            _asset_key(F.col("key")).alias("asset_id"),
            F.col("entry.logo").alias("logo"),
        )
        .where(F.col("asset_id").isNotNull())
    )


def _with_listing(payloads: DataFrame) -> DataFrame:
    """Add ``_data``, the entries of a listing response in order, NULL for any other body."""
    parsed = spread(payloads).withColumn("_parsed", _parse_single(F.col("body"), _CATALOG_BODY))
    typed = F.get("_parsed", F.lit(0)).getField("data")
    strings = F.get(_parse_single(F.col("body"), _LOOSE_ARRAY_BODY), F.lit(0)).getField("data")
    loose = F.transform(strings, lambda v: F.from_json(v, _CATALOG_ENTRY))
    return parsed.withColumn("_data", F.when(F.size("_parsed") == 1, F.coalesce(typed, loose)))


def parse_catalog(payloads: DataFrame) -> DataFrame:
    """Ranked catalog rows from listing responses; rank is the 1-based
    position in the list.  Bodies that are not JSON or whose data is not an
    array give no rows."""
    rows = (
        _with_listing(payloads)
        .select("seq", "observed_at", F.posexplode_outer("_data").alias("pos", "entry"))
        .where(F.col("pos").isNotNull())
    )
    return rows.select(
        "seq",
        "observed_at",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("entry.id").alias("asset_id"),
        F.col("entry.symbol").alias("symbol"),
        F.col("entry.name").alias("name"),
    ).dropDuplicates(["seq", "rank"])


def quote_requests(payloads: DataFrame, currency: str = EURO) -> DataFrame:
    """Quote responses as ``seq``, ``observed_at`` and ``assets``, the ids they quote."""
    responses = read_quote_responses(payloads, currency)
    return responses.select("seq", "observed_at", F.array_distinct("entries.asset_id").alias("assets"))


def info_requests(payloads: DataFrame) -> DataFrame:
    """Asset-info responses as ``seq``, ``observed_at`` and ``assets``, the ids they describe."""
    return read_info_responses(payloads).select("seq", "observed_at", F.col("entries.asset_id").alias("assets"))


def listing_requests(payloads: DataFrame) -> DataFrame:
    """Listing responses as ``seq``, ``observed_at`` and ``assets``, the ids they list."""
    ids = F.transform("_data", lambda entry: entry["id"])
    return _with_listing(payloads).select(
        "seq", "observed_at", F.coalesce(ids, F.array().cast("array<bigint>")).alias("assets")
    )
