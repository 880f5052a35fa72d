"""Batch jobs that change the stored tables.

Each job takes DataFrames, writes every table it changes to a new location
under ``out`` (``ledger``, ``quotes``, ``history`` and the set-aside rows
under ``quarantine``), reads them back and returns the main result.  Inputs
are never overwritten, so a failed run leaves the old tables readable, and a
rerun of the same inputs writes the same tables.  Writing and reading back
between steps also cuts the lineage, so a long chain of steps is never
recomputed from the start after a lost executor.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas
from ledgerlake.functions.timecols import DEFAULT_AS_OF, ntz_literal
from ledgerlake.operators.history import history_bands, upsert_snapshot
from ledgerlake.operators.ledger import append_transactions, apply_edits, edit_outcomes, import_transactions
from ledgerlake.operators.past_values import (
    daily_prices,
    every_day,
    fill_history,
    holding_stretches,
    past_totals,
    price_stretches,
)
from ledgerlake.operators.quotes import (
    apply_logos,
    apply_quotes,
    latest_logos,
    latest_quotes,
    register_assets,
    stale_assets,
)
from ledgerlake.sources.forms import validate_edits, validate_transactions
from ledgerlake.sources.payloads import entries_in, logo_rows, quote_rows, read_quote_responses, set_aside
from ledgerlake.sources.tables import write_and_reload, write_table


STALE_IDS = T.StructType([T.StructField("asset_id", T.LongType())])
DAILY_PRICES = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("price", schemas.MONEY),
    ]
)


def refresh_quotes(
    ledger: DataFrame,
    quotes: DataFrame,
    quote_payloads: DataFrame,
    info_payloads: DataFrame,
    as_of: datetime | str = DEFAULT_AS_OF,
    ttl_minutes: float = 15,
) -> DataFrame:
    """The quote table with stale, held, registered assets refreshed.

    Only responses observed at or before ``as_of`` count.  Observations are
    restricted to the stale assets before the newest one per asset is taken;
    the newest quote is applied unless older than the stored one, then the
    newest logo.  Other rows are unchanged even if newer observations exist,
    and no row is inserted.
    """
    usable = F.col("observed_at") <= ntz_literal(as_of)
    stale = stale_assets(ledger, quotes, as_of, ttl_minutes)
    # The newest row per asset ignores copies of a response, so the row-level
    # parse is enough and saves the deduplicating shuffle.
    return _refreshed(quotes, stale, quote_rows(quote_payloads.where(usable)), logo_rows(info_payloads.where(usable)))


def _refreshed(quotes: DataFrame, stale: DataFrame, observed: DataFrame, logos: DataFrame) -> DataFrame:
    """The quote table with the newest observation and logo of each stale asset."""
    newest = latest_quotes(observed.join(stale, "asset_id", "left_semi"))
    return apply_logos(apply_quotes(quotes, newest), latest_logos(logos.join(stale, "asset_id", "left_semi")))


def refresh_quotes_job(
    ledger: DataFrame,
    quotes: DataFrame,
    quote_payloads: DataFrame,
    info_payloads: DataFrame,
    out: str,
    as_of: datetime | str = DEFAULT_AS_OF,
    ttl_minutes: float = 15,
) -> DataFrame:
    """Refresh and write the quote table; unusable responses are set aside.

    Each quote response is parsed once: what was read is written, and both the quotes
    and the responses to set aside are taken from it.  The stale ids (the fetch list) are
    written too, so the ledger is scanned for them once."""
    usable = F.col("observed_at") <= ntz_literal(as_of)
    responses = read_quote_responses(quote_payloads.where(usable))
    write_table(responses, f"{out}/work/quote_responses")
    responses = responses.sparkSession.read.schema(responses.schema).parquet(f"{out}/work/quote_responses")
    write_table(set_aside(responses), f"{out}/quarantine/quote_payloads")
    stale = write_and_reload(
        stale_assets(ledger, quotes, as_of, ttl_minutes), f"{out}/work/stale_assets", STALE_IDS
    )
    new_quotes = _refreshed(quotes, stale, entries_in(responses), logo_rows(info_payloads.where(usable)))
    return write_and_reload(new_quotes, f"{out}/quotes", schemas.QUOTES)


def refresh_and_value(
    ledger: DataFrame,
    quotes: DataFrame,
    history: DataFrame,
    quote_payloads: DataFrame,
    info_payloads: DataFrame,
    out: str,
    as_of: datetime | str = DEFAULT_AS_OF,
    ttl_minutes: float = 15,
) -> DataFrame:
    """The dashboard job: refresh stale held quotes, value every portfolio and
    record the valuation day.  Returns the new history."""
    new_quotes = refresh_quotes_job(ledger, quotes, quote_payloads, info_payloads, out, as_of, ttl_minutes)
    new_history = upsert_snapshot(history, ledger, new_quotes, as_of)
    return write_and_reload(new_history, f"{out}/history", schemas.HISTORY)


def _judged_forms(forms: DataFrame, out: str) -> DataFrame:
    """Validated submissions, written once and read back: id assignment reads
    them twice (rows and per-range counts), and the written table spares
    parsing and validating the forms again."""
    validated = validate_transactions(forms)
    location = f"{out}/work/validated_forms"
    write_table(validated, location)
    return validated.sparkSession.read.schema(validated.schema).parquet(location)


def _judged_edits(edits: DataFrame, out: str) -> DataFrame:
    """Validated edit requests, written once and read back: outcomes and the
    new ledger both read them several times."""
    validated = validate_edits(edits)
    location = f"{out}/work/validated_edits"
    write_table(validated, location)
    return validated.sparkSession.read.schema(validated.schema).parquet(location)


def record_purchases(ledger: DataFrame, quotes: DataFrame, forms: DataFrame, out: str) -> DataFrame:
    """Parse and validate submissions, append the accepted ones with ids after
    the largest stored id, and register their assets.  Returns the new ledger;
    the new quote table and the rejected submissions are written beside it."""
    validated = _judged_forms(forms, out)
    write_table(validated.where(~F.col("accepted")), f"{out}/quarantine/purchase_forms")
    new_ledger = write_and_reload(append_transactions(ledger, validated), f"{out}/ledger", schemas.LEDGER)
    write_and_reload(register_assets(quotes, new_ledger), f"{out}/quotes", schemas.QUOTES)
    return new_ledger


def import_purchases(ledger: DataFrame, quotes: DataFrame, purchases: DataFrame, out: str) -> DataFrame:
    """Add purchases that bring their own ids, and register their assets.

    Ids that the ledger already has are skipped, so an import that failed half way, or
    was sent twice, can simply be run again.  Returns the new ledger; the new quote table
    is written beside it."""
    new_ledger = write_and_reload(import_transactions(ledger, purchases), f"{out}/ledger", schemas.LEDGER)
    write_and_reload(register_assets(quotes, new_ledger), f"{out}/quotes", schemas.QUOTES)
    return new_ledger


def apply_ledger_edits(ledger: DataFrame, edits: DataFrame, out: str) -> DataFrame:
    """Apply a batch of updates and deletes in request order.  Rejected
    requests are set aside and every request's outcome is reported beside the
    new ledger, which is returned."""
    validated = _judged_edits(edits, out)
    write_table(validated.where(~F.col("accepted")), f"{out}/quarantine/ledger_edits")
    write_table(edit_outcomes(ledger, validated), f"{out}/edit_outcomes")
    return write_and_reload(apply_edits(ledger, validated), f"{out}/ledger", schemas.LEDGER)


def history_page(
    ledger: DataFrame, quotes: DataFrame, history: DataFrame, out: str, as_of: datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Revalue with the stored quotes, record the valuation day, and return
    each portfolio's series with its chart floors."""
    new_history = write_and_reload(upsert_snapshot(history, ledger, quotes, as_of), f"{out}/history", schemas.HISTORY)
    return history_bands(new_history)


def backfill_history(ledger: DataFrame, history: DataFrame, quote_payloads: DataFrame, out: str) -> DataFrame:
    """Fill the days on which nobody looked: value every portfolio as it stood at the end
    of each day that the quote feed covers.

    Recorded days stay as they are, unless an amount is missing.  A portfolio with an asset
    that had no value yet on a day gets no figures for it.  Running it twice gives the same
    history.
    """
    spark = ledger.sparkSession
    # Both are read more than once below, and are far smaller than what they come from.
    prices = write_and_reload(daily_prices(quote_rows(quote_payloads)), f"{out}/work/daily_prices", DAILY_PRICES)
    first, last = prices.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return write_and_reload(history.select(schemas.column_names(schemas.HISTORY)), f"{out}/history", schemas.HISTORY)
    end = F.date_add(F.lit(last), 1)
    holdings = holding_stretches(ledger, F.lit(first), end)
    write_table(holdings, f"{out}/work/holdings")
    holdings = spark.read.schema(holdings.schema).parquet(f"{out}/work/holdings")
    totals = past_totals(holdings, price_stretches(prices, end), end)
    return write_and_reload(fill_history(history, every_day(totals)), f"{out}/history", schemas.HISTORY)


def daily_close(
    ledger: DataFrame,
    quotes: DataFrame,
    history: DataFrame,
    forms: DataFrame,
    edits: DataFrame,
    quote_payloads: DataFrame,
    info_payloads: DataFrame,
    out: str,
    as_of: datetime | str = DEFAULT_AS_OF,
    ttl_minutes: float = 15,
) -> DataFrame:
    """One end-of-day batch: record purchases, apply edits, register and
    refresh quotes, value the portfolios and write the history.  Returns the
    new history; ledger, quotes and set-aside requests are written beside it.
    """
    validated_forms = _judged_forms(forms, out)
    validated_edits = _judged_edits(edits, out)
    write_table(validated_forms.where(~F.col("accepted")), f"{out}/quarantine/purchase_forms")
    write_table(validated_edits.where(~F.col("accepted")), f"{out}/quarantine/ledger_edits")
    appended = append_transactions(ledger, validated_forms)
    new_ledger = write_and_reload(apply_edits(appended, validated_edits), f"{out}/ledger", schemas.LEDGER)
    registered = register_assets(quotes, new_ledger)
    new_quotes = refresh_quotes_job(new_ledger, registered, quote_payloads, info_payloads, out, as_of, ttl_minutes)
    new_history = upsert_snapshot(history, new_ledger, new_quotes, as_of)
    return write_and_reload(new_history, f"{out}/history", schemas.HISTORY)
