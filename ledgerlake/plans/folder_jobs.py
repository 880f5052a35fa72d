"""Every report and job run over a folder of tables: ``name_in(spark, root)``.

``root`` holds the stored tables and landed inputs as ``<name>.parquet``.
Reports return a DataFrame; jobs and streams write their tables to a new
location under the session's storage root (``spark.checkpoint.dir``) and
return what they wrote.  Parameters are the application's settings: quotes
live 15 minutes, the valuation day is 2025-01-01, the picker lists 200 assets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


from ledgerlake import schemas
from ledgerlake.functions.timecols import DEFAULT_AS_OF
from ledgerlake.operators import estimates, history, ledger, quotes, returns, usage, valuation
from ledgerlake.plans import jobs
from ledgerlake.plans.folder import TableFolder
from ledgerlake.sources import forms, payloads
from ledgerlake.sources.tables import load_history, load_ledger, load_quotes, new_location, write_and_reload
from ledgerlake.streaming import streams
from ledgerlake.streaming.tables import AppendedTable, EditedLedger, UpsertedTable, VersionedTable

AS_OF: datetime = DEFAULT_AS_OF
TTL_MINUTES = 15
PICKER_SIZE = 200


# Typed reads and writes


def load_ledger_in(spark: SparkSession, root: str) -> DataFrame:
    return load_ledger(spark, TableFolder(spark, root).path("ledger"))


def load_quotes_in(spark: SparkSession, root: str) -> DataFrame:
    return load_quotes(spark, TableFolder(spark, root).path("quotes"))


def load_history_in(spark: SparkSession, root: str) -> DataFrame:
    return load_history(spark, TableFolder(spark, root).path("history"))


def write_ledger_roundtrip_in(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger to a new location and read it back typed."""
    out = new_location(spark, "ledger_copy")
    return write_and_reload(TableFolder(spark, root).ledger, out, schemas.LEDGER)


# Landed inputs


def parse_quotes_in(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_quotes(TableFolder(spark, root).quote_payloads)


def parse_asset_info_in(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_asset_info(TableFolder(spark, root).info_payloads)


def parse_catalog_in(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_catalog(TableFolder(spark, root).catalog_payloads)


def quarantine_quote_payloads_in(spark: SparkSession, root: str) -> DataFrame:
    return payloads.quarantine_quote_payloads(TableFolder(spark, root).quote_payloads)


def parse_transactions_in(spark: SparkSession, root: str) -> DataFrame:
    return forms.parse_transactions(TableFolder(spark, root).purchase_forms)


def validate_transactions_in(spark: SparkSession, root: str) -> DataFrame:
    return forms.validate_transactions(TableFolder(spark, root).purchase_forms)


def validate_edits_in(spark: SparkSession, root: str) -> DataFrame:
    return forms.validate_edits(TableFolder(spark, root).ledger_edits)


# Quotes


def with_trends_in(spark: SparkSession, root: str) -> DataFrame:
    return quotes.with_trends(parse_quotes_in(spark, root))


def conform_quotes_in(spark: SparkSession, root: str) -> DataFrame:
    return quotes.conform_quotes(parse_quotes_in(spark, root))


def latest_quotes_in(spark: SparkSession, root: str) -> DataFrame:
    return quotes.latest_quotes(payloads.quote_rows(TableFolder(spark, root).quote_payloads))


def daily_last_quotes_in(spark: SparkSession, root: str) -> DataFrame:
    return quotes.daily_last_quotes(payloads.quote_rows(TableFolder(spark, root).quote_payloads))


def stale_assets_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quotes.stale_assets(t.ledger, t.quotes, AS_OF, TTL_MINUTES)


def quote_age_report_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quotes.quote_age_report(t.ledger, t.quotes, AS_OF, TTL_MINUTES)


def stale_fetch_plan_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quotes.stale_fetch_plan(t.ledger, t.quotes, AS_OF, TTL_MINUTES)


def apply_quotes_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quotes.apply_quotes(t.quotes, quotes.latest_quotes(payloads.quote_rows(t.quote_payloads)))


def apply_logos_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quotes.apply_logos(t.quotes, quotes.latest_logos(payloads.logo_rows(t.info_payloads)))


def register_assets_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quotes.register_assets(t.quotes, t.ledger)


def unpriced_holdings_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quotes.unpriced_holdings(t.ledger, t.quotes)


def orphan_quotes_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return quotes.orphan_quotes(t.quotes, t.ledger)


def top_assets_in(spark: SparkSession, root: str) -> DataFrame:
    return quotes.top_assets(parse_catalog_in(spark, root), PICKER_SIZE)


def asset_picker_in(spark: SparkSession, root: str) -> DataFrame:
    return quotes.asset_picker(parse_catalog_in(spark, root), PICKER_SIZE)


# Ledger


def append_transactions_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return ledger.append_transactions(t.ledger, forms.validate_transactions(t.purchase_forms))


def update_transactions_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return ledger.update_transactions(t.ledger, forms.validate_edits(t.ledger_edits))


def delete_transactions_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return ledger.delete_transactions(t.ledger, t.ledger_edits)


def edit_outcomes_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return ledger.edit_outcomes(t.ledger, forms.validate_edits(t.ledger_edits))


def transaction_pnl_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return ledger.transaction_pnl(t.ledger, t.quotes)


def transaction_preview_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return ledger.transaction_preview(t.ledger, t.quotes, t.ledger_edits)


def suspected_resubmissions_in(spark: SparkSession, root: str) -> DataFrame:
    return ledger.suspected_resubmissions(TableFolder(spark, root).ledger)


def pnl_totals_by_portfolio_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return ledger.pnl_totals_by_portfolio(t.ledger, t.quotes)


def ledger_quality_report_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return ledger.ledger_quality_report(t.ledger, t.quotes)


# Valuation


def positions_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return valuation.positions(t.ledger, t.quotes)


def positions_by_portfolio_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return valuation.positions_by_portfolio(t.ledger, t.quotes)


def portfolio_totals_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return valuation.portfolio_totals(t.ledger, t.quotes)


def portfolio_totals_by_portfolio_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return valuation.portfolio_totals_by_portfolio(t.ledger, t.quotes)


def holdings_report_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return valuation.holdings_report(t.ledger, t.quotes)


def approx_holders_per_asset_in(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_holders_per_asset(TableFolder(spark, root).ledger)


def approx_profit_quantiles_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return estimates.approx_profit_quantiles(t.ledger, t.quotes)


def approx_top_assets_by_purchases_in(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_top_assets_by_purchases(TableFolder(spark, root).ledger)


def asset_allocation_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return valuation.asset_allocation(t.ledger, t.quotes)


def monthly_purchases_in(spark: SparkSession, root: str) -> DataFrame:
    return valuation.monthly_purchases(TableFolder(spark, root).ledger)


def money_weighted_returns_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return returns.money_weighted_returns(t.ledger, t.quotes, AS_OF)


def api_usage_by_day_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return usage.api_usage_by_day(
        payloads.quote_requests(t.quote_payloads),
        payloads.info_requests(t.info_payloads),
        payloads.listing_requests(t.catalog_payloads),
        ttl_minutes=TTL_MINUTES,
    )


# History


def upsert_snapshot_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return history.upsert_snapshot(t.history, t.ledger, t.quotes, AS_OF)


def history_series_in(spark: SparkSession, root: str) -> DataFrame:
    return history.history_series(TableFolder(spark, root).history)


def history_report_in(spark: SparkSession, root: str) -> DataFrame:
    return history.history_report(TableFolder(spark, root).history)


def history_bands_in(spark: SparkSession, root: str) -> DataFrame:
    return history.history_bands(TableFolder(spark, root).history)


def portfolio_value_changes_in(spark: SparkSession, root: str) -> DataFrame:
    return history.portfolio_value_changes(TableFolder(spark, root).history)


def largest_profit_falls_in(spark: SparkSession, root: str) -> DataFrame:
    return history.largest_profit_falls(TableFolder(spark, root).history)


def daily_history_in(spark: SparkSession, root: str) -> DataFrame:
    return history.daily_history(TableFolder(spark, root).valuation_runs)


def merge_daily_history_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return history.merge_daily_history(t.history, t.valuation_runs)


# Jobs that write tables


def refresh_quotes_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    out = new_location(spark, "refresh_quotes")
    return jobs.refresh_quotes_job(t.ledger, t.quotes, t.quote_payloads, t.info_payloads, out, AS_OF, TTL_MINUTES)


def refresh_and_value_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    out = new_location(spark, "refresh_and_value")
    return jobs.refresh_and_value(
        t.ledger, t.quotes, t.history, t.quote_payloads, t.info_payloads, out, AS_OF, TTL_MINUTES
    )


def record_purchases_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return jobs.record_purchases(t.ledger, t.quotes, t.purchase_forms, new_location(spark, "record_purchases"))


def apply_ledger_edits_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return jobs.apply_ledger_edits(t.ledger, t.ledger_edits, new_location(spark, "apply_ledger_edits"))


def history_page_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return jobs.history_page(t.ledger, t.quotes, t.history, new_location(spark, "history_page"), AS_OF)


def backfill_history_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return jobs.backfill_history(t.ledger, t.history, t.quote_payloads, new_location(spark, "backfill_history"))


def daily_close_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return jobs.daily_close(
        t.ledger,
        t.quotes,
        t.history,
        t.purchase_forms,
        t.ledger_edits,
        t.quote_payloads,
        t.info_payloads,
        new_location(spark, "daily_close"),
        AS_OF,
        TTL_MINUTES,
    )


# Streams, run over everything that has landed (trigger availableNow)


def _stream_of(spark: SparkSession, t: TableFolder, name: str) -> DataFrame:
    """All files that have landed since the last run, as one batch.

    Each batch commits state and table files of its own, so a batch per file would cost
    more than the rows in it.  Files that landed in the same moment have no order either,
    while one batch puts its rows in order by their own numbers.
    """
    return spark.readStream.schema(schemas.TABLES[name]).parquet(t.stream_path(name))


def quote_stream_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    base = new_location(spark, "quote_stream")
    table = VersionedTable(spark, f"{base}/quotes", schemas.QUOTES, t.quotes)
    streams.run_to_end(
        streams.quote_stream(_stream_of(spark, t, "quote_payloads"), table, f"{base}/_checkpoint", f"{base}/quarantine")
    )
    return table.current()


def logo_stream_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    base = new_location(spark, "logo_stream")
    table = VersionedTable(spark, f"{base}/quotes", schemas.QUOTES, t.quotes)
    streams.run_to_end(
        streams.logo_stream(_stream_of(spark, t, "info_payloads"), table, f"{base}/_checkpoint", f"{base}/quarantine")
    )
    return table.current()


def history_stream_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    base = new_location(spark, "history_stream")
    table = UpsertedTable(spark, f"{base}/history", streams.DAILY_HISTORY, ["portfolio_id", "day"])
    streams.run_to_end(streams.history_stream(_stream_of(spark, t, "valuation_runs"), table, f"{base}/_checkpoint"))
    return table.current()


def purchase_stream_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    base = new_location(spark, "purchase_stream")
    stored = t.ledger
    new_ledger = AppendedTable(spark, f"{base}/ledger", schemas.LEDGER, stored)
    new_quotes = AppendedTable(spark, f"{base}/quotes", schemas.QUOTES, t.quotes)
    streams.run_to_end(
        streams.purchase_stream(
            _stream_of(spark, t, "purchase_forms"),
            new_ledger,
            new_quotes,
            f"{base}/_checkpoint",
            ledger.last_txn_id(stored),
            f"{base}/quarantine",
        )
    )
    return new_ledger.current()


def ledger_edit_stream_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    base = new_location(spark, "ledger_edit_stream")
    table = EditedLedger(spark, f"{base}/ledger", t.ledger)
    streams.run_to_end(
        streams.ledger_edit_stream(_stream_of(spark, t, "ledger_edits"), table, f"{base}/_checkpoint", f"{base}/quarantine")
    )
    return table.current()


def positions_stream_in(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    base = new_location(spark, "positions_stream")
    table = UpsertedTable(spark, f"{base}/positions", streams.POSITIONS, ["asset_id"])
    streams.run_to_end(streams.positions_stream(_stream_of(spark, t, "ledger"), t.quotes, table, f"{base}/_checkpoint"))
    return table.current()
