"""Every report and job returns one row per key, over whole tables with
repeated deliveries and odd rows."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import folder_jobs

KEYS = {
    "load_ledger": ["txn_id"],
    "load_quotes": ["asset_id"],
    "load_history": ["portfolio_id", "day"],
    "write_ledger_roundtrip": ["txn_id"],
    "parse_quotes": ["seq", "asset_id"],
    "parse_asset_info": ["seq", "asset_id"],
    "parse_catalog": ["seq", "rank"],
    "quarantine_quote_payloads": ["seq"],
    "parse_transactions": ["seq"],
    "validate_transactions": ["seq"],
    "validate_edits": ["seq"],
    "with_trends": ["seq", "asset_id"],
    "conform_quotes": ["seq", "asset_id"],
    "latest_quotes": ["asset_id"],
    "daily_last_quotes": ["asset_id", "day"],
    "stale_assets": ["asset_id"],
    "quote_age_report": ["asset_id"],
    "stale_fetch_plan": ["asset_id"],
    "apply_quotes": ["asset_id"],
    "apply_logos": ["asset_id"],
    "register_assets": ["asset_id"],
    "unpriced_holdings": ["asset_id"],
    "orphan_quotes": ["asset_id"],
    "top_assets": ["seq", "rank"],
    "asset_picker": ["rank"],
    "append_transactions": ["txn_id"],
    "update_transactions": ["txn_id"],
    "delete_transactions": ["txn_id"],
    "edit_outcomes": ["seq"],
    "transaction_pnl": ["txn_id"],
    "transaction_preview": ["txn_id"],
    "suspected_resubmissions": ["txn_id"],
    "pnl_totals_by_portfolio": ["portfolio_id"],
    "ledger_quality_report": ["txn_id"],
    "positions": ["asset_id"],
    "positions_by_portfolio": ["portfolio_id", "asset_id"],
    "portfolio_totals_by_portfolio": ["portfolio_id"],
    "holdings_report": ["portfolio_id", "asset_id"],
    "asset_allocation": ["portfolio_id", "asset_id"],
    "monthly_purchases": ["portfolio_id", "month"],
    "approx_holders_per_asset": ["asset_id"],
    "approx_profit_quantiles": ["q"],
    "approx_top_assets_by_purchases": ["asset_id"],
    "upsert_snapshot": ["portfolio_id", "day"],
    "history_series": ["portfolio_id", "day"],
    "history_bands": ["portfolio_id", "day"],
    "portfolio_value_changes": ["portfolio_id", "day"],
    "daily_history": ["portfolio_id", "day"],
    "merge_daily_history": ["portfolio_id", "day"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_one_row_per_key(spark, data_root, folder, name):
    df = getattr(folder_jobs, f"{name}_in")(spark, f"{data_root}/{folder}")
    keys = KEYS[name]
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    assert repeated == []
    assert df.where(" OR ".join(f"{k} IS NULL" for k in keys)).count() == 0
