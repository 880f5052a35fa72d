"""Set-based operators over the ledger, quotes and history tables."""
