"""Parsing of landed responses, purchase forms and edit requests, checked row
by row against plain-Python versions over whole tables."""

import pytest

from ledgerlake.operators import quotes as quote_ops
from ledgerlake.plans.folder import TableFolder
from ledgerlake.sources import payloads
from tests import brute_force as bf

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_quotes(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {(r.seq, r.asset_id): r.asDict() for r in payloads.parse_quotes(TableFolder(spark, root).quote_payloads).collect()}
    want = bf.parse_quotes(bf.read(root, "quote_payloads"))
    assert got.keys() == want.keys()
    for key, row in want.items():
        for col in ("symbol", "name", "price", "pct_24h", "pct_7d", "observed_at"):
            assert got[key][col] == row[col], (key, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_holds_exactly_the_unparsed_responses(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = bf.read(root, "quote_payloads")
    parsed_seqs = {seq for seq, _ in bf.parse_quotes(rows)}
    want = {r["seq"] for r in rows} - parsed_seqs
    got = payloads.quarantine_quote_payloads(TableFolder(spark, root).quote_payloads).collect()
    assert {r.seq for r in got} == want
    assert len(got) == len(want)
    assert all(r.reason for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_asset_info(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {(r.seq, r.asset_id): r.logo for r in payloads.parse_asset_info(TableFolder(spark, root).info_payloads).collect()}
    want = {k: v["logo"] for k, v in bf.parse_asset_info(bf.read(root, "info_payloads")).items()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_catalog(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {(r.seq, r.rank): (r.asset_id, r.symbol, r.name) for r in payloads.parse_catalog(TableFolder(spark, root).catalog_payloads).collect()}
    want = {k: (v["asset_id"], v["symbol"], v["name"]) for k, v in bf.parse_catalog(bf.read(root, "catalog_payloads")).items()}
    assert got == want


def test_trends_use_unrounded_changes(spark, sf001):
    parsed = payloads.parse_quotes(TableFolder(spark, sf001).quote_payloads)
    for r in quote_ops.conform_quotes(parsed).join(parsed.select("seq", "asset_id", "pct_24h"), ["seq", "asset_id"]).collect():
        unrounded = r[-1]
        expected = None if unrounded is None else ("up" if unrounded > 0 else "down")
        assert r.trend_24h == expected
