"""Ledger changes and quote upkeep, checked against plain-Python versions over
whole tables."""

import pytest
from ledgerlake.operators import quotes as quote_ops
from ledgerlake.plans.folder import TableFolder
from ledgerlake.sources import payloads
from tests import brute_force as bf

FOLDERS = ["sf0.01", "odd"]


def test_consecutive_ids_across_ranges(spark):
    from ledgerlake.functions.ranking import with_consecutive_ids

    # seq values spread over many ranges, including gaps and a negative one
    seqs = [-5, 0, 1, 2, 7, 1000, 1001, 5000, 123456, 123457]
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = sorted((r.seq, r.txn_id) for r in with_consecutive_ids(df, "seq", "txn_id", 100, range_width=4).collect())
    assert got == [(s, 100 + k) for k, s in enumerate(sorted(seqs), 1)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_and_daily_quotes(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = list(bf.parse_quotes(bf.read(root, "quote_payloads")).values())
    want_latest = bf.newest(rows, lambda r: r["asset_id"], lambda r: (r["observed_at"], r["seq"]))
    rows_df = payloads.quote_rows(TableFolder(spark, root).quote_payloads)
    got = {r.asset_id: r for r in quote_ops.latest_quotes(rows_df).collect()}
    assert got.keys() == want_latest.keys()
    for k, r in want_latest.items():
        assert (got[k].seq, got[k].price, got[k].symbol) == (r["seq"], r["price"], r["symbol"])
    want_daily = bf.newest(rows, lambda r: (r["asset_id"], r["observed_at"].date()), lambda r: (r["observed_at"], r["seq"]))
    got_daily = {(r.asset_id, r.day): r.seq for r in quote_ops.daily_last_quotes(rows_df).collect()}
    assert got_daily == {k: v["seq"] for k, v in want_daily.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_apply_quotes_and_logos(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    t = TableFolder(spark, root)
    stored = {r["asset_id"]: r for r in bf.read(root, "quotes")}
    rows = list(bf.parse_quotes(bf.read(root, "quote_payloads")).values())
    latest = bf.newest(rows, lambda r: r["asset_id"], lambda r: (r["observed_at"], r["seq"]))
    applied = quote_ops.apply_quotes(t.quotes, quote_ops.latest_quotes(payloads.quote_rows(t.quote_payloads)))
    got = {r.asset_id: r for r in applied.collect()}
    assert got.keys() == stored.keys()
    for asset, old in stored.items():
        obs = latest.get(asset)
        take = obs is not None and (old["updated_at"] is None or obs["observed_at"] >= old["updated_at"])
        assert got[asset].logo == old["logo"]
        if take:
            assert got[asset].updated_at == obs["observed_at"]
            assert got[asset].price == (None if obs["price"] is None else bf.quantize(obs["price"], 2, 18))
            assert got[asset].symbol == obs["symbol"]
        else:
            assert got[asset].updated_at == old["updated_at"] and got[asset].price == old["price"]
    twice = quote_ops.apply_quotes(applied, quote_ops.latest_quotes(payloads.quote_rows(t.quote_payloads)))
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, applied.collect()), key=str)

    info = list(bf.parse_asset_info(bf.read(root, "info_payloads")).values())
    newest_logo = bf.newest(info, lambda r: r["asset_id"], lambda r: (r["observed_at"], r["seq"]))
    with_logos = quote_ops.apply_logos(t.quotes, quote_ops.latest_logos(payloads.logo_rows(t.info_payloads)))
    for r in with_logos.collect():
        expected = newest_logo[r.asset_id]["logo"] if r.asset_id in newest_logo else stored[r.asset_id]["logo"]
        assert r.logo == expected
        assert r.updated_at == stored[r.asset_id]["updated_at"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_assets_and_picker(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    catalog = list(bf.parse_catalog(bf.read(root, "catalog_payloads")).values())
    want = bf.top_assets(catalog, 200)
    parsed = payloads.parse_catalog(TableFolder(spark, root).catalog_payloads)
    got = {(r.seq, r.rank): r.sort_pos for r in quote_ops.top_assets(parsed, 200).collect()}
    assert got == want
    newest_seq = max(({(r["observed_at"], r["seq"]) for r in catalog}), default=(None, None))[1]
    picker = {r.rank: r.sort_pos for r in quote_ops.asset_picker(parsed, 200).collect()}
    assert picker == {rank: pos for (seq, rank), pos in want.items() if seq == newest_seq}


def test_names_sort_by_code_point(spark):
    rows = [(1, 1, 10, "a", "aelf"), (1, 2, 20, "z", "Zcash"), (1, 3, 30, "A", "Aave"), (1, 4, 40, "b", "aelf")]
    cat = spark.createDataFrame(rows, "seq long, rank int, asset_id long, symbol string, name string")
    got = [(r.name, r.sort_pos) for r in quote_ops.top_assets(cat, 2).orderBy("sort_pos").collect()]
    assert got == [("Zcash", 1), ("aelf", 2)]
    got4 = [(r.rank, r.sort_pos) for r in quote_ops.top_assets(cat, 4).orderBy("sort_pos").collect()]
    assert got4 == [(3, 1), (2, 2), (1, 3), (4, 4)]
