"""The command-line entry point lists and runs reports over a folder."""

from ledgerlake import __main__ as cli
from ledgerlake.sources.tables import load_table


def test_lists_every_report(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "positions" in listed and "daily_close" in listed and "quote_stream" in listed


def test_runs_a_report_and_writes_it(spark, data_root, tmp_path, capsys):
    root = f"{data_root}/sf0.01"
    assert cli.main(["portfolio_totals", root, "--show", "5"]) == 0
    assert "total_value" in capsys.readouterr().out
    out = str(tmp_path / "positions")
    assert cli.main(["positions", root, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == load_table(spark, f"{root}/ledger.parquet", "ledger").select("asset_id").distinct().count()
