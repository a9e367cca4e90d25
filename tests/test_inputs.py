"""Landing folders and deliveries as they are found in practice: copies, odd names, files cut short."""

import gzip

import pytest

from demandcast.plans import backtest, jobs
from demandcast.sources import catalog

ROW = "SELECT date'2022-01-03' AS transaction_date, 1L AS internal_store_id, 2L AS internal_product_id, 1D AS quantity, 1D AS net_value"


@pytest.mark.parametrize("name", ["landing", "my data", "março 100%"])
def test_each_sale_counts_once(spark, tmp_path, name):
    folder = tmp_path / name
    spark.sql(ROW).write.parquet(str(folder / "sales.parquet"))
    part = next((folder / "sales.parquet").glob("part-*.parquet")).read_bytes()
    (folder / "more.parquet").write_bytes(part)
    # Copies that a team has kept in subfolders are no input.
    for copy in ("archive/sales.parquet", "old table/part-0.parquet", "old.parquet.bak/x.parquet"):
        (folder / copy).parent.mkdir(parents=True, exist_ok=True)
        (folder / copy).write_bytes(part)
    spark.sql(ROW).write.parquet(str(folder / "archive" / "spark.parquet"))
    assert jobs.transactions_from_folder(spark, str(folder)).count() == 2
    assert jobs.history_from_folder(spark, str(folder)).first()["quantidade"] == 2


def test_unreadable_tables_are_named(spark, tmp_path, caplog):
    (tmp_path / "sales.parquet").write_text("not parquet")
    with pytest.raises(FileNotFoundError):
        catalog.transaction_tables(spark, str(tmp_path))
    assert any("sales.parquet" in m.getMessage() for m in caplog.records)


def test_compressed_deliveries_count_only_whole(spark, tmp_path):
    text = "semana;pdv;produto;quantidade\n" + "".join(f"{i % 4 + 1};{i};{i * 7919 % 1000};{i % 13}\n" for i in range(60_000))
    packed = gzip.compress(text.encode())
    inbox, cuts = tmp_path / "in box", [11, len(packed) // 3, len(packed) * 3 // 4, len(packed) - 9, len(packed) - 1]
    for cut in [*cuts, len(packed)]:
        (inbox / f"d{cut}").mkdir(parents=True)
        (inbox / f"d{cut}" / "part.txt.gz").write_bytes(packed[:cut])
    (inbox / "short").mkdir()
    (inbox / "short" / "part.txt.gz").write_bytes(gzip.compress(b"semana;pdv;produto;quantidade\n1;1;1;1\n"))
    expected = spark.createDataFrame([], "delivery string")
    found = {r["delivery"]: (r["passed"], list(r["failed_checks"]), r["n_rows"]) for r in jobs.validate_deliveries(spark, str(inbox), expected).collect()}
    assert found == {**{f"d{c}": (False, ["file"], 0) for c in cuts}, f"d{len(packed)}": (True, [], 60_000), "short": (True, [], 1)}
    assert not jobs.validate_delivery(spark, str(inbox / f"d{cuts[2]}")).first()["passed"]


def test_a_backtest_needs_unique_weeks(spark):
    weekly = spark.sql("SELECT 1L AS pdv, 2L AS produto, 2022 AS ano_iso, int(id) + 1 AS semana_iso, 1D AS quantidade FROM range(30)")
    assert backtest.scores_of_table(weekly).count() > 0
    with pytest.raises(ValueError, match="weekly table repeats the key"):
        backtest.scores_of_table(weekly.union(weekly.limit(1)))
