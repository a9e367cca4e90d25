"""Laws the jobs must keep: row order, partitioning and load grouping do not matter."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandcast.operators import backtest, models, validation, weekly
from demandcast.plans import forecast
from demandcast.plans.jobs import require_valid, run_forecast
from demandcast.sources.delimited import delivery_text, read_forecast_csv, write_forecast_csv
from demandcast.sources.transactions import read_transactions
from demandcast.tables import read_table, table_path
from tests.compare import assert_same_rows


def test_weekly_sales_ignore_partitioning(spark, odd_dir):
    txn = read_transactions(spark, table_path(odd_dir, "pos_transactions"))
    a = weekly.weekly_sales(txn).toPandas()
    b = weekly.weekly_sales(txn.repartition(13).orderBy(F.rand(3))).toPandas()
    assert_same_rows(a, b)


def test_merging_loads_in_any_grouping(spark, odd_dir):
    loads = read_table(spark, odd_dir, "weekly_loads")
    whole = weekly.merge_weekly(loads).toPandas()
    odd_loads = loads.where(F.abs(F.xxhash64("load_id")) % 3 == 0)
    rest = loads.where(F.abs(F.xxhash64("load_id")) % 3 != 0)
    split = weekly.merge_weekly(weekly.merge_weekly(rest), odd_loads).toPandas()
    assert_same_rows(split, whole)


def test_every_series_gets_every_step(spark, sf0001):
    wk = forecast.history(spark, sf0001)
    fc = models.forecast(wk, models.ewma_model(0.5), 4)
    per = fc.groupBy("pdv", "produto").agg(F.count("*").alias("n"), F.count_distinct("quantidade").alias("v"))
    assert per.where("n != 4 or v != 1").count() == 0
    assert per.count() == wk.select("pdv", "produto").distinct().count()


def test_later_weeks_do_not_change_a_folds_forecasts(spark, sf0001):
    wk = forecast.history(spark, sf0001)
    pairs = backtest.aligned(wk).where("fold = 1")
    # Changing quantities after fold 1's test window leaves its pairs unchanged.
    later = wk.withColumn("quantidade", F.when(
        (F.col("ano_iso") == 2022) & (F.col("semana_iso") > 30), F.col("quantidade") * 7 + 1)
        .otherwise(F.col("quantidade")))
    assert_same_rows(backtest.aligned(later).where("fold = 1").toPandas(), pairs.toPandas())


def test_forecast_file_round_trip_and_validation(spark, sf0001, tmp_path):
    fc = forecast.forecast_ewma(spark, sf0001)
    out = str(tmp_path / "predictions")
    write_forecast_csv(fc.repartition(3), out)
    assert_same_rows(read_forecast_csv(spark, out).toPandas(), fc.toPandas())
    require_valid(spark, out, 4)
    files, lines = delivery_text(spark, out)
    assert lines.where("line = 'semana;pdv;produto;quantidade'").count() == files.count() > 1


def test_rerun_overwrites_forecast(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    first = run_forecast(spark, sf0001, out, models.ewma_model(0.5)).count()
    second = run_forecast(spark, sf0001, out, models.ewma_model(0.5)).count()
    assert first == second == forecast.forecast_ewma(spark, sf0001).count()


def test_forecast_fails_without_transactions(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    spark.createDataFrame([(1, "a")], "pdv long, zipcode string").write.parquet(str(empty / "stores.parquet"))
    with pytest.raises(FileNotFoundError):
        run_forecast(spark, str(empty), str(tmp_path / "out"), models.naive(4))


def test_own_submissions_pass_validation(spark, sf0001):
    fc = forecast.forecast_naive4(spark, sf0001)
    header = spark.createDataFrame([(0, 0, "semana;pdv;produto;quantidade")], "submission_id long, line_no int, line string")
    body = fc.select(F.lit(0).cast("long").alias("submission_id"),
                     F.row_number().over(Window.orderBy("semana", "pdv", "produto")).cast("int").alias("line_no"),
                     F.concat_ws(";", "semana", "pdv", "produto", "quantidade").alias("line"))
    figures = validation.submission_figures(header.unionByName(body))
    assert validation.verdicts(figures).collect()[0].passed


def test_approximate_profiles_are_close(spark, data_root):
    from demandcast.plans.validation import forecast_profile, forecast_profile_approx
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.submission_id: r for r in forecast_profile(spark, folder).collect()}
    approx = {r.submission_id: r for r in forecast_profile_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for sid, e in exact.items():
        a = approx[sid]
        assert (a.n_rows, a.min_semana, a.max_semana) == (e.n_rows, e.min_semana, e.max_semana)
        for col in ("n_pdv", "n_produto"):
            assert abs(getattr(a, col) - getattr(e, col)) <= 0.05 * getattr(e, col)


def test_approximate_weekly_figures(spark, data_root):
    from demandcast.plans.reports import (distinct_series_per_week_approx, total_weekly_sales,
                                          weekly_quantity_quantiles)
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r.ano_iso, r.semana_iso): r.n_series for r in total_weekly_sales(spark, folder).collect()}
    approx = {(r.ano_iso, r.semana_iso): r.n_series for r in distinct_series_per_week_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.02 * v for k, v in exact.items())
    wk = forecast.history(spark, folder).join(
        read_table(spark, folder, "product_dim").groupBy(F.col("internal_product_id").alias("produto"))
        .agg(F.min("category").alias("category")), "produto", "left").toPandas()
    for r in weekly_quantity_quantiles(spark, folder).collect():
        group = wk[wk.category.isna()] if r.category is None else wk[wk.category == r.category]
        values = sorted(group.quantidade)
        n = len(values)
        assert n == r.n_rows
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-p * n // 1)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1


def test_forecast_with_dims_keeps_forecast_rows(spark, odd_dir):
    enriched = forecast.forecast_with_dims(spark, odd_dir)
    plain = forecast.forecast_ewma(spark, odd_dir)
    assert_same_rows(enriched.select(*plain.columns).toPandas(), plain.toPandas())
    stores = read_table(spark, odd_dir, "pdv_dim")
    with_store = enriched.where(F.col("pdv").isin([r.pdv for r in stores.select("pdv").distinct().collect()]))
    matched = with_store.join(stores, ["pdv", "premise", "categoria_pdv", "zipcode"], "left_semi")
    assert matched.count() == with_store.where(
        F.col("premise").isNotNull() & F.col("categoria_pdv").isNotNull() & F.col("zipcode").isNotNull()).count()
    unknown = enriched.join(stores, "pdv", "left_anti")
    assert unknown.where(F.col("premise").isNotNull()).count() == 0


def test_single_file_delivery_is_one_sorted_part(spark, sf0001, tmp_path):
    out = tmp_path / "single"
    fc = forecast.forecast_ewma(spark, sf0001)
    write_forecast_csv(fc, str(out), single_file=True)
    parts = sorted(out.glob("part-*"))
    assert len(parts) == 1
    lines = parts[0].read_text(encoding="utf-8").splitlines()
    assert lines[0] == "semana;pdv;produto;quantidade"
    keys = [tuple(int(x) for x in line.split(";")[:3]) for line in lines[1:]]
    assert keys == sorted(keys) and len(keys) == fc.count()


def test_ingest_keeps_or_quarantines_every_row(spark, odd_dir, tmp_path):
    from demandcast.operators.ingest import quarantined_rows
    from demandcast.plans.jobs import run_ingest

    out = str(tmp_path / "ingest")
    pos_path, text_path = table_path(odd_dir, "pos_transactions"), table_path(odd_dir, "txn_text_feed")
    kept = run_ingest(spark, pos_path, text_path, out).count()
    quarantined = quarantined_rows(spark.read.parquet(out)).toPandas()
    total = spark.read.parquet(pos_path).count() + spark.read.parquet(text_path).count()
    assert kept + len(quarantined) == total
    assert set(quarantined.reason) <= {"missing_date", "bad_date", "null_store", "null_product"}
    assert quarantined.reason.notna().all()


def test_outputs_replace_only_finished_spark_outputs(spark, sf0001, tmp_path):
    from demandcast.sources.outputs import check_replaceable

    foreign = tmp_path / "notes"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("not a job output")
    fc = forecast.forecast_ewma(spark, sf0001)
    with pytest.raises(FileExistsError):
        write_forecast_csv(fc, str(foreign))
    assert (foreign / "keep.txt").exists()
    out = str(tmp_path / "predictions")
    check_replaceable(spark, out)
    write_forecast_csv(fc, out)
    write_forecast_csv(fc, out)
