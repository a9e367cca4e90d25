"""Reports, scores and features on a few rows made up for the test, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.operators import backtest, folds, models, quality, scoring
from demandcast.plans import forecast, jobs
from demandcast.sources.transactions import POS_SCHEMA, TEXT_FEED_SCHEMA
from demandcast.streaming import jobs as streams

WEEKLY = "pdv long, produto long, ano_iso int, semana_iso int, quantidade double, faturamento double"


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def sale(day, store, product, quantity, loaded):
    return (day, store, product, 1, quantity, quantity, quantity, loaded)


@pytest.fixture(scope="module")
def sales(spark):
    monday, late = dt.date(2022, 1, 3), dt.datetime(2022, 1, 20)
    return spark.createDataFrame([
        sale(monday, 1, 10, 2.5, dt.datetime(2022, 1, 4)), sale(monday, 1, 10, 2.5, dt.datetime(2022, 1, 4)),
        sale(monday, 1, 10, -3.0, late), sale(monday, 2, 20, 0.0, late), sale(None, 2, None, None, late),
        sale(dt.date(2023, 1, 2), None, 20, 4.0, dt.datetime(2023, 1, 2))], POS_SCHEMA)


def test_quality_report(sales):
    assert quality.quality_report(sales).first().asDict() == {
        "n_rows": 6, "n_null_date": 1, "n_null_store": 1, "n_null_product": 1, "n_null_quantity": 1,
        "n_outside_year": 1, "n_negative": 1, "n_zero": 1, "n_fractional": 2, "n_repeated": 1}


def test_late_rows_returns_and_orphans(spark, sales):
    assert rows(quality.late_arrivals(sales)) == [(2022, 1, 4, 2, -3.0), (2023, 1, 1, 0, 0.0)]
    assert rows(quality.returns_by_store_week(sales)) == [(1, 2022, 1, 1, 3.0)]
    stores = spark.createDataFrame([(1, "a", "b", "c"), (1, "a", "b", None), (3, "a", "b", "c")],
                                   "pdv long, premise string, categoria_pdv string, zipcode string")
    products = spark.createDataFrame([(20,)], "internal_product_id long")
    assert rows(quality.orphan_keys(sales, stores, products)) == [("product", 10, 3), ("store", 2, 2)]
    assert rows(quality.dimension_conflicts(stores)) == [(1, 2, 2)]


def test_coverage_and_holdout_scores(spark):
    steps = [(7, s, 1, 1, 8) for s in (1, 2, 3, 4)] + [(7, 1, 2, 2, 5), (7, 1, 9, 9, 5)]
    sent = spark.createDataFrame(steps, "submission_id long, semana int, pdv long, produto long, quantidade long")
    ids = spark.createDataFrame([(7,), (8,)], "submission_id long")
    expected = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "pdv long, produto long")
    assert rows(scoring.coverage(sent, ids, expected)) == [(7, 3, 1, 1, 1), (8, 3, 3, 0, 0)]
    actuals = spark.createDataFrame([(1, 1, 1, 10.0), (1, 3, 3, 4.0)], "semana int, pdv long, produto long, y double")
    scores = {r.submission_id: r for r in scoring.holdout_scores(sent, ids, actuals).collect()}
    assert (scores[7].mae, scores[7].rmse, scores[7].n_rows) == (3.0, pytest.approx(10 ** 0.5), 2)
    assert scores[7].wmape == pytest.approx(6 / 14) and scores[7].mape == pytest.approx(0.6)
    assert scores[8].wmape == pytest.approx(1.0) and scores[8].mae == 7.0


def test_best_model_takes_the_earlier_of_equal_totals(spark):
    candidates = (models.naive(4), models.ewma_model(0.3), models.ewma_model(0.5))
    # Series 1: 0.1 + 0.2 differs from 0.3 in its last bit.  Series 2: the second candidate wins.
    pairs = [("naive4", 1, 0.1), ("naive4", 1, 0.2), ("ewma_a0.3", 1, 0.3), ("ewma_a0.5", 1, 5.0),
             ("naive4", 2, 2.0), ("ewma_a0.3", 2, 1.0), ("ewma_a0.5", 2, 1.0)]
    frame = spark.createDataFrame([(m, s, 1, y, 0) for m, s, y in pairs],
                                  "model string, pdv long, produto long, y double, yhat long")
    best = backtest.best_model_per_series(frame, candidates)
    assert {r.pdv: r.model for r in best.collect()} == {1: "naive4", 2: "ewma_a0.3"}


def test_holdout_models_do_not_see_the_scored_weeks(spark, sf0001):
    year, week = 2022, 52
    seen = forecast.history_before_horizon(spark, sf0001)
    assert seen.where((F.col("ano_iso") == year) & (F.col("semana_iso") >= week)).count() == 0
    assert seen.where("ano_iso = 2021").count() > 0 and seen.where("semana_iso = 51").count() > 0


def test_champion_forecast_agrees_with_each_model(spark, sf0001):
    chosen = jobs.champion_forecast(spark, sf0001)
    weekly = forecast.history(spark, sf0001)
    keys = ["semana", "pdv", "produto"]
    for model in (models.naive(4), models.ewma_model(0.3), models.ewma_model(0.5), models.ewma_model(0.7)):
        alone = models.forecast(weekly, model)
        mine = chosen.where(F.col("model") == model.name).select(*keys, "quantidade")
        assert mine.count() > 0 and mine.exceptAll(alone).count() == 0
    assert chosen.select(keys).exceptAll(alone.select(keys)).count() == 0 and chosen.count() == alone.count()


def test_empty_feeds_give_empty_tables(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame([], POS_SCHEMA).write.parquet(f"{base}/pos")
    spark.createDataFrame([], TEXT_FEED_SCHEMA).write.parquet(f"{base}/text")
    assert jobs.run_ingest(spark, f"{base}/pos", f"{base}/text", f"{base}/out").count() == 0


def test_streams_without_a_matching_row_give_empty_tables(spark, tmp_path):
    base = str(tmp_path)
    other_year = sale(dt.date(2019, 1, 3), 1, 1, 1.0, dt.datetime(2019, 1, 4))
    spark.createDataFrame([other_year], POS_SCHEMA).write.parquet(f"{base}/in/a")
    streams.weekly_sales_stream(spark, f"{base}/in", f"{base}/t", f"{base}/c")
    assert streams.read_weekly_table(spark, f"{base}/t").count() == 0
    streams.ewma_level_stream(spark, f"{base}/in", f"{base}/t2", f"{base}/c2")
    assert streams.read_level_table(spark, f"{base}/t2").count() == 0


def test_champion_forecast_of_rows_with_nulls_and_copies(spark, tmp_path):
    """Transactions made up for the test: without a key they count nowhere, copies add up, a missing quantity is 0."""
    day, loaded = dt.date(2022, 3, 1), dt.datetime(2022, 3, 2)
    rows = [sale(day, 1, 1, 3.0, loaded)] * 2 + [sale(day, 1, 2, None, loaded), sale(day, None, 1, 9.0, loaded), sale(day, 1, None, 9.0, loaded), sale(None, 1, 3, 9.0, loaded)]
    spark.createDataFrame(rows, POS_SCHEMA).write.parquet(f"{tmp_path}/pos_transactions.parquet")
    found = jobs.champion_forecast(spark, str(tmp_path)).where("semana = 4")
    assert sorted(map(tuple, found.collect())) == [(4, 1, 1, 6, "ewma_a0.5"), (4, 1, 2, 0, "ewma_a0.5")]
