"""New products, ranges, seasons, level shifts and sums that add up, against plain versions and real sales."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandcast.operators import history, shifts
from demandcast.operators.weekly import weekly_sales
from demandcast.plans import outlook
from demandcast.sources.transactions import read_transactions
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def january(sf001):
    """Units that each series sold in the last three forecast weeks."""
    return duck(sf001).execute("""
        SELECT internal_store_id AS pdv, internal_product_id AS produto, weekofyear(transaction_date) + 1 AS semana, coalesce(sum(quantity), 0) AS y
        FROM pos_transactions WHERE isoyear(transaction_date) = 2023 AND weekofyear(transaction_date) <= 3
          AND internal_store_id IS NOT NULL AND internal_product_id IS NOT NULL GROUP BY ALL""").df()


def without(spark, source, target, condition):
    """A copy of the tables a forecast reads, with only the transactions that meet ``condition``."""
    spark.read.parquet(f"{source}/pos_transactions.parquet").where(condition).write.parquet(f"{target}/pos_transactions.parquet")
    spark.read.parquet(f"{source}/product_dim.parquet").write.parquet(f"{target}/product_dim.parquet")
    return str(target)


def test_new_products_are_forecast_better_than_zero(spark, sf001, tmp_path):
    pairs = outlook.cold_start_forecast(spark, sf001).toPandas()
    assert not pairs.duplicated(["fold", "semana", "pdv", "produto"]).any() and (pairs["yhat"] >= 0).all()
    assert (pairs["y"] - pairs["yhat"]).abs().sum() < 0.85 * pairs["y"].abs().sum()
    # Doubled sales after the first fold's origin (ISO week 16 is index 16) change none of its forecasts.
    raw = spark.read.parquet(f"{sf001}/pos_transactions.parquet")
    later = F.when(F.col("transaction_date") >= "2022-05-09", F.col("quantity") * 2).otherwise(F.col("quantity"))
    raw.withColumn("quantity", later).write.parquet(f"{tmp_path}/pos_transactions.parquet")
    spark.read.parquet(f"{sf001}/product_dim.parquet").write.parquet(f"{tmp_path}/product_dim.parquet")
    again = outlook.cold_start_forecast(spark, str(tmp_path)).toPandas()
    first = [p[p["fold"] == 1].set_index(["semana", "pdv", "produto"])["yhat"].sort_index() for p in (pairs, again)]
    assert len(first[0]) > 20 and first[0].equals(first[1])


def test_ranges_hold_four_sales_of_five(spark, sf001, january):
    found = outlook.forecast_ranges_run(spark, sf001).toPandas()
    assert found["lower"].le(found["quantidade"]).all() and found["upper"].ge(found["quantidade"]).all() and np.isfinite(found["upper"]).all()
    sold = january.merge(found, on=["pdv", "produto", "semana"])
    assert len(sold) > 1000 and 0.77 < sold["y"].between(sold["lower"], sold["upper"]).mean() < 0.83


def test_ranges_without_a_backtest(spark, sf0001, tmp_path):
    short = without(spark, sf0001, tmp_path, "transaction_date < '2022-02-01'")
    found = outlook.forecast_ranges_run(spark, short).toPandas()
    assert len(found) and found["lower"].le(found["quantidade"]).all() and found["upper"].ge(found["quantidade"]).all()


def test_levels_add_up_and_fit_at_least_as_well(spark, sf001, january):
    found = outlook.coherent_forecast_run(spark, sf001)
    by = {level: found.where(F.col("level") == level) for level in ("series", "store", "total")}
    stores = by["series"].groupBy("semana", "pdv").agg(F.sum("quantidade").alias("quantidade"))
    assert stores.exceptAll(by["store"].select("semana", "pdv", "quantidade")).count() == 0
    totals = by["store"].groupBy("semana").agg(F.sum("quantidade").alias("quantidade"))
    assert totals.exceptAll(by["total"].select("semana", "quantidade")).count() == 0 and by["store"].count() == 4 * stores.select("pdv").distinct().count()
    series = by["series"].where("semana > 1").toPandas().merge(january, on=["pdv", "produto", "semana"], how="left").fillna({"y": 0})
    separate = outlook.forecast_ranges_run(spark, sf001).toPandas().merge(series, on=["pdv", "produto", "semana"], suffixes=("_alone", ""))
    assert found.where("quantidade < 0").count() == 0 and len(separate) == len(series)
    assert (series["y"] - series["quantidade"]).abs().sum() < (separate["y"] - separate["quantidade_alone"]).abs().sum()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_seasonal_curves_equal_a_direct_solve(spark, data_root, folder):
    found = outlook.seasonal_forecast_run(spark, f"{data_root}/{folder}").toPandas()
    db = duck(f"{data_root}/{folder}")
    rows = db.execute("""
        SELECT internal_store_id AS pdv, internal_product_id AS produto, isoyear(transaction_date) AS y, weekofyear(transaction_date) AS w, coalesce(sum(quantity), 0) AS q
        FROM pos_transactions WHERE year(transaction_date) = 2022 AND internal_store_id IS NOT NULL AND internal_product_id IS NOT NULL GROUP BY ALL""").df()
    category = db.execute("SELECT internal_product_id AS produto, min(category) AS category FROM product_dim GROUP BY ALL").df()
    rows = rows.merge(category, on="produto", how="left").fillna({"category": "?"})
    rows["m"] = rows.groupby(["pdv", "produto"])["q"].transform("mean")
    waves = lambda w: np.stack([np.ones(len(w)), np.sin(2 * np.pi * w / 52), np.cos(2 * np.pi * w / 52)], axis=1)
    ahead, expected = np.array([52, 1, 2, 3]), {}
    for _, group in rows.groupby("category"):
        b = np.array([1.0, 0, 0])
        if group.loc[group["m"] != 0, "w"].nunique() >= 16:
            b = np.linalg.lstsq(waves(group["w"].to_numpy()) * group["m"].to_numpy()[:, None], group["q"].to_numpy(), rcond=None)[0]
        for pdv, produto, m in group[["pdv", "produto", "m"]].drop_duplicates().itertuples(index=False):
            expected |= {(step, pdv, produto): m * s for step, s in enumerate(waves(ahead) @ b, start=1)}
    got = {(r.semana, r.pdv, r.produto): r.q_hat for r in found.itertuples()}
    assert len(found) == len(got) and got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-6
    assert (found["quantidade"] == np.maximum(np.rint(found["q_hat"]), 0)).all()


def test_history_gives_the_sales_known_on_a_date(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/pos_transactions.parquet")
    states = outlook.weekly_sales_history(spark, sf0001)
    for day in (dt.date(2021, 1, 1), dt.date(2022, 3, 17), dt.date(2023, 6, 1)):
        loaded = raw.where(F.to_date("loaded_at") <= F.lit(day)).select(read_transactions(spark, f"{sf0001}/pos_transactions.parquet").columns)
        assert_same_rows(history.known_on(states, day).toPandas(), weekly_sales(loaded).toPandas())


def cheapest(x):
    """The best division of a short series by trying all of them."""
    n, found = len(x), []
    penalty = 2 * np.mean((x - x.mean()) ** 2) * np.log(n)
    for k in range(n // 4 + 1):
        for inner in itertools.combinations(range(4, n - 3), k):
            ends = [0, *inner, n]
            if all(b - a >= 4 for a, b in itertools.pairwise(ends)) or k == 0:
                cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(ends)) + (k + 1) * penalty
                found.append((cost, k, ends[1:]))
    least = min(c for c, _, _ in found) + 1e-9 * (x**2).sum()
    return min((k, ends[::-1][1:], ends) for c, k, ends in found if c <= least)[2]


def test_level_shifts_equal_exhaustive_search(spark):
    rng = np.random.default_rng(5)
    series = [np.repeat(rng.integers(0, 9, 5), 4)[: rng.integers(1, 18)].astype(float) for _ in range(60)]
    series += [np.round(x + rng.normal(0, 1, len(x)), 1) for x in series] + [np.array([1.0, 2] * 8), np.zeros(12)]
    start = dt.date(2022, 1, 3)
    rows = [(i, 7, *(start + dt.timedelta(weeks=w)).isocalendar()[:2], float(q)) for i, x in enumerate(series) for w, q in enumerate(x)]
    weekly = spark.createDataFrame(pd.DataFrame(rows, columns=["pdv", "produto", "ano_iso", "semana_iso", "quantidade"]))
    found = shifts.level_shifts(weekly).toPandas().sort_values(["pdv", "stretch"])
    for i, own in found.groupby("pdv"):
        ends = cheapest(series[i])
        assert own["n_rows"].cumsum().tolist() == ends, (series[i], ends)
        assert own["last_semana_iso"].tolist() == ends and np.allclose(own["level"], [series[i][a:b].mean() for a, b in itertools.pairwise([0, *ends])])
