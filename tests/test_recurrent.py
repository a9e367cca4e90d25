"""The recurrent network: its gradient, sums over tasks, and a pattern that means can't follow."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.operators import recurrent


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    weights, x = rng.normal(0, 0.5, recurrent.N_WEIGHTS), rng.normal(0, 1, (5, recurrent.STEPS))
    y, size = rng.normal(0, 1, 5), rng.uniform(1, 9, 5)
    _, slope = recurrent.gradient(weights, x, y, size)
    for i, step in enumerate(np.eye(len(weights)) * 1e-6):
        up, down = (recurrent.gradient(weights + s, x, y, size)[0] for s in (step, -step))
        assert slope[i] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-5)


def test_examples_and_sums_do_not_depend_on_the_tasks(spark):
    series = spark.createDataFrame([([float(q) for q in range(10)],), ([4.0, 2.0],), ([3.0],), ([],)], "xs array<double>")
    rows = recurrent.examples(series)
    found = sorted((r.mean, r.y, [round(v, 6) for v in r.x]) for r in rows.collect())
    assert len(found) == 10
    assert (4.0, -0.5, [0.0] * 8) in found
    assert found[-1][0] == 4.5 and found[-1][1] == 1.0 and found[-1][2][0] == round(1 / 4.5 - 1, 6)
    weights = np.random.default_rng(2).normal(0, 0.5, recurrent.N_WEIGHTS)
    one, many = (recurrent.summed_gradient(rows.repartition(n), weights) for n in (1, 6))
    assert np.allclose(one, many) and one[-1] == pytest.approx(sum(f[0] for f in found))


def test_examples_of_many_series_take_four_bytes_a_number(spark):
    n = recurrent.SERIES_AT_ONCE + 5
    series = spark.createDataFrame([([float(k), 3.0 * k],) for k in range(1, n + 1)], "xs array<double>").coalesce(1)
    rows = recurrent.examples(series)
    assert rows.dtypes == [("x", "array<float>"), ("mean", "float"), ("y", "float")]
    assert sorted((r.mean, r.y) for r in rows.collect()) == [(float(k), 2.0) for k in range(1, n + 1)]


def test_it_learns_what_means_cannot(spark):
    # Made-up series that sell 10 and 30 in turn: the next week is what the last one was not.
    series = spark.createDataFrame([([10.0 * k, 30.0 * k] * 8 + [10.0 * k] * (k % 2),) for k in range(1, 9)], "xs array<double>")
    net = recurrent.fit(series)
    for values, level in series.select("xs", net.level(F.col("xs"))).collect():
        wanted = 40 * values[0] / 10 - values[-1]
        assert abs(level - wanted) < 0.25 * wanted + 2


def test_without_examples_it_forecasts_the_mean(spark):
    series = spark.createDataFrame([([6.0],)], "xs array<double>")
    assert series.select(recurrent.fit(series, passes=2).level(F.col("xs"))).first()[0] == 6.0
