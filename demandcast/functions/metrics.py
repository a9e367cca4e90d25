"""Forecast error metrics as aggregate Columns.

All four take the actual ``y`` and the forecast ``f`` as Columns and are used
inside ``groupBy(...).agg(...)``, so they aggregate partially on each task.

* ``mae`` - mean absolute error.
* ``rmse`` - root mean squared error.
* ``mape`` - mean of ``|f - y| / (y + eps)`` over pairs with ``y > 0``; null when there are none.
* ``wmape`` - total absolute error over total absolute actuals plus ``eps``.
  All-zero actuals give ``total error / eps``, not null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-8


def mae(y: Column, f: Column) -> Column:
    return F.avg(F.abs(y - f))


def rmse(y: Column, f: Column) -> Column:
    return F.sqrt(F.avg((y - f) * (y - f)))


def mape(y: Column, f: Column, eps: float = EPS) -> Column:
    return F.avg(F.when(y > 0, F.abs((f - y) / (y + F.lit(eps)))))


def wmape(y: Column, f: Column, eps: float = EPS) -> Column:
    return F.sum(F.abs(y - f)) / (F.sum(F.abs(y)) + F.lit(eps))


def metric_columns(y: Column, f: Column) -> list[Column]:
    """The four metrics and the pair count, in report order."""
    y = y.cast("double")
    f = f.cast("double")
    return [wmape(y, f).alias("wmape"), mape(y, f).alias("mape"), mae(y, f).alias("mae"),
            rmse(y, f).alias("rmse"), F.count(F.lit(1)).alias("n_rows")]


METRIC_NAMES = ["wmape", "mape", "mae", "rmse"]
