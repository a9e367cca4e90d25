"""Ranges around the forecast, learned from the errors of the backtest.

A sale is compared with the level forecast for it as a ratio.  Series are put into classes by
the size of their level, and each class has its own spread: the quantiles of the ratios in the
backtest, estimated with mergeable sketches.  The range of a forecast is its level times the
quantiles of its class.  Levels are not rounded for this, so that the share of sales within the
range can be met although most weeks sell only a few units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.numeric import to_units
from demandcast.operators.models import Model
from demandcast.operators.weekly import SERIES_KEYS

SHARE = 0.8
CLASSES = 17
MIN_SALES = 100
LEAST_LEVEL = 0.5
#: Ratios that bound the range when the backtest has no sales to learn from.
UNKNOWN = (0.25, 4.0)


def size_class(level: Column) -> Column:
    """Two classes for each doubling of the level; the last is open."""
    return F.least(F.floor(2 * F.log2(F.greatest(level, F.lit(0.0)) + 1)), F.lit(CLASSES - 1)).cast("int")


def scale(level: Column) -> Column:
    return F.greatest(level, F.lit(LEAST_LEVEL))


def error_ratios(series: DataFrame, model: Model, share: float = SHARE) -> DataFrame:
    """``(size_class, low, high)``: the ratios of sale to level that hold the middle ``share`` of each class.

    ``series`` comes from ``operators.backtest.fold_series``.  The row with a null class is over all
    series; it serves classes of fewer than ``MIN_SALES`` sales.
    """
    tested = series.where((F.size("train") > 0) & (F.size("test") > 0)).select(model.level(F.col("train")).alias("level"), F.explode("test").alias("t"))
    ratios = tested.select(size_class(F.col("level")).alias("size_class"), (F.col("t.q") / scale(F.col("level"))).alias("ratio"))
    tail = (1 - share) / 2
    spread = ratios.rollup("size_class").agg(F.percentile_approx("ratio", [tail, 1 - tail], 10_000).alias("r"), F.count(F.lit(1)).alias("n"))
    return spread.where(F.col("size_class").isNull() | (F.col("n") >= MIN_SALES)).select("size_class", F.col("r")[0].alias("low"), F.col("r")[1].alias("high"))


def with_ranges(levels: DataFrame, ratios: DataFrame, n_steps: int) -> DataFrame:
    """``(semana, pdv, produto, quantidade, lower, upper)`` from ``levels`` (pdv, produto, q_hat).

    The range always holds the forecast itself.
    """
    level, units = F.col("q_hat"), to_units(F.col("q_hat"))
    overall = ratios.where("size_class IS NULL")
    bound = lambda name, unknown: F.coalesce(F.col(name), overall.select(name).scalar(), F.lit(unknown)) * scale(level)
    # One row per size class.
    placed = levels.withColumn("size_class", size_class(level)).join(F.broadcast(ratios.where("size_class IS NOT NULL")), "size_class", "left")
    return placed.select(F.explode(F.sequence(F.lit(1), F.lit(n_steps))).alias("semana"), *SERIES_KEYS, units.alias("quantidade"),
                         F.least(bound("low", UNKNOWN[0]), units.cast("double")).alias("lower"),
                         F.greatest(bound("high", UNKNOWN[1]), units.cast("double")).alias("upper"))
