"""Forecasts for products that are new in a store, from comparable series.

The flat models know nothing of a series without history and say 0.  Here such a series gets
the median of what comparable series sell in a week.  Comparable means, from near to far: the
same product in stores with a similar range, the same product anywhere, the same category in
similar stores, the category anywhere, everything.  The nearest group with enough series counts.

Stores are alike when they sell the same products above or below the usual level.  Each store's
deviations are projected on a few random directions, and the signs of the projections name its
group, so similar stores meet without comparing all pairs.  Projections and medians are sums and
counts that combine on every task, however large a store or product is.  The deviations are
whole numbers, so a group never depends on the order of a sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.numeric import to_units
from demandcast.operators.weekly import SERIES_KEYS

DIRECTIONS = 3
MIN_SERIES = 10
MILLION = 1_000_000


def usual_week(quantities: Column) -> Column:
    """The lower median of an array of weekly quantities, in units."""
    return to_units(F.get(F.sort_array(quantities), F.floor((F.size(quantities) - 1) / 2).cast("int")))


def store_groups(known: DataFrame, directions: int = DIRECTIONS) -> DataFrame:
    """``(fold, pdv, stores)``: the group of each store by what it sells more or less of than others."""
    height = F.rint(F.log1p("units") * MILLION).cast("long")
    heights = known.select("fold", *SERIES_KEYS, height.alias("height"))
    usual = heights.groupBy("fold", "produto").agg(F.rint(F.avg("height")).cast("long").alias("usual"))
    above = heights.join(usual, ["fold", "produto"]).select("fold", "pdv", "produto", (F.col("height") - F.col("usual")).alias("above"))
    side = lambda d: F.when(F.getbit(F.xxhash64("produto"), F.lit(d)) == 1, F.col("above")).otherwise(-F.col("above"))
    signs = [F.when(F.sum(side(d)) > 0, "+").otherwise("-") for d in range(directions)]
    return above.groupBy("fold", "pdv").agg(F.concat(*signs).alias("stores"))


def comparable() -> Column:
    """The groups of a series from near to far, as text; those with an unknown part are left out."""
    product, category = F.concat(F.lit("product "), F.col("produto").cast("string")), F.concat(F.lit("category "), F.col("category"))
    alike = F.concat(F.lit(" in stores "), F.col("stores"))
    return F.filter(F.array(F.concat(product, alike), product, F.concat(category, alike), category, F.lit("all")), lambda g: g.isNotNull())


def estimates(known: DataFrame, new: DataFrame, categories: DataFrame, min_series: int = MIN_SERIES) -> DataFrame:
    """``(fold, pdv, produto, yhat)`` for every distinct series in ``new`` (fold, pdv, produto).

    ``known`` (fold, pdv, produto, units) holds the series with history; folds never mix.
    ``categories`` has one row (produto, category) per product.  Without enough known series ``yhat`` is 0.
    """
    groups = store_groups(known)
    placed = lambda rows: rows.join(groups, ["fold", "pdv"], "left").join(categories, "produto", "left")
    # The median counts equal values on each task, so a group of all series is no burden.
    usual = placed(known).select("fold", "units", F.explode(comparable()).alias("like")).groupBy("fold", "like").agg(
        F.median("units").alias("usual"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_series)
    wanted = placed(new.select("fold", *SERIES_KEYS).distinct()).select("fold", *SERIES_KEYS, F.posexplode(comparable()).alias("far", "like"))
    nearest = wanted.join(usual, ["fold", "like"], "left").groupBy("fold", *SERIES_KEYS).agg(
        F.min_by("usual", F.when(F.col("usual").isNotNull(), F.col("far"))).alias("usual"))
    return nearest.select("fold", *SERIES_KEYS, F.coalesce(to_units(F.col("usual")), F.lit(0).cast("long")).alias("yhat"))


def cold_start_pairs(series: DataFrame, categories: DataFrame) -> DataFrame:
    """``(fold, semana, pdv, produto, y, yhat)``: every tested week of series without training rows.

    ``series`` comes from ``operators.backtest.fold_series``; only training rows of a fold reach its forecasts.
    """
    known = series.where(F.size("train") > 0).select("fold", *SERIES_KEYS, usual_week(F.col("train")).alias("units"))
    cold = series.where((F.size("train") == 0) & (F.size("test") > 0))
    weeks = cold.select("fold", *SERIES_KEYS, "origin_idx", F.explode("test").alias("t"))
    return weeks.join(estimates(known, cold, categories), ["fold", *SERIES_KEYS]).select(
        "fold", (F.col("t.idx") - F.col("origin_idx")).cast("int").alias("semana"), *SERIES_KEYS, F.col("t.q").cast("double").alias("y"), "yhat")
