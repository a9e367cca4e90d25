"""Forecasts of series, stores and the total that add up.

Separate forecasts of the levels contradict each other: a series sells in few weeks, so the
forecasts of its selling weeks add up to far more than its store sells.  Here a series counts with
what it sells in an average week.  Then every level is moved, as little as possible, to the sum that
the level above gives: the least sum of squares, each weighted by one over its usual squared error,
so uncertain forecasts give way first.  Whole units are dealt out by largest remainder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.numeric import to_units
from demandcast.operators.folds import observed_weeks
from demandcast.operators.models import DEFAULT_ALPHA, ewma, ewma_path, quantities, series_history
from demandcast.operators.weekly import SERIES_KEYS, WEEK_KEYS

RECENT_WEEKS = 13


def node_levels(weekly: DataFrame, keys: list[str], alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """EWMA ``level`` of the weekly sums of each node, and its usual squared ``error`` one week ahead."""
    sums = weekly.groupBy(*keys, *WEEK_KEYS).agg(F.sum("quantidade").alias("quantidade"))
    paths = series_history(sums, keys=keys).select(*keys, quantities(F.col("h")).alias("xs")).withColumn("path", ewma_path(F.col("xs"), alpha))
    wrong = F.zip_with(F.slice("xs", 2, F.size("xs")), F.slice("path", 1, F.size("path") - 1), lambda x, level: (x - level) * (x - level))
    return paths.select(*keys, F.get("path", F.size("path") - 1).alias("level"),
                        F.when(F.size("xs") > 1, F.aggregate(wrong, F.lit(0.0), lambda a, e: a + e) / (F.size("xs") - 1)).otherwise(0.0).alias("error"))


def series_levels(weekly: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """What each series sells in an average week, weeks without a sale included, and a squared ``error``.

    The level of its selling weeks is weighted by their share of the recent weeks.
    """
    axis = observed_weeks(weekly)
    # The axis has one row per ISO week.
    rows = weekly.join(F.broadcast(axis), WEEK_KEYS)
    last, recent = F.col("last"), F.least(F.lit(RECENT_WEEKS), F.col("last") + 1)
    series = rows.groupBy(*SERIES_KEYS).agg(F.array_sort(F.collect_list(F.struct("idx", F.col("quantidade").alias("q")))).alias("h")) \
        .withColumn("last", axis.agg(F.max("idx")).scalar())
    share = F.size(F.filter("h", lambda e: e["idx"] > last - recent)) / recent
    level = F.greatest(ewma(quantities(F.col("h")), alpha), F.lit(0.0))
    return series.select(*SERIES_KEYS, level.alias("selling"), share.alias("share")).select(
        *SERIES_KEYS, (F.col("selling") * F.col("share")).alias("level"), (F.col("selling") * F.col("selling") * F.col("share")).alias("error"))


def shared_out(nodes: DataFrame, above: DataFrame, keys: list[str]) -> DataFrame:
    """``nodes`` (keys, level, error) with whole ``units`` that add up to those of the node ``above`` them.

    ``above`` has ``units`` for each value of ``keys`` (no keys: one row).  No node gets less than 0.
    """
    group = Window.partitionBy(*keys)
    placed = nodes.join(above.withColumnRenamed("units", "whole"), keys) if keys else nodes.withColumn("whole", above.select("units").scalar())
    total = lambda c: F.sum(c).over(group)
    missing = F.col("whole") - total("level")
    moved = F.greatest(F.col("level") + F.when(total("error") > 0, missing * F.col("error") / total("error")).otherwise(0.0), F.lit(0.0))
    fitted = placed.withColumn("moved", moved)
    # After negatives became 0 the sum is off again; what is left is put right in proportion.
    part = F.when(total("moved") > 0, F.col("moved") / total("moved")).otherwise(1 / F.count(F.lit(1)).over(group))
    exact = fitted.withColumn("exact", part * F.col("whole")).withColumn("units", F.floor("exact"))
    rest = F.row_number().over(group.orderBy(F.desc(F.col("exact") - F.col("units")), *[c for c in SERIES_KEYS if c in nodes.columns]))
    return exact.withColumn("more", rest <= F.col("whole") - total("units")).select(
        *nodes.columns, (F.col("units") + F.col("more").cast("long")).alias("units"))


def coherent_levels(weekly: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """``(level, pdv, produto, quantidade)``: whole units a week of every series, store and the total.

    The total keeps its own forecast.  Ordering the stores of the total in one task is no burden, as
    there is one row per store; the series are ordered within their stores.
    """
    total = node_levels(weekly.withColumn("all", F.lit(0)), ["all"], alpha).select(to_units(F.col("level")).alias("units"))
    stores = shared_out(node_levels(weekly, ["pdv"], alpha), total, [])
    series = shared_out(series_levels(weekly, alpha), stores.select("pdv", "units"), ["pdv"])
    none = F.lit(None).cast("long")
    return series.select(F.lit("series").alias("level"), *SERIES_KEYS, F.col("units").alias("quantidade")).unionByName(
        stores.select(F.lit("store").alias("level"), "pdv", none.alias("produto"), F.col("units").alias("quantidade"))).unionByName(
        total.select(F.lit("total").alias("level"), none.alias("pdv"), none.alias("produto"), F.col("units").alias("quantidade")))
