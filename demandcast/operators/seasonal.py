"""Seasonal regression: one yearly sales curve per product category.

A series is expected to sell its mean times the curve ``s(w) = b0 + b1 sin(2 pi w / 52) +
b2 cos(2 pi w / 52)`` of its category in ISO week ``w``.  The least-squares coefficients follow from
sums of products over the rows, so a category of any size needs one pass of partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.numeric import to_units
from demandcast.operators.weekly import SERIES_KEYS

MIN_WEEKS = 16


def waves(week: Column) -> list[Column]:
    """The three terms of the yearly curve."""
    angle = week * (2 * pi / 52)
    return [F.lit(1.0), F.sin(angle), F.cos(angle)]


def solved(a: dict[tuple[int, int], Column], b: list[Column]) -> list[Column]:
    """The solution of three linear equations with symmetric coefficients ``a``, by Cramer's rule."""
    at = lambda i, j: a[min(i, j), max(i, j)]
    minor = lambda i, j, k, m: at(i, k) * at(j, m) - at(i, m) * at(j, k)
    inverse = {(0, 0): minor(1, 2, 1, 2), (0, 1): -minor(1, 2, 0, 2), (0, 2): minor(1, 2, 0, 1),
               (1, 1): minor(0, 2, 0, 2), (1, 2): -minor(0, 2, 0, 1), (2, 2): minor(0, 1, 0, 1)}
    size = sum(at(0, k) * inverse[0, k] for k in range(3))
    return [sum(inverse[min(i, k), max(i, k)] * b[k] for k in range(3)) / size for i in range(3)]


def curves(rows: DataFrame) -> DataFrame:
    """``(category, b)``: the curve of each category over ``rows`` (category, semana_iso, quantidade, mean).

    A category whose rows with a mean other than 0 cover fewer than ``MIN_WEEKS`` weeks gets the flat curve 1.
    """
    terms = waves(F.col("semana_iso"))
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    mean = F.col("mean")
    # One row per category and week, so the curve is fitted on at most 53 rows of sums.
    sums = rows.groupBy("category", "semana_iso").agg(F.sum(mean * mean).alias("mm"), F.sum(mean * F.col("quantidade")).alias("mq"))
    fitted = sums.groupBy("category").agg(
        F.count(F.when(F.col("mm") > 0, 1)).alias("n"), *(F.sum(F.col("mm") * terms[i] * terms[j]).alias(f"a{i}{j}") for i, j in pairs),
        *(F.sum(F.col("mq") * terms[i]).alias(f"b{i}") for i in range(3)))
    found = solved({(i, j): F.col(f"a{i}{j}") for i, j in pairs}, [F.col(f"b{i}") for i in range(3)])
    flat = F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0))
    return fitted.select("category", F.when(F.col("n") >= MIN_WEEKS, F.array(*found)).otherwise(flat).alias("b"))


def forecast(weekly: DataFrame, categories: DataFrame, weeks: Sequence[tuple[int, int, int]]) -> DataFrame:
    """``(semana, pdv, produto, q_hat, quantidade)`` of every series for ``weeks`` (ISO year, ISO week, step).

    ``categories`` has one row (produto, category) per product; products without one form a group.
    """
    means = weekly.groupBy(*SERIES_KEYS).agg(F.avg("quantidade").alias("mean")).join(categories, "produto", "left")
    found = curves(weekly.join(means, SERIES_KEYS))
    steps = F.array(*(F.struct(F.lit(step).alias("semana"), F.lit(week).alias("week")) for _, week, step in weeks))
    # One curve per category; categories are compared with null equal to null.
    curved = means.join(found.withColumnRenamed("category", "own"), F.col("category").eqNullSafe(F.col("own"))).select(*SERIES_KEYS, "mean", "b", F.explode(steps).alias("s"))
    height = sum(F.get("b", F.lit(i)) * term for i, term in enumerate(waves(F.col("s.week"))))
    return curved.select("s.semana", *SERIES_KEYS, (F.col("mean") * height).alias("q_hat")).withColumn("quantidade", to_units(F.col("q_hat")))
