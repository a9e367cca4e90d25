"""Descriptive reports on the weekly sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import iso_week, iso_year
from demandcast.operators.weekly import SERIES_KEYS, WEEK_KEYS, dated_sales

QUANTILES = (0.5, 0.9, 0.99)


def product_categories(products: DataFrame) -> DataFrame:
    """One category per product (repeated dimension rows are identical)."""
    return products.groupBy(F.col("internal_product_id").alias("produto")).agg(
        F.min("category").alias("category"))


def with_category(frame: DataFrame, products: DataFrame) -> DataFrame:
    """Rows labelled with their product's category (null when unknown).

    The category table has one row per product; adaptive execution broadcasts it when its
    measured size allows, and splits the partitions of frequent products otherwise.
    """
    return frame.join(product_categories(products), ["produto"], "left")


def series_profile(weekly: DataFrame, axis: DataFrame) -> DataFrame:
    """Length, index span, gaps, volume and negative weeks of every series."""
    indexed = weekly.join(F.broadcast(axis), WEEK_KEYS)
    per = indexed.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_weeks"), F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"),
        F.sum("quantidade").alias("total"),
        F.sum(F.when(F.col("quantidade") < 0, 1).otherwise(0)).cast("long").alias("n_negative"))
    return per.select(*SERIES_KEYS, "n_weeks", "first_idx", "last_idx",
                      (F.col("last_idx") - F.col("first_idx") + 1 - F.col("n_weeks")).cast("long").alias("gaps"),
                      "total", "n_negative")


def series_length_histogram(weekly: DataFrame) -> DataFrame:
    lengths = weekly.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n_weeks"))
    return lengths.groupBy("n_weeks").agg(F.count(F.lit(1)).alias("n_series"))


def top_series(weekly: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` series with the largest total quantity (ties by store, then product)."""
    totals = weekly.groupBy(*SERIES_KEYS).agg(F.sum("quantidade").alias("total"))
    top = totals.orderBy(F.desc("total"), "pdv", "produto").limit(n)
    # At most n rows remain, so one window partition is small.
    order = Window.orderBy(F.desc("total"), "pdv", "produto")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *SERIES_KEYS, "total")


def store_weekly_totals(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("pdv", *WEEK_KEYS).agg(
        F.sum("quantidade").alias("quantidade"), F.sum("faturamento").alias("faturamento"),
        F.count(F.lit(1)).alias("n_products"))


def total_weekly_sales(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy(*WEEK_KEYS).agg(
        F.sum("quantidade").alias("quantidade"), F.sum("faturamento").alias("faturamento"),
        F.count(F.lit(1)).alias("n_series"))


def distinct_series_per_week(transactions: DataFrame, year: int = 2022, rsd: float = 0.005) -> DataFrame:
    """Approximate active series per week (HyperLogLog, relative standard deviation ``rsd``).

    Each task sends one sketch per week; the sales are never grouped by series.
    """
    date = F.col("transaction_date")
    return dated_sales(transactions, year).groupBy(
        iso_year(date).alias("ano_iso"), iso_week(date).alias("semana_iso")).agg(
        F.approx_count_distinct(F.xxhash64("internal_store_id", "internal_product_id"), rsd).alias("n_series"))


def category_weekly_sales(weekly: DataFrame, products: DataFrame) -> DataFrame:
    return with_category(weekly, products).groupBy("category", *WEEK_KEYS).agg(
        F.sum("quantidade").alias("quantidade"), F.sum("faturamento").alias("faturamento"),
        F.count(F.lit(1)).alias("n_series"))


def weekly_unit_price(weekly: DataFrame) -> DataFrame:
    per = weekly.groupBy("produto", *WEEK_KEYS).agg(
        F.sum("quantidade").alias("quantidade"), F.sum("faturamento").alias("faturamento"))
    return per.withColumn("unit_price", F.when(F.col("quantidade") > 0,
                                               F.col("faturamento") / F.col("quantidade")))


def weekly_quantity_quantiles(weekly: DataFrame, products: DataFrame,
                              quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of weekly series quantity per category (rank error below n / accuracy)."""
    grouped = with_category(weekly, products).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("quantidade", list(quantiles), accuracy).alias("qs"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return grouped.select("category", "n_rows", *[F.col("qs")[i].alias(n) for i, n in enumerate(names)])
