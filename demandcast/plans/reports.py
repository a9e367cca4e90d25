"""Descriptive jobs over the 2022 weekly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import folds, reports, shifts, silences
from demandcast.plans.forecast import history, pos_transactions
from demandcast.tables import read_table


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, span, volume and negative weeks of every series."""
    weekly = history(spark, data_dir)
    return reports.series_profile(weekly, folds.observed_weeks(weekly))


def series_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of series per number of observed weeks."""
    return reports.series_length_histogram(history(spark, data_dir))


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty series with the largest 2022 quantity."""
    return reports.top_series(history(spark, data_dir), 20)


def store_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals per store."""
    return reports.store_weekly_totals(history(spark, data_dir))


def total_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units, revenue and active series per ISO week."""
    return reports.total_weekly_sales(history(spark, data_dir))


def category_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales per product category."""
    return reports.category_weekly_sales(history(spark, data_dir), read_table(spark, data_dir, "product_dim"))


def weekly_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average net price per unit of each product and week."""
    return reports.weekly_unit_price(history(spark, data_dir))


def weekly_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly quantity per category."""
    return reports.weekly_quantity_quantiles(history(spark, data_dir), read_table(spark, data_dir, "product_dim"))


def distinct_series_per_week_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of active series per ISO week."""
    return reports.distinct_series_per_week(pos_transactions(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of steady sales of every series; a level shift lies between two of them."""
    return shifts.level_shifts(history(spark, data_dir))


def silent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time a product stopped selling in a store for four weeks, and when it sold again."""
    return silences.due_alerts(silences.series_silences(pos_transactions(spark, data_dir)))
