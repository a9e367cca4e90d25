"""Data-quality jobs over the raw transaction feed and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import quality
from demandcast.operators.ingest import classify_feeds, kept_rows
from demandcast.operators.weekly import merge_weekly, weekly_sales
from demandcast.plans.forecast import pos_transactions
from demandcast.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_transactions")


def transactions_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of dirt in the transaction feed."""
    return quality.quality_report(_raw(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows occurring more than once, with their copies."""
    return quality.duplicate_rows(_raw(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling stores and products missing from their dimensions."""
    return quality.orphan_keys(_raw(spark, data_dir), read_table(spark, data_dir, "pdv_dim"),
                               read_table(spark, data_dir, "product_dim"))


def dim_store_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores registered more than once, with their number of versions."""
    return quality.dimension_conflicts(read_table(spark, data_dir, "pdv_dim"))


def late_arrivals_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sales week arriving more than seven days after the sale."""
    return quality.late_arrivals(_raw(spark, data_dir))


def returns_by_store_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units per store and ISO week of 2022."""
    return quality.returns_by_store_week(pos_transactions(spark, data_dir))


def sales_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stores' weekly reports beside the transactions of both feeds, with their difference."""
    kept = kept_rows(classify_feeds(_raw(spark, data_dir), read_table(spark, data_dir, "txn_text_feed")))
    return quality.reconciled(weekly_sales(kept, year=None), merge_weekly(read_table(spark, data_dir, "weekly_loads")))
