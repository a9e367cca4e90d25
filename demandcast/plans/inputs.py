"""Input jobs: file catalog, input resolution, dimensions and weekly loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import quality
from demandcast.operators.weekly import merge_weekly
from demandcast.session import work_dir
from demandcast.sources import dimensions
from demandcast.sources.catalog import classify, resolve
from demandcast.sources.outputs import check_replaceable
from demandcast.tables import read_table


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every Parquet file listed in the landing-folder manifest."""
    return classify(read_table(spark, data_dir, "file_manifest"))


def resolve_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recognised file with its kind and the transaction columns it lacks."""
    listing = read_table(spark, data_dir, "file_manifest")
    return resolve(classify(listing), listing)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store dimension with its default columns that exist, rows unchanged."""
    return dimensions.store_dimension(read_table(spark, data_dir, "pdv_dim"))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension with its default columns that exist, rows unchanged."""
    return dimensions.product_dimension(read_table(spark, data_dir, "product_dim"))


def weekly_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the weekly reports of every load into one weekly table, written as Parquet."""
    merged = merge_weekly(read_table(spark, data_dir, "weekly_loads"))
    out_path = out_path or f"{work_dir(spark, 'weekly_merge')}/weekly"
    check_replaceable(spark, out_path)
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def weekly_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-product-week keys repeated within one load."""
    return quality.key_duplicates(read_table(spark, data_dir, "weekly_loads"))
