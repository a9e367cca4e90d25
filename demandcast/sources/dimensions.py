"""Store and product dimensions, read with the requested columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

STORE_COLUMNS = ["pdv", "premise", "categoria_pdv", "zipcode"]
PRODUCT_COLUMNS = ["internal_product_id", "category", "description", "attr1", "attr2", "attr3", "attr4"]


def store_dimension(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The requested store columns that exist (defaults when none are requested); rows unchanged."""
    wanted = list(columns) if columns else STORE_COLUMNS
    return frame.select(*[c for c in wanted if c in frame.columns])


def product_dimension(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The default product columns that exist, or exactly the requested ones (an absent one is an error)."""
    if columns is None:
        return frame.select(*[c for c in PRODUCT_COLUMNS if c in frame.columns])
    absent = [c for c in columns if c not in frame.columns]
    if absent:
        raise ValueError(f"product dimension lacks column(s): {', '.join(absent)}")
    return frame.select(*columns)


def read_store_dimension(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    return store_dimension(spark.read.parquet(path), columns)


def read_product_dimension(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    return product_dimension(spark.read.parquet(path), columns)
