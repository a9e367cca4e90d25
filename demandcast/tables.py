"""Reading the named tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Jobs receive the folder and read the tables they need;
column pruning and filters are left to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
