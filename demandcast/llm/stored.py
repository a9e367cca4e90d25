"""Intermediate tables on the shared folder of the cluster.

An intermediate table that several later steps read is written once as Parquet
below ``spark.checkpoint.dir``.  Reading it back cuts the lineage, so a lost
executor costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandcast.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a fresh shared folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
