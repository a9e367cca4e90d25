"""Checks that a table can serve as the unique side of a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring on two or more rows, with ``copies``; nulls compare equal."""
    return frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def require_unique(frame: DataFrame, keys: Sequence[str], name: str = "table") -> DataFrame:
    """Fail when a key repeats, so ``frame`` can serve as a one-to-one join side; returns it unchanged."""
    repeated = duplicate_keys(frame, keys).limit(1).collect()
    if repeated:
        shown = ", ".join(f"{k}={repeated[0][k]}" for k in keys)
        raise ValueError(f"{name} repeats the key ({shown}) {repeated[0]['copies']} times")
    return frame
