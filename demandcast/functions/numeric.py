"""Numeric expressions: forecast rounding and safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_units(level: Column) -> Column:
    """A forecast level in whole units: round half to even, then clip below at 0.

    2.5 gives 2, 3.5 gives 4 and -0.5 gives 0.  There is no upper cap.
    """
    return F.greatest(F.rint(level).cast("long"), F.lit(0).cast("long"))


def nan_to_null(value: Column) -> Column:
    """NaN becomes null, so sums skip it the way they skip missing values."""
    return F.when(~F.isnan(value), value)


def sum_or_zero(value: Column) -> Column:
    """Sum of the non-null values; 0 when every value is null."""
    return F.coalesce(F.sum(nan_to_null(value)), F.lit(0.0))
