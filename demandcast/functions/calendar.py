"""ISO-week calendar expressions and the forecast horizon calendar.

Sales are bucketed by the ISO 8601 week-numbering year and week of the sale
date (weeks start on Monday), while the history is chosen by *calendar* year.
So 1-2 January 2022 fall in 2021-W52 and still belong to the 2022 history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default forecast month: the first ISO weeks touching January 2023.
HORIZON_START = dt.date(2023, 1, 1)
HORIZON_END = dt.date(2023, 1, 31)
HISTORY_YEAR = 2022


def iso_year(date: Column) -> Column:
    """ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def iso_week(date: Column) -> Column:
    """ISO week (1-53) of a date."""
    return F.weekofyear(date).cast("int")


def in_calendar_year(date: Column, year: int) -> Column:
    """True for dates in the calendar year; written as a range so it reaches the Parquet scan."""
    return (date >= F.lit(dt.date(year, 1, 1))) & (date < F.lit(dt.date(year + 1, 1, 1)))


def horizon_weeks(start: dt.date = HORIZON_START, end: dt.date = HORIZON_END,
                  n_weeks: int = 4) -> list[tuple[int, int, int]]:
    """The first ``n_weeks`` distinct ISO weeks touching ``start..end``, numbered from 1.

    Pure parameter arithmetic: at most six rows for a month.
    """
    if n_weeks < 1:
        raise ValueError("n_weeks must be at least 1")
    seen: list[tuple[int, int]] = []
    day = start
    while day <= end:
        year, week, _ = day.isocalendar()
        if (year, week) not in seen:
            seen.append((year, week))
        day += dt.timedelta(days=1)
    seen.sort()
    return [(y, w, i + 1) for i, (y, w) in enumerate(seen[:n_weeks])]


def horizon_calendar(spark: SparkSession, start: dt.date = HORIZON_START,
                     end: dt.date = HORIZON_END, n_weeks: int = 4) -> DataFrame:
    """The horizon calendar as a DataFrame ``(ano_iso, semana_iso, semana)``.

    Built from a day sequence, so the calendar rules live in Spark's ISO functions.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d"))
    weeks = (days.select(iso_year(F.col("d")).alias("ano_iso"), iso_week(F.col("d")).alias("semana_iso"))
             .distinct()
             .orderBy("ano_iso", "semana_iso")
             .limit(n_weeks))
    return weeks.select(
        "ano_iso", "semana_iso",
        F.row_number().over(_single_window()).cast("int").alias("semana"))


def _single_window():
    from pyspark.sql import Window
    # The horizon has at most six rows, so one window partition is fine.
    return Window.orderBy("ano_iso", "semana_iso")
