"""Weekly sales: transactions summed per store, product and ISO week.

The sum is a plain ``groupBy``; Spark aggregates partially on every task
before the shuffle, so a store that holds a large share of the rows sends at
most one row per (product, week) per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import in_calendar_year, iso_week, iso_year
from demandcast.functions.numeric import sum_or_zero

SERIES_KEYS = ["pdv", "produto"]
WEEK_KEYS = ["ano_iso", "semana_iso"]
WEEKLY_KEYS = SERIES_KEYS + WEEK_KEYS
WEEKLY_COLUMNS = WEEKLY_KEYS + ["quantidade", "faturamento"]


def dated_sales(transactions: DataFrame, year: int | None = 2022) -> DataFrame:
    """The rows that count as sales: a date in the calendar ``year`` (when given), a store and a product."""
    rows = transactions.where(F.col("transaction_date").isNotNull()
                              & F.col("internal_store_id").isNotNull()
                              & F.col("internal_product_id").isNotNull())
    return rows if year is None else rows.where(in_calendar_year(F.col("transaction_date"), year))


def weekly_sales(transactions: DataFrame, year: int | None = 2022,
                 extra_keys: Sequence[Column] = ()) -> DataFrame:
    """Sum transactions into ``(pdv, produto, ano_iso, semana_iso, quantidade, faturamento)``.

    ``transactions`` has the five canonical columns.  Rows outside the calendar
    ``year`` (when given), or with a null date, store or product, are left out.
    Negative, zero and fractional quantities and repeated rows count as they are;
    a sum over only null values is 0.  ``extra_keys`` are grouped on too and then
    dropped; they must not split a week (a stream adds its event-time window).
    """
    keyed = dated_sales(transactions, year).select(
        F.col("internal_store_id").alias("pdv"),
        F.col("internal_product_id").alias("produto"),
        iso_year(F.col("transaction_date")).alias("ano_iso"),
        iso_week(F.col("transaction_date")).alias("semana_iso"),
        "quantity", "net_value", *[k.alias(f"_k{i}") for i, k in enumerate(extra_keys)])
    extra = [f"_k{i}" for i in range(len(extra_keys))]
    return keyed.groupBy(*WEEKLY_KEYS, *extra).agg(
        sum_or_zero(F.col("quantity")).alias("quantidade"),
        sum_or_zero(F.col("net_value")).alias("faturamento")).drop(*extra)


def merge_weekly(*tables: DataFrame) -> DataFrame:
    """Merge weekly tables (for example weekly reports sent in many loads).

    Keys shared by several rows or tables are summed; rows with a null store
    or product are left out; every ISO week is kept.  The result does not
    depend on how the rows were split into loads or in which order they came.
    """
    if not tables:
        raise ValueError("no weekly table to merge")
    stacked = tables[0].select(*WEEKLY_COLUMNS)
    for table in tables[1:]:
        stacked = stacked.unionByName(table.select(*WEEKLY_COLUMNS))
    stacked = stacked.where(F.col("pdv").isNotNull() & F.col("produto").isNotNull())
    return stacked.groupBy(*WEEKLY_KEYS).agg(
        sum_or_zero(F.col("quantidade")).alias("quantidade"),
        sum_or_zero(F.col("faturamento")).alias("faturamento"))


def save_bucketed(weekly: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Write the weekly table bucketed and sorted by series, registered as ``table`` at ``path``.

    Jobs that group or join the table by store and product (levels, forecasts,
    backtests) then read co-located buckets and skip that shuffle.  With a
    shared metastore the table outlives the session; ``path`` holds the data.
    """
    from demandcast.sources.outputs import check_replaceable

    check_replaceable(weekly.sparkSession, path)
    (weekly.select(*WEEKLY_COLUMNS).write.mode("overwrite").bucketBy(buckets, *SERIES_KEYS)
     .sortBy(*WEEKLY_KEYS).option("path", path).saveAsTable(table))
    return weekly.sparkSession.table(table)
