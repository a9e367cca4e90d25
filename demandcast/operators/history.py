"""Weekly sales as they were known on any date.

Rows arrive late and are sent again, so a week's sum keeps changing after the week is over.  The
history table holds every state of every weekly row with the dates between which it was the latest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import iso_week, iso_year
from demandcast.functions.numeric import sum_or_zero
from demandcast.operators.weekly import WEEKLY_COLUMNS, WEEKLY_KEYS, dated_sales


def sales_history(transactions: DataFrame, year: int | None = 2022) -> DataFrame:
    """One row per weekly key and date on which some of its rows were loaded.

    ``transactions`` also has ``loaded_at``; a row counts from the date of its arrival.  ``valid_to`` is
    the first date on which the state no longer held, null for the present one.  Rows of one day are
    summed before they are put in order, so a key has at most one row per day to order.
    """
    keyed = dated_sales(transactions, year).select(
        F.col("internal_store_id").alias("pdv"), F.col("internal_product_id").alias("produto"), iso_year(F.col("transaction_date")).alias("ano_iso"),
        iso_week(F.col("transaction_date")).alias("semana_iso"), F.to_date("loaded_at").alias("valid_from"), "quantity", "net_value")
    daily = keyed.groupBy(*WEEKLY_KEYS, "valid_from").agg(sum_or_zero(F.col("quantity")).alias("quantidade"), sum_or_zero(F.col("net_value")).alias("faturamento"))
    in_order = Window.partitionBy(*WEEKLY_KEYS).orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(*WEEKLY_KEYS, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
                        *(F.sum(c).over(so_far).alias(c) for c in ("quantidade", "faturamento")))


def known_on(history: DataFrame, date: dt.date) -> DataFrame:
    """The weekly sales table as it was at the end of ``date``."""
    day = F.lit(date)
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(*WEEKLY_COLUMNS)
