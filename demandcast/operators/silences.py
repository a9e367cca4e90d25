"""Silences: stretches in which a product that used to sell in a store sold nothing.

A sale day is a day with a positive quantity.  A sale day with no other in the ``days`` after it
starts a silence.  The alert for it is due ``days`` later, once any row of the table is dated that late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.weekly import SERIES_KEYS

SILENT_DAYS = 28
SILENCE_VALUES = ["latest", "silences"]
SILENCE_SCHEMA = ("pdv bigint, produto bigint, latest date, "
                  "silences array<struct<last_sale: date, resumed_on: date>>")


def series_silences(transactions: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """``(pdv, produto, latest, silences)``: every series' silences and the date of its latest row.

    One aggregation, so it runs on a batch and on a stream alike; it keeps a series' distinct sale
    days, however many rows hold them.  The last sale day always counts as a silence, whose alert may
    not be due yet.  Rows without a store or product only tell how late it is.
    """
    day = F.when(F.col("quantity") > 0, F.col("transaction_date"))
    series = transactions.groupBy(F.col("internal_store_id").alias("pdv"), F.col("internal_product_id").alias("produto")).agg(
        F.max("transaction_date").alias("latest"), F.array_sort(F.collect_set(day)).alias("sold"))
    pairs = F.transform("sold", lambda d, i: F.struct(d.alias("last_sale"), F.get("sold", i + 1).alias("resumed_on")))
    silent = F.filter(pairs, lambda p: p["resumed_on"].isNull() | (F.datediff(p["resumed_on"], p["last_sale"]) > days))
    return series.select(*SERIES_KEYS, "latest", silent.alias("silences"))


def due_alerts(silences: DataFrame, days: int = SILENT_DAYS, dates: DataFrame | None = None) -> DataFrame:
    """``(pdv, produto, last_sale, alert_date, resumed_on)``: the alerts due by the latest date of any series.

    ``dates`` is a table with the same greatest ``latest`` that is cheaper to read, if there is one.
    """
    today = (silences if dates is None else dates).agg(F.max("latest")).scalar()
    alert = F.date_add("s.last_sale", days)
    return silences.where("pdv IS NOT NULL AND produto IS NOT NULL").select(*SERIES_KEYS, F.explode("silences").alias("s")) \
        .where(alert <= today).select(*SERIES_KEYS, "s.last_sale", alert.alias("alert_date"), "s.resumed_on")
