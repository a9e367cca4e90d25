"""Ingest of the transaction feeds into one typed table with a quarantine.

Every input row is either kept or quarantined, never dropped:

* kept - a usable sale date and non-null store and product; values unchanged,
  all years, repeats included, tagged with its ``source`` ('pos' or 'text');
* quarantined - with the raw date text and the first reason that applies:
  ``missing_date`` (null or blank), ``bad_date`` (not 'YYYY-MM-DD[ time]' or an
  impossible date), ``null_store``, ``null_product``.

Both outcomes come out of one projection, so a job writes them in a single
pass partitioned by ``status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.text import is_blank, parse_text_date
from demandcast.sources.transactions import TRANSACTION_COLUMNS

KEPT = "kept"
QUARANTINED = "quarantined"
# Columns of one feed only; kept so that a quarantined row can be mended and sent again.
FEED_COLUMNS = ["distributor_id", "gross_value", "loaded_at", "channel"]


def _tagged(frame: DataFrame, date, raw, source: str) -> DataFrame:
    reason = (F.when(raw.isNull() | is_blank(raw), F.lit("missing_date"))
              .when(date.isNull(), F.lit("bad_date"))
              .when(F.col("internal_store_id").isNull(), F.lit("null_store"))
              .when(F.col("internal_product_id").isNull(), F.lit("null_product")))
    return frame.select(
        date.alias("transaction_date"), raw.alias("raw_date"),
        F.col("internal_store_id").cast("long").alias("internal_store_id"),
        F.col("internal_product_id").cast("long").alias("internal_product_id"),
        F.col("quantity").cast("double").alias("quantity"), F.col("net_value").cast("double").alias("net_value"),
        *[c for c in FEED_COLUMNS if c in frame.columns], F.lit(source).alias("source"), reason.alias("reason"),
        F.when(reason.isNull(), F.lit(KEPT)).otherwise(F.lit(QUARANTINED)).alias("status"))


def classify_pos(pos: DataFrame) -> DataFrame:
    """The typed feed: the date is already a date; only nulls can quarantine a row."""
    return _tagged(pos, F.col("transaction_date"), F.col("transaction_date").cast("string"), "pos")


def classify_text(text: DataFrame) -> DataFrame:
    """The text-dated feed: dates are parsed by the 'YYYY-MM-DD[ time]' rule."""
    return _tagged(text, parse_text_date(F.col("transaction_date")), F.col("transaction_date"), "text")


def classify_feeds(pos: DataFrame, text: DataFrame) -> DataFrame:
    return classify_pos(pos).unionByName(classify_text(text), allowMissingColumns=True)


def kept_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == F.lit(KEPT)).select(*TRANSACTION_COLUMNS, "source")


def quarantined_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == F.lit(QUARANTINED)).select(
        "raw_date", "internal_store_id", "internal_product_id", "quantity", "net_value", *FEED_COLUMNS, "source", "reason")
