"""Transaction feeds.

Two kinds of files carry transactions: the typed point-of-sale feed (a
``date`` column) and exports whose ``transaction_date`` is text.  Both are read
with explicit column lists so the Parquet scan prunes everything else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.functions.calendar import in_calendar_year
from demandcast.functions.text import parse_text_date

# Columns the forecast reads from a transaction file, in output order.
TRANSACTION_COLUMNS = ["transaction_date", "internal_store_id", "internal_product_id",
                       "quantity", "net_value"]

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("internal_store_id", T.LongType()),
    T.StructField("internal_product_id", T.LongType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("net_value", T.DoubleType()),
])

POS_SCHEMA = T.StructType(TRANSACTIONS_SCHEMA.fields[:3] + [
    T.StructField("distributor_id", T.LongType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("gross_value", T.DoubleType()),
    T.StructField("net_value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

TEXT_FEED_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.StringType()),
    T.StructField("internal_store_id", T.LongType()),
    T.StructField("internal_product_id", T.LongType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("net_value", T.DoubleType()),
    T.StructField("channel", T.StringType()),
])


def coerce_date(column: Column, data_type: T.DataType) -> Column:
    """A sale date as ``date`` whatever the file stored: date, timestamp or ISO text."""
    if isinstance(data_type, T.DateType):
        return column
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return column.cast("date")
    if isinstance(data_type, T.StringType):
        return parse_text_date(column)
    raise TypeError(f"transaction_date of type {data_type.simpleString()} is not a date")


def select_transactions(raw: DataFrame) -> DataFrame:
    """Project a transaction file to the five forecast columns with canonical types.

    Raises naming the columns a file lacks, before any data is read.
    """
    missing = [c for c in TRANSACTION_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"transaction input lacks column(s): {', '.join(missing)}")
    date_type = raw.schema["transaction_date"].dataType
    return raw.select(
        coerce_date(F.col("transaction_date"), date_type).alias("transaction_date"),
        F.col("internal_store_id").cast("long").alias("internal_store_id"),
        F.col("internal_product_id").cast("long").alias("internal_product_id"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("net_value").cast("double").alias("net_value"),
    )


def read_transactions(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more transaction tables as five typed columns; their date types may differ."""
    if not paths:
        raise FileNotFoundError("no transaction input found")
    alike: dict[str, list[str]] = {}
    for path in paths:
        schema = spark.read.parquet(path).schema
        kind = schema["transaction_date"].dataType.simpleString() if "transaction_date" in schema.names else ""
        alike.setdefault(kind, []).append(path)
    return reduce(DataFrame.unionByName, [select_transactions(spark.read.parquet(*group)) for group in alike.values()])


def transactions_in_year(transactions: DataFrame, year: int = 2022) -> DataFrame:
    """Transactions dated in the calendar year; null dates drop out, other nulls stay."""
    return transactions.where(in_calendar_year(F.col("transaction_date"), year))
