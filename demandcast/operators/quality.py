"""Data-quality reports on the raw transaction feed and the dimensions.

They count what the forecast rules drop (null keys and dates, other years),
keep (returns, zeros, fractional weights, re-sent rows) or must know about
(late arrivals, missing or conflicting dimension rows).  Every report is a
grouped aggregation that combines partially on each task before the shuffle,
so one hot store or one heavily repeated row does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import in_calendar_year, iso_week, iso_year
from demandcast.operators.weekly import WEEKLY_KEYS

LATENESS_DAYS = 7


def _count_if(condition, copies: F.Column | int = 1) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, copies).otherwise(0)), F.lit(0)).cast("long")


def quality_report(raw: DataFrame, year: int = 2022) -> DataFrame:
    """One row of dirt counts over all rows of the transaction feed.

    ``n_repeated`` is rows minus distinct rows, all columns compared and nulls equal.  The rows are
    grouped once by all columns; every other count weighs a distinct row by its copies.
    """
    date, q, n = F.col("transaction_date"), F.col("quantity"), F.col("_copies")
    known_q = q.isNotNull() & ~F.isnan(q)
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.agg(
        _count_if(F.lit(True), n).alias("n_rows"),
        _count_if(date.isNull(), n).alias("n_null_date"),
        _count_if(F.col("internal_store_id").isNull(), n).alias("n_null_store"),
        _count_if(F.col("internal_product_id").isNull(), n).alias("n_null_product"),
        _count_if(q.isNull(), n).alias("n_null_quantity"),
        _count_if(date.isNotNull() & ~in_calendar_year(date, year), n).alias("n_outside_year"),
        _count_if(known_q & (q < 0), n).alias("n_negative"),
        _count_if(known_q & (q == 0), n).alias("n_zero"),
        _count_if(known_q & (q != F.floor(q)), n).alias("n_fractional"),
        _count_if(F.lit(True), n - 1).alias("n_repeated"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows occurring two or more times (all columns, nulls equal), with ``copies``."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def orphan_keys(transactions: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """``(kind, id, n_rows)``: selling stores and products without a dimension row.

    Transactions are first reduced to one row per key (partial aggregation), so
    the anti joins only see one row per store or product.
    """
    def orphans(key: str, dim: DataFrame, dim_key: str, kind: str) -> DataFrame:
        sold = (transactions.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"))
                .agg(F.count(F.lit(1)).alias("n_rows")))
        known = dim.select(F.col(dim_key).alias("id")).distinct()
        return sold.join(known, "id", "left_anti").select(F.lit(kind).alias("kind"), "id", "n_rows")

    return orphans("internal_store_id", stores, "pdv", "store").unionByName(
        orphans("internal_product_id", products, "internal_product_id", "product"))


def dimension_conflicts(stores: DataFrame, key: str = "pdv",
                        attributes: tuple[str, ...] = ("premise", "categoria_pdv", "zipcode")) -> DataFrame:
    """Keys on two or more dimension rows: ``n_rows`` and ``n_versions`` (distinct attribute sets, nulls equal)."""
    versions = stores.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(key).agg(F.sum("n").cast("long").alias("n_rows"),
                                        F.count(F.lit(1)).alias("n_versions"))
    return per_key.where(F.col("n_rows") >= 2)


def late_arrivals(raw: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per ISO week of the sale: rows, rows loaded more than ``lateness_days`` after the sale day, their units."""
    dated = raw.where(F.col("transaction_date").isNotNull())
    deadline = F.date_add(F.col("transaction_date"), lateness_days).cast("timestamp_ntz")
    late = F.col("loaded_at") > deadline
    q = F.col("quantity")
    keyed = dated.select(iso_year(F.col("transaction_date")).alias("ano_iso"),
                         iso_week(F.col("transaction_date")).alias("semana_iso"),
                         late.alias("late"), F.when(~F.isnan(q), q).alias("q"))
    return keyed.groupBy("ano_iso", "semana_iso").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("late")).alias("n_late"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("q"))), F.lit(0.0)).alias("late_quantity"))


def returns_by_store_week(transactions: DataFrame, year: int = 2022) -> DataFrame:
    """Per store and ISO week of the year: negative-quantity rows and the units returned."""
    rows = transactions.where(in_calendar_year(F.col("transaction_date"), year)
                              & F.col("internal_store_id").isNotNull() & (F.col("quantity") < 0))
    keyed = rows.select(F.col("internal_store_id").alias("pdv"),
                        iso_year(F.col("transaction_date")).alias("ano_iso"),
                        iso_week(F.col("transaction_date")).alias("semana_iso"), "quantity")
    return keyed.groupBy("pdv", "ano_iso", "semana_iso").agg(
        F.count(F.lit(1)).alias("n_returns"), F.sum(-F.col("quantity")).alias("returned_units"))


def key_duplicates(loads: DataFrame) -> DataFrame:
    """Store-product-week keys repeated within one load (null stores or products left out)."""
    keys = ["load_id", "pdv", "produto", "ano_iso", "semana_iso"]
    rows = loads.where(F.col("pdv").isNotNull() & F.col("produto").isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def reconciled(sold: DataFrame, reported: DataFrame) -> DataFrame:
    """Weekly sums of two sources side by side: ``units_sold``, ``units_reported`` and their ``difference``.

    Both are weekly tables with unique keys.  A side without the key is null, and counts as 0 in the difference.
    """
    sides = [t.select(*WEEKLY_KEYS, F.col("quantidade").alias(name)) for t, name in ((sold, "units_sold"), (reported, "units_reported"))]
    count = lambda c: F.coalesce(c, F.lit(0.0))
    return sides[0].join(sides[1], WEEKLY_KEYS, "full").withColumn("difference", count("units_reported") - count("units_sold"))
