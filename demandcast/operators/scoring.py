"""Checks of valid submissions against the sales history and the actual sales.

``coverage`` compares a submission's series with those that have history;
``holdout_scores`` scores every submission against the actual sales of the
forecast weeks.  Every actual is paired with each submission (0 when the
submission has no row for it), yet the pairs are never materialised: the
metrics decompose into totals over the actuals plus corrections from the
submission rows that match an actual, joined on the full (step, store,
product) key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import horizon_weeks, iso_week, iso_year
from demandcast.functions.metrics import EPS
from demandcast.functions.numeric import sum_or_zero

SERIES_KEYS = ["pdv", "produto"]


def coverage(rows: DataFrame, submissions: DataFrame, expected: DataFrame, n_steps: int = 4) -> DataFrame:
    """Per submission: expected series, missing ones, incomplete ones, and unknown series.

    ``rows`` holds the parsed rows of valid submissions ``(submission_id, semana, pdv,
    produto)``, ``submissions`` their ids (header-only files included), ``expected``
    the distinct series with history.
    """
    per_series = rows.groupBy("submission_id", *SERIES_KEYS).agg(
        F.count_distinct("semana").alias("n_steps"))
    flagged = per_series.join(expected.select(*SERIES_KEYS, F.lit(True).alias("known")), SERIES_KEYS, "left")
    per_sub = flagged.groupBy("submission_id").agg(
        F.count(F.when(F.col("known"), 1)).alias("n_present"),
        F.count(F.when(F.col("known") & (F.col("n_steps") >= n_steps), 1)).alias("n_complete"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("n_unknown"))
    n_expected = expected.agg(F.count(F.lit(1))).scalar()
    out = submissions.join(per_sub, "submission_id", "left")
    zero = F.lit(0).cast("long")
    present = F.coalesce("n_present", zero)
    return out.select(
        "submission_id", n_expected.alias("n_expected"),
        (n_expected - present).alias("n_missing"),
        (present - F.coalesce("n_complete", zero)).alias("n_incomplete"),
        F.coalesce("n_unknown", zero).alias("n_unknown"))


def horizon_actuals(transactions: DataFrame, start: dt.date = dt.date(2023, 1, 1),
                    end: dt.date = dt.date(2023, 1, 31), n_weeks: int = 4) -> DataFrame:
    """``(semana, pdv, produto, y)``: actual units per horizon step and series, any calendar year."""
    weeks = horizon_weeks(start, end, n_weeks)
    first_monday = dt.date.fromisocalendar(weeks[0][0], weeks[0][1], 1)
    last_sunday = dt.date.fromisocalendar(weeks[-1][0], weeks[-1][1], 7)
    step = F.create_map(*[x for y, w, s in weeks for x in (F.lit(y * 100 + w), F.lit(s))])
    d = F.col("transaction_date")
    rows = transactions.where((d >= F.lit(first_monday)) & (d <= F.lit(last_sunday))
                              & F.col("internal_store_id").isNotNull() & F.col("internal_product_id").isNotNull())
    keyed = rows.select(step[iso_year(d) * 100 + iso_week(d)].alias("semana"),
                        F.col("internal_store_id").alias("pdv"), F.col("internal_product_id").alias("produto"),
                        "quantity")
    return keyed.groupBy("semana", *SERIES_KEYS).agg(sum_or_zero(F.col("quantity")).alias("y"))


def holdout_scores(rows: DataFrame, submissions: DataFrame, actuals: DataFrame,
                   key: str = "submission_id") -> DataFrame:
    """Per submission (or other ``key``), the four metrics over every actual paired with its
    forecast (0 when absent)."""
    y = F.col("y")
    base = actuals.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs(y)).alias("abs_y"), F.sum(y * y).alias("sq_y"),
        F.sum(F.when(y > 0, F.abs(y) / (y + F.lit(EPS)))).alias("rel_y"),
        F.count(F.when(y > 0, 1)).alias("n_pos"))
    matched = rows.join(actuals, ["semana", *SERIES_KEYS])
    f = F.col("quantidade").cast("double")
    # Errors of matched actuals are summed as they are; the rest is the total less the matched part.
    corrections = matched.groupBy(key).agg(
        F.sum(F.abs(y - f)).alias("e_abs"), F.sum(F.abs(y)).alias("m_abs"),
        F.sum((y - f) * (y - f)).alias("e_sq"), F.sum(y * y).alias("m_sq"),
        F.sum(F.when(y > 0, F.abs(f - y) / (y + F.lit(EPS)))).alias("e_rel"),
        F.sum(F.when(y > 0, F.abs(y) / (y + F.lit(EPS)))).alias("m_rel"))
    # The actual totals are one row, attached to every submission as one scalar subquery.
    out = submissions.join(corrections, key, "left").select(
        "*", base.select(F.struct("*")).scalar().alias("t"))
    b = {c: F.col(f"t.{c}") for c in ["n", "abs_y", "sq_y", "rel_y", "n_pos"]}
    zero = F.lit(0.0)
    abs_err, sq_err, rel_err = [
        F.coalesce(f"e_{name}", zero) + F.greatest(F.coalesce(b[total], zero) - F.coalesce(f"m_{name}", zero), zero)
        for name, total in (("abs", "abs_y"), ("sq", "sq_y"), ("rel", "rel_y"))]
    n = b["n"].cast("double")
    return out.select(
        key,
        (abs_err / (F.coalesce(b["abs_y"], zero) + F.lit(EPS))).alias("wmape"),
        F.when(b["n_pos"] > 0, rel_err / b["n_pos"].cast("double")).alias("mape"),
        F.when(n > 0, abs_err / n).alias("mae"),
        F.when(n > 0, F.sqrt(sq_err / n)).alias("rmse"),
        b["n"].cast("long").alias("n_rows"))

