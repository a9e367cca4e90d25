"""Rolling-origin backtest of the forecast models as one Spark plan.

Plan shape (one shuffle of the weekly table):

1. The week axis (a few dozen rows) is broadcast to tag each weekly row with
   its week index.
2. Each series' rows are gathered once into a week-sorted array.
3. Every series row fans out to the folds (a scalar-subquery array) and, per
   fold, the training values are ``filter(idx <= origin)`` of that array and the
   actuals are ``filter(origin < idx <= origin + H)``.  Each model's level is
   computed on the training values with the same expressions as the production
   forecast, rounded to units; a series without training rows forecasts 0.
4. Only actual rows are scored.  A forecast for a week without a sale costs
   nothing; ``unscored_forecasts`` reports those units separately.

Training rows are therefore never copied once per fold across the network,
and the metric aggregations run partially on every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.metrics import METRIC_NAMES, metric_columns
from demandcast.functions.numeric import to_units
from demandcast.operators.folds import HORIZON, MIN_TRAIN_WEEKS, N_FOLDS, fold_array, observed_weeks
from demandcast.operators.models import DEFAULT_MODELS, Model
from demandcast.operators.weekly import SERIES_KEYS, WEEK_KEYS

TIE = 1e-9


def fold_series(weekly: DataFrame, horizon: int = HORIZON, n_folds: int = N_FOLDS,
                min_train_weeks: int = MIN_TRAIN_WEEKS, iso_years: Sequence[int] | None = None,
                axis: DataFrame | None = None) -> DataFrame:
    """One row per (fold, series) with ``train`` (week-ordered quantities) and ``test`` (structs).

    Columns: ``fold, origin_idx, n_test_weeks, pdv, produto, train, test``; ``test``
    items carry ``idx, ano_iso, semana_iso, q``.  ``axis`` is the table of ``observed_weeks``, if the
    caller has it.
    """
    axis = observed_weeks(weekly, iso_years) if axis is None else axis
    folds = fold_array(axis, horizon, n_folds, min_train_weeks)
    # The axis has one row per ISO week, so broadcasting it is bounded by the calendar.
    indexed = weekly.join(F.broadcast(axis), WEEK_KEYS)
    hist = indexed.groupBy(*SERIES_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("idx", "ano_iso", "semana_iso",
                                             F.col("quantidade").alias("q")))).alias("h"))
    per_fold = hist.select(*SERIES_KEYS, "h", F.explode(folds).alias("f"))
    origin = F.col("f.origin_idx")
    return per_fold.select(
        F.col("f.fold").alias("fold"), origin.alias("origin_idx"),
        F.col("f.n_test_weeks").alias("n_test_weeks"), *SERIES_KEYS,
        F.transform(F.filter("h", lambda e: e["idx"] <= origin), lambda e: e["q"]).alias("train"),
        F.filter("h", lambda e: (e["idx"] > origin) & (e["idx"] <= origin + F.lit(horizon))).alias("test"))


def _model_forecasts(models: Sequence[Model]) -> Column:
    """Array of ``struct(model, yhat)``: each model's rounded forecast, 0 without training rows."""
    train = F.col("train")
    return F.array(*[
        F.struct(F.lit(m.name).alias("model"),
                 F.when(F.size(train) == 0, F.lit(0).cast("long"))
                 .otherwise(to_units(m.level(train))).alias("yhat"))
        for m in models])


def aligned(weekly: DataFrame, models: Sequence[Model] = DEFAULT_MODELS, horizon: int = HORIZON,
            n_folds: int = N_FOLDS, min_train_weeks: int = MIN_TRAIN_WEEKS, axis: DataFrame | None = None) -> DataFrame:
    """``(fold, model, semana, pdv, produto, y, yhat)``: every actual of every fold's test window
    paired with each model's forecast from that fold's training rows."""
    fs = fold_series(weekly, horizon, n_folds, min_train_weeks, axis=axis).where(F.size("test") > 0)
    with_models = fs.select("fold", "origin_idx", *SERIES_KEYS, "test",
                            F.explode(_model_forecasts(models)).alias("m"))
    pairs = with_models.select("fold", "origin_idx", *SERIES_KEYS, "m",
                               F.explode("test").alias("t"))
    return pairs.select(
        F.col("fold").cast("int").alias("fold"), F.col("m.model").alias("model"),
        (F.col("t.idx") - F.col("origin_idx")).cast("int").alias("semana"),
        *SERIES_KEYS, F.col("t.q").cast("double").alias("y"), F.col("m.yhat").alias("yhat"))


def scores(pairs: DataFrame, by: Sequence[str] = ("fold", "model")) -> DataFrame:
    """The four error metrics and the pair count per group of aligned pairs."""
    return pairs.groupBy(*by).agg(*metric_columns(F.col("y"), F.col("yhat")))


def leaderboard(fold_scores: DataFrame) -> DataFrame:
    """Models ranked by their unweighted mean fold metrics (nulls skipped); ``n_rows`` summed.

    Rank 1 is the lowest mean WMAPE; ties go to the model name, null WMAPE last.
    """
    summary = fold_scores.groupBy("model").agg(
        *[F.avg(c).alias(c) for c in METRIC_NAMES], F.sum("n_rows").alias("n_rows"))
    # One row per model, so a single window partition is small.
    order = Window.orderBy(F.asc_nulls_last("wmape"), F.asc("model"))
    return summary.select("model", *METRIC_NAMES, "n_rows",
                          F.row_number().over(order).cast("int").alias("rank"))


def cold_starts(weekly: DataFrame, horizon: int = HORIZON, n_folds: int = N_FOLDS,
                min_train_weeks: int = MIN_TRAIN_WEEKS) -> DataFrame:
    """``(fold, pdv, produto, n_rows, units)``: series selling in a fold's test window with no training rows."""
    fs = fold_series(weekly, horizon, n_folds, min_train_weeks)
    cold = fs.where((F.size("train") == 0) & (F.size("test") > 0))
    return cold.select(
        F.col("fold").cast("int").alias("fold"), *SERIES_KEYS,
        F.size("test").cast("long").alias("n_rows"),
        F.aggregate("test", F.lit(0.0), lambda acc, e: acc + e["q"]).alias("units"))


def unscored(weekly: DataFrame, models: Sequence[Model] = DEFAULT_MODELS, horizon: int = HORIZON,
             n_folds: int = N_FOLDS, min_train_weeks: int = MIN_TRAIN_WEEKS) -> DataFrame:
    """Per fold and model: forecast rows, the ones without an actual, and their units."""
    fs = fold_series(weekly, horizon, n_folds, min_train_weeks).where((F.size("train") > 0) & (F.col("n_test_weeks") > 0))
    per = fs.select("fold", "n_test_weeks", (F.col("n_test_weeks") - F.size("test")).alias("gap"),
                    F.explode(_model_forecasts(models)).alias("m"))
    return per.groupBy(F.col("fold").cast("int").alias("fold"), F.col("m.model").alias("model")).agg(
        F.sum("n_test_weeks").cast("long").alias("n_forecast"),
        F.sum("gap").cast("long").alias("n_unscored"),
        F.sum(F.col("gap") * F.col("m.yhat")).cast("long").alias("units_unscored"))


def series_errors(pairs: DataFrame) -> DataFrame:
    """Per model and series: absolute error, actual and forecast totals, pair count."""
    return pairs.groupBy("model", *SERIES_KEYS).agg(
        F.sum(F.abs(F.col("y") - F.col("yhat"))).alias("abs_error"),
        F.sum("y").alias("actual"),
        F.sum("yhat").cast("long").alias("forecast"),
        F.count(F.lit(1)).alias("n_rows"))


def best_model_per_series(pairs: DataFrame, models: Sequence[Model]) -> DataFrame:
    """The candidate with the smallest total absolute error per series; ties go to the earlier candidate.

    Totals that differ by less than a billionth are ties, since sums of the same numbers can
    differ in their last bits.
    """
    order = F.create_map(*[x for i, m in enumerate(models) for x in (F.lit(m.name), F.lit(i))])
    # One item per candidate.
    totals = series_errors(pairs).groupBy(*SERIES_KEYS).agg(F.array_sort(F.collect_list(
        F.struct(order[F.col("model")].alias("pos"), "model", "abs_error", "n_rows"))).alias("c"))
    least = F.array_min(F.transform("c", lambda e: e["abs_error"]))
    best = totals.withColumn("least", least).select(
        *SERIES_KEYS, F.filter("c", lambda e: e["abs_error"] <= F.col("least") * (1 + TIE) + TIE)[0].alias("b"))
    return best.select(*SERIES_KEYS, "b.model", "b.abs_error", "b.n_rows")
