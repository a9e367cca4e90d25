"""Rolling-origin backtest folds over the observed week axis.

The week axis holds every ISO week with at least one weekly row, indexed from
0; a week with no sales anywhere takes no index.  It is bounded by the
calendar (one row per week), never by the data volume.

Origin rule for ``N`` observed weeks, horizon ``H`` and ``m`` minimum training
weeks: ``last = max(N - H - 1, m)``, ``k = min(n_folds, last - m + 1)`` folds,
origin ``i`` = ``floor(i * (last - m) / (k - 1) + m)`` with the final origin
set to ``last`` (a single fold takes ``m``).  Fold ``f`` trains on
``idx <= origin`` and tests on ``origin < idx <= origin + H``; the test weeks
are numbered as forecast steps ``semana = idx - origin``.

The folds are computed in Spark from the week count and handed to the main
plan as a scalar subquery (an array of at most ``n_folds`` structs), so no
fold loop runs on the driver and no table is joined to every fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.operators.weekly import WEEK_KEYS

HORIZON = 4
N_FOLDS = 6
MIN_TRAIN_WEEKS = 16


def check_params(horizon: int, n_folds: int, min_train_weeks: int) -> None:
    if horizon < 1 or n_folds < 1 or min_train_weeks < 0:
        raise ValueError("horizon and n_folds must be at least 1, min_train_weeks at least 0")


def observed_weeks(weekly: DataFrame, iso_years: Sequence[int] | None = None) -> DataFrame:
    """``(ano_iso, semana_iso, idx)``: distinct weeks of the weekly table, indexed from 0.

    ``iso_years`` optionally keeps only weeks of those ISO years (off by default:
    late December can belong to the next ISO year).
    """
    weeks = weekly.select(*WEEK_KEYS).distinct()
    if iso_years is not None:
        weeks = weeks.where(F.col("ano_iso").isin(list(iso_years)))
    # At most one row per ISO week, so a single window partition is small.
    order = Window.orderBy(*WEEK_KEYS)
    return weeks.select(*WEEK_KEYS, (F.row_number().over(order) - 1).cast("int").alias("idx"))


def _fold_structs(n_weeks: Column, horizon: int, n_folds: int, min_train_weeks: int) -> Column:
    """Array of ``struct(fold, origin_idx, n_test_weeks)`` for a week count column."""
    m = F.lit(min_train_weeks)
    last = F.greatest(n_weeks - F.lit(horizon + 1), m)
    k = F.least(F.lit(n_folds), last - m + 1)
    step = F.when(k > 1, (last - m).cast("double") / (k - 1).cast("double"))

    def origin(i: Column) -> Column:
        spread = F.floor(i.cast("double") * step + m.cast("double")).cast("int")
        return F.when(k == 1, m).when(i == k - 1, last).otherwise(spread)

    def make(i: Column) -> Column:
        o = origin(i)
        n_test = F.greatest(F.least(F.lit(horizon), n_weeks - 1 - o), F.lit(0))
        return F.struct((i + 1).cast("int").alias("fold"), o.cast("int").alias("origin_idx"),
                        n_test.cast("int").alias("n_test_weeks"))

    return F.transform(F.sequence(F.lit(0), k - 1), make)


def fold_array(axis: DataFrame, horizon: int = HORIZON, n_folds: int = N_FOLDS,
               min_train_weeks: int = MIN_TRAIN_WEEKS) -> Column:
    """The folds as one array Column (a scalar subquery over the week axis)."""
    check_params(horizon, n_folds, min_train_weeks)
    counted = axis.agg(F.count(F.lit(1)).cast("int").alias("n"))
    return counted.select(_fold_structs(F.col("n"), horizon, n_folds, min_train_weeks)).scalar()


def rolling_origins(axis: DataFrame, horizon: int = HORIZON, n_folds: int = N_FOLDS,
                    min_train_weeks: int = MIN_TRAIN_WEEKS) -> DataFrame:
    """One row per fold: ``fold, origin_idx, origin_ano_iso, origin_semana_iso, n_test_weeks``."""
    check_params(horizon, n_folds, min_train_weeks)
    counted = axis.agg(F.count(F.lit(1)).cast("int").alias("n"))
    folds = counted.select(F.explode(_fold_structs(F.col("n"), horizon, n_folds, min_train_weeks)).alias("f"))
    folds = folds.select("f.fold", "f.origin_idx", "f.n_test_weeks")
    origin_week = axis.select(F.col("idx").alias("origin_idx"), F.col("ano_iso").alias("origin_ano_iso"),
                              F.col("semana_iso").alias("origin_semana_iso"))
    # Both sides have one row per week or fold; an origin beyond the axis keeps null weeks.
    return folds.join(F.broadcast(origin_week), "origin_idx", "left").select(
        "fold", "origin_idx", "origin_ano_iso", "origin_semana_iso", "n_test_weeks")


def fold_calendar(axis: DataFrame, horizon: int = HORIZON, n_folds: int = N_FOLDS,
                  min_train_weeks: int = MIN_TRAIN_WEEKS) -> DataFrame:
    """``(fold, ano_iso, semana_iso, semana)``: the test weeks of each fold as forecast steps."""
    folds = fold_array(axis, horizon, n_folds, min_train_weeks)
    steps = axis.sparkSession.range(1).select(F.explode(folds).alias("f")).select(
        "f.fold", "f.origin_idx",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("semana"))
    steps = steps.withColumn("idx", F.col("origin_idx") + F.col("semana"))
    return steps.join(F.broadcast(axis), "idx").select(
        "fold", "ano_iso", "semana_iso", F.col("semana").cast("int").alias("semana"))


def filter_weeks(weekly: DataFrame, axis: DataFrame, horizon: int = HORIZON,
                 n_folds: int = N_FOLDS, min_train_weeks: int = MIN_TRAIN_WEEKS) -> DataFrame:
    """Training rows of every fold: each weekly row once per fold whose origin is at or after its week."""
    folds = fold_array(axis, horizon, n_folds, min_train_weeks)
    indexed = weekly.join(F.broadcast(axis), WEEK_KEYS)
    training = indexed.select("pdv", "produto", "ano_iso", "semana_iso", "quantidade", "idx",
                              F.explode(folds).alias("f")).where(F.col("f.origin_idx") >= F.col("idx"))
    return training.select(F.col("f.fold").alias("fold"), "pdv", "produto", "ano_iso", "semana_iso",
                           "quantidade")
