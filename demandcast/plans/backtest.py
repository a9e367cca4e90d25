"""Backtest jobs over 2022 weekly sales: folds, aligned pairs, scores and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.metrics import metric_columns
from demandcast.operators import backtest, boosting, folds, models, recurrent, reports
from demandcast.operators.joins import require_unique
from demandcast.operators.weekly import WEEKLY_KEYS, merge_weekly
from demandcast.plans.forecast import history, saved_quantities
from demandcast.session import saved
from demandcast.tables import read_table

ALPHA_GRID = (0.3, 0.5, 0.7)
GRID_MODELS = (models.naive(4),) + tuple(models.ewma_model(a) for a in ALPHA_GRID)


def observed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ISO week with a weekly sales row, indexed from 0."""
    return folds.observed_weeks(history(spark, data_dir))


def rolling_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six expanding-window folds (horizon 4, 16 minimum training weeks)."""
    return folds.rolling_origins(folds.observed_weeks(history(spark, data_dir)))


def fold_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test weeks of each fold, numbered as forecast steps."""
    return folds.fold_calendar(folds.observed_weeks(history(spark, data_dir)))


def filter_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of every fold, each weekly row once per fold that trains on it."""
    weekly = history(spark, data_dir)
    return folds.filter_weeks(weekly, folds.observed_weeks(weekly))


def backtest_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every actual in every fold's test window with each model's forecast."""
    return backtest.aligned(history(spark, data_dir))


def backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics per fold and model."""
    return backtest.scores(backtest.aligned(history(spark, data_dir)))


def backtest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by mean fold WMAPE."""
    return backtest.leaderboard(backtest_scores(spark, data_dir))


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metrics per model over all folds' pairs pooled."""
    return backtest.scores(backtest.aligned(history(spark, data_dir)), by=["model"])


def backtest_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled error per model and forecast step."""
    return backtest.scores(backtest.aligned(history(spark, data_dir)), by=["model", "semana"])


def backtest_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled error per model and store."""
    return backtest.scores(backtest.aligned(history(spark, data_dir)), by=["model", "pdv"])


def backtest_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled error per model and product category (null for unknown products).

    The product dimension is first reduced to one category per product, so the
    join cannot multiply pairs.
    """
    pairs = backtest.aligned(history(spark, data_dir))
    labelled = reports.with_category(pairs, read_table(spark, data_dir, "product_dim"))
    return labelled.groupBy("model", "category").agg(*metric_columns(F.col("y"), F.col("yhat")))


def backtest_series_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute error, actual and forecast totals per model and series."""
    return backtest.series_errors(backtest.aligned(history(spark, data_dir)))


def backtest_alpha_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing mean and EWMA at alpha 0.3, 0.5 and 0.7 on the same folds, ranked."""
    pairs = backtest.aligned(history(spark, data_dir), GRID_MODELS)
    return backtest.leaderboard(backtest.scores(pairs))


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid candidate with the lowest total absolute error for each series."""
    pairs = backtest.aligned(history(spark, data_dir), GRID_MODELS)
    return backtest.best_model_per_series(pairs, GRID_MODELS)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series selling in a fold's test window with no training history."""
    return backtest.cold_starts(history(spark, data_dir))


def unscored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows and units the backtest never scores, per fold and model."""
    return backtest.unscored(history(spark, data_dir))


def backtest_weekly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest run directly on the merged weekly loads (every ISO week kept)."""
    return scores_of_table(saved(merge_weekly(read_table(spark, data_dir, "weekly_loads")), "weekly_loads"))


def scores_of_table(weekly: DataFrame) -> DataFrame:
    """Error metrics per fold and model on a weekly table from anywhere; it fails if a key repeats.

    A week that stands in the table twice would count as two sales of one week in a series' history.
    """
    return backtest.scores(backtest.aligned(require_unique(weekly, WEEKLY_KEYS, "weekly table")))


def gradient_boosted_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees ranked beside the trailing mean and the EWMA on the same folds."""
    weekly = saved_quantities(history(spark, data_dir))
    pairs = backtest.aligned(weekly).unionByName(boosting.aligned(weekly, folds.observed_weeks(weekly)))
    return backtest.leaderboard(backtest.scores(pairs))


def recurrent_net_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recurrent network ranked beside the trailing mean and the EWMA on the same folds.

    It learns once, from the weeks up to the first fold's origin, so never from a tested week.
    """
    weekly = saved_quantities(history(spark, data_dir))
    known = backtest.fold_series(weekly).where("fold = 1").select(F.col("train").alias("xs"))
    return backtest.leaderboard(backtest.scores(backtest.aligned(weekly, (*models.DEFAULT_MODELS, recurrent.fit(known)))))
