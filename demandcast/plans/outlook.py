"""Jobs around the forecast: new products, ranges, levels that add up, seasons, and the past of the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions import calendar
from demandcast.operators import backtest, cold_start, hierarchy, models, ranges, reports, seasonal
from demandcast.operators.history import sales_history
from demandcast.plans.forecast import N_STEPS, by_series, history, saved_quantities
from demandcast.plans.jobs import history_from_folder, require_valid
from demandcast.session import saved, work_dir
from demandcast.sources.delimited import write_forecast_csv
from demandcast.tables import read_table


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every backtest week of a product new in its store, with a forecast from comparable series."""
    series = saved(backtest.fold_series(saved_quantities(history(spark, data_dir))), "fold_series")
    return cold_start.cold_start_pairs(series, reports.product_categories(read_table(spark, data_dir, "product_dim")))


def forecast_ranges_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January forecast with a range for each row that holds four sales of five."""
    weekly = saved_quantities(history_from_folder(spark, data_dir))
    model = models.ewma_model()
    ratios = saved(ranges.error_ratios(backtest.fold_series(weekly), model), "error_ratios")
    return ranges.with_ranges(models.levels(weekly, model), ratios, N_STEPS)


def weekly_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of the weekly sales table, written as a table."""
    return saved(sales_history(read_table(spark, data_dir, "pos_transactions")), "weekly_sales_history")


def coherent_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January forecast of series, stores and the total so that they add up; the series are delivered."""
    weekly = saved_quantities(history_from_folder(spark, data_dir))
    levels = saved(hierarchy.coherent_levels(weekly), "coherent_levels")
    rows = levels.select(F.explode(F.sequence(F.lit(1), F.lit(N_STEPS))).alias("semana"), *levels.columns)
    deliver(spark, rows.where("level = 'series'"), "coherent_forecast_run")
    return rows


def seasonal_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January forecast from each series' mean and the yearly curve of its category, delivered as text."""
    weekly = by_series(saved_quantities(history_from_folder(spark, data_dir)))
    categories = reports.product_categories(read_table(spark, data_dir, "product_dim"))
    rows = saved(seasonal.forecast(weekly, categories, calendar.horizon_weeks(n_weeks=N_STEPS)), "seasonal_forecast")
    deliver(spark, rows, "seasonal_forecast_run")
    return rows


def deliver(spark: SparkSession, forecast: DataFrame, job: str) -> None:
    """Write ``forecast`` as delivery text in a fresh run folder of ``job`` and check it."""
    path = f"{work_dir(spark, job)}/predictions"
    write_forecast_csv(forecast, path)
    require_valid(spark, path, max_weeks=N_STEPS)
