"""Forecast jobs: weekly sales, model levels and flat January forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions import calendar
from demandcast.functions.numeric import to_units
from demandcast.operators import boosting, folds, models, recurrent, scoring, weekly
from demandcast.session import saved
from demandcast.sources.transactions import read_transactions
from demandcast.sources.transactions import transactions_in_year as in_year
from demandcast.tables import read_table, table_path

HISTORY_YEAR = calendar.HISTORY_YEAR
N_STEPS = 4


def pos_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed point-of-sale feed, projected to the five forecast columns."""
    return read_transactions(spark, table_path(data_dir, "pos_transactions"))


def history(spark: SparkSession, data_dir: str, year: int = HISTORY_YEAR) -> DataFrame:
    """Weekly sales of the history year from the point-of-sale feed."""
    return weekly.weekly_sales(pos_transactions(spark, data_dir), year)


def saved_quantities(weekly_table: DataFrame) -> DataFrame:
    """The weekly table written for several uses, without the revenue, which no model reads."""
    return saved(weekly_table.drop("faturamento"), "weekly_sales")


def by_series(weekly_table: DataFrame) -> DataFrame:
    """The weekly table dealt out by series, for several uses that then share one shuffle.

    Adaptive execution merges shuffle partitions by their compressed size, but gathered series take
    many times that in memory.  A shuffle with a given number of partitions is left as it is.
    """
    # No key of a weekly table is null.  Said here, all uses read it with the same filters.
    rows = weekly_table.where(" AND ".join(f"{key} IS NOT NULL" for key in weekly.WEEKLY_KEYS))
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *weekly.SERIES_KEYS)


def history_before_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales of the history year before the first forecast week, which starts in that year."""
    year, week, _ = calendar.horizon_weeks(n_weeks=1)[0]
    return history(spark, data_dir).where(F.struct("ano_iso", "semana_iso") < F.struct(F.lit(year), F.lit(week)))


def horizon_steps(n_weeks: int = N_STEPS) -> int:
    return len(calendar.horizon_weeks(n_weeks=n_weeks))


def transactions_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions dated in calendar 2022 (five columns, values unchanged, repeats kept)."""
    return in_year(pos_transactions(spark, data_dir), HISTORY_YEAR)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 transactions summed per store, product, ISO year and ISO week."""
    return history(spark, data_dir)


def level_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """EWMA level (alpha 0.5) of every series over its observed weeks."""
    return models.level_ewma(history(spark, data_dir), 0.5)


def last_n_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest four observed weekly rows of each series, however old."""
    return models.last_n_weeks(history(spark, data_dir), 4)


def level_naive4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each series' last four observed weekly quantities."""
    return models.level_naive(history(spark, data_dir), 4)


def forecast_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat EWMA forecast in units for every series and step."""
    return models.forecast(history(spark, data_dir), models.ewma_model(0.5), horizon_steps())


def forecast_naive4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat trailing-mean forecast in units for every series and step."""
    return models.forecast(history(spark, data_dir), models.naive(4), horizon_steps())


def forecast_model_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: both models' step-1 units and ``diff = ewma - naive4``.

    Both levels come from one pass over each series' history array.
    """
    hist = models.series_history(history(spark, data_dir)).select(
        "pdv", "produto", models.quantities(F.col("h")).alias("xs"))
    units = hist.select("pdv", "produto",
                        to_units(models.naive(4).level(F.col("xs"))).alias("naive4"),
                        to_units(models.ewma_model(0.5).level(F.col("xs"))).alias("ewma"))
    return units.select("pdv", "produto", "naive4", "ewma", (F.col("ewma") - F.col("naive4")).alias("diff"))


def forecast_with_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EWMA forecast with store and product attributes, one row per forecast row.

    Each dimension is first reduced to one row per key (a store with several
    versions keeps one of them), so the joins can neither multiply nor drop
    forecast rows.  The attributes are joined to the levels, one row per
    series, before the levels are expanded to the horizon steps.  The planner
    broadcasts a reduced dimension when its measured size allows and otherwise
    shuffles on the key.
    """
    levels = models.level_ewma(history(spark, data_dir), 0.5)
    stores = read_table(spark, data_dir, "pdv_dim").groupBy("pdv").agg(
        F.min_by(F.struct("premise", "categoria_pdv", "zipcode"),
                 F.struct("premise", "categoria_pdv", "zipcode")).alias("s"))
    products = read_table(spark, data_dir, "product_dim").groupBy(
        F.col("internal_product_id").alias("produto")).agg(
        F.min_by(F.struct("category", "description"), F.struct("category", "description")).alias("p"))
    enriched = levels.join(stores, "pdv", "left").join(products, "produto", "left")
    return enriched.select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon_steps()))).alias("semana"), "pdv", "produto",
        to_units(F.col("q_hat")).alias("quantidade"), "s.premise", "s.categoria_pdv", "s.zipcode",
        "p.category", "p.description")


def forecast_holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models, fitted on the weeks before the forecast weeks, scored against these weeks' sales.

    Every actual sale of a horizon week is paired with the model's units for
    that series (0 for a series without history); the four metrics per model.
    Both models' units come from one pass over each series' history array.
    """
    candidates = (models.naive(4), models.ewma_model(0.5))
    hist = models.series_history(history_before_horizon(spark, data_dir)).select(
        "pdv", "produto", models.quantities(F.col("h")).alias("xs"))
    per_model = F.array(*[F.struct(F.lit(m.name).alias("model"), to_units(m.level(F.col("xs"))).alias("q"))
                          for m in candidates])
    units = hist.select("pdv", "produto", F.explode(per_model).alias("m"))
    rows = units.select(F.col("m.model").alias("model"), "pdv", "produto",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon_steps()))).alias("semana"),
                        F.col("m.q").alias("quantidade"))
    names = spark.createDataFrame([(m.name,) for m in candidates], "model string")
    actuals = scoring.horizon_actuals(pos_transactions(spark, data_dir), n_weeks=horizon_steps())
    return scoring.holdout_scores(rows, names, actuals, key="model")


def gradient_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """January forecast of gradient-boosted trees, learned from all series before the forecast weeks."""
    weekly_table = saved_quantities(history_before_horizon(spark, data_dir))
    return boosting.forecast(weekly_table, folds.observed_weeks(weekly_table), calendar.horizon_weeks(n_weeks=N_STEPS))


def recurrent_net_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """January forecast of a recurrent network, learned from all series before the forecast weeks."""
    series = saved(models.series_quantities(history_before_horizon(spark, data_dir)), "series_quantities")
    return models.flat_forecast(models.series_levels(series, recurrent.fit(series)), N_STEPS)
