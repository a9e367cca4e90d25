"""Batch jobs that read an input folder and write their results.

Each ``run_*`` function takes explicit input and output locations; the
``(spark, data_dir)`` jobs below them pick a fresh run folder under the
session's shared checkpoint folder.  A rerun on the same output path replaces
the previous result; a path is only replaced when it is absent or a finished
Spark output (see ``demandcast.sources.outputs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions import calendar
from demandcast.operators import backtest, features, folds, models, validation
from demandcast.operators.ingest import classify_feeds, kept_rows, quarantined_rows
from demandcast.operators.weekly import weekly_sales
from demandcast.plans.backtest import GRID_MODELS as CANDIDATES
from demandcast.plans.forecast import by_series, forecast_ewma, history, saved_quantities
from demandcast.session import saved, work_dir
from demandcast.sources import publications
from demandcast.sources.catalog import transaction_tables
from demandcast.sources.delimited import (delivery_text, folder_below, read_forecast_csv, read_report_csv,
                                          write_forecast_csv, write_report_csv)
from demandcast.sources.outputs import check_replaceable
from demandcast.sources.transactions import POS_SCHEMA, TEXT_FEED_SCHEMA, TRANSACTION_COLUMNS, read_transactions
from demandcast.tables import read_table, table_path

SCORES_SCHEMA = ("fold int, model string, wmape double, mape double, mae double, rmse double, "
                 "n_rows bigint")
SUMMARY_SCHEMA = ("model string, wmape double, mape double, mae double, rmse double, n_rows bigint, "
                  "rank int")


class ValidationFailed(RuntimeError):
    """A written file did not pass the delivery checks."""


def history_from_folder(spark: SparkSession, input_dir: str, year: int = calendar.HISTORY_YEAR) -> DataFrame:
    """Weekly sales of ``year`` from the typed transaction files found by schema in ``input_dir``."""
    return weekly_sales(read_transactions(spark, *transaction_tables(spark, input_dir)), year)


def transactions_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All transactions of a landing folder: every table found by its columns, whatever its date type."""
    return read_transactions(spark, *transaction_tables(spark, folder, text_dates=True))


def validate_delivery(spark: SparkSession, path: str, max_weeks: int = validation.MAX_WEEKS,
                      sep: str = validation.SEPARATOR) -> DataFrame:
    """``(delivery, passed, failed_checks, n_rows)`` of one delivery: a text file or a folder of parts.

    A missing, empty or unreadable delivery fails the check ``file``.
    """
    # The check keeps the delivery's name with each forecast key, so the long path is put in afterwards.
    files, lines = [frame.withColumn("delivery", F.lit("")) for frame in delivery_text(spark, path)]
    expected = spark.createDataFrame([("",)], "delivery string")
    return validation.delivery_verdicts(files, lines, expected, max_weeks, sep).withColumn("delivery", F.lit(path))


def validate_deliveries(spark: SparkSession, folder: str, expected: DataFrame, max_weeks: int = validation.MAX_WEEKS,
                        sep: str = validation.SEPARATOR) -> DataFrame:
    """The same for many deliveries, each a folder below ``folder``, in one pass.

    ``expected`` has a column ``delivery`` with the names of folders that must be there; one that is
    missing, or holds no text, is found only if it is named.
    """
    files, lines = [frame.withColumn("delivery", folder_below(spark, folder, F.col("file")))
                    for frame in delivery_text(spark, folder)]
    return validation.delivery_verdicts(files, lines, expected, max_weeks, sep)


def require_valid(spark: SparkSession, path: str, max_weeks: int = validation.MAX_WEEKS,
                  sep: str = validation.SEPARATOR) -> None:
    """Raise ``ValidationFailed`` naming the checks that the delivery at ``path`` fails."""
    verdict = validate_delivery(spark, path, max_weeks, sep).first()
    if not verdict["passed"]:
        raise ValidationFailed(f"{path} fails {', '.join(verdict['failed_checks'])}")


def run_weekly_sales_build(spark: SparkSession, input_path: str, out_path: str,
                           year: int = calendar.HISTORY_YEAR) -> DataFrame:
    """Scan the five transaction columns, sum 2022 weekly sales and write them as Parquet."""
    weekly = weekly_sales(read_transactions(spark, input_path), year)
    check_replaceable(spark, out_path)
    weekly.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_forecast(spark: SparkSession, input_dir: str, out_path: str, model: models.Model,
                 n_weeks: int = 4, check: bool = True) -> DataFrame:
    """Forecast file for every series: discover the input, sum weeks, fit, round, write, check."""
    steps = len(calendar.horizon_weeks(n_weeks=n_weeks))
    forecast = models.forecast(history_from_folder(spark, input_dir), model, steps)
    write_forecast_csv(forecast, out_path)
    if check:
        require_valid(spark, out_path, max_weeks=steps)
    return read_forecast_csv(spark, out_path)


def run_backtest(spark: SparkSession, input_dir: str, out_dir: str, horizon: int = 4, n_folds: int = 6,
                 min_train_weeks: int = 16, alpha: float = 0.5) -> DataFrame:
    """Rolling-origin backtest of both models; writes fold scores and the ranked summary.

    The fold scores are written first and the summary is computed from the
    written report, so the backtest plan runs once.
    """
    # The backtest reads the weekly table twice: for the week axis and for the series.
    weekly = saved_quantities(history_from_folder(spark, input_dir))
    pairs = backtest.aligned(weekly, (models.naive(4), models.ewma_model(alpha)), horizon, n_folds,
                             min_train_weeks)
    folds_path, summary_path = f"{out_dir}/folds", f"{out_dir}/summary"
    write_report_csv(backtest.scores(pairs), folds_path)
    fold_scores = read_report_csv(spark, folds_path, SCORES_SCHEMA)
    write_report_csv(backtest.leaderboard(fold_scores), summary_path)
    return read_report_csv(spark, summary_path, SUMMARY_SCHEMA)


def run_forecast_both(spark: SparkSession, input_dir: str, out_dir: str, n_weeks: int = 4) -> DataFrame:
    """Forecast with both models, one delivery folder each, each validated after writing."""
    steps = len(calendar.horizon_weeks(n_weeks=n_weeks))
    series = models.series_history(history_from_folder(spark, input_dir)).select(
        "pdv", "produto", models.quantities(F.col("h")).alias("xs")).persist()
    results = []
    for model in (models.naive(4), models.ewma_model(0.5)):
        path = f"{out_dir}/{model.name}"
        levels = series.select("pdv", "produto", model.level(F.col("xs")).alias("q_hat"))
        write_forecast_csv(models.flat_forecast(levels, steps), path)
        passed = validate_delivery(spark, path, steps).first()["passed"]
        written = read_forecast_csv(spark, path).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("pdv", "produto").alias("n_series"),
            F.sum("quantidade").cast("long").alias("units"))
        results.append(written.select(F.lit(model.name).alias("model"), "n_rows", "n_series", "units",
                                      F.lit(passed).alias("passed")))
    series.unpersist()
    out = results[0]
    for frame in results[1:]:
        out = out.unionByName(frame)
    summary_path = f"{out_dir}/summary"
    check_replaceable(spark, summary_path)
    out.write.mode("overwrite").parquet(summary_path)
    return spark.read.parquet(summary_path)


def run_champion_forecast(spark: SparkSession, input_dir: str, out_dir: str, n_weeks: int = 4) -> DataFrame:
    """Forecast each series with the candidate that did best in its own backtest, and write the delivery.

    Series that no fold tested get the production model.  The table with the chosen ``model`` goes to
    ``out_dir/forecast``, the checked delivery text to ``out_dir/predictions``.
    """
    weekly = saved_quantities(history_from_folder(spark, input_dir))
    series = by_series(weekly)
    pairs = backtest.aligned(series, CANDIDATES, axis=folds.observed_weeks(weekly))
    best = backtest.best_model_per_series(pairs, CANDIDATES)
    steps = len(calendar.horizon_weeks(n_weeks=n_weeks))
    forecast = models.forecast_by_choice(series, best, CANDIDATES, models.ewma_model(), steps)
    table = f"{out_dir}/forecast"
    check_replaceable(spark, table)
    forecast.write.mode("overwrite").parquet(table)
    forecast = spark.read.schema(forecast.schema).parquet(table)
    write_forecast_csv(forecast, f"{out_dir}/predictions")
    require_valid(spark, f"{out_dir}/predictions", max_weeks=steps)
    return forecast


def publish_submissions(spark: SparkSession, lines: DataFrame, root: str,
                        max_weeks: int = validation.MAX_WEEKS) -> DataFrame:
    """Publish every valid submission of ``lines`` as a delivery below ``root``; returns the published rows.

    Integers are written plainly (``3.0`` and ``003`` become ``3``).  The written texts are checked before
    they are published together; if anything fails before that, the earlier deliveries stay in place.
    """
    valid = saved(validation.passing(validation.submission_figures(lines, max_weeks)), "valid_submissions")
    rows = validation.parsed_lines(lines, max_weeks).join(valid, "submission_id", "left_semi")
    publication = publications.next_publication(spark, root)
    texts = publications.texts_path(root, publication)
    publications.write_texts(rows, valid, texts)
    expected = valid.select(F.concat(F.lit("submission_id="), F.col("submission_id").cast("string")).alias("delivery"))
    failed = validate_deliveries(spark, texts, expected, max_weeks).where("NOT passed").first()
    if failed:
        raise ValidationFailed(f"{failed['delivery']} fails {', '.join(failed['failed_checks'])}; nothing was published")
    publications.mark_published(spark, root, publication)
    return publications.read_published(spark, root)


def run_ingest(spark: SparkSession, pos_path: str, text_path: str, out_dir: str) -> DataFrame:
    """Ingest both feeds into kept and quarantined rows, written in one pass; returns the kept rows."""
    pos = spark.read.schema(POS_SCHEMA).parquet(pos_path)
    text = spark.read.schema(TEXT_FEED_SCHEMA).parquet(text_path)
    check_replaceable(spark, out_dir)
    classified = classify_feeds(pos, text)
    classified.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return kept_rows(spark.read.schema(classified.schema).parquet(out_dir))


def weekly_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the 2022 weekly sales table from the point-of-sale feed."""
    out = f"{work_dir(spark, 'weekly_sales_build')}/weekly_sales"
    return run_weekly_sales_build(spark, table_path(data_dir, "pos_transactions"), out)


def forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2023 EWMA forecast file built from the transaction input found by schema."""
    out = f"{work_dir(spark, 'forecast_run')}/predictions"
    return run_forecast(spark, data_dir, out, models.ewma_model(0.5))


def forecast_run_naive4(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same forecast file built with the trailing-mean model."""
    out = f"{work_dir(spark, 'forecast_run_naive4')}/predictions"
    return run_forecast(spark, data_dir, out, models.naive(4))


def backtest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin backtest writing a fold report and a ranked model summary."""
    return run_backtest(spark, data_dir, work_dir(spark, "backtest_run"))


def forecast_both_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' delivery files, each validated after writing."""
    return run_forecast_both(spark, data_dir, work_dir(spark, "forecast_both_models"))


def forecast_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EWMA forecast written as delivery text and read back (header checked, IDs exact)."""
    out = f"{work_dir(spark, 'forecast_csv_roundtrip')}/predictions"
    write_forecast_csv(forecast_ewma(spark, data_dir), out)
    require_valid(spark, out, max_weeks=4)
    return read_forecast_csv(spark, out)


def report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold scores and model summary written as two comma-separated reports; the fold report read back."""
    out = work_dir(spark, "report_csv_roundtrip")
    write_report_csv(backtest.scores(backtest.aligned(history(spark, data_dir))), f"{out}/folds")
    fold_scores = read_report_csv(spark, f"{out}/folds", SCORES_SCHEMA)
    write_report_csv(backtest.leaderboard(fold_scores), f"{out}/summary")
    return fold_scores


def champion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2023 forecast with each series' best model in the backtest, written as a delivery file."""
    return run_champion_forecast(spark, data_dir, work_dir(spark, "champion_forecast"))


def sales_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags, means and gaps before every weekly row, written as the table from which models learn."""
    weekly = saved_quantities(history(spark, data_dir))
    return saved(features.sales_features(weekly, folds.observed_weeks(weekly)).drop("idx"), "sales_features")


def transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both transaction feeds typed into one table, unusable rows quarantined with a reason."""
    return run_ingest(spark, table_path(data_dir, "pos_transactions"), table_path(data_dir, "txn_text_feed"),
                      work_dir(spark, "transactions_ingest"))


def weekly_sales_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly 2022 sales over the kept rows of both transaction feeds."""
    pos = spark.read.schema(POS_SCHEMA).parquet(table_path(data_dir, "pos_transactions"))
    text = spark.read.schema(TEXT_FEED_SCHEMA).parquet(table_path(data_dir, "txn_text_feed"))
    kept = classify_feeds(pos, text).where(F.col("status") == "kept").select(*TRANSACTION_COLUMNS)
    return weekly_sales(kept, calendar.HISTORY_YEAR)


def submission_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per submission; the per-check report, profiles and samples are written beside it."""
    out = work_dir(spark, "submission_validation_run")
    lines = read_table(spark, data_dir, "submission_lines").select("submission_id", "line_no", "line")
    figures_path = f"{out}/figures"
    validation.submission_figures(lines).write.parquet(figures_path)
    figures = spark.read.parquet(figures_path)
    validation.check_report(figures).write.parquet(f"{out}/report")
    validation.profiles(lines, figures).write.parquet(f"{out}/profile")
    validation.samples(lines, figures).write.parquet(f"{out}/sample")
    validation.verdicts(figures).write.parquet(f"{out}/verdicts")
    return spark.read.parquet(f"{out}/verdicts")


def delivery_publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid submission published as a delivery of its own; the published rows."""
    lines = read_table(spark, data_dir, "submission_lines").select("submission_id", "line_no", "line")
    return publish_submissions(spark, lines, f"{work_dir(spark, 'delivery_publish_run')}/deliveries")


def transactions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both feeds that the ingest quarantines, with their raw date text and reason."""
    pos = spark.read.schema(POS_SCHEMA).parquet(table_path(data_dir, "pos_transactions"))
    text = spark.read.schema(TEXT_FEED_SCHEMA).parquet(table_path(data_dir, "txn_text_feed"))
    return quarantined_rows(classify_feeds(pos, text))
