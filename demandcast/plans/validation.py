"""Submission validation jobs over the ``submission_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import scoring, validation
from demandcast.plans.forecast import history, pos_transactions
from demandcast.session import work_dir
from demandcast.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submission_lines").select("submission_id", "line_no", "line")


def _figures(spark: SparkSession, data_dir: str, reused: bool = True) -> tuple[DataFrame, DataFrame]:
    """The lines and the per-submission figures.

    The figures have one row per submission.  Jobs that use them more than once
    (joins plus reports) get them written once to the run folder, which keeps
    the line scan and its aggregations to one run; single-use jobs plan them inline.
    """
    lines = _lines(spark, data_dir)
    figures = validation.submission_figures(lines, validation.MAX_WEEKS)
    if not reused:
        return lines, figures
    path = f"{work_dir(spark, 'submission_figures')}/figures"
    figures.write.parquet(path)
    return lines, spark.read.parquet(path)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation count of each format check per submission (max 4 steps)."""
    _, figures = _figures(spark, data_dir, reused=False)
    return validation.check_report(figures)


def submission_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per submission with the failing checks in order."""
    _, figures = _figures(spark, data_dir, reused=False)
    return validation.verdicts(figures)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast keys repeated within a submission whose header passes."""
    lines, figures = _figures(spark, data_dir, reused=False)
    return validation.duplicate_keys(lines, figures)


def forecast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, step range and exact distinct stores and products per passing submission."""
    lines, figures = _figures(spark, data_dir)
    return validation.profiles(lines, figures, exact=True)


def forecast_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``forecast_profile`` with HyperLogLog distinct counts."""
    lines, figures = _figures(spark, data_dir)
    return validation.profiles(lines, figures, exact=False)


def forecast_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of up to five lines per passing submission."""
    lines, figures = _figures(spark, data_dir)
    return validation.samples(lines, figures)


def submission_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line parsed by its file's header, with a corrupt flag."""
    return validation.parse_submissions(_lines(spark, data_dir))


def _valid_rows(lines: DataFrame, figures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed rows of the passing submissions, and their ids (one row per submission)."""
    valid = validation.passing(figures)
    rows = validation.parsed_lines(lines).join(valid, ["submission_id"], "left_semi").select(
        "submission_id", "semana", "pdv", "produto", "quantidade")
    return rows, valid


def submission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the series with 2022 history by each valid submission."""
    lines, figures = _figures(spark, data_dir)
    rows, valid = _valid_rows(lines, figures)
    expected = history(spark, data_dir).select("pdv", "produto").distinct()
    return scoring.coverage(rows, valid, expected)


def submission_holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid submission scored against the actual sales of the forecast weeks."""
    lines, figures = _figures(spark, data_dir)
    rows, valid = _valid_rows(lines, figures)
    actuals = scoring.horizon_actuals(pos_transactions(spark, data_dir))
    return scoring.holdout_scores(rows, valid, actuals)
