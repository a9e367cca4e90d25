"""Forecast models: a flat level per store-product series.

Both models read a series as its *observed* weekly quantities in week order:
a week without a row is skipped, not a zero.

* trailing mean (``naive4``): mean of the last four observed weeks, or fewer.
* EWMA (``ewma_a<alpha>``): ``l1 = x1``, ``lt = (1 - alpha) * l(t-1) + alpha * xt``.

A series' history is gathered once into a week-sorted array.  Its length is
bounded by the number of weeks, not by the number of transactions, so a hot
store or product cannot overload one task.  The levels are then computed
with higher-order array functions, inside whole-stage code generation and
without Python.  The same level expressions serve the production forecast
(whole history) and the backtest (history filtered to a fold's training weeks).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.numeric import to_units
from demandcast.operators.weekly import SERIES_KEYS

TRAILING_WEEKS = 4
DEFAULT_ALPHA = 0.5


@dataclass(frozen=True)
class Model:
    """A forecast model: ``kind`` is 'naive' (trailing mean) or 'ewma'."""

    kind: str
    param: float

    @property
    def name(self) -> str:
        if self.kind == "naive":
            return f"naive{int(self.param)}"
        return f"ewma_a{self.param}"

    def level(self, values: Column) -> Column:
        """The level of a week-ordered array of quantities (null when it is empty)."""
        if self.kind == "naive":
            return trailing_mean(values, int(self.param))
        if self.kind == "ewma":
            return ewma(values, self.param)
        raise ValueError(f"unknown model kind {self.kind!r}")


def naive(n_weeks: int = TRAILING_WEEKS) -> Model:
    return Model("naive", n_weeks)


def ewma_model(alpha: float = DEFAULT_ALPHA) -> Model:
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    return Model("ewma", alpha)


DEFAULT_MODELS = (naive(), ewma_model())


def ewma(values: Column, alpha: float) -> Column:
    """Exponentially weighted level of a week-ordered array, started at its first value.

    A step whose value equals the current level keeps the level exactly, so a
    constant series keeps its value.
    """
    return F.aggregate(_after_first(values), F.try_element_at(values, F.lit(1)), _ewma_step(alpha))


def ewma_path(values: Column, alpha: float) -> Column:
    """The EWMA level after each item of a week-ordered array that is not empty."""
    step = _ewma_step(alpha)
    return F.aggregate(_after_first(values), F.slice(values, 1, 1),
                       lambda path, x: F.concat(path, F.array(step(F.element_at(path, -1), x))))


def _after_first(values: Column) -> Column:
    return F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))


def _ewma_step(alpha: float):
    a, b = float(alpha), 1.0 - float(alpha)
    return lambda level, x: F.when(level == x, level).otherwise(F.lit(b) * level + F.lit(a) * x)


def trailing_mean(values: Column, n_weeks: int = TRAILING_WEEKS) -> Column:
    """Mean of the last ``n_weeks`` items of an array (all of them if fewer), summed in week order."""
    k = F.least(F.size(values), F.lit(n_weeks))
    tail = F.slice(values, -F.greatest(k, F.lit(1)), k)
    total = F.aggregate(tail, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(k > 0, total / k)


def series_history(weekly: DataFrame, extra: list[str] | None = None,
                   keys: list[str] | None = None) -> DataFrame:
    """One row per series with ``h``: its weekly rows as a week-sorted array of structs.

    Struct fields are ``ano_iso, semana_iso``, then ``extra`` columns, then ``q``
    (the quantity); sorting compares them in that order.
    """
    keys = keys or SERIES_KEYS
    fields = [F.col("ano_iso"), F.col("semana_iso")] + [F.col(c) for c in (extra or [])] + [
        F.col("quantidade").alias("q")]
    return weekly.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("h"))


def quantities(history: Column) -> Column:
    return F.transform(history, lambda e: e["q"])


def series_quantities(weekly: DataFrame) -> DataFrame:
    """``(pdv, produto, xs)``: the week-ordered quantities of every series."""
    return series_history(weekly).select(*SERIES_KEYS, quantities(F.col("h")).alias("xs"))


def levels(weekly: DataFrame, model: Model) -> DataFrame:
    """``(pdv, produto, q_hat)``: the model's level for every series with a weekly row."""
    # The quantity array is its own column, so it is built once per series however
    # often the level expression refers to it.
    return series_levels(series_quantities(weekly), model)


def series_levels(series: DataFrame, model: Model) -> DataFrame:
    """The same from the table of ``series_quantities``."""
    return series.select(*SERIES_KEYS, model.level(F.col("xs")).alias("q_hat"))


def level_ewma(weekly: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    return levels(weekly, ewma_model(alpha))


def level_naive(weekly: DataFrame, n_weeks: int = TRAILING_WEEKS) -> DataFrame:
    return levels(weekly, naive(n_weeks))


def last_n_weeks(weekly: DataFrame, n_weeks: int = TRAILING_WEEKS) -> DataFrame:
    """The latest ``n_weeks`` observed rows of each series, with ``recency`` 1 for the latest.

    Spark plans the rank filter as a per-task group limit before the shuffle,
    so each task sends at most ``n_weeks`` rows per series.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("ano_iso"), F.desc("semana_iso"))
    ranked = weekly.select(*SERIES_KEYS, "ano_iso", "semana_iso", "quantidade",
                           F.row_number().over(w).alias("recency"))
    return ranked.where(F.col("recency") <= n_weeks).withColumn("recency", F.col("recency").cast("int"))


def flat_forecast(level_table: DataFrame, n_steps: int) -> DataFrame:
    """``(semana, pdv, produto, quantidade)``: each level in units, repeated for steps 1..n_steps."""
    if n_steps < 1:
        raise ValueError("the horizon needs at least one step")
    return level_table.select(
        F.explode(F.sequence(F.lit(1), F.lit(n_steps))).alias("semana"),
        *SERIES_KEYS,
        to_units(F.col("q_hat")).alias("quantidade"))


def forecast_by_choice(weekly: DataFrame, choice: DataFrame, candidates: Sequence[Model], default: Model,
                       n_steps: int = 4) -> DataFrame:
    """The flat forecast of each series with its own ``model`` from ``choice``, else with ``default``."""
    series = series_history(weekly).select(*SERIES_KEYS, quantities(F.col("h")).alias("xs"))
    chosen = series.join(choice.select(*SERIES_KEYS, "model"), SERIES_KEYS, "left").withColumn(
        "model", F.coalesce("model", F.lit(default.name)))
    level = F.coalesce(*[F.when(F.col("model") == m.name, m.level(F.col("xs"))) for m in candidates])
    return chosen.select(F.explode(F.sequence(F.lit(1), F.lit(n_steps))).alias("semana"), *SERIES_KEYS,
                         to_units(level).alias("quantidade"), "model")


def forecast(weekly: DataFrame, model: Model, n_steps: int = 4) -> DataFrame:
    """The model's flat forecast for every series with history and every horizon step."""
    return flat_forecast(levels(weekly, model), n_steps)
