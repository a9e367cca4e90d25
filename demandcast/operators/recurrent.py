"""Demand forecast with a recurrent network: one small network over all series.

It reads a series' latest ``STEPS`` observed weeks in order and says how far the next one lies from
their mean.  Quantities are divided by that mean, so small and large series teach the same weights,
and errors count in units sold, as in WMAPE.  Like the trailing mean and the EWMA it gives one level
per series, used for every forecast step, and can stand beside them in ``operators.backtest``.

Training runs on the cluster: in each pass every task adds up the gradient over its own rows, Spark
sums these by weight, and only that sum, one number per weight, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.session import saved

STEPS = 8
HIDDEN = 8
PASSES = 40
RATE = 0.03
SEED = 7
#: Below this share of a series' mean an error counts as its square, so that the gradient is smooth.
SMOOTH = 0.1
#: Series whose examples are made together, and examples whose states fit a processor's cache together.
SERIES_AT_ONCE = 1_000
ROWS_AT_ONCE = 2_500


def earlier_weeks(values: np.ndarray, first: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place ``at`` the weeks just before it as distances from their mean, with zeros before short ones, and that mean.

    ``values`` holds the quantities of many series one after another; ``first`` is where a place's series begins.
    """
    places = at[:, None] - np.arange(STEPS, 0, -1)
    known = places >= first[:, None]
    last = np.where(known, np.append(values, 0.0)[np.maximum(places, 0)], 0.0)
    mean = np.maximum(np.abs(last).sum(axis=1) / np.maximum(known.sum(axis=1), 1), 1.0)
    return np.where(known, last / mean[:, None] - 1, 0.0), mean


def examples(series: DataFrame) -> DataFrame:
    """``(x, mean, y)`` for every week of the arrays ``xs`` that has an earlier one; ``y`` is its distance from the mean."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SERIES_AT_ONCE):
                xs = batch.column("xs").slice(start, SERIES_AT_ONCE)
                ends, values = xs.offsets.to_numpy(), xs.values.to_numpy(zero_copy_only=False)
                first, at = np.repeat(ends[:-1], np.diff(ends)), np.arange(ends[0], ends[-1])
                first, at = first[at > first], at[at > first]
                x, mean = earlier_weeks(values, first, at)
                weeks = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * STEPS, x.astype(np.float32).ravel())
                yield pa.RecordBatch.from_pydict({"x": weeks, "mean": mean.astype(np.float32),
                                                  "y": (values[at] / mean - 1).astype(np.float32)})

    return series.where(F.size("xs") > 1).select("xs").mapInArrow(per_task, "x array<float>, mean float, y float")


def layers(weights: np.ndarray) -> list[np.ndarray]:
    """Views of the flat ``weights``: from the input, from the last state, their offset, to the output, its offset."""
    shapes = [(HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
    ends = np.cumsum([np.prod(s) for s in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), shapes, strict=True)]


N_WEIGHTS = HIDDEN * (HIDDEN + 3) + 1


def states(weights: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
    """The network's state before the first week and after each, with one column for each row of ``x``."""
    enter, again, offset, _, _ = layers(weights)
    out = [np.zeros((HIDDEN, len(x)), x.dtype)]
    for week in x.T:
        out.append(np.tanh(again.T @ out[-1] + enter[:, None] * week + offset[:, None]))
    return out


def gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray, size: np.ndarray) -> tuple[float, np.ndarray]:
    """The error summed over the rows, each weighted by its ``size``, and its gradient."""
    weights = weights.astype(x.dtype)
    _, again, _, leave, end = layers(weights)
    passed, slope = states(weights, x), np.zeros(N_WEIGHTS)
    to_enter, to_again, to_offset, to_leave, to_end = layers(slope)
    error = leave @ passed[-1] + end - y
    distance = np.sqrt(error**2 + SMOOTH**2)
    pull = size * error / distance
    to_leave += passed[-1] @ pull
    to_end += pull.sum()
    back = leave[:, None] * pull
    for t in range(x.shape[1], 0, -1):
        back *= 1 - passed[t] ** 2
        to_enter += back @ x[:, t - 1]
        to_again += passed[t - 1] @ back.T
        to_offset += back.sum(axis=1)
        back = again @ back
    return float(size @ distance), slope


def summed_gradient(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The gradient over all ``rows``, then their total size."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_WEIGHTS + 1)
        for batch in batches:
            y, size = (batch.column(c).to_numpy() for c in ("y", "mean"))
            x = batch.column("x").flatten().to_numpy().reshape(-1, STEPS)
            for start in range(0, len(y), ROWS_AT_ONCE):
                rows = slice(start, start + ROWS_AT_ONCE)
                total += np.append(gradient(weights, np.asfortranarray(x[rows]), y[rows], size[rows])[1], size[rows].sum(dtype=float))
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

    out = np.zeros(N_WEIGHTS + 1)
    for row in rows.mapInArrow(per_task, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        out[row["at"]] = row["value"]
    return out


@dataclass(frozen=True)
class RecurrentNet:
    """A trained network, used like the models of ``operators.models``."""

    weights: tuple[float, ...]
    name: str = "recurrent_net"

    def level(self, values: Column) -> Column:
        """The level after a week-ordered array of quantities."""
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def level(last: pa.Array) -> pa.Array:
            *_, leave, end = layers(weights)
            ends = last.offsets.to_numpy()
            x, mean = earlier_weeks(last.values.to_numpy(zero_copy_only=False), ends[:-1], ends[1:])
            return pa.array(mean * (1 + leave @ states(weights, x)[-1] + end))

        n = F.least(F.size(values), F.lit(STEPS))
        return level(F.slice(values, -F.greatest(n, F.lit(1)), n))


def fit(series: DataFrame, passes: int = PASSES) -> RecurrentNet:
    """The network learned from all weeks of all ``series``, a table with week-ordered quantities ``xs``.

    Without a series of two weeks or more it forecasts the mean.
    """
    rows = saved(examples(series), "recurrent_examples")
    weights = np.random.default_rng(SEED).normal(0, 0.3, N_WEIGHTS)
    # The output starts at 0, which is the mean of the latest weeks.
    weights[-HIDDEN - 1 :] = 0
    mean, square = np.zeros(N_WEIGHTS), np.zeros(N_WEIGHTS)
    for n in range(1, passes + 1):
        *slope, size = summed_gradient(rows, weights)
        if not size:
            break
        slope = np.array(slope) / size
        # Adam: steps of like length for all weights, from running means of the slope and its square.
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - RATE * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return RecurrentNet(tuple(weights.tolist()))
