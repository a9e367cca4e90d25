"""Level shifts: the weeks in which a series moved to a lastingly higher or lower level.

A series' observed weeks are divided into stretches around their own means.  More stretches fit
better but cost a penalty each, which grows with the variance and slowly with the length; the
division of least total cost counts.  A dynamic program finds it exactly.  It runs on the sorted
quantities of a series, at most one per week, for many series at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.models import quantities, series_history
from demandcast.operators.weekly import SERIES_KEYS

MIN_ROWS = 4
TIE = 1e-9
BLOCK = 500


def best_divisions(values: np.ndarray, min_rows: int = MIN_ROWS) -> list[list[int]]:
    """For each row of ``values`` (series of one length) the ends of its stretches.

    Of divisions that cost the same, the one with fewer stretches wins, then the one with the longest
    last stretch, then the longest one before it.
    """
    n_series, n = values.shape
    if n < 2 * min_rows:
        return [[n]] * n_series
    centred = values - values.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (centred, centred**2))
    size = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    spread = squares[:, None, :] - squares[:, :, None] - (sums[:, None, :] - sums[:, :, None]) ** 2 / np.maximum(size, 1)
    spread = np.where(size >= min_rows, np.maximum(spread, 0), np.inf)
    penalty, tie = 2 * squares[:, -1] / n * np.log(n), TIE * (values**2).sum(axis=1)
    # least[k][:, i]: the least spread of the first i values in k stretches.
    least = [np.where(np.arange(n + 1) == 0, 0.0, np.inf) * np.ones((n_series, 1))]
    for _ in range(n // min_rows):
        least.append((least[-1][:, :, None] + spread).min(axis=1))
    costs = np.stack([d[:, -1] + k * penalty for k, d in enumerate(least)], axis=1)
    limits = costs.min(axis=1) + tie
    out = []
    for s, (limit, count) in enumerate(zip(limits, np.argmax(costs <= limits[:, None], axis=1), strict=True)):
        ends, later = [n], count * penalty[s]
        for k in range(count - 1, 0, -1):
            start = int(np.argmax(least[k][s] + spread[s, :, ends[0]] + later <= limit))
            later += spread[s, start, ends[0]]
            ends.insert(0, start)
        out.append(ends)
    return out


def stretch_ends(series: pd.Series) -> pd.Series:
    """The end of every stretch of each array of quantities."""
    out, lengths = np.empty(len(series), object), series.map(len).to_numpy()
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        for some in np.array_split(rows, len(rows) // BLOCK + 1):
            for row, ends in zip(some, best_divisions(np.stack(series.iloc[some].to_list())), strict=True):
                out[row] = ends
    return pd.Series(out)


def level_shifts(weekly: DataFrame) -> DataFrame:
    """One row per stretch of every series: its first and last week, ``n_rows`` and mean ``level``."""
    series = series_history(weekly).withColumn("ends", F.pandas_udf(stretch_ends, "array<int>")(quantities(F.col("h"))))
    parts = series.select(*SERIES_KEYS, "h", "ends", F.posexplode("ends").alias("at", "end"))
    start = F.coalesce(F.get("ends", F.col("at") - 1), F.lit(0))
    cut = parts.select(*SERIES_KEYS, (F.col("at") + 1).alias("stretch"), F.slice("h", start + 1, F.col("end") - start).alias("own"))
    first, last, n = F.get("own", F.lit(0)), F.get("own", F.size("own") - 1), F.size("own")
    return cut.select(*SERIES_KEYS, "stretch", first["ano_iso"].alias("first_ano_iso"), first["semana_iso"].alias("first_semana_iso"),
                      last["ano_iso"].alias("last_ano_iso"), last["semana_iso"].alias("last_semana_iso"), n.cast("long").alias("n_rows"),
                      (F.aggregate("own", F.lit(0.0), lambda a, e: a + e["q"]) / n).alias("level"))
