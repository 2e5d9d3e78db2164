"""Dates on which a daily series changes its level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a further run of days must gain, in units of log-likelihood.
COST = 10.0


def level_runs(days: np.ndarray, counts: np.ndarray, span: int, cost: float = COST) -> list[tuple[int, int, int]]:
    """Runs (first day, day after the last, count) of a series of ``span`` days that fit best.

    ``days`` are the days with a count, rising.  The runs have the greatest sum of
    S*ln(S/L) - cost, S being a run's count and L its days: the likelihood of
    steady rates.  A cut inside empty days gains by moving to either end of them, so
    only days next to a count are tried."""
    cuts = np.unique(np.concatenate([[0, span], days, days + 1]))
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(days, cuts)]
    best, last = np.zeros(len(cuts)), np.zeros(len(cuts), int)
    for j in range(1, len(cuts)):
        held, length = before[j] - before[:j], cuts[j] - cuts[:j]
        value = best[:j] + held * np.log(np.maximum(held, 1) / length) - cost
        last[j] = value.argmax()
        best[j] = value[last[j]]
    runs, end = [], len(cuts) - 1
    while end:
        start = last[end]
        runs.append((int(cuts[start]), int(cuts[end]), int(before[end] - before[start])))
        end = start
    return runs[::-1]


def activity_shifts(daily: DataFrame, span: int, cost: float = COST) -> DataFrame:
    """``community``, ``first`` and ``end`` day and ``posts`` of each run of steady activity.

    ``daily`` has one row per community and ``day`` (0 to ``span`` - 1) with posts, so a
    community's series is never longer than the span."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for community, series in zip(batch["community"], batch["series"], strict=True):
                days, counts = np.array([(p["day"], p["n"]) for p in series]).T
                rows += [(community, *run) for run in level_runs(days, counts, span, cost)]
            yield pd.DataFrame(rows, columns=["community", "first", "end", "posts"])

    series = daily.groupBy("community").agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("series"))
    return series.mapInPandas(cut, "community string, first int, end int, posts long")
