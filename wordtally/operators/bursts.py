"""Periods in which a word is used unusually often: the cheapest path of a two-state automaton.

A word is calm, at its overall share of tokens, or bursting, at twice that
share.  Each day costs the negative log-likelihood of its count under the
state, and turning from calm to bursting costs the logarithm of the number of days.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = "word string, first_day date, last_day date, cnt long, weight double"


def bursting(gains: np.ndarray, turn: float) -> np.ndarray:
    """Which days burst on the cheapest path, for each row of ``gains`` (what bursting saves on each day).

    Ties go to the path with the fewest bursting days.
    """
    words, n = gains.shape
    # What the best path that ends calm or bursting saves, and its bursting days.
    calm, calm_days = np.zeros(words), np.zeros(words, int)
    burst, burst_days = np.full(words, -np.inf), np.zeros(words, int)
    from_burst = np.empty((2, n, words), bool)
    for day in range(n):
        entered = calm - turn
        stay = (burst > entered) | ((burst == entered) & (burst_days < calm_days))
        leave = (burst > calm) | ((burst == calm) & (burst_days < calm_days))
        from_burst[:, day] = leave, stay
        calm, burst = np.where(leave, burst, calm), np.where(stay, burst, entered) + gains[:, day]
        calm_days, burst_days = np.where(leave, burst_days, calm_days), np.where(stay, burst_days, calm_days) + 1
    state = (burst > calm) | ((burst == calm) & (burst_days < calm_days))
    out = np.empty((words, n), bool)
    for day in reversed(range(n)):
        out[:, day] = state
        state = np.where(state, from_burst[1, day], from_burst[0, day])
    return out


def burst_periods(daily: DataFrame) -> DataFrame:
    """``(word, first_day, last_day, cnt, weight)`` from ``daily (day, word, cnt)``: one row for each unbroken burst.

    Only days with tokens count.  ``weight`` is what bursting saves over staying
    calm.  Words with half of all tokens or more never burst.  ``daily`` is read twice.
    """
    days = daily.groupBy("day").agg(F.sum("cnt").alias("n")).orderBy("day").collect()  # one row for each day
    dates, sizes = [r.day for r in days], np.array([r.n for r in days], float)
    total, turn = sizes.sum(), math.log(max(len(days), 1))
    place = {day: i for i, day in enumerate(dates)}
    # A word saves ln 2 for each occurrence at most, so one too rare to pay for the turn cannot burst.
    words = daily.groupBy("word").agg(F.sum("cnt").alias("n"), F.collect_list(F.struct("day", "cnt")).alias("days")).where(
        (F.col("n") * math.log(2) > turn) & (F.col("n") < float(total) / 2))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                counts = np.zeros((len(batch), len(dates)), np.int64)
                for i, own in enumerate(batch.column(2).to_pylist()):
                    for r in own:
                        counts[i, place[r["day"]]] = r["cnt"]
                share = batch.column(1).to_numpy()[:, None] / total
                gains = counts * math.log(2) + (sizes - counts) * (np.log1p(-2 * share) - np.log1p(-share))
                out = []
                for i, days_of in enumerate(bursting(gains, turn)):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], days_of, [False]])))
                    out += [(batch.column(0)[i].as_py(), dates[a], dates[b - 1], int(counts[i, a:b].sum()), float(gains[i, a:b].sum()))
                            for a, b in edges.reshape(-1, 2).tolist()]
                if out:
                    kinds = (pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                     names=["word", "first_day", "last_day", "cnt", "weight"])

    return words.mapInArrow(find, PERIODS)
