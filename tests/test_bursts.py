"""Burst periods against a search over all sequences of states, on counts made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby, product

import pytest

from wordtally.operators.bursts import burst_periods


def plain_bursts(days, total, n_word, counts):
    p, best = n_word / total, None
    cost = lambda r, d, q: -(r * math.log(q) + (d - r) * math.log(1 - q))
    for states in product((0, 1), repeat=len(days)):
        price = sum(cost(r, d, p * (1 + s)) for r, d, s in zip(counts, days, states))
        price += sum(math.log(len(days)) for a, b in zip((0, *states), states) if b > a)
        if best is None or (round(price, 9), sum(states)) < best[0]:
            best = (round(price, 9), sum(states)), states
    runs = [list(g) for s, g in groupby(range(len(days)), key=lambda i: best[1][i]) if s]
    return [(run[0], run[-1], sum(counts[i] for i in run), sum(cost(counts[i], days[i], p) - cost(counts[i], days[i], 2 * p) for i in run)) for run in runs]


def test_periods_equal_a_search_over_all_sequences(spark):
    rng = random.Random(6)
    n, start = 9, dt.date(2026, 1, 1)
    table = {f"w{k}": [rng.choice([0, 0, 1, rng.randint(0, 40)]) for _ in range(n)] for k in range(60)} | {"most": [2000] * n, "once": [1] + [0] * (n - 1)}
    sizes = [sum(own[i] for own in table.values()) for i in range(n)]
    rows = [(start + dt.timedelta(days=2 * i), word, c) for word, own in table.items() for i, c in enumerate(own) if c]
    got = {(r.word, r.first_day): (r.last_day, r.cnt, pytest.approx(r.weight)) for r in
           burst_periods(spark.createDataFrame(rows, "day date, word string, cnt long").repartition(3)).collect()}
    want = {(word, start + dt.timedelta(days=2 * a)): (start + dt.timedelta(days=2 * b), c, w) for word, own in table.items() if word != "most"
            for a, b, c, w in plain_bursts(sizes, sum(sizes), sum(own), own)}
    assert want and got == want


def test_no_counts_have_no_bursts(spark):
    assert burst_periods(spark.createDataFrame([], "day date, word string, cnt long")).collect() == []
