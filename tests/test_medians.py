"""Exact medians against Python's, in groups small and large."""

from __future__ import annotations

import random
import statistics

from orchard.operators.medians import exact_medians


def test_exact_medians(spark):
    rng = random.Random(5)
    groups = {"one": [4.0], "two": [1.0, 2.0], "equal": [3.0] * 999 + [7.0] * 1000, "gap": [0.0] * 5000 + [1.0] * 5000,
              "large": [rng.gauss(0, 1) ** 3 for _ in range(60_001)], None: [rng.random() for _ in range(30_000)]}
    groups |= {f"n{n}": [float(rng.randrange(9)) for _ in range(n)] for n in range(3, 40)}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("none", None), ("one", None)]
    rng.shuffle(rows)
    got = {r["k"]: r["median"] for r in exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()}
    assert got == {k: statistics.median(values) for k, values in groups.items()}
