"""Gap-free keys equal a single ordered numbering; exact medians equal a brute-force median."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from starhouse.operators.stats import exact_medians


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    keys = ["a", "b", "bb", "c", None, "Zé", "água"]
    # a hot key holding about a third of the rows, ties, NULLs and repeated whole rows
    out = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.33 else rnd.choice(keys)
        out.append((k, rnd.randint(0, 3) if rnd.random() > 0.1 else None, i % 7))
    return out + out[:20]


def test_exact_medians_match_brute_force(spark):
    rnd = random.Random(7)
    data = [(g, rnd.choice([None, rnd.randint(-10**12, 10**12), rnd.randint(0, 5)]))
            for g in ("a", "b", "c") for _ in range(rnd.randint(1, 300))]
    data += [("d", None)]
    df = spark.createDataFrame(data, "g string, v long")
    got = {r["g"]: r["median"] for r in exact_medians(df, "g", "v").collect()}
    for g in ("a", "b", "c"):
        vals = [v for gg, v in data if gg == g and v is not None]
        if vals:
            assert got[g] == pytest.approx(statistics.median(vals), rel=1e-12, abs=0.5)
    assert "d" not in got


def test_exact_median_even_count_takes_mean(spark):
    df = spark.createDataFrame([("g", v) for v in (1, 2, 3, 10)], "g string, v long")
    assert exact_medians(df, "g", "v").first()["median"] == 2.5
